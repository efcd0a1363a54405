"""Mixing sources to target weights, in blocks of equal size, by highest quotients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import free_name, staged, table

WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sources: DataFrame, max_repeats: int) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target`` words that add up to all sizes.

    Targets follow the weights but stop at ``max_repeats`` times the source; what is cut off
    goes to the others by weight. Sources fill in order of cap over weight, so one pass finds
    those that are full. Works on one row per source.
    """
    cap = F.col("source_size") * max_repeats
    level = cap / F.col("weight")
    order = Window.orderBy(level, F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    filled = sources.withColumns({"cap": cap, "level": level}).withColumns(
        {
            "total": F.sum("source_size").over(everything),
            "used": F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)),
            "open": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
        }
    )
    filled = filled.withColumn("full", F.coalesce("used", F.lit(0)) + F.col("level") * F.col("open") <= F.col("total"))
    rest = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0))
    weights = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(rest * F.col("weight") / weights)
    return filled.select("source", "source_size", "weight", target.cast("double").alias("target"))


def block_quotas(targets: DataFrame, blocks_per_source: int) -> DataFrame:
    """``targets`` with ``quota``: words each source gets, a whole number of equal blocks.

    Sainte-Lague: block k + 1 of a source has the quotient target / (2k + 1), and the highest
    quotients win. There are ``blocks_per_source`` blocks for each source on average.
    """
    everything = Window.partitionBy()
    total, count = F.sum("target").over(everything), F.count(F.lit(1)).over(everything)
    block = F.greatest(F.round(total / (count * blocks_per_source)), F.lit(1)).cast("bigint")
    sized = targets.withColumns({"block": block, "blocks": F.round(total / block).cast("bigint")})
    # No source can win more than its exact share plus a part in a thousand and one block.
    most = F.ceil(F.col("target") / F.col("block") * 1.001).cast("int") + 1
    claims = sized.select(
        "source", "blocks", F.explode(F.sequence(F.lit(0), most)).alias("k"), "target"
    ).withColumn("quotient", F.col("target") / (2 * F.col("k") + 1))
    ranked = claims.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("quotient"), F.col("source").asc_nulls_last(), "k"))
    )
    won = ranked.where("rank <= blocks").groupBy("source").agg(F.count(F.lit(1)).alias("seats"))
    joined = sized.join(won.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.select(
        "source", "source_size", "weight", "target", (F.coalesce("seats", F.lit(0)) * F.col("block")).alias("quota")
    )


def mix(
    docs: DataFrame,
    weight: Column,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = 0,
    max_repeats: int = 3,
    blocks_per_source: int = 1000,
    shards: int = 256,
) -> DataFrame:
    """How many words a training mix takes of every document.

    Gives (key, source, size, source_size, target, taken). ``weight`` is a column over
    ``source`` and ``place``, the source's place in code-point order from 0, null last. Each
    source's documents form a line in seeded order; the mix takes the line as often as the
    source's quota of blocks holds it, and the rest from its start. The line is laid in
    shards, each of which starts where the last one ends, so no task sees a whole source.

    A null or empty text has size 0 and is taken 0 times; a null source is a source;
    repeated rows each count; an empty table gives no rows. The same seed gives the same mix.
    """
    order = F.xxhash64(F.lit(seed), F.col(key))
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.select(
        F.col(key).alias("key"),
        F.col(source).cast("string").alias("source"),
        size.alias("size"),
        order.alias("order"),
        F.pmod(F.shiftright(order, 20), F.lit(shards)).cast("int").alias("shard"),
    )
    sized = staged(sized, "document-sizes")

    laid = sized.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    sources = laid.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    placed = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    quotas = block_quotas(target_sizes(placed.withColumn("weight", weight), max_repeats), blocks_per_source)
    before = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = laid.select("source", "shard", F.coalesce(F.sum("shard_size").over(before), F.lit(0)).alias("shard_start"))
    lots = starts.join(quotas.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    lots = lots.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_start", "source_size", "target", "quota")

    within = Window.partitionBy("source", "shard").orderBy("order", "key", "size")
    start = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rows = sized.withColumn("start", start).join(
        lots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))
    )
    quota = F.least("quota", F.col("source_size") * max_repeats)
    whole = F.coalesce(F.floor(F.try_divide(quota, F.col("source_size"))), F.lit(0))
    rest = quota - whole * F.col("source_size")
    at = F.col("shard_start") + F.col("start")
    taken = whole * F.col("size") + F.greatest(F.least(at + F.col("size"), rest) - at, F.lit(0))
    return rows.select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", taken.cast("bigint").alias("taken")
    )


def cycling_weight() -> Column:
    """Weights 1, 2, 3, 1, 2, 3, ... by the source's place."""
    return F.pmod(F.col("place"), F.lit(3)) + 1


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix(table(spark, root, "documents"), cycling_weight()).drop("source")


def take_mix(docs: DataFrame) -> DataFrame:
    """The ``docs`` that the mix takes words of, with ``taken``: how many, repeats counted.

    The words taken are in proportion to the sources' targets. Documents without words go, as do those
    with a null ``doc_id``, as nothing could name them.
    """
    into = free_name(docs, "taken")
    mixed = mix(docs.where("doc_id IS NOT NULL"), cycling_weight()).groupBy("doc_id").agg(F.max("taken").alias(into))
    return docs.join(mixed.where(F.col(into) > 0), "doc_id").select(*docs.columns, into)
