"""Exact ranks, order statistics and top-k without gathering a column into one task.

Values are first reduced to value counts (so a hot value is one row), cut into ranges by
approximate quantile boundaries, and ranked with two small windows: one over the ranges of
a group (bounded by the number of ranges) and one inside a range (bounded by its distinct
values). The result is exact; only the work split uses approximation.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def value_ranks(
    df: DataFrame, value: str, groups: Sequence[str] = (), ranges: int | None = None, weight: str | None = None
) -> DataFrame:
    """Per group and distinct non-null value: ``_count``, ``_before`` (rows with a smaller
    value in the group) and ``_n`` (the group's rows).

    ``weight`` is a column that says how many rows a row stands for. There are as many
    ``ranges`` as the session has shuffle partitions, unless told otherwise.
    """
    ranges = ranges or max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(rows.alias("_count"))
    cuts = F.percentile_approx(value, [i / ranges for i in range(1, ranges)], 1000)
    if groups:
        bounded = counts.join(counts.groupBy(*groups).agg(cuts.alias("_bounds")), list(groups))
    else:
        bounded = counts.withColumn("_bounds", counts.agg(cuts).scalar())
    bucketed = bounded.select(
        *groups, value, "_count", F.size(F.filter("_bounds", lambda b: b < F.col(value))).alias("_range")
    )
    per_range = bucketed.groupBy(*groups, "_range").agg(F.sum("_count").alias("_rc"))
    ordered = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *groups,
        "_range",
        F.coalesce(F.sum("_rc").over(ordered), F.lit(0)).alias("_offset"),
        F.sum("_rc").over(Window.partitionBy(*groups)).alias("_n"),
    )
    inside = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_offset") + F.coalesce(F.sum("_count").over(inside), F.lit(0))
    return bucketed.join(offsets, [*groups, "_range"]).select(*groups, value, "_count", before.alias("_before"), "_n")


def average_rank(before: str = "_before", count: str = "_count") -> Column:
    """1-based rank with ties sharing their average rank."""
    return F.col(before) + (F.col(count) + 1) / 2.0


def exact_quantiles(
    df: DataFrame, value: str, probs: Sequence[float], groups: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Quantiles by linear interpolation between order statistics at 0-based position p·(n−1).

    One row per group and probability: ``(groups..., p, value)``. Groups without values give
    no rows.
    """
    ranked = value_ranks(df, value, groups, weight=weight)

    def holds(position: Column) -> Column:
        return (position >= F.col("_before")) & (position < F.col("_before") + F.col("_count"))

    # Only values at a wanted position are looked at more closely.
    positions = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    ranked = ranked.where(reduce(or_, [holds(F.floor(at)) | holds(F.ceil(at)) for at in positions]))
    targets = F.transform(
        F.array(*[F.lit(float(p)) for p in probs]),
        lambda p: F.struct(
            p.alias("p"),
            (p * (F.col("_n") - 1)).alias("pos"),
            F.floor(p * (F.col("_n") - 1)).alias("lo"),
            F.ceil(p * (F.col("_n") - 1)).alias("hi"),
        ),
    )
    hits = ranked.select(*groups, value, "_count", "_before", F.explode(targets).alias("t"))
    in_lo, in_hi = holds(F.col("t.lo")), holds(F.col("t.hi"))
    hits = hits.filter(in_lo | in_hi)
    agg = hits.groupBy(*groups, F.col("t.p").alias("p"), F.col("t.pos").alias("_pos"), F.col("t.lo").alias("_lo")).agg(
        F.max(F.when(in_lo, F.col(value))).alias("_vlo"), F.max(F.when(in_hi, F.col(value))).alias("_vhi")
    )
    return agg.select(
        *groups,
        "p",
        (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * (F.col("_pos") - F.col("_lo"))).alias("value"),
    )


def top_k(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, tiebreak: Sequence[str], salt: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, as ``rank`` 1..k.

    Two-level: a top-k inside each (group, hash-salt) slice, then across the slices'
    survivors, so a group with many rows never sorts in one task.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*tiebreak), F.lit(salt)))
    local = Window.partitionBy(*groups, "_slice").orderBy(*order)
    survivors = sliced.withColumn("_lr", F.row_number().over(local)).filter(F.col("_lr") <= k)
    final = Window.partitionBy(*groups).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k).drop("_slice", "_lr")
