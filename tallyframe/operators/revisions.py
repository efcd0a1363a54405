"""The restatement feed: normalised keys, the winning revision per key, and merging.

The winner of a key is the revision with the latest ``revised_at``, ties to the larger
``revision_id``: a ``max`` over a struct, which aggregates partially before the shuffle, so a
hot key (recent months are revised far more often) never gathers its rows in one task.
Redelivered copies of a revision cannot change a maximum; counts deduplicate explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import clean_product_label, exact_sum
from tallyframe.schema import TOTALS_UNIT

KEY = ["product", "uf", "year_month"]


def normalize_revisions(feed: DataFrame) -> DataFrame:
    """Revision keys as the lake spells them: product label cleaned, state trimmed and upper
    case; the operation trimmed and lower case."""
    return feed.withColumns(
        {
            "product": clean_product_label("product"),
            "uf": F.upper(F.trim(F.col("uf"))),
            "op": F.lower(F.trim(F.col("op"))),
        }
    )


def distinct_revisions(feed: DataFrame) -> DataFrame:
    """One row per revision_id (redelivered rows are identical copies)."""
    return feed.dropDuplicates(["revision_id"])


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp as its UTC wall-clock time (TIMESTAMP_NTZ), whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_instant(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` wall-clock time read as UTC, whatever the session time zone."""
    return F.lit(text.strip().replace(" ", "T") + "Z").cast("timestamp")


def winning_revisions(feed: DataFrame) -> DataFrame:
    """One row per normalised key with its winning revision."""
    best = F.max(F.struct("revised_at", "revision_id", "op", "volume", "received_at")).alias("_w")
    return (
        normalize_revisions(feed)
        .groupBy(*KEY)
        .agg(best)
        .select(*KEY, "_w.revision_id", "_w.op", "_w.volume", "_w.revised_at", "_w.received_at")
    )


def upsert_rows(winners: DataFrame) -> DataFrame:
    """Canonical lake rows of the winners whose operation is an upsert."""
    return winners.filter(F.col("op") == "upsert").select(
        "year_month",
        "uf",
        "product",
        F.lit(TOTALS_UNIT).alias("unit"),
        F.col("volume").cast("double").alias("volume"),
        utc_wall_clock(F.col("revised_at")).alias("created_at"),
    )


def volume_history(feed: DataFrame) -> DataFrame:
    """Every version of a restated figure, with the time span in which it held.

    Consecutive revisions of a key that say the same form one version. Windows hold one row
    per revision time of a key.
    """
    latest = F.max_by(F.struct("op", "volume"), "revision_id").alias("said")
    moments = normalize_revisions(feed).groupBy(*KEY, "revised_at").agg(latest)
    by_time = Window.partitionBy(*KEY).orderBy("revised_at")
    told = moments.select(*KEY, "revised_at", "said.*")
    changed = ~(F.col("op").eqNullSafe(F.lag("op").over(by_time)) & F.col("volume").eqNullSafe(F.lag("volume").over(by_time)))
    first = F.row_number().over(by_time) == 1
    versions = (
        told.withColumn("_new", (first | changed).cast("int"))
        .withColumn("version", F.sum("_new").over(by_time).cast("int"))
        .groupBy(*KEY, "version")
        .agg(F.first("op").alias("op"), F.first("volume").alias("volume"), F.min("revised_at").alias("valid_from"), F.count(F.lit(1)).alias("revisions"))
    )
    until = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version"))
    return versions.select(*KEY, "version", "op", "volume", "valid_from", until.alias("valid_to"), "revisions")


def late_revisions(feed: DataFrame, max_delay_hours: float = 24) -> DataFrame:
    """Revisions received more than ``max_delay_hours`` after they were made."""
    delay = (F.unix_micros("received_at") - F.unix_micros("revised_at")) / F.lit(3_600_000_000.0)
    return (
        distinct_revisions(feed)
        .withColumn("delay_hours", delay)
        .filter(F.col("delay_hours") > F.lit(float(max_delay_hours)))
        .select("revision_id", "feed_file", "revised_at", "received_at", "delay_hours")
    )


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """Per feed file: rows, distinct revisions, redelivered rows, odd operations, arrival span.

    Repeated rows are counted with a two-level aggregation (rows grouped by every column,
    nulls equal), which stays partial-aggregated at both levels.
    """
    per_row = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_row.groupBy("feed_file").agg((F.sum("_n") - F.count(F.lit(1))).alias("repeated"))
    main = feed.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("revision_id").alias("revisions"),
        F.count_if(~F.col("op").isin("upsert", "delete")).alias("bad_op"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return main.join(repeated, "feed_file").select(
        "feed_file", "rows", "revisions", "repeated", "bad_op", "first_received", "last_received"
    )


def new_keys(winners: DataFrame, published: DataFrame) -> DataFrame:
    """Upsert winners whose key the published table does not have."""
    return (
        winners.filter(F.col("op") == "upsert")
        .join(published.select(*KEY), KEY, "left_anti")
        .select(*KEY, "revision_id", "volume")
    )


def volume_change(winners: DataFrame, published: DataFrame) -> DataFrame:
    """Published volume of each revised, published key against its winning volume."""
    per_key = published.groupBy(*KEY).agg(exact_sum("volume").alias("published_volume"))
    new_volume = F.when(F.col("op") == "upsert", F.col("volume"))
    return winners.join(per_key, KEY, "inner").select(
        *KEY,
        "published_volume",
        "op",
        new_volume.alias("new_volume"),
        (new_volume - F.col("published_volume")).alias("delta"),
    )


def hourly_counts(revisions: DataFrame) -> DataFrame:
    """Revisions per whole UTC hour of ``revised_at``: total, upserts, deletes, upsert volume.

    Expects one row per revision_id (deduplicated) with a normalised ``op``.
    """
    return (
        revisions.groupBy(F.window("revised_at", "1 hour").start.alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("revisions"),
            F.count_if(F.col("op") == "upsert").alias("upserts"),
            F.count_if(F.col("op") == "delete").alias("deletes"),
            F.coalesce(exact_sum(F.when(F.col("op") == "upsert", F.col("volume"))), F.lit(0.0)).alias("upsert_volume"),
        )
    )
