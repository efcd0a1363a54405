"""Jobs over the restatement feed and the published table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import revisions as rv
from tallyframe.schema import CANONICAL_SCHEMA, PARTITION_KEYS
from tallyframe.session import run_dir
from tallyframe.sources.lake import materialised, read_partitioned, upsert_partitions
from tallyframe.plans.lake import seed_lake
from tallyframe.sources.tables import read_table

DEFAULT_AS_OF = "2024-07-01 00:00:00"


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "volume_revisions")


def late_revisions(spark: SparkSession, root: str, max_delay_hours: float = 24) -> DataFrame:
    return rv.late_revisions(_feed(spark, root), max_delay_hours)


def volume_history(spark: SparkSession, root: str) -> DataFrame:
    return rv.volume_history(_feed(spark, root))


def feed_file_summary(spark: SparkSession, root: str) -> DataFrame:
    return rv.feed_file_summary(_feed(spark, root))


def new_keys_from_revisions(spark: SparkSession, root: str) -> DataFrame:
    return rv.new_keys(rv.winning_revisions(_feed(spark, root)), read_table(spark, root, "published_sales"))


def revision_volume_change(spark: SparkSession, root: str) -> DataFrame:
    return rv.volume_change(rv.winning_revisions(_feed(spark, root)), read_table(spark, root, "published_sales"))


def merge_into_lake(spark: SparkSession, lake_path: str, feed: DataFrame, as_of: str | None = None) -> DataFrame:
    """Applies every revision received up to ``as_of`` (UTC) to the lake table at ``lake_path``.

    Only partitions holding a revised key are rewritten: their rows of revised keys are
    replaced by the upsert winners, deleted keys lose their rows. Returns the table as written.
    """
    if as_of is not None:
        feed = feed.filter(F.col("received_at") <= rv.utc_instant(as_of))
    winners = materialised(rv.winning_revisions(feed), run_dir(spark, "winners"))
    apply_winners(spark, lake_path, winners)
    return read_partitioned(spark, lake_path)


def apply_winners(spark: SparkSession, lake_path: str, winners: DataFrame) -> None:
    """Upserts winning revisions into the lake table by (product, uf, year_month)."""
    deletes = winners.filter(F.col("op") != "upsert").select(*rv.KEY)
    upsert_partitions(spark, lake_path, rv.upsert_rows(winners), rv.KEY, PARTITION_KEYS, CANONICAL_SCHEMA, deleted=deletes)


def merge_revisions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Published table after merging all restatements received up to ``as_of`` (UTC)."""
    lake = run_dir(spark, "merge-revisions") + "/published"
    seed_lake(spark, root, lake)
    return merge_into_lake(spark, lake, _feed(spark, root), as_of)


# DuckDB statements of the same feed reports, used by the test suite.
LATE_REVISIONS_SQL = """
SELECT DISTINCT revision_id, feed_file, revised_at, received_at,
       (epoch_us(received_at) - epoch_us(revised_at)) / 3600000000.0 AS delay_hours
FROM volume_revisions
WHERE (epoch_us(received_at) - epoch_us(revised_at)) / 3600000000.0 > 24
"""

FEED_FILE_SUMMARY_SQL = """
WITH d AS (SELECT feed_file, COUNT(*) AS n FROM (SELECT DISTINCT * FROM volume_revisions) GROUP BY feed_file)
SELECT v.feed_file, COUNT(*) AS rows, COUNT(DISTINCT revision_id) AS revisions, COUNT(*) - ANY_VALUE(d.n) AS repeated,
       COUNT(*) FILTER (WHERE op NOT IN ('upsert', 'delete')) AS bad_op,
       MIN(received_at) AS first_received, MAX(received_at) AS last_received
FROM volume_revisions v JOIN d USING (feed_file) GROUP BY v.feed_file
"""

WINNERS_SQL = """
WITH winners AS (
    SELECT product, uf, year_month, revision_id, volume, op
    FROM (SELECT DISTINCT revision_id, replace(replace(product, ' (m3)', ''), ' )', ')') AS product,
                 upper(trim(uf)) AS uf, year_month, volume, lower(trim(op)) AS op, revised_at FROM volume_revisions)
    QUALIFY row_number() OVER (PARTITION BY product, uf, year_month ORDER BY revised_at DESC, revision_id DESC) = 1
)
"""

NEW_KEYS_FROM_REVISIONS_SQL = f"""{WINNERS_SQL}
SELECT product, uf, year_month, revision_id, volume FROM winners
ANTI JOIN published_sales USING (product, uf, year_month) WHERE op = 'upsert'
"""

REVISION_VOLUME_CHANGE_SQL = f"""{WINNERS_SQL}
SELECT product, uf, year_month, published_volume, op, CASE WHEN op <> 'delete' THEN volume END AS new_volume,
       new_volume - published_volume AS delta
FROM winners JOIN (SELECT product, uf, year_month, fsum(volume) AS published_volume FROM published_sales GROUP BY ALL)
USING (product, uf, year_month)
"""
