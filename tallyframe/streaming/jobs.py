"""Streaming jobs with checkpointed progress.

Stateful work (the winning revision per key, hourly counts, seen workbooks) lives in
Spark's state store under the query's checkpoint, so a restarted query resumes exactly where
it stopped. Sinks are idempotent per micro-batch: results are upserted into partitioned
tables (rewriting only touched partitions) or written to a folder named by the batch id, so
a batch replayed after a failure overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators import pivots as pv
from tallyframe.operators import revisions as rv
from tallyframe.plans.lake import seed_lake
from tallyframe.schema import CANONICAL_SCHEMA, DEFAULT_PIVOT, DETAIL_COLUMNS, PARTITION_KEYS
from tallyframe.session import run_dir
from tallyframe.sources.lake import materialised, read_partitioned, table_exists, upsert_partitions
from tallyframe.sources.tables import read_table

LATEST_SCHEMA = T.StructType(
    [
        T.StructField("product", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("revision_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("revised_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("revisions", T.LongType()),
        T.StructField("upserts", T.LongType()),
        T.StructField("deletes", T.LongType()),
        T.StructField("upsert_volume", T.DoubleType()),
        T.StructField("day", T.StringType()),
    ]
)


def read_stream(spark: SparkSession, root: str, name: str, files_per_batch: int = 100) -> DataFrame:
    """A delivered table read as a stream of its files in the landing folder ``root``
    (``<name>.parquet`` and later deliveries ``<name>*.parquet``), oldest first.

    Each delivery is one file or, as Spark writes tables, a folder of files.
    """
    schema = read_table(spark, root, name).schema
    deliveries = f"{root.rstrip('/')}/{name}*.parquet"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(deliveries)


def run_to_end(query) -> None:
    """Processes everything available, then stops (a scheduled run of a continuous job)."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_revisions_stream(feed: DataFrame) -> DataFrame:
    """Streaming winner per key: a ``max`` over a struct, kept in the state store (update mode)."""
    return rv.winning_revisions(feed)


def upsert_latest(spark: SparkSession, path: str):
    """A ``foreachBatch`` sink that upserts updated winners into a table partitioned like the lake.

    The batch is written first: an upsert uses it several times, and each use would run the
    stateful plan again.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        winners = materialised(batch.select(*LATEST_SCHEMA.names), f"{path}.batches/batch={batch_id}")
        upsert_partitions(spark, path, winners, rv.KEY, PARTITION_KEYS, LATEST_SCHEMA)

    return sink


def latest_revision_per_key(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The winning restatement of every (product, state, month), maintained by a stream."""
    work = work or run_dir(spark, "latest-revision")
    q = (
        latest_revisions_stream(read_stream(spark, root, "volume_revisions"))
        .writeStream.outputMode("update")
        .foreachBatch(upsert_latest(spark, f"{work}/latest"))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return read_partitioned(spark, f"{work}/latest", LATEST_SCHEMA)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
STORES = 32


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB, so it may outgrow the memory.

    Each stateful step has a database for every shuffle partition, and each of them keeps several files
    open on its executor. As they may grow on disk, ``STORES`` of them are enough, or one for each core.
    A query that goes on from a checkpoint keeps the number it began with.
    """
    before = {key: spark.conf.get(key) for key in (STATE_STORE, PARTITIONS)}
    spark.conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set(PARTITIONS, min(int(before[PARTITIONS]), max(STORES, spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def hourly_counts_stream(feed: DataFrame) -> DataFrame:
    """Streaming hourly counts of distinct revisions; redelivered rows are dropped by revision_id."""
    revisions = rv.normalize_revisions(feed).dropDuplicates(["revision_id"])
    return rv.hourly_counts(revisions)


def revision_counts_hourly(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Restatements per UTC hour of revision time, split by operation, emitted incrementally.

    Late rows count whenever they come, so every revision's id stays in the state, on disk.
    """
    work = work or run_dir(spark, "revision-counts")
    path = f"{work}/hourly"

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("day", F.date_format(rv.utc_wall_clock(F.col("window_start")), "yyyy-MM-dd"))
        counts = materialised(rows.select(*HOURLY_SCHEMA.names), f"{work}/batches/batch={batch_id}")
        upsert_partitions(spark, path, counts, ["day", "window_start"], ["day"], HOURLY_SCHEMA)

    counts = hourly_counts_stream(read_stream(spark, root, "volume_revisions"))
    with state_on_disk(spark):
        run_to_end(
            counts.writeStream.outputMode("update")
            .foreachBatch(sink)
            .option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    return read_partitioned(spark, path, HOURLY_SCHEMA).drop("day")


def apply_revisions_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The published table kept current by the restatement stream (upserts and deletes by key).

    A restart with the same ``work`` folder goes on with the table as the last run left it:
    the delivered table is copied only until one copy is complete.
    """
    work = work or run_dir(spark, "apply-revisions")
    lake = f"{work}/published"
    if not table_exists(spark, f"{work}/seeded/_SUCCESS"):
        seed_lake(spark, root, lake)
        spark.range(1).write.mode("overwrite").parquet(f"{work}/seeded")

    def sink(batch: DataFrame, batch_id: int) -> None:
        staged = materialised(batch, f"{work}/winners/batch={batch_id}")
        deletes = staged.filter(F.col("op") != "upsert").select(*rv.KEY)
        upsert_partitions(spark, lake, rv.upsert_rows(staged), rv.KEY, PARTITION_KEYS, CANONICAL_SCHEMA, deleted=deletes)

    q = (
        latest_revisions_stream(read_stream(spark, root, "volume_revisions"))
        .writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return read_partitioned(spark, lake, CANONICAL_SCHEMA)


DETAIL_OUT = ["workbook_id", "sheet", "record_idx", *DETAIL_COLUMNS]


def ingest_batch(spark: SparkSession, root: str, stage: str, pivot_name: str):
    """A ``foreachBatch`` sink decoding the pivot detail of newly seen workbooks.

    Output goes to ``batch=<id>`` folders written in overwrite mode, so a replayed batch
    replaces its own output and never duplicates it. The new ids are written first, as each use
    of the batch would run the stateful plan again, and records are decoded once for both outputs.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        ids = materialised(batch.select("workbook_id").distinct(), f"{stage}/new/batch={batch_id}")

        def of_new(name: str) -> DataFrame:
            return read_table(spark, root, name).join(ids, "workbook_id", "left_semi")

        sources = pv.pick_pivots(of_new("pivot_catalog"), pivot_name).select("workbook_id", "sheet", "cache_id")
        rows = pv.decode_sources(sources, of_new("cache_fields"), of_new("cache_records"))
        decoded = materialised(rows, f"{stage}/decoded/batch={batch_id}")
        bad = pv.bad_caches(decoded)
        materialised(pv.detail_of_sources(sources, decoded, bad), f"{stage}/detail/batch={batch_id}")
        left_out = pv.quarantined_sources(sources, bad).select("workbook_id", "sheet", "reason")
        materialised(left_out, f"{stage}/quarantine/batch={batch_id}")

    return sink


def ingest_new_workbooks(spark: SparkSession, root: str, pivot_name: str = DEFAULT_PIVOT, work: str | None = None) -> DataFrame:
    """Decoded pivot detail of every delivered workbook, each appended exactly once."""
    work = work or run_dir(spark, "ingest")
    stage = f"{work}/parsed"
    new_workbooks = read_stream(spark, root, "workbook_files").select("workbook_id", "arrived_at").dropDuplicates(["workbook_id"])
    q = (
        new_workbooks.writeStream.foreachBatch(ingest_batch(spark, root, stage, pivot_name))
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    detail_schema = pv_detail_schema(spark, root)
    return spark.read.schema(detail_schema).parquet(f"{stage}/detail").select(*DETAIL_OUT)


def pv_detail_schema(spark: SparkSession, root: str) -> T.StructType:
    """Schema of the decoded detail rows (the batch folder column is dropped on read)."""
    fields = [
        T.StructField("workbook_id", T.LongType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("record_idx", T.LongType()),
    ] + [T.StructField(c, T.DoubleType() if c in ("ano", "total") or c.startswith("m") else T.StringType()) for c in DETAIL_COLUMNS]
    return T.StructType(fields)

