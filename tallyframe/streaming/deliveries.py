"""Streams of delivered workbooks: a folder of files taken in, and a lake kept up to date.

Each micro-batch extracts, cleans and reconciles its workbooks as ``pipeline.reconcile_deliveries``
does. What it finds and leaves out lies in folders named by the batch, which a replayed batch overwrites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators.revisions import utc_wall_clock
from tallyframe.plans.lake import open_lake
from tallyframe.plans.pipeline import reader_tables, reconcile_deliveries
from tallyframe.schema import (
    CANONICAL_COLUMNS,
    CANONICAL_SCHEMA,
    DEFAULT_MAX_PARTITIONS,
    DEFAULT_PRECISION,
    DEFAULT_RUN_TS,
    PARTITION_KEYS,
    PUBLISHED_PIVOTS,
)
from tallyframe.session import many_folders, run_dir
from tallyframe.sources.archives import intact_parts, read_archives, workbook_tables
from tallyframe.sources.lake import materialised, partition_name, read_partitioned, table_exists, write_partitioned_in_chunks
from tallyframe.streaming.jobs import read_stream, run_to_end

FILES = "path string, modificationTime timestamp, length bigint, content binary"
FOLDER_ROWS = T.StructType([T.StructField(c, T.StringType()) for c in ("file", "sheet", "pivot_name")] + CANONICAL_SCHEMA.fields)


def ingest_workbook_folder(
    spark: SparkSession,
    folder: str,
    work: str | None = None,
    pivot_names: Sequence[str] = PUBLISHED_PIVOTS,
    run_ts: str = DEFAULT_RUN_TS,
    precision: int = DEFAULT_PRECISION,
    files_per_batch: int | None = None,
    bytes_per_batch: int = 1 << 30,
) -> DataFrame:
    """Clean monthly rows of every source in the ``.xlsx`` files of a folder that adds up to its totals.

    Rows name their file, sheet and pivot. A later run with the same ``work`` folder reads only files
    added since, and returns the rows of all. For each batch, ``work`` holds ``unreadable`` (path,
    reason), and under ``runs`` the sources' ``quarantine`` and ``reconciliation``.

    Workbooks are small and each batch takes a few dozen jobs, however little it holds. Batches are
    therefore measured by their bytes, or by ``files_per_batch`` if that is given.
    """
    work = work or run_dir(spark, "workbook-folder")
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        def place(name: str) -> str:
            return f"{work}/{name}/batch={batch_id}"

        # Numbers tell the files of one batch apart; what leaves the batch has their names instead.
        found = read_archives(batch.select(F.monotonically_increasing_id().alias("workbook_id"), "path", "content"))
        found.write.mode("overwrite").partitionBy("part").parquet(place("parts"))
        parts = intact_parts(spark.read.schema(found.schema).parquet(place("parts")))
        tables = workbook_tables(parts)
        materialised(tables["unreadable"].select("path", "reason"), place("unreadable"))
        name = F.regexp_extract("path", "[^/]+$", 0).alias("file")
        files = materialised(parts.where("part <> 'unreadable'").select("workbook_id", name).distinct(), place("files"))
        sources = reconcile_deliveries(tables, files.select("workbook_id"), place("runs"), pivot_names, run_ts, precision)
        materialised(sources.passing().join(files, "workbook_id").select(*FOLDER_ROWS.names), place("rows"))

    # A stream lists each new file once more, by default in a task of its own.
    with many_folders(spark):
        run_to_end(
            spark.readStream.format("binaryFile")
            .schema(FILES)
            .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
            .option(*limit)
            .load(folder)
            .writeStream.foreachBatch(take_in)
            .option("checkpointLocation", f"{work}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    if not table_exists(spark, f"{work}/rows"):
        return spark.createDataFrame([], FOLDER_ROWS)
    return spark.read.schema(FOLDER_ROWS).parquet(f"{work}/rows").select(*FOLDER_ROWS.names)


def delivery_turns(deliveries: DataFrame) -> DataFrame:
    """Deliveries with ``turn``, a number that grows in order of ``arrived_at``, then ``workbook_id``."""
    return deliveries.orderBy("arrived_at", "workbook_id").withColumn("turn", F.monotonically_increasing_id())


def latest_deliveries(rows: DataFrame, turns: DataFrame) -> DataFrame:
    """The last ``delivery`` that has rows for each ``partition``.

    Spark finds the largest number of a group by hashing, but sorts all rows to find the largest
    struct. So ``rows`` are compared by ``turn``, and ``turns`` gives the delivery of each.
    """
    last = rows.groupBy("partition").agg(F.max("turn").alias("turn"))
    return last.join(turns, "turn").select("partition", "delivery")


def publish_deliveries(
    spark: SparkSession,
    root: str,
    lake: str | None = None,
    work: str | None = None,
    pivot_names: Sequence[str] = PUBLISHED_PIVOTS,
    precision: int = DEFAULT_PRECISION,
    max_partitions: int = DEFAULT_MAX_PARTITIONS,
) -> DataFrame:
    """The published table after every delivered workbook has replaced the partitions that it brings.

    Deliveries count in order of ``arrived_at``, then ``workbook_id``, whatever order they are read in:
    ``work`` remembers which delivery each partition is from, and an older one leaves it alone. The
    ``lake`` is changed in place. Without one, a new one is started from the delivered table; to go on
    after a restart, name both folders.
    """
    work = work or run_dir(spark, "publish-deliveries")
    lake = open_lake(spark, root, lake, max_partitions)
    delivery = F.struct("arrived_at", "workbook_id")
    owners = f"{work}/owners"

    def publish(batch: DataFrame, batch_id: int) -> None:
        def place(name: str) -> str:
            return f"{work}/{name}/batch={batch_id}"

        new = materialised(batch.select("workbook_id", "arrived_at"), place("deliveries"))
        turns = materialised(delivery_turns(new), place("turns"))
        sources = reconcile_deliveries(reader_tables(spark, root), new.select("workbook_id"), place("runs"), pivot_names, precision=precision)
        rows = sources.passing().join(turns, "workbook_id").withColumn("created_at", utc_wall_clock(F.col("arrived_at")))
        rows = materialised(rows.select(partition_name().alias("partition"), delivery.alias("delivery"), "turn", *CANONICAL_COLUMNS), place("rows"))
        latest = latest_deliveries(rows, turns.select("turn", delivery.alias("delivery")))
        if batch_id and table_exists(spark, owners):
            earlier = spark.read.schema(T.StructType([*latest.schema.fields, T.StructField("batch", T.LongType())])).parquet(owners).where(F.col("batch") < batch_id)
            earlier = earlier.groupBy("partition").agg(F.max("delivery").alias("owner"))
            latest = latest.join(earlier, "partition", "left").where("owner IS NULL OR delivery > owner").drop("owner")
        won = materialised(latest, f"{owners}/batch={batch_id}")
        write_partitioned_in_chunks(
            rows.join(won, ["partition", "delivery"], "left_semi").select(*CANONICAL_COLUMNS), lake, PARTITION_KEYS, max_partitions
        )

    run_to_end(
        read_stream(spark, root, "workbook_files")
        .select("workbook_id", "arrived_at")
        .dropDuplicates(["workbook_id"])
        .writeStream.foreachBatch(publish)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    return read_partitioned(spark, lake)
