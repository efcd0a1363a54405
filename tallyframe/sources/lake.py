"""The lake's stage tables: Hive-partitioned Parquet and per-source CSV files.

Writes are ``REBALANCE``-hinted on their partition keys: adaptive execution then gathers each
partition's rows into few files (one directory per partition, not one file per task per
partition) and splits a hot partition over several tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.schema import CANONICAL_SCHEMA, DEFAULT_MAX_PARTITIONS, PARTITION_KEYS
from tallyframe.session import many_folders, run_dir


class PartitionLimitError(ValueError):
    """A write would touch more partitions than allowed."""


def partition_count(df: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> int:
    """Distinct partition tuples of a batch; a null counts as a value."""
    return df.select(*keys).distinct().count()


def partition_limit_report(
    df: DataFrame, keys: Sequence[str] = PARTITION_KEYS, max_partitions: int = DEFAULT_MAX_PARTITIONS
) -> DataFrame:
    """One row: ``partitions``, ``max_partitions`` and whether a write of ``df`` is ``allowed``."""
    return (
        df.select(*keys)
        .distinct()
        .agg(F.count(F.lit(1)).alias("partitions"))
        .select(
            "partitions",
            F.lit(max_partitions).cast("bigint").alias("max_partitions"),
            (F.col("partitions") <= max_partitions).alias("allowed"),
        )
    )


def check_partition_limit(
    df: DataFrame, keys: Sequence[str] = PARTITION_KEYS, max_partitions: int = DEFAULT_MAX_PARTITIONS
) -> int:
    """Raises ``PartitionLimitError`` before any write when ``df`` spans too many partitions."""
    n = partition_count(df, keys)
    if n > max_partitions:
        raise PartitionLimitError(f"write spans {n} partitions, more than the limit of {max_partitions}")
    return n


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = PARTITION_KEYS,
    overwrite: str = "dynamic",
    max_partitions: int | None = None,
) -> None:
    """Writes ``df`` as Hive-partitioned Parquet under ``path``.

    ``overwrite='dynamic'`` replaces only the partitions present in ``df`` and keeps the
    others; ``'static'`` replaces the whole table; ``'append'`` adds files. When
    ``max_partitions`` is given the write is refused before it starts if it would touch more.
    """
    if max_partitions is not None:
        check_partition_limit(df, keys, max_partitions)
    writer = df.hint("rebalance", *keys).write.partitionBy(*keys)
    if overwrite == "append":
        writer = writer.mode("append")
    else:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", overwrite)
    with many_folders(df.sparkSession):
        writer.parquet(path)


def partition_name(keys: Sequence[str] = PARTITION_KEYS) -> Column:
    """One text for the key values of a partition, null included. A filter on it prunes the scan."""
    return F.concat_ws("\x1f", *[F.coalesce(F.col(k).cast("string"), F.lit("\x1e")) for k in keys])


def partition_names(df: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> list[str]:
    """The partitions that ``df`` has rows for: no more than the table has folders."""
    return sorted(r[0] for r in df.select(partition_name(keys)).distinct().collect())


def write_partitioned_in_chunks(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = PARTITION_KEYS,
    max_partitions: int = DEFAULT_MAX_PARTITIONS,
) -> int:
    """Replaces the partitions present in ``df`` in writes that touch at most ``max_partitions`` each.

    ``df`` should be stable (a written stage table), since it is read once per write. Returns the
    number of writes.
    """
    parts = partition_names(df, keys)
    if len(parts) <= max_partitions:
        write_partitioned(df, path, keys)
        return 1
    chunks = list(batched(parts, max_partitions))
    for chunk in chunks:
        write_partitioned(df.where(partition_name(keys).isin(*chunk)), path, keys)
    return len(chunks)


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType = CANONICAL_SCHEMA
) -> DataFrame:
    """Reads a stage table (one file or a partitioned folder) with its declared schema.

    Partition columns come back with their declared types ('001' stays text) and in the
    schema's column order rather than at the end.
    """
    with many_folders(spark):
        return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_csv_by(df: DataFrame, path: str, by: str = "source", null_value: str = "") -> None:
    """Writes CSV files with a header row, in one folder ``by=<value>`` per value of ``by``.

    A large source is split over several files, so no task writes or reads it alone.

    Text is written exactly: no whitespace trimming, UTF-8, fields with quotes or commas
    quoted with doubled quotes. Missing values are written as ``null_value``. Rewriting a
    value replaces its file and keeps the others.
    """
    (
        df.hint("rebalance", by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def other_header_orders(spark: SparkSession, path: str, names: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """Files whose header has exactly ``names``, but in another order, by that order."""
    words = F.split("value", ",")
    usual = F.lit(",".join(names))
    headers = (
        spark.read.text(path)
        .where((F.col("value") != usual) & (F.array_sort(words) == F.array(*[F.lit(n) for n in sorted(names)])))
        .select("value", "_metadata.file_path")
        .distinct()
        .collect()
    )
    orders: dict[tuple[str, ...], list[str]] = {}
    for header, file in headers:
        orders.setdefault(tuple(header.split(",")), []).append(file_system_path(spark, file))
    return orders


def read_csv_stage(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_column: str | None = "source",
    null_values: Sequence[str] = ("NULL", ""),
) -> DataFrame:
    """Reads stage CSV files with a header, matching columns by name.

    Every column is read as text first. Files that name the schema's columns in another order
    are read by their own order; a file whose header does not name exactly these columns is
    refused with an error naming the file (Spark's header check). Fields with nothing in them
    and the listed ``null_values`` become null; a quoted empty field is an empty text, which is no
    null if ``null_values`` leaves it out. Then numbers are cast with ANSI casts, so text that is not
    a number fails instead of turning into null.
    """
    data_fields = [f for f in schema.fields if f.name != partition_column]
    names = [f.name for f in data_fields]

    def read(order: Sequence[str], paths: str | list[str]) -> DataFrame:
        text_schema = T.StructType([T.StructField(name, T.StringType()) for name in order])
        if partition_column:
            text_schema = text_schema.add(T.StructField(partition_column, T.StringType()))
        return (
            spark.read.schema(text_schema)
            .option("header", True)
            .option("enforceSchema", False)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            # Spark's reader turns this text, which it sees for a missing field, into null.
            .option("nullValue", "\x1e")
            .option("emptyValue", "")
            .option("encoding", "UTF-8")
            .option("basePath", path)
            .csv(paths)
        )

    raw = None
    orders = other_header_orders(spark, path, names)
    if orders:
        files = {file_system_path(spark, r[0]) for r in spark.read.text(path).select("_metadata.file_path").distinct().collect()}
        moved = {file for own in orders.values() for file in own}
        groups = {tuple(names): sorted(files - moved), **orders}
        for order, own in groups.items():
            if own:
                part = read(order, own)
                raw = part if raw is None else raw.unionByName(part)
    else:
        raw = read(names, path)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.name != partition_column and null_values:
            c = F.when(~c.isin(*null_values), c)
        cols.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def materialised(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` to ``path`` and reads it back, so later uses don't compute it again."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of its own below the session's shared folder, read back.

    Joined directly, a side aggregated on the join key shares one shuffle with the join, and adaptive
    execution can't split a hot key of the other side. Written first, it can.
    """
    return materialised(df, run_dir(df.sparkSession, name))


def file_system_path(spark: SparkSession, uri: str) -> str:
    """A file's URI, as ``_metadata.file_path`` gives it, as a path that can be read."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString()


def partition_folders(rows: DataFrame) -> list[str]:
    """The folders that rows of a partitioned table lie in, as paths."""
    folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)
    return [file_system_path(rows.sparkSession, r[0]) for r in rows.select(folder).distinct().collect()]


def upsert_partitions(
    spark: SparkSession,
    path: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str],
    schema: T.StructType,
    deleted: DataFrame | None = None,
) -> None:
    """Replaces rows by key in a partitioned table, rewriting only touched partitions.

    Rows of ``path`` whose ``keys`` appear in ``updates`` (or in ``deleted``) are dropped, the
    update rows are added, and only partitions holding a touched key are rewritten (dynamic
    overwrite). The new partitions are staged first, so the overwrite never reads the files it
    replaces, and rerunning the same upsert gives the same table.

    A dynamic overwrite leaves partitions alone that get no rows. Those that lose all their
    rows are therefore overwritten with an empty file each, several at a time.
    """
    staged = f"{path.rstrip('/')}.__staged"
    touched_keys = updates.select(*keys)
    if deleted is not None:
        touched_keys = touched_keys.unionByName(deleted.select(*keys))
    touched_keys = touched_keys.distinct()
    emptied: list[str] = []
    if table_exists(spark, path):
        name = partition_name(partition_keys)
        # Named in the filter, other partitions are not even listed for the scan.
        touched = partition_names(touched_keys, partition_keys)
        current = read_partitioned(spark, path, schema).where(name.isin(*touched))
        kept = current.join(touched_keys, [current[k].eqNullSafe(touched_keys[k]) for k in keys], "left_anti")
        new_content = materialised(kept.select(*schema.names).unionByName(updates.select(*schema.names)), staged)
        filled = set(partition_names(new_content, partition_keys))
        lost = [part for part in touched if part not in filled]
        emptied = partition_folders(current.where(name.isin(*lost))) if lost else []
    else:
        new_content = materialised(updates.select(*schema.names), staged)
    write_partitioned(new_content, path, partition_keys, "dynamic")
    no_rows = new_content.drop(*partition_keys).limit(0)
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda folder: no_rows.write.mode("overwrite").parquet(folder), emptied))
