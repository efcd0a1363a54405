"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from tallyframe.session import run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data root."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to a fresh folder below the cluster's shared folder and reads it back.

    Later steps then start from files that every executor can read, so losing an executor
    repeats no earlier step.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucketed(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` written in as many buckets by ``key`` as the session has shuffle partitions, and read back.

    Joined on ``key``, it stays where it is, and only the other side is shuffled. The catalog knows the
    table just until it has been read; its files lie where those of ``staged`` do.
    """
    spark = df.sparkSession
    label = f"{name}_{uuid4().hex}".replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).option("path", run_dir(spark, name)).saveAsTable(label)
    table = spark.table(label)
    spark.sql(f"DROP TABLE {label}")
    return table


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in ``order`` from 1, as ``name``: sorted in ranges, then shifted by
    the sizes of the ranges before. Only those sizes, one row a partition, meet in one task."""
    placed = staged(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_place", 33)  # the upper bits of the place are the partition's number
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    earlier = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_part", earlier.alias("_offset"))
    inside = F.col("_place") - F.shiftleft(part, 33)
    return placed.join(F.broadcast(offsets), part == F.col("_part")).select(
        *rows.columns, (F.col("_offset") + inside + 1).alias(name)
    )


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def column_function(value: Callable, returns: str) -> Callable:
    """A column function that calls ``value`` for each row, with Arrow batches in between.

    For a struct type ``value`` returns a tuple of its fields.
    """
    kind = T.DataType.fromDDL(returns)
    arrow = to_arrow_type(kind)

    def over(*columns: pa.Array) -> pa.Array:
        return pa.array([value(*row) for row in zip(*(c.to_pylist() for c in columns), strict=True)], arrow)

    # The type hints tell Spark which kind of Arrow function this is.
    over.__annotations__ = {"columns": pa.Array, "return": pa.Array}
    # Else the optimizer may copy the call into each expression and filter that uses its result.
    return F.arrow_udf(over, kind).asNondeterministic()


def expand_rows(df: DataFrame, rows: Callable[..., Iterable[tuple]], schema: str, block: int = 50_000) -> DataFrame:
    """Any number of output rows for each row of ``df``: ``rows`` gives tuples by ``schema``."""
    kind = T.DataType.fromDDL(schema)
    arrow = to_arrow_schema(kind)

    def pack(out: list[tuple]) -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else [()] * len(arrow)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for batch in batches:
            for values in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out.extend(rows(*values))
                if len(out) >= block:
                    yield pack(out)
                    out = []
        yield pack(out)

    return df.mapInArrow(run, kind)
