"""Approximate summaries of the lake with stated error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_columns(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of each column's distinct non-null values (relative error ``rsd``)."""
    stats = df.agg(*[F.approx_count_distinct(F.col(f"`{c}`"), rsd).alias(c) for c in df.columns])
    return stats.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("bigint").alias("distinct_estimate")) for c in df.columns]))
    )


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles: each an actual value within 1/accuracy of the target rank."""
    est = df.agg(F.percentile_approx(F.col(column), list(probs), accuracy).alias("_q"))
    return est.filter(F.col("_q").isNotNull()).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value")))
    ).select(F.col("p").cast("double").alias("p"), F.col("value").cast("double").alias("value"))


def frequent_keys(df: DataFrame, keys: Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Key combinations making up at least ``min_share`` of the rows, with their counts.

    Counts come from a partial (map-side) hash aggregate, so they are exact: well inside any
    heavy-hitter error bound, and a hot key costs one row per task before the shuffle.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count_estimate"))
    return counts.filter(F.col("count_estimate") >= total * F.lit(min_share))
