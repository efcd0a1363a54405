"""Approximate summaries over the delivered tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import approx as ap
from tallyframe.schema import CANONICAL_COLUMNS
from tallyframe.sources.tables import read_table

QUANTILE_PROBS = [0.05, 0.25, 0.5, 0.75, 0.95]


def approx_distinct_columns(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_distinct_columns(read_table(spark, root, "published_sales").select(*CANONICAL_COLUMNS))


def approx_quantiles_volume(spark: SparkSession, root: str) -> DataFrame:
    return ap.approx_quantiles(read_table(spark, root, "published_sales"), "volume", QUANTILE_PROBS)


def approx_frequent_keys(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    return ap.frequent_keys(read_table(spark, root, "volume_revisions"), ["product", "uf"], min_share)
