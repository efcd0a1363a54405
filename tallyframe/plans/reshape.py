"""The reshaping steps of the cleaning jobs, each applied on its own to a stage table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import reshape as ops
from tallyframe.schema import TOTAL_ROW_LABEL
from tallyframe.sources.tables import read_table


def rename_columns(spark: SparkSession, root: str) -> DataFrame:
    """Parsed detail with its Portuguese header names turned canonical."""
    return ops.rename_columns(read_table(spark, root, "parsed_detail"))


def unpivot_months(spark: SparkSession, root: str) -> DataFrame:
    """Parsed detail as (ids, month, volume) rows, twelve per input row."""
    return ops.unpivot_months(ops.rename_columns(read_table(spark, root, "parsed_detail")))


def unpivot_years(spark: SparkSession, root: str) -> DataFrame:
    """Displayed totals as (source, month, year, volume) rows, one per year column."""
    return ops.unpivot_years(read_table(spark, root, "parsed_totals"))


def fill_missing_totals(spark: SparkSession, root: str) -> DataFrame:
    """Displayed totals as rows with missing cells counted as zero."""
    return ops.fill_missing_totals(ops.unpivot_years(read_table(spark, root, "parsed_totals")))


def label_totals(spark: SparkSession, root: str) -> DataFrame:
    """Displayed total rows marked as all states, all products, in cubic metres."""
    totals = read_table(spark, root, "parsed_totals").select("source", "month")
    return ops.label_totals(totals)


def drop_total_rows(
    spark: SparkSession, root: str, label: str = TOTAL_ROW_LABEL, ignore_case: bool = False
) -> DataFrame:
    """Displayed totals without the year-total row."""
    return ops.drop_total_rows(read_table(spark, root, "parsed_totals"), label, ignore_case)


# DuckDB statements of the same steps, used by the test suite.
RENAME_COLUMNS_SQL = """
SELECT source, combustivel AS product, ano AS year, regiao AS region, estado AS uf, unidade AS unit,
       COLUMNS('^m[0-9]+$'), total
FROM parsed_detail
"""

UNPIVOT_MONTHS_SQL = """
SELECT source, combustivel AS product, ano AS year, regiao AS region, estado AS uf, unidade AS unit, month, volume
FROM parsed_detail UNPIVOT INCLUDE NULLS (volume FOR month IN (
    m01 AS 'Jan', m02 AS 'Fev', m03 AS 'Mar', m04 AS 'Abr', m05 AS 'Mai', m06 AS 'Jun',
    m07 AS 'Jul', m08 AS 'Ago', m09 AS 'Set', m10 AS 'Out', m11 AS 'Nov', m12 AS 'Dez'))
"""

UNPIVOT_YEARS_SQL = """
SELECT source, month, name[2:] AS year, volume
FROM parsed_totals UNPIVOT INCLUDE NULLS (volume FOR name IN (COLUMNS('^y[0-9]+$')))
"""
