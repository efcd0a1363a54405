"""The scalar cleaning rules applied to the delivered tables, one report per rule.

Each report lists the distinct inputs a rule meets in the data next to what the rule makes
of them, which is how the lake's team reviews a rule change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe import functions as fn
from tallyframe.schema import MONTH_NUMBERS, SHORT_MONTHS
from tallyframe.sources.tables import read_table


def missing_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Every pivot-cache cell with its position; missing cells and NaN text become null."""
    records = read_table(spark, root, "cache_records")
    return records.select(
        "workbook_id", "cache_id", "record_idx", F.posexplode("cells").alias("field_idx", "cell")
    ).select(
        "workbook_id",
        "cache_id",
        "record_idx",
        F.col("field_idx").cast("int").alias("field_idx"),
        F.col("cell.t").alias("t"),
        fn.missing_to_null("cell.t", "cell.v").alias("value"),
    )


def normalize_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct detail years as text without the trailing '.0'."""
    years = read_table(spark, root, "parsed_detail").select("ano").distinct()
    return years.select("ano", fn.normalize_year("ano").alias("year"))


def month_number(spark: SparkSession, root: str) -> DataFrame:
    """Distinct month labels of the displayed totals, plus the short names, with their numbers."""
    labels = (
        read_table(spark, root, "parsed_totals")
        .select(F.col("month").alias("label"))
        .unionByName(spark.createDataFrame([(m,) for m in SHORT_MONTHS], "label string"))
        .distinct()
    )
    return labels.select("label", fn.month_number("label").alias("month"))


def clean_product_label(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product labels of the detail and of the restatement feed, cleaned."""
    labels = (
        read_table(spark, root, "parsed_detail")
        .select(F.col("combustivel").alias("label"))
        .unionByName(read_table(spark, root, "volume_revisions").select(F.col("product").alias("label")))
        .distinct()
    )
    return labels.select("label", fn.clean_product_label("label").alias("product"))


def year_month_key(spark: SparkSession, root: str) -> DataFrame:
    """Period keys for each distinct detail year and month column."""
    years = read_table(spark, root, "parsed_detail").select("ano").distinct()
    months = F.inline(
        F.array(*[F.struct(F.lit(lbl).alias("month_label"), F.lit(num).alias("_num")) for lbl, num in zip(SHORT_MONTHS, MONTH_NUMBERS)])
    )
    return years.select("ano", months).select(
        "ano", "month_label", fn.year_month_key(fn.normalize_year("ano"), F.col("_num")).alias("year_month")
    )


def parse_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct period keys of the published table parsed to the first day of the month."""
    keys = read_table(spark, root, "published_sales").select("year_month").distinct()
    return keys.select("year_month", fn.parse_year_month("year_month").alias("month_start"))


def round_precision(spark: SparkSession, root: str, precision: int = 5) -> DataFrame:
    """Distinct published volumes rounded half-to-even to ``precision`` decimals."""
    volumes = read_table(spark, root, "published_sales").select("volume").filter(F.col("volume").isNotNull()).distinct()
    return volumes.select("volume", fn.round_half_even("volume", precision).alias("rounded"))


# DuckDB statements of the same rules over the delivered tables, used by the test suite.
NORMALIZE_YEAR_SQL = """
SELECT DISTINCT ano, regexp_replace(CAST(ano AS VARCHAR), '\\.0$', '') AS year FROM parsed_detail
"""

CLEAN_PRODUCT_LABEL_SQL = """
SELECT label, replace(replace(label, ' (m3)', ''), ' )', ')') AS product
FROM (SELECT combustivel AS label FROM parsed_detail UNION SELECT product FROM volume_revisions)
"""

ROUND_PRECISION_SQL = """
SELECT DISTINCT volume, round_even(volume * 100000.0, 0) / 100000.0 AS rounded
FROM published_sales WHERE volume IS NOT NULL
"""

MISSING_TO_NULL_SQL = """
SELECT workbook_id, cache_id, record_idx, (i - 1)::INT AS field_idx, cells[i].t AS t,
       CASE WHEN cells[i].t <> 'm' AND lower(cells[i].v) <> 'nan' THEN cells[i].v END AS value
FROM (SELECT *, unnest(range(1, len(cells) + 1)) AS i FROM cache_records)
"""
