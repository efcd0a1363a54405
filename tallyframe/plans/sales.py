"""Reports over the published table of a data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import sales as ops
from tallyframe.sources.tables import read_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "published_sales")


def product_month_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.product_month_totals(_sales(spark, root))


def volume_rollup(spark: SparkSession, root: str) -> DataFrame:
    return ops.volume_rollup(_sales(spark, root))


def state_year_totals(spark: SparkSession, root: str) -> DataFrame:
    return ops.state_year_totals(_sales(spark, root))


def year_over_year_growth(spark: SparkSession, root: str) -> DataFrame:
    return ops.year_over_year_growth(_sales(spark, root))


def rolling_12m_volume(spark: SparkSession, root: str) -> DataFrame:
    return ops.rolling_12m_volume(_sales(spark, root))


def top_states_per_product(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return ops.top_states_per_product(_sales(spark, root), k)


def state_share(spark: SparkSession, root: str) -> DataFrame:
    return ops.state_share(_sales(spark, root))


def missing_months(spark: SparkSession, root: str) -> DataFrame:
    return ops.missing_months(_sales(spark, root))


def partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    return ops.partition_inventory(_sales(spark, root))


def forecast_volume(spark: SparkSession, root: str) -> DataFrame:
    return ops.forecast_volume(_sales(spark, root))


def suspect_volumes(spark: SparkSession, root: str, limit: float = 6) -> DataFrame:
    return ops.suspect_volumes(_sales(spark, root), limit)


# DuckDB statements of the same reports over the delivered tables (views named by table), used
# by the test suite to check the Spark plans.
PRODUCT_MONTH_TOTALS_SQL = """
SELECT product, year_month, SUM(volume::DECIMAL(28,10))::DOUBLE AS volume,
       COUNT(DISTINCT uf) AS states, COUNT(*) AS rows
FROM published_sales GROUP BY product, year_month
"""

VOLUME_ROLLUP_SQL = """
SELECT CASE GROUPING(product, year) WHEN 0 THEN 'product_year' WHEN 1 THEN 'product' ELSE 'all' END AS level,
       product, year, SUM(volume::DECIMAL(28,10))::DOUBLE AS volume
FROM (SELECT product, substr(year_month, 1, 4) AS year, volume FROM published_sales)
GROUP BY ROLLUP (product, year)
"""

STATE_YEAR_TOTALS_SQL = """
SELECT uf, product, substr(year_month, 1, 4) AS year, SUM(volume::DECIMAL(28,10))::DOUBLE AS volume,
       COUNT(DISTINCT CASE WHEN volume IS NOT NULL THEN year_month END) AS months
FROM published_sales WHERE uf IS NOT NULL AND product IS NOT NULL AND year_month IS NOT NULL
GROUP BY ALL
"""

YEAR_OVER_YEAR_GROWTH_SQL = """
WITH m AS (
  SELECT product, year_month, SUM(volume::DECIMAL(28,10))::DOUBLE AS volume,
         CAST(substr(year_month, 1, 4) AS INT) * 12 + CAST(substr(year_month, 6, 2) AS INT) AS idx
  FROM published_sales
  WHERE product IS NOT NULL AND regexp_full_match(year_month, '[0-9]{4}-(0[1-9]|1[0-2])')
  GROUP BY product, year_month)
SELECT a.product, a.year_month, a.volume, b.volume AS previous,
       CASE WHEN b.volume <> 0 THEN (a.volume - b.volume) / b.volume END AS growth
FROM m a LEFT JOIN m b ON a.product = b.product AND b.idx = a.idx - 12
"""

ROLLING_12M_VOLUME_SQL = """
WITH m AS (
  SELECT product, year_month, SUM(volume::DECIMAL(28,10)) AS v,
         CAST(substr(year_month, 1, 4) AS INT) * 12 + CAST(substr(year_month, 6, 2) AS INT) AS idx
  FROM published_sales WHERE product IS NOT NULL AND year_month IS NOT NULL GROUP BY product, year_month)
SELECT a.product, a.year_month, SUM(b.v)::DOUBLE AS volume_12m, COUNT(*)::INT AS months_present
FROM m a JOIN m b ON a.product = b.product AND b.idx BETWEEN a.idx - 11 AND a.idx
GROUP BY a.product, a.year_month
"""

TOP_STATES_PER_PRODUCT_SQL = """
WITH y AS (
  SELECT product, substr(year_month, 1, 4) AS year, uf, SUM(volume::DECIMAL(28,10))::DOUBLE AS volume
  FROM published_sales WHERE product IS NOT NULL AND uf IS NOT NULL AND year_month IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product, year ORDER BY volume DESC NULLS LAST, uf ASC)::INT AS rank FROM y)
SELECT product, year, rank, uf, volume FROM r WHERE rank <= 5
"""

STATE_SHARE_SQL = """
WITH s AS (
  SELECT product, year_month, uf, SUM(volume::DECIMAL(28,10)) AS v FROM published_sales
  WHERE product IS NOT NULL AND uf IS NOT NULL AND year_month IS NOT NULL AND volume IS NOT NULL GROUP BY ALL)
SELECT product, year_month, uf, v::DOUBLE AS volume,
       CASE WHEN SUM(v) OVER (PARTITION BY product, year_month) <> 0
            THEN v::DOUBLE / (SUM(v) OVER (PARTITION BY product, year_month))::DOUBLE END AS share
FROM s
"""

MISSING_MONTHS_SQL = """
WITH p AS (SELECT DISTINCT product, uf, year_month FROM published_sales
           WHERE product IS NOT NULL AND uf IS NOT NULL AND year_month IS NOT NULL),
s AS (SELECT product, uf, MIN(year_month) AS lo, MAX(year_month) AS hi FROM p GROUP BY ALL),
e AS (SELECT product, uf, strftime(d, '%Y-%m') AS year_month FROM s,
      unnest(generate_series(strptime(lo || '-01', '%Y-%m-%d'), strptime(hi || '-01', '%Y-%m-%d'), INTERVAL 1 MONTH)) AS t(d))
SELECT product, uf, year_month FROM e ANTI JOIN p USING (product, uf, year_month)
"""

PARTITION_INVENTORY_SQL = """
SELECT product, year_month, COUNT(*) AS rows, COUNT(*) FILTER (WHERE volume IS NULL) AS null_volumes,
       SUM(volume::DECIMAL(28,10))::DOUBLE AS volume, MAX(created_at) AS created_at
FROM published_sales GROUP BY product, year_month
"""
