"""Plans of joins in which one cache holds most records."""

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import pivots as pv
from tallyframe.operators.deliveries import cache_health

SMALL = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def small_partitions(spark):
    kept = {key: spark.conf.get(key, None) for key in SMALL}
    for key, value in SMALL.items():
        spark.conf.set(key, value)
    yield
    for key, value in kept.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def hot_cache(spark):
    """Fields and records of 20 caches, of which the first has nine tenths of the records."""
    fields = spark.range(20).selectExpr("id AS workbook_id", "1 AS cache_id", "0 AS field_idx", "'COMBUSTÍVEL' AS field_name", "array('GÁS', 'ÓLEO') AS shared_items")
    cache = F.when(F.col("id") % 10 > 0, F.lit(0)).otherwise(F.col("id") / 10 % 20).cast("bigint")
    cells = F.array(F.struct(F.lit("x").alias("t"), (F.col("id") % 2).cast("string").alias("v")))
    records = spark.range(0, 40_000, 1, 16).select(cache.alias("workbook_id"), F.lit(1).alias("cache_id"), F.col("id").alias("record_idx"), cells.alias("cells"))
    return fields, records


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_records_of_a_hot_cache_are_split(spark, small_partitions, hot_cache):
    fields, records = hot_cache
    assert "skew=true" in final_plan(pv.dictionary_decode(fields, records))
    assert "skew=true" in final_plan(pv.decode_records(records, fields))
    sources = fields.selectExpr("workbook_id", "'Plan1' AS sheet", "cache_id")
    decoded = pv.written(pv.decode_sources(sources, fields, records), "decoded")
    detail = pv.detail_of_sources(sources, decoded, pv.bad_caches(decoded))
    assert "skew=true" in final_plan(detail)
    assert detail.count() == 40_000


def test_health_of_caches(hot_cache):
    fields, records = hot_cache
    health = cache_health(fields, records.where("workbook_id <> 3").withColumn("cells", F.when(F.col("workbook_id") == 5, F.array(F.struct(F.lit("x").alias("t"), F.lit("2").alias("v")))).otherwise(F.col("cells"))))
    got = {r.workbook_id: (r.has_records, r.bad_index) for r in health.collect()}
    assert got == {n: (n != 3, n == 5) for n in range(20)}
