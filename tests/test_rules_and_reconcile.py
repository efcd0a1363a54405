"""Scalar rules, reshaping and the reconciliation gate on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe import functions as fn
from tallyframe.operators.reshape import clean_detail_rows, clean_totals_rows, drop_total_rows, enforce_schema
from tallyframe.schema import CANONICAL_SCHEMA, PARSED_DETAIL_SCHEMA


def test_month_number_exact_match(spark):
    df = spark.createDataFrame([("Jan",), ("Março",), ("Dezembro",), ("janeiro",), ("Total do ano",), (None,)], "m string")
    got = dict(df.select("m", fn.month_number("m").alias("n")).collect())
    assert got == {"Jan": "01", "Março": "03", "Dezembro": "12", "janeiro": None, "Total do ano": None, None: None}


def test_clean_product_label_is_idempotent(spark):
    df = spark.createDataFrame([("ÓLEO LEVE S-15 (m3)",), ("ÓLEO LEVE (OUTROS )",), ("A  (m3) (m3)",), (None,)], "p string")
    once = df.select(fn.clean_product_label("p").alias("p"))
    twice = once.select(fn.clean_product_label("p").alias("p"))
    assert once.collect() == twice.collect()
    assert [r.p for r in once.collect()] == ["ÓLEO LEVE S-15", "ÓLEO LEVE (OUTROS)", "A ", None]


def test_round_half_even_on_binary_value(spark):
    df = spark.createDataFrame([(1.015,), (2.5,), (3.5,), (-2.5,)], "x double")
    got = [r[0] for r in df.select(fn.round_half_even("x", 2)).collect()]
    assert got[0] == 1.01
    assert [r[0] for r in df.select(fn.round_half_even("x", 0)).collect()][1:] == [2.0, 4.0, -2.0]


def test_parse_year_month_fails_on_malformed_key(spark):
    ok = spark.createDataFrame([("2015-01",), (None,)], "k string").select(fn.parse_year_month("k")).collect()
    assert ok[0][0] == dt.date(2015, 1, 1) and ok[1][0] is None
    with pytest.raises(Exception):
        spark.createDataFrame([("2015-13",)], "k string").select(fn.parse_year_month("k")).collect()


def test_exact_sum_does_not_depend_on_partitioning(spark):
    values = [(0.1 * i + 1e6,) for i in range(2000)]
    df = spark.createDataFrame(values, "v double")
    sums = {df.repartition(n).agg(fn.exact_sum("v")).collect()[0][0] for n in (1, 3, 16)}
    assert len(sums) == 1


def _detail(spark, rows):
    return spark.createDataFrame(rows, PARSED_DETAIL_SCHEMA)


def test_clean_detail_keeps_nulls_zeros_and_repeats(spark):
    months = [1.0] * 11 + [None]
    rows = [
        ("s1", "GASOLINA (m3)", 2015.0, "R", "UF1", "m3", *months, 11.0),
        ("s1", "GASOLINA (m3)", 2015.0, "R", "UF1", "m3", *months, 11.0),
        ("s1", "ÓLEO (OUTROS )", None, "R", "UF2", "m3", *([0.0] * 12), 0.0),
    ]
    out = clean_detail_rows(_detail(spark, rows), "2023-03-01 08:30:00").collect()
    assert len(out) == 36
    assert {r.product for r in out} == {"GASOLINA", "ÓLEO (OUTROS)"}
    assert sum(1 for r in out if r.volume is None) == 2
    assert {r.year_month for r in out if r.uf == "UF2"} == {None}
    assert {r.year_month for r in out if r.uf == "UF1"} == {f"2015-{m:02d}" for m in range(1, 13)}
    assert {r.created_at for r in out} == {dt.datetime(2023, 3, 1, 8, 30)}


def test_clean_totals_only_shown_years_and_zero_fill(spark):
    schema = "source string, month string, y2014 double, y2015 double"
    totals = spark.createDataFrame(
        [("s1", "Janeiro", None, 5.0), ("s1", "Fevereiro", None, None), ("s1", "Total do ano", None, 5.0)], schema
    )
    out = clean_totals_rows(totals).collect()
    assert sorted((r.year_month, r.volume) for r in out if r.year_month) == [("2015-01", 5.0), ("2015-02", 0.0)]
    assert sum(1 for r in out if r.year_month is None) == 1
    assert {(r.uf, r.product, r.unit) for r in out} == {("TODAS", "TODOS", "m3")}


def test_drop_total_rows_by_exact_label(spark):
    df = spark.createDataFrame([("Total do Ano",), ("Total do ano",), (None,), ("Janeiro",)], "month string")
    assert drop_total_rows(df).count() == 3
    assert drop_total_rows(df, ignore_case=True).count() == 2


def test_enforce_schema_casts_and_refuses_text(spark):
    raw = spark.createDataFrame([("x", "2015-01", "UF", "P", "m3", "1000.0", dt.datetime(2024, 1, 1))],
                                "region string, year_month string, uf string, product string, unit string, volume string, created_at timestamp_ntz")
    out = enforce_schema(raw, CANONICAL_SCHEMA)
    assert out.columns == CANONICAL_SCHEMA.names and out.collect()[0].volume == 1000.0
    bad = raw.withColumn("volume", F.lit("mil"))
    with pytest.raises(Exception):
        enforce_schema(bad, CANONICAL_SCHEMA).collect()


def _sums(spark, rows):
    return spark.createDataFrame(rows, "source string, year_month string, volume double")
