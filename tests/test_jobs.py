"""Results of whole jobs and profile sections over small tables that the tests build."""

import datetime as dt
import os

import pytest

from tallyframe.operators import approx
from tallyframe.operators.deliveries import delivery_restatements
from tallyframe.operators.reshape import WideLayout, clean_detail_rows
from tallyframe.operators.revisions import volume_history
from tallyframe.operators.sales import forecast_volume
from tallyframe.plans import  revisions, workbooks
from tallyframe.schema import CANONICAL_SCHEMA, PARSED_DETAIL_SCHEMA
from tallyframe.sources import lake
from tallyframe.streaming import jobs as streams

LOADED = dt.datetime(2024, 1, 2, 3, 4)
FEED = "revision_id bigint, product string, uf string, year_month string, volume double, op string, revised_at timestamp, received_at timestamp, feed_file string"
RECORD = "workbook_id bigint, cache_id int, record_idx bigint, cells array<struct<t:string,v:string>>"
FIELD = "workbook_id bigint, cache_id int, field_idx int, field_name string, shared_items array<string>"
CATALOG = "workbook_id bigint, sheet string, pivot_name string, cache_id int, location_ref string, first_header_row int, first_data_row int, first_data_col int"


def revision(number, product, uf, month, volume, op):
    at = dt.datetime(2024, 2, 1) + dt.timedelta(hours=number)
    return (number, product, uf, month, volume, op, at, at, "feed")


def put(spark, root, name, rows, schema, mode="overwrite"):
    """A delivered table, with the single file that a delivery has."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode(mode).parquet(f"{root}/{name}.parquet")


def published(df):
    return sorted((r.product, r.uf, r.year_month, r.volume) for r in df.collect())


SALES = [("2020-01", "SP", "ÁLCOOL (OUTROS)", "m3", 1.0, LOADED), ("2020-01", "RJ", "ÓLEO", "m3", 2.0, LOADED), ("2020-02", "RJ", "ÓLEO", "m3", 3.0, LOADED)]
EMPTYING = [revision(1, "ÁLCOOL (OUTROS)", "SP", "2020-01", None, "delete"), revision(2, "ÓLEO", "RJ", "2020-02", 9.0, "upsert")]
AFTER = [("ÓLEO", "RJ", "2020-01", 2.0), ("ÓLEO", "RJ", "2020-02", 9.0)]


def test_merge_removes_a_partition_that_loses_all_rows(spark, tmp_path):
    path = str(tmp_path / "lake")
    lake.write_partitioned(spark.createDataFrame(SALES, CANONICAL_SCHEMA), path, overwrite="static")
    feed = spark.createDataFrame(EMPTYING, FEED)
    assert published(revisions.merge_into_lake(spark, path, feed)) == AFTER
    assert published(revisions.merge_into_lake(spark, path, feed)) == AFTER


def test_revision_stream_goes_on_after_a_restart(spark, tmp_path):
    root, work = str(tmp_path / "in"), str(tmp_path / "work")
    put(spark, root, "published_sales", SALES, CANONICAL_SCHEMA)
    # Files right in the landing folder are what the stream reads.
    feed = tmp_path / "in" / "volume_revisions.parquet"
    spark.createDataFrame(EMPTYING, FEED).toPandas().to_parquet(feed, coerce_timestamps="us")
    for _ in range(2):
        assert published(streams.apply_revisions_stream(spark, root, work)) == AFTER
    later = [revision(3, "ÓLEO", "RJ", "2020-01", None, "delete"), revision(4, "ÓLEO", "MG", "2020-02", 5.0, "upsert")]
    spark.createDataFrame(later, FEED).toPandas().to_parquet(tmp_path / "in" / "volume_revisions-2.parquet", coerce_timestamps="us")
    want = [("ÓLEO", "MG", "2020-02", 5.0), ("ÓLEO", "RJ", "2020-02", 9.0)]
    assert published(streams.apply_revisions_stream(spark, root, work)) == want


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    names = [n for n in PARSED_DETAIL_SCHEMA.names if n != "source"]
    rows = [("a", "ÓLEO", 2015.0, "N", "UF", "m3", *map(float, range(12)), 66.0), ("b c", "GÁS", 2016.0, "S", "UF", "m3", *[1.0] * 12, 12.0)]
    df = spark.createDataFrame(rows, PARSED_DETAIL_SCHEMA)
    path = str(tmp_path / "csv")
    lake.write_csv_by(df.where("source = 'a'"), path)
    lake.write_csv_by(df.where("source = 'b c'").select("source", *reversed(names)), path)
    assert sorted(lake.read_csv_stage(spark, path, PARSED_DETAIL_SCHEMA).collect()) == sorted(df.collect())


def workbook_root(spark, tmp_path):
    root = str(tmp_path / "books")
    put(spark, root, "workbook_files", [(1,), (2,), (3,)], "workbook_id bigint")
    pivots = [(b, "Plan1", "Tabela dinâmica1", 1, "A1:C4", 0, 1, 1) for b in (1, 2)]
    put(spark, root, "pivot_catalog", pivots, CATALOG)
    put(spark, root, "cache_fields", [(b, 1, i, n, items) for b in (1, 2) for i, (n, items) in enumerate([("COMBUSTÍVEL", ["GÁS"]), ("ANO", None)])], FIELD)
    put(spark, root, "cache_records", [(1, 1, 0, [("x", "0"), ("n", "2015")]), (2, 1, 0, [("x", "5"), ("n", "2015")])], RECORD)
    return root


def test_extraction_reports_what_it_leaves_out(spark, tmp_path):
    root, stage = workbook_root(spark, tmp_path), str(tmp_path / "stage")
    (row,) = workbooks.extract_pivot_detail(spark, root, stage_path=stage).collect()
    assert (row.workbook_id, row.combustivel, row.ano) == (1, "GÁS", 2015.0)
    assert [tuple(r) for r in spark.read.parquet(f"{stage}.quarantine").collect()] == [(2, "Plan1", "bad_index")]
    assert [r.workbook_id for r in spark.read.parquet(f"{stage}.missing").collect()] == [3]


def test_lookup_reports_missing_pivots(spark, tmp_path):
    root, report = workbook_root(spark, tmp_path), str(tmp_path / "report")
    found = {r.workbook_id: r.found for r in workbooks.pivot_lookup(spark, root, report_path=report).collect()}
    assert found == {1: True, 2: True, 3: False}
    assert [r.workbook_id for r in spark.read.parquet(report).collect()] == [3]


def detail(source, year, volume):
    return (source, "GÁS", float(year), "N", "SP", "m3", volume, *[None] * 11, volume)


def parsed_root(spark, tmp_path):
    root = str(tmp_path / "parsed")
    put(spark, root, "parsed_detail", [detail("a", 2015, 1.0), detail("b", 2015, 2.0)], PARSED_DETAIL_SCHEMA)
    months = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"]
    shown = [(s, m, v if m == "Janeiro" else 0.0) for s, v in (("a", 1.0), ("b", 2.5)) for m in months]
    put(spark, root, "parsed_totals", shown, "source string, month string, y2015 double")
    return root


def test_other_layouts_are_cleaned(spark):
    wide = spark.createDataFrame([("x (m3)", 2020, "A", 1.0, None)], "ITEM string, Y int, PLACE string, P1 double, P2 double")
    layout = WideLayout("ITEM", "Y", "PLACE", {"P1": "01", "P2": "02"}, fixed_unit="t", clean_labels=False, steps=(lambda rows: rows.where("volume IS NOT NULL"),))
    (row,) = clean_detail_rows(wide, keep=(), layout=layout).collect()
    assert (row.year_month, row.uf, row.product, row.unit, row.volume) == ("2020-01", "A", "x (m3)", "t", 1.0)


def test_figures_have_versions(spark):
    steps = [(1, 5.0, "upsert"), (2, 5.0, " UPSERT "), (3, None, "delete"), (4, 5.0, "upsert")]
    rows = [revision(n, "GÁS (m3)", "sp", "2020-01", v, op) for n, v, op in steps]
    rows += [rows[0], (0, *rows[3][1:4], 9.0, *rows[3][5:])]  # a redelivery, and a lower id at the same time
    got = sorted(volume_history(spark.createDataFrame(rows, FEED)).collect(), key=lambda r: r.version)
    assert [(r.product, r.uf, r.op, r.volume, r.revisions) for r in got] == [
        ("GÁS", "SP", "upsert", 5.0, 2), ("GÁS", "SP", "delete", None, 1), ("GÁS", "SP", "upsert", 5.0, 1)
    ]
    assert [r.valid_to for r in got] == [got[1].valid_from, got[2].valid_from, None]


def test_forecast_continues_trend_and_season(spark):
    months = [(y, m) for y in (2020, 2021, 2022) for m in range(1, 13) if (y, m) != (2021, 5)]
    volume = lambda y, m: 2.0 * (12 * y + m) + 10.0 * (m == 7)
    rows = [(f"{y}-{m:02d}", "SP", "GÁS", "m3", volume(y, m), LOADED) for y, m in months] + [("2020-01", "SP", "NOVO", "m3", 1.0, LOADED)]
    got = {(r["product"], r.year_month): r.forecast for r in forecast_volume(spark.createDataFrame(rows, CANONICAL_SCHEMA)).collect()}
    assert len(got) == 24 and got[("NOVO", "2021-01")] is None
    for m in range(1, 13):
        assert got[("GÁS", f"2023-{m:02d}")] == pytest.approx(volume(2023, m))


def test_restated_figures_are_paired(spark):
    files = spark.createDataFrame([(b, dt.datetime(2024, 1, d)) for b, d in ((1, 1), (2, 2), (3, 3), (3, 3))], "workbook_id bigint, arrived_at timestamp")
    rows = [(1, "A", 1.0), (1, "A", 2.0), (2, "A", 3.0), (3, "A", 4.0), (1, "B", None), (3, "B", 1.0), (3, None, 1.0)]
    detail = spark.createDataFrame([(b, "GÁS", uf, "2020-01", v) for b, uf, v in rows], "workbook_id bigint, product string, uf string, year_month string, volume double")
    got = sorted(tuple(r)[1:] for r in delivery_restatements(files, detail).drop("arrived_at", "year_month").collect())
    assert got == [("A", 3, 4.0, 2, 3.0, 1.0), ("B", 3, 1.0, 1, None, None)]


def test_hourly_counts_take_each_revision_once(spark, tmp_path):
    root, work = tmp_path / "in", str(tmp_path / "work")
    root.mkdir()
    first = [revision(n, "GÁS", "SP", "2020-01", 1.5, "upsert") for n in (1, 1, 2)]
    spark.createDataFrame(first, FEED).toPandas().to_parquet(root / "volume_revisions.parquet", coerce_timestamps="us")
    assert streams.revision_counts_hourly(spark, str(root), work).count() == 2
    late = [first[0], (9, "GÁS", "RJ", "2020-01", None, "delete", *first[0][6:])]
    spark.createDataFrame(late, FEED).toPandas().to_parquet(root / "volume_revisions-2.parquet", coerce_timestamps="us")
    got = sorted(tuple(r)[1:] for r in streams.revision_counts_hourly(spark, str(root), work).collect())
    assert got == [(1, 1, 0, 1.5), (2, 1, 1, 1.5)]


def test_each_workbook_is_ingested_once(spark, tmp_path):
    root, work = workbook_root(spark, tmp_path), str(tmp_path / "work")
    put(spark, root, "pivot_catalog", [(4, "Plan1", "Tabela dinâmica1", 1, "A1:C4", 0, 1, 1)], CATALOG, "append")
    put(spark, root, "cache_fields", [(4, 1, 0, "COMBUSTÍVEL", None), (4, 1, 1, "ANO", None)], FIELD, "append")
    put(spark, root, "cache_records", [(4, 1, n, [("s", "ÓLEO"), ("m", None)]) for n in (0, 1)], RECORD, "append")
    landing = tmp_path / "landing"
    landing.mkdir()
    for name in ("pivot_catalog", "cache_fields", "cache_records"):
        (landing / f"{name}.parquet").symlink_to(f"{root}/{name}.parquet")

    def deliver(file, *ids):
        files = spark.createDataFrame([(n, LOADED) for n in ids], "workbook_id bigint, arrived_at timestamp")
        files.toPandas().to_parquet(landing / file, coerce_timestamps="us")
        rows = streams.ingest_new_workbooks(spark, str(landing), work=work)
        return sorted((r.workbook_id, r.record_idx, r.combustivel) for r in rows.collect())

    assert deliver("workbook_files.parquet", 1, 1, 2) == [(1, 0, "GÁS")]
    assert deliver("workbook_files-2.parquet", 1, 4) == [(1, 0, "GÁS"), (4, 0, "ÓLEO"), (4, 1, "ÓLEO")]
    left_out = spark.read.parquet(f"{work}/parsed/quarantine").select("workbook_id", "reason").collect()
    assert [tuple(r) for r in left_out] == [(2, "bad_index")]


def test_streams_read_tables_of_many_files(spark, tmp_path):
    root = workbook_root(spark, tmp_path)
    files = spark.createDataFrame([(n, LOADED) for n in (1, 2, 3)], "workbook_id bigint, arrived_at timestamp")
    files.repartition(3).write.mode("overwrite").parquet(f"{root}/workbook_files.parquet")
    assert [(r.workbook_id, r.combustivel) for r in streams.ingest_new_workbooks(spark, root).collect()] == [(1, "GÁS")]


def test_latest_revisions_of_a_feed_in_many_files(spark, tmp_path):
    feed = spark.createDataFrame([revision(n, "GÁS", "SP", f"2020-{n % 9 + 1:02d}", float(n), "upsert") for n in range(27)], FEED)
    feed.repartition(3).write.parquet(f"{tmp_path}/volume_revisions.parquet")
    # A session with Spark's own settings would write all these small partitions in one task.
    size = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    tuned = spark.conf.get(size)
    spark.conf.set(size, "1MB")
    try:
        got = streams.latest_revision_per_key(spark, str(tmp_path))
        assert spark.conf.get(size) == "1MB"
    finally:
        spark.conf.set(size, tuned)
    assert sorted((r.year_month, r.revision_id) for r in got.collect()) == [(f"2020-{n % 9 + 1:02d}", n) for n in range(18, 27)]
    tasks = {os.path.basename(f).split("-")[1] for f in got.inputFiles()}
    assert len(tasks) > 1


def test_hourly_counts_of_a_feed_in_many_files(spark, tmp_path):
    feed = spark.createDataFrame([revision(n, "GÁS", "SP", "2020-01", 1.5, "upsert") for n in (1, 1, 2, 3)], FEED)
    feed.repartition(3).write.parquet(f"{tmp_path}/volume_revisions.parquet")
    assert sorted(tuple(r)[1:] for r in streams.revision_counts_hourly(spark, str(tmp_path)).collect()) == [(1, 1, 0, 1.5)] * 3


def test_hourly_counts_keep_few_databases_open(spark, tmp_path):
    spark.createDataFrame([revision(1, "GÁS", "SP", "2020-01", 1.5, "upsert")], FEED).write.parquet(f"{tmp_path}/volume_revisions.parquet")
    most = max(32, spark.sparkContext.defaultParallelism)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", most + 1)
    try:
        assert streams.revision_counts_hourly(spark, str(tmp_path), str(tmp_path / "work")).count() == 1
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 1)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    for step in (0, 1):
        assert len(list((tmp_path / "work/checkpoint/state" / str(step)).glob("[0-9]*"))) == most


def test_months_of_a_restated_year_travel_together(spark):
    files = spark.createDataFrame([(b, dt.datetime(2024, 1, b)) for b in (1, 2, 3)], "workbook_id bigint, arrived_at timestamp")
    rows = [(1, "2020-01", 1.0), (1, "2020-12", 2.0), (1, "2020", 3.0), (2, "2020-12", 2.0), (3, "2020-01", 5.0), (3, "2020-12", None), (3, "2020", 4.0)]
    detail = spark.createDataFrame([(b, "GÁS", "SP", m, v) for b, m, v in rows], "workbook_id bigint, product string, uf string, year_month string, volume double")
    restated = delivery_restatements(files, detail)
    got = sorted((r.year_month, r.workbook_id, r.volume, r.previous_workbook_id, r.delta) for r in restated.collect())
    assert got == [("2020", 3, 4.0, 1, 1.0), ("2020-01", 3, 5.0, 1, 4.0), ("2020-12", 3, None, 2, None)]
    shuffles = [line for line in restated._jdf.queryExecution().toString().split("\n") if "hashpartitioning" in line]
    assert shuffles and not any("year_month" in line for line in shuffles)
