"""Publishing made-up workbooks: in one run, as they are delivered, and from a folder of files."""

import datetime as dt
import os

import pytest
from tallyframe.schema import CANONICAL_SCHEMA, PARTITION_KEYS
from tallyframe.sources import lake
from tallyframe.streaming import deliveries
from tests.books import Book, deliver, reader_tables, xlsx

LOADED = dt.datetime(2024, 1, 2, 3, 4)
# Two of these sources pass; one displays another total, and one points past its dictionary.
BOOKS = [Book(1, 5.0), Book(2, 7.0, shown=7.1), Book(3, 1.0, item=1), Book(4, 2.5, product="ÓLEO", year=2016)]


@pytest.fixture
def root(spark, tmp_path):
    def build(books, sales):
        folder = tmp_path / "landing"
        folder.mkdir(exist_ok=True)
        for name, table in reader_tables(spark, books).items():
            table.write.parquet(f"{folder}/{name}.parquet")
        spark.createDataFrame(sales, CANONICAL_SCHEMA).write.mode("overwrite").parquet(f"{folder}/published_sales.parquet")
        return str(folder)

    return build


def january(table):
    return sorted((r.product, r.year_month, r.volume) for r in table.collect() if r.volume is not None)


def test_the_last_delivery_of_a_partition_wins(spark, root, tmp_path):
    late, early, other = Book(1, 5.0, day=9), Book(2, 7.0, day=3), Book(3, 1.0, year=2016, day=4)
    folder = root([late, early, other, Book(5, 6.0, day=9)], [("2013-01", "SP", "GÁS", "m3", 9.0, LOADED)])
    places = {"lake": str(tmp_path / "lake"), "work": str(tmp_path / "work")}
    lake.write_partitioned(spark.read.parquet(f"{folder}/published_sales.parquet"), places["lake"])
    base = ("GÁS", "2013-01", 9.0)

    def publish(books, name):
        deliver(spark, folder, books, name)
        return january(deliveries.publish_deliveries(spark, folder, **places))

    assert publish([late], "workbook_files") == [base, ("GÁS", "2015-01", 5.0)]
    # An older one comes later, and one that was there before comes again.
    assert publish([early, other, late], "workbook_files-2") == [base, ("GÁS", "2015-01", 5.0), ("GÁS", "2016-01", 1.0)]
    assert publish([Book(5, 6.0, day=9)], "workbook_files-3") == [base, ("GÁS", "2015-01", 6.0), ("GÁS", "2016-01", 1.0)]
    stamps = {r.created_at for r in spark.read.parquet(places["lake"]).where("year_month = '2016-01'").collect()}
    assert stamps == {dt.datetime(2024, 5, 4)}


def test_the_last_delivery_is_found_without_sorting_rows(spark):
    day = dt.datetime(2024, 5, 1)
    arrived = [(7, day), (3, day), (9, None), (1, day + dt.timedelta(1)), (8, None)]
    turns = deliveries.materialised(deliveries.delivery_turns(spark.createDataFrame(arrived, "workbook_id bigint, arrived_at timestamp").repartition(3)), deliveries.run_dir(spark, "turns"))
    assert [r.workbook_id for r in turns.orderBy("turn").collect()] == [8, 9, 3, 7, 1]
    # The same delivery may have several rows for a partition, and a null arrival comes before all others.
    brought = [("a", 7), ("a", 3), ("a", 3), ("b", 9), ("b", 8), ("c", 1), ("c", 7), ("d", 8), ("e", 9), ("e", 3)]
    rows = spark.createDataFrame(brought, "partition string, workbook_id bigint").join(turns, "workbook_id")
    latest = deliveries.latest_deliveries(rows, turns.selectExpr("turn", "struct(arrived_at, workbook_id) AS delivery"))
    assert {r.partition: r.delivery.workbook_id for r in latest.collect()} == {"a": 7, "b": 9, "c": 1, "d": 8, "e": 3}
    assert "SortAggregate" not in latest._jdf.queryExecution().executedPlan().toString()


def test_files_of_a_folder_are_taken_in_once(spark, tmp_path):
    folder, work = tmp_path / "books", str(tmp_path / "work")
    folder.mkdir()
    assert deliveries.ingest_workbook_folder(spark, str(folder), work).count() == 0

    def add(name, content):
        (folder / name).write_bytes(content)
        rows = deliveries.ingest_workbook_folder(spark, str(folder), work).where("volume IS NOT NULL").collect()
        return sorted((r.file, r.sheet, r.pivot_name, r.product, r.year_month, r.volume) for r in rows)

    one = ("um ç.xlsx", "Plan1", "Tabela dinâmica1", "GÁS", "2015-01", 5.0)
    assert add(one[0], xlsx(BOOKS[0])) == [one]
    assert add("cut.XLSX", xlsx(BOOKS[0])[:-30]) == [one]
    (folder / "notes.txt").write_text("not a workbook")
    for book in BOOKS[1:3]:
        assert add(f"{book.number}.xlsx", xlsx(book)) == [one]
    assert add("4.XLSX", xlsx(BOOKS[3])) == [("4.XLSX", "Plan1", "Tabela dinâmica1", "ÓLEO", "2016-01", 2.5), one]
    assert [os.path.basename(r.path) for r in spark.read.parquet(f"{work}/unreadable").collect()] == ["cut.XLSX"]


def test_many_small_files_of_a_folder_are_one_batch(spark, tmp_path):
    folder, work = tmp_path / "books", tmp_path / "work"
    folder.mkdir()
    for number in range(1001):
        # Made up for the test: no archive, so that reading it is quick.
        (folder / f"{number}.xlsx").write_bytes(b"no workbook")
    assert deliveries.ingest_workbook_folder(spark, str(folder), str(work)).count() == 0
    assert [batch.name for batch in (work / "unreadable").glob("batch=*")] == ["batch=0"]
    assert spark.read.parquet(str(work / "unreadable")).count() == 1001


def test_an_upsert_reads_touched_partitions_only(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "lake")
    months = [(f"20{y}-01", "SP", product, "m3", 1.0, LOADED) for y in range(10, 20) for product in ("GÁS", None)]
    lake.write_partitioned(spark.createDataFrame(months, CANONICAL_SCHEMA), path)
    plans = []
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)  # of filters in the plan's text
    store = lake.materialised
    monkeypatch.setattr(lake, "materialised", lambda df, to: (plans.append(df._jdf.queryExecution().executedPlan().toString()), store(df, to))[1])
    update = spark.createDataFrame([("2012-01", "SP", None, "m3", 4.0, LOADED)], CANONICAL_SCHEMA)
    gone = spark.createDataFrame([("GÁS", "SP", "2013-01")], "product string, uf string, year_month string")
    lake.upsert_partitions(spark, path, update, ["product", "uf", "year_month"], PARTITION_KEYS, CANONICAL_SCHEMA, deleted=gone)
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    (scan,) = [line for line in plans[0].split("\n") if "FileScan parquet" in line and "PartitionFilters: [concat_ws" in line]
    assert "2012-01" in scan and "2013-01" in scan and "2014-01" not in scan
    got = lake.read_partitioned(spark, path).collect()
    assert len(got) == 19 and [r.year_month for r in got if r.volume == 4.0] == ["2012-01"]
