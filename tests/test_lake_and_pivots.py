"""Lake writes, CSV stages, pivot-cache decoding and sheet ranges on rows built here."""

import datetime as dt

import pytest

from tallyframe.operators import pivots as pv
from tallyframe.schema import CANONICAL_SCHEMA, PARSED_DETAIL_SCHEMA
from tallyframe.sources import lake

TS = dt.datetime(2024, 6, 30, 12, 0)


def _canon(spark, rows):
    return spark.createDataFrame(rows, CANONICAL_SCHEMA)


def test_dynamic_overwrite_keeps_other_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    base = _canon(spark, [("2015-01", "A", "x", "m3", 1.0, TS), ("2015-02", "A", "y", "m3", 2.0, TS), (None, "A", "ÁLCOOL/1", "m3", 3.0, TS)])
    lake.write_partitioned(base, path, overwrite="static")
    batch = _canon(spark, [("2015-01", "B", "x", "m3", 9.0, TS)])
    lake.write_partitioned(batch, path)
    lake.write_partitioned(batch, path)
    got = sorted((r.year_month or "", r.product, r.volume) for r in lake.read_partitioned(spark, path).collect())
    assert got == [("", "ÁLCOOL/1", 3.0), ("2015-01", "x", 9.0), ("2015-02", "y", 2.0)]


def test_partition_values_keep_their_text(spark, tmp_path):
    path = str(tmp_path / "t")
    lake.write_partitioned(_canon(spark, [("2015-01", "A", "001", "m3", 1.0, TS)]), path, overwrite="static")
    row = lake.read_partitioned(spark, path).collect()[0]
    assert row.product == "001" and lake.read_partitioned(spark, path).columns == CANONICAL_SCHEMA.names


def test_partition_limit_refuses_before_writing(spark, tmp_path):
    rows = _canon(spark, [(f"2015-{m:02d}", "A", "x", "m3", 1.0, TS) for m in range(1, 13)])
    with pytest.raises(lake.PartitionLimitError):
        lake.write_partitioned(rows, str(tmp_path / "t"), max_partitions=5)
    assert not (tmp_path / "t").exists()
    assert lake.partition_limit_report(rows, max_partitions=5).collect()[0].allowed is False


def test_chunked_writes_cover_every_partition(spark, tmp_path):
    rows = _canon(spark, [(f"2015-{m:02d}", "A", "x", "m3", float(m), TS) for m in range(1, 13)])
    path = str(tmp_path / "t")
    assert lake.write_partitioned_in_chunks(rows, path, max_partitions=5) == 3
    assert lake.read_partitioned(spark, path).count() == 12


def test_csv_stage_round_trip_and_header_check(spark, tmp_path):
    # Made-up labels with quotes, commas, accents and edge spaces.
    rows = [("fonte 1", ' ÓLEO "A", B ', 2015.0, None, "UF", "m3", *([1.5] * 12), 18.0)]
    df = spark.createDataFrame(rows, PARSED_DETAIL_SCHEMA)
    path = str(tmp_path / "csv")
    lake.write_csv_by(df, path, "source", "NULL")
    back = lake.read_csv_stage(spark, path, PARSED_DETAIL_SCHEMA, "source").collect()
    assert back == df.collect()
    bad = str(tmp_path / "bad")
    (tmp_path / "bad" / "source=x").mkdir(parents=True)
    (tmp_path / "bad" / "source=x" / "f.csv").write_text("combustivel,ano,oops\nA,2015,1\n")
    with pytest.raises(Exception, match="f.csv"):
        lake.read_csv_stage(spark, bad, PARSED_DETAIL_SCHEMA, "source").collect()


def test_decode_records_with_bad_index_missing_and_inline_cells(spark):
    fields = spark.createDataFrame(
        [
            (1, 1, 0, "COMBUSTÍVEL", ["GASOLINA (m3)", "DIESEL (m3)"]),
            (1, 1, 1, "ANO", None),
            (1, 1, 2, "Jan", None),
            (1, 2, 0, "COMBUSTÍVEL", ["X"]),
            (1, 2, 1, "Jan", None),
        ],
        "workbook_id bigint, cache_id int, field_idx int, field_name string, shared_items array<string>",
    )
    cell = "array<struct<t:string,v:string>>"
    records = spark.createDataFrame(
        [
            (1, 1, 0, [("x", "1"), ("n", "2015"), ("n", "3.5")]),
            (1, 1, 1, [("s", "INLINE"), ("n", "2016"), ("m", None)]),
            (1, 2, 0, [("x", "1"), ("n", "1")]),
        ],
        f"workbook_id bigint, cache_id int, record_idx bigint, cells {cell}",
    )
    decoded = {(r.cache_id, r.record_idx): r for r in pv.decode_records(records, fields).collect()}
    assert decoded[(1, 0)].combustivel == "DIESEL (m3)" and decoded[(1, 0)].ano == 2015.0 and decoded[(1, 0)].m01 == 3.5
    assert decoded[(1, 1)].combustivel == "INLINE" and decoded[(1, 1)].m01 is None and decoded[(1, 1)].estado is None
    assert decoded[(2, 0)]._bad is True and decoded[(1, 0)]._bad is False
    flags = pv.dictionary_decode(fields, records).filter("bad_index").collect()
    assert [(r.cache_id, r.field_idx, r.value) for r in flags] == [(2, 0, None)]
