"""Sections of a profile over small tables, and checks of single figures."""

import datetime as dt
import json
import random
from statistics import median

import pytest
from tallyframe.operators.sales import suspect_volumes
from tallyframe.schema import CANONICAL_SCHEMA, PARSED_DETAIL_SCHEMA

EARLY, LATE = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 7)


@pytest.fixture
def root(spark, tmp_path):
    """A data root of 12 sales rows, of which one is repeated, and 4 rows of wide detail."""
    sales = [(f"2020-{m:02d}", "SP", "GÁS" if m % 3 else "ÓLEO S-10", "m3", float(m * m), EARLY) for m in range(1, 10)]
    sales += [(None, "RJ", "GÁS", "m3", None, LATE), ("2020-13", "RJ", "GÁS", "m3", 0.0, LATE), sales[0]]
    spark.createDataFrame(sales, CANONICAL_SCHEMA).write.parquet(f"{tmp_path}/published_sales.parquet")
    detail = [("a", p, 2020.0 + i, r, s, "m3", *([float(i)] * 6), *([float(-i)] * 5), None, 9.0) for i, (p, r, s) in enumerate(["XNA", "XNB", "YSC", "YSC"])]
    spark.createDataFrame(detail, PARSED_DETAIL_SCHEMA).write.parquet(f"{tmp_path}/parsed_detail.parquet")
    return str(tmp_path)


def test_suspect_volumes_are_far_from_the_median(spark):
    rng = random.Random(6)
    rows = [(f"20{y}-01", rng.choice(["SP", None]), rng.choice(["GÁS", None]), "m3", rng.choice([None, float(rng.randrange(9)), float(rng.randrange(99))]), EARLY) for y in range(10, 99)]
    rows += [("2020-01", "RJ", "GÁS", "m3", v, EARLY) for v in (5.0, 5.0, 5.0, 6.0, 6.0)]
    want = []
    for row in rows:
        group = [r[4] for r in rows if r[1:3] == row[1:3] and r[4] is not None]
        middle = median(group)
        mad = median(abs(v - middle) for v in group)
        if row[4] is not None and abs(row[4] - middle) > 3 * mad:
            want.append((row[2], row[1], row[0], row[4], middle, mad, (row[4] - middle) / mad if mad else None))
    got = suspect_volumes(spark.createDataFrame(rows, CANONICAL_SCHEMA), 3)
    assert got.columns == ["product", "uf", "year_month", "volume", "median", "mad", "score"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want)) and len(want) > 2
