"""Small made-up workbooks with one pivot each, as reader tables and as archives."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from tallyframe.schema import FULL_MONTHS
from tests.test_archives import LINKED, MAIN, archive, links

CATALOG = "workbook_id bigint, sheet string, pivot_name string, cache_id int, location_ref string, first_header_row int, first_data_row int, first_data_col int"
FIELD = "workbook_id bigint, cache_id int, field_idx int, field_name string, shared_items array<string>"
RECORD = "workbook_id bigint, cache_id int, record_idx bigint, cells array<struct<t:string,v:string>>"
CELL = "workbook_id bigint, sheet string, row_num int, col_num int, cell_ref string, kind string, value string"
FILE = "workbook_id bigint, arrived_at timestamp"


@dataclass(frozen=True)
class Book:
    """A workbook that reports ``volume`` for January of one year, and displays ``shown`` as its total."""

    number: int
    volume: float
    shown: float | None = None
    product: str = "GÁS"
    year: int = 2015
    item: int = 0  # index into the product dictionary; 1 points past its end
    day: int = 1

    def grid(self):
        total = self.volume if self.shown is None else self.shown
        rows = [("Dados", str(self.year))] + [(month, str(total if month == "Janeiro" else 0)) for month in FULL_MONTHS]
        return [(r, c, value) for r, row in enumerate(rows, 1) for c, value in enumerate(row, 1)]

    def fields(self):
        return [("COMBUSTÍVEL", [self.product]), ("ANO", None), ("ESTADO", None), ("UNIDADE", None), ("Jan", None)]

    def cells(self):
        return [("x", str(self.item)), ("n", str(self.year)), ("s", "SP"), ("s", "m3"), ("n", str(self.volume))]


def reader_tables(spark, books):
    """The tables that reading ``books`` gives, by name."""
    return {
        "pivot_catalog": spark.createDataFrame([(b.number, "Plan1", "Tabela dinâmica1", 1, "A1:B13", 0, 1, 1) for b in books], CATALOG),
        "cache_fields": spark.createDataFrame([(b.number, 1, i, *f) for b in books for i, f in enumerate(b.fields())], FIELD),
        "cache_records": spark.createDataFrame([(b.number, 1, 0, b.cells()) for b in books], RECORD),
        "sheet_cells": spark.createDataFrame([(b.number, "Plan1", r, c, f"{'AB'[c - 1]}{r}", "s", v) for b in books for r, c, v in b.grid()], CELL),
    }


def deliver(spark, folder, books, name="workbook_files"):
    """Lists ``books`` as files that arrived, in one file right in the landing folder."""
    rows = [(b.number, dt.datetime(2024, 5, b.day)) for b in books]
    spark.createDataFrame(rows, FILE).toPandas().to_parquet(f"{folder}/{name}.parquet", coerce_timestamps="us")


def xlsx(book):
    """The workbook as an ``.xlsx`` archive."""
    lines = {}
    for r, c, value in book.grid():
        lines.setdefault(r, []).append(f'<c r="{"AB"[c - 1]}{r}" t="inlineStr"><is><t>{value}</t></is></c>')
    rows = "".join(f'<row r="{r}">{"".join(cells)}</row>' for r, cells in lines.items())
    items = lambda values: "".join(f'<s v="{v}"/>' for v in values or ())
    fields = "".join(f'<cacheField name="{n}"><sharedItems>{items(v)}</sharedItems></cacheField>' for n, v in book.fields())
    record = "".join(f'<{t} v="{v}"/>' for t, v in book.cells())
    return archive(
        {
            "_rels/.rels": links(a=("officeDocument", "xl/workbook.xml")),
            "xl/workbook.xml": f'<workbook {LINKED}><sheets><sheet name="Plan1" r:id="s"/></sheets><pivotCaches><pivotCache cacheId="1" r:id="c"/></pivotCaches></workbook>',
            "xl/_rels/workbook.xml.rels": links(s=("worksheet", "sheet.xml"), c=("pivotCacheDefinition", "def.xml")),
            "xl/sheet.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>",
            "xl/_rels/sheet.xml.rels": links(p=("pivotTable", "p.xml")),
            "xl/p.xml": f'<pivotTableDefinition {MAIN} name="Tabela dinâmica1" cacheId="1"><location ref="A1:B13" firstHeaderRow="0" firstDataRow="1" firstDataCol="1"/></pivotTableDefinition>',
            "xl/def.xml": f"<pivotCacheDefinition {MAIN}><cacheFields>{fields}</cacheFields></pivotCacheDefinition>",
            "xl/_rels/def.xml.rels": links(r=("pivotCacheRecords", "records.xml")),
            "xl/records.xml": f"<pivotCacheRecords {MAIN}><r>{record}</r></pivotCacheRecords>",
        }
    )
