"""Reads delivered workbook archives (``.xlsx``) into the tables that the workbook jobs start from.

Each archive is read by one task, part by part and element by element, so a task holds one
workbook's text dictionary but never its sheets or records.
"""

from __future__ import annotations

import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from io import BytesIO
from itertools import batched
from typing import IO
from xml.etree import ElementTree
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyframe.sources.lake import written

# One row per cell, pivot, cache field or cache record; ``items`` holds a field's dictionary or a
# record's cells, ``offsets`` a pivot's first header row, data row and data column.
PART_SCHEMA = (
    "part string, workbook_id bigint, path string, sheet string, cache_id int, row bigint, col int, "
    "tag string, value string, items array<struct<t:string,v:string>>, offsets array<int>"
)
# What reading a damaged file raises: archive faults, malformed XML, lost parts and odd numbers.
FAULTS = (BadZipFile, zlib.error, EOFError, RuntimeError, ElementTree.ParseError, LookupError, ValueError)
BLOCK_ROWS = 10_000


def local_name(node: ElementTree.Element) -> str:
    return node.tag.rpartition("}")[2]


def related(archive: ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """The parts that ``part`` refers to: id to (kind, name)."""
    folder, name = posixpath.split(part)
    listing = posixpath.join(folder, "_rels", f"{name}.rels")
    found = {}
    for link in ElementTree.fromstring(archive.read(listing)) if listing in archive.namelist() else ():
        if link.get("TargetMode") != "External":
            target = posixpath.normpath(posixpath.join("/", folder, link.attrib["Target"])).lstrip("/")
            found[link.attrib["Id"]] = (link.attrib["Type"].rpartition("/")[2], target)
    return found


def of_kind(links: dict[str, tuple[str, str]], kind: str) -> list[str]:
    return [name for linked, name in links.values() if linked == kind]


def link_id(node: ElementTree.Element) -> str:
    """The relationship id of an element, an attribute in a namespace of its own."""
    return next(value for key, value in node.attrib.items() if key.endswith("}id"))


def elements(part: IO[bytes], name: str) -> Iterator[ElementTree.Element]:
    """Each element called ``name``; it is let go once the next one is asked for."""
    above: list[ElementTree.Element] = []
    for event, node in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            above.append(node)
            continue
        above.pop()
        if local_name(node) == name:
            yield node
            above[-1].clear()


def joined_text(node: ElementTree.Element) -> str:
    """Text of a string item: its own, or that of its runs (phonetic hints are not part of it)."""
    return "".join(t.text or "" for t in (*node.findall("{*}t"), *node.findall("{*}r/{*}t")))


def column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - 64
    return number


def sheet_values(part: IO[bytes], strings: list[str]) -> Iterator[tuple[int, int, str, str]]:
    """(row, column, kind, value) of each cell that has a value. Places left out follow the last one."""
    row = 0
    for line in elements(part, "row"):
        row, col = int(line.get("r", row + 1)), 0
        for cell in line.findall("{*}c"):
            letters = re.match("[A-Z]*", cell.get("r", "")).group()
            col = column_number(letters) if letters else col + 1
            kind = cell.get("t", "n")
            text, inline = cell.findtext("{*}v"), cell.find("{*}is")
            if kind == "inlineStr" and inline is not None:
                yield row, col, kind, joined_text(inline)
            elif text:
                yield row, col, kind, strings[int(text)] if kind == "s" else text


def tagged(nodes: Iterable[ElementTree.Element]) -> list[tuple[str, str | None]]:
    """(element name, value) of dictionary items or record cells; a missing one has no value."""
    return [(local_name(node), node.get("v")) for node in nodes]


def workbook_parts(archive: ZipFile) -> Iterator[tuple]:
    """(part, sheet, cache_id, row, col, tag, value, items, offsets) of all that a workbook holds."""
    book = of_kind(related(archive, ""), "officeDocument")[0]
    links, outline = related(archive, book), ElementTree.fromstring(archive.read(book))
    strings: list[str] = []
    for name in of_kind(links, "sharedStrings"):
        with archive.open(name) as part:
            strings = [joined_text(item) for item in elements(part, "si")]
    for sheet in outline.findall("{*}sheets/{*}sheet"):
        kind, name = links[link_id(sheet)]
        if kind != "worksheet":
            continue
        title = sheet.attrib["name"]
        for pivot in of_kind(related(archive, name), "pivotTable"):
            table = ElementTree.fromstring(archive.read(pivot))
            place = table.find("{*}location")
            offsets = [int(place.get(key, 0)) for key in ("firstHeaderRow", "firstDataRow", "firstDataCol")]
            yield "pivot", title, int(table.attrib["cacheId"]), None, None, table.get("name"), place.get("ref"), None, offsets
        with archive.open(name) as part:
            for row, col, kind, value in sheet_values(part, strings):
                yield "cell", title, None, row, col, kind, value, None, None
    for cache in outline.findall("{*}pivotCaches/{*}pivotCache"):
        number, name = int(cache.attrib["cacheId"]), links[link_id(cache)][1]
        fields = ElementTree.fromstring(archive.read(name)).findall("{*}cacheFields/{*}cacheField")
        for col, field in enumerate(fields):
            yield "field", None, number, None, col, None, field.get("name"), tagged(field.findall("{*}sharedItems/*")), None
        for records in of_kind(related(archive, name), "pivotCacheRecords"):
            with archive.open(records) as part:
                for row, record in enumerate(elements(part, "r")):
                    yield "record", None, number, row, None, None, None, tagged(record), None


def archive_rows(workbook_id: int, path: str, content: bytes) -> Iterator[tuple]:
    """Rows by ``PART_SCHEMA``; the last one is ``unreadable``, with the reason, if the file is damaged."""
    try:
        archive = ZipFile(BytesIO(content))
        if damaged := archive.testzip():
            raise BadZipFile(f"wrong checksum of {damaged}")
        for part, *values in workbook_parts(archive):
            yield part, workbook_id, path, *values
    except FAULTS as error:
        reason = f"{type(error).__name__}: {error}"
        yield "unreadable", workbook_id, path, None, None, None, None, None, reason, None, None


def read_archives(archives: DataFrame) -> DataFrame:
    """All parts of the workbooks in ``archives`` (workbook_id, path, content), by ``PART_SCHEMA``.

    Each row is one file, see ``first_copies``. Files that are cut off, damaged or of another format give a
    row with ``part`` 'unreadable' and the reason as ``value``, maybe after others: see ``intact_parts``.
    """
    schema = to_arrow_schema(T.StructType.fromDDL(PART_SCHEMA))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (tuple(value.as_py() for value in file) for batch in batches for file in zip(*batch.columns))
        for block in batched((row for file in files for row in archive_rows(*file)), BLOCK_ROWS):
            columns = zip(*block, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return archives.select("workbook_id", "path", "content").mapInArrow(read, PART_SCHEMA)


def first_copies(archives: DataFrame) -> DataFrame:
    """One row of each workbook in a stored table of archives.

    Which one is settled by its place in the table's files, so that contents are not shuffled as long as
    the list of places is small enough to be broadcast.
    """
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("place")
    first = archives.select("workbook_id", place).groupBy("workbook_id").agg(F.min("place").alias("place"))
    return archives.select("*", place).join(written(first.select("place"), "first-copies"), "place", "left_semi").drop("place")


def intact_parts(parts: DataFrame) -> DataFrame:
    """``parts`` without what was read of a file before it turned out to be damaged."""
    unreadable = F.col("part") == "unreadable"
    damaged = parts.filter(unreadable)
    whole = parts.filter(~unreadable).join(damaged.select("workbook_id"), "workbook_id", "left_anti")
    return whole.select(parts.columns).unionByName(damaged)


def workbook_tables(parts: DataFrame) -> dict[str, DataFrame]:
    """The delivered tables that ``parts`` of workbooks make up, by name, and the ``unreadable`` files."""

    def of(part: str) -> DataFrame:
        return parts.filter(F.col("part") == part)

    def letter(number: F.Column) -> F.Column:
        return F.char(F.lit(65) + F.pmod(number, F.lit(26)))

    last = F.col("col") - 1
    # Columns A to Z, then AA to ZZ, then AAA to XFD.
    letters = F.concat(
        F.when(last >= 702, letter(F.floor((last - 702) / 676))).otherwise(""),
        F.when(last >= 26, letter(F.floor((last - 26) / 26))).otherwise(""),
        letter(last),
    )
    return {
        "pivot_catalog": of("pivot").select(
            "workbook_id",
            "sheet",
            F.col("tag").alias("pivot_name"),
            "cache_id",
            F.col("value").alias("location_ref"),
            F.col("offsets")[0].alias("first_header_row"),
            F.col("offsets")[1].alias("first_data_row"),
            F.col("offsets")[2].alias("first_data_col"),
        ),
        "cache_fields": of("field").select(
            "workbook_id",
            "cache_id",
            F.col("col").alias("field_idx"),
            F.col("value").alias("field_name"),
            F.when(F.size("items") > 0, F.col("items.v")).alias("shared_items"),
        ),
        "cache_records": of("record").select(
            "workbook_id", "cache_id", F.col("row").alias("record_idx"), F.col("items").alias("cells")
        ),
        "sheet_cells": of("cell").select(
            "workbook_id",
            "sheet",
            F.col("row").cast("int").alias("row_num"),
            F.col("col").alias("col_num"),
            F.concat(letters, "row").alias("cell_ref"),
            F.col("tag").alias("kind"),
            "value",
        ),
        "unreadable": of("unreadable").select("workbook_id", "path", F.col("value").alias("reason")),
    }


def part_values(parts: DataFrame) -> DataFrame:
    """One row per value found: dictionaries and records are spread over a row per item or cell."""
    columns = ["part", "workbook_id", "sheet", "cache_id", "row", "col", "tag", "value"]
    single = parts.filter(F.col("part") != "record").withColumn(
        "value", F.when(F.col("part") != "unreadable", F.col("value"))
    )
    spread = parts.filter(F.col("part").isin("field", "record")).select(
        "part", "workbook_id", "sheet", "cache_id", "row", "col", F.posexplode("items").alias("place", "item")
    )
    is_field = F.col("part") == "field"
    items = spread.select(
        F.when(is_field, "item").otherwise(F.col("part")).alias("part"),
        "workbook_id",
        "sheet",
        "cache_id",
        F.when(is_field, F.col("place").cast("bigint")).otherwise(F.col("row")).alias("row"),
        F.when(is_field, F.col("col")).otherwise(F.col("place")).alias("col"),
        F.col("item.t").alias("tag"),
        F.col("item.v").alias("value"),
    )
    return single.select(columns).unionByName(items)
