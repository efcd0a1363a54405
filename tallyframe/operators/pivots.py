"""Pivot-cache decoding: catalog lookup, dictionaries, records and wide detail rows.

Records are the large table; fields, dictionaries and the catalog grow with the number of
caches, not of records. Each cache's layout is folded into one row (field positions and
dictionaries), and records are decoded by joining that row on ``(workbook_id, cache_id)``
and indexing arrays -- no explode-and-regroup of cells. Layouts are written before the join.
Adaptive execution then broadcasts them if their measured size is small, and else splits the
records of a hot cache (the consolidated workbook holds a large share) over several tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.sheets import with_range_bounds
from tallyframe.schema import DETAIL_COLUMNS, DETAIL_NUMBER_FIELDS, DETAIL_TEXT_FIELDS
from tallyframe.sources.lake import written

CACHE_KEY = ["workbook_id", "cache_id"]


def pick_pivots(catalog: DataFrame, pivot_name: str, sheet: str | None = None) -> DataFrame:
    """Pivots named exactly ``pivot_name``, one per (workbook, sheet): the one whose range
    starts at the smallest row, then column. With ``sheet`` only that sheet is searched."""
    named = catalog.filter(F.col("pivot_name") == pivot_name)
    if sheet is not None:
        named = named.filter(F.col("sheet") == sheet)
    ranked = with_range_bounds(named).withColumn(
        "_pick",
        F.row_number().over(
            Window.partitionBy("workbook_id", "sheet").orderBy("top_row", "left_col", "location_ref", "cache_id")
        ),
    )
    return ranked.filter(F.col("_pick") == 1).drop("_pick")


def pivot_dictionaries(fields: DataFrame) -> DataFrame:
    """One row per shared item of every field that has a dictionary, with its 0-based position."""
    return fields.select(
        "workbook_id",
        "cache_id",
        "field_idx",
        "field_name",
        F.posexplode("shared_items").alias("item_idx", "value"),
    ).withColumn("item_idx", F.col("item_idx").cast("int"))


def field_maps(fields: DataFrame) -> DataFrame:
    """One row per cache: a map from field position to ``(field_name, shared_items)``."""
    return (
        fields
        .groupBy(*CACHE_KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct("field_idx", F.struct("field_name", "shared_items")))).alias("_fields"))
    )


def decoded_cells(fields: DataFrame, records: DataFrame) -> DataFrame:
    """Every cell of every record with its field name, decoded value and ``bad_index`` flag.

    Records meet one row per cache (broadcast by adaptive execution when small) and each cell
    is decoded inside the record's array before the explode, so neither the exploded rows
    nor copies of a field's dictionary are shuffled or repeated per cell.
    """
    joined = records.join(written(field_maps(fields), "cache-fields"), CACHE_KEY, "left")

    def pair(c: Column, i: Column) -> Column:
        f = F.try_element_at(F.col("_fields"), i)
        items = f["shared_items"]
        return F.struct(
            i.alias("field_idx"),
            c["t"].alias("t"),
            c["v"].alias("v"),
            f["field_name"].alias("field_name"),
            decode_cell(c["t"], c["v"], items).alias("value"),
            F.coalesce(_out_of_range(c["t"], c["v"], items), F.lit(False)).alias("bad_index"),
        )

    return joined.select(*CACHE_KEY, "record_idx", F.explode(F.transform("cells", pair)).alias("c")).select(
        *CACHE_KEY,
        "record_idx",
        F.col("c.field_idx").cast("int").alias("field_idx"),
        "c.t",
        "c.v",
        "c.field_name",
        "c.value",
        "c.bad_index",
    )


def pivot_records(fields: DataFrame, records: DataFrame) -> DataFrame:
    """Every cell with its record, position and field name, undecoded."""
    return decoded_cells(fields, records).select(*CACHE_KEY, "record_idx", "field_idx", "field_name", "t", "v")


def _item_index(v: Column) -> Column:
    return v.try_cast("int")


def _out_of_range(t: Column, v: Column, dictionary: Column) -> Column:
    idx = _item_index(v)
    return (t == "x") & (idx.isNull() | (idx < 0) | (idx >= F.coalesce(F.size(dictionary), F.lit(0))))


def decode_cell(t: Column, v: Column, dictionary: Column) -> Column:
    """'x': the dictionary item at 0-based index v; 'n', 's' (and other inline kinds): v; 'm': null.
    An index outside the dictionary decodes to null (and is flagged by ``bad_index``)."""
    return (
        F.when(t == "m", F.lit(None).cast("string"))
        .when(t == "x", F.try_element_at(dictionary, _item_index(v) + 1))
        .otherwise(v)
    )


def dictionary_decode(fields: DataFrame, records: DataFrame) -> DataFrame:
    """Every cell decoded through its field's dictionary, with a ``bad_index`` flag."""
    return decoded_cells(fields, records).select(
        *CACHE_KEY, "record_idx", "field_idx", "field_name", "value", "bad_index"
    )


def cache_layouts(fields: DataFrame, wanted: Mapping[str, str]) -> DataFrame:
    """One row per cache: for every wanted ``{alias: field_name}``, the field's position and
    dictionary, plus an array of every field's dictionary by position (for index checks)."""
    aggs = []
    for alias, name in wanted.items():
        match = F.col("field_name") == name
        aggs.append(F.min(F.when(match, F.col("field_idx"))).alias(f"_i_{alias}"))
        aggs.append(F.min_by(F.col("shared_items"), F.when(match, F.col("field_idx"))).alias(f"_d_{alias}"))
    aggs.append(F.max("field_idx").alias("_nfields"))
    aggs.append(F.map_from_entries(F.collect_list(F.struct("field_idx", F.coalesce(F.size("shared_items"), F.lit(0))))).alias("_sizes"))
    return fields.groupBy(*CACHE_KEY).agg(*aggs)


def record_has_bad_index(cells: Column, sizes: Column) -> Column:
    """True when any 'x' cell of a record points outside its field's dictionary."""
    flags = F.transform(
        cells,
        lambda c, i: (c["t"] == "x")
        & (
            _item_index(c["v"]).isNull()
            | (_item_index(c["v"]) < 0)
            | (_item_index(c["v"]) >= F.coalesce(F.try_element_at(sizes, i.cast("int")), F.lit(0)))
        ),
    )
    return F.coalesce(F.array_contains(flags, True), F.lit(False))


def decoded_field(alias: str, as_number: bool) -> Column:
    cell = F.when(F.col(f"_i_{alias}").isNotNull(), F.try_element_at(F.col("cells"), F.col(f"_i_{alias}") + 1))
    value = decode_cell(cell["t"], cell["v"], F.col(f"_d_{alias}"))
    return (value.cast("double") if as_number else value).alias(alias)


def decode_records(
    records: DataFrame,
    fields: DataFrame,
    text_fields: Mapping[str, str] = DETAIL_TEXT_FIELDS,
    number_fields: Mapping[str, str] = DETAIL_NUMBER_FIELDS,
    columns: Sequence[str] = DETAIL_COLUMNS,
) -> DataFrame:
    """Records of all caches as wide rows of the wanted fields, with a per-record ``_bad`` flag.

    An absent field gives null; fields that are not wanted (such as a distributor field) are
    dropped.
    """
    layouts = written(cache_layouts(fields, {**text_fields, **number_fields}), "cache-layouts")
    joined = records.join(layouts, CACHE_KEY, "inner")
    return joined.select(
        *CACHE_KEY,
        "record_idx",
        *[decoded_field(c, c in number_fields) for c in columns],
        record_has_bad_index(F.col("cells"), F.col("_sizes")).alias("_bad"),
    )


def decode_sources(sources: DataFrame, fields: DataFrame, records: DataFrame) -> DataFrame:
    """Decoded records of the caches behind ``sources`` (workbook_id, sheet, cache_id)."""
    return decode_records(records, fields.join(sources.select(*CACHE_KEY), CACHE_KEY, "left_semi"))


def bad_caches(decoded: DataFrame) -> DataFrame:
    """Caches with an index outside its dictionary."""
    return written(decoded.filter("_bad").select(*CACHE_KEY).distinct(), "bad-caches")


def quarantined_sources(sources: DataFrame, bad: DataFrame) -> DataFrame:
    """Sources whose cache is among the ``bad_caches``, with the reason. Keeps their other columns."""
    return sources.join(bad, CACHE_KEY, "left_semi").withColumn("reason", F.lit("bad_index"))


def detail_of_sources(
    sources: DataFrame, decoded: DataFrame, bad: DataFrame, columns: Sequence[str] = ("workbook_id", "sheet", "record_idx")
) -> DataFrame:
    """Wide detail rows of the sources without ``bad`` caches, one per record, after ``columns``.

    The sources left are written first: records meet them in one join, whose hot caches can be split.
    """
    good = written(sources.join(bad, CACHE_KEY, "left_anti"), "good-sources")
    return decoded.join(good, CACHE_KEY, "inner").select(*columns, *DETAIL_COLUMNS)


def extract_detail(
    catalog: DataFrame, fields: DataFrame, records: DataFrame, pivot_name: str, sheet: str | None = None
) -> DataFrame:
    """Wide detail rows (one per record, repeats kept) behind every pivot named ``pivot_name``.

    A source is a (workbook, sheet) with such a pivot; a source whose cache has any index
    outside its dictionary gives no rows (see ``quarantined_sources``).
    """
    sources = pick_pivots(catalog, pivot_name, sheet).select("workbook_id", "sheet", "cache_id")
    decoded = written(decode_sources(sources, fields, records), "decoded")
    return detail_of_sources(sources, decoded, bad_caches(decoded))
