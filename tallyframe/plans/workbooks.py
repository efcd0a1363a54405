"""Jobs over what the workbook reader yields: catalog, cache fields and records, sheet cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import pivots as pv
from tallyframe.operators import sheets as sh
from tallyframe.schema import DEFAULT_PIVOT, DEFAULT_SHEET, DETAIL_COLUMNS
from tallyframe.session import run_dir
from tallyframe.sources.archives import first_copies, intact_parts, part_values, read_archives, workbook_tables
from tallyframe.sources.lake import materialised, write_csv_by
from tallyframe.sources.tables import read_table, table_path


def workbook_files_from_xlsx(spark: SparkSession, root: str, into: str | None = None) -> DataFrame:
    """Reads the delivered archives into a data root of its own, and lists every value found.

    ``into`` then holds ``pivot_catalog``, ``cache_fields``, ``cache_records`` and ``sheet_cells``,
    which the other jobs read, and ``unreadable``: the files that are no intact archives, with the
    reason. Archives are opened once; all else comes from what was read.
    """
    path = into or run_dir(spark, "workbooks")
    found = read_archives(first_copies(read_table(spark, root, "workbook_archives")))
    stage = f"{path.rstrip('/')}/parts"
    # A folder per kind of part: each table then reads its own rows only.
    found.write.mode("overwrite").partitionBy("part").parquet(stage)
    parts = intact_parts(spark.read.schema(found.schema).parquet(stage))
    for name, table in workbook_tables(parts).items():
        table.write.mode("overwrite").parquet(table_path(path, name))
    return part_values(parts)


def delivered_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct delivered workbook ids (a redelivered workbook counts once)."""
    return read_table(spark, root, "workbook_files").select("workbook_id").distinct()


def workbook_scan(spark: SparkSession, root: str, sheet: str = DEFAULT_SHEET) -> DataFrame:
    """Every stored cell of one named sheet in each delivered workbook, copied unchanged."""
    cells = read_table(spark, root, "sheet_cells").filter(F.col("sheet") == sheet)
    return cells.join(delivered_ids(spark, root), "workbook_id", "left_semi").select(
        "workbook_id", "sheet", "row_num", "col_num", "cell_ref", "kind", "value"
    )


def pivot_lookup(
    spark: SparkSession,
    root: str,
    pivot_name: str = DEFAULT_PIVOT,
    sheet: str = DEFAULT_SHEET,
    report_path: str | None = None,
) -> DataFrame:
    """Per delivered workbook: the pivot with exactly this name on this sheet, or ``found`` false.

    Workbooks lacking it are also written as an error report (see ``report_missing``).
    """
    lookup = find_pivots(spark, root, pivot_name, sheet)
    report_missing(lookup, pivot_name, report_path or run_dir(spark, "missing-pivots"))
    return lookup


def find_pivots(spark: SparkSession, root: str, pivot_name: str, sheet: str | None) -> DataFrame:
    """Each delivered workbook with its pivots of this name, or with ``found`` false."""
    picked = pv.pick_pivots(read_table(spark, root, "pivot_catalog"), pivot_name, sheet)
    return delivered_ids(spark, root).join(picked, "workbook_id", "left").select(
        "workbook_id",
        F.col("pivot_name").isNotNull().alias("found"),
        "cache_id",
        "location_ref",
        "first_header_row",
        "first_data_row",
    )


def report_missing(lookup: DataFrame, pivot_name: str, path: str) -> None:
    """Writes the error report: one row per workbook without the pivot."""
    missing = lookup.filter(~F.col("found")).select("workbook_id", F.lit(pivot_name).alias("pivot_name"))
    missing.write.mode("overwrite").parquet(path)


def pivot_dictionaries(spark: SparkSession, root: str) -> DataFrame:
    return pv.pivot_dictionaries(read_table(spark, root, "cache_fields"))


def pivot_records(spark: SparkSession, root: str) -> DataFrame:
    return pv.pivot_records(read_table(spark, root, "cache_fields"), read_table(spark, root, "cache_records"))


def dictionary_decode(spark: SparkSession, root: str) -> DataFrame:
    return pv.dictionary_decode(read_table(spark, root, "cache_fields"), read_table(spark, root, "cache_records"))


def sheet_range(spark: SparkSession, root: str) -> DataFrame:
    rng = sh.sheet_range(read_table(spark, root, "pivot_catalog"), read_table(spark, root, "sheet_cells"))
    return rng.select("workbook_id", "sheet", "pivot_name", "location_ref", "row_offset", "col_offset", "kind", "value")


def promote_header(spark: SparkSession, root: str) -> DataFrame:
    return sh.promote_header(read_table(spark, root, "pivot_catalog"), read_table(spark, root, "sheet_cells"))


def detail_rows(spark: SparkSession, root: str, pivot_name: str = DEFAULT_PIVOT) -> DataFrame:
    """Wide detail rows of every pivot with this name (not yet written)."""
    return pv.extract_detail(
        read_table(spark, root, "pivot_catalog"),
        read_table(spark, root, "cache_fields"),
        read_table(spark, root, "cache_records"),
        pivot_name,
    )


def source_name(workbook_id, sheet) -> F.Column:
    """Name of a parsed-stage source: one per workbook sheet holding the pivot."""
    return F.concat_ws("__", F.col(workbook_id).cast("string"), F.col(sheet))


def extract_pivot_detail(
    spark: SparkSession, root: str, pivot_name: str = DEFAULT_PIVOT, stage_path: str | None = None
) -> DataFrame:
    """Decoded wide detail of every pivot with this name, written to the parsed stage as one
    CSV per source (replacing older files of that source) and returned as decoded.

    Records are decoded once, into a table that the sources left out, the CSV files and the
    result come from. Next to the stage lie two reports: ``.quarantine`` has the sources left
    out, with the reason, and ``.missing`` the workbooks without such a pivot.
    """
    path = (stage_path or run_dir(spark, "parsed-detail")).rstrip("/")
    sources = pv.pick_pivots(read_table(spark, root, "pivot_catalog"), pivot_name).select("workbook_id", "sheet", "cache_id")
    decoded = materialised(
        pv.decode_sources(sources, read_table(spark, root, "cache_fields"), read_table(spark, root, "cache_records")),
        f"{path}.decoded",
    )
    bad = pv.bad_caches(decoded)
    left_out = pv.quarantined_sources(sources, bad).select("workbook_id", "sheet", "reason")
    left_out.write.mode("overwrite").parquet(f"{path}.quarantine")
    report_missing(find_pivots(spark, root, pivot_name, None), pivot_name, f"{path}.missing")
    rows = pv.detail_of_sources(sources, decoded, bad)
    staged = rows.withColumn("source", source_name("workbook_id", "sheet")).select("source", "record_idx", *DETAIL_COLUMNS)
    write_csv_by(staged, path, "source")
    return rows


def totals_rows(
    spark: SparkSession, root: str, pivot_name: str = DEFAULT_PIVOT, ignore_case: bool = False
) -> DataFrame:
    """Displayed monthly totals of every pivot with this name, year-total row dropped."""
    picked = pv.pick_pivots(read_table(spark, root, "pivot_catalog"), pivot_name).drop(
        "top_row", "left_col", "bottom_row", "right_col"
    )
    promoted = sh.promote_header(picked, read_table(spark, root, "sheet_cells"))
    return sh.displayed_totals(promoted, ignore_case=ignore_case).select(
        "workbook_id", "sheet", "row_offset", "col_offset", "month", "year", "volume"
    )


def extract_pivot_totals(
    spark: SparkSession, root: str, pivot_name: str = DEFAULT_PIVOT, stage_path: str | None = None
) -> DataFrame:
    """Displayed totals of every pivot with this name, written to the parsed stage as one CSV
    per source and returned in long form."""
    path = (stage_path or run_dir(spark, "parsed-totals")).rstrip("/")
    rows = materialised(totals_rows(spark, root, pivot_name), f"{path}.rows")
    write_csv_by(rows.withColumn("source", source_name("workbook_id", "sheet")).drop("workbook_id", "sheet"), path, "source")
    return rows


# DuckDB statement of the dictionary listing, used by the test suite.
PIVOT_DICTIONARIES_SQL = """
SELECT workbook_id, cache_id, field_idx, field_name, (i - 1)::INT AS item_idx, shared_items[i] AS value
FROM (SELECT DISTINCT ON (workbook_id, cache_id, field_idx) * FROM cache_fields WHERE shared_items IS NOT NULL),
     generate_series(1, len(shared_items)) AS t(i)
"""

WORKBOOK_SCAN_SQL = """
SELECT workbook_id, sheet, row_num, col_num, cell_ref, kind, value FROM sheet_cells
WHERE sheet = 'Plan1' AND workbook_id IN (SELECT workbook_id FROM workbook_files)
"""

PIVOT_RECORDS_SQL = """
SELECT r.workbook_id, r.cache_id, record_idx, (i - 1)::INT AS field_idx, field_name, cells[i].t AS t, cells[i].v AS v
FROM (SELECT *, unnest(range(1, len(cells) + 1)) AS i FROM cache_records) r
LEFT JOIN cache_fields f ON f.workbook_id = r.workbook_id AND f.cache_id = r.cache_id AND field_idx = i - 1
"""

DICTIONARY_DECODE_SQL = """
SELECT workbook_id, cache_id, record_idx, field_idx, field_name,
       CASE t WHEN 'x' THEN shared_items[idx::INT + 1] WHEN 'm' THEN NULL ELSE v END AS value,
       t = 'x' AND coalesce(idx::INT NOT BETWEEN 0 AND len(shared_items) - 1, true) AS bad_index
FROM (
    SELECT r.workbook_id, r.cache_id, record_idx, (i - 1)::INT AS field_idx, field_name, shared_items,
           cells[i].t AS t, CASE WHEN cells[i].t = 'x' THEN cells[i].v END AS idx, cells[i].v AS v
    FROM (SELECT *, unnest(range(1, len(cells) + 1)) AS i FROM cache_records) r
    LEFT JOIN cache_fields f ON f.workbook_id = r.workbook_id AND f.cache_id = r.cache_id AND field_idx = i - 1
)
"""
