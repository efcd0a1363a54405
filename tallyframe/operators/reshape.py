"""Reshaping wide stage tables into the long canonical fact.

Unpivots compile to one ``Expand`` inside a codegen stage: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions import clean_product_label, normalize_year, run_timestamp, year_month_key
from tallyframe.schema import (
    ALL_PRODUCTS,
    ALL_STATES,
    CANONICAL_SCHEMA,
    DEFAULT_RUN_TS,
    DETAIL_MONTH_COLUMNS,
    FULL_MONTHS,
    MONTH_NUMBERS,
    PARSED_RENAMES,
    SHORT_MONTHS,
    TOTAL_ROW_LABEL,
    TOTALS_UNIT,
)


def rename_columns(df: DataFrame, renames: Mapping[str, str] = PARSED_RENAMES) -> DataFrame:
    """Renames columns by exact (case-sensitive) name; absent names are ignored, positions kept."""
    return df.toDF(*[renames.get(c, c) for c in df.columns])


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    value_columns: Mapping[str, str],
    name_column: str,
    value_column: str,
    value_type: T.DataType = T.DoubleType(),
) -> DataFrame:
    """Turns each ``{column: label}`` into a ``(name_column=label, value_column=value)`` row.

    Null values are kept; values are cast to one type first so mixed inputs can stack.
    """
    return df.select(
        *[F.col(f"`{c}`") for c in ids],
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(label).alias(name_column), F.col(f"`{c}`").cast(value_type).alias(value_column))
                    for c, label in value_columns.items()
                ]
            )
        ),
    )


def unpivot_months(
    df: DataFrame,
    ids: Sequence[str] = ("source", "product", "year", "region", "uf", "unit"),
    month_columns: Sequence[str] = DETAIL_MONTH_COLUMNS,
    labels: Sequence[str] = SHORT_MONTHS,
) -> DataFrame:
    """Wide detail (renamed) to ``(ids..., month, volume)``: one row per month column, nulls kept.

    Other columns (such as ``total``) are dropped. The month list is an argument, so a
    pivot showing fewer months can be reshaped too.
    """
    return unpivot_columns(df, [c for c in ids if c in df.columns], dict(zip(month_columns, labels)), "month", "volume")


def year_columns(df: DataFrame, prefix: str = "y") -> list[str]:
    """Year columns of wide totals: ``y2000`` style names."""
    return [c for c in df.columns if c.startswith(prefix) and c[len(prefix):].isdigit()]


def unpivot_years(df: DataFrame, ids: Sequence[str] = ("source", "month"), prefix: str = "y") -> DataFrame:
    """Wide totals to ``(ids..., year, volume)``, one row per year column, nulls kept."""
    cols = year_columns(df, prefix)
    return unpivot_columns(df, ids, {c: c[len(prefix):] for c in cols}, "year", "volume")


def fill_missing_totals(df: DataFrame, column: str = "volume") -> DataFrame:
    """Missing displayed totals count as zero."""
    return df.fillna(0.0, [column])


def label_totals(df: DataFrame) -> DataFrame:
    """Marks displayed totals as covering all states and all products, in cubic metres."""
    return df.withColumns({"uf": F.lit(ALL_STATES), "product": F.lit(ALL_PRODUCTS), "unit": F.lit(TOTALS_UNIT)})


def drop_total_rows(
    df: DataFrame, label: str = TOTAL_ROW_LABEL, ignore_case: bool = False, column: str = "month"
) -> DataFrame:
    """Removes the year-total row by its label. Rows with a null label are kept."""
    c = F.col(column)
    same = F.lower(c) == F.lower(F.lit(label)) if ignore_case else c == F.lit(label)
    return df.filter(~F.coalesce(same, F.lit(False)))


def enforce_schema(df: DataFrame, schema: T.StructType = CANONICAL_SCHEMA) -> DataFrame:
    """Selects, orders and casts the schema's columns; extra columns are dropped.

    Casts are ANSI: text that is not a number fails the job instead of turning into null.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class WideLayout:
    """Where a wide table keeps what: its columns, and the month number of each value column.

    ``unit`` is a column of the table, or with ``fixed_unit`` the one unit of all its rows.
    ``steps`` are applied in order to the long canonical rows, before they are stamped.
    """

    product: str
    year: str
    state: str
    months: Mapping[str, str]
    unit: str | None = None
    fixed_unit: str | None = None
    clean_labels: bool = True
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()


DETAIL_LAYOUT = WideLayout("combustivel", "ano", "estado", dict(zip(DETAIL_MONTH_COLUMNS, MONTH_NUMBERS)), unit="unidade")


def clean_detail_rows(
    detail: DataFrame,
    run_ts: str = DEFAULT_RUN_TS,
    keep: Sequence[str] = ("source",),
    layout: WideLayout = DETAIL_LAYOUT,
) -> DataFrame:
    """Wide detail to the canonical long fact, keeping the ``keep`` columns in front.

    Each input row gives one row per month column (repeated input rows each give their own),
    other columns are dropped, the year loses its ``.0``, the product label is cleaned and
    every row is stamped with the run's one load time. The whole chain is one projection over
    one ``Expand``: no shuffle.
    """
    ids = {"product": layout.product, "year": layout.year, "uf": layout.state}
    unit = F.lit(layout.fixed_unit) if layout.unit is None else F.col(f"`{layout.unit}`")
    wide = detail.select(
        *keep,
        *[F.col(f"`{column}`").alias(name) for name, column in ids.items()],
        unit.cast("string").alias("unit"),
        *[F.col(f"`{column}`") for column in layout.months],
    )
    long = unpivot_columns(wide, [*keep, *ids, "unit"], layout.months, "month", "volume")
    rows = long.select(
        *keep,
        year_month_key(normalize_year("year"), F.col("month")).alias("year_month"),
        F.col("uf").cast("string").alias("uf"),
        (clean_product_label("product") if layout.clean_labels else F.col("product")).alias("product"),
        "unit",
        F.col("volume").cast("double").alias("volume"),
    )
    for step in layout.steps:
        rows = step(rows)
    return rows.withColumn("created_at", run_timestamp(run_ts))


@dataclass(frozen=True)
class TotalsLayout:
    """Where a wide table of displayed totals keeps what: a row per month, a column per year.

    ``month`` is the column of month labels and ``labels`` gives their numbers. ``years`` gives the year
    of each value column. ``steps`` are applied in order to the long rows (``label``, ``year``, ``volume``)
    before missing volumes count as zero and before labels turn into numbers.
    """

    month: str
    labels: Mapping[str, str]
    years: Mapping[str, str]
    state: str = ALL_STATES
    product: str = ALL_PRODUCTS
    unit: str = TOTALS_UNIT
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()


def totals_layout(totals: DataFrame) -> TotalsLayout:
    """The layout of the parsed stage: month names in ``month`` and a column ``y2000`` for each year."""
    names = dict(zip([*SHORT_MONTHS, *FULL_MONTHS], MONTH_NUMBERS * 2))
    return TotalsLayout("month", names, {column: column[1:] for column in year_columns(totals)})


def clean_totals_rows(
    totals: DataFrame,
    run_ts: str = DEFAULT_RUN_TS,
    keep: Sequence[str] = ("source",),
    layout: TotalsLayout | None = None,
) -> DataFrame:
    """Wide displayed totals to canonical total rows, labelled all states, all products.

    A source's shown years are the year columns non-null in at least one of its rows; the
    others are not turned into rows. A month label that is not a month name gives a null
    period key and the row is kept. Missing cells count as zero.
    """
    layout = layout or totals_layout(totals)
    wide = totals.select(*keep, F.col(f"`{layout.month}`").alias("label"), *[F.col(f"`{c}`") for c in layout.years])
    shown = F.max(F.col("volume").isNotNull()).over(Window.partitionBy(*keep, "year"))
    long = unpivot_columns(wide, [*keep, "label"], layout.years, "year", "volume").withColumn("_shown", shown).filter("_shown")
    for step in layout.steps:
        long = step(long)
    number = F.try_element_at(F.create_map(*[F.lit(x) for pair in layout.labels.items() for x in pair]), F.col("label"))
    return fill_missing_totals(long).select(
        *keep,
        year_month_key(F.col("year"), number).alias("year_month"),
        F.lit(layout.state).alias("uf"),
        F.lit(layout.product).alias("product"),
        F.lit(layout.unit).alias("unit"),
        "volume",
        run_timestamp(run_ts).alias("created_at"),
    )
