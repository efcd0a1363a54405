"""Scalar rules as Spark Column expressions.

Everything here stays inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.schema import FULL_MONTHS, MONTH_NUMBERS, SHORT_MONTHS

# Decimal type used to add volumes exactly: 18 integer digits, 10 fractional ones.
EXACT_SUM_INPUT = T.DecimalType(28, 10)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(t: Column | str, v: Column | str) -> Column:
    """Value of a pivot-cache cell: null for a missing cell (``t = 'm'``) or NaN text."""
    t, v = _col(t), _col(v)
    return F.when(t.eqNullSafe("m") | (F.lower(v) == "nan"), F.lit(None).cast("string")).otherwise(v)


def normalize_year(c: Column | str) -> Column:
    """A year as text without a trailing ``.0``: 2015.0 gives '2015'; null stays null."""
    return F.regexp_replace(_col(c).cast("string"), r"\.0$", "")


def _month_map() -> Column:
    pairs = list(zip(SHORT_MONTHS, MONTH_NUMBERS)) + list(zip(FULL_MONTHS, MONTH_NUMBERS))
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(pairs)])


def month_number(c: Column | str) -> Column:
    """Two-digit month number of a short or full Portuguese month name, by exact match; else null."""
    return F.try_element_at(_month_map(), _col(c))


def clean_product_label(c: Column | str) -> Column:
    """Removes every ' (m3)' and then turns every ' )' into ')'; nothing else changes."""
    return F.replace(F.replace(_col(c), F.lit(" (m3)"), F.lit("")), F.lit(" )"), F.lit(")"))


def year_month_key(year: Column | str, month: Column | str) -> Column:
    """``yyyy-MM`` period key; null when either part is null (``concat`` propagates nulls)."""
    return F.concat(_col(year), F.lit("-"), _col(month))


def run_timestamp(run_ts: str | _dt.datetime = "2024-06-30 12:00:00") -> Column:
    """One TIMESTAMP_NTZ literal for the load time of a whole run."""
    if isinstance(run_ts, _dt.datetime):
        run_ts = run_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(run_ts).cast(T.TimestampNTZType())


def parse_year_month(c: Column | str) -> Column:
    """First day of a ``yyyy-MM`` month as a date. A malformed key fails the job (ANSI parsing)."""
    c = _col(c)
    well_formed = c.rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])$")
    return F.when(
        c.isNull() | well_formed,
        F.to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd"),
    ).otherwise(F.raise_error(F.concat(F.lit("malformed period key: "), c)).cast("date"))


def round_half_even(c: Column | str, precision: int = 5) -> Column:
    """Rounds to ``precision`` decimals, ties to even on the stored binary value, in double arithmetic."""
    scale = float(10**precision)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def exact_sum(c: Column | str) -> Column:
    """Sum of non-null values computed in decimal, so the result does not depend on partitioning.

    Null when every value is null, as SQL ``SUM``.
    """
    return F.sum(_col(c).cast(EXACT_SUM_INPUT)).cast(T.DoubleType())


def cell_number(c: Column | str) -> Column:
    """A text cell read as a double; text that is not a number fails the job."""
    return _col(c).cast(T.DoubleType())
