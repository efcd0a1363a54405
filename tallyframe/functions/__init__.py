"""Column builders for the scalar rules of the lake. All are built-in Spark expressions."""

from tallyframe.functions.columns import (
    cell_number,
    clean_product_label,
    exact_sum,
    missing_to_null,
    month_number,
    normalize_year,
    parse_year_month,
    round_half_even,
    run_timestamp,
    year_month_key,
)

__all__ = [
    "cell_number",
    "clean_product_label",
    "exact_sum",
    "missing_to_null",
    "month_number",
    "normalize_year",
    "parse_year_month",
    "round_half_even",
    "run_timestamp",
    "year_month_key",
]
