"""DuckDB statements of the reports that SQL can state, by query name.

Each statement reads the delivered tables registered as views under their own names.
"""

from tallyframe.plans import  reshape, revisions, rules, sales, workbooks

ORACLES = {
    "product_month_totals": sales.PRODUCT_MONTH_TOTALS_SQL,
    "volume_rollup": sales.VOLUME_ROLLUP_SQL,
    "state_year_totals": sales.STATE_YEAR_TOTALS_SQL,
    "year_over_year_growth": sales.YEAR_OVER_YEAR_GROWTH_SQL,
    "rolling_12m_volume": sales.ROLLING_12M_VOLUME_SQL,
    "top_states_per_product": sales.TOP_STATES_PER_PRODUCT_SQL,
    "state_share": sales.STATE_SHARE_SQL,
    "missing_months": sales.MISSING_MONTHS_SQL,
    "partition_inventory": sales.PARTITION_INVENTORY_SQL,
    "normalize_year": rules.NORMALIZE_YEAR_SQL,
    "clean_product_label": rules.CLEAN_PRODUCT_LABEL_SQL,
    "round_precision": rules.ROUND_PRECISION_SQL,
    "late_revisions": revisions.LATE_REVISIONS_SQL,
    "feed_file_summary": revisions.FEED_FILE_SUMMARY_SQL,
    "pivot_dictionaries": workbooks.PIVOT_DICTIONARIES_SQL,
    "missing_to_null": rules.MISSING_TO_NULL_SQL,
    "rename_columns": reshape.RENAME_COLUMNS_SQL,
    "unpivot_months": reshape.UNPIVOT_MONTHS_SQL,
    "unpivot_years": reshape.UNPIVOT_YEARS_SQL,
    "workbook_scan": workbooks.WORKBOOK_SCAN_SQL,
    "pivot_records": workbooks.PIVOT_RECORDS_SQL,
    "dictionary_decode": workbooks.DICTIONARY_DECODE_SQL,
    "new_keys_from_revisions": revisions.NEW_KEYS_FROM_REVISIONS_SQL,
    "revision_volume_change": revisions.REVISION_VOLUME_CHANGE_SQL,
}
