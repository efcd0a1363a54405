"""Checks on delivered workbook files and their pivot caches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import exact_sum, round_half_even
from tallyframe.operators.pivots import CACHE_KEY, cache_layouts, record_has_bad_index
from tallyframe.schema import MONTH_NUMBERS
from tallyframe.sources.lake import written


def duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Checksums delivered more than once: deliveries, distinct workbooks, arrival span."""
    return (
        files.groupBy("checksum")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("workbook_id").alias("workbook_ids"),
            F.min("arrived_at").alias("first_arrived"),
            F.max("arrived_at").alias("last_arrived"),
        )
        .filter(F.col("deliveries") > 1)
    )


def late_deliveries(files: DataFrame, max_delay_days: float = 7) -> DataFrame:
    """Deliveries that arrived more than ``max_delay_days`` after the file was last modified."""
    delay = (F.unix_micros("arrived_at") - F.unix_micros("modified_at")) / F.lit(3_600_000_000.0)
    return (
        files.select("workbook_id", "path", "modified_at", "arrived_at")
        .distinct()
        .withColumn("delay_hours", delay)
        .filter(F.col("delay_hours") > F.lit(float(max_delay_days) * 24.0))
    )


def cache_health(fields: DataFrame, records: DataFrame) -> DataFrame:
    """Per cache that has fields: whether it has records and whether any index is out of range.

    The records that point out of range are written before they are reduced to caches, since an
    aggregate right after the join would keep a hot cache in one task.
    """
    layouts = written(cache_layouts(fields, {}).select(*CACHE_KEY, "_sizes"), "cache-sizes")
    outside = records.join(layouts, CACHE_KEY).where(record_has_bad_index(F.col("cells"), F.col("_sizes")))
    bad = written(outside.select(*CACHE_KEY), "bad-records").distinct().withColumn("_bad", F.lit(True))
    filled = records.select(*CACHE_KEY).distinct().withColumn("_filled", F.lit(True))
    return layouts.join(filled, CACHE_KEY, "left").join(bad, CACHE_KEY, "left").select(
        *CACHE_KEY, F.col("_filled").isNotNull().alias("has_records"), F.col("_bad").isNotNull().alias("bad_index")
    )


def delivery_restatements(files: DataFrame, detail: DataFrame, precision: int = 5) -> DataFrame:
    """Figures of a delivery that differ from those of the latest earlier one with the same key.

    ``detail``: canonical long rows with their ``workbook_id``. A figure is the exact sum of a
    delivery's volumes for a product, state and month. The months of a year are summed and compared
    side by side in one row, so their common keys are shuffled once, not twelve times. Windows hold
    one row per delivery.
    """
    key = ["product", "uf", "year_month"]
    arrived = files.groupBy("workbook_id").agg(F.min("arrived_at").alias("arrived_at"))
    # Place 0 is for periods that don't end in a month; they stay whole.
    endings = ["", *MONTH_NUMBERS]
    place = F.array_position(F.array(*map(F.lit, MONTH_NUMBERS)), F.right("year_month", F.lit(2))).cast("int")
    placed = detail.dropna(subset=key).select("workbook_id", "product", "uf", "year_month", "volume", place.alias("_place"))
    year = F.left("year_month", F.length("year_month") - F.when(F.col("_place") > 0, 2).otherwise(0))
    years = (
        placed.groupBy("workbook_id", "product", "uf", year.alias("_year"))
        .agg(
            F.bit_or(F.expr("shiftleft(1, _place)")).alias("_filled"),
            *[exact_sum(F.when(F.col("_place") == i, F.col("volume"))).alias(f"_{i}") for i in range(len(endings))],
        )
        .join(arrived, "workbook_id")
    )
    earlier = Window.partitionBy("product", "uf", "_year").orderBy("arrived_at", "workbook_id").rowsBetween(Window.unboundedPreceding, -1)
    figures = []
    for i, ending in enumerate(endings):
        figure = F.when(F.col("_filled").bitwiseAND(1 << i) != 0, F.struct("workbook_id", F.col(f"_{i}").alias("volume")))
        figures.append(F.struct(F.lit(ending).alias("_ending"), figure.alias("_now"), F.last(figure, ignorenulls=True).over(earlier).alias("_before")))
    side_by_side = years.select("product", "uf", "_year", "arrived_at", F.array(*figures).alias("_figures"))
    paired = side_by_side.select("product", "uf", "_year", "arrived_at", F.inline("_figures")).where("_now IS NOT NULL AND _before IS NOT NULL")
    volume, previous = F.col("_now.volume"), F.col("_before.volume")
    same = round_half_even(volume, precision).eqNullSafe(round_half_even(previous, precision))
    return paired.where(~same).select(
        "product",
        "uf",
        F.concat("_year", "_ending").alias("year_month"),
        "_now.workbook_id",
        "arrived_at",
        volume.alias("volume"),
        F.col("_before.workbook_id").alias("previous_workbook_id"),
        previous.alias("previous_volume"),
        (volume - previous).alias("delta"),
    )


def quarantine_workbooks(
    files: DataFrame, catalog: DataFrame, fields: DataFrame, records: DataFrame, pivot_name: str
) -> DataFrame:
    """Every reason a delivered workbook cannot be processed or needs attention.

    'no_pivot', 'missing_named_pivot', 'bad_index', 'no_records' and 'repeated_delivery'.
    All inputs are reduced to one row per workbook or cache before they meet.
    """
    deliveries = files.groupBy("workbook_id").agg(F.count(F.lit(1)).alias("_deliveries"))
    pivots = catalog.groupBy("workbook_id").agg(
        F.count(F.lit(1)).alias("_pivots"), F.count_if(F.col("pivot_name") == pivot_name).alias("_named")
    )
    used = catalog.select(*CACHE_KEY).distinct()
    health = cache_health(fields, records)
    used_health = (
        used.join(health, CACHE_KEY, "left")
        .groupBy("workbook_id")
        .agg(
            F.max(F.coalesce(F.col("bad_index"), F.lit(False))).alias("_bad"),
            F.max(~F.coalesce(F.col("has_records"), F.lit(False))).alias("_empty"),
        )
    )
    wb = deliveries.join(pivots, "workbook_id", "left").join(used_health, "workbook_id", "left")
    reasons = F.array(
        F.when(F.coalesce(F.col("_pivots"), F.lit(0)) == 0, F.lit("no_pivot")),
        F.when((F.col("_pivots") > 0) & (F.col("_named") == 0), F.lit("missing_named_pivot")),
        F.when(F.coalesce(F.col("_bad"), F.lit(False)), F.lit("bad_index")),
        F.when(F.coalesce(F.col("_empty"), F.lit(False)), F.lit("no_records")),
        F.when(F.col("_deliveries") > 1, F.lit("repeated_delivery")),
    )
    return wb.select("workbook_id", F.explode(F.array_compact(reasons)).alias("reason"))


def workbook_field_layouts(fields: DataFrame) -> DataFrame:
    """Distinct cache field layouts (names by position) with how many caches and workbooks use
    each, and the sorted names of fields that carry a dictionary in any cache of the layout.

    Per-layout sets are built from exploded names with ``collect_set``, which deduplicates
    before the shuffle, so a layout shared by millions of caches stays a small group.
    """
    per_cache = fields.groupBy(*CACHE_KEY).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("field_idx", "field_name"))), lambda s: s["field_name"]).alias("layout"),
        F.collect_set(F.when(F.col("shared_items").isNotNull(), F.col("field_name"))).alias("_dict"),
    )
    return (
        per_cache.select("layout", *CACHE_KEY, F.explode_outer("_dict").alias("_f"))
        .groupBy("layout")
        .agg(
            F.count_distinct(*CACHE_KEY).alias("caches"),
            F.count_distinct("workbook_id").alias("workbooks"),
            F.sort_array(F.collect_set("_f")).alias("dictionary_fields"),
        )
    )
