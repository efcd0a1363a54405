"""Analytics over the published monthly fact.

Every report aggregates first (partial aggregation runs before the shuffle), so windows and
self joins only ever see one row per product and month, or per product, state and month:
their partitions are bounded by the calendar and the number of states, not by the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions import exact_sum


def _year(c: str = "year_month") -> Column:
    return F.substring(F.col(c), 1, 4)


def _month_index(c: str = "year_month") -> Column:
    """Months since year 0 of a ``yyyy-MM`` key, for calendar arithmetic without dates."""
    return F.substring(F.col(c), 1, 4).try_cast("int") * 12 + F.substring(F.col(c), 6, 2).try_cast("int") - 1


def _month_key(index: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(index / 12).cast("int"), (index % 12 + 1).cast("int"))


WELL_FORMED_MONTH = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def product_month_totals(sales: DataFrame) -> DataFrame:
    """National volume per product and month: exact sum, distinct states and row count."""
    return sales.groupBy("product", "year_month").agg(
        exact_sum("volume").alias("volume"),
        F.count_distinct("uf").alias("states"),
        F.count(F.lit(1)).alias("rows"),
    )


def volume_rollup(sales: DataFrame) -> DataFrame:
    """Volume rolled up from (product, year) to product and to the grand total.

    ``grouping_id`` tells a rolled-up null from a null product or year in the data.
    """
    return (
        sales.withColumn("year", _year())
        .rollup("product", "year")
        .agg(exact_sum("volume").alias("volume"), F.grouping_id().alias("_gid"))
        .select(
            F.when(F.col("_gid") == 0, "product_year").when(F.col("_gid") == 1, "product").otherwise("all").alias("level"),
            "product",
            "year",
            "volume",
        )
    )


def state_year_totals(sales: DataFrame) -> DataFrame:
    """Volume per state, product and year, with the number of months that report a volume."""
    return (
        sales.filter(F.col("uf").isNotNull() & F.col("product").isNotNull() & F.col("year_month").isNotNull())
        .withColumn("year", _year())
        .groupBy("uf", "product", "year")
        .agg(
            exact_sum("volume").alias("volume"),
            F.count_distinct(F.when(F.col("volume").isNotNull(), F.col("year_month"))).alias("months"),
        )
    )


def monthly_product_series(sales: DataFrame) -> DataFrame:
    """One row per product and well-formed month with its national volume."""
    return (
        sales.filter(F.col("product").isNotNull() & F.col("year_month").rlike(WELL_FORMED_MONTH))
        .groupBy("product", "year_month")
        .agg(exact_sum("volume").alias("volume"))
    )


def year_over_year_growth(sales: DataFrame) -> DataFrame:
    """Each product's monthly volume against the same month a year earlier (an equi self join)."""
    monthly = monthly_product_series(sales).withColumn("_m", _month_index())
    previous = monthly.select(
        F.col("product").alias("_p"), (F.col("_m") + 12).alias("_pm"), F.col("volume").alias("previous")
    )
    joined = monthly.join(previous, (F.col("product") == F.col("_p")) & (F.col("_m") == F.col("_pm")), "left")
    growth = F.when(F.col("previous") != 0, (F.col("volume") - F.col("previous")) / F.col("previous"))
    return joined.select("product", "year_month", "volume", "previous", growth.alias("growth"))


def rolling_12m_volume(sales: DataFrame) -> DataFrame:
    """Trailing twelve-month volume of each product at every month it reports.

    A range frame over the month index: absent months add nothing. The window is partitioned
    by product over one row per month, so a partition holds at most the calendar's months.
    """
    monthly = (
        sales.filter(F.col("product").isNotNull() & F.col("year_month").isNotNull())
        .groupBy("product", "year_month")
        .agg(F.sum(F.col("volume").cast("decimal(28,10)")).alias("_v"))
        .withColumn("_m", _month_index())
    )
    w = Window.partitionBy("product").orderBy("_m").rangeBetween(-11, 0)
    return monthly.select(
        "product",
        "year_month",
        F.sum("_v").over(w).cast("double").alias("volume_12m"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"),
    )


def top_states_per_product(sales: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` states by yearly volume per product; ties by state name, null volumes last."""
    yearly = (
        sales.filter(F.col("product").isNotNull() & F.col("uf").isNotNull() & F.col("year_month").isNotNull())
        .withColumn("year", _year())
        .groupBy("product", "year", "uf")
        .agg(exact_sum("volume").alias("volume"))
    )
    w = Window.partitionBy("product", "year").orderBy(F.col("volume").desc_nulls_last(), F.col("uf").asc())
    return (
        yearly.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("product", "year", "rank", "uf", "volume")
    )


def state_share(sales: DataFrame) -> DataFrame:
    """Each state's share of its product's national volume in a month."""
    per_state = (
        sales.filter(
            F.col("product").isNotNull() & F.col("uf").isNotNull() & F.col("year_month").isNotNull() & F.col("volume").isNotNull()
        )
        .groupBy("product", "year_month", "uf")
        .agg(F.sum(F.col("volume").cast("decimal(28,10)")).alias("_v"))
    )
    national = F.sum("_v").over(Window.partitionBy("product", "year_month"))
    return per_state.select(
        "product",
        "year_month",
        "uf",
        F.col("_v").cast("double").alias("volume"),
        F.when(national != 0, F.col("_v").cast("double") / national.cast("double")).alias("share"),
    )


def missing_months(sales: DataFrame) -> DataFrame:
    """Months without a row inside each product and state's own span of months.

    The span is generated from the first and last month (bounded by the calendar) and the
    present months are removed with an anti join.
    """
    keyed = sales.filter(F.col("product").isNotNull() & F.col("uf").isNotNull() & F.col("year_month").isNotNull())
    present = keyed.select("product", "uf", "year_month").distinct()
    spans = present.groupBy("product", "uf").agg(
        F.min("year_month").alias("_first"), F.max("year_month").alias("_last")
    )
    expected = spans.select(
        "product",
        "uf",
        F.explode(
            F.sequence(
                F.to_date(F.concat("_first", F.lit("-01"))),
                F.to_date(F.concat("_last", F.lit("-01"))),
                F.expr("INTERVAL 1 MONTH"),
            )
        ).alias("_d"),
    ).select("product", "uf", F.date_format("_d", "yyyy-MM").alias("year_month"))
    return expected.join(present, ["product", "uf", "year_month"], "left_anti")


def partition_inventory(sales: DataFrame) -> DataFrame:
    """Per lake partition (product, month): rows, missing volumes, total volume and load time."""
    return sales.groupBy("product", "year_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("volume").isNull()).alias("null_volumes"),
        exact_sum("volume").alias("volume"),
        F.max("created_at").alias("created_at"),
    )


def forecast_volume(sales: DataFrame, months: int = 12) -> DataFrame:
    """Each product's national volume for the months after its last one, from trend and season.

    Least squares of volume = slope * t + effect of the calendar month. The slope follows from
    deviations from each calendar month's own means; null where the history can't tell it.
    """
    valid = sales.where(F.col("product").isNotNull() & F.col("year_month").rlike(WELL_FORMED_MONTH))
    history = product_month_totals(valid).where("volume IS NOT NULL").select("product", _month_index().alias("t"), "volume")
    season = Window.partitionBy("product", F.col("t") % 12)
    apart = history.withColumns({"mean_t": F.avg("t").over(season), "mean_v": F.avg("volume").over(season)})
    d = F.col("t") - F.col("mean_t")
    fitted = apart.groupBy("product").agg(
        F.try_divide(F.sum(d * (F.col("volume") - F.col("mean_v"))), F.sum(d * d)).alias("slope"),
        F.max("t").alias("last"),
        F.count(F.lit(1)).alias("history_months"),
        F.map_from_entries(F.collect_set(F.struct((F.col("t") % 12).alias("m"), F.struct("mean_t", "mean_v")))).alias("means"),
    )
    ahead = fitted.select("*", F.explode(F.sequence(F.col("last") + 1, F.col("last") + months)).alias("t"))
    mean = F.try_element_at("means", F.col("t") % 12)
    return ahead.select(
        "product",
        _month_key(F.col("t")).alias("year_month"),
        (mean["mean_v"] + F.col("slope") * (F.col("t") - mean["mean_t"])).alias("forecast"),
        "history_months",
    )


def suspect_volumes(sales: DataFrame, limit: float = 6) -> DataFrame:
    """Published figures far from what their product and state usually report.

    Far is more than ``limit`` times the group's median absolute deviation from its median; if that is
    0, any other figure is. Null products and states form groups too. Spark's percentile keeps one
    count per distinct volume of a group, so repeated figures take no room.
    """
    group = {"_product": "product", "_uf": "uf"}

    def with_median(rows: DataFrame, value: Column, name: str) -> DataFrame:
        medians = rows.groupBy(*group.values()).agg(F.median(value).alias(name)).withColumnsRenamed({v: k for k, v in group.items()})
        same = [F.col(k).eqNullSafe(F.col(v)) for k, v in group.items()]
        return rows.join(medians, same).drop(*group)

    known = sales.filter("volume IS NOT NULL").select("product", "uf", "year_month", "volume")
    away = F.abs(F.col("volume") - F.col("median"))
    rated = with_median(with_median(known, F.col("volume"), "median"), away, "mad")
    score = F.try_divide(F.col("volume") - F.col("median"), F.col("mad"))
    return rated.filter(away > limit * F.col("mad")).withColumn("score", score)
