"""Daily demand per part, and its mean and standard deviation with no-sale days counted as zero.

The sales calendar spans the first to the last sale date across all parts, including days when the
shop is closed. Returns are negative lines and are netted against sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.functions.aggregates import collect_map
from sparekeep.functions.dates import days_inclusive, month_start
from sparekeep.functions.numeric import (
    total_or_zero,
    safe_divide,
    sample_stddev,
    squared,
    total,
)
from sparekeep.operators.tasks import repartition_for_expansion
from sparekeep.settings import PolicySettings

_MONTH_DAYS = range(1, 32)


def filter_to_analysis_window(sales: DataFrame, settings: PolicySettings) -> DataFrame:
    """Filter sales to the policy's analysis window."""
    sales = sales.filter(F.col("sale_date") >= settings.window_start)
    return (
        sales.filter(F.col("sale_date") <= settings.until) if settings.until else sales
    )


def aggregate_daily_demand(sales: DataFrame) -> DataFrame:
    """Return quantity, value and line count per part and day; days without sales are omitted."""
    return sales.groupBy("part_id", "sale_date").agg(
        total("quantity").alias("quantity"),
        total("line_total").alias("sales_value"),
        F.count("*").alias("line_count"),
    )


def get_date_bounds(sales: DataFrame) -> DataFrame:
    """Return one row with the first and last sale date; both are null if `sales` is empty."""
    return sales.agg(
        F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day")
    )


def compute_demand_moments(
    daily_demand: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate daily demand into the per-part sufficient statistics for the inventory policy."""
    return daily_demand.groupBy(*by, "part_id").agg(
        total("quantity").alias("total_quantity"),
        total("sales_value").alias("total_value"),
        F.sum(squared("quantity")).alias("squares"),
        F.count("*").alias("selling_days"),
        F.min("sale_date").alias("first_day"),
        F.max("sale_date").alias("last_day"),
    )


def combine_moments(moments: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge `compute_demand_moments` results from non-overlapping periods."""
    return moments.groupBy(*by, "part_id").agg(
        total("total_quantity").alias("total_quantity"),
        total("total_value").alias("total_value"),
        F.sum("squares").alias("squares"),
        F.sum("selling_days").alias("selling_days"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def with_demand_stats(
    moments: DataFrame, calendar_days: Column | None = None
) -> DataFrame:
    """Add `calendar_days`, `mean_daily_demand` and `std_daily_demand` to the demand moments.

    If `calendar_days` is not provided, `moments` is scanned a second time to compute it.
    """
    if calendar_days is None:
        calendar_days = moments.agg(
            days_inclusive(F.min("first_day"), F.max("last_day"))
        ).scalar()
    return moments.withColumn("calendar_days", calendar_days).withColumns(
        {
            "mean_daily_demand": safe_divide("total_quantity", "calendar_days"),
            "std_daily_demand": sample_stddev(
                "total_quantity", "squares", "calendar_days"
            ),
        }
    )


def build_sales_calendar(sales: DataFrame) -> DataFrame:
    """Return the overall line count, part count, quantity and value for every calendar day."""
    date_spine = get_date_bounds(sales).select(
        F.posexplode(F.sequence("first_day", "last_day")).alias("offset", "sale_date")
    )
    daily_totals = (
        aggregate_daily_demand(sales)
        .groupBy("sale_date")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("part_count"),
            F.sum("quantity").alias("quantity"),
            F.sum("sales_value").alias("sales_value"),
        )
    )
    return date_spine.join(daily_totals, "sale_date", "left").select(
        "sale_date",
        (F.col("offset") + 1).alias("day_no"),
        F.zeroifnull("line_count").alias("line_count"),
        F.zeroifnull("part_count").alias("part_count"),
        total_or_zero("quantity").alias("quantity"),
        total_or_zero("sales_value").alias("sales_value"),
    )


def fill_demand_gaps(sales: DataFrame) -> DataFrame:
    """Return a quantity for every sold part and calendar day, zero-filling days without sales."""
    exploded = _build_monthly_demand_arrays(sales).select(
        "*", F.posexplode("quantities").alias("offset", "quantity")
    )
    return exploded.select(
        "part_id", F.date_add("first_day", "offset").alias("sale_date"), "quantity"
    )


def demand_matrix(sales: DataFrame) -> DataFrame:
    """Pivot demand to one row per sold part and month, with the days as columns `d01` to `d31`.

    A value is null if the day doesn't exist in that month or is outside the sales calendar.
    """
    monthly_arrays = _build_monthly_demand_arrays(sales).withColumn(
        "from_day", F.dayofmonth("first_day")
    )
    day_exprs = [
        f"get(quantities, {day} - from_day) AS d{day:02}" for day in _MONTH_DAYS
    ]
    return monthly_arrays.selectExpr("part_id", "sale_month", *day_exprs)


def compute_dense_series_stats(series: DataFrame) -> DataFrame:
    """Return the mean and sample standard deviation per part of an already gap-filled series."""
    quantity = F.col("quantity").cast("double")
    return series.groupBy("part_id").agg(
        F.avg(quantity).alias("mean_daily_demand"),
        F.zeroifnull(F.stddev_samp(quantity)).alias("std_daily_demand"),
    )


def _build_monthly_demand_arrays(sales: DataFrame) -> DataFrame:
    """Return an array of daily `quantities` per sold part and month, starting at `first_day`.

    Arrays are clipped to the sales calendar. Zeros are filled in after the last shuffle, so they
    never cross the network.
    """
    zero_filled_days_sql = ", ".join(f"coalesce(sold[{day}], 0)" for day in _MONTH_DAYS)
    per_part = (
        repartition_for_expansion(aggregate_daily_demand(sales), "part_id")
        .groupBy("part_id", month_start("sale_date").alias("sale_month"))
        .agg(collect_map(F.dayofmonth("sale_date"), "quantity").alias("sold"))
        .withColumn("days", F.expr(f"array({zero_filled_days_sql})"))
        .groupBy("part_id")
        .agg(collect_map("sale_month", "days").alias("months"))
        .withColumn("calendar", get_date_bounds(sales).select(F.struct("*")).scalar())
    )
    month, start, end = map(
        F.col, ("sale_month", "calendar.first_day", "calendar.last_day")
    )
    months = F.sequence(month_start(start), end, F.expr("INTERVAL 1 MONTH"))
    quantities = F.coalesce(
        F.col("months")[month], F.array_repeat(F.lit(0), len(_MONTH_DAYS))
    )
    first_day = F.greatest(month, start)
    last_day = F.least(F.last_day(month), end)
    return per_part.withColumn("sale_month", F.explode(months)).select(
        "part_id",
        month,
        first_day.alias("first_day"),
        F.slice(
            quantities, F.dayofmonth(first_day), F.datediff(last_day, first_day) + 1
        ).alias("quantities"),
    )
