"""Demand patterns that a yearly mean hides: spikes, sales gaps, seasonality and trends.

Window functions here run over one row per part and day, so partition size is bounded by the number
of calendar days rather than by sales volume.
"""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.analysis.demand import aggregate_daily_demand
from sparekeep.functions.aggregates import collect_map
from sparekeep.functions.dates import Period, days_inclusive
from sparekeep.functions.numeric import (
    total_or_zero,
    safe_divide,
    sample_stddev,
    scaled_sum_of_squares,
    squared,
    total,
)
from sparekeep.functions.text import normalize_label


def aggregate_weekly_demand(sales: DataFrame, end_date: date, weeks: int) -> DataFrame:
    """Sum quantity per part and seven-day `week`, numbered from 1; the last ends on `end_date`."""
    period = Period.ending(end_date, 7 * weeks)
    week = F.ceil(period.day_number() / 7).cast("int")
    return (
        sales.filter(period.holds())
        .groupBy("part_id", week.alias("week"))
        .agg(total("quantity").alias("quantity"))
    )


def demand_spikes(
    sales: DataFrame,
    baseline_days: int = 28,
    min_selling_days: int = 7,
    z_threshold: int = 3,
) -> DataFrame:
    """Return days when a part's demand z-score against its trailing baseline exceeds `z_threshold`."""
    baseline_window = (
        Window.partitionBy("part_id")
        .orderBy(F.unix_date("sale_date"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_demand = aggregate_daily_demand(sales).withColumns(
        {
            "selling_days": F.count("*").over(baseline_window),
            "sold": F.sum("quantity").over(baseline_window),
            "squares": F.sum(squared("quantity")).over(baseline_window),
        }
    )
    # quantity > mean + z_threshold * stddev, squared and cross-multiplied to keep the comparison exact.
    excess = F.col("quantity") * baseline_days - F.col("sold")
    scaled_threshold = scaled_sum_of_squares("sold", "squares", baseline_days) * (
        z_threshold**2 * baseline_days
    )
    is_spike = (excess > 0) & (squared(excess) * (baseline_days - 1) > scaled_threshold)
    return daily_demand.filter(
        (F.col("selling_days") >= min_selling_days) & is_spike
    ).select(
        "part_id",
        "sale_date",
        "quantity",
        safe_divide("sold", baseline_days).alias("baseline_mean"),
        sample_stddev("sold", "squares", baseline_days).alias("baseline_std"),
    )


def suspected_stockouts(sales: DataFrame, missed_selling_days: int = 7) -> DataFrame:
    """Return gaps between sales in which at least `missed_selling_days` selling days were expected.

    `expected_quantity` is what the part would have sold during the gap at its average daily rate.
    """
    part_window = Window.partitionBy("part_id")
    gaps = aggregate_daily_demand(sales.filter(F.col("quantity") > 0)).select(
        "part_id",
        F.date_add(F.lag("sale_date").over(part_window.orderBy("sale_date")), 1).alias(
            "gap_start"
        ),
        F.date_sub("sale_date", 1).alias("gap_end"),
        F.count("*").over(part_window).alias("selling_days"),
        F.sum("quantity").over(part_window).alias("sold"),
        days_inclusive(
            F.min("sale_date").over(part_window), F.max("sale_date").over(part_window)
        ).alias("span"),
    )
    idle_days = days_inclusive("gap_start", "gap_end")
    return gaps.filter(
        idle_days * F.col("selling_days") >= F.col("span") * missed_selling_days
    ).select(
        "part_id",
        "gap_start",
        "gap_end",
        idle_days.cast("int").alias("idle_days"),
        (idle_days * safe_divide("sold", "span")).alias("expected_quantity"),
    )


def category_seasonality(
    sales: DataFrame, parts: DataFrame, period: Period
) -> DataFrame:
    """Return mean daily demand per category and month of year, and its ratio to the category mean."""
    monthly = (
        sales.filter(period.holds())
        .groupBy("part_id", F.month("sale_date").alias("month_no"))
        .agg(total("quantity").alias("quantity"))
        .join(
            parts.select("part_id", normalize_label("category").alias("category")),
            "part_id",
            "left",
        )
        .groupBy("category", "month_no")
        .agg(total("quantity").alias("quantity"))
    )
    categories = monthly.groupBy("category").agg(
        collect_map("month_no", "quantity").alias("by_month"),
        safe_divide(F.sum("quantity"), period.days).alias("overall_demand"),
    )
    days_per_month = Counter(day.month for day in period.dates())
    month_no = F.col("month_no")
    quantity = total_or_zero(F.col("by_month")[month_no])
    daily_demand = safe_divide(
        quantity, F.lit([days_per_month[month] for month in range(1, 13)])[month_no - 1]
    )
    return categories.withColumn(
        "month_no", F.explode(F.sequence(F.lit(1), F.lit(12)))
    ).select(
        "category",
        month_no,
        quantity.alias("quantity"),
        daily_demand.alias("daily_demand"),
        safe_divide(daily_demand, "overall_demand").alias("seasonal_index"),
    )


def demand_trend(sales: DataFrame, end_date: date, weeks: int = 52) -> DataFrame:
    """Fit a least-squares line to each part's weekly demand, counting weeks without sales as zero."""
    # Center the week number and double it so that it is an integer, which keeps all sums exact.
    centered_week = F.col("week") * 2 - (weeks + 1)
    week_sum_of_squares = weeks * (weeks**2 - 1) // 3
    sums = (
        aggregate_weekly_demand(sales, end_date, weeks)
        .groupBy("part_id")
        .agg(
            total("quantity").alias("sold"),
            F.sum(squared("quantity")).alias("squares"),
            F.sum(F.col("quantity") * centered_week).alias("tilt"),
        )
    )
    total_quantity = F.col("sold")
    sum_of_products = F.col("tilt")
    return sums.select(
        "part_id",
        safe_divide(total_quantity, weeks).alias("mean_weekly_demand"),
        safe_divide(sum_of_products * 2, week_sum_of_squares).alias("slope"),
        safe_divide(
            total_quantity * (weeks - 1) + sum_of_products * 3, weeks * (weeks - 1)
        ).alias("next_week"),
        safe_divide(
            squared(sum_of_products) * weeks,
            scaled_sum_of_squares(total_quantity, "squares", weeks)
            * week_sum_of_squares,
        ).alias("r_squared"),
    )
