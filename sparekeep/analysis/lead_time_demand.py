"""Empirical lead-time demand, used to validate reorder points that assume a normal distribution.

A run is a sliding window of consecutive days within a period, one lead time long. Runs overlap.
Parts whose lead time is under a day or longer than the period have no runs and are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.analysis.demand import aggregate_daily_demand, compute_demand_moments
from sparekeep.analysis.policy import round_policy, with_lead_time, with_reorder_point
from sparekeep.functions.dates import Period
from sparekeep.functions.numeric import (
    lower_quantile,
    total_or_zero,
    safe_divide,
    sample_stddev,
)
from sparekeep.operators.frames import explode_records
from sparekeep.schemas import TOTAL
from sparekeep.settings import SERVICE_LEVELS


def compute_lead_time_demand(
    sales: DataFrame, parts: DataFrame, period: Period
) -> DataFrame:
    """Return lead-time `demand` values and their frequency in `runs` per part sold in the period.

    Demand changes only when a selling day enters or leaves the sliding window, so the cost scales
    with the number of selling days rather than parts * days.
    """
    lead_time = F.col("lead_time_days")
    day = period.day_number()
    daily_demand = with_lead_time(
        aggregate_daily_demand(sales.filter(period.holds())), parts
    )
    start_upper_bound = period.days + 2 - lead_time
    deltas = daily_demand.filter(lead_time.between(1, period.days)).select(
        "part_id",
        "lead_time_days",
        explode_records(
            {
                "start": F.greatest(day - lead_time + 1, F.lit(1)),
                "change": F.col("quantity"),
            },
            {
                "start": F.least(day + 1, start_upper_bound),
                "change": -F.col("quantity"),
            },
        ),
    )
    window = Window.partitionBy("part_id").orderBy("start")
    # Demand is zero after the last change, so that row also counts the runs before the first change.
    wrapped_start = start_upper_bound + F.first("start").over(window) - 1
    next_start = F.coalesce(F.lead("start").over(window), wrapped_start)
    return deltas.select(
        "part_id",
        "lead_time_days",
        F.sum("change").over(window).cast(TOTAL).alias("demand"),
        (next_start - F.col("start")).alias("runs"),
    ).filter(F.col("runs") > 0)


def compute_empirical_reorder_points(
    sales: DataFrame,
    parts: DataFrame,
    period: Period,
    service_levels: Sequence[int] = (90, 95, 99),
) -> DataFrame:
    """Return the minimum stock per part that covers each service level's percentage of runs."""
    part_window = Window.partitionBy("part_id")
    cumulative_runs = compute_lead_time_demand(sales, parts, period).withColumns(
        {
            "covered_runs": F.sum("runs").over(part_window.orderBy("demand")),
            "all_runs": period.days + 1 - F.col("lead_time_days"),
        }
    )
    return cumulative_runs.groupBy("part_id", "lead_time_days").agg(
        *[
            lower_quantile("demand", "covered_runs", "all_runs", level).alias(
                f"point_{level}"
            )
            for level in service_levels
        ]
    )


def backtest_reorder_points(
    sales: DataFrame,
    parts: DataFrame,
    train_period: Period,
    test_period: Period,
    z: float = SERVICE_LEVELS[95],
) -> DataFrame:
    """Fit reorder points on `train_period`, and count the runs in `test_period` that exceed them."""
    stats = compute_demand_moments(
        aggregate_daily_demand(sales.filter(train_period.holds()))
    ).select(
        "part_id",
        safe_divide("total_quantity", train_period.days).alias("mean_daily_demand"),
        sample_stddev("total_quantity", "squares", train_period.days).alias(
            "std_daily_demand"
        ),
    )
    lead_time = F.col("lead_time_days")
    reorder_points = round_policy(
        with_reorder_point(with_lead_time(stats, parts), z)
        .filter(lead_time.between(1, test_period.days))
        .select(
            "part_id",
            "reorder_point",
            (test_period.days + 1 - lead_time).alias("run_count"),
        )
    )
    is_stockout = F.col("demand") > F.col("reorder_point")
    stockout_runs = F.sum(F.when(is_stockout, F.col("runs")).otherwise(0))
    return (
        reorder_points.join(
            compute_lead_time_demand(sales, parts, test_period), "part_id", "left"
        )
        .withColumns(
            {"demand": total_or_zero("demand"), "runs": F.coalesce("runs", "run_count")}
        )
        .groupBy("part_id", "reorder_point", "run_count")
        .agg(
            stockout_runs.cast("int").alias("short_runs"),
            F.max("demand").alias("peak_demand"),
        )
        .withColumn(
            "achieved_level",
            safe_divide(F.col("run_count") - F.col("short_runs"), "run_count"),
        )
    )
