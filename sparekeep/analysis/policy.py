"""The inventory policy: each sold part's ABC class, safety stock and reorder point.

    safety stock  = z * standard deviation of daily demand * sqrt(lead time)
    reorder point = mean daily demand * lead time + safety stock

Parts with no sales in the analysis window are omitted; `classes.dead_stock` lists them.
Inactive parts are treated like any other.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.analysis.demand import (
    filter_to_analysis_window,
    combine_moments,
    aggregate_daily_demand,
    compute_demand_moments,
    with_demand_stats,
)
from sparekeep.functions.dates import Period, days_inclusive
from sparekeep.functions.numeric import count_true, to_stable_decimal
from sparekeep.operators.frames import constant_frame, explode_records
from sparekeep.operators.pareto import ABC_CLASSES, classify_abc
from sparekeep.operators.tasks import repartition_for_expansion
from sparekeep.schemas import INVENTORY_POLICY
from sparekeep.settings import DEFAULT_LEAD_TIME_DAYS, SERVICE_LEVELS, PolicySettings
from sparekeep.sources.scratch import materialize

POLICY_COLUMNS = [name for name in INVENTORY_POLICY.names if name != "updated_at"]


def inventory_policy(
    sales: DataFrame, parts: DataFrame, settings: PolicySettings
) -> DataFrame:
    """Compute the unrounded policy in a single scan of the sales in the analysis window."""
    moments = compute_demand_moments(
        aggregate_daily_demand(filter_to_analysis_window(sales, settings))
    )
    return compute_policy_from_moments(moments, parts, settings)


def compute_policy_from_moments(
    moments: DataFrame,
    parts: DataFrame,
    settings: PolicySettings,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the unrounded policy for each `by` group from `compute_demand_moments` output."""
    date_bound_aggs = {"first_day": F.min, "last_day": F.max}
    classified = classify_abc(
        moments, by=by, limits=settings.class_limits, extremes=date_bound_aggs
    )
    calendar_days = days_inclusive("overall_first_day", "overall_last_day")
    stats = with_lead_time(with_demand_stats(classified, calendar_days), parts)
    return with_reorder_point(stats, settings.z).select(*by, *POLICY_COLUMNS)


def round_policy(policy: DataFrame) -> DataFrame:
    """Round double columns half away from zero to their scale in the stored policy schema."""
    return policy.withColumns(
        {
            name: to_stable_decimal(name).cast(INVENTORY_POLICY[name].dataType)
            for name, dtype in policy.dtypes
            if dtype == "double"
        }
    )


def compute_policy_snapshots(
    sales: DataFrame, parts: DataFrame, dates: Sequence[date], settings: PolicySettings
) -> DataFrame:
    """Compute a point-in-time policy for each of the `dates`, with that date as `as_of`.

    The windows overlap, but sales are scanned once: days that belong to the same set of windows are
    pre-aggregated, and only those partial aggregates are replicated to each window.
    """
    window_ends = sorted(set(dates))
    window_starts = [
        replace(settings, as_of=as_of).window_start for as_of in window_ends
    ]
    sale_date = F.col("sale_date")
    daily_demand = aggregate_daily_demand(
        sales.filter(Period(window_starts[0], window_ends[-1]).holds())
    ).withColumns(
        {
            "begun": count_true(sale_date >= start for start in window_starts),
            "ended": count_true(sale_date > end for end in window_ends),
        }
    )
    open_windows = F.slice(
        F.lit(window_ends), F.col("ended") + 1, F.col("begun") - F.col("ended")
    )
    # Partitioning by part lets both aggregations run without another shuffle.
    segments = compute_demand_moments(
        repartition_for_expansion(daily_demand, "part_id"), by=["begun", "ended"]
    )
    moments = combine_moments(
        segments.withColumn("as_of", F.explode(open_windows)), by=["as_of"]
    )
    return compute_policy_from_moments(
        materialize(moments), parts, settings, by=["as_of"]
    )


def compare_policies(
    old_policy: DataFrame, new_policy: DataFrame, parts: DataFrame
) -> DataFrame:
    """Return each part's old and new class and reorder point, with the change type as `movement`."""

    def select_with_prefix(policy: DataFrame, prefix: str) -> DataFrame:
        return policy.select("part_id", "abc_class", "reorder_point").toDF(
            "part_id", f"{prefix}_class", f"{prefix}_reorder_point"
        )

    movement = (
        F.when(F.isnull("old_class"), "entered")
        .when(F.isnull("new_class"), "left")
        .when(F.col("old_class") != F.col("new_class"), "reclassed")
        .otherwise("same")
    )
    return (
        select_with_prefix(old_policy, "old")
        .join(select_with_prefix(new_policy, "new"), "part_id", "full")
        .join(parts, "part_id", "left")
        .select(
            "part_id",
            "part_code",
            "old_class",
            "new_class",
            "old_reorder_point",
            "new_reorder_point",
            movement.alias("movement"),
        )
    )


def demand_stats(sales: DataFrame) -> DataFrame:
    """Return each part's daily demand mean and sample standard deviation over the sales calendar."""
    return with_demand_stats(
        materialize(compute_demand_moments(aggregate_daily_demand(sales)))
    ).select(
        "part_id",
        "calendar_days",
        "selling_days",
        "mean_daily_demand",
        "std_daily_demand",
    )


def with_lead_time(df: DataFrame, parts: DataFrame) -> DataFrame:
    """Add `lead_time_days`, using the default if it is null or the part is not in the catalog."""
    joined = df.join(parts.select("part_id", "lead_time_days"), "part_id", "left")
    return joined.fillna({"lead_time_days": DEFAULT_LEAD_TIME_DAYS})


def with_reorder_point(stats: DataFrame, z: Column | float) -> DataFrame:
    """Add `safety_stock` and `reorder_point`; both are null for a negative lead time."""
    lead_time = F.when(F.col("lead_time_days") >= 0, F.col("lead_time_days"))
    safety_stock = F.col("std_daily_demand") * z * F.sqrt(lead_time)
    return stats.withColumns(
        {
            "safety_stock": safety_stock,
            "reorder_point": F.col("mean_daily_demand") * lead_time + safety_stock,
        }
    )


def compute_reorder_points_by_service_level(
    sales: DataFrame,
    parts: DataFrame,
    service_levels: Mapping[int, float] = SERVICE_LEVELS,
) -> DataFrame:
    """Return each sold part's safety stock and reorder point at each service level."""
    stats = with_lead_time(demand_stats(sales), parts).select(
        "*", _explode_service_levels(service_levels)
    )
    return with_reorder_point(stats, F.col("z")).select(
        "part_id", "service_level", "lead_time_days", "safety_stock", "reorder_point"
    )


def stock_budget(
    policy: DataFrame,
    parts: DataFrame,
    service_levels: Mapping[int, float] = SERVICE_LEVELS,
) -> DataFrame:
    """Return the cost of safety stock and lead-time demand per class and service level.

    Parts without a unit cost or a valid lead time are counted as unpriced.
    """
    # Safety stock is proportional to z, so it is priced once, at z = 1, and scaled afterwards.
    per_part = with_reorder_point(with_lead_time(policy, parts), z=1.0).join(
        parts.select("part_id", "unit_cost"), "part_id", "left"
    )
    safety_value = F.col("safety_stock") * F.col("unit_cost")
    lead_demand_value = (
        F.col("mean_daily_demand") * F.col("lead_time_days") * F.col("unit_cost")
    )
    per_class = per_part.groupBy("abc_class").agg(
        F.count(safety_value).alias("priced_parts"),
        F.count_if(safety_value.isNull()).alias("unpriced_parts"),
        F.sum(safety_value).alias("safety_value"),
        F.sum(F.when(safety_value.isNotNull(), lead_demand_value)).alias(
            "lead_demand_value"
        ),
    )
    return (
        constant_frame(policy.sparkSession, "abc_class", ABC_CLASSES)
        .join(per_class, "abc_class", "left")
        .fillna(0)
        .select("*", _explode_service_levels(service_levels))
        .select(
            "abc_class",
            "service_level",
            "priced_parts",
            "unpriced_parts",
            (F.col("safety_value") * F.col("z")).alias("safety_value"),
            "lead_demand_value",
        )
    )


def _explode_service_levels(service_levels: Mapping[int, float]) -> Column:
    return explode_records(
        *[{"service_level": level, "z": z} for level, z in service_levels.items()]
    )
