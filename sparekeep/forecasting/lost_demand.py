"""Estimate demand that went unrecorded because a part was out of stock.

A stock-out leaves a gap in a part's sales, which the policy mistakes for low demand. Book stock
is too unreliable to detect these gaps, as parts keep selling while it shows zero. Gaps are
therefore detected from the sales data, and stock records only serve as supporting evidence.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.analysis.demand import (
    aggregate_daily_demand,
    compute_demand_moments,
    with_demand_stats,
)
from sparekeep.analysis.policy import with_lead_time, with_reorder_point
from sparekeep.analysis.workshop import WAITING
from sparekeep.functions.dates import days_inclusive
from sparekeep.functions.numeric import safe_divide, sample_stddev
from sparekeep.operators.frames import union_by_name
from sparekeep.operators.tasks import estimate_num_partitions
from sparekeep.settings import SERVICE_LEVELS
from sparekeep.sources.scratch import materialize

# Compare a gap with this many selling days on either side, so a low season isn't flagged.
_NEIGHBOUR_SELLING_DAYS = 20

# Resumed sales are attributed to a delivery received at most this many days earlier.
_RESTOCK_DAYS = 2


def find_shortage_signals(
    stock_counts: DataFrame, deliveries: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the days a part was `missing` (in a stock count or at a lift) or `restocked`."""
    return union_by_name(
        [
            stock_counts.filter(F.col("counted_quantity") <= 0).selectExpr(
                "part_id", "counted_on AS day", "true AS missing"
            ),
            events.filter(F.col("stage") == WAITING).selectExpr(
                "part_id", "CAST(event_time AS DATE) AS day", "true AS missing"
            ),
            deliveries.filter(F.col("quantity") > 0).selectExpr(
                "part_id", "received_on AS day", "true AS restocked"
            ),
        ]
    ).dropna(subset=["part_id", "day"])


def find_stockouts(
    sales: DataFrame,
    signals: DataFrame,
    as_of: date,
    max_p_value: float = 1e-4,
    max_p_value_if_confirmed: float = 0.01,
    doubtful_after_days: int = 120,
) -> DataFrame:
    """Find sales gaps that are improbable at the local sales rate and estimate `lost_quantity`.

    A gap is `confirmed` if the part was reported missing during it or a delivery ended it. A gap
    still open on `as_of` must be confirmed, since the part may simply have been discontinued.
    For the same reason, an unconfirmed gap is `doubtful` if it exceeds `doubtful_after_days` or
    twice the length of the baseline period used to estimate the rate.

    Pass the full sales history, then `clip` the result to the period of interest.
    """
    # Match the partitioning and ordering of `_build_selling_days` to avoid another sort.
    part_window = Window.partitionBy("part_id").orderBy("day_no")
    full_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_last_neighbour(col_name: str) -> Column:
        return F.coalesce(
            F.lead(col_name, _NEIGHBOUR_SELLING_DAYS + 1).over(part_window),
            F.last(col_name).over(full_window),
        )

    def sum_neighbours(running_col: str) -> Column:
        return get_last_neighbour(running_col) - F.zeroifnull(
            F.lag(running_col, _NEIGHBOUR_SELLING_DAYS + 1).over(part_window)
        )

    first_neighbour_day = F.coalesce(
        F.lag("day", _NEIGHBOUR_SELLING_DAYS).over(part_window),
        F.first("day").over(full_window),
    )
    resumed_on = F.lead("day").over(part_window)
    last_missing = F.when(resumed_on.isNull(), F.col("last_missing_ever")).otherwise(
        F.lead("last_missing_before").over(part_window)
    )
    is_confirmed = (last_missing >= F.col("day")) | F.lead("just_restocked").over(
        part_window
    )
    gaps = _build_selling_days(sales, signals).select(
        "part_id",
        F.date_add("day", 1).alias("first_day"),
        F.coalesce(F.date_sub(resumed_on, 1), F.lit(as_of)).alias("last_day"),
        resumed_on.isNotNull().alias("ended"),
        F.coalesce(is_confirmed, F.lit(False)).alias("confirmed"),
        sum_neighbours("running_sales").alias("nearby_sales"),
        sum_neighbours("running_quantity").alias("nearby_quantity"),
        days_inclusive(first_neighbour_day, get_last_neighbour("day")).alias(
            "nearby_span"
        ),
    )

    gap_days = days_inclusive("first_day", "last_day")
    baseline_days = F.col("nearby_span") - F.when(F.col("ended"), gap_days).otherwise(0)
    baseline_gap_count = F.col("nearby_sales") - F.when(F.col("ended"), 2).otherwise(1)
    # Probability of a gap at least this long, allowing for a rate estimated from only a few gaps.
    p_value = F.pow(
        safe_divide(baseline_days, baseline_days + gap_days), baseline_gap_count
    )
    threshold = F.when(F.col("confirmed"), max_p_value_if_confirmed).when(
        F.col("ended"), max_p_value
    )
    is_long = gap_days > F.least(baseline_days * 2, F.lit(doubtful_after_days))
    return gaps.filter((gap_days > 0) & (p_value <= threshold)).select(
        "part_id",
        "first_day",
        "last_day",
        gap_days.alias("days"),
        "confirmed",
        (is_long & ~F.col("confirmed")).alias("doubtful"),
        (gap_days * safe_divide("nearby_quantity", baseline_days)).alias(
            "lost_quantity"
        ),
    )


def clip(stockouts: DataFrame, start: date) -> DataFrame:
    """Clip each stock-out to the days on or after `start` and prorate its lost quantity."""
    first_day = F.greatest("first_day", F.lit(start))
    days = days_inclusive(first_day, "last_day")
    lost_quantity = F.col("lost_quantity") * days / F.col("days")
    return stockouts.filter(days > 0).withColumns(
        {"first_day": first_day, "days": days, "lost_quantity": lost_quantity}
    )


def correct_for_stockouts(
    sales: DataFrame,
    parts: DataFrame,
    stockouts: DataFrame,
    z: float = SERVICE_LEVELS[95],
) -> DataFrame:
    """Compute each sold part's demand and reorder point before and after stock-out correction.

    The corrected mean includes the lost quantity, and the corrected standard deviation excludes
    stock-out days. Parts with no stock-outs are unchanged. Doubtful gaps are reported in separate
    columns for a buyer to review and do not affect the correction.
    """
    is_doubtful = F.col("doubtful")
    losses = stockouts.groupBy("part_id").agg(
        F.count_if(~is_doubtful).alias("stockouts"),
        F.count_if("confirmed").alias("confirmed_stockouts"),
        F.sum(F.when(~is_doubtful, F.col("days"))).alias("stockout_days"),
        F.sum(F.when(~is_doubtful, F.col("lost_quantity"))).alias("lost_quantity"),
        F.count_if(is_doubtful).alias("doubtful_pauses"),
        F.sum(F.when(is_doubtful, F.col("days"))).alias("doubtful_days"),
        F.sum(F.when(is_doubtful, F.col("lost_quantity"))).alias("doubtful_quantity"),
    )
    stats = with_demand_stats(
        materialize(compute_demand_moments(aggregate_daily_demand(sales)))
    )
    recorded = (
        with_reorder_point(with_lead_time(stats, parts), z)
        .join(losses, "part_id", "left")
        .fillna(0, losses.columns)
    )
    in_stock_days = F.greatest(
        F.col("calendar_days") - F.col("stockout_days"), "selling_days"
    )
    total_demand = F.col("total_quantity") + F.col("lost_quantity")
    corrected = recorded.withColumns(
        {
            "recorded_daily_demand": F.col("mean_daily_demand"),
            "recorded_reorder_point": F.col("reorder_point"),
            "mean_daily_demand": safe_divide(total_demand, "calendar_days"),
            "std_daily_demand": sample_stddev(
                "total_quantity", "squares", in_stock_days
            ),
        }
    )
    return with_reorder_point(corrected, z).select(
        *losses.columns,
        F.col("total_quantity").alias("sold_quantity"),
        "recorded_daily_demand",
        F.col("mean_daily_demand").alias("true_daily_demand"),
        "recorded_reorder_point",
        F.col("reorder_point").alias("corrected_reorder_point"),
    )


def _build_selling_days(sales: DataFrame, signals: DataFrame) -> DataFrame:
    """Return one row per part and selling day, with running totals and shortage signals."""
    positive_sales = sales.filter(F.col("quantity") > 0).selectExpr(
        "part_id", "sale_date AS day", "quantity"
    )
    sales_and_signals = union_by_name([positive_sales, signals])
    part_window = Window.partitionBy("part_id").orderBy("day_no")
    full_window = part_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = part_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = part_window.rowsBetween(Window.unboundedPreceding, -1)
    restock_window = part_window.rangeBetween(-_RESTOCK_DAYS, 0)
    missing_on = F.when(F.col("missing"), F.col("day"))
    return (
        sales_and_signals.groupBy("part_id", "day")
        .agg(
            F.sum("quantity").alias("quantity"),
            F.bool_or("missing").alias("missing"),
            F.bool_or("restocked").alias("restocked"),
        )
        .repartition(estimate_num_partitions(sales_and_signals), "part_id")
        .withColumn("day_no", F.unix_date("day"))
        .withColumns(
            {
                "running_sales": F.count("quantity").over(running_window),
                "running_quantity": F.sum("quantity").over(running_window),
                "last_missing_ever": F.max(missing_on).over(full_window),
                "last_missing_before": F.max(missing_on).over(preceding_window),
                "just_restocked": F.bool_or("restocked").over(restock_window),
            }
        )
        .filter(F.isnotnull("quantity"))
    )
