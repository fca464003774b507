"""Purchasing analyses: purchase lists, order quantities, reorder points and overdue deliveries."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.analysis.policy import with_lead_time, with_reorder_point
from sparekeep.analysis.suppliers import delivery_days, supplier_lead_times
from sparekeep.functions.numeric import total_or_zero, squared, total, to_stable_decimal
from sparekeep.functions.text import normalize_label
from sparekeep.operators.joins import lookup_join
from sparekeep.schemas import TOTAL
from sparekeep.settings import SERVICE_LEVELS
from sparekeep.sources.scratch import materialize


def compute_stock_on_order(deliveries: DataFrame, as_of: date) -> DataFrame:
    """Return the quantity of each part that was ordered but not yet received on `as_of`."""
    open_lines = deliveries.filter(_is_open(as_of))
    return open_lines.groupBy("part_id").agg(total("quantity").alias("on_order"))


def purchase_list(
    policy: DataFrame, parts: DataFrame, on_hand: DataFrame, on_order: DataFrame
) -> DataFrame:
    """List parts whose stock on hand plus on order is at or below the stored policy's reorder point.

    `order_quantity` is the smallest whole quantity that raises that total above the reorder point.
    Inactive parts are excluded.
    """
    shortfall = F.col("reorder_point") - F.col("on_hand") - F.col("on_order")
    order_quantity = (F.floor(shortfall) + 1).cast("long")
    return (
        parts.filter(F.coalesce("active", F.lit(True)))
        .join(policy, "part_id")
        .join(on_hand, "part_id")
        .join(on_order, "part_id", "left")
        .withColumn("on_order", total_or_zero("on_order"))
        .filter(shortfall >= 0)
        .select(
            "part_id",
            "supplier",
            "abc_class",
            "reorder_point",
            "on_hand",
            "on_order",
            order_quantity.alias("order_quantity"),
            (order_quantity * F.col("unit_cost")).cast(TOTAL).alias("order_value"),
        )
    )


def compute_economic_order_quantities(
    demand_stats: DataFrame,
    parts: DataFrame,
    cost_per_order: float = 50.0,
    holding_rate: float = 0.25,
) -> DataFrame:
    """Compute the integer lot size that minimizes each part's annual ordering and holding cost (EOQ).

    `demand_stats` is the output of `demand_stats`. `holding_rate` is the annual holding cost
    as a fraction of unit cost. Parts without positive net demand or a positive cost are excluded.
    """
    annual_demand = F.col("mean_daily_demand") * 365
    holding_cost = F.col("unit_cost") * holding_rate
    # A lot size of q costs no more than q + 1 once q * (q + 1) >= EOQ^2, so take the smallest such q.
    eoq_squared = 2 * annual_demand * cost_per_order / holding_cost
    lot_size = F.greatest(
        F.ceil(to_stable_decimal(F.sqrt(eoq_squared + 0.25) - 0.5)), F.lit(1)
    )
    quantity = F.col("order_quantity")
    return (
        demand_stats.join(parts, "part_id")
        .filter((annual_demand > 0) & (holding_cost > 0))
        .withColumn("order_quantity", lot_size.cast("long"))
        .select(
            "part_id",
            annual_demand.alias("yearly_demand"),
            quantity,
            (annual_demand / quantity).alias("orders_per_year"),
            (
                annual_demand / quantity * cost_per_order + holding_cost * quantity / 2
            ).alias("yearly_cost"),
        )
    )


def compute_variable_lead_time_reorder_points(
    demand_stats: DataFrame,
    parts: DataFrame,
    deliveries: DataFrame,
    z_score: float = SERVICE_LEVELS[95],
    min_deliveries: int = 3,
) -> DataFrame:
    """Compute reorder points that account for variability in both lead time and demand.

    The policy assumes a fixed lead time, which understocks parts with unreliable suppliers.
    Returns one row per part in `demand_stats`, the output of `demand_stats`. `basis` names
    the lead time source: the part's deliveries (`own`) if at least `min_deliveries` have a valid
    lead time, then its supplier's (`supplier`) on the same condition, otherwise the `policy` value.
    """
    lead_times = deliveries.withColumns(
        {"days": delivery_days(), "supplier": normalize_label("supplier")}
    )

    def build_stats_struct(
        basis: str, count: Column, mean: Column, stddev: Column
    ) -> Column:
        return F.struct(
            F.lit(basis).alias("basis"),
            count.cast("long").alias("delivery_count"),
            mean.cast("double").alias("mean_days"),
            F.zeroifnull(stddev).alias("std_days"),
        ).alias(f"by_{basis}")

    def aggregate_lead_times(group_key: str, basis: str) -> DataFrame:
        stats = build_stats_struct(
            basis, F.count("days"), F.avg("days"), F.stddev_samp("days")
        )
        has_min_deliveries = F.col(f"by_{basis}.delivery_count") >= min_deliveries
        return lead_times.groupBy(group_key).agg(stats).filter(has_min_deliveries)

    part_suppliers = parts.select(
        "part_id", normalize_label("supplier").alias("supplier")
    )
    supplier_stats = materialize(aggregate_lead_times("supplier", "supplier"))
    policy_lead_time = F.when(F.col("lead_time_days") >= 0, F.col("lead_time_days"))
    policy_stats = build_stats_struct("policy", F.lit(0), policy_lead_time, F.lit(0.0))
    demand = F.col("mean_daily_demand")
    lead_time = F.col("times.mean_days")
    variance = lead_time * squared("std_daily_demand") + squared(
        demand * F.col("times.std_days")
    )
    return (
        with_reorder_point(with_lead_time(demand_stats, parts), z_score)
        .join(aggregate_lead_times("part_id", "own"), "part_id", "left")
        .join(
            lookup_join(
                part_suppliers, supplier_stats, "supplier", spread_by="part_id"
            ),
            "part_id",
            "left",
        )
        .withColumn("times", F.coalesce("by_own", "by_supplier", policy_stats))
        .select(
            "part_id",
            "times.*",
            F.col("reorder_point").alias("policy_reorder_point"),
            (demand * lead_time + z_score * F.sqrt(variance)).alias("reorder_point"),
        )
    )


def overdue_deliveries(deliveries: DataFrame, as_of: date) -> DataFrame:
    """Find purchase lines open longer than their supplier's historical p95 lead time on `as_of`.

    Open lines count as stock on order, so a stale one keeps its part off the purchase list.
    If the supplier is null or has no valid lead times, the p95 across all deliveries is used.
    """
    received = deliveries.filter(F.col("received_on") <= as_of)
    supplier_p95 = materialize(
        supplier_lead_times(received).select("supplier", "p95_days")
    )
    overall_stats = supplier_lead_times(received.withColumn("supplier", F.lit("all")))
    open_lines = deliveries.filter(_is_open(as_of)).select(
        "delivery_id",
        "part_id",
        normalize_label("supplier").alias("supplier"),
        "ordered_on",
        "quantity",
        F.datediff(F.lit(as_of), "ordered_on").alias("days_open"),
    )
    return (
        lookup_join(open_lines, supplier_p95, "supplier", spread_by="delivery_id")
        .withColumn(
            "usual_days",
            F.coalesce("p95_days", overall_stats.agg(F.max("p95_days")).scalar()),
        )
        .filter(F.col("days_open") > F.col("usual_days"))
        .select(*open_lines.columns, "usual_days")
    )


def _is_open(as_of: date) -> Column:
    received_on = F.col("received_on")
    return (F.col("ordered_on") <= as_of) & (
        received_on.isNull() | (received_on > as_of)
    )
