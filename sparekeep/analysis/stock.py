"""Inventory analyses: stock on hand, ageing, excess stock, shrinkage and turnover."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.functions.dates import Period, days_inclusive
from sparekeep.functions.numeric import (
    total_or_zero,
    safe_divide,
    total,
    to_stable_decimal,
)
from sparekeep.operators.frames import union_by_name
from sparekeep.operators.joins import lookup_join
from sparekeep.operators.ordering import with_running_totals
from sparekeep.schemas import TOTAL
from sparekeep.sources.scratch import materialize


def build_stock_movements(deliveries: DataFrame, sales: DataFrame) -> DataFrame:
    """Union receipts and sale lines into `(line_id, part_id, day, received, sold)` rows."""
    receipts = deliveries.select("delivery_id", "part_id", "received_on", "quantity")
    sale_lines = sales.select("sale_id", "part_id", "sale_date", "quantity")
    common_cols = ("line_id", "part_id", "day")
    return union_by_name(
        [receipts.toDF(*common_cols, "received"), sale_lines.toDF(*common_cols, "sold")]
    )


def stock_on_hand(
    stock_counts: DataFrame, deliveries: DataFrame, sales: DataFrame, as_of: date
) -> DataFrame:
    """Compute stock at the end of `as_of`: the latest count, plus later receipts, minus later sales.

    A count already reflects same-day movements. Parts that were never counted are excluded.
    """
    latest_counts = materialize(
        stock_counts.dropna()
        .filter(F.col("counted_on") <= as_of)
        .groupBy("part_id")
        .agg(
            F.max(F.struct("counted_on", "count_id", "counted_quantity")).alias("count")
        )
        .select("part_id", "count.counted_on", "count.counted_quantity")
    )
    movements = build_stock_movements(deliveries, sales).filter(F.col("day") <= as_of)
    totals_since_count = (
        lookup_join(
            movements, latest_counts, "part_id", spread_by="line_id", how="inner"
        )
        .filter(F.col("day") > F.col("counted_on"))
        .groupBy("part_id")
        .agg(F.sum("received").alias("received"), F.sum("sold").alias("sold"))
    )
    received = total_or_zero("received")
    sold = total_or_zero("sold")
    on_hand = (F.col("counted_quantity") + received - sold).cast(TOTAL)
    return latest_counts.join(totals_since_count, "part_id", "left").withColumns(
        {"received": received, "sold": sold, "on_hand": on_hand}
    )


def stock_ageing(
    on_hand: DataFrame,
    deliveries: DataFrame,
    as_of: date,
    age_threshold_days: int = 365,
) -> DataFrame:
    """Compute the value and age of positive stock on hand, assuming FIFO.

    Stock is allocated to deliveries from newest to oldest. Any unallocated remainder is reported
    as `unexplained_quantity`.
    """
    positive_stock = materialize(
        on_hand.filter(F.col("on_hand") > 0).select("part_id", "on_hand")
    )
    quantity = F.col("quantity")
    received_on = F.col("received_on")
    fifo_layers = with_running_totals(
        deliveries.filter((quantity > 0) & (received_on <= as_of)).drop(
            "supplier", "ordered_on"
        ),
        {"quantity": quantity},
        order=[received_on.desc(), F.desc("delivery_id")],
        by=["part_id"],
    )
    allocated_quantity = F.least(
        quantity, F.col("on_hand") - F.col("running_quantity") + quantity
    )
    layer_value = allocated_quantity.cast(TOTAL) * F.col("unit_cost")
    allocations = (
        lookup_join(
            fifo_layers, positive_stock, "part_id", spread_by="delivery_id", how="inner"
        )
        .filter(allocated_quantity > 0)
        .groupBy("part_id")
        .agg(
            total(allocated_quantity).alias("assigned"),
            total(layer_value).alias("stock_value"),
            total(
                layer_value, received_on < as_of - timedelta(days=age_threshold_days)
            ).alias("old_value"),
            F.min(received_on).alias("oldest_receipt"),
        )
    )
    return positive_stock.join(allocations, "part_id", "left").select(
        "part_id",
        "on_hand",
        (F.col("on_hand") - total_or_zero("assigned"))
        .cast(TOTAL)
        .alias("unexplained_quantity"),
        total_or_zero("stock_value").alias("stock_value"),
        total_or_zero("old_value").alias("old_value"),
        "oldest_receipt",
    )


def excess_stock(
    on_hand: DataFrame, policy: DataFrame, parts: DataFrame, cover_days: int = 180
) -> DataFrame:
    """Find parts stocked at least one unit above their reorder point plus `cover_days` of mean demand.

    For a part without positive net demand, all stock is excess and `days_of_cover` is null. A part
    with demand but no reorder point is included, with a null excess, if its stock exceeds
    `cover_days` of demand.
    """
    demand = F.when(F.col("mean_daily_demand") > 0, F.col("mean_daily_demand"))
    required_stock = F.zeroifnull(F.zeroifnull("reorder_point") + demand * cover_days)
    max_excess = F.floor(to_stable_decimal(F.col("on_hand") - required_stock)).cast(
        "long"
    )
    excess = F.when(demand.isNull() | F.isnotnull("reorder_point"), max_excess)
    return (
        on_hand.join(policy, "part_id", "left")
        .join(parts, "part_id", "left")
        .filter(max_excess > 0)
        .select(
            "part_id",
            "abc_class",
            "on_hand",
            safe_divide("on_hand", demand).alias("days_of_cover"),
            excess.alias("excess_quantity"),
            (excess * F.col("unit_cost")).cast(TOTAL).alias("excess_value"),
        )
    )


def stock_shrinkage(
    stock_counts: DataFrame, deliveries: DataFrame, sales: DataFrame, parts: DataFrame
) -> DataFrame:
    """Reconcile stock counts with book inventory for each part counted on at least two days.

    Each count is compared with the previous count plus the movements in between. A positive
    `missing_quantity` indicates lost stock. `absolute_error` sums the absolute discrepancies, so
    shortages and overages do not cancel out.
    """
    part_window = Window.partitionBy("part_id").orderBy("day")
    discrepancy = F.col("missing")
    return (
        _build_daily_stock_ledger(stock_counts, deliveries, sales)
        .dropna(subset="opening")
        .withColumn("missing", F.lag("opening").over(part_window) - F.col("opening"))
        .dropna(subset="missing")
        .groupBy("part_id")
        .agg(
            F.count("*").alias("counts_checked"),
            F.count_if(discrepancy == 0).alias("counts_right"),
            total(discrepancy).alias("missing_quantity"),
            total(F.abs(discrepancy)).alias("absolute_error"),
        )
        .join(parts.select("part_id", "unit_cost"), "part_id", "left")
        .withColumn(
            "missing_value",
            (F.col("missing_quantity") * F.col("unit_cost")).cast(TOTAL),
        )
        .drop("unit_cost")
    )


def inventory_turnover(
    stock_counts: DataFrame,
    deliveries: DataFrame,
    sales: DataFrame,
    parts: DataFrame,
    classified_parts: DataFrame,
    period: Period,
) -> DataFrame:
    """Compute each counted part's mean stock, annualized turnover and tied-up capital for a period.

    A part is tracked from its first count. Daily stock matches `stock_on_hand`, with
    negative stock treated as zero. Only days with a count or movement are processed, and each
    balance is weighted by the number of days it remains in effect.
    """
    part_window = Window.partitionBy("part_id").orderBy("day")
    valid_through = F.coalesce(
        F.date_sub(F.lead("day").over(part_window), 1), F.lit(period.last)
    )
    on_hand, days = F.col("on_hand"), F.col("days")
    annual_turnover = (
        safe_divide("sold_quantity", "mean_stock") * 365 / F.col("tracked_days")
    )
    return (
        _build_daily_stock_ledger(stock_counts, deliveries, sales)
        .filter(F.col("day") <= period.last)
        .withColumns(
            {
                "on_hand": F.last("opening", ignorenulls=True).over(part_window)
                + F.col("moved"),
                "days": days_inclusive(
                    F.greatest("day", F.lit(period.first)), valid_through
                ),
            }
        )
        .filter(on_hand.isNotNull() & (days > 0))
        .groupBy("part_id")
        .agg(
            F.sum(days).alias("tracked_days"),
            F.sum(F.when(on_hand <= 0, days).otherwise(0)).alias("empty_days"),
            safe_divide(
                total(on_hand.cast(TOTAL) * days, on_hand > 0), F.sum(days)
            ).alias("mean_stock"),
            total("sold", period.holds("day")).alias("sold_quantity"),
        )
        .join(classified_parts.select("part_id", "abc_class"), "part_id", "left")
        .join(parts.select("part_id", "unit_cost"), "part_id", "left")
        .select(
            "part_id",
            "abc_class",
            "tracked_days",
            "empty_days",
            "mean_stock",
            "sold_quantity",
            annual_turnover.alias("yearly_turns"),
            (F.col("mean_stock") * F.col("unit_cost")).alias("tied_capital"),
        )
    )


def _build_daily_stock_ledger(
    stock_counts: DataFrame, deliveries: DataFrame, sales: DataFrame
) -> DataFrame:
    """Build a ledger with one row per part and day that has a stock count or movement.

    `sold` is the day's quantity sold and `moved` is the running net movement. On days with a count,
    `opening` is the implied opening balance: the count minus `moved`. It stays constant as long as
    the counts agree with book inventory.
    """
    daily_counts = (
        stock_counts.dropna()
        .groupBy("part_id", F.col("counted_on").alias("day"))
        .agg(F.max_by("counted_quantity", "count_id").alias("counted"))
    )
    part_window = Window.partitionBy("part_id").orderBy("day")
    return (
        union_by_name([build_stock_movements(deliveries, sales), daily_counts])
        .dropna(subset=["part_id", "day"])
        .groupBy("part_id", "day")
        .agg(
            total("received").alias("received"),
            total("sold").alias("sold"),
            F.max("counted").alias("counted"),
        )
        .withColumn("moved", F.sum(F.col("received") - F.col("sold")).over(part_window))
        .withColumn("opening", F.col("counted") - F.col("moved"))
    )
