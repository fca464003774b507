"""Estimate lost sales from the stockout log kept at the sales counters.

Each entry covers `first_day` through `last_day` inclusive, and is open-ended if `last_day` is null.
Entries may be duplicated or overlap. Those with a null `part_id` or `first_day`, or that end before
they start, are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.analysis.demand import aggregate_daily_demand
from sparekeep.functions.dates import Period
from sparekeep.functions.numeric import safe_divide, total


def expand_stockout_days(stockout_log: DataFrame, period: Period) -> DataFrame:
    """Explode stockout entries into distinct `(part_id, sale_date)` rows within the period."""
    start_date = F.greatest("first_day", F.lit(period.first))
    end_date = F.least("last_day", F.lit(period.last))
    return (
        stockout_log.filter(
            F.isnotnull("part_id") & F.isnotnull("first_day") & (start_date <= end_date)
        )
        .select(
            "part_id", F.explode(F.sequence(start_date, end_date)).alias("sale_date")
        )
        .distinct()
    )


def stockout_losses(
    stockout_log: DataFrame, sales: DataFrame, period: Period
) -> DataFrame:
    """Compute stockout days and estimated lost sales for each part with a stockout in the period.

    Expected sales on stockout days are based on the part's daily average over its in-stock days.
    The loss is expected minus actual sales on stockout days, floored at 0. Losses are null for a
    part that was out of stock for the whole period.
    """
    stockout_days = expand_stockout_days(stockout_log, period).withColumn(
        "out", F.lit(True)
    )
    is_in_stock = F.isnull("out")
    part_totals = (
        aggregate_daily_demand(sales.filter(period.holds()))
        .join(stockout_days, ["part_id", "sale_date"], "full")
        .groupBy("part_id")
        .agg(
            F.count("out").alias("days_out"),
            total("quantity", is_in_stock).alias("quantity"),
            total("sales_value", is_in_stock).alias("value"),
            total("quantity", ~is_in_stock).alias("quantity_meanwhile"),
            total("sales_value", ~is_in_stock).alias("value_meanwhile"),
        )
    )
    days_out = F.col("days_out")
    days_in_stock = period.days - days_out

    def estimate_loss(metric: str) -> Column:
        scaled_loss = (
            F.col(metric) * days_out - F.col(f"{metric}_meanwhile") * days_in_stock
        )
        return safe_divide(F.greatest(scaled_loss, F.lit(0)), days_in_stock).alias(
            f"lost_{metric}"
        )

    return part_totals.filter(days_out > 0).select(
        "part_id",
        days_out,
        safe_divide(days_in_stock, period.days).alias("availability"),
        safe_divide("quantity", days_in_stock).alias("daily_demand_in_stock"),
        estimate_loss("quantity"),
        estimate_loss("value"),
    )
