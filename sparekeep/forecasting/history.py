"""Point-in-time demand histories for building training examples at rolling forecast origins."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sparekeep.analysis.demand import aggregate_daily_demand
from sparekeep.functions.dates import Period
from sparekeep.operators.tasks import repartition_for_expansion

LOOKBACK_DAYS = 365


def get_training_origins(
    cutoff: date, horizon_days: int, num_origins: int
) -> list[date]:
    """Return forecast origins whose full horizon ends by the cutoff, so their labels are known."""
    return [
        cutoff - timedelta(days=horizon_days * step)
        for step in range(1, num_origins + 1)
    ]


def group_demand_history(
    sales: DataFrame, origins: Sequence[date], horizon_days: int
) -> GroupedData:
    """Group daily demand by part and `origin`, covering each origin's lookback year and horizon.

    `age` is the number of days before the origin: 0 on the origin and negative within the horizon.
    """
    start_date = min(origins) - timedelta(days=LOOKBACK_DAYS - 1)
    end_date = max(origins) + timedelta(days=horizon_days)
    # Repartition before exploding by origin to avoid shuffling the expanded rows.
    return (
        repartition_for_expansion(
            aggregate_daily_demand(sales.filter(Period(start_date, end_date).holds())),
            "part_id",
        )
        .withColumn("origin", F.explode(F.lit(list(origins))))
        .withColumn("age", F.datediff("origin", "sale_date"))
        .filter(F.col("age").between(-horizon_days, LOOKBACK_DAYS - 1))
        .groupBy("part_id", "origin")
    )


def within_last(days: int) -> Column:
    """Return a predicate for rows in the trailing window of `days` days ending on the origin."""
    return F.col("age").between(0, days - 1)


def in_horizon() -> Column:
    return F.col("age") < 0
