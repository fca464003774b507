"""Match returns to their original sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.operators.joins import lookup_join

_ORDER_PART_KEYS = ["order_ref", "part_id"]


def match_returns(sales: DataFrame) -> DataFrame:
    """Match each return to the latest sale of the same part and order, on or before the return date.

    `over_returned` flags returns whose combined quantity exceeds their matched sale. Lines are
    aggregated to one row per order, part and day before sorting, avoiding a many-to-many join.
    """
    quantity = F.col("quantity")
    returns = sales.filter(quantity < 0)
    related_lines = lookup_join(
        sales,
        returns.select(_ORDER_PART_KEYS).distinct(),
        _ORDER_PART_KEYS,
        spread_by="sale_id",
        how="semi",
    )
    daily_activity = related_lines.groupBy(*_ORDER_PART_KEYS, "sale_date").agg(
        F.max(F.when(quantity > 0, F.struct("sale_date", "sale_id", "quantity"))).alias(
            "sale"
        ),
        F.sum(F.when(quantity < 0, -quantity)).alias("returned"),
    )
    matches = (
        daily_activity.withColumn(
            "original",
            F.max("sale").over(
                Window.partitionBy(_ORDER_PART_KEYS).orderBy("sale_date")
            ),
        )
        .filter(F.col("returned").isNotNull())
        .select(
            *_ORDER_PART_KEYS,
            "sale_date",
            "original",
            F.sum("returned")
            .over(Window.partitionBy(*_ORDER_PART_KEYS, "original"))
            .alias("returned"),
        )
    )
    return lookup_join(
        returns, matches, [*_ORDER_PART_KEYS, "sale_date"], spread_by="sale_id"
    ).select(
        F.col("sale_id").alias("return_id"),
        "part_id",
        (-quantity).alias("returned_quantity"),
        F.col("original.sale_id").alias("original_id"),
        F.datediff("sale_date", "original.sale_date").alias("days_to_return"),
        (F.col("returned") > F.col("original.quantity")).alias("over_returned"),
    )
