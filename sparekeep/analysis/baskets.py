"""Market basket analysis. A basket is the set of distinct parts sold on one order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.functions.numeric import safe_divide
from sparekeep.operators.components import (
    symmetrize_edges,
    connected_components,
    with_component_totals,
)
from sparekeep.operators.frames import explode_records
from sparekeep.operators.itemsets import frequent_itemsets, frequent_pairs_with_support
from sparekeep.sources.scratch import materialize


def parts_sold_together(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Return both directions of each pair of parts that share at least `min_orders` orders.

    `confidence` is the fraction of the part's orders that also contain the companion. `lift` is the
    confidence divided by the fraction of all orders that contain the companion.
    """
    basket_items = _get_basket_items(sales)
    left, right = (
        F.struct(F.col(side).alias("id"), F.col(f"{side}_support").alias("orders"))
        for side in ("left", "right")
    )
    directed_pairs = explode_records(
        {"part": left, "companion": right}, {"part": right, "companion": left}
    )
    total_orders = basket_items.agg(F.count_distinct("basket")).scalar()
    confidence = safe_divide("count", "part.orders")
    pairs = frequent_pairs_with_support(basket_items, min_orders).select(
        "count", directed_pairs
    )
    return pairs.select(
        F.col("part.id").alias("part_id"),
        F.col("companion.id").alias("companion_id"),
        F.col("count").alias("shared_orders"),
        confidence.alias("confidence"),
        (confidence * safe_divide(total_orders, "companion.orders")).alias("lift"),
    )


def find_part_families(
    sales: DataFrame, min_orders: int = 3, min_share_pct: int = 10
) -> DataFrame:
    """Group parts into families, the connected components of the co-purchase graph.

    Two parts are linked if they share at least `min_orders` orders, and these make up at least
    `min_share_pct` percent of each part's orders. A family's id is its lowest part id.
    """
    pairs = frequent_pairs_with_support(
        _get_basket_items(sales), min_orders, min_share_pct
    )
    edges = materialize(pairs.select("left", "right"))
    families = with_component_totals(
        connected_components(edges),
        "node",
        F.min("node").alias("family_id"),
        F.count("*").alias("family_size"),
    )
    degrees = (
        symmetrize_edges(edges).groupBy("node").agg(F.count("*").alias("link_count"))
    )
    return families.join(degrees, "node").withColumnRenamed("node", "part_id")


def find_service_kits(
    sales: DataFrame, min_orders: int = 5, max_size: int = 4
) -> DataFrame:
    """Return itemsets of three to `max_size` parts that occur in at least `min_orders` orders."""
    return frequent_itemsets(_get_basket_items(sales), min_orders, max_size).select(
        F.array_join(F.col("items").cast("array<string>"), ",").alias("kit"),
        F.size("items").alias("kit_size"),
        F.col("count").alias("order_count"),
    )


def _get_basket_items(sales: DataFrame) -> DataFrame:
    order_lines = sales.filter((F.col("quantity") > 0) & F.col("order_ref").isNotNull())
    return materialize(
        order_lines.select("order_ref", "part_id").distinct().toDF("basket", "item")
    )
