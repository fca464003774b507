"""Sales aggregates for dashboards: exact rollups, and sketches that need almost no shuffle.

Categories and suppliers are not normalized; parts missing from the catalog are grouped under null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.functions.aggregates import approx_top_k, distinct_sketch
from sparekeep.functions.dates import month_start
from sparekeep.functions.numeric import total
from sparekeep.operators.frames import union_by_name
from sparekeep.operators.joins import find_skewed_values, lookup_join
from sparekeep.operators.tasks import estimate_num_partitions

_ROLLUP_KEYS = ("sale_month", "category", "supplier")
_ROLLUP_DEPTHS = range(len(_ROLLUP_KEYS) + 1)


def aggregate_monthly_sales(sales: DataFrame) -> DataFrame:
    """Return line and part counts, date range, quantity and value for each month with sales."""
    return sales.groupBy(month_start("sale_date").alias("sale_month")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("part_id").alias("part_count"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
        total("quantity").alias("total_quantity"),
        total("line_total").alias("total_value"),
    )


def sales_rollup(sales: DataFrame, parts: DataFrame) -> DataFrame:
    """Roll up sales by month, category and supplier; `depth` is the number of grouping keys used.

    Parts and orders are counted at their first occurrence, which makes their distinct counts
    additive, so only the finest-grained groups are rolled up. A distinct count inside the rollup
    would hold every order in memory once per depth.
    """
    lines = sales.withColumn("sale_month", month_start("sale_date"))
    part_attributes = parts.select("part_id", "category", "supplier")
    num_partitions = estimate_num_partitions(sales)
    sums = [total(name).alias(name) for name in ("quantity", "line_total")]
    part_months = (
        lines.groupBy("sale_month", "part_id")
        .agg(F.count("*").alias("lines"), *sums)
        .join(part_attributes, "part_id", "left")
    )
    amounts = _count_first_occurrences(
        part_months, "part_id", num_partitions, F.sum("lines").alias("lines"), *sums
    )
    order_counts = _count_first_occurrences(
        _get_order_rollup_keys(lines, part_attributes, num_partitions),
        "order_ref",
        num_partitions,
    )

    depth = len(_ROLLUP_KEYS) - F.bit_count(F.grouping_id())

    def count_distinct_at_depth(column: str) -> Column:
        return F.zeroifnull(
            F.array(*[F.sum(f"{column}_{level}") for level in _ROLLUP_DEPTHS])[depth]
        )

    return (
        union_by_name([amounts, order_counts])
        .rollup(*_ROLLUP_KEYS)
        .agg(
            depth.alias("depth"),
            F.sum("lines").alias("line_count"),
            count_distinct_at_depth("part_id").alias("part_count"),
            count_distinct_at_depth("order_ref").alias("order_count"),
            total("quantity").alias("total_quantity"),
            total("line_total").alias("total_value"),
        )
        .select(
            "depth",
            *_ROLLUP_KEYS,
            "line_count",
            "part_count",
            "order_count",
            "total_quantity",
            "total_value",
        )
    )


def estimate_distinct_orders(sales: DataFrame, parts: DataFrame) -> DataFrame:
    """Estimate distinct orders and parts per category, by month and over the trailing 12 months."""
    monthly = (
        _with_category(sales, parts)
        .groupBy("category", month_start("sale_date").alias("sale_month"))
        .agg(
            F.count("*").alias("line_count"),
            distinct_sketch("order_ref").alias("orders"),
            distinct_sketch("part_id").alias("parts"),
        )
    )
    month_index = F.year("sale_month") * 12 + F.month("sale_month")
    trailing_year_window = (
        Window.partitionBy("category").orderBy(month_index).rangeBetween(-11, 0)
    )
    sketch_columns = ("orders", "parts")
    return monthly.select(
        "category",
        "sale_month",
        "line_count",
        *[
            F.hll_sketch_estimate(name).alias(f"month_{name}")
            for name in sketch_columns
        ],
        *[
            F.hll_sketch_estimate(
                F.hll_union_agg(name).over(trailing_year_window)
            ).alias(f"year_{name}")
            for name in sketch_columns
        ],
    )


def estimate_line_value_quantiles(
    sales: DataFrame, parts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each category's exact min and max line total, and percentiles to 0.01% rank error."""
    quantiles = F.percentile_approx(
        "line_total", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        _with_category(sales, parts)
        .groupBy("category")
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_total").alias("min_value"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
            F.max("line_total").alias("max_value"),
        )
    )


def estimate_fast_movers(sales: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return parts with at least `min_share` of a month's positive-quantity lines.

    Counts are estimates. There are no false negatives, and no part with less than half that share
    is returned.
    """
    # The sketch is sized to keep its error below a quarter of min_share.
    max_items_tracked = round(12 / min_share)
    top_k = round(2 / min_share)
    monthly_top_parts = (
        sales.filter(F.col("quantity") > 0)
        .groupBy(month_start("sale_date").alias("sale_month"))
        .agg(
            F.count("*").alias("month_lines"),
            approx_top_k("part_id", top_k, max_items_tracked).alias("top"),
        )
    )
    return (
        monthly_top_parts.select("*", F.inline("top").alias("part_id", "line_estimate"))
        .filter(F.col("line_estimate") >= F.col("month_lines") * (0.75 * min_share))
        .select("sale_month", "part_id", "month_lines", "line_estimate")
    )


def _get_order_rollup_keys(
    lines: DataFrame, part_attributes: DataFrame, num_partitions: int
) -> DataFrame:
    """Return each line's order and rollup keys, deduplicated for orders too large for one task."""
    order_lines = lines.filter(F.isnotnull("order_ref"))
    enriched_lines = lookup_join(
        order_lines, part_attributes, "part_id", spread_by="sale_id"
    )
    order_keys = enriched_lines.select("order_ref", *_ROLLUP_KEYS)
    order_hash = F.xxhash64("order_ref")
    skewed_hashes = find_skewed_values(
        order_lines, order_hash, num_partitions, "sale_id"
    )
    is_skewed = order_hash.isin(skewed_hashes)
    return (
        order_keys.filter(~is_skewed).union(order_keys.filter(is_skewed).distinct())
        if skewed_hashes
        else order_keys
    )


def _count_first_occurrences(
    df: DataFrame, column: str, num_partitions: int, *aggregates: Column
) -> DataFrame:
    """Return additive distinct counts of `column`, and any `aggregates`, per finest-grained group.

    `<column>_<depth>` counts the values that appear in no earlier group with the same first `depth`
    keys.
    """
    # Order numbers share a common prefix, which makes them slower to sort by than their hashes.
    window = Window.partitionBy("digest", column).orderBy(*_ROLLUP_KEYS)
    is_first = [F.lag(column).over(window).isNull()]
    for key in _ROLLUP_KEYS:
        is_first.append(is_first[-1] | ~F.col(key).eqNullSafe(F.lag(key).over(window)))
    first_flags = {
        f"{column}_{depth}": is_first[depth] & F.isnotnull(column)
        for depth in _ROLLUP_DEPTHS
    }
    return (
        df.repartition(num_partitions, column)
        .withColumn("digest", F.xxhash64(column))
        .withColumns(first_flags)
        .groupBy(*_ROLLUP_KEYS)
        .agg(*[F.count_if(name).alias(name) for name in first_flags], *aggregates)
    )


def _with_category(sales: DataFrame, parts: DataFrame) -> DataFrame:
    return lookup_join(
        sales, parts.select("part_id", "category"), "part_id", spread_by="sale_id"
    )
