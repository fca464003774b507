"""Checks for warehouse rows that violate star schema rules or distort the inventory policy."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.functions.numeric import lower_quantile, total
from sparekeep.functions.parsing import line_total
from sparekeep.operators.frames import explode_records
from sparekeep.operators.joins import lookup_join
from sparekeep.operators.ordering import with_running_totals
from sparekeep.schemas import TOTAL
from sparekeep.sources.scratch import materialize


def audit(parts: DataFrame, sales: DataFrame, as_of: date) -> DataFrame:
    """Return one row per data quality rule, with its violation count and lowest violating id."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    line_rules = {
        "wrong_line_total": ~F.col("line_total").eqNullSafe(
            line_total(quantity, price)
        ),
        "future_date": F.col("sale_date") > as_of,
        "negative_quantity": quantity < 0,
    }
    price_rules = {
        "orphan": F.isnull("matched"),
        "price_not_positive": price <= 0,
        "below_cost": price < F.col("unit_cost"),
        "inactive_sold": ~F.col("active"),
    }
    part_rules = {
        "negative_lead_time": F.col("lead_time_days") < 0,
        "missing_cost": F.isnull("unit_cost"),
        "never_sold": F.isnull("matched"),
    }
    # Pre-aggregate lines that are equivalent under every rule before joining to the dimension.
    sales_agg_df = materialize(
        sales.withColumns(line_rules)
        .groupBy("part_id", "unit_price", *line_rules)
        .agg(F.count("*").alias("rows"), F.min("sale_id").alias("id"))
    )
    part_lookup_df = parts.select(
        "part_id", "unit_cost", "active", F.lit(True).alias("matched")
    )
    enriched_df = lookup_join(sales_agg_df, part_lookup_df, "part_id", spread_by="id")
    sold_parts_df = (
        sales_agg_df.select("part_id").distinct().withColumn("matched", F.lit(True))
    )
    catalog_df = parts.join(sold_parts_df, "part_id", "left").selectExpr(
        "*", "1 AS rows", "part_id AS id"
    )
    sale_rules = {name: F.col(name) for name in line_rules} | price_rules
    return _count_rule_violations(catalog_df, part_rules).unionByName(
        _count_rule_violations(enriched_df, sale_rules)
    )


def repeated_sale_lines(sales: DataFrame) -> DataFrame:
    """Return groups of duplicate lines within an order, with their excess quantity and value.

    The excess covers every line in the group except the first.
    """
    return (
        sales.filter(F.col("order_ref").isNotNull())
        .groupBy("order_ref", "part_id", "sale_date", "quantity", "unit_price")
        .agg(
            F.min("sale_id").alias("first_sale_id"),
            F.max("sale_id").alias("last_sale_id"),
            F.count("*").alias("copies"),
            (total("line_total") - F.min_by("line_total", "sale_id")).alias(
                "excess_value"
            ),
        )
        .filter(F.col("copies") > 1)
        .select(
            "first_sale_id",
            "last_sale_id",
            "order_ref",
            "part_id",
            "sale_date",
            "copies",
            (F.col("quantity") * (F.col("copies") - 1))
            .cast(TOTAL)
            .alias("excess_quantity"),
            F.col("excess_value").cast(TOTAL),
        )
    )


def price_outliers(sales: DataFrame, factor: int = 4, min_lines: int = 5) -> DataFrame:
    """Return lines priced at least `factor` times above or below their part's exact median price.

    Only positive prices are considered, and only for parts with at least `min_lines` such lines.
    """
    price = F.col("unit_price")
    median = F.col("median_price")
    positive_price_df = sales.filter(price > 0)
    price_counts_df = positive_price_df.groupBy("part_id", "unit_price").count()
    medians_df = materialize(
        with_running_totals(
            price_counts_df, {"lines": F.col("count")}, ["unit_price"], by=["part_id"]
        )
        .filter(F.col("overall_lines") >= min_lines)
        .groupBy("part_id")
        .agg(
            lower_quantile(price, "running_lines", "overall_lines", 50).alias(
                "median_price"
            )
        )
    )
    direction = F.when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        lookup_join(
            positive_price_df, medians_df, "part_id", spread_by="sale_id", how="inner"
        )
        .filter(direction.isNotNull())
        .select(
            "sale_id",
            "part_id",
            price,
            median,
            direction.alias("direction"),
            (F.col("quantity") * (price - median)).cast(TOTAL).alias("value_effect"),
        )
    )


def _count_rule_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the violations of all rules in a single pass.

    `df` is pre-aggregated: `rows` holds each group's row count and `id` its lowest id.
    """
    rule_metrics = [
        {
            "rule_name": name,
            "rows_checked": F.zeroifnull(F.sum("rows")),
            "violations": F.zeroifnull(F.sum(F.when(is_violated, F.col("rows")))),
            "first_id": F.min(F.when(is_violated, F.col("id"))),
        }
        for name, is_violated in rules.items()
    ]
    return df.select(explode_records(*rule_metrics))
