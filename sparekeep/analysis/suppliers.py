"""Observed supplier lead times, computed from delivery history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.functions.numeric import lower_quantile, safe_divide, sample_stddev
from sparekeep.functions.text import normalize_label
from sparekeep.operators.joins import lookup_join
from sparekeep.settings import DEFAULT_LEAD_TIME_DAYS


def delivery_days() -> Column:
    """Return the days from order to receipt, or null if a date is missing or the result is negative."""
    days = F.datediff("received_on", "ordered_on")
    return F.when(days >= 0, days)


def supplier_lead_times(deliveries: DataFrame) -> DataFrame:
    """Compute exact lead time statistics and open, invalid and valid line counts per supplier.

    All metrics are derived from a histogram of lead times in whole days, so the number of rows per
    supplier is bounded by the date range.
    """
    days = F.col("days")
    line_count = F.col("count")
    is_open = F.col("is_open")
    valid_frequency = F.when(days.isNotNull(), line_count)
    supplier_window = Window.partitionBy("supplier")
    histogram = (
        deliveries.groupBy(
            normalize_label("supplier").alias("supplier"),
            F.col("received_on").isNull().alias("is_open"),
            delivery_days().alias("days"),
        )
        .count()
        .withColumns(
            {
                "up_to_here": F.sum(valid_frequency).over(
                    supplier_window.orderBy(days)
                ),
                "all_timed": F.sum(valid_frequency).over(supplier_window),
            }
        )
    )

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, line_count).otherwise(0))

    valid_count = count_lines_where(days.isNotNull())
    weighted_days = line_count.cast("decimal(19,0)") * days
    stddev = sample_stddev(
        F.sum(weighted_days), F.sum(weighted_days * days), valid_count
    )
    return histogram.groupBy("supplier").agg(
        count_lines_where(is_open).alias("open_lines"),
        count_lines_where(~is_open & days.isNull()).alias("bad_lines"),
        valid_count.alias("timed_lines"),
        safe_divide(F.sum(weighted_days), valid_count).alias("mean_days"),
        F.when(valid_count > 1, stddev).alias("std_days"),
        lower_quantile(days, "up_to_here", "all_timed", 50).alias("median_days"),
        lower_quantile(days, "up_to_here", "all_timed", 95).alias("p95_days"),
        safe_divide(
            count_lines_where(days > DEFAULT_LEAD_TIME_DAYS), valid_count
        ).alias("over_default"),
    )


def with_observed_lead_times(parts: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Set `lead_time_days` in the parts dimension to the mean observed lead time, rounded half up.

    `basis` names the source: the part's deliveries (`own`), falling back to its supplier's
    (`supplier`) and then to the existing value (`kept`).
    """
    valid_deliveries = deliveries.withColumn("days", delivery_days()).filter(
        F.col("days").isNotNull()
    )

    def average_lead_times(group_key: str, output_col: str) -> DataFrame:
        mean_days = F.expr("(2 * sum(days) + count(*)) DIV (2 * count(*))").cast("int")
        return valid_deliveries.groupBy(group_key).agg(
            F.struct(mean_days.alias("days"), F.count("*").alias("lines")).alias(
                output_col
            )
        )

    part_stats = F.col("own")
    supplier_stats = F.col("fallback")
    observed_stats = F.coalesce(part_stats, supplier_stats)
    basis = (
        F.when(part_stats.isNotNull(), "own")
        .when(supplier_stats.isNotNull(), "supplier")
        .otherwise("kept")
    )
    return (
        lookup_join(
            parts,
            average_lead_times("supplier", "fallback"),
            "supplier",
            spread_by="part_id",
        )
        .join(average_lead_times("part_id", "own"), "part_id", "left")
        .withColumns(
            {
                "old_lead_time_days": F.col("lead_time_days"),
                "lead_time_days": F.coalesce(observed_stats["days"], "lead_time_days"),
                "basis": basis,
                "delivery_count": F.zeroifnull(observed_stats["lines"]),
            }
        )
        .drop("own", "fallback")
    )
