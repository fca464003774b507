"""Pareto analysis and ABC classification."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sparekeep.functions.numeric import safe_divide
from sparekeep.operators.ordering import ExtremeAggregates, with_running_totals
from sparekeep.schemas import TOTAL
from sparekeep.settings import CLASS_LIMITS

ABC_CLASSES = ("A", "B", "C")

# Histogram bins per factor of e. Totals span 22 digits, so a histogram has under 11,000 bins.
_HISTOGRAM_RESOLUTION = 200


def classify_abc(
    df: DataFrame,
    value: str = "total_value",
    tie_break: str = "part_id",
    by: Sequence[str] = (),
    limits: tuple[float, float] = CLASS_LIMITS,
    extremes: ExtremeAggregates | None = None,
) -> DataFrame:
    """Rank the rows of each group by descending `value` and assign ABC classes.

    Adds `value_rank`, `running_value`, `cumulative_pct` and `abc_class`. The cumulative share
    includes the current row, so a row that crosses a limit falls into the next class. If a group
    sums to zero, its shares are null and all its rows are C. For `extremes`, see
    `with_running_totals`.
    """
    ranked_df = with_running_totals(
        df,
        {"value": F.col(value), "rows": F.lit(1)},
        [F.desc(value), tie_break],
        by,
        extremes,
    )
    running_total = F.col("running_value")
    overall_total = F.col("overall_value")
    # Compare shares without dividing, so that a share exactly on a limit stays within it.
    scaled_share = F.when(overall_total > 0, running_total * 100).when(
        overall_total < 0, running_total * -100
    )
    within_limits = [
        scaled_share <= F.abs(overall_total) * Decimal(str(limit)) for limit in limits
    ]
    return ranked_df.select(
        *df.columns,
        *[f"overall_{name}" for name in extremes or {}],
        F.col("running_rows").alias("value_rank"),
        running_total.cast(TOTAL).alias("running_value"),
        safe_divide(running_total * 100, overall_total).alias("cumulative_pct"),
        _abc_class(*within_limits).alias("abc_class"),
    )


def classify_abc_approx(
    df: DataFrame,
    value: str = "total_value",
    limits: tuple[float, float] = CLASS_LIMITS,
    tolerance_pct: float = 0.5,
) -> DataFrame:
    """Add an approximate `abc_class` using two cutoff values instead of a full ranking.

    Shares are computed over positive values only, and each cutoff is within `tolerance_pct`
    percentage points of its limit. Equal values get the same class; values of zero or less are C.
    `df` is scanned several times.
    """
    amount = F.col(value)
    buckets = _build_log_histogram(df.filter(amount > 0), amount, Decimal(0))
    one_percent = sum((bucket.weight for bucket in buckets), Decimal(0)) / 100
    tolerance = one_percent * Decimal(str(tolerance_pct))
    cutoffs = [
        _find_cutoff(df, amount, buckets, one_percent * Decimal(str(limit)), tolerance)
        for limit in limits
    ]
    return df.withColumn(
        "abc_class", _abc_class(*[amount > cutoff for cutoff in cutoffs])
    )


def _abc_class(within_a: Column, within_b: Column) -> Column:
    return F.when(within_a, "A").when(within_b, "B").otherwise("C")


def _build_log_histogram(df: DataFrame, amount: Column, origin: Decimal) -> list[Row]:
    """Collect a log-scale histogram of the amounts in cents above `origin`, highest bucket first."""
    bucket_id = F.floor(
        F.log1p(((amount - origin) * 100).cast("double")) * _HISTOGRAM_RESOLUTION
    )
    histogram_df = df.groupBy(bucket_id).agg(
        F.sum(amount).alias("weight"),
        F.min(amount).alias("low"),
        F.max(amount).alias("high"),
    )
    return sorted(histogram_df.collect(), key=lambda bucket: bucket.high, reverse=True)


def _find_cutoff(
    df: DataFrame,
    amount: Column,
    buckets: list[Row],
    target_sum: Decimal,
    tolerance: Decimal,
) -> Decimal:
    """Find the value above which amounts total about `target_sum`, refining coarse buckets."""
    for bucket in buckets:
        if bucket.weight <= target_sum:
            target_sum -= bucket.weight
        elif bucket.weight <= tolerance or bucket.low == bucket.high:
            return bucket.high
        else:
            finer_buckets = _build_log_histogram(
                df.filter(amount.between(bucket.low, bucket.high)), amount, bucket.low
            )
            return _find_cutoff(df, amount, finer_buckets, target_sum, tolerance)
    return Decimal(0)
