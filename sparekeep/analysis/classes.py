"""ABC classification by revenue, and related rankings of the same sales.

Functions without date parameters use all of the input sales.
"""

from collections.abc import Mapping
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.functions.dates import Period
from sparekeep.functions.numeric import (
    total_or_zero,
    safe_divide,
    sample_stddev,
    scaled_sum_of_squares,
    squared,
    total,
)
from sparekeep.functions.text import normalize_label
from sparekeep.operators.frames import explode_records
from sparekeep.operators.pareto import ABC_CLASSES, classify_abc_approx, classify_abc
from sparekeep.schemas import TOTAL
from sparekeep.sources.scratch import materialize

# Upper bounds on the coefficient of variation of monthly demand for classes X and Y.
XYZ_LIMITS = (0.5, 1.0)

# Fraction of each class's parts to sample for a physical cycle count.
CYCLE_COUNT_RATES = {"A": 0.5, "B": 0.2, "C": 0.05}


def compute_part_totals(sales: DataFrame) -> DataFrame:
    """Return net quantity and revenue per part."""
    return sales.groupBy("part_id").agg(
        total("quantity").alias("total_quantity"),
        total("line_total").alias("total_value"),
    )


def classify_parts(sales: DataFrame) -> DataFrame:
    """Return each sold part's totals, rank, running revenue, cumulative share and ABC class."""
    return classify_abc(compute_part_totals(sales))


def classify_parts_approx(sales: DataFrame) -> DataFrame:
    """Assign ABC classes without a sort, accurate to 0.5 percentage points of cumulative share."""
    return classify_abc_approx(
        materialize(compute_part_totals(sales).drop("total_quantity"))
    )


def summarize_classes(classified: DataFrame) -> DataFrame:
    """Return the part count and revenue of each class, including empty classes."""

    def build_class_metrics(abc_class: str) -> dict:
        value = F.when(F.col("abc_class") == abc_class, F.col("total_value"))
        return {
            "abc_class": abc_class,
            "part_count": F.count(value),
            "total_value": total(value),
            "lowest_value": F.min(value),
            "highest_value": F.max(value),
            "part_pct": safe_divide(F.count(value) * 100, F.count("*")),
            "value_pct": safe_divide(total(value) * 100, F.sum("total_value")),
        }

    return classified.select(explode_records(*map(build_class_metrics, ABC_CLASSES)))


def classify_within_category(sales: DataFrame, parts: DataFrame) -> DataFrame:
    """Assign ABC classes within each category; uncategorized parts are ranked as one group."""
    totals = compute_part_totals(sales).join(
        parts.select("part_id", "category"), "part_id", "left"
    )
    return (
        classify_abc(
            totals.select("part_id", "category", "total_value"), by=["category"]
        )
        .withColumnRenamed("value_rank", "category_rank")
        .drop("running_value")
    )


def classify_suppliers(sales: DataFrame, parts: DataFrame) -> DataFrame:
    """Classify suppliers by their parts' revenue, and report each one's highest-revenue part."""
    totals = compute_part_totals(sales).join(
        parts.select("part_id", "supplier"), "part_id", "left"
    )
    suppliers = totals.groupBy(normalize_label("supplier").alias("supplier")).agg(
        F.count("*").alias("part_count"),
        total("total_value").alias("total_value"),
        F.min_by("part_id", F.struct(-F.col("total_value"), "part_id")).alias(
            "top_part_id"
        ),
        F.max("total_value").alias("top_part_value"),
    )
    return classify_abc(suppliers, tie_break="top_part_id").drop(
        "value_rank", "running_value"
    )


def classify_by_margin(sales: DataFrame, parts: DataFrame) -> DataFrame:
    """Assign each part three ABC classes: by revenue, gross margin and sales frequency.

    Parts without a unit cost have a null margin and are excluded from the margin ranking.
    """
    totals = sales.groupBy("part_id").agg(
        total("quantity").alias("quantity"),
        total("line_total").alias("revenue"),
        F.count_if(F.col("quantity") > 0).alias("lines"),
    )
    measures = {
        "value": F.col("revenue"),
        "margin": F.col("revenue") - F.col("quantity") * F.col("unit_cost"),
        "frequency": F.col("lines"),
    }
    unpivoted_measures = explode_records(
        *[
            {"measure": name, "amount": amount.cast(TOTAL)}
            for name, amount in measures.items()
        ]
    )
    amounts = (
        totals.join(parts.select("part_id", "unit_cost"), "part_id", "left")
        .select("part_id", unpivoted_measures)
        .filter(F.col("amount").isNotNull())
    )

    def pivot_measure(measure: str, column: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(column)))

    return (
        classify_abc(amounts, value="amount", by=["measure"])
        .groupBy("part_id")
        .agg(
            pivot_measure("value", "amount").alias("total_value"),
            pivot_measure("margin", "amount").alias("margin"),
            pivot_measure("frequency", "amount").cast("long").alias("line_count"),
            *[
                pivot_measure(measure, "abc_class").alias(f"{measure}_class")
                for measure in measures
            ],
        )
    )


def compute_class_migration(sales: DataFrame, year: int) -> DataFrame:
    """Return the part count and revenue of each class transition from `year - 1` to `year`."""
    yearly_totals = (
        sales.filter(Period.of_years(year - 1, year).holds())
        .groupBy("part_id", F.year("sale_date").alias("year"))
        .agg(total("line_total").alias("total_value"))
    )
    year_filters = {"old": F.col("year") < year, "new": F.col("year") == year}
    per_part = (
        classify_abc(yearly_totals, by=["year"])
        .groupBy("part_id")
        .agg(
            *[
                F.max(F.when(in_year, F.col("abc_class"))).alias(f"{label}_class")
                for label, in_year in year_filters.items()
            ],
            *[
                total("total_value", in_year).alias(label)
                for label, in_year in year_filters.items()
            ],
        )
    )
    return (
        per_part.fillna("none")
        .groupBy("old_class", "new_class")
        .agg(
            F.count("*").alias("part_count"),
            total("old").alias("old_value"),
            total("new").alias("new_value"),
        )
    )


def classify_abc_xyz(
    sales: DataFrame, year: int, limits: tuple[float, float] = XYZ_LIMITS
) -> DataFrame:
    """Assign ABC classes by revenue and XYZ classes by monthly demand variability in `year`."""
    num_months = 12
    totals = (
        sales.filter(Period.of_years(year).holds())
        .groupBy("part_id", F.month("sale_date"))
        .agg(total("quantity").alias("quantity"), total("line_total").alias("value"))
        .groupBy("part_id")
        .agg(
            total("quantity").alias("quantity"),
            F.sum(squared("quantity")).alias("squares"),
            total("value").alias("total_value"),
        )
    )
    has_demand = F.col("quantity") > 0
    mean = safe_divide("quantity", num_months)

    def is_variation_within(limit: float) -> Column:
        # stddev / mean <= limit, squared and cross-multiplied to keep the comparison exact.
        bound = Fraction(str(limit)) ** 2 * (num_months - 1) / num_months
        scaled_variance = scaled_sum_of_squares("quantity", "squares", num_months)
        return has_demand & (
            scaled_variance * bound.denominator <= squared("quantity") * bound.numerator
        )

    within_x_limit, within_y_limit = map(is_variation_within, limits)
    return classify_abc(totals).select(
        "part_id",
        "abc_class",
        mean.alias("mean_monthly_demand"),
        F.when(
            has_demand, sample_stddev("quantity", "squares", num_months) / mean
        ).alias("variation"),
        F.when(within_x_limit, "X")
        .when(within_y_limit, "Y")
        .otherwise("Z")
        .alias("xyz_class"),
    )


def cycle_count_sample(
    classified: DataFrame, rates: Mapping[str, float] = CYCLE_COUNT_RATES, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of parts for cycle counting, at each class's sampling rate.

    Sampling hashes the part id and seed, so it doesn't depend on row order or on task retries.
    """
    num_buckets = 2**53
    uniform_hash = (
        F.pmod(F.xxhash64(F.lit(seed), "part_id"), F.lit(num_buckets)) / num_buckets
    )
    rate = F.coalesce(
        *[F.when(F.col("abc_class") == name, rate) for name, rate in rates.items()]
    )
    return classified.filter(uniform_hash < rate).select(
        "part_id", "abc_class", "total_value"
    )


def dead_stock(
    sales: DataFrame, parts: DataFrame, since: date, as_of: date
) -> DataFrame:
    """Return catalog parts with no sale lines on or after `since`, which ABC classes omit."""
    history = sales.groupBy("part_id").agg(
        F.max("sale_date").alias("last_sale_date"),
        F.sum("line_total").alias("past_value"),
    )
    last_sale = F.col("last_sale_date")
    return (
        parts.join(history, "part_id", "left")
        .filter(last_sale.isNull() | (last_sale < since))
        .select(
            "part_id",
            "part_code",
            "supplier",
            "unit_cost",
            "active",
            last_sale,
            F.datediff(F.lit(as_of), last_sale).alias("idle_days"),
            total_or_zero("past_value").alias("past_value"),
        )
    )
