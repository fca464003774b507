"""Sums, ratios, dispersion and rounding that preserve exact precision where possible."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sparekeep.schemas import TOTAL

Operand = Column | str | int | float


def as_column(value: Operand) -> Column:
    """Convert a column name, numeric literal or column to a Column."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def total_or_zero(amount: Operand) -> Column:
    """Cast the amount to the `TOTAL` type, replacing null with 0."""
    return F.coalesce(as_column(amount), F.lit(0)).cast(TOTAL)


def total(amount: Operand, condition: Column | None = None) -> Column:
    """Aggregate: return the exact sum, optionally filtered by `condition`; 0 if no rows match."""
    amount = as_column(amount)
    return total_or_zero(
        F.sum(amount if condition is None else F.when(condition, amount))
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum(condition.cast("int") for condition in conditions)


def safe_divide(numerator: Operand, denominator: Operand) -> Column:
    """Divide as doubles, returning null if the denominator is zero.

    Decimal division would reduce a high-precision quotient to six decimal places.
    """
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def squared(value: Operand) -> Column:
    """Square a value exactly, unlike `pow`, which casts to double."""
    value = as_column(value)
    return value * value


def scaled_sum_of_squares(
    value_sum: Operand, square_sum: Operand, count: Operand
) -> Column:
    """Return `count` times the sum of squared deviations from the mean of `count` values.

    Zeros add nothing to either sum, so a sparse series needs no gap filling. On decimals the result
    is exact and therefore never negative.
    """
    return as_column(count) * as_column(square_sum) - squared(value_sum)


def sample_stddev(value_sum: Operand, square_sum: Operand, count: Operand) -> Column:
    """Compute the sample standard deviation from the sum and sum of squares; 0 for one value."""
    count = as_column(count).cast("long")
    variance = safe_divide(
        scaled_sum_of_squares(value_sum, square_sum, count), count * (count - 1)
    )
    return F.coalesce(F.sqrt(variance), F.lit(0.0))


def lower_quantile(
    value: Operand, cumulative_weight: Operand, total_weight: Operand, percent: int
) -> Column:
    """Aggregate: return the lowest value whose cumulative weight reaches `percent` of the total."""
    meets_threshold = (
        as_column(cumulative_weight) * 100 >= as_column(total_weight) * percent
    )
    return F.min(F.when(meets_threshold, as_column(value)))


def to_stable_decimal(value: Operand) -> Column:
    """Cast a double to a decimal that is safe to round.

    In floating point, 1.65 * 1.5 is just under 2.475 and would round the wrong way.
    """
    return as_column(value).cast(DecimalType(38, 11))
