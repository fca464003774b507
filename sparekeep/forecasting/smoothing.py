"""Per-part demand forecasts using exponential smoothing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.analysis.demand import aggregate_daily_demand
from sparekeep.analysis.patterns import aggregate_weekly_demand
from sparekeep.functions.dates import Period
from sparekeep.functions.numeric import safe_divide, squared, total

SMOOTHING_WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.5)

_WARM_UP_WEEKS = 4
_TIE_TOLERANCE = 1e-9


def forecast_croston(sales: DataFrame, period: Period, alpha: float = 0.1) -> DataFrame:
    """Forecast daily demand with Croston's method: smoothed demand size / smoothed interval.

    Only days with a positive net quantity are included. The first interval is measured from the
    day before the period starts.
    """
    newest_first = Window.partitionBy("part_id").orderBy(F.desc("sale_date"))
    day = period.day_number()
    previous_day = F.lead(day).over(newest_first)
    # Closed form of the recurrence: a day's weight decays with each later demand day. The first
    # day initializes the level, so it gets all the remaining weight.
    decay = F.pow(1 - alpha, F.row_number().over(newest_first) - 1)
    demand_days = (
        aggregate_daily_demand(sales.filter(period.holds()))
        .filter(F.col("quantity") > 0)
        .withColumns(
            {
                "interval": day - F.zeroifnull(previous_day),
                "weight": decay * F.when(previous_day.isNull(), 1.0).otherwise(alpha),
            }
        )
    )
    return (
        demand_days.groupBy("part_id")
        .agg(
            F.count("*").alias("demand_days"),
            F.sum(F.col("weight") * F.col("quantity")).alias("demand_size"),
            F.sum(F.col("weight") * F.col("interval")).alias("demand_interval"),
        )
        .withColumn("daily_forecast", F.col("demand_size") / F.col("demand_interval"))
    )


def forecast_exponential_smoothing(
    sales: DataFrame,
    end_date: date,
    weeks: int = 104,
    alphas: Sequence[float] = SMOOTHING_WEIGHTS,
) -> DataFrame:
    """Forecast next week's demand using the alpha that minimizes each part's squared error.

    Weeks with no sales or a negative net quantity count as zero. The level is initialized to the
    mean of the first four weeks. Ties are broken by the lowest alpha.
    """
    week = F.col("week")
    quantity = F.greatest("quantity", F.lit(0))
    sale = F.when(
        week > _WARM_UP_WEEKS, F.struct(week, quantity.cast("double").alias("demand"))
    )
    fits = (
        aggregate_weekly_demand(sales, end_date, weeks)
        .groupBy("part_id")
        .agg(
            safe_divide(total(quantity, week <= _WARM_UP_WEEKS), _WARM_UP_WEEKS).alias(
                "start"
            ),
            F.sort_array(F.collect_list(sale)).alias("sales"),
        )
        .withColumn("alpha", F.explode(F.lit(list(alphas))))
        .select("part_id", "alpha", _exponential_smoothing(weeks).alias("fit"))
    )
    error = F.col("fit.squared_error")
    return (
        fits.withColumn("least_error", F.min(error).over(Window.partitionBy("part_id")))
        .filter(error <= F.col("least_error") * (1 + _TIE_TOLERANCE))
        .groupBy("part_id")
        .agg(F.min("alpha").alias("alpha"), F.min_by("fit", "alpha").alias("fit"))
        .select(
            "part_id",
            "alpha",
            F.col("fit.level").alias("weekly_forecast"),
            F.sqrt(error / (weeks - _WARM_UP_WEEKS)).alias("rmse"),
        )
    )


def _exponential_smoothing(last_week: int) -> Column:
    """Smooth `sales` from `start` with `alpha`; return the final level and sum of squared errors.

    The level only decays during zero-demand weeks, so each run of them is computed in one step.
    """
    alpha = F.col("alpha")

    def build_state(week: Column | int, level: Column, squared_error: Column) -> Column:
        fields = {"week": week, "level": level, "squared_error": squared_error}
        return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])

    def decay_to_week(state: Column, week: Column | int) -> tuple[Column, Column]:
        decay = F.pow(1 - alpha, week - state["week"])
        added_error = (
            squared(state["level"]) * (1 - squared(decay)) / (alpha * (2 - alpha))
        )
        return state["level"] * decay, state["squared_error"] + added_error

    def update_state(state: Column, sale: Column) -> Column:
        level, squared_error = decay_to_week(state, sale["week"] - 1)
        error = sale["demand"] - level
        return build_state(
            sale["week"], level + alpha * error, squared_error + squared(error)
        )

    def finalize_state(state: Column) -> Column:
        return build_state(last_week, *decay_to_week(state, last_week))

    initial_state = build_state(_WARM_UP_WEEKS, F.col("start"), F.lit(0.0))
    return F.aggregate("sales", initial_state, update_state, finalize_state)
