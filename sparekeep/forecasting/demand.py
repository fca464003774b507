"""Demand forecasting with a single model trained on the sales history of all parts."""

import logging
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.forecasting.history import (
    LOOKBACK_DAYS,
    get_training_origins,
    group_demand_history,
    in_horizon,
    within_last,
)
from sparekeep.forecasting.linear import LinearModel, ridge_penalty
from sparekeep.functions.numeric import safe_divide, total
from sparekeep.sources.scratch import materialize

log = logging.getLogger(__name__)

# Each feature is the mean daily demand over this many trailing days, scaled to the horizon.
_DEMAND_RATE_WINDOWS = {
    "month_pace": 28,
    "quarter_pace": 91,
    "half_year_pace": 182,
    "baseline": LOOKBACK_DAYS,
}
_FEATURES = [*_DEMAND_RATE_WINDOWS, "year_ago"]
_DISCOUNT_GRID = [tenths / 10 for tenths in range(11)]


def forecast_demand(
    sales: DataFrame, cutoff: date, horizon_days: int = 28, training_origins: int = 6
) -> DataFrame:
    """Forecast each recently sold part's quantity over the horizon after the cutoff.

    A regression combines the part's recent demand rates with its sales in the same period last
    year. Demand is lumpy, so the most likely quantity is below the predicted mean; a fitted
    fraction of a typical selling day's quantity is subtracted to minimise the absolute error.

    `baseline` is the flat yearly mean. Sales after the cutoff only affect `actual`.
    """
    origins = [cutoff, *get_training_origins(cutoff, horizon_days, training_origins)]
    examples = materialize(_build_examples(sales, origins, horizon_days))
    train_df = examples.filter(F.col("origin") < cutoff)
    model = _fit_mean_model(train_df)
    discount = _fit_discount(train_df, model)
    log.info("Demand model: %s, less %s of a typical sale", model, discount)
    return examples.filter(F.col("origin") == cutoff).select(
        "part_id",
        "actual",
        "baseline",
        _apply_discount(model.score(), discount).alias("forecast"),
    )


def _build_examples(
    sales: DataFrame, origins: list[date], horizon_days: int
) -> DataFrame:
    in_lookback = within_last(LOOKBACK_DAYS)
    return (
        group_demand_history(sales, origins, horizon_days)
        .agg(
            *[
                safe_divide(
                    total("quantity", within_last(days)) * horizon_days, days
                ).alias(name)
                for name, days in _DEMAND_RATE_WINDOWS.items()
            ],
            total("quantity", F.col("age") >= LOOKBACK_DAYS - horizon_days).alias(
                "year_ago"
            ),
            safe_divide(
                total(F.abs("quantity"), in_lookback), F.count_if(in_lookback)
            ).alias("typical_sale"),
            total("quantity", in_horizon()).alias("actual"),
        )
        .filter(F.isnotnull("typical_sale"))
    )


def _fit_mean_model(train_df: DataFrame) -> LinearModel:
    num_examples, labels_vary = train_df.agg(
        F.count("*"), F.min("actual") < F.max("actual")
    ).first()
    if not labels_vary:
        log.warning(
            "No two of %d examples differ in outcome; forecasting the yearly mean",
            num_examples,
        )
        return LinearModel({"baseline": 1.0})
    # Inverse-variance weighting keeps a few best sellers from dominating the fit.
    variance = (F.greatest(*_DEMAND_RATE_WINDOWS, F.lit(0.0)) + 1) * (
        F.col("typical_sale") + 1
    )
    regression = LinearRegression(
        labelCol="actual",
        weightCol="weight",
        fitIntercept=False,
        regParam=ridge_penalty(num_examples),
    )
    return LinearModel.fit(
        regression, train_df.withColumn("weight", 1 / variance), _FEATURES
    )


def _fit_discount(train_df: DataFrame, model: LinearModel) -> float:
    errors = [
        F.zeroifnull(
            F.sum(F.abs(_apply_discount(F.col("mean"), discount) - F.col("actual")))
        )
        for discount in _DISCOUNT_GRID
    ]
    _, best_discount = min(
        zip(
            train_df.withColumn("mean", model.score()).agg(*errors).first(),
            _DISCOUNT_GRID,
        )
    )
    return best_discount


def _apply_discount(mean: Column, discount: float) -> Column:
    return F.greatest(mean - F.col("typical_sale") * discount, F.lit(0.0))
