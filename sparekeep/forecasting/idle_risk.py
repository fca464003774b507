"""Predict the risk that a part stops selling, so that purchasing can stop in advance."""

import logging
import math
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.forecasting.history import (
    LOOKBACK_DAYS,
    get_training_origins,
    group_demand_history,
    in_horizon,
    within_last,
)
from sparekeep.forecasting.linear import LinearModel, ridge_penalty
from sparekeep.sources.scratch import materialize

log = logging.getLogger(__name__)

_FEATURE_WINDOWS = {
    f"selling_days_{days}": days for days in (30, 90, 180, LOOKBACK_DAYS)
}
_FEATURES = [*_FEATURE_WINDOWS, "since_last_sale", "since_first_sale"]


def predict_idle_risk(
    sales: DataFrame, cutoff: date, horizon_days: int = 90, training_origins: int = 3
) -> DataFrame:
    """Predict each recently sold part's `risk` of having no sales in the horizon after the cutoff.

    The model is a logistic regression on sales frequency and recency. Returns are excluded.
    Sales after the cutoff only affect `went_idle`.
    """
    origins = [cutoff, *get_training_origins(cutoff, horizon_days, training_origins)]
    examples = materialize(
        _build_examples(sales.filter(F.col("quantity") > 0), origins, horizon_days)
    )
    model = _fit_model(examples.filter(F.col("origin") < cutoff))
    log.info("Idle-risk model: %s", model)
    return examples.filter(F.col("origin") == cutoff).select(
        "part_id", "went_idle", (1 / (1 + F.exp(-model.score()))).alias("risk")
    )


def _build_examples(
    sales: DataFrame, origins: list[date], horizon_days: int
) -> DataFrame:
    lookback_age = F.when(~in_horizon(), F.col("age"))
    return (
        group_demand_history(sales, origins, horizon_days)
        .agg(
            *[
                F.log1p(F.count_if(within_last(days))).alias(name)
                for name, days in _FEATURE_WINDOWS.items()
            ],
            F.log1p(F.min(lookback_age)).alias("since_last_sale"),
            F.log1p(F.max(lookback_age)).alias("since_first_sale"),
            (F.count_if(in_horizon()) == 0).alias("went_idle"),
        )
        .filter(F.isnotnull("since_last_sale"))
    )


def _fit_model(train_df: DataFrame) -> LinearModel:
    num_examples, num_idle = train_df.agg(F.count("*"), F.count_if("went_idle")).first()
    if num_idle in (0, num_examples):
        log.warning(
            "No two of %d examples differ in outcome; all parts get the same risk",
            num_examples,
        )
        return LinearModel(
            {}, intercept=math.log((num_idle + 1) / (num_examples - num_idle + 1))
        )
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=ridge_penalty(num_examples), tol=1e-8
    )
    labelled_df = train_df.withColumn("label", F.col("went_idle").cast("double"))
    return LinearModel.fit(regression, labelled_df, _FEATURES)
