"""Named forecasting queries over a snapshot folder.

Trained models are fitted on historical data and evaluated on a holdout period ending on `as_of`.
The resulting metrics are logged.
"""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from sparekeep.analysis.demand import filter_to_analysis_window
from sparekeep.forecasting import evaluation, lost_demand, seasons, smoothing
from sparekeep.forecasting.categories import predict_categories
from sparekeep.forecasting.demand import forecast_demand
from sparekeep.forecasting.idle_risk import predict_idle_risk
from sparekeep.forecasting.lead_times import predict_lead_times
from sparekeep.functions.dates import Period
from sparekeep.settings import DEFAULT_LEAD_TIME_DAYS, PolicySettings
from sparekeep.sources.scratch import materialize
from sparekeep.sources.snapshot import LAST_LOAD_DATE, Snapshot

log = logging.getLogger(__name__)


def intermittent_demand_forecast(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Forecast intermittent daily demand with Croston's method from two calendar years of sales."""
    period = Period.of_years(as_of.year - 1, as_of.year)
    return smoothing.forecast_croston(Snapshot(spark, folder).sales(), period)


def smoothed_demand(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Forecast each part's next week with exponential smoothing tuned on its last 104 weeks."""
    return smoothing.forecast_exponential_smoothing(
        Snapshot(spark, folder).sales(), as_of
    )


def demand_forecast(
    spark: SparkSession,
    folder: str,
    as_of: date = LAST_LOAD_DATE,
    held_out_days: int = 28,
) -> DataFrame:
    """Backtest the forecast on the last four weeks, with actuals and a yearly-mean baseline."""
    cutoff = as_of - timedelta(days=held_out_days)
    forecasts = forecast_demand(Snapshot(spark, folder).sales(), cutoff, held_out_days)
    errors = evaluation.compute_mean_absolute_errors(
        forecasts, "actual", model="forecast", baseline="baseline"
    )
    log.info("Held-out mean absolute error of the demand forecast: %s", errors)
    return forecasts


def dead_stock_risk(
    spark: SparkSession,
    folder: str,
    as_of: date = LAST_LOAD_DATE,
    held_out_days: int = 90,
) -> DataFrame:
    """Backtest each part's risk of not selling in the last 90 days, with the actual outcome."""
    cutoff = as_of - timedelta(days=held_out_days)
    risks = predict_idle_risk(Snapshot(spark, folder).sales(), cutoff, held_out_days)
    metrics = evaluation.compute_probability_metrics(risks, "went_idle", "risk")
    log.info("Held-out quality of the dead-stock risk: %s", metrics)
    return risks


def predict_lead_time(
    spark: SparkSession,
    folder: str,
    as_of: date = LAST_LOAD_DATE,
    held_out_days: int = 184,
) -> DataFrame:
    """Predict lead times for the last six months of purchase lines, including open ones."""
    cutoff = as_of - timedelta(days=held_out_days)
    predictions = materialize(
        predict_lead_times(Snapshot(spark, folder).deliveries(), cutoff)
    )
    errors = evaluation.compute_mean_absolute_errors(
        predictions,
        "actual_days",
        model="predicted_days",
        default=DEFAULT_LEAD_TIME_DAYS,
    )
    log.info("Held-out mean absolute error of the lead times: %s", errors)
    return predictions


def predict_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a category for each new part code in the catalog extract."""
    snapshot = Snapshot(spark, folder)
    predictions = materialize(
        predict_categories(snapshot.parts(), snapshot.part_lines())
    )
    metrics = evaluation.compute_accuracy(
        predictions, "given_category", "predicted_category"
    )
    log.info("Agreement with the extract's categories: %s", metrics)
    return predictions


def seasonal_clusters(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Cluster regularly sold parts into five seasonal groups for planning purchasing calendars."""
    period = Period.of_years(as_of.year - 1, as_of.year)
    profiles = seasons.build_seasonal_profiles(Snapshot(spark, folder).sales(), period)
    return seasons.cluster_profiles(profiles)


def lost_demand_estimate(
    spark: SparkSession, folder: str, as_of: date = LAST_LOAD_DATE
) -> DataFrame:
    """Estimate each sold part's demand and reorder point, corrected for stock-outs."""
    snapshot = Snapshot(spark, folder)
    settings = PolicySettings(as_of)
    signals = lost_demand.find_shortage_signals(
        snapshot.stock_counts(), snapshot.deliveries(), snapshot.lift_events()
    )
    stockouts = lost_demand.find_stockouts(snapshot.sales(), signals, as_of)
    return lost_demand.correct_for_stockouts(
        filter_to_analysis_window(snapshot.sales(), settings),
        snapshot.parts(),
        lost_demand.clip(stockouts, settings.window_start),
    )
