"""Test the forecasting models for holdout accuracy and leakage of future data."""

import random
import re
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparekeep import schemas
from sparekeep.forecasting import evaluation, lost_demand, queries, seasons
from sparekeep.forecasting.categories import predict_categories
from sparekeep.forecasting.demand import forecast_demand
from sparekeep.forecasting.idle_risk import predict_idle_risk
from sparekeep.forecasting.lead_times import predict_lead_times
from sparekeep.forecasting.smoothing import forecast_exponential_smoothing
from sparekeep.functions.dates import Period
from sparekeep.sources.snapshot import Snapshot
from tests.support.duck import assert_matches_sql, run_sql
from tests.support.frames import (
    frame,
    lines_frame,
    parts_frame,
    collect_sorted,
    sales_frame,
)

CUTOFF = date(2025, 6, 30)
YEAR = Period.of_years(2025)


def test_demand_forecast_outperforms_yearly_mean_baseline(spark, shop_folder):
    forecasts_df = queries.demand_forecast(spark, shop_folder)
    expected_sql = """
        SELECT part_id, sum(if(age BETWEEN -28 AND -1, quantity, 0))::DECIMAL(22, 2) AS actual,
               sum(quantity) FILTER (age BETWEEN 0 AND 364) * 28 / 365 AS baseline
        FROM (SELECT *, DATE '2025-12-03' - sale_date AS age FROM fact_sales)
        GROUP BY part_id HAVING baseline IS NOT NULL
    """
    assert_matches_sql(forecasts_df.drop("forecast"), shop_folder, expected_sql)
    errors = evaluation.compute_mean_absolute_errors(
        forecasts_df, "actual", model="forecast", baseline="baseline"
    )
    assert errors["model"] < 0.95 * errors["baseline"]


def test_idle_risk_meets_auc_and_brier_score_thresholds(spark, shop_folder):
    risks_df = queries.dead_stock_risk(spark, shop_folder)
    expected_sql = """
        SELECT part_id, NOT bool_or(age BETWEEN -90 AND -1) AS went_idle
        FROM (SELECT *, DATE '2025-10-02' - sale_date AS age FROM fact_sales WHERE quantity > 0)
        GROUP BY part_id HAVING bool_or(age BETWEEN 0 AND 364)
    """
    assert_matches_sql(risks_df.drop("risk"), shop_folder, expected_sql)
    metrics = evaluation.compute_probability_metrics(risks_df, "went_idle", "risk")
    assert metrics["roc_area"] >= 0.8
    assert metrics["squared_error"] <= 0.85 * metrics["constant_squared_error"]


@pytest.mark.parametrize(
    ("predict", "column", "highest"),
    [(forecast_demand, "forecast", 1e12), (predict_idle_risk, "risk", 1)],
)
def test_sales_after_cutoff_do_not_leak_into_predictions(
    spark, awkward_folder, predict, column, highest
):
    sales_df = Snapshot(spark, awkward_folder).sales()
    history_df = sales_df.filter(F.col("sale_date") <= CUTOFF).repartition(3)
    predictions = dict(collect_sorted(predict(sales_df, CUTOFF), "part_id", column))
    assert all(0 <= value <= highest for value in predictions.values())
    assert dict(
        collect_sorted(predict(history_df, CUTOFF), "part_id", column)
    ) == pytest.approx(predictions)


def test_models_fall_back_to_baselines_without_history(spark):
    sales_df = sales_frame(spark, [(1, CUTOFF, 365), (2, CUTOFF, -3)])
    assert collect_sorted(forecast_demand(sales_df, CUTOFF), "part_id", "forecast") == [
        (1, 28.0),
        (2, 0.0),
    ]
    assert collect_sorted(predict_idle_risk(sales_df, CUTOFF)) == [(1, True, 0.5)]


@pytest.mark.parametrize("examples", [2, 49, 50])
def test_models_fit_small_training_sets(spark, examples):
    def build_sales(horizon_days):
        origin = CUTOFF - timedelta(horizon_days)
        rows = [(part_id, origin - timedelta(9), 1) for part_id in range(examples)]
        rows += [
            (part_id, day, 9)
            for part_id in range(0, examples, 2)
            for day in (origin, CUTOFF)
        ]
        return sales_frame(spark, rows)

    risks = dict(
        collect_sorted(predict_idle_risk(build_sales(90), CUTOFF), "part_id", "risk")
    )
    assert risks[0] < risks[1]
    (active_part,) = (
        forecast_demand(build_sales(28), CUTOFF).filter("part_id = 0").collect()
    )
    assert active_part.forecast > 2 * active_part.baseline


def test_lead_time_predictions_outperform_default(spark, shop_folder):
    predictions_df = queries.predict_lead_time(spark, shop_folder)
    expected_sql = """
        SELECT delivery_id,
               if(received_on >= ordered_on, received_on - ordered_on, NULL)::INT AS actual_days
        FROM deliveries WHERE ordered_on > DATE '2025-06-30'
    """
    assert_matches_sql(predictions_df.drop("predicted_days"), shop_folder, expected_sql)
    errors = evaluation.compute_mean_absolute_errors(
        predictions_df, "actual_days", model="predicted_days", default=7
    )
    assert errors["model"] <= 0.65 * errors["default"]


def test_receipts_after_cutoff_do_not_leak_into_lead_times(spark, awkward_folder):
    deliveries = Snapshot(spark, awkward_folder).deliveries()
    delay = F.when(F.col("received_on") > CUTOFF, 40).otherwise(0)
    delayed_df = deliveries.withColumn("received_on", F.date_add("received_on", delay))
    before, after = (
        collect_sorted(predict_lead_times(df, CUTOFF), "delivery_id", "predicted_days")
        for df in (deliveries, delayed_df)
    )
    assert before == after and all(days >= 0 for _, days in before)
    untrained_df = predict_lead_times(deliveries, date(2000, 1, 1))
    assert set(collect_sorted(untrained_df, "predicted_days")) == {(7.0,)}


def test_category_predictions_meet_accuracy_threshold(spark, shop_folder):
    predictions_df = queries.predict_category(spark, shop_folder)
    expected_sql = """
        SELECT codigo AS part_code, nullif(lower(trim(categoria, ' ')), '') AS given_category
        FROM raw_parts ANTI JOIN dim_part ON codigo = part_code
        QUALIFY line_no = min(line_no) OVER (PARTITION BY codigo)
            AND codigo <> '' AND descricao <> ''
    """
    assert_matches_sql(
        predictions_df.drop("predicted_category"), shop_folder, expected_sql
    )
    metrics = evaluation.compute_accuracy(
        predictions_df, "given_category", "predicted_category"
    )
    assert metrics["agreement"] >= 0.8


def test_category_prediction_uses_only_description(spark):
    existing_parts = [
        (1, "A", "Correia", "Belts "),
        (2, "B", "Óleo", "oils"),
        (3, "C", "Graxa", "OILS"),
    ]
    new_parts = [
        ("N1", "CORREIA curta", "Oils"),
        ("N2", "unheard of", "Belts"),
        ("N3", "1/2"),
    ]
    lines_df = lines_frame(spark, schemas.PART_LINES, new_parts)
    predictions_df = predict_categories(
        frame(spark, schemas.DIM_PART, existing_parts), lines_df
    )
    expected = [("N1", "oils", "belts"), ("N2", "belts", "oils"), ("N3", None, "oils")]
    assert collect_sorted(predictions_df) == expected
    untrained_df = predict_categories(parts_frame(spark, [7]), lines_df)
    assert collect_sorted(untrained_df, "predicted_category") == [(None,)] * 3


def test_common_words_do_not_bias_toward_majority_category(spark):
    filler = "lado esquerdo linha leve em aço"
    examples = [("Disco", "brakes")] * 18 + [("Correia", "belts")] * 2
    existing_parts = [
        (i, f"P{i}", f"{noun} {filler}", category)
        for i, (noun, category) in enumerate(examples)
    ]
    lines_df = lines_frame(spark, schemas.PART_LINES, [("N", f"Correia {filler}")])
    predictions_df = predict_categories(
        frame(spark, schemas.DIM_PART, existing_parts), lines_df
    )
    assert collect_sorted(predictions_df, "predicted_category") == [("belts",)]


def test_seasonal_clusters_are_compact_with_correct_centroid_distances(
    spark, shop_folder
):
    monthly_sums = ", ".join(
        f"sum(if(month(sale_date) = {month}, quantity, 0))" for month in range(1, 13)
    )
    expected_sql = f"""
        SELECT part_id, [{monthly_sums}]::DOUBLE[] AS months FROM fact_sales
        WHERE quantity > 0 AND year(sale_date) IN (2024, 2025)
        GROUP BY part_id HAVING count(*) >= 24 ORDER BY part_id
    """
    expected = run_sql(shop_folder, expected_sql).to_pydict()
    profiles = np.array(expected["months"]) / np.sum(
        expected["months"], axis=1, keepdims=True
    )
    assignments = collect_sorted(queries.seasonal_clusters(spark, shop_folder))
    part_ids, peak_months, labels, distances = map(np.array, zip(*assignments))
    assert list(part_ids) == expected["part_id"] and list(peak_months) == list(
        profiles.argmax(axis=1) + 1
    )
    assert set(labels) == set(range(5))

    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(5)])
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(part_ids)), labels]
    )
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.95
    assert np.sum(distances**2) <= 0.85 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


def test_identical_profiles_share_cluster_when_distinct_profiles_are_fewer_than_k(
    spark,
):
    sales_df = sales_frame(
        spark, [(1, "2025-03-01", 1), (2, "2025-03-09", 8), (3, "2025-08-01", 1)]
    )
    profiles_df = seasons.build_seasonal_profiles(sales_df, YEAR, min_lines=1)
    first, second, third = collect_sorted(seasons.cluster_profiles(profiles_df))
    assert first[1:] == second[1:] == (3, first[2], 0.0) and third[2] != first[2]


def test_constant_demand_selects_lowest_smoothing_factor(spark):
    sales_df = sales_frame(
        spark,
        [(1, CUTOFF - timedelta(weeks=weeks_ago), 0.1) for weeks_ago in range(104)],
    )
    assert collect_sorted(forecast_exponential_smoothing(sales_df, CUTOFF)) == [
        (1, 0.05, 0.1, 0.0)
    ]


def test_lost_demand_estimate_recovers_censored_sales(spark):
    rng = random.Random(7)
    stockout_period = Period(date(2025, 5, 1), date(2025, 6, 15))
    demand = [
        (part_id, day, rng.randint(1, 3))
        for part_id in range(1, 41)
        for day in YEAR.dates()
    ]
    demand = [line for line in demand if rng.random() < 0.6]

    def is_lost(part_id, day, _):
        return part_id <= 20 and stockout_period.first <= day <= stockout_period.last

    sales_df = sales_frame(spark, [line for line in demand if not is_lost(*line)])
    stockouts_df = lost_demand.find_stockouts(
        sales_df, build_shortage_signals(spark), YEAR.last
    )
    corrected_df = lost_demand.correct_for_stockouts(
        sales_df, parts_frame(spark, []), stockouts_df
    )
    rows = sorted(corrected_df.collect())
    assert [row.stockouts for row in rows] == [1] * 20 + [0] * 20
    true_lost_quantity = sum(line[2] for line in demand if is_lost(*line))
    assert sum(row.lost_quantity for row in rows) == pytest.approx(
        true_lost_quantity, rel=0.1
    )
    assert all(
        row.corrected_reorder_point > row.recorded_reorder_point for row in rows[:20]
    )
    assert all(
        row.corrected_reorder_point == row.recorded_reorder_point for row in rows[20:]
    )


def test_short_or_open_ended_sales_gap_requires_shortage_signal(spark):
    def build_daily_sales(part_id, days):
        return [(part_id, date(2025, 12, day), 1) for day in days]

    days_with_gap = [*range(1, 12), *range(19, 32)]
    days_with_open_gap = range(1, 15)
    lines = [
        line
        for part_id in (1, 2, 3)
        for line in build_daily_sales(part_id, days_with_gap)
    ]
    sales_df = sales_frame(
        spark,
        lines
        + build_daily_sales(4, days_with_open_gap)
        + build_daily_sales(5, days_with_open_gap),
    )
    signals_df = build_shortage_signals(
        spark,
        counts=[(1, 1, "2025-12-05", 0), (2, 2, "2025-12-14", 0)],
        deliveries=[(1, 3, None, None, "2025-12-18", 9)],
        events=[(1, "A", 1, "waiting", 5, "2025-12-20 10:00:00")],
    )
    stockouts_df = lost_demand.find_stockouts(sales_df, signals_df, YEAR.last)
    assert collect_sorted(stockouts_df, "part_id", "lost_quantity") == [
        (2, 7.0),
        (3, 7.0),
        (5, 17.0),
    ]


def test_gap_between_short_sales_bursts_is_not_a_stockout(spark):
    bursts = [(1, date(2025, month, day), 1) for month in (2, 5) for day in range(1, 7)]
    sales_df = sales_frame(spark, bursts)
    stockouts_df = lost_demand.find_stockouts(
        sales_df, build_shortage_signals(spark), YEAR.last
    )
    corrected_df = lost_demand.correct_for_stockouts(
        sales_df, parts_frame(spark, []), stockouts_df
    )
    assert collect_sorted(
        corrected_df, "stockouts", "lost_quantity", "doubtful_pauses"
    ) == [(0, 0, 1)]


@pytest.mark.parametrize(
    ("before", "after"), [(40, 40), (21, 21), (20, 22), (5, 30), (30, 5)]
)
def test_lost_quantity_uses_sales_rate_around_gap(spark, before, after):
    days = list(YEAR.dates())
    selling_days = days[:before] + days[before + 30 : before + 30 + after]
    sales_df = sales_frame(
        spark, [(1, day, quantity) for quantity, day in enumerate(selling_days, 1)]
    )
    window_quantities = range(max(before - 20, 1), before + min(after, 21) + 1)
    (gap,) = lost_demand.find_stockouts(
        sales_df, build_shortage_signals(spark), YEAR.last
    ).collect()
    assert gap.lost_quantity == pytest.approx(
        30 * sum(window_quantities) / len(window_quantities)
    )


def test_stockout_plan_sorts_once_and_scales_partitions_with_input(spark, capsys):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    sales_df = spark.range(num_partitions * 750_000).selectExpr(
        "id AS part_id",
        "date_from_unix_date(int(id % 9)) AS sale_date",
        "1.00 AS quantity",
    )
    lost_demand.find_stockouts(
        sales_df, build_shortage_signals(spark), YEAR.last
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("- Sort ") == 1
    assert re.search(rf"hashpartitioning\(part_id#\d+L, {num_partitions}\)", plan)


def build_shortage_signals(spark, counts=(), deliveries=(), events=()):
    return lost_demand.find_shortage_signals(
        frame(spark, schemas.STOCK_COUNTS, counts),
        frame(spark, schemas.DELIVERIES, deliveries),
        frame(spark, schemas.LIFT_EVENTS, events),
    )


def test_roc_auc_counts_ties_as_half(spark):
    df = frame(
        spark,
        "yes boolean, p double",
        [(True, 1), (True, 0.5), (False, 0.5), (False, 0)],
    )
    expected = {
        "roc_area": 0.875,
        "squared_error": 0.125,
        "constant_squared_error": 0.25,
    }
    assert evaluation.compute_probability_metrics(df, "yes", "p") == expected
