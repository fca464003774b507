"""Test that sketch and sample estimates stay within their error bounds of the exact results."""

from collections import Counter
from math import sqrt

import pytest

from sparekeep.analysis import classes, queries
from sparekeep.analysis.dashboards import estimate_fast_movers
from sparekeep.operators.pareto import classify_abc_approx
from sparekeep.quality.queries import profile_extracts
from sparekeep.registry import named_queries
from sparekeep.sql import has_sql, load_sql
from tests.support.duck import run_sql
from tests.support.frames import frame, collect_sorted

SALE_LINES_SQL = """
    (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month
     FROM fact_sales LEFT JOIN dim_part USING (part_id))
"""


@pytest.fixture(params=["shop_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, *keys):
    return {tuple(row[key] for key in keys): row for row in table.to_pylist()}


def assert_classes_within_half_a_point(classified_df):
    rows = sorted(
        classified_df.select("total_value", "abc_class").collect(), reverse=True
    )
    assert [abc_class for _, abc_class in rows] == sorted(
        abc_class for _, abc_class in rows
    )
    assert len(set(rows)) == len({value for value, _ in rows})
    total = sum(value for value, _ in rows if value > 0)
    running_total = 0
    for (value, abc_class), count in Counter(rows).items():
        low = float(100 * running_total / total)
        high = float(100 * (running_total + value * count) / total)
        allowed = {"A": low <= 80.5, "B": high > 79.5 and low <= 95.5, "C": high > 94.5}
        assert allowed[abc_class] if value > 0 else abc_class == "C"
        running_total += value * count


def test_approx_abc_classes_within_tolerance(spark, folder):
    classified_df = queries.approx_abc_classes(spark, folder)
    exact_df = queries.part_totals(spark, folder)
    assert collect_sorted(classified_df, "part_id", "total_value") == collect_sorted(
        exact_df, "part_id", "total_value"
    )
    assert_classes_within_half_a_point(classified_df)


@pytest.mark.parametrize(
    "values", [[5], [3] * 40, [10**18 + step for step in range(500)]]
)
def test_approx_abc_classes_with_tied_or_near_equal_values(spark, values):
    df = frame(
        spark, "total_value decimal(22,2)", [(value,) for value in [*values, 0, -4]]
    )
    assert_classes_within_half_a_point(classify_abc_approx(df))


def test_approx_distinct_orders_and_parts_within_tolerance(spark, folder):
    exact_sql = f"""
        SELECT months.*, count(DISTINCT order_ref) AS year_orders,
               count(DISTINCT part_id) AS year_parts
        FROM (SELECT category, sale_month, count(*) AS line_count,
                     count(DISTINCT order_ref) AS month_orders,
                     count(DISTINCT part_id) AS month_parts
              FROM {SALE_LINES_SQL} GROUP BY ALL) AS months
        JOIN {SALE_LINES_SQL} AS lines ON lines.category IS NOT DISTINCT FROM months.category
         AND date_diff('month', lines.sale_month, months.sale_month) BETWEEN 0 AND 11
        GROUP BY ALL
    """
    exact = index_by_key(run_sql(folder, exact_sql), "category", "sale_month")
    monthly_df = queries.approx_distinct_orders(spark, folder)
    estimates = index_by_key(monthly_df.toArrow(), "category", "sale_month")
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        assert row["line_count"] == exact[key]["line_count"]
        for column in ("month_orders", "month_parts", "year_orders", "year_parts"):
            assert row[column] == pytest.approx(exact[key][column], rel=0.05)


def test_approx_line_value_quantiles_within_rank_error(spark, folder):
    exact_sql = f"SELECT category, list(line_total) AS totals FROM {SALE_LINES_SQL} GROUP BY category"
    exact = index_by_key(run_sql(folder, exact_sql), "category")
    estimates = index_by_key(
        queries.approx_line_value_quantiles(spark, folder).toArrow(), "category"
    )
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        totals = exact[key]["totals"]
        count = len(totals)
        assert row["line_count"] == count
        assert (row["min_value"], row["max_value"]) == (min(totals), max(totals))
        for column, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert (
                sum(value < row[column] for value in totals)
                <= (quantile + 0.002) * count + 1
            )
            assert (
                sum(value <= row[column] for value in totals)
                >= (quantile - 0.002) * count - 1
            )


def test_fast_movers_when_cardinality_exceeds_sketch_capacity(spark):
    part_id_expr = "if(id % 4 = 0, floor(sqrt(id % 80000 / 2)), -id)"
    sales_df = spark.range(240_000).selectExpr(
        f"{part_id_expr} AS part_id",
        "make_date(2025, int(id % 3) + 1, 9) AS sale_date",
        "1 AS quantity",
    )
    exact_rows = (
        sales_df.groupBy("sale_date", "part_id").count().filter("count > 1").collect()
    )
    line_counts = Counter(
        {(day.month, part_id): count for day, part_id, count in exact_rows}
    )
    fast_movers = estimate_fast_movers(sales_df).collect()
    month_lines = 80_000
    required_keys = {
        key for key, count in line_counts.items() if count >= 0.002 * month_lines
    }
    assert required_keys and required_keys <= {
        (row.sale_month.month, row.part_id) for row in fast_movers
    }
    for row in fast_movers:
        true_count = line_counts[row.sale_month.month, row.part_id]
        assert row.month_lines == month_lines and true_count >= 0.001 * month_lines
        assert abs(row.line_estimate - true_count) <= 0.001 * month_lines


def test_extract_profile_matches_exact_profile(spark, folder):
    exact = index_by_key(
        run_sql(folder, load_sql("exact_profile")), "table_name", "column_name"
    )
    profile = index_by_key(
        profile_extracts(spark, folder).toArrow(), "table_name", "column_name"
    )
    for key, row in profile.items():
        distinct_count = exact[key].pop("distinct_count")
        assert row.pop("distinct_estimate") == pytest.approx(distinct_count, rel=0.05)
    assert profile == exact


def test_cycle_count_sample_matches_rates_and_is_deterministic_per_seed(spark):
    classified_df = spark.range(9000).selectExpr(
        "id AS part_id", "chr(65 + id % 3) AS abc_class", "1 AS total_value"
    )
    sample = collect_sorted(classes.cycle_count_sample(classified_df, seed=1))
    for abc_class, rate in classes.CYCLE_COUNT_RATES.items():
        expected = 3000 * rate
        assert abs(sum(row[1] == abc_class for row in sample) - expected) <= 4 * sqrt(
            expected
        )
    assert sample == collect_sorted(
        classes.cycle_count_sample(classified_df.repartition(3), seed=1)
    )
    assert sample != collect_sorted(classes.cycle_count_sample(classified_df, seed=2))


@pytest.mark.parametrize(
    "name", [name for name in named_queries() if not has_sql(name)]
)
def test_estimates_handle_empty_tables(spark, empty_folder, name):
    profiled_column_count = 10
    expected = profiled_column_count if name == "profile_extracts" else 0
    assert len(named_queries()[name](spark, empty_folder).collect()) == expected
