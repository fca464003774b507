"""Test named queries on small datasets against hand-calculated results as of 2025-12-31."""

from datetime import date, timedelta

import pytest

from sparekeep.functions.dates import Period
from sparekeep.registry import named_queries
from tests.support.frames import collect_sorted, sale_rows
from tests.support.snapshots import write_snapshot

QUERIES = named_queries()
TODAY = "2025-12-31"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *columns, sales=(), **tables):
        snapshot_dir = write_snapshot(tmp_path, fact_sales=sale_rows(sales), **tables)
        return collect_sorted(QUERIES[name](spark, snapshot_dir), *columns)

    return run_query


def make_part_row(part_id, lead_time=7, cost=2, supplier=None, active=True):
    return (
        part_id,
        f"P{part_id}",
        f"Part {part_id}",
        None,
        supplier,
        cost,
        lead_time,
        active,
    )


def add_row_ids(*rows):
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def make_receipt_row(part_id, received_date, quantity, cost=1):
    return part_id, None, "2023-01-01", received_date, quantity, cost


def make_receipt_with_lead_time(part_id, supplier, lead_time_days):
    return (
        part_id,
        supplier,
        date(2025, 3, 1),
        date(2025, 3, 1) + timedelta(lead_time_days),
        1,
    )


def test_stock_on_hand_applies_only_movements_after_latest_count_date(run):
    counts = add_row_ids(
        (1, "2025-12-01", 99),
        (1, "2025-12-01", 10),
        (1, "2025-12-20", None),
        (2, "2026-01-01", 5),
    )
    deliveries = add_row_ids(
        make_receipt_row(1, "2025-12-01", 50),
        make_receipt_row(1, TODAY, 4),
        make_receipt_row(1, None, 50),
    )
    sales = [
        (1, "2025-12-01", 50),
        (1, "2025-12-02", 16),
        (1, TODAY, -1),
        (1, "2026-01-01", 50),
    ]
    assert run(
        "stock_on_hand", sales=sales, stock_counts=counts, deliveries=deliveries
    ) == [(1, "2025-12-01", "10.00", "4.00", "15.00", "-1.00")]


def test_purchase_list_includes_parts_when_stock_plus_open_orders_reach_reorder_point(
    run,
):
    # Demand of one unit per day gives each part a reorder point of 7.
    stock_by_part = {1: 7, 2: "7.01", 3: "0.5", 4: 0, 5: 0}
    result = run(
        "purchase_list",
        *("part_id", "on_order", "order_quantity", "order_value"),
        sales=[(part_id, TODAY, 1) for part_id in stock_by_part],
        dim_part=[
            make_part_row(1),
            make_part_row(2),
            make_part_row(3, None, None),
            make_part_row(4, active=False),
            make_part_row(5, -1),
        ],
        stock_counts=add_row_ids(
            *[(part_id, TODAY, stock) for part_id, stock in stock_by_part.items()]
        ),
        deliveries=add_row_ids(
            make_receipt_row(3, None, 2), make_receipt_row(3, "2026-01-01", 1)
        ),
    )
    assert result == [(1, "0.00", 1, "2.00"), (3, "3.00", 4, None)]


def test_stock_ageing_allocates_stock_to_latest_deliveries_first(run):
    deliveries = add_row_ids(
        make_receipt_row(1, "2024-01-01", 50, 9),
        make_receipt_row(1, "2024-12-30", 5, 3),
        make_receipt_row(1, "2024-12-31", 8, 2),
        make_receipt_row(2, "2025-06-01", 1, 4),
    )
    counts = add_row_ids((1, TODAY, 10), (2, TODAY, 3), (3, TODAY, 0))
    assert run("stock_ageing", stock_counts=counts, deliveries=deliveries) == [
        (1, "10.00", "0.00", "22.00", "6.00", "2024-12-30"),
        (2, "3.00", "2.00", "4.00", "0.00", "2025-06-01"),
    ]


def test_excess_stock_is_null_for_sold_part_with_negative_lead_time(run):
    stock_by_part = {1: 200, 2: 200, 3: 5, 4: 187, 5: 100}
    result = run(
        "excess_stock",
        *("part_id", "days_of_cover", "excess_quantity", "excess_value"),
        sales=[(part_id, TODAY, 1) for part_id in (1, 2, 4, 5)],
        dim_part=[
            make_part_row(1),
            make_part_row(2, -1),
            make_part_row(3, -1),
            make_part_row(4),
            make_part_row(5, -1),
        ],
        stock_counts=add_row_ids(
            *[(part_id, TODAY, stock) for part_id, stock in stock_by_part.items()]
        ),
    )
    assert result == [
        (1, 200, 13, "26.00"),
        (2, 200, None, None),
        (3, None, 5, "10.00"),
    ]


def test_shrinkage_compares_consecutive_stock_counts(run):
    result = run(
        "stock_shrinkage",
        sales=[(1, "2025-01-01", 50), (1, "2025-02-01", 4)],
        dim_part=[make_part_row(1)],
        stock_counts=add_row_ids(
            *[
                (1, f"2025-0{month}-01", count)
                for month, count in enumerate([10, 3, 9, 9], 1)
            ]
        ),
        deliveries=add_row_ids(make_receipt_row(1, "2025-02-15", 5)),
    )
    assert result == [(1, 3, 1, "2.00", "4.00", "4.00")]


def test_inventory_turnover_tracks_daily_stock_from_first_count(run):
    # Part 1 has stock balances of 6, 6, -2 and 8 on its four tracked days.
    result = run(
        "inventory_turnover",
        sales=[(1, "2025-12-27", 50), (1, "2025-12-28", 2), (1, "2025-12-30", 8)],
        dim_part=[make_part_row(1)],
        stock_counts=add_row_ids((1, "2025-12-28", 6), (2, "2024-05-01", 0)),
        deliveries=add_row_ids(make_receipt_row(1, TODAY, 10)),
    )
    assert result == [
        (1, "C", 4, 1, 5, "10.00", 182.5, 10),
        (2, None, 365, 365, 0, "0.00", None, None),
    ]


def test_economic_order_quantity_balances_ordering_and_holding_costs(run):
    # Annual demand of 365, order cost of 50 and annual unit holding cost of 3.65 give an EOQ of 100.
    sales = [(1, TODAY, 1), (2, TODAY, 1)]
    parts = [make_part_row(1, cost="14.60"), make_part_row(2, cost=0)]
    (row,) = run("order_quantities", sales=sales, dim_part=parts)
    assert row == pytest.approx((1, 365, 100, 3.65, 365))


def test_lead_time_risk_covers_every_sold_part(run):
    result = run(
        "lead_time_risk",
        *(
            "part_id",
            "basis",
            "delivery_count",
            "mean_days",
            "std_days",
            "reorder_point",
        ),
        sales=[(part_id, TODAY, 1) for part_id in range(1, 6)],
        dim_part=[
            make_part_row(1),
            make_part_row(2, supplier="ACME "),
            make_part_row(3, 5, supplier="New"),
            make_part_row(4, -1),
        ],
        deliveries=add_row_ids(
            *[make_receipt_with_lead_time(1, "Acme", days) for days in (2, 4, 6)],
            make_receipt_with_lead_time(3, "New", 30),
        ),
    )
    assert result == [
        (1, "own", 3, 4, 2, pytest.approx(7.3)),
        (2, "supplier", 3, 4, 2, pytest.approx(7.3)),
        (3, "policy", 0, 5, 0, 5),
        (4, "policy", 0, None, 0, None),
        (5, "policy", 0, 7, 0, 7),
    ]


def test_overdue_deliveries_fall_back_to_overall_lead_time_for_unknown_suppliers(run):
    def make_open_order(supplier, days_open):
        return 1, supplier, date(2025, 12, 31) - timedelta(days_open), None, 1

    open_orders = [("Fast", 2), ("FAST", 3), (None, 10), (None, 11), ("New", 11)]
    deliveries = add_row_ids(
        *[make_open_order(*order) for order in open_orders],
        make_receipt_with_lead_time(1, "Fast", 2),
        make_receipt_with_lead_time(1, "Slow", 10),
    )
    result = run(
        "overdue_deliveries",
        "delivery_id",
        "supplier",
        "usual_days",
        deliveries=deliveries,
    )
    assert result == [(2, "fast", 2), (4, None, 10), (5, "new", 10)]


def test_lost_demand_counts_confirmed_stockouts_in_full_and_across_window_start(run):
    stockout_periods = {
        1: Period.following(date(2025, 3, 1), 85),
        2: Period.following(date(2025, 3, 1), 200),
        3: Period(date(2024, 12, 1), date(2025, 1, 9)),
        4: Period.following(date(2025, 3, 1), 200),
    }
    sales = [
        (part_id, day, 2)
        for part_id, (start_date, end_date) in stockout_periods.items()
        for day in Period(date(2024, 10, 1), date(2025, 12, 31)).dates()
        if not start_date <= day <= end_date
    ]
    counts = add_row_ids(
        *[(part_id, stockout_periods[part_id].first, 0) for part_id in (1, 2, 3)]
    )
    columns = (
        "part_id",
        "stockout_days",
        "lost_quantity",
        "doubtful_days",
        "doubtful_quantity",
    )
    assert run("lost_demand_estimate", *columns, sales=sales, stock_counts=counts) == [
        (1, 85, 170, 0, 0),
        (2, 200, 400, 0, 0),
        (3, 10, 20, 0, 0),
        (4, 0, 0, 200, 400),
    ]


def test_sparse_and_dense_demand_statistics_match(spark, awkward_folder):
    columns = ("part_id", "mean_daily_demand", "std_daily_demand")
    sparse, dense = (
        collect_sorted(QUERIES[name](spark, awkward_folder), *columns)
        for name in ("demand_stats", "demand_stats_dense")
    )
    assert sparse and sparse == [pytest.approx(row) for row in dense]


def test_return_matches_latest_prior_sale_in_same_order(run):
    sales = [
        (1, "2025-03-01", 9, 1, "A"),
        (1, "2025-03-01", 2, 1, "A"),
        (1, "2025-03-01", -1, 1, "A"),
        (1, "2025-03-04", -2, 1, "A"),
        (1, "2025-03-05", 9, 1, "A"),
        (1, "2025-03-01", 9, 1, None),
        (1, "2025-03-02", -1, 1, None),
    ]
    assert run("match_returns", sales=sales) == [
        (3, 1, "1.00", 2, 0, True),
        (4, 1, "2.00", 2, 3, True),
        (7, 1, "1.00", None, None, None),
    ]


def test_extract_checks_report_null_uniqueness_foreign_key_and_type_violations(run):
    tables = {
        "dim_part": [make_part_row(1)],
        "raw_parts": add_row_ids(
            ("P1", "NA"), ("N", "a", ""), ("N", "a"), ("N", "", "", "", "1,5")
        ),
        "raw_sales": add_row_ids(
            ("P1", "2026-02-30", "999999", "999999"),
            ("N", " ", "1.005", "2"),
            ("", None, "9999999999.995", "1"),
            (None, "2026-01-05", "1", "3"),
        ),
    }
    null_counts = run(
        "check_not_null", "column_name", "null_count", "first_line_no", **tables
    )
    expected_nulls = [("codigo_peca", 2, 3), ("data_venda", 1, 3), ("descricao", 1, 4)]
    assert (
        len(null_counts) == 6
        and [row for row in null_counts if row[1]] == expected_nulls
    )
    assert run("check_unique", **tables) == [("N", 3, 0, 2, 2), ("P1", 1, 1, 1, 1)]
    orphans = run("check_foreign_key", **tables)
    assert orphans == [("N", 1, 2, "2.02", True), (None, 2, 3, "3.00", False)]
    assert run("check_types", "line_no", "column_name", "problem", **tables) == [
        (1, "data_venda", "not_a_date"),
        (1, "line_total", "overflow"),
        (2, "data_venda", "not_a_date"),
        (3, "quantidade", "overflow"),
        (4, "custo", "not_a_number"),
    ]


def test_lift_occupancy_splits_at_midnight_and_back_to_back_jobs_do_not_overlap(run):
    events = add_row_ids(
        ("A", 1, "working", None, "2025-10-01 23:00:00"),
        ("A", 1, "waiting", 7, "2025-10-01 23:50:00"),
        ("A", 1, "done", None, "2025-10-02 00:05:00"),
        ("B", 1, "working", None, "2025-10-02 00:05:00"),
        ("B", 1, "waiting", 7, "2025-10-02 00:06:00"),
    )
    assert run("lift_occupancy", lift_events=events + events[:1]) == [
        (1, "2025-10-01", 3000, 600, 1, 1),
        (1, "2025-10-02", 60, 300, 2, 1),
    ]


def test_maintenance_is_due_after_mean_service_interval(run):
    visit_dates = {"A": "2025-01-01", "B": "2025-02-01", "C": "2025-07-21"}
    sales = [(1, day, 1, 1, order) for order, day in visit_dates.items()]
    sales += [(2, visit_dates[order], 1, 1, order) for order in "AAB"]
    orders = [(order, 5) for order in "AABC"]
    result = run("maintenance_due", sales=sales, service_orders=orders)
    assert result == [(5, 1, 3, "2025-07-21", 100, "2025-10-29", "overdue")]


def test_sales_rollup_distinguishes_subtotals_from_null_categories(run):
    sales = [(1, "2025-01-05", 1, 2, "A"), (9, "2025-01-06", 1, 3, "A")]
    parts = [(1, "P1", "Belt", "Belts", "Acme")]
    columns = ("depth", "category", "part_count", "order_count", "total_value")
    groups = [("Belts", 1, 1, "2.00"), (None, 1, 1, "3.00")]
    assert run("sales_rollup", *columns, sales=sales, dim_part=parts) == [
        *[(depth, None, 2, 1, "5.00") for depth in (0, 1)],
        *[(depth, *group) for depth in (2, 3) for group in groups],
    ]


def test_intermittent_forecast_smooths_demand_sizes_and_intervals(run):
    sales = [
        (1, f"2024-01-{day}", quantity)
        for day, quantity in [(10, 4), (15, 1), (15, -1), (30, 14)]
    ]
    (row,) = run("intermittent_demand_forecast", sales=sales)
    assert row == pytest.approx((1, 2, 5, 11, 5 / 11))


def test_detects_price_outliers_and_duplicate_sale_lines(run):
    sales = [
        (1, TODAY, 2, price, "A") for price in (1, "1.01", 4, 4, 5, 5, "15.99", 16)
    ]
    outliers = run(
        "price_outliers", "sale_id", "direction", "value_effect", sales=sales
    )
    assert outliers == [(1, "low", "-6.00"), (8, "high", "24.00")]
    duplicates = run(
        "repeated_sale_lines", "first_sale_id", "copies", "excess_value", sales=sales
    )
    assert duplicates == [(3, 2, "8.00"), (5, 2, "10.00")]


def test_estimates_fast_movers_and_stratifies_cycle_count_sample(run):
    sales = [(part_id, TODAY, 1) for part_id in range(2000)] + [(7, TODAY, 1, 0)] * 99
    ((month, top_part_id, line_count, estimate),) = run(
        "approx_fast_movers", sales=sales
    )
    assert (month, top_part_id, line_count) == ("2025-12-01", 7, 2099) and abs(
        estimate - 100
    ) <= 2

    sample = run("cycle_count_sample", "part_id", "abc_class", sales=sales)
    assert all(
        abc_class == "ABC"[(part_id >= 1600) + (part_id >= 1900)]
        for part_id, abc_class in sample
    )
    assert len(sample) == pytest.approx(800 + 60 + 5, abs=80)


def test_audit_counts_violations_per_rule_and_ignores_null_comparisons(run):
    result = run(
        "audit_warehouse",
        dim_part=[
            make_part_row(1),
            make_part_row(2, -1, None, active=None),
            make_part_row(3, active=False),
            make_part_row(4, None),
        ],
        sales=[
            (1, TODAY, 1, 2),
            (1, "2026-01-01", -1, "1.99"),
            (2, TODAY, 1, 0),
            (3, TODAY, 1, 5),
            (3, TODAY, 1, 5),
            (9, TODAY, 1, -1),
        ],
    )
    assert result == [
        ("below_cost", 6, 1, 2),
        ("future_date", 6, 1, 2),
        ("inactive_sold", 6, 2, 4),
        ("missing_cost", 4, 1, 2),
        ("negative_lead_time", 4, 1, 2),
        ("negative_quantity", 6, 1, 2),
        ("never_sold", 4, 1, 4),
        ("orphan", 6, 1, 6),
        ("price_not_positive", 6, 2, 3),
        ("wrong_line_total", 6, 0, None),
    ]


def test_empirical_reorder_point_includes_zero_demand_windows(run):
    # Of part 1's 356 rolling ten-day windows, 336 have no demand, ten total 3 and ten total 5.
    # Only the last of part 2's 359 windows contains its sale.
    sales = [(1, "2025-03-01", 3), (1, "2025-06-01", 5), (2, TODAY, 9), (3, TODAY, 1)]
    assert run(
        "empirical_reorder_point",
        sales=sales,
        dim_part=[make_part_row(1, 10), make_part_row(3, 0)],
    ) == [
        (1, 10, "0.00", "3.00", "5.00"),
        (2, 7, "0.00", "0.00", "0.00"),
    ]


def test_backtest_counts_shortage_only_when_demand_exceeds_reorder_point(run):
    # Demand of one unit per day and a lead time of 2 days give a reorder point of 2.
    baseline_sales = [
        (part_id, day, 1) for part_id in (1, 2) for day in Period.of_years(2024).dates()
    ]
    sales = [
        *baseline_sales,
        (1, "2025-01-01", 3),
        (1, "2025-03-01", 2),
        (1, "2025-06-01", 4),
    ]
    assert run(
        "service_level_backtest",
        sales=sales,
        dim_part=[make_part_row(1, 2), make_part_row(2, 2)],
    ) == [
        (1, "2.00", 364, 3, "4.00", pytest.approx(361 / 364)),
        (2, "2.00", 364, 0, "0.00", 1.0),
    ]


def test_duplicate_parts_are_grouped_transitively_by_code_and_description(run):
    parts = add_row_ids(
        ("ab-1", "Filter"),
        ("AB 1", "Óleo  fino"),
        ("X", " óleo\nFINO"),
        ("Y", "Oleo fino"),
        ("--", " "),
        ("..", "\t"),
    )
    sales = [(1, TODAY, 2), (3, "2024-12-31", 5), (3, "2024-12-30", 50)]
    assert run("duplicate_part_groups", dim_part=parts, sales=sales) == [
        (1, 1, 3, "2.00", "7.00"),
        (2, 1, 3, "0.00", "7.00"),
        (3, 1, 3, "5.00", "7.00"),
    ]


def test_reconciliation_reports_only_mismatches_in_overlapping_date_range(run):
    sale_dates = [
        "2025-12-17",
        "2025-12-18",
        "2025-12-20",
        "2025-12-20",
        TODAY,
        "2026-01-01",
    ]
    result = run(
        "reconcile_extract",
        *(
            "sale_date",
            "extract_lines",
            "stored_lines",
            "extract_value",
            "stored_value",
            "status",
        ),
        dim_part=[make_part_row(1)],
        raw_sales=add_row_ids(
            *[("P1", day, "1", "2") for day in sale_dates],
            ("P1", "2025-12-19", "x", "2"),
        ),
        sales=[(1, "2025-12-19", 1, 2), (1, "2025-12-20", 2, 2), (1, TODAY, 1, 2)],
    )
    assert result == [
        ("2025-12-18", 1, 0, "2.00", "0.00", "only_extract"),
        ("2025-12-19", 0, 1, "0.00", "2.00", "only_stored"),
        ("2025-12-20", 2, 1, "4.00", "4.00", "different"),
    ]


def test_supplier_lead_times_ignore_case_and_surrounding_spaces(run):
    deliveries = add_row_ids(
        *[
            make_receipt_with_lead_time(1, name, days)
            for name, days in [("Ás", 4), ("ÁS ", 7), ("ás", 10), ("ás", -1)]
        ],
        (1, " ", TODAY, None),
        (1, None, None, TODAY),
    )
    assert run("supplier_lead_times", deliveries=deliveries) == [
        ("ás", 0, 1, 3, 7.0, 3.0, 7, 10, pytest.approx(1 / 3)),
        (None, 1, 1, 0, None, None, None, None, None),
    ]


def test_abc_class_boundaries_and_year_over_year_migration(run):
    prior_year_sales = [
        (1, "2024-06-01", 15),
        (2, "2024-06-01", 80),
        (4, "2024-06-01", 5),
    ]
    sales = [*prior_year_sales, (1, TODAY, 80), (2, TODAY, 15), (3, TODAY, 5)]
    classes = run("abc_classify", "part_id", "cumulative_pct", "abc_class", sales=sales)
    assert classes == [(1, 80, "A"), (2, 95, "B"), (3, 100, "C")]
    assert run("abc_migration", sales=sales) == [
        ("A", "B", 1, "80.00", "15.00"),
        ("B", "A", 1, "15.00", "80.00"),
        ("C", "none", 1, "5.00", "0.00"),
        ("none", "C", 1, "0.00", "5.00"),
    ]


def test_supplier_abc_ranks_suppliers_and_reports_top_part(run):
    parts = [
        make_part_row(1, supplier="A"),
        make_part_row(2, supplier=" a"),
        make_part_row(3, supplier=" "),
    ]
    sales = [(1, TODAY, 40), (2, TODAY, 40), (3, TODAY, 5), (9, TODAY, 15)]
    assert run("supplier_abc", sales=sales, dim_part=parts) == [
        ("a", 2, "80.00", 1, "40.00", 80, "A"),
        (None, 2, "20.00", 9, "15.00", 100, "C"),
    ]


def test_xyz_classification_treats_months_without_sales_as_zero_demand(run):
    months = [date(2025, month, 1) for month in range(1, 13)]
    sales = [(1, day, 2) for day in months] + [(2, day, 3) for day in months[:8]]
    columns = ("part_id", "mean_monthly_demand", "variation", "xyz_class")
    assert run(
        "abc_xyz", *columns, sales=[*sales, (3, TODAY, 12), (4, TODAY, -12)]
    ) == [
        (1, 2, 0, "X"),
        (2, 2, pytest.approx((24 / 11) ** 0.5 / 2), "Y"),
        (3, 1, pytest.approx(12**0.5), "Z"),
        (4, -1, None, "Z"),
    ]


def test_dead_stock_excludes_parts_with_any_sale_line_in_window(run):
    result = run(
        "dead_stock",
        *("part_id", "last_sale_date", "idle_days", "past_value"),
        dim_part=[make_part_row(part_id) for part_id in (1, 2, 3, 4)],
        sales=[(1, "2024-12-31", 0), (2, "2024-12-30", 3), (3, "2026-01-02", -1)],
    )
    assert result == [(2, "2024-12-30", 366, "3.00"), (4, None, None, "0.00")]


def test_demand_trend_fits_rising_and_flat_series(run):
    weeks = list(
        enumerate(Period(date(2025, 1, 2), date(2025, 12, 31)).dates()[::7], 1)
    )
    sales = [(1, day, 2 * week) for week, day in weeks] + [
        (2, day, 3) for _, day in weeks
    ]
    rising, flat = run("demand_trend", sales=[*sales, (3, "2025-01-01", 1)])
    assert rising == pytest.approx((1, 53, 2, 106, 1))
    assert flat[:4] == pytest.approx((2, 3, 0, 3)) and flat[4] is None


def test_smoothed_demand_breaks_ties_by_lowest_smoothing_factor(run):
    # Part 1's only forecast error is in its last week, regardless of the smoothing factor.
    # Part 2's error is lower with a higher factor, which responds faster to recent demand.
    sales = [(1, TODAY, 20), (2, "2025-12-24", 8), (2, TODAY, 10)]
    tied_row, responsive_row = run("smoothed_demand", sales=sales)
    assert tied_row == pytest.approx((1, 0.05, 1, 2))
    assert responsive_row == pytest.approx((2, 0.5, 7, 1))


def test_parse_sale_dates_accepts_only_declared_formats(run):
    raw_dates = [
        " 2026-01-05 10:00:00",
        "03/04/2026",
        "03/04/26",
        "2026-02-30",
        "2026-1-5",
        " ",
    ]
    assert run(
        "parse_sale_dates",
        raw_sales=add_row_ids(*[("P1", raw_date) for raw_date in raw_dates]),
    ) == [
        (1, "iso", "2026-01-05"),
        (2, "day_first", "2026-04-03"),
        (3, "short_year", "2026-03-04"),
        (4, "invalid", None),
        (5, "invalid", None),
        (6, "missing", None),
    ]


def test_stockout_losses_merge_overlaps_and_use_in_stock_demand_rate(run):
    stockouts = add_row_ids(
        (1, "2024-12-01", "2025-01-03"),
        (1, "2025-01-02", "2025-01-04"),
        (1, TODAY, None),
        (2, "2024-06-01", None),
        (3, "2025-05-02", "2025-05-01"),
        (3, None, TODAY),
        (None, TODAY, TODAY),
    )
    sales = [(1, "2025-06-01", 720, 3), (1, "2025-01-04", 1, 3), (3, TODAY, 1)]
    assert run("stockout_losses", sales=sales, stockouts=stockouts) == [
        (1, 5, pytest.approx(360 / 365), 2, 9, 27),
        (2, 365, 0, None, None, None),
    ]


def make_part_with_category(part_id, category):
    return part_id, f"P{part_id}", f"Part {part_id}", category


def test_abc_by_category_classifies_each_category_independently(run):
    categories = {1: "Oil", 2: "Oil", 3: "Oil", 4: "oil", 5: None}
    quantities = {1: 15, 2: 80, 3: 5, 4: 1000, 5: 3, 6: -3}
    result = run(
        "abc_by_category",
        *("part_id", "category", "category_rank", "cumulative_pct", "abc_class"),
        sales=[(part_id, TODAY, quantity) for part_id, quantity in quantities.items()],
        dim_part=[make_part_with_category(*entry) for entry in categories.items()],
    )
    assert result == [
        (1, "Oil", 2, 95.0, "B"),
        (2, "Oil", 1, 80.0, "A"),
        (3, "Oil", 3, 100.0, "C"),
        (4, "oil", 1, 100.0, "C"),
        (5, None, 1, None, "C"),
        (6, None, 2, None, "C"),
    ]


def test_margin_and_frequency_classes_can_exceed_revenue_class(run):
    sales = [
        (1, TODAY, 1, 80),
        (2, TODAY, 1, 15),
        *[(3, TODAY, 1, 1)] * 8,
        (3, TODAY, -3, 1),
    ]
    parts = [
        make_part_row(1, cost=77),
        make_part_row(2, cost=3),
        make_part_row(3, cost=None),
    ]
    assert run("abc_by_margin", sales=sales, dim_part=parts) == [
        (1, "80.00", "3.00", 1, "A", "C", "B"),
        (2, "15.00", "12.00", 1, "B", "A", "C"),
        (3, "5.00", None, 8, "C", None, "A"),
    ]


def test_category_seasonality_aggregates_two_years_including_leap_day(run):
    sales = [
        (1, "2024-02-29", 100),
        (2, "2025-02-01", 14),
        (1, TODAY, 617),
        (1, "2023-12-31", 9),
    ]
    parts = [make_part_with_category(1, " ÓLEO "), make_part_with_category(2, "óleo")]
    result = run("category_seasonality", sales=sales, dim_part=parts)
    assert [row[:2] for row in result] == [("óleo", month) for month in range(1, 13)]
    assert result[0][2:] == ("0.00", 0, 0)
    assert result[1][2:] == ("114.00", 2, pytest.approx(2))
    assert result[11][2:] == (
        "617.00",
        pytest.approx(617 / 62),
        pytest.approx(617 / 62),
    )


def test_demand_spike_must_exceed_three_sigma_with_at_least_seven_prior_selling_days(
    run,
):
    def make_sales_with_history(part_id, selling_days, quantity):
        prior_dates = [
            date(2025, 12, 31) - timedelta(offset + 1) for offset in range(selling_days)
        ]
        return [*[(part_id, day, 4) for day in prior_dates], (part_id, TODAY, quantity)]

    sales = [
        *make_sales_with_history(1, 28, 4),
        *make_sales_with_history(2, 28, "4.01"),
        *make_sales_with_history(3, 6, 99),
        *make_sales_with_history(4, 7, 99),
    ]
    assert run("demand_spikes", sales=sales) == [
        (2, TODAY, "4.01", 4, 0),
        (4, TODAY, "99.00", 1, pytest.approx((84 / 27) ** 0.5)),
    ]


def test_sales_gap_is_suspected_stockout_at_seven_expected_selling_days(run):
    def make_sales_with_gap(part_id, gap_days):
        offsets = [*range(7), *range(7 + gap_days, 14 + gap_days)]
        return [
            (part_id, date(2025, 3, 1) + timedelta(offset), 2) for offset in offsets
        ]

    sales = [
        *make_sales_with_gap(1, 14),
        (1, "2025-03-10", -1),
        *make_sales_with_gap(2, 13),
    ]
    assert run("suspected_stockouts", sales=sales) == [
        (1, "2025-03-08", "2025-03-21", 14, 14)
    ]


def test_demand_matrix_distinguishes_zero_demand_from_out_of_range_days(run):
    sales = [(1, "2025-02-27", 2), (1, "2025-02-27", 3), (2, "2025-03-01", -1)]
    columns = ("part_id", "sale_month", "d01", "d02", "d27", "d28", "d29")
    assert run("demand_matrix", *columns, sales=sales) == [
        (1, "2025-02-01", None, None, "5.00", "0.00", None),
        (1, "2025-03-01", "0.00", None, None, None, None),
        (2, "2025-02-01", None, None, "0.00", "0.00", None),
        (2, "2025-03-01", "-1.00", None, None, None, None),
    ]


def test_co_purchased_parts_require_five_distinct_orders(run):
    orders = [[1, 2, 2, 3, 3]] * 4 + [[1, 2]] + [[1]] * 5 + [[4]] * 10
    sales = [
        (part_id, TODAY, 1, 1, f"O{order_no}")
        for order_no, part_ids in enumerate(orders)
        for part_id in part_ids
    ]
    sales += [(3, TODAY, -1, 1, "O4"), (1, TODAY, 1), (3, TODAY, 1)]
    assert run("parts_sold_together", sales=sales) == [
        (1, 2, 5, 0.5, 2),
        (2, 1, 5, 1, 2),
    ]


def test_stock_budget_prices_only_parts_with_cost_and_valid_lead_time(run):
    # Daily sales of 0, 2 and 4 have a mean and a standard deviation of 2.
    sales = [
        (1, "2025-12-30", 2, 10),
        (1, TODAY, 4, 15),
        (2, "2025-12-29", 15),
        (3, TODAY, 5),
    ]
    parts = [
        make_part_row(1, lead_time=9, cost=10),
        make_part_row(2, cost=None),
        make_part_row(3, lead_time=-1),
    ]
    result = run("stock_budget", sales=sales, dim_part=parts)
    assert result[:3] == [
        ("A", service_level, 1, 0, pytest.approx(value), pytest.approx(180))
        for service_level, value in [(90, 76.8), (95, 99), (99, 139.8)]
    ]
    assert result[3:] == [
        (abc_class, service_level, 0, 1, 0, 0)
        for abc_class in "BC"
        for service_level in (90, 95, 99)
    ]
