"""Tests for inventory policy rules, using examples small enough to verify by hand."""

from dataclasses import replace
from datetime import date

import pytest

from sparekeep import PolicySettings
from sparekeep.analysis.classes import classify_abc_xyz
from sparekeep.analysis.demand import filter_to_analysis_window
from sparekeep.analysis.patterns import demand_spikes, suspected_stockouts
from sparekeep.analysis.policy import (
    inventory_policy,
    compute_policy_snapshots,
    round_policy,
)
from sparekeep.analysis.report import build_report_lines
from tests.support.frames import parts_frame, collect_sorted, sales_frame

SETTINGS = PolicySettings(date(2026, 1, 4))
LEAD_TIMES = [4, None, 16, 0, 7, 7]
SALES = [
    (1, "2026-01-01", 2, 100),
    (1, "2026-01-01", 1, 100),
    (1, "2026-01-04", 2, 100),
    (2, "2026-01-02", 3, 100),
    (3, "2026-01-01", 1, 50),
    (3, "2026-01-02", 1, 50),
    (3, "2026-01-04", 1, 50),
    (4, "2026-01-04", 2, 25),
    (6, "2025-01-03", 9, 999),
]


def compute_policy(spark, sales_rows, lead_times=(), settings=SETTINGS):
    return inventory_policy(
        sales_frame(spark, sales_rows), parts_frame(spark, lead_times), settings
    )


def make_single_sale_per_part(values):
    return [
        (part_id, "2026-01-01", 1, value) for part_id, value in enumerate(values, 1)
    ]


def test_policy_matches_hand_calculated_example(spark):
    assert collect_sorted(round_policy(compute_policy(spark, SALES, LEAD_TIMES))) == [
        (1, "5.00", "500.00", "50.00", "A", "1.2500", "1.5000", "4.95", "9.95"),
        (2, "3.00", "300.00", "80.00", "A", "0.7500", "1.5000", "6.55", "11.80"),
        (3, "3.00", "150.00", "95.00", "B", "0.7500", "0.5000", "3.30", "15.30"),
        (4, "2.00", "50.00", "100.00", "C", "0.5000", "1.0000", "0.00", "0.00"),
    ]


@pytest.mark.parametrize(
    ("values", "classes", "shares"),
    [
        ([100], "C", ["100.00"]),
        ([90, 10], "BC", ["90.00", "100.00"]),
        ([80004, 19996], "BC", ["80.00", "100.00"]),
        ([60, 20, 20], "AAC", ["60.00", "80.00", "100.00"]),
        ([10, -10], "CC", [None, None]),
        ([70, 50, -20], "ACC", ["70.00", "120.00", "100.00"]),
        ([-10, -90], "AC", ["10.00", "100.00"]),
    ],
)
def test_abc_class_boundaries(spark, values, classes, shares):
    policy_df = round_policy(compute_policy(spark, make_single_sale_per_part(values)))
    rows = collect_sorted(policy_df, "part_id", "abc_class", "cumulative_pct")
    assert [row[1:] for row in rows] == list(zip(classes, shares))


def test_analysis_window_includes_start_date_and_future_sales(spark):
    sales_df = sales_frame(
        spark, [(1, day, 1) for day in ("2025-01-03", "2025-01-04", "2026-01-05")]
    )
    assert collect_sorted(filter_to_analysis_window(sales_df, SETTINGS), "sale_id") == [
        (2,),
        (3,),
    ]
    bounded_settings = replace(SETTINGS, until=SETTINGS.as_of)
    assert collect_sorted(
        filter_to_analysis_window(sales_df, bounded_settings), "sale_id"
    ) == [(2,)]


def test_single_day_calendar_with_negative_and_missing_lead_times(spark):
    policy_df = compute_policy(
        spark, [(1, "2026-01-01", 3), (2, "2026-01-01", 3)], lead_times=[-1]
    )
    metrics = collect_sorted(
        policy_df, "part_id", "std_daily_demand", "safety_stock", "reorder_point"
    )
    assert metrics == [(1, 0.0, None, None), (2, 0.0, 0.0, 21.0)]


def test_rounds_half_up_despite_floating_point_error(spark):
    policy_df = round_policy(compute_policy(spark, SALES[:3], lead_times=[1]))
    assert collect_sorted(policy_df, "std_daily_demand", "safety_stock") == [
        ("1.5000", "2.48")
    ]


def test_settings_override_class_limits_and_z_score(spark):
    settings = replace(SETTINGS, z=2.0, class_limits=(49.5, 80))
    policy_df = round_policy(compute_policy(spark, SALES, LEAD_TIMES, settings))
    assert collect_sorted(policy_df, "part_id", "abc_class", "safety_stock")[0] == (
        1,
        "B",
        "6.00",
    )
    with pytest.raises(ValueError, match="class_limits"):
        replace(SETTINGS, class_limits=(95, 80))


def test_each_snapshot_matches_policy_as_of_its_date(spark):
    snapshot_dates = [
        date(2026, 1, 2),
        date(2025, 1, 3),
        date(2026, 1, 3),
        date(2026, 1, 9),
    ]
    settings = replace(SETTINGS, window_days=2)
    sales_df = sales_frame(spark, SALES)
    parts_df = parts_frame(spark, LEAD_TIMES)
    expected = [
        (str(day), *row)
        for day in sorted(snapshot_dates)
        for row in collect_sorted(
            inventory_policy(
                sales_df, parts_df, replace(settings, as_of=day, until=day)
            )
        )
    ]
    assert (
        collect_sorted(
            compute_policy_snapshots(sales_df, parts_df, snapshot_dates, settings)
        )
        == expected
    )


def test_report_lines_for_small_dataset(spark):
    class_a = [7956.95, 7550.54, 6526.72, 6428.82, 5200.87, 4947.76, 4856.70]
    class_a += [4078.30, 3184.31, 3004.56, 2891.40, 2715.08, 2700.48]
    class_b = [2139.95, 2139.94] * 3
    class_c = [1376.97, 1103.40, 669.80, 487.33, 433.07, 182.41]
    policy_df = compute_policy(
        spark, make_single_sale_per_part(class_a + class_b + class_c)
    )
    report_lines = collect_sorted(
        build_report_lines(policy_df, parts_frame(spark, [7] * 24), SETTINGS)
    )

    def get_section(name):
        return [line for line_section, _, line in report_lines if line_section == name]

    assert get_section("summary") == [
        "2026-01-04",
        "365",
        "R$ 79,135.14",
        "13",
        "6",
        "6",
    ]
    assert get_section("class_a")[0] == "| P1 | Part 1 | R$ 7,956.95 | 10.1% | 7.0 un |"
    shares = [float(line.split("|")[4].strip(" %")) for line in get_section("class_a")]
    assert shares == [
        10.1,
        19.6,
        27.8,
        36.0,
        42.5,
        48.8,
        54.9,
        60.1,
        64.1,
        67.9,
        71.6,
        75.0,
        78.4,
    ]
    assert get_section("class_c")[-1] == "|  |  | R$ 182.41 |"


def test_xyz_variation_threshold_is_inclusive(spark):
    # Mean 0.6 and sample standard deviation 0.3.
    quantities = [1.2, 0, 0.9, 0.3, 0.75, 0.45, 0.75, 0.45, 0.6, 0.6, 0.6, 0.6]
    sales_rows = [
        (1, date(2025, month, 1), quantity)
        for month, quantity in enumerate(quantities, 1)
    ]
    (part,) = classify_abc_xyz(sales_frame(spark, sales_rows), 2025).collect()
    assert (part.variation, part.xyz_class) == (pytest.approx(0.5), "X")


def test_spike_must_strictly_exceed_constant_baseline(spark):
    baseline_rows = [(1, date(2025, 1, day), 0.1) for day in range(1, 30)]
    spikes_df = demand_spikes(
        sales_frame(spark, [*baseline_rows, (1, "2025-01-30", 0.11)])
    )
    assert collect_sorted(spikes_df, "sale_date", "baseline_std") == [
        ("2025-01-30", 0.0)
    ]


def test_suspected_stockout_requires_at_least_seven_missed_selling_days(spark):
    def make_sales_with_gap(part_id, gap_days):
        days = [*range(1, 8), *range(8 + gap_days, 15 + gap_days)]
        return [(part_id, date(2025, 1, day), 2) for day in days]

    sales_df = sales_frame(
        spark, make_sales_with_gap(1, 14) + make_sales_with_gap(2, 13)
    )
    assert collect_sorted(suspected_stockouts(sales_df)) == [
        (1, "2025-01-08", "2025-01-21", 14, 14.0)
    ]
