"""Tests for streaming jobs with late-arriving data, crashes and replayed batches."""

from dataclasses import replace
from datetime import date, timedelta

import pytest

from sparekeep import PolicySettings, schemas
from sparekeep.cli import main
from sparekeep.streaming import demand, ingest, workshop
from sparekeep.streaming.job import read_file_stream
from tests.support.costs import counting_costs
from tests.support.crashes import crashing_at
from tests.support.frames import (
    frame,
    lines_frame,
    parts_frame,
    collect_sorted,
    sales_frame,
)
from tests.support.writes import counting_written_rows


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a helper that appends input rows, restarts the job and processes all available data."""
    warehouse.parts.replace(parts_frame(spark, [1, 1]))
    input_dir = str(tmp_path / "inbox")

    def append_and_run(df, make_job, **options):
        df.coalesce(1).write.parquet(input_dir, mode="append")
        job = make_job(
            read_file_stream(spark, input_dir, df.schema), warehouse, **options
        )
        job.catch_up()
        return job.output.read()

    return append_and_run


def make_job_failing_before_checkpoint(make_job):
    """Wrap a job factory so the job fails after all table writes but before the checkpoint commit."""

    def make_failing_job(*args, **options):
        job = make_job(*args, **options)

        def apply_batch_then_fail(batch_df, batch_id):
            job.apply_batch(batch_df, batch_id)
            raise OSError("simulated crash")

        return replace(job, apply_batch=apply_batch_then_fail)

    return make_failing_job


def sale_lines(spark, first_line_no, *lines):
    return lines_frame(spark, schemas.SALE_LINES, lines, first_line_no)


def test_each_line_is_loaded_or_quarantined_exactly_once(spark, warehouse, deliver):
    valid_line = ("P1", "2026-01-05", "1", "2")
    unknown_part_line = ("P9", "2026-01-05", "1", "2")
    with crashing_at("live_sales"):
        deliver(
            sale_lines(spark, 1, valid_line, unknown_part_line), ingest.sales_load_job
        )
    with pytest.raises(Exception, match="simulated crash"):
        deliver(
            sale_lines(spark, 3, valid_line),
            make_job_failing_before_checkpoint(ingest.sales_load_job),
        )
    loaded_df = deliver(
        sale_lines(spark, 4, ("P1", "soon", "1", "2")), ingest.sales_load_job
    )
    assert collect_sorted(loaded_df, "line_no") == [(1,), (3,)]
    quarantined_rows = collect_sorted(
        warehouse.quarantined_sales.read(), "line_no", "reason"
    )
    assert quarantined_rows == [(2, "unknown_code"), (4, "invalid_date")]


def test_replayed_batch_is_not_double_counted(spark, deliver):
    first_batch_df = sales_frame(spark, [(1, "2025-01-05", 2), (1, "2026-01-05", 1)])
    with pytest.raises(Exception, match="simulated crash"):
        deliver(
            first_batch_df, make_job_failing_before_checkpoint(demand.daily_demand_job)
        )
    daily_demand_df = deliver(
        sales_frame(spark, [(1, "2025-01-05", -2)]), demand.daily_demand_job
    )
    assert collect_sorted(daily_demand_df, "sale_date", "quantity", "line_count") == [
        ("2025-01-05", "0.00", 2),
        ("2026-01-05", "1.00", 1),
    ]


def test_streamed_lines_are_merged_into_fact_table_exactly_once(
    spark, warehouse, deliver
):
    warehouse.sales.replace(sales_frame(spark, [(1, "2026-01-05", 1, 2)] * 2))
    line = ("P1", "2026-01-05", "1", "2")
    deliver(sale_lines(spark, 3, line), ingest.sales_load_job)
    with pytest.raises(Exception, match="simulated crash"):
        deliver(
            sale_lines(spark, 1, line, line),
            make_job_failing_before_checkpoint(ingest.sales_load_job),
        )
    deliver(sale_lines(spark, 1, line, line, line), ingest.sales_load_job)
    assert collect_sorted(warehouse.sales.read(), "sale_id") == [(1,), (2,), (3,)]
    assert main(["analyse", warehouse.location.uri, "--as-of", "2026-01-31"]) == 0
    assert collect_sorted(warehouse.policy.read(), "total_value") == [("6.00",)]


def test_batch_does_not_reprocess_earlier_lines(spark, warehouse, deliver):
    lines = [("P1", "2026-01-05", "1", "2", f"O{order}") for order in range(300)]
    deliver(sale_lines(spark, 1, *lines), ingest.sales_load_job)
    with counting_written_rows() as written_counts:
        deliver(sale_lines(spark, 301, lines[0]), ingest.sales_load_job)
    assert warehouse.sales.read().count() == 301 and max(written_counts) == 1


def test_batch_reads_reconciled_days_only_to_compare_sums(spark, warehouse, deliver):
    lines = [("P1", "2026-01-05", "1", "2", f"O{order}") for order in range(300)]
    warehouse.sales.replace(sales_frame(spark, [(1, "2025-03-01", 1, 2)]))
    deliver(sale_lines(spark, 1, *lines), ingest.sales_load_job)
    batch_df = sale_lines(spark, 301, lines[0], ("P1", "2025-03-01", "1", "2", None))
    with counting_costs(spark) as metrics:
        deliver(batch_df, ingest.sales_load_job)
    assert warehouse.sales.read().count() == 302
    # Three scans: the earlier lines twice (line numbers and sums) and the fact table once (sums).
    assert 3 * 300 < metrics["rows_read"] < 4 * 300


def test_handles_batches_with_no_valid_lines_or_extreme_dates(
    spark, warehouse, deliver
):
    warehouse.sales.replace(sales_frame(spark, [(1, "1926-01-05", 1, 2)]))
    invalid_df = sale_lines(
        spark, 1, (None, "2026-01-05", "1", "2"), ("P1", None, "1", "2")
    )
    assert not deliver(invalid_df, ingest.sales_load_job).count()
    days = ["1926-01-05", "9026-01-05", "1926-01-05"]
    extreme_dates_df = sale_lines(spark, 3, *[("P1", day, "1", "2") for day in days])
    for _ in range(2):
        deliver(extreme_dates_df.union(extreme_dates_df), ingest.sales_load_job)
    assert collect_sorted(warehouse.sales.read(), "sale_id", "sale_date") == list(
        enumerate(days, 1)
    )


def test_day_with_equal_row_count_but_different_sales_is_still_compared(
    spark, warehouse, deliver
):
    day = "2026-01-05"
    warehouse.sales.replace(sales_frame(spark, [(2, day, 1, 2)]))
    deliver(
        sale_lines(spark, 1, ("P1", day, "1", "2")),
        ingest.sales_load_job,
        to_facts=False,
    )
    deliver(sale_lines(spark, 2, ("P2", day, "1", "2")), ingest.sales_load_job)
    assert collect_sorted(warehouse.sales.read(), "sale_id", "part_id") == [
        (1, 2),
        (2, 1),
    ]


def sale_row(number):
    return number, number % 50, date(2025, 1, 1) + timedelta(number % 300), 1, 1, 1


def catalog_row(number):
    return number, f"K{number % 2000}"


def event_row(number):
    return number, f"O{number % 2000}", 1, "working", None, "2025-01-01 10:00:00"


@pytest.mark.parametrize(
    ("make_job", "schema", "row"),
    [
        (demand.daily_demand_job, schemas.FACT_SALES, sale_row),
        (ingest.catalog_job, schemas.PART_LINES, catalog_row),
        (workshop.lift_board_job, schemas.LIFT_EVENTS, event_row),
    ],
)
def test_single_late_record_upserts_one_row_in_large_table(
    spark, deliver, make_job, schema, row
):
    before_df = deliver(frame(spark, schema, map(row, range(1, 5000))), make_job)
    after_df = deliver(frame(spark, schema, [row(0)]), make_job)
    assert (
        after_df.count() == before_df.count()
        and after_df.exceptAll(before_df).count() == 1
    )
    assert (
        spark.read.parquet(
            *set(after_df.inputFiles()) - set(before_df.inputFiles())
        ).count()
        == 1
    )


def test_weekly_totals_recover_after_crash(spark, deliver):
    with crashing_at("weekly_revenue"):
        deliver(sales_frame(spark, [(1, "2025-01-30", 1)]), demand.weekly_revenue_job)
    weekly_revenue_df = deliver(
        sales_frame(spark, [(9, "2025-01-28", 1)]), demand.weekly_revenue_job
    )
    counts = [
        count
        for _, count in collect_sorted(weekly_revenue_df, "period_end", "line_count")
    ]
    assert counts == [1, 1, 2, 2, 2, 2, 2, 1, 1]


def test_catalog_keeps_lowest_line_number_regardless_of_arrival_order(spark, deliver):
    later_line_df = lines_frame(
        spark, schemas.PART_LINES, [("K", "Later", "Belts")], first_line_no=9
    )
    deliver(later_line_df, ingest.catalog_job)
    catalog_df = deliver(
        lines_frame(spark, schemas.PART_LINES, [("K", "First")]), ingest.catalog_job
    )
    assert collect_sorted(catalog_df) == [("K", 1, "First", None, None, None, 2)]


def test_policy_updates_parts_absent_from_batch(spark, deliver):
    settings = PolicySettings(date(2026, 1, 1), z=0.0)

    def process_sale(*line):
        policy_df = deliver(
            sales_frame(spark, [line]), demand.policy_job, settings=settings
        )
        return collect_sorted(policy_df, "part_id", "abc_class", "reorder_point")

    assert process_sale(1, "2025-12-01", 8) == [(1, "C", 8.0)]
    assert process_sale(2, "2025-12-02", 2) == [(1, "A", 4.0), (2, "C", 1.0)]


def test_policy_applies_late_sales_and_slides_window(spark, deliver):
    def process_sales(as_of_day, *lines):
        settings = PolicySettings(date(2026, 1, as_of_day), window_days=5, z=2**0.5)
        policy_df = deliver(
            sales_frame(spark, lines), demand.policy_job, settings=lambda: settings
        )
        return collect_sorted(policy_df, "part_id", "total_value", "reorder_point")

    assert process_sales(3, (1, "2026-01-01", 1), (1, "2026-01-02", 1)) == [
        (1, "2.00", 1)
    ]
    assert process_sales(3, (1, "2026-01-01", 2)) == [(1, "4.00", pytest.approx(4))]
    assert process_sales(9, (2, "2026-01-09", 5)) == [(2, "5.00", 5)]


def test_late_lines_update_and_retract_reorder_alert(spark, deliver):
    schema = "part_id long, reorder_point decimal(9,2), on_hand decimal(9,2)"
    watched_parts_df = frame(spark, schema, [(1, 5, 10)])

    def process_sale(line_no, day, quantity):
        lines_df = sale_lines(spark, line_no, ("P1", day, quantity, "1"))
        make_job = demand.reorder_alert_job
        alerts_df = deliver(
            lines_df, make_job, watched=watched_parts_df, stock_date=date(2025, 12, 31)
        )
        return collect_sorted(alerts_df, "alert_date", "stock_left")

    assert process_sale(1, "2026-02-01", "5") == [("2026-02-01", "5.00")]
    assert process_sale(2, "2026-01-10", "6") == [("2026-01-10", "4.00")]
    assert process_sale(3, "2026-01-05", "-7") == []


def test_late_event_splits_wait_interval_and_duplicates_are_ignored(spark, deliver):
    def process_events(*events):
        board_df = deliver(
            frame(spark, schemas.LIFT_EVENTS, events), workshop.lift_board_job
        )
        return collect_sorted(
            board_df, "stage", "awaited_part_id", "event_count", "wait_seconds"
        )

    waiting_event = (1, "A", 1, "waiting", 7, "2025-10-31 23:00:00")
    assert process_events(waiting_event) == [("waiting", 7, 1, 0)]
    done_event = (3, "A", 1, "done", None, "2025-11-01 01:00:00")
    assert process_events(done_event) == [("done", None, 2, 7200)]
    late_event = (2, "A", 1, "working", None, "2025-10-31 23:10:00")
    assert process_events(late_event, waiting_event) == [("done", None, 3, 600)]
    assert process_events((4,)) == [("done", None, 3, 600)]


def test_cli_processes_available_data_and_exits(spark, warehouse, tmp_path):
    warehouse.create()
    input_dir = str(tmp_path / "inbox")
    sales_frame(spark, [(1, "2020-01-01", 1), (2, "2025-12-01", 1)]).write.parquet(
        input_dir
    )
    argv = [
        "stream",
        "live_policy",
        input_dir,
        warehouse.location.uri,
        "--as-of",
        "2026-01-01",
    ]
    assert main(argv) == 0
    policy_df = warehouse.table("live_policy", demand.LIVE_POLICY).read()
    assert collect_sorted(policy_df) == [(2, "1.00", "C", 7.0)]
