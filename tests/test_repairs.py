"""Tests for data repair jobs: corrections, quarantine retries and part deduplication."""

from datetime import date

from sparekeep import PolicySettings, schemas
from sparekeep.functions.dates import Period
from sparekeep.plans import merge
from sparekeep.plans.corrections import apply_corrections, read_change_log
from sparekeep.plans.duplicates import merge_duplicate_parts
from sparekeep.plans.retry import retry_quarantine
from sparekeep.quality.catalog import suggest_parts
from sparekeep.quality.extracts import reconcile_sales
from tests.support.crashes import crashing_at
from tests.support.frames import (
    frame,
    lines_frame,
    parts_frame,
    collect_sorted,
    sales_frame,
)
from tests.support.writes import counting_written_rows


def test_corrections_are_idempotent_and_reconcile_with_source(spark, warehouse):
    january = Period.of_month(2026, 1)
    day = "2026-01-05"
    existing_rows = [
        (1, "2025-12-31", 1),
        (1, day, 1),
        (1, day, 1),
        (1, "2026-01-06", 4, 1, "voided"),
    ]
    warehouse.parts.replace(parts_frame(spark, [7]))
    warehouse.sales.replace(sales_frame(spark, existing_rows))
    raw_rows = [
        ("P1", day, "3", "1"),
        ("P1", day, "1", "1"),
        ("P1", "2025-11-30", "2", "1"),
        ("P9",),
    ]
    lines_df = lines_frame(spark, schemas.SALE_LINES, raw_rows)

    with crashing_at("fact_sales"):
        apply_corrections(warehouse, lines_df, january)
    assert read_change_log(warehouse).isEmpty()
    apply_corrections(warehouse, lines_df, january)
    assert apply_corrections(warehouse, lines_df, january).isEmpty()

    assert collect_sorted(
        read_change_log(warehouse), "sale_id", "action", "old_quantity", "new_quantity"
    ) == [
        (3, "corrected", "1.00", "3.00"),
        (4, "voided", "4.00", None),
        (5, "inserted", None, "2.00"),
    ]
    sales_df = warehouse.sales.read()
    assert sorted(sales_df.select("sale_id", "quantity").collect()) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (5, 2),
    ]
    assert reconcile_sales(
        lines_df, warehouse.parts.read(), sales_df, january
    ).isEmpty()
    assert collect_sorted(warehouse.quarantined_sales.read(), "reason") == [
        ("unknown_code",)
    ]


def test_corrections_avoid_redundant_writes_of_inserted_lines(spark, warehouse):
    day = "2026-01-05"
    warehouse.parts.replace(parts_frame(spark, [7]))
    warehouse.sales.replace(sales_frame(spark, [(1, day, 1)]))
    raw_rows = [("P1", "2026-01-06", "1", "1", f"O{order}") for order in range(300)]
    raw_rows = [("P1", day, "2", "1"), ("P1", day, "3", "1"), *raw_rows]
    lines_df = lines_frame(spark, schemas.SALE_LINES, raw_rows)
    with counting_written_rows() as written_counts:
        changes_df = apply_corrections(warehouse, lines_df, Period.of_month(2026, 1))
    expected_inserts = [(sale_id, "inserted", sale_id) for sale_id in range(2, 303)]
    assert collect_sorted(changes_df, "sale_id", "action", "line_no") == [
        (1, "corrected", 1),
        *expected_inserts,
    ]
    # One write each for validation, numbering, the change log and the commit.
    assert sum(count >= 300 for count in written_counts) == 4


def test_deleted_sale_id_is_not_reused(spark, warehouse):
    sales_df = sales_frame(spark, [(1, "2026-01-05", 1), (1, "2026-02-05", 1)])
    warehouse.sales.replace(sales_df)
    warehouse.exchange_sales(sales_df.filter("sale_id = 2"), sales_df.limit(0))
    assert (warehouse.sales.read().count(), warehouse.sales.highest_key()) == (1, 2)


def test_interrupted_retry_does_not_lose_or_duplicate_rows(spark, warehouse):
    day = "2026-01-05"
    warehouse.parts.replace(parts_frame(spark, [7]))
    warehouse.sales.replace(sales_frame(spark, [(1, day, 1), (1, day, 1)]))
    raw_rows = [("p-1", day), ("P1", "05/01/2026"), ("P1", day)]
    raw_rows += [("NEW", day), ("NEW", "soon"), ("X", day)]
    lines_df = lines_frame(
        spark, schemas.SALE_LINES, [(*row, "1", "1") for row in raw_rows]
    )
    catalog_df = lines_frame(spark, schemas.PART_LINES, [("NEW", "New")])
    suggestions_df = suggest_parts(lines_df, warehouse.parts.read(), catalog_df)
    merge.merge_sales(warehouse, lines_df)
    merge.merge_parts(warehouse, catalog_df)

    with crashing_at("quarantined_sales"):
        retry_quarantine(warehouse, lines_df, suggestions_df)
    outcomes = dict(
        collect_sorted(
            retry_quarantine(warehouse, lines_df, suggestions_df), "line_no", "outcome"
        )
    )
    already_stored = dict.fromkeys([1, 2, 4], "already_stored")
    assert outcomes == already_stored | {5: "invalid", 6: "unknown_code"}
    assert collect_sorted(warehouse.sales.read(), "sale_id", "part_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
    ]
    assert collect_sorted(
        warehouse.quarantined_sales.read(), "date_text", "reason"
    ) == [
        (day, "unknown_code"),
        ("soon", "invalid_date"),
    ]


def test_retry_does_not_reprocess_loaded_lines(spark, warehouse):
    warehouse.parts.replace(parts_frame(spark, [7]))
    raw_rows = [("P1", "2026-01-05", "1", "1", f"O{order}") for order in range(300)]
    lines_df = lines_frame(
        spark, schemas.SALE_LINES, [("P1", "05/01/2026", "1.0", "1", "O7"), *raw_rows]
    )
    catalog_df = lines_frame(spark, schemas.PART_LINES, [])
    suggestions_df = suggest_parts(lines_df, warehouse.parts.read(), catalog_df)
    merge.merge_sales(warehouse, lines_df)
    with counting_written_rows() as written_counts:
        outcomes_df = retry_quarantine(warehouse, lines_df, suggestions_df)
    assert collect_sorted(outcomes_df, "line_no", "outcome", "sale_id") == [
        (1, "loaded", 301)
    ]
    assert max(written_counts) == 2


def test_part_deduplication_preserves_referential_integrity_and_resumes(
    spark, warehouse
):
    part_rows = [
        (1, "A-1", "Belt"),
        (2, "Z", "Hose"),
        (3, "a1", "Fan belt"),
        (4, "Q", "FAN  belt"),
    ]
    warehouse.parts.replace(frame(spark, schemas.DIM_PART, part_rows))
    warehouse.sales.replace(
        sales_frame(spark, [(part_id, "2026-01-05", part_id) for part_id in (2, 3, 4)])
    )
    settings = PolicySettings(date(2026, 1, 31))
    for table_name in ("fact_sales", "dim_part"):
        with crashing_at(table_name):
            merge_duplicate_parts(warehouse, settings)
        assert (
            warehouse.sales.read()
            .join(warehouse.parts.read(), "part_id", "anti")
            .isEmpty()
        )
    merge_duplicate_parts(warehouse, settings)
    assert merge_duplicate_parts(warehouse, settings).isEmpty()

    assert collect_sorted(warehouse.parts.read(), "part_id") == [(1,), (2,)]
    assert collect_sorted(warehouse.part_redirects.read()) == [
        (3, "a1", 1),
        (4, "Q", 1),
    ]
    assert collect_sorted(warehouse.policy.read(), "part_id", "total_value") == [
        (1, "7.00"),
        (2, "2.00"),
    ]
    assert warehouse.parts.highest_key() == 4

    merge.merge_parts(
        warehouse, lines_frame(spark, schemas.PART_LINES, [("a1", "Fan belt")])
    )
    late_lines_df = lines_frame(
        spark, schemas.SALE_LINES, [("a1", "2026-01-06", "1", "1")]
    )
    assert collect_sorted(merge.merge_sales(warehouse, late_lines_df), "part_id") == [
        (1,)
    ]
