"""Test the load, merge and publish jobs against synthetic CSV extracts."""

import json
import threading
from datetime import date
from pathlib import Path

import pytest

from sparekeep import ExtractLayout, PolicySettings, schemas
from sparekeep.cli import main
from sparekeep.errors import LoadValidationError
from sparekeep.plans import files, load, merge, publish, runs
from sparekeep.sources.extract import Extract
from tests.support.crashes import crashing_at
from tests.support.frames import (
    frame,
    lines_frame,
    parts_frame,
    collect_sorted,
    sales_frame,
)

SETTINGS = PolicySettings(date(2026, 1, 31))
PARTS_CSV = """\
CUSTO,CODIGO,DESCRICAO,CATEGORIA,FORNECEDOR
1.005,007,"Hose 1/2"", long",,Acme
9,007,Later copy,Hoses,Acme
ask,BAD,Unpriced,,
5,BAD,Priced too late,,
,NA,"Two
lines",Belts,
3,,No code,,
"""
SALES_CSV = """\
CODIGO_PECA,DATA,QUANTIDADE,VALOR_UNIT,NUM_OS
007,2026-01-05 10:00:00,0.5,0.25,A
7,2026-02-30,1,1,A
007,2026-01-05,0.5,0.25,A
NA,2026-02-30,1,1,B
NA,2026-01-06,999999,999999,B
NA,2026-01-07,-1,30,
"""
LOADED_SALES = [(1, 1, "0.13"), (2, 1, "0.13"), (3, 2, "-30.00")]


@pytest.fixture
def extract(spark, tmp_path):
    (tmp_path / "PECAS.csv").write_text(PARTS_CSV)
    (tmp_path / "VENDAS.csv").write_text(SALES_CSV)
    return Extract(spark, tmp_path)


def stored_sales(warehouse):
    return collect_sorted(warehouse.sales.read(), "sale_id", "part_id", "line_total")


def reports(warehouse):
    return {
        path.name: path.read_text() for path in Path(warehouse.reports.uri).glob("*.md")
    }


def test_interrupted_load_resumes_and_accounts_for_every_line(warehouse, extract):
    with crashing_at("fact_sales"):
        load.load_warehouse(warehouse, extract, "january")
    assert (warehouse.parts.read().count(), stored_sales(warehouse)) == (2, [])

    outcomes = load.load_warehouse(warehouse, extract, "january")
    assert outcomes == load.load_warehouse(warehouse, extract, "january")
    with pytest.raises(LoadValidationError, match="stored already"):
        load.load_warehouse(warehouse, extract, "again")

    assert outcomes == {
        "dim_part": {"loaded": 2, "repeated": 2, "rejected": 2},
        "fact_sales": {"loaded": 3, "unknown_code": 1, "rejected": 2},
    }
    assert collect_sorted(warehouse.parts.read()) == [
        (1, "007", 'Hose 1/2", long', None, "Acme", "1.01", 7, True),
        (2, "NA", "Two\nlines", "Belts", None, None, 7, True),
    ]
    assert stored_sales(warehouse) == LOADED_SALES
    assert collect_sorted(warehouse.quarantined_parts.read(), "line_no", "reason") == [
        (3, "repeated_code"),
        (4, "invalid_cost"),
        (5, "repeated_code"),
        (8, "missing_code"),
    ]
    assert collect_sorted(
        warehouse.quarantined_sales.read(), "line_no", "reason", "date_text"
    ) == [
        (3, "unknown_code", "2026-02-30"),
        (5, "invalid_date", "2026-02-30"),
        (6, "line_total_overflow", "2026-01-06"),
    ]


def test_strict_load_writes_nothing_if_any_line_is_invalid(warehouse, extract):
    with pytest.raises(LoadValidationError, match="invalid_cost"):
        load.load_parts(warehouse, extract, strict=True)
    assert not warehouse.location.exists()

    load.load_parts(warehouse, extract)
    with pytest.raises(LoadValidationError, match="invalid_date"):
        load.load_sales(warehouse, extract, strict=True)
    assert warehouse.location.names() == ["dim_part", "quarantined_parts"]


def test_record_with_too_many_fields_is_quarantined(warehouse, extract, tmp_path):
    malformed_records = "007,2026-01-08,1,12,50,C\n007,2026-01-05,1,12,50,\n"
    (tmp_path / "VENDAS.csv").write_text(
        SALES_CSV + malformed_records + "007,2026-01-09,1,4\n"
    )
    load.load_warehouse(warehouse, extract)
    assert stored_sales(warehouse) == [*LOADED_SALES, (4, 1, "4.00")]
    assert ("too_many_fields",) in collect_sorted(
        warehouse.quarantined_sales.read(), "reason"
    )


def test_strict_load_with_custom_layout_tolerates_unknown_codes(
    spark, warehouse, tmp_path
):
    (tmp_path / "items").write_text("sku;name;days\nK;Óleo;12\n", encoding="latin-1")
    (tmp_path / "till").write_text("sku;on;n;each\nK;03/04/2026;2;5\nk;never;2;5\n")
    layout = ExtractLayout(
        parts_file="items",
        sales_file="till",
        part_columns={
            "sku": "part_code",
            "name": "description",
            "days": "lead_time_text",
        },
        sale_columns={
            "sku": "part_code",
            "on": "date_text",
            "n": "quantity_text",
            "each": "price_text",
        },
        date_formats=["yyyy-MM-dd", "dd/MM/yyyy"],
        csv_options={"sep": ";", "encoding": "ISO-8859-1"},
    )
    load.load_warehouse(warehouse, Extract(spark, tmp_path, layout), strict=True)
    assert collect_sorted(warehouse.parts.read(), "description", "lead_time_days") == [
        ("Óleo", 12)
    ]
    assert collect_sorted(warehouse.sales.read(), "sale_date", "line_total") == [
        ("2026-04-03", "10.00")
    ]


def test_nightly_refresh_recovers_from_crash_at_any_stage(warehouse, extract):
    for table_name in ("dim_part", "fact_sales", "inventory_policy"):
        with crashing_at(table_name):
            runs.nightly_refresh(warehouse, extract, SETTINGS)
    changes_df = runs.nightly_refresh(warehouse, extract, SETTINGS)
    assert collect_sorted(changes_df, "part_code", "movement") == [
        ("007", "entered"),
        ("NA", "entered"),
    ]
    assert stored_sales(warehouse) == LOADED_SALES
    assert warehouse.quarantined_sales.read().count() == 3
    assert list(reports(warehouse)) == ["abc_report_2026-01-31.md"]


def test_nightly_refresh_reads_sales_concurrently_with_catalog_merge(
    warehouse, extract, monkeypatch
):
    barrier = threading.Barrier(2, timeout=20)

    def with_barrier(read_fn):
        def wait_and_read():
            barrier.wait()
            return read_fn()

        return wait_and_read

    for method_name in ("part_lines", "sale_lines"):
        monkeypatch.setattr(
            extract, method_name, with_barrier(getattr(extract, method_name))
        )
    runs.nightly_refresh(warehouse, extract, SETTINGS)
    assert stored_sales(warehouse) == LOADED_SALES


def test_merge_parts_preserves_edits_and_is_idempotent(spark, warehouse):
    warehouse.parts.replace(parts_frame(spark, [30, None]))
    lines_df = lines_frame(spark, schemas.PART_LINES, [("N", "New"), ("P2", "Renamed")])
    actions_df = merge.merge_parts(warehouse, lines_df)
    assert collect_sorted(actions_df) == [
        (1, "absent"),
        (2, "updated"),
        (3, "inserted"),
    ]
    actions_df = merge.merge_parts(warehouse, lines_df)
    assert collect_sorted(actions_df) == [
        (1, "absent"),
        (2, "unchanged"),
        (3, "unchanged"),
    ]
    parts_df = warehouse.parts.read()
    assert collect_sorted(
        parts_df, "part_id", "description", "unit_cost", "lead_time_days"
    ) == [
        (1, "Part 1", "1.00", 30),
        (2, "Renamed", None, None),
        (3, "New", None, 7),
    ]


def test_merge_sales_appends_only_unmatched_occurrences(spark, warehouse):
    warehouse.parts.replace(parts_frame(spark, [7]))
    warehouse.sales.replace(
        sales_frame(spark, [(1, "2025-03-01", 1), (1, "2026-01-05", 1)])
    )
    raw_rows = [("P1", "2026-01-05", "1.00", "1")] * 3 + [
        ("P1", "0026-01-05", "1", "1")
    ]
    lines_df = lines_frame(spark, schemas.SALE_LINES, raw_rows)
    appended_df = merge.merge_sales(warehouse, lines_df)
    assert collect_sorted(appended_df, "line_no", "sale_id") == [(2, 3), (3, 4), (4, 5)]
    assert merge.merge_sales(warehouse, lines_df).isEmpty()


def test_merge_parts_raises_on_duplicate_dimension_key(spark, warehouse):
    warehouse.parts.replace(
        frame(spark, schemas.DIM_PART, [(1, "A", "a"), (1, "B", "b")])
    )
    with pytest.raises(LoadValidationError, match="part_id"):
        merge.merge_parts(
            warehouse, lines_frame(spark, schemas.PART_LINES, [("C", "c")])
        )
    assert warehouse.parts.read().count() == 2


def test_update_lead_times_preserves_other_columns(spark, warehouse):
    warehouse.parts.replace(parts_frame(spark, [7, None]))
    deliveries = [
        (1, 1, None, "2025-01-01", "2025-01-03"),
        (2, 1, None, "2025-01-01", "2025-01-04"),
    ]
    merge.update_lead_times(warehouse, frame(spark, schemas.DELIVERIES, deliveries))
    assert collect_sorted(warehouse.parts.read()) == collect_sorted(
        parts_frame(spark, [3, None])
    )


def test_corrected_file_loads_without_duplicating_other_files(spark, warehouse):
    def build_batch(second_record):
        header = SALES_CSV.splitlines()[0]
        valid_record = "P1,2026-07-01,1,2,A"
        rows = [
            (1, 1, header),
            (2, 1, valid_record),
            (3, 2, header),
            (4, 2, valid_record),
            (5, 2, second_record),
        ]
        return frame(spark, schemas.CSV_RECORDS, rows)

    warehouse.parts.replace(parts_frame(spark, [7]))
    first_run_df = files.load_files_strict(warehouse, build_batch('P1,"2026-0'))
    assert collect_sorted(first_run_df) == [
        (1, "loaded", 1, 1, "2.00"),
        (2, "malformed", 2, 0, "0.00"),
    ]
    second_run_df = files.load_files_strict(
        warehouse, build_batch("P1,2026-07-02,1,3,B")
    )
    assert collect_sorted(second_run_df) == [
        (1, "loaded", 1, 1, "2.00"),
        (2, "loaded", 2, 2, "5.00"),
    ]

    files.parse_records(warehouse, build_batch('P1,"2026-0'))
    quarantined = collect_sorted(
        warehouse.quarantined_records.read(), "reason", "record_text"
    )
    assert quarantined == [("unclosed_quote", 'P1,"2026-0')]


def test_only_successful_run_with_sales_overwrites_policy_and_report(spark, warehouse):
    warehouse.parts.replace(parts_frame(spark, [7, 7]))
    sales_df = sales_frame(spark, [(1, "2025-01-10", 1, 80), (2, "2026-01-10", 1, 20)])
    warehouse.sales.replace(sales_df)
    initial_settings = PolicySettings(date(2026, 1, 1))
    assert publish.analyse(warehouse, initial_settings)
    initial_policy = collect_sorted(warehouse.policy.read())
    initial_reports = reports(warehouse)
    assert len({row[-1] for row in initial_policy} - {None}) == 1
    (report,) = initial_reports.values()
    assert "| P1 | Part 1 | R$ 80.00 | 80.0% | 0.2 un |\n\n## Class C" in report

    with crashing_at("inventory_policy"):
        publish.analyse(warehouse, SETTINGS)
    assert not publish.analyse(warehouse, PolicySettings(date(2030, 1, 1)))
    assert (collect_sorted(warehouse.policy.read()), reports(warehouse)) == (
        initial_policy,
        initial_reports,
    )

    publish.analyse(warehouse, initial_settings, currency="€")
    publish.analyse(warehouse, SETTINGS)
    assert collect_sorted(warehouse.policy.read(), "part_id") == [(2,)]
    assert {name: "€ 100.00" in text for name, text in reports(warehouse).items()} == {
        "abc_report_2026-01-01.md": True,
        "abc_report_2026-01-31.md": False,
    }


def test_backfill_rerun_overwrites_only_requested_snapshot(spark, warehouse):
    january = date(2025, 1, 31)
    february = date(2025, 2, 28)
    warehouse.sales.replace(sales_frame(spark, [(1, "2025-01-10", 1)]))
    publish.backfill_history(warehouse, [january, february])
    warehouse.sales.replace(sales_frame(spark, [(1, "2025-01-10", 5)]))
    publish.backfill_history(warehouse, [february])
    history = collect_sorted(warehouse.policy_history.read(), "as_of", "total_value")
    assert history == [("2025-01-31", "1.00"), ("2025-02-28", "5.00")]


def test_cli_run_succeeds_then_reports_error_on_reload(warehouse, extract, capsys):
    args = ["run", extract.folder.uri, warehouse.location.uri, "--as-of", "2026-01-31"]
    assert main(args) == 0
    assert json.loads(capsys.readouterr().out)["fact_sales"]["loaded"] == 3
    assert list(reports(warehouse)) == ["abc_report_2026-01-31.md"]
    assert main(args) == 1
    assert "stored already" in capsys.readouterr().err


def test_cli_writes_named_query_result(spark, awkward_folder, tmp_path):
    output_path = str(tmp_path / "bounds")
    args = ["query", "sales_date_bounds", awkward_folder, "--as-of", "2026-01-01"]
    assert main([*args, "--output", output_path]) == 0
    assert spark.read.parquet(output_path).first().first_day == date(2025, 1, 1)


def test_cli_writes_complete_export_manifest(spark, tmp_path):
    wide_df = spark.range(1).selectExpr(*[f"id AS column_{i}" for i in range(45)])
    wide_df.write.parquet(f"{tmp_path}/source/wide.parquet")
    assert main(["export", f"{tmp_path}/source", f"{tmp_path}/extract"]) == 0
    assert (
        spark.read.csv(f"{tmp_path}/extract/manifest/columns.csv", header=True).count()
        == 45
    )
