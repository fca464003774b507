"""Test that malformed files never cause lost or spurious sales. All files are synthetic."""

import json
import random
import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from sparekeep import ExtractLayout, PolicySettings, schemas
from sparekeep.cli import main
from sparekeep.errors import LoadValidationError
from sparekeep.plans import files, load, runs
from sparekeep.sources.extract import Extract
from sparekeep.sources.records import read_records
from tests.support.crashes import crashing_at
from tests.support.frames import frame, parts_frame, collect_sorted
from tests.support.sessions import configured

HEADER = "CODIGO_PECA,DATA,QUANTIDADE,VALOR_UNIT,NUM_OS"
VALID_RECORD = "P1,2026-01-05,1,2,A"
TRUNCATED_RECORD = 'P1,2026-01-05,1,2,"O-cut'
EXTRA_FIELD_RECORD = "P1,2026-01-05,1,12,50,"


@pytest.fixture
def extract_of(spark, warehouse, tmp_path):
    warehouse.parts.replace(parts_frame(spark, [7]))
    (tmp_path / "PECAS.csv").write_text("CODIGO,DESCRICAO,CATEGORIA,FORNECEDOR,CUSTO\n")

    def write_extract(*records):
        (tmp_path / "VENDAS.csv").write_text("\n".join([HEADER, *records]) + "\n")
        return Extract(spark, tmp_path)

    return write_extract


@pytest.mark.parametrize(
    ("records", "loaded", "rejected"),
    [
        (
            [VALID_RECORD, VALID_RECORD, TRUNCATED_RECORD, *[VALID_RECORD] * 50],
            52,
            [(4, "unclosed_quote", TRUNCATED_RECORD)],
        ),
        (
            [VALID_RECORD, EXTRA_FIELD_RECORD],
            1,
            [(3, "too_many_fields", EXTRA_FIELD_RECORD)],
        ),
        (
            [
                VALID_RECORD,
                VALID_RECORD,
                TRUNCATED_RECORD,
                *[VALID_RECORD] * 50,
                TRUNCATED_RECORD,
                VALID_RECORD,
                'P1,2026-01-05,1,2,"two\nlines"',
            ],
            54,
            [
                (4, "unclosed_quote", TRUNCATED_RECORD),
                (55, "unclosed_quote", TRUNCATED_RECORD),
            ],
        ),
    ],
)
def test_only_malformed_records_are_rejected(
    warehouse, extract_of, records, loaded, rejected
):
    extract = extract_of(*records)
    with pytest.raises(LoadValidationError, match=rejected[0][1]):
        load.load_sales(warehouse, extract, strict=True)
    outcomes = load.load_sales(warehouse, extract)
    assert outcomes == {
        "loaded": loaded,
        "unknown_code": 0,
        "rejected": len(records) - loaded,
    }
    assert collect_sorted(warehouse.sales.read(), "sale_id") == [
        (key + 1,) for key in range(loaded)
    ]
    assert (
        collect_sorted(
            warehouse.quarantined_sales.read(), "line_no", "reason", "record_text"
        )
        == rejected
    )


def test_long_multiline_quoted_field_loads_as_one_sale(warehouse, extract_of):
    note = "\n".join([VALID_RECORD] * 3000)
    load.load_sales(warehouse, extract_of(f'P1,2026-01-05,1,2,"{note}"'), strict=True)
    assert collect_sorted(warehouse.sales.read(), "order_ref") == [(note,)]


def parse_records_sequentially(lines):
    """Parse lines into CSV records in order, resuming at the next line after a truncated one."""
    quoted_content = r'(?:[^"]|"")*+'
    field_pattern = rf'(?:"{quoted_content}"|(?!"))[^,]*'

    def is_complete_record(text):
        return re.fullmatch(rf"{field_pattern}(?:,{field_pattern})*", text)

    start = 0
    while start < len(lines):
        end = start
        for lookahead in (
            range(start + 1, len(lines)) if not is_complete_record(lines[start]) else []
        ):
            if not re.match(rf'{quoted_content}(?:"?$|",)', lines[lookahead]):
                break
            if is_complete_record('"' + lines[lookahead]):
                end = lookahead
                break
        yield "\n".join(lines[start : end + 1])
        start = end + 1


def test_quote_handling_matches_sequential_parser(spark, tmp_path):
    sample_lines = [
        "1,2",
        'a,"b',
        'c",d',
        'c","d',
        '"',
        'a,"',
        '",x',
        '",x,"',
        '"a","b"',
        '""',
        '1/2"x',
    ]
    lines_per_file = [
        random.Random(seed).choices(sample_lines, k=400) for seed in range(3)
    ]
    for i, lines in enumerate(lines_per_file):
        (tmp_path / f"{i}.csv").write_text("\n".join(lines))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        actual = collect_sorted(
            read_records(spark, str(tmp_path)), "record_id", "record_text"
        )
    expected = [
        text for lines in lines_per_file for text in parse_records_sequentially(lines)
    ]
    assert [text for _, text in actual] == expected


def test_reads_tab_delimited_utf16_file(spark, tmp_path):
    text = "\ufeff" + "\r\n".join([HEADER, 'Ó1,d,1,2,"a\nb"']).replace(",", "\t")
    (tmp_path / "VENDAS.csv").write_bytes(text.encode("utf-16-le"))
    layout = ExtractLayout(csv_options={"sep": "\t", "encoding": "UTF-16LE"})
    lines = Extract(spark, tmp_path, layout).sale_lines()
    assert collect_sorted(lines, *schemas.SALE_FIELDS) == [
        ("Ó1", "d", "1", "2", "a\nb")
    ]


def test_large_file_is_partitioned_and_validated_once(
    spark, warehouse, extract_of, monkeypatch
):
    load.load_sales(warehouse, extract_of(VALID_RECORD))
    extract = extract_of(*[f"P1,2026-01-05,1,2,{key}" for key in range(2, 3000)])
    writes = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **options):
        writes.append(
            (writer._df, writer._df._jdf.queryExecution().executedPlan().toString())
        )
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        load.load_sales(warehouse, extract)
        assert writes[0][0].rdd.getNumPartitions() > 5

    assert warehouse.sales.read().filter("order_ref = string(sale_id)").count() == 2998
    # One write each for the lines, file splits, header, validated lines, quarantine and sales.
    assert len(writes) == 6
    assert not any(
        "rangepartitioning" in plan or "struct<sale_id" in plan for _, plan in writes
    )


def test_rejects_load_id_reused_for_different_extract(warehouse, extract_of):
    assert (
        load.load_sales(warehouse, extract_of(VALID_RECORD, VALID_RECORD), "monday")[
            "loaded"
        ]
        == 2
    )
    with pytest.raises(LoadValidationError, match="another extract"):
        load.load_sales(warehouse, extract_of(*[VALID_RECORD] * 5), "monday")
    assert warehouse.sales.read().count() == 2


def test_same_day_refreshes_preserve_all_quarantined_rows(warehouse, extract_of):
    for code in ("morning", "evening"):
        extract = extract_of(VALID_RECORD.replace("P1", code))
        runs.nightly_refresh(warehouse, extract, PolicySettings(date(2026, 1, 31)))
    assert collect_sorted(warehouse.quarantined_sales.read(), "part_code") == [
        ("evening",),
        ("morning",),
    ]


def test_files_load_exactly_once_even_with_reused_filename(
    spark, warehouse, tmp_path, capsys
):
    warehouse.parts.replace(parts_frame(spark, [7]))
    (input_dir := tmp_path / "tills").mkdir()
    command = ["load-files", str(input_dir), warehouse.location.uri]
    (input_dir / "till.csv").write_text("\n".join([HEADER, VALID_RECORD, VALID_RECORD]))
    with crashing_at("fact_sales"):
        main(command)
    main(command)
    (input_dir / "till.csv").write_text("\n".join([HEADER, *[VALID_RECORD] * 5]))
    for i in range(45):
        (input_dir / f"cut-{i}.csv").write_text(f"{HEADER}\n{TRUNCATED_RECORD}")
    main(command)
    main(["analyse", warehouse.location.uri, "--as-of", "2026-01-31"])
    assert collect_sorted(warehouse.sales.read(), "sale_id") == [
        (key,) for key in range(1, 8)
    ]
    assert collect_sorted(warehouse.policy.read(), "total_quantity") == [("7.00",)]

    capsys.readouterr()
    main(["file-status", warehouse.location.uri])
    status_rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [
        row["loaded_rows"] for row in status_rows if row["path"].endswith("till.csv")
    ] == [2, 5]
    assert sum(row["status"] == "malformed" for row in status_rows) == 45


def test_null_header_reports_missing_column(spark, warehouse):
    records = frame(spark, schemas.CSV_RECORDS, [(1, 1, None), (2, 1, VALID_RECORD)])
    assert collect_sorted(files.load_files_strict(warehouse, records), "status") == [
        ("missing_column",)
    ]
