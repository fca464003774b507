"""Test that loads avoid unnecessary reads. All extracts are synthetic."""

import pytest

from sparekeep.errors import LoadValidationError
from sparekeep.plans import load
from sparekeep.sources.extract import Extract

PART_HEADER = "CODIGO,DESCRICAO,CATEGORIA,FORNECEDOR,CUSTO"
SALE_HEADER = "CODIGO_PECA,DATA,QUANTIDADE,VALOR_UNIT,NUM_OS"
SALE = "P1,2026-01-05,1,2,"


def write_csv_lines(path, *lines):
    path.write_text("\n".join(lines))


def test_rerun_skips_validation_and_rejected_load_skips_sales_read(
    spark, warehouse, tmp_path, monkeypatch
):
    part_lines = [
        PART_HEADER,
        'P1,"Two\nlines",,,',
        "P1,Again,,,",
        ",No code,,,",
        "",
        'P2,"Cut off',
    ]
    write_csv_lines(tmp_path / "PECAS.csv", *part_lines)
    write_csv_lines(
        tmp_path / "VENDAS.csv", SALE_HEADER, SALE, SALE, "", ",,,,", 'P1,"2026'
    )
    extract, calls = Extract(spark, tmp_path), []
    outcomes = load.load_warehouse(warehouse, extract, "first")
    assert outcomes == {
        "dim_part": {"loaded": 1, "repeated": 1, "rejected": 2},
        "fact_sales": {"loaded": 2, "unknown_code": 1, "rejected": 1},
    }

    for check_name in ("check_parts", "check_sales"):
        monkeypatch.setattr(
            load, check_name, lambda *_: pytest.fail("the lines were checked again")
        )
    assert load.load_warehouse(warehouse, extract, "first") == outcomes
    monkeypatch.undo()

    write_csv_lines(tmp_path / "PECAS.csv", PART_HEADER, "P1,Hose,,,")
    with pytest.raises(LoadValidationError, match="another extract"):
        load.load_parts(warehouse, extract, "first")
    monkeypatch.setattr(
        extract, "sale_lines", lambda: calls.append("the sales were read")
    )
    with pytest.raises(LoadValidationError, match="stored already"):
        load.load_warehouse(warehouse, extract, "second")
    assert not calls
