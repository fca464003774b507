"""Test the parsing and formatting expressions. All malformed inputs are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from sparekeep.functions.csv_fields import field_value, has_unclosed_quote, split_record
from sparekeep.functions.formatting import format_money, format_one_decimal
from sparekeep.functions.parsing import parse_amount, parse_date
from tests.support.frames import frame, collect_sorted


def evaluate(spark, function, inputs, data_type="string"):
    df = frame(spark, f"id int, value {data_type}", list(enumerate(inputs)))
    return [
        result
        for _, result in collect_sorted(df.select("id", function(F.col("value"))))
    ]


def assert_maps(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def test_parse_amount_rounds_half_away_from_zero_and_returns_null_if_invalid(spark):
    valid = {" 007.5 ": "7.50", "1.005": "1.01", "-1.005": "-1.01"}
    valid["9999999999.994"] = "9999999999.99"
    invalid = [
        "",
        "1,5",
        "1e3",
        "+1",
        ".5",
        "5.",
        "NaN",
        "2\n",
        "٣",
        "9999999999.995",
        "9" * 50,
    ]
    assert_maps(spark, parse_amount, valid | dict.fromkeys(invalid))


def test_parse_date_requires_valid_zero_padded_iso_dates(spark):
    valid = {" 2024-02-29 ": "2024-02-29", "0001-01-01 23:59:59": "0001-01-01"}
    invalid = [
        "2026-02-30",
        "0000-01-01",
        "2026-1-5",
        "2026-01-05 24:00:00",
        "2026-01-05T10:00:00",
    ]
    assert_maps(spark, parse_date, valid | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("date_format", "text", "day"),
    [
        ("dd/MM/yyyy", "03/04/2026", "2026-04-03"),
        ("MM/dd/yy", "03/04/99 00:00:00", "2099-03-04"),
        ("yyyyMMdd", "20260403", "2026-04-03"),
        ("dd.MM.yyyy", "03x04x2026", None),
    ],
)
def test_parse_date_with_custom_format(spark, date_format, text, day):
    assert_maps(spark, lambda value: parse_date(value, date_format), {text: day})


@pytest.mark.parametrize("date_format", ["d/M/yyyy", "yyyy-MM", "dd MMM yyyy"])
def test_parse_date_raises_on_unsupported_format(spark, date_format):
    with pytest.raises(ValueError, match="date format"):
        parse_date(F.col("text"), date_format)


def test_csv_fields_round_trip_through_stdlib_writer(spark):
    rng = random.Random(5)
    rows = [
        [
            "".join(rng.choices('a ,"\\\né', k=rng.randrange(5)))
            for _ in range(rng.randint(2, 5))
        ]
        for _ in range(300)
    ]
    rows.append(['"' * 50_000, "x" * 50_000])

    def to_csv_record(row):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(row)
        return buffer.getvalue().removesuffix("\r\n")

    records = [to_csv_record(row) for row in rows]
    fields = evaluate(
        spark, lambda record: F.transform(split_record(record), field_value), records
    )
    assert fields == [[text or None for text in row] for row in rows]
    assert not any(evaluate(spark, has_unclosed_quote, records))


def test_has_unclosed_quote_only_flags_quoted_fields(spark):
    cases = {'a,"b': True, '"': True, '"a""': True, '"a",': False, '1/2",b': False}
    assert_maps(spark, has_unclosed_quote, cases)


def test_format_money_keeps_sign_and_adds_thousands_separators(spark):
    cases = {
        "-1234.5": "R$ -1,234.50",
        "12345678901234567.89": "R$ 12,345,678,901,234,567.89",
    }
    assert_maps(
        spark, lambda amount: format_money(amount, "R$"), cases, "decimal(22,2)"
    )


def test_format_one_decimal_rounds_half_to_even(spark):
    cases = {0.25: "0.2%", 12.35: "12.4%", 1234.56: "1234.6%", 0.0: "0.0%", None: None}
    assert_maps(spark, lambda value: format_one_decimal(value, "%"), cases, "double")
