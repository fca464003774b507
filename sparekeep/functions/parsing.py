"""Strict parsers for strings in legacy extracts. Malformed input returns null instead of raising.

Spark's casts are too lenient for ingestion: they accept `1e3` as a number and `2026-1` as a date.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparekeep.schemas import AMOUNT
from sparekeep.settings import ISO_DATE

_NUMBER_PATTERN = r"\A *-?[0-9]+(?:\.[0-9]+)? *\z"
_WHOLE_NUMBER_PATTERN = r"\A *[0-9]+ *\z"
_OPTIONAL_TIME_PATTERN = r"(?: (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_DATE_FIELD_PATTERN = re.compile("yyyy|yy|MM|dd|[A-Za-z]")


def looks_numeric(text: Column) -> Column:
    """Check for digits with an optional minus and decimal point, ignoring surrounding spaces."""
    return text.rlike(_NUMBER_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounded half away from zero to cents; null on overflow (abs >= 10^10)."""
    return F.when(looks_numeric(text), text.try_cast(AMOUNT))


def parse_days(text: Column) -> Column:
    """Parse a number of days as a non-negative integer."""
    return F.when(text.rlike(_WHOLE_NUMBER_PATTERN), text.try_cast("int"))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Multiply quantity by unit price, rounding half away from zero to cents.

    Returns null on overflow (abs >= 10^10).
    """
    return (quantity * unit_price).try_cast(AMOUNT)


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a valid calendar date that matches `date_format` exactly.

    The format consists of `yyyy` or `yy` (2000 to 2099), `MM`, `dd` and separators. Surrounding
    spaces and a trailing ` HH:mm:ss` are allowed and ignored.
    """
    if sorted(_DATE_FIELD_PATTERN.findall(date_format)) not in (
        ["MM", "dd", "yy"],
        ["MM", "dd", "yyyy"],
    ):
        raise ValueError(
            f"a date format needs yyyy or yy, MM and dd once each: {date_format!r}"
        )
    text = F.trim(text)

    def extract_field(field: str) -> Column:
        return F.substring(text, date_format.index(field) + 1, len(field))

    year = (
        extract_field("yyyy")
        if "yyyy" in date_format
        else F.concat(F.lit("20"), extract_field("yy"))
    )
    date_pattern = "".join(
        "[0-9]" if char in "yMd" else re.escape(char) for char in date_format
    )
    return F.when(
        text.rlike(rf"\A{date_pattern}{_OPTIONAL_TIME_PATTERN}\z") & (year != "0000"),
        F.concat_ws("-", year, extract_field("MM"), extract_field("dd")).try_cast(
            "date"
        ),
    )
