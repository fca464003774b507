"""Formatting helpers for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparekeep.functions.numeric import to_stable_decimal


def format_money(amount: Column | str, currency: str) -> Column:
    """Format an amount as currency, e.g. `R$ -1,234.50`."""
    return F.concat(F.lit(f"{currency} "), F.format_number(amount, 2))


def format_one_decimal(value: Column | str, unit: str) -> Column:
    """Format to one decimal place (half-even, no thousands separator), e.g. `1234.5 un`."""
    return F.concat(F.bround(to_stable_decimal(value), 1).cast("string"), F.lit(unit))


def format_markdown_row(*cells: Column | str) -> Column:
    """Format cells as a Markdown table row, rendering nulls as empty cells."""
    filled_cells = [F.coalesce(cell, F.lit("")) for cell in cells]
    return F.concat(F.lit("| "), F.concat_ws(" | ", *filled_cells), F.lit(" |"))
