"""String normalization for matching inconsistently formatted values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def normalize_label(text: Column | str) -> Column:
    """Trim and lowercase a category or supplier name; null if blank."""
    return F.lower(null_if_empty(F.trim(text)))


def normalize_code(code: Column | str) -> Column:
    """Uppercase a part code, keeping only ASCII letters and digits; null if none remain."""
    return null_if_empty(F.upper(F.regexp_replace(code, "[^A-Za-z0-9]", "")))


def normalize_description(description: Column | str) -> Column:
    """Trim and lowercase a description and collapse its whitespace; null if blank."""
    return normalize_label(F.regexp_replace(description, r"[ \t\r\n]+", " "))
