"""Column expressions for parsing the fields of a CSV record.

`from_csv` requires a fixed column order and accepts unclosed quotes, so it can't detect truncated
records. These expressions can.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparekeep.functions.text import null_if_empty

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def split_record(record: Column, sep: str = ",") -> Column:
    """Split a record into raw fields, keeping quotes and stopping at any unclosed quoted field."""
    pattern = F.lit(rf"\G({_field_pattern(sep)}){_escape_separator(sep)}")
    fields = F.regexp_extract_all(F.concat(record, F.lit(sep)), pattern, 1)
    return F.when(record.contains('"'), fields).otherwise(
        F.split(record, _escape_separator(sep))
    )


def has_unclosed_quote(record: Column, sep: str = ",") -> Column:
    record_pattern = (
        rf"\A{_field_pattern(sep)}(?:{_escape_separator(sep)}{_field_pattern(sep)})*+\z"
    )
    return record.contains('"') & ~record.rlike(record_pattern)


def can_continue_field(line: Column, sep: str = ",") -> Column:
    """Check whether a line is a valid continuation of a multiline quoted field.

    The first unescaped quote, if any, must be followed by a separator or the end of the line.
    """
    return line.rlike(rf'\A{_QUOTED_CONTENT_PATTERN}(?:"?\z|"{_escape_separator(sep)})')


def field_value(field: Column) -> Column:
    """Return the unquoted value of a field, or null if it is empty."""
    unquoted = F.regexp_replace(field, r'\A"|"(")|"\z', "$1")
    return null_if_empty(F.when(field.startswith('"'), unquoted).otherwise(field))


def _field_pattern(sep: str) -> str:
    """Build a regex matching either an unquoted field or a quoted field with a closing quote."""
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{_escape_separator(sep)}]*+'


def _escape_separator(sep: str) -> str:
    if len(sep) != 1 or sep.isalnum() or sep in '"\r\n':
        raise ValueError(
            f"a separator is one sign, such as a semicolon or a tab, got {sep!r}"
        )
    return "\\" + sep
