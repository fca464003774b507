"""Type casting and row-level validation of extract lines.

No rows are dropped: each gets an `outcome`, and those that aren't `loaded` also get a `reason`.
Part codes are matched exactly, so case, whitespace and leading zeros are significant.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.functions.parsing import line_total, parse_amount, parse_date, parse_days
from sparekeep.operators.joins import lookup_join
from sparekeep.settings import DEFAULT_LEAD_TIME_DAYS, ISO_DATE

LOADED = "loaded"
REJECTED = "rejected"
REPEATED = "repeated"
UNKNOWN_CODE = "unknown_code"

PART_OUTCOMES = (LOADED, REPEATED, REJECTED)
SALE_OUTCOMES = (LOADED, UNKNOWN_CODE, REJECTED)


def is_loaded() -> Column:
    return F.col("outcome") == LOADED


def check_parts(lines: DataFrame) -> DataFrame:
    """Validate catalog lines, adding the dimension's typed columns, defaults and an outcome.

    Only the first line for each code can be loaded. Later duplicates are not used even if the
    first line is rejected.
    """
    # Join back on the unique line number to avoid skew from heavily duplicated codes.
    first_lines_df = lines.groupBy("part_code").agg(F.min("line_no").alias("line_no"))
    typed_df = lines.join(
        first_lines_df.select("line_no", F.lit(True).alias("is_first")),
        "line_no",
        "left",
    ).withColumns(
        {
            "unit_cost": parse_amount(F.col("cost_text")),
            "lead_time_days": parse_days(
                F.coalesce("lead_time_text", F.lit(str(DEFAULT_LEAD_TIME_DAYS)))
            ),
            "active": F.lit(True),
        }
    )
    return _with_outcome(
        typed_df,
        (F.isnull("part_code"), REJECTED, "missing_code"),
        (F.isnull("is_first"), REPEATED, "repeated_code"),
        (F.isnull("description"), REJECTED, "missing_description"),
        (F.isnull("unit_cost") & F.isnotnull("cost_text"), REJECTED, "invalid_cost"),
        (F.isnull("lead_time_days"), REJECTED, "invalid_lead_time"),
    ).drop("is_first")


def check_sales(
    lines: DataFrame,
    parts: DataFrame,
    date_formats: Sequence[str] = (ISO_DATE,),
    row_id: str = "line_no",
) -> DataFrame:
    """Validate sale lines, adding the fact table's typed columns and an outcome.

    Duplicate lines, zero amounts and returns all pass validation.
    """
    return _with_outcome(
        with_sale_values(with_part_id(lines, parts, row_id), date_formats),
        (F.isnull("part_code"), UNKNOWN_CODE, "missing_code"),
        (F.isnull("part_id"), UNKNOWN_CODE, "unknown_code"),
        (F.isnull("sale_date"), REJECTED, "invalid_date"),
        (F.isnull("quantity"), REJECTED, "invalid_quantity"),
        (F.isnull("unit_price"), REJECTED, "invalid_price"),
        (F.isnull("line_total"), REJECTED, "line_total_overflow"),
    )


def with_part_id(
    lines: DataFrame, parts: DataFrame, row_id: str = "line_no"
) -> DataFrame:
    """Look up the surrogate key for each line's `part_code`; unknown codes get a null `part_id`.

    If a code is duplicated in the dimension, its lowest key is used so the join does not fan out.
    """
    part_keys_df = parts.groupBy("part_code").agg(F.min("part_id").alias("part_id"))
    return lookup_join(lines, part_keys_df, "part_code", spread_by=row_id)


def with_sale_values(
    lines: DataFrame, date_formats: Sequence[str] = (ISO_DATE,)
) -> DataFrame:
    """Add typed `sale_date`, `quantity`, `unit_price` and `line_total` columns, null if invalid."""
    parsed_dates = [
        parse_date(F.col("date_text"), date_format) for date_format in date_formats
    ]
    return lines.withColumns(
        {
            "sale_date": F.coalesce(*parsed_dates),
            "quantity": parse_amount(F.col("quantity_text")),
            "unit_price": parse_amount(F.col("price_text")),
        }
    ).withColumn("line_total", line_total(F.col("quantity"), F.col("unit_price")))


def _with_outcome(lines: DataFrame, *rules: tuple[Column, str, str]) -> DataFrame:
    """Apply the first matching `(condition, outcome, reason)` rule to each line.

    A `defect` reported by the CSV reader takes precedence over all rules and rejects the line.
    """
    if "defect" in lines.columns:
        rules = ((F.isnotnull("defect"), REJECTED, F.col("defect")), *rules)
    outcomes = [F.when(condition, outcome) for condition, outcome, _ in rules]
    reasons = [F.when(condition, reason) for condition, _, reason in rules]
    return lines.withColumns(
        {
            "outcome": F.coalesce(*outcomes, F.lit(LOADED)),
            "reason": F.coalesce(*reasons),
        }
    )
