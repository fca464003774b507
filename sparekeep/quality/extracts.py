"""Profiling and pre-load data quality checks for extracts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.functions.aggregates import distinct_sketch
from sparekeep.functions.dates import Period
from sparekeep.functions.numeric import total
from sparekeep.functions.parsing import (
    line_total,
    looks_numeric,
    parse_amount,
    parse_date,
)
from sparekeep.functions.text import null_if_empty
from sparekeep.operators.frames import (
    quoted_col,
    constant_frame,
    explode_records,
    union_with_label,
)
from sparekeep.quality.constraints import find_orphans
from sparekeep.quality.lines import with_part_id, with_sale_values
from sparekeep.schemas import PART_FIELDS
from sparekeep.settings import ISO_DATE

# Date formats used by the point-of-sale systems.
DATE_FORMATS = {"iso": ISO_DATE, "day_first": "dd/MM/yyyy", "short_year": "MM/dd/yy"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per string column, to help identify keys, dates and numbers."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    unpivoted_fields = explode_records(
        *[
            {"column_name": name, "text": null_if_empty(quoted_col(name))}
            for name in string_cols
        ]
    )
    text = F.col("text")
    stats_df = (
        df.select(unpivoted_fields)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(text.isNull()).alias("null_count"),
            F.max(F.length(text)).alias("max_length"),
            F.count(parse_amount(text)).alias("number_count"),
            F.count(parse_date(text)).alias("date_count"),
            F.hll_sketch_estimate(distinct_sketch("text")).alias("distinct_estimate"),
        )
    )
    count_cols = [name for name, dtype in stats_df.dtypes if dtype == "bigint"]
    column_names_df = constant_frame(df.sparkSession, "column_name", string_cols)
    return column_names_df.join(stats_df, "column_name", "left").fillna(0, count_cols)


def number_check(column: str) -> dict:
    """Build a `find_type_violations` check that the column parses as an amount."""
    text = quoted_col(column)
    is_invalid = (text != "") & parse_amount(text).isNull()
    problem = F.when(looks_numeric(text), "overflow").otherwise("not_a_number")
    return {
        "column_name": column,
        "raw_text": text,
        "problem": F.when(is_invalid, problem),
    }


def date_check(column: str, date_format: str = ISO_DATE) -> dict:
    """Build a `find_type_violations` check that the column parses as a date."""
    text = quoted_col(column)
    is_invalid = (text != "") & parse_date(text, date_format).isNull()
    return {
        "column_name": column,
        "raw_text": text,
        "problem": F.when(is_invalid, "not_a_date"),
    }


def line_total_check(quantity_column: str, price_column: str) -> dict:
    """Build a `find_type_violations` check that valid quantity times price does not overflow."""
    quantity = parse_amount(quoted_col(quantity_column))
    price = parse_amount(quoted_col(price_column))
    overflows = (
        line_total(quantity, price).isNull() & quantity.isNotNull() & price.isNotNull()
    )
    return {
        "column_name": "line_total",
        "raw_text": None,
        "problem": F.when(overflows, "overflow"),
    }


def find_type_violations(df: DataFrame, *checks: dict) -> DataFrame:
    """Return one row per field that can't be cast to its warehouse type.

    Null and empty fields pass.
    """
    return df.select("line_no", explode_records(*checks)).filter(
        F.col("problem").isNotNull()
    )


def read_dates(
    lines: DataFrame, date_formats: Mapping[str, str] = DATE_FORMATS
) -> DataFrame:
    """Parse each sale line's date with the first matching format.

    `layout` holds the name of that format, or `missing` or `invalid`. Formats are never inferred
    from other rows, so the same string always parses to the same date.
    """
    text = F.col("date_text")
    parsed_dates = {
        f"as_{name}": parse_date(text, fmt) for name, fmt in date_formats.items()
    }
    format_matches = [F.when(F.isnotnull(f"as_{name}"), name) for name in date_formats]
    failure_reason = F.when(F.trim(text) != "", "invalid").otherwise("missing")
    return lines.withColumns(parsed_dates).select(
        "line_no",
        F.coalesce(*format_matches, failure_reason).alias("layout"),
        F.coalesce(*parsed_dates).alias("sale_date"),
    )


def find_duplicate_codes(part_lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Catalog codes that repeat or are stored already; `variants` counts their different rows."""
    code_counts_df = (
        part_lines.filter(F.col("part_code").isNotNull())
        .groupBy(*PART_FIELDS)
        .agg(F.count("*").alias("copies"), F.min("line_no").alias("line_no"))
        .groupBy("part_code")
        .agg(
            F.sum("copies").alias("batch_rows"),
            F.min("line_no").alias("kept_line_no"),
            F.count("*").alias("variants"),
        )
    )
    return (
        code_counts_df.join(parts.groupBy("part_code").count(), "part_code", "left")
        .withColumn("stored_rows", F.zeroifnull("count"))
        .filter(F.col("batch_rows") + F.col("stored_rows") > 1)
        .select("part_code", "batch_rows", "stored_rows", "kept_line_no", "variants")
    )


def find_unknown_codes(
    sale_lines: DataFrame, parts: DataFrame, part_lines: DataFrame
) -> DataFrame:
    """Return part codes missing from the dimension, with the lines and revenue a load would drop.

    `in_extract` flags codes that loading the catalog extract first could resolve.
    """
    orphans_df = (
        with_sale_values(find_orphans(sale_lines, parts, "part_code", row_id="line_no"))
        .groupBy("part_code")
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("first_line_no"),
            total("line_total").alias("dropped_value"),
        )
    )
    catalog_df = (
        part_lines.select("part_code").distinct().withColumn("in_extract", F.lit(True))
    )
    return orphans_df.join(catalog_df, "part_code", "left").fillna(
        {"in_extract": False}
    )


def reconcile_sales(
    sale_lines: DataFrame, parts: DataFrame, sales: DataFrame, period: Period
) -> DataFrame:
    """Return the parts and days in `period` where loadable lines and stored sales differ."""
    valid_df = with_part_id(with_sale_values(sale_lines), parts).dropna(
        subset=["part_id", "line_total"]
    )
    sides = {"extract": valid_df, "stored": sales}
    combined_df = union_with_label("side", sides).filter(period.holds())

    def is_side(side: str) -> Column:
        return F.col("side") == side

    daily_totals_df = combined_df.groupBy("part_id", "sale_date").agg(
        *[F.count_if(is_side(side)).alias(f"{side}_lines") for side in sides],
        *[total("quantity", is_side(side)).alias(f"{side}_quantity") for side in sides],
        *[total("line_total", is_side(side)).alias(f"{side}_value") for side in sides],
    )
    extract_totals, stored_totals = (
        F.struct(f"{side}_lines", f"{side}_quantity", f"{side}_value") for side in sides
    )
    status = (
        F.when(F.col("stored_lines") == 0, "only_extract")
        .when(F.col("extract_lines") == 0, "only_stored")
        .otherwise("different")
    )
    return daily_totals_df.filter(extract_totals != stored_totals).withColumn(
        "status", status
    )
