"""Build the ABC report content as `(section, position, line)` rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.functions.formatting import (
    format_money,
    format_one_decimal,
    format_markdown_row,
)
from sparekeep.operators.frames import union_by_name
from sparekeep.operators.pareto import ABC_CLASSES
from sparekeep.settings import PolicySettings

CURRENCY = "R$"
CLASS_A_LIMIT = 20
CLASS_C_LIMIT = 30


def label_parts(df: DataFrame, parts: DataFrame) -> DataFrame:
    """Add `part_code` and `description` to per-part rows; both are null for an unknown part."""
    return df.join(
        parts.select("part_id", "part_code", "description"), "part_id", "left"
    )


def get_top_parts_in_class(
    policy: DataFrame, parts: DataFrame, abc_class: str, limit: int
) -> DataFrame:
    """Return the top `limit` parts of a class by value, with labels and a 1-based `position`."""
    sort_keys = [F.desc("total_value"), "part_id"]
    top_parts = (
        policy.filter(F.col("abc_class") == abc_class).orderBy(*sort_keys).limit(limit)
    )
    # Filter with a broadcast semi join first to avoid shuffling the whole parts dimension.
    listed_parts = parts.join(
        F.broadcast(top_parts.select("part_id")), "part_id", "semi"
    )
    position = F.row_number().over(Window.partitionBy("abc_class").orderBy(*sort_keys))
    return label_parts(top_parts.withColumn("position", position), listed_parts)


def build_report_lines(
    policy: DataFrame,
    parts: DataFrame,
    settings: PolicySettings,
    currency: str = CURRENCY,
) -> DataFrame:
    """Build the report's data lines from the unrounded policy, which is scanned several times.

    The `summary` section contains the as-of date, window length, total revenue and part count per
    class. `class_a` and `class_c` contain the table rows for those classes' top parts by value.
    """
    summary_values = F.array(
        F.lit(settings.as_of.isoformat()),
        F.lit(str(settings.window_days)),
        format_money(F.sum("total_value"), currency),
        *[
            F.count_if(F.col("abc_class") == class_name).cast("string")
            for class_name in ABC_CLASSES
        ],
    )
    summary = (
        policy.agg(F.when(F.count("*") > 0, summary_values).alias("facts"))
        .select(F.posexplode("facts").alias("offset", "line"))
        .select(
            F.lit("summary").alias("section"),
            (F.col("offset") + 1).alias("position"),
            "line",
        )
    )

    def build_section(abc_class: str, limit: int, *extra_cols: Column) -> DataFrame:
        line = format_markdown_row(
            "part_code",
            "description",
            format_money("total_value", currency),
            *extra_cols,
        )
        return get_top_parts_in_class(policy, parts, abc_class, limit).select(
            F.lit(f"class_{abc_class.lower()}").alias("section"),
            "position",
            line.alias("line"),
        )

    cumulative_pct = format_one_decimal("cumulative_pct", "%")
    reorder_point = format_one_decimal("reorder_point", " un")
    return union_by_name(
        [
            summary,
            build_section("A", CLASS_A_LIMIT, cumulative_pct, reorder_point),
            build_section("C", CLASS_C_LIMIT),
        ]
    )
