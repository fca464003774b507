"""Line numbering that records source file order, which DataFrames do not preserve."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.sources.scratch import materialize


def with_positions(scan_df: DataFrame) -> DataFrame:
    """Add each row's file split and position to a file scan.

    Materialize the result once before use, because the positions are nondeterministic.
    """
    return scan_df.withColumns(
        {
            "_path": F.col("_metadata.file_path"),
            "_start": F.col("_metadata.file_block_start"),
            "_place": F.monotonically_increasing_id(),
        }
    )


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Convert materialized `with_positions` output to a 1-based `line_no` across all files.

    Files are in natural sort order, so `sales-2` precedes `sales-10`. `block` is the first line
    number of the row's file split. The rows aren't shuffled; only one small row per split is
    broadcast.
    """
    split_id = F.xxhash64("_path", "_start").alias("_split")
    running_total = F.sum("lines").over(
        Window.orderBy(_natural_sort_key("_path"), "_path", "_start")
    )
    split_offsets_df = materialize(
        df.groupBy("_path", "_start")
        .agg(F.count("*").alias("lines"), F.min("_place").alias("_first"))
        .select(split_id, "_first", (running_total - F.col("lines") + 1).alias("block"))
    )
    return (
        df.select("*", split_id)
        .join(F.broadcast(split_offsets_df), "_split")
        .withColumn("line_no", F.col("block") + F.col("_place") - F.col("_first"))
        .drop("_path", "_start", "_place", "_split", "_first")
    )


def _natural_sort_key(column: str) -> Column:
    """Build a natural sort key by zero-padding each number in `column` to 20 digits."""
    padded = F.regexp_replace(column, "([0-9]+)", "0" * 20 + "$1")
    return F.regexp_replace(padded, "0*([0-9]{20,})", "$1")
