"""Helpers for adding result columns to a caller's DataFrame, regardless of its other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparekeep.operators.frames import unique_column_name
from sparekeep.operators.joins import lookup_join
from sparekeep.sources.buckets import BucketSpec
from sparekeep.sources.scratch import create_scratch_folder, scratch_scope, store

# Composite document key. `variant` is a hash of the text that distinguishes rows with the same id.
DOCUMENT_KEYS = ["doc_id", "variant"]


def document_key() -> Column:
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.alias("doc_id"), F.xxhash64("text").alias("variant"))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key columns and the text."""
    return docs.select(document_key().alias("key"), "text").select("key.*", "text")


def materialize_and_clean_up(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    bucket_spec: BucketSpec | None = None,
) -> DataFrame:
    """Materialize the result of `compute` and free its intermediate scratch space.

    A result that is partitioned by `bucket_spec` keeps that bucketing.
    """
    output_folder = create_scratch_folder(spark)
    with scratch_scope():
        return (
            bucket_spec.store(compute(), output_folder)
            if bucket_spec
            else store(compute(), output_folder)
        )


def hint_shuffle_hash(rows: DataFrame) -> DataFrame:
    """Hint a shuffled hash join to avoid sorting wide rows or broadcasting data that may grow."""
    return rows.hint("shuffle_hash")


def one_row_per(rows: DataFrame, key: list[str]) -> DataFrame:
    """Deduplicate by `key`, keeping an arbitrary row. Needs no shuffle after a join on that key."""
    row_number_col = unique_column_name("number", rows)
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return (
        rows.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of `struct` as a column, replacing any existing column of the same name."""
    struct_col = unique_column_name("fields", rows)
    struct_df = rows.withColumn(struct_col, struct)
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def lookup_by_key(
    rows: DataFrame, key: Column, lookup_df: DataFrame, spread_by: str | None = None
) -> DataFrame:
    """Left join `lookup_df` where its `key` column equals the `key` expression.

    Adds the non-key columns, which are null for unmatched rows. For skewed keys, set `spread_by` to
    a column that varies among rows with the same key. For a null-safe join, make the key a struct.
    """
    key_col = unique_column_name("key", rows)
    struct_col = unique_column_name("values", rows)
    value_cols = [name for name in lookup_df.columns if name != "key"]
    lookup_df = lookup_df.select(
        F.col("key").alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    keyed_df = rows.withColumn(key_col, key)
    joined_df = (
        lookup_join(keyed_df, lookup_df, key_col, spread_by)
        if spread_by
        else keyed_df.join(lookup_df, key_col, "left")
    )
    return joined_df.withColumns(
        {name: F.col(struct_col)[name] for name in value_cols}
    ).drop(key_col, struct_col)


def positions_to_spans(positions: Column) -> Column:
    """Merge a sorted array of distinct integers into maximal half-open `(start, end)` spans."""
    next_positions = F.transform(positions, lambda position: position + 1)
    starts = F.array_except(positions, next_positions)
    ends = F.array_except(next_positions, positions)
    return F.arrays_zip(starts.alias("start"), ends.alias("end"))


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
