"""Running totals, row numbers and lead values over groups of any size.

A plain window processes each group in a single task. These operators range-partition the rows into
slices of similar size, process the slices in parallel, and then correct for slice boundaries using
one summary row per slice and group. The boundaries affect only load balance, never the result.

`order` must be unique within each group.
"""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# Maps column names to an aggregate function, either `min` or `max`.
ExtremeAggregates = Mapping[str, Callable[[str], Column]]

_SLICE_GROUP_KEY = ["_slice", "_group"]
_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


def with_running_totals(
    df: DataFrame,
    amounts: Mapping[str, Column],
    order: SortOrder,
    by: Sequence[str] = (),
    extremes: ExtremeAggregates | None = None,
) -> DataFrame:
    """Add the running and overall total of each amount per `by` group. Amounts must not be null.

    `running_<name>` includes the current row; `overall_<name>` covers the whole group.
    Each min or max in `extremes` is also added as `overall_<name>`, without an extra pass.
    """
    extremes = extremes or {}
    agg_funcs = {**dict.fromkeys(amounts, F.sum), **extremes}
    sliced_df = _assign_range_slices(df, order, by)
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_slices = group_window.rowsBetween(_START, -1)
    all_slices = group_window.rowsBetween(_START, _END)
    overall_aggs = [
        agg_func(name).over(all_slices).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    boundaries_df = (
        sliced_df.groupBy(_SLICE_GROUP_KEY)
        .agg(
            *[F.sum(amount).alias(name) for name, amount in amounts.items()],
            *[agg_func(name).alias(name) for name, agg_func in extremes.items()],
        )
        .select(
            *_SLICE_GROUP_KEY,
            F.count("*").over(all_slices).alias("_pieces"),
            F.struct(
                *[F.sum(name).over(preceding_slices).alias(name) for name in amounts]
            ).alias("_before"),
            F.struct(*overall_aggs).alias("_all"),
        )
        .filter(F.col("_pieces") > 1)
    )
    slice_window = Window.partitionBy(_SLICE_GROUP_KEY).orderBy("_place")
    output_cols = {}
    for name, amount in amounts.items():
        slice_running, slice_overall = (
            F.sum(amount).over(slice_window.rowsBetween(_START, end))
            for end in (0, _END)
        )
        output_cols[f"running_{name}"] = slice_running + F.zeroifnull(f"_before.{name}")
        output_cols[f"overall_{name}"] = F.coalesce(f"_all.{name}", slice_overall)
    for name, agg_func in extremes.items():
        slice_overall = agg_func(name).over(slice_window.rowsBetween(_START, _END))
        output_cols[f"overall_{name}"] = F.coalesce(f"_all.{name}", slice_overall)
    return (
        _join_slice_boundaries(sliced_df, boundaries_df)
        .withColumns(output_cols)
        .select(*df.columns, *output_cols)
    )


def with_next_value(
    df: DataFrame, column: str, order: SortOrder, by: Sequence[str] = ()
) -> DataFrame:
    """Add `next_<column>`, the lead of a non-null column; it is null on each group's last row."""
    sliced_df = _assign_range_slices(df, order, by)
    group_window = Window.partitionBy("_group").orderBy("_slice")
    boundaries_df = (
        sliced_df.groupBy(_SLICE_GROUP_KEY)
        .agg(F.min_by(column, "_place").alias("_opening"))
        .select(
            *_SLICE_GROUP_KEY, F.lead("_opening").over(group_window).alias("_across")
        )
        .filter(F.isnotnull("_across"))
    )
    next_in_slice = F.lead(column).over(
        Window.partitionBy(_SLICE_GROUP_KEY).orderBy("_place")
    )
    next_value = F.coalesce(next_in_slice, "_across").alias(f"next_{column}")
    return _join_slice_boundaries(sliced_df, boundaries_df).select(
        *df.columns, next_value
    )


def with_row_numbers(
    df: DataFrame, name: str, order: SortOrder, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers as the column `name`, in `order` and starting at `after` + 1."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    helper_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sliced_df = materialize(sorted_df.withColumns(helper_cols))
    # Collects only one count per shuffle partition, regardless of the number of rows or files.
    slice_stats = sorted(
        sliced_df.groupBy("_slice").agg(F.count("*"), F.max("_place")).collect()
    )
    offsets = [0] * (slice_stats[-1]["_slice"] + 1 if slice_stats else 0)
    for slice_id, count, max_position in slice_stats:
        after += count
        offsets[slice_id] = after - max_position
    # Passing the offsets as JSON takes one JVM call instead of one per element.
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("_slice")]
    return sliced_df.withColumn(name, F.col("_place") + offset).drop(*helper_cols)


def with_row_numbers_by_block(
    df: DataFrame, name: str, block_col: str, order: str, after: int
) -> DataFrame:
    """Add row numbers like `with_row_numbers`, for materialized data whose blocks each fit one task.

    Block order must match row order, so no sampling or further materialization is needed. One count
    per block is broadcast, so there must be few blocks, such as the splits of a file scan.
    """
    cumulative_count = F.sum("count").over(Window.orderBy(block_col))
    offsets_df = (
        df.groupBy(block_col)
        .count()
        .select(block_col, (cumulative_count - F.col("count")).alias(name))
    )
    block_row_number = F.row_number().over(Window.partitionBy(block_col).orderBy(order))
    return df.join(F.broadcast(offsets_df), block_col).withColumn(
        name, F.col(name) + block_row_number + after
    )


def _assign_range_slices(
    df: DataFrame, order: SortOrder, by: Sequence[str]
) -> DataFrame:
    """Range-partition and add `_slice` (partition ID), `_place` (sort position) and `_group`."""
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    # The group key is a struct because structs with null fields still match in a join.
    helper_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
        "_group": F.struct(*by) if by else F.lit(0),
    }
    # Spark resamples the range boundaries on each evaluation, so materialize before reuse.
    return materialize(sorted_df.withColumns(helper_cols))


def _join_slice_boundaries(sliced_df: DataFrame, boundaries_df: DataFrame) -> DataFrame:
    """Repartition so that each slice has its own task, and left-join the boundary summaries.

    Only a slice's first and last group can span other slices, so at most two boundary rows per
    shuffle partition are broadcast.
    """
    num_partitions = max(
        len(sliced_df.inputFiles()),
        sliced_df.sparkSession.sparkContext.defaultParallelism,
    )
    return sliced_df.repartitionById(num_partitions, F.col("_slice")).join(
        F.broadcast(boundaries_df), _SLICE_GROUP_KEY, "left"
    )
