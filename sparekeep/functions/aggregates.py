"""Bounded-size aggregate functions that support partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_map(key: Column | str, value: Column | str) -> Column:
    """Collect a group into a map. Keys must be unique and low-cardinality, e.g. days of a month."""
    return F.map_from_entries(F.collect_list(F.struct(key, value)))


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of the non-null values, with a standard error of 0.8%."""
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.when(F.col(column).isNotNull(), F.xxhash64(column)), 14)


def approx_top_k(
    value: Column | str, k: int, max_items_tracked: int = 10_000
) -> Column:
    """Return `(item, count)` for the `k` most frequent values.

    The error in each count is less than 3 / `max_items_tracked` of the total row count.
    """
    return F.call_function("approx_top_k", value, F.lit(k), F.lit(max_items_tracked))
