"""A many-to-one join that handles data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.functions.aggregates import approx_top_k
from sparekeep.operators.frames import unique_column_name
from sparekeep.operators.tasks import get_shuffle_partitions

# Any key outside this many most frequent keys has under 0.2% of the rows, and is not salted.
_MAX_HOT_KEYS = 512

# Key frequencies come from a 1-in-N sample. This affects which keys are salted, never the result.
_SAMPLE_MODULUS = 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table that has one row, or a few, per join key.

    If `lookup_df` is under the session's broadcast threshold, `df` is not shuffled. Otherwise each
    key with more rows than an average partition is salted by the `spread_by` column, which should
    vary within a key, and only the lookup rows for those keys are replicated.
    `how` is `left`, `inner`, `semi` or `anti`.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if _can_broadcast(lookup_df):
        return df.join(lookup_df, join_keys, how)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if _can_broadcast(lookup_df, pieces=num_partitions):
        # Each lookup partition fits in memory, so a shuffle hash join can avoid the sort.
        lookup_df = lookup_df.hint("shuffle_hash")
    key_hash = F.xxhash64(
        *[F.col(key).cast(df.schema[key].dataType) for key in join_keys]
    )
    hot_key_hashes = find_skewed_values(df, key_hash, num_partitions, spread_by)
    if not hot_key_hashes:
        return df.join(lookup_df, join_keys, how)
    num_salts = F.when(key_hash.isin(hot_key_hashes), num_partitions).otherwise(1)
    salt_col = unique_column_name("salt", df, lookup_df)
    salted_df = df.withColumn(salt_col, F.pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def find_skewed_values(
    df: DataFrame, value: Column, num_partitions: int, row_id_col: str
) -> list[int]:
    """Return the values that account for more than 1 / `num_partitions` of a sample of the rows.

    Sampling is a filter on `row_id_col`, so the other rows are dropped before they are parsed.
    """
    sample_df = df.filter(F.xxhash64(row_id_col) % _SAMPLE_MODULUS == 0).select(
        value.alias("value")
    )
    row_count, top_counts = sample_df.agg(
        F.count("*"), approx_top_k("value", _MAX_HOT_KEYS)
    ).first()
    return [item for item, count in top_counts if count * num_partitions > row_count]


def _can_broadcast(df: DataFrame, pieces: int = 1) -> bool:
    """Check whether the estimated size of `df` / `pieces` is within the auto-broadcast threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold() * pieces
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
