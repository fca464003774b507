"""Exactly-once micro-batch sinks whose write cost scales with the batch size.

The batch ID is committed with the rows, so a batch that is replayed after a crash is skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparekeep.operators.frames import conform_to_schema
from sparekeep.sources.location import Location
from sparekeep.sources.table import Properties, Table

_LAST_BATCH_PROPERTY = "last batch"

# Up to this many keys are pushed down as a scan predicate, so Parquet can skip non-matching pages.
_MAX_PUSHDOWN_KEYS = 256

Transform = Callable[[DataFrame], DataFrame]


def is_batch_committed(table: Table, batch_id: int) -> bool:
    return table.properties().get(_LAST_BATCH_PROPERTY, -1) >= batch_id


def append_idempotent(table: Table, df: DataFrame, batch_id: int) -> None:
    if not is_batch_committed(table, batch_id):
        table.append(df, {_LAST_BATCH_PROPERTY: batch_id})


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table that handles upserts by writing only the changed keys.

    `combine` reduces any rows of the `stored` table to one per key and is applied at read time.
    Small writes are compacted as they accumulate, so a key never spans many of them. Files are
    sorted by the key column `sorted_by`. `visible` filters internal data out of read results.
    """

    stored: Table
    sorted_by: str
    combine: Transform
    visible: Transform = lambda df: df

    @property
    def location(self) -> Location:
        return self.stored.location

    def read(self) -> DataFrame:
        return self.visible(self._combined(self.stored.read()))

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching `keys_df`, which must include the `sorted_by` column."""
        df = self.stored.read()
        key_values = (
            keys_df.select(self.sorted_by).distinct().take(_MAX_PUSHDOWN_KEYS + 1)
        )
        if len(key_values) <= _MAX_PUSHDOWN_KEYS:
            df = df.filter(
                F.col(self.sorted_by).isin([value for (value,) in key_values])
            )
        return self.visible(
            self._combined(df.join(keys_df.distinct(), keys_df.columns, "semi"))
        )

    def fold(self, changes_df: DataFrame, batch_id: int) -> None:
        append_idempotent(self.stored, self._tidied(changes_df), batch_id)
        self.stored.merge_small_writes(self._tidied)

    def start_over(self, df: DataFrame, batch_id: int, properties: Properties) -> None:
        """Overwrite the table with `df`, which must cover all data up to and including this batch."""
        self.stored.replace(
            self._tidied(df), {**properties, _LAST_BATCH_PROPERTY: batch_id}
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(self.combine(df), self.stored.schema)

    def _tidied(self, df: DataFrame) -> DataFrame:
        return self._combined(df).sortWithinPartitions(self.sorted_by)


def sum_by_key(*key_cols: str) -> Transform:
    """Return a transform that groups by `key_cols` and sums all other columns."""
    return lambda df: df.groupBy(*key_cols).agg(
        *[F.sum(name).alias(name) for name in df.columns if name not in key_cols]
    )


def latest_by_key(key_col: str, version_col: str) -> Transform:
    """Return a transform that keeps the row with the highest `version_col` for each key."""
    return lambda df: (
        df.groupBy(key_col)
        .agg(F.max_by(F.struct(*df.columns), version_col).alias("row"))
        .select("row.*")
    )
