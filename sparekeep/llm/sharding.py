"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

Each record hashes to one of a few thousand slots, and the map assigns each slot to a shard.
Adding or rebalancing shards only updates the map, so most records stay in their current shard.
"""

import heapq
import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparekeep.errors import SourceError
from sparekeep.llm.rows import uniform_hash
from sparekeep.operators.frames import unique_column_name
from sparekeep.operators.tasks import get_shuffle_partitions
from sparekeep.sources.location import Location
from sparekeep.sources.scratch import materialize
from sparekeep.sources.table import Table

# With few tasks, hash partitioning needs many more ranges than tasks to distribute them evenly.
_MIN_HASH_RANGES = 256


class _ShardLayout(NamedTuple):
    shard_of: list[int]
    split_slots: list[int]


class ShardMap:
    """A versioned slot-to-shard map, stored with its full history under `folder`.

    Rows are assigned to slots by text hash, so duplicates share a shard. If a slot exceeds the mean
    shard size, for example because of a heavily duplicated text, it is marked as split and its rows
    are rehashed across all slots by `doc_id`.

    A row's size is the UTF-8 length of its text plus one, so null or empty text has size 1. Nulls
    are hashed like any other value, and duplicate rows are all counted.
    """

    def __init__(
        self, spark: SparkSession, folder: str | Location, slots: int = 4096
    ) -> None:
        schema = StructType.fromDDL(
            "version int, slot int, shard int, bytes long, split boolean"
        )
        self._table = Table(spark, folder, schema)
        self.slots = self._table.properties().get("slots", slots)

    def latest_version(self) -> int:
        """Return the latest version number (1-based), or 0 if no map exists yet."""
        return self._table.properties().get("version", 0)

    def history(self) -> DataFrame:
        """Return each `slot`'s `shard`, size in `bytes` and `split` flag as of every `version`."""
        return self._table.read()

    def rebalance(self, docs: DataFrame, shards: int, tolerance: float = 0.01) -> int:
        """Commit a new version that balances `docs` across `shards`, and return its number.

        Slots are moved only until the largest and smallest shards differ by at most `tolerance`
        times the mean shard size, or no single move reduces that gap.
        """
        if not 0 < shards <= self.slots:
            raise ValueError(f"{self.slots} slots can't fill {shards} shards")
        version = self.latest_version()
        previous_layout = (
            self._layout(version)
            if version
            else _ShardLayout([shards] * self.slots, [])
        )
        split_slots = previous_layout.split_slots
        sizes = self._bytes_per_slot(docs, split_slots)
        mean_shard_size = sum(sizes) / shards
        if skewed_slots := {
            slot for slot, size in enumerate(sizes) if size > mean_shard_size
        } - set(split_slots):
            split_slots = sorted({*split_slots, *skewed_slots})
            sizes = self._bytes_per_slot(docs, split_slots)
        slot_to_shard = rebalance_slots(
            sizes, previous_layout.shard_of, shards, tolerance
        )

        slot = F.col("id").cast("int")
        layout_df = self._table.spark.range(self.slots, numPartitions=1).select(
            F.lit(version + 1).alias("version"),
            slot.alias("slot"),
            _array_literal(slot_to_shard)[slot].alias("shard"),
            _array_literal(sizes)[slot].alias("bytes"),
            slot.isin(split_slots).alias("split"),
        )
        self._table.append(layout_df, {"version": version + 1, "slots": self.slots})
        return version + 1

    def assign(self, docs: DataFrame, version: int | None = None) -> DataFrame:
        """Add `size`, `virtual_slot` and `shard` columns using `version` (default: the latest)."""
        layout = self._layout(version or self.latest_version())
        slotted_df = docs.withColumns(
            {"size": _row_size(), "virtual_slot": self._slot(layout.split_slots)}
        )
        shard = _array_literal(layout.shard_of)[F.col("virtual_slot")]
        return slotted_df.withColumn("shard", shard.cast("int"))

    def _slot(self, split_slots: Sequence[int]) -> Column:
        slot = F.pmod(F.xxhash64("text"), self.slots)
        if split_slots:
            salted_slot = F.pmod(F.xxhash64("doc_id"), self.slots)
            slot = F.when(slot.isin(split_slots), salted_slot).otherwise(slot)
        return slot.cast("int")

    def _bytes_per_slot(self, docs: DataFrame, split_slots: Sequence[int]) -> list[int]:
        sizes = dict(
            docs.groupBy(self._slot(split_slots)).agg(F.sum(_row_size())).collect()
        )
        return [sizes.get(slot, 0) for slot in range(self.slots)]

    def _layout(self, version: int) -> _ShardLayout:
        rows = self.history().filter(F.col("version") == version).collect()
        if not rows:
            raise SourceError(
                f"The shard map {self._table.location} has no version {version}."
            )
        rows.sort(key=lambda row: row.slot)
        return _ShardLayout(
            [row.shard for row in rows], [row.slot for row in rows if row.split]
        )


def rebalance_slots(
    sizes: Sequence[int], slot_to_shard: Sequence[int], shards: int, tolerance: float
) -> list[int]:
    """Return each slot's shard after rebalancing. Slots with a shard >= `shards` are reassigned."""
    slots_by_shard: list[set[int]] = [set() for _ in range(shards)]
    unassigned_slots = []
    for slot, shard in enumerate(slot_to_shard):
        if shard >= shards and sizes[slot]:
            unassigned_slots.append(slot)
        else:
            slots_by_shard[shard if shard < shards else slot % shards].add(slot)
    loads = [sum(sizes[slot] for slot in slots) for slots in slots_by_shard]

    load_heap = sorted(zip(loads, range(shards)))
    for slot in sorted(unassigned_slots, key=lambda slot: -sizes[slot]):
        _, shard = load_heap[0]
        slots_by_shard[shard].add(slot)
        loads[shard] += sizes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    mean_load = sum(loads) / shards
    while (gap := max(loads) - min(loads)) > tolerance * mean_load:
        source, target = loads.index(max(loads)), loads.index(min(loads))
        movable_slots = sorted(
            slot for slot in slots_by_shard[source] if 0 < sizes[slot] < gap
        )
        if not movable_slots:
            break
        ideal_size = min(loads[source] - mean_load, mean_load - loads[target])
        slot = min(movable_slots, key=lambda slot: abs(sizes[slot] - ideal_size))
        slots_by_shard[source].remove(slot)
        slots_by_shard[target].add(slot)
        loads[source] -= sizes[slot]
        loads[target] += sizes[slot]
    assignments = {
        slot: shard for shard, slots in enumerate(slots_by_shard) for slot in slots
    }
    return [assignments[slot] for slot in range(len(sizes))]


def with_positions(sharded_df: DataFrame, runs: int | None = None) -> DataFrame:
    """Add each row's `position` within its `shard`: zero-based, contiguous and ordered by hash.

    Each shard is split into `runs` hash ranges, by default at least one per shuffle partition.
    Ranges are numbered independently and offset by their cumulative row counts. Positions don't
    depend on `runs`, so they are reproducible across clusters. Rows that share an id, including
    null, are distributed by their text; duplicate rows get consecutive positions.
    """
    runs = runs or max(
        get_shuffle_partitions(sharded_df.sparkSession), _MIN_HASH_RANGES
    )
    key_cols = ["doc_id", "virtual_slot", "size"]
    sort_key = uniform_hash(*key_cols, F.lit("position"))
    range_col = unique_column_name("run", sharded_df)
    offset_col = unique_column_name("offset", sharded_df)
    ranged_df = sharded_df.withColumn(
        range_col, F.col("shard").cast("long") * runs + F.floor(sort_key * runs)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(range_col)
    )
    counts = ranged_df.groupBy("shard", range_col).count()
    offsets = materialize(
        counts.select(range_col, (cumulative_count - F.col("count")).alias(offset_col))
    )
    # If the offsets are too large to broadcast, the join shares the shuffle needed for row_number.
    row_number = F.row_number().over(
        Window.partitionBy(range_col).orderBy(sort_key, *key_cols)
    )
    positioned_df = ranged_df.join(offsets, range_col, "left").withColumn(
        "position", F.col(offset_col) + row_number - 1
    )
    return positioned_df.drop(range_col, offset_col)


def _row_size() -> Column:
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from JSON, which takes one JVM call instead of one per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")
