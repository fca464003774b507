"""Incremental index of sparse suffix arrays, using the logarithmic method (Bentley and Saxe, 1980).

Each window of `min_bytes` selects one suffix that starts inside it (its minimizer). The choice
depends only on the window's content, so identical windows select suffixes with the same prefix.
Only selected suffixes are indexed, about one in sixteen. They are sorted by their first `key_bytes`,
which are stored inline as the key, so arrays can be scanned and merged without reading the text.

Each new batch is built into a suffix array and merge-scanned against every level for matching keys.
It is then merged with levels of similar size, which keeps the number of levels logarithmic.
All arrays are co-partitioned, and a task processes the same partition of every array.
Levels are stored with one bucket per partition, so only the new batch's suffixes are shuffled.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparekeep.llm.arrays import (
    get_parent_indices,
    find_run_starts,
    splitmix64,
    unaligned_view,
    sliding_argmin,
    get_window_starts,
)
from sparekeep.llm.texts import Texts, limit_arrow_batches
from sparekeep.operators.frames import union_by_name
from sparekeep.sources.buckets import BucketSpec
from sparekeep.sources.location import Location

_CHUNK_SCHEMA = "partition int, role string, suffixes binary"
_STORED_SCHEMA = "partition int, suffixes binary"
_MATCH_SCHEMA = "key int, doc_id long, place long"

# A suffix's position in its text, packed into eight bytes. `windows` consecutive windows selected
# the suffix, the first at offset `start`. The suffix begins `lead` bytes after `start`.
POSITION_DTYPE = np.dtype([("lead", "<u2"), ("windows", "<u2"), ("start", "<i4")])


@dataclass(frozen=True)
class SuffixSampling:
    """Settings that select which suffixes are indexed.

    Every match of at least `min_bytes` is found, regardless of `key_bytes`.
    """

    min_bytes: int = 50
    key_bytes: int = 20

    def __post_init__(self) -> None:
        if not 8 <= self.key_bytes <= self.min_bytes < 1 << 16:
            raise ValueError(f"need 8 <= key_bytes <= min_bytes < 65536, got {self}")

    def dtype(self) -> np.dtype:
        """Return the dtype of a suffix record: key, document ID and position (`POSITION_DTYPE`)."""
        return np.dtype(
            [("key", f"S{self.key_bytes}"), ("doc_id", "<i8"), ("place", "<i8")]
        )

    def suffixes(self, doc_ids: np.ndarray, texts: Texts) -> np.ndarray:
        window_starts = get_window_starts(texts.offsets, self.min_bytes)
        hashes = splitmix64(unaligned_view(texts.data, "<u8").copy())
        minimizers = sliding_argmin(hashes, self.min_bytes - self.key_bytes + 1)[
            window_starts
        ]
        run_starts = find_run_starts(minimizers)
        doc_indices = get_parent_indices(window_starts[run_starts], texts.offsets)
        suffixes = np.empty(len(run_starts), self.dtype())
        suffixes["key"] = unaligned_view(texts.data, f"S{self.key_bytes}")[
            minimizers[run_starts]
        ]
        suffixes["doc_id"] = doc_ids[doc_indices]
        positions = suffixes["place"].view(POSITION_DTYPE)
        positions["lead"] = minimizers[run_starts] - window_starts[run_starts]
        positions["windows"] = np.diff(run_starts, append=len(minimizers))
        positions["start"] = window_starts[run_starts] - texts.offsets[doc_indices]
        return suffixes


class IndexLevel(NamedTuple):
    """Metadata for one suffix array: the `batch` that wrote it and the indexed text `size` in bytes.

    A level that is not `bucketed` is shuffled for every new batch until it has been merged.
    """

    batch: str
    size: int
    bucketed: bool = False


class SuffixIndex:
    """A suffix index stored under `folder`. Supports one writer at a time.

    `partitions` and `sampling` are fixed by the first batch; allow one partition per 16 MB of text
    that the index is expected to hold. Batches are added atomically. Levels written by this
    instance are deleted once they have been merged; pre-existing levels are left in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Location,
        partitions: int,
        sampling: SuffixSampling = SuffixSampling(),
    ) -> None:
        self._spark = spark
        self._folder = Location(spark, str(folder))
        self._written: dict[str, Location] = {}
        manifest_dir = self._folder / "manifests"
        latest_name = manifest_dir.last_name()
        manifest = (
            json.loads((manifest_dir / latest_name).read_text()) if latest_name else {}
        )
        self.partitions = manifest.get("partitions", partitions)
        self.sampling = SuffixSampling(**manifest["sampling"]) if manifest else sampling
        self.batches: list[str] = manifest.get("batches", [])
        self.levels = [IndexLevel(*level) for level in manifest.get("levels", [])]
        self._buckets = BucketSpec(spark, "bucket", self.partitions)

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record its matches. Rows with a null ID or text are ignored."""
        docs = docs.select(F.col("doc_id").cast("long"), "text").filter(
            F.isnotnull("doc_id")
        )
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        retained_levels = list(self.levels)
        levels_to_merge = []
        while retained_levels and retained_levels[-1].size <= 1.5 * size:
            levels_to_merge.append(retained_levels.pop())
            size += levels_to_merge[-1].size

        limit_arrow_batches(self._spark)
        processor = _PartitionProcessor(self.sampling, self.partitions)
        chunk_dfs = [
            self._buckets.deal(
                self._with_bucket(docs.mapInArrow(processor.deal, _CHUNK_SCHEMA))
            ),
            *self._read_levels(retained_levels, "staying"),
            *self._read_levels(levels_to_merge, "merging"),
        ]
        scanned = self._with_bucket(
            union_by_name(chunk_dfs)
            .groupBy("bucket", "partition")
            .applyInArrow(lambda chunks: processor.merge_scan(chunks), _CHUNK_SCHEMA)
        )
        batch_id = uuid.uuid4().hex
        target = self._folder / batch_id
        self._buckets.write(scanned, target, partitionBy="role", compression="none")
        self._written[batch_id] = target / "role=level"
        self._commit(
            [*self.batches, batch_id],
            [*retained_levels, IndexLevel(batch_id, size, bucketed=True)],
        )
        for level in levels_to_merge:
            if level_dir := self._written.pop(level.batch, None):
                level_dir.file_system.delete(level_dir.hadoop_path, True)

    def matches(self, since: int = 0) -> DataFrame:
        """Return the suffixes that share a key with another, as `key` (hashed), `doc_id` and `place`.

        With `since`, return only keys that occur in batches from that zero-based index onward.
        The result may contain duplicates.
        """
        to_rows = _PartitionProcessor(self.sampling, self.partitions).as_rows
        all_matches, recent_matches = (
            self._read(batch_ids, "matches", "matches").mapInArrow(
                to_rows, _MATCH_SCHEMA
            )
            for batch_ids in (self.batches, self.batches[since:])
        )
        return (
            all_matches.join(recent_matches.select("key").distinct(), "key")
            if since
            else all_matches
        )

    def _with_bucket(self, chunks: DataFrame) -> DataFrame:
        return self._buckets.with_key_for(chunks, "partition")

    def _read_levels(self, levels: list[IndexLevel], role: str) -> Iterator[DataFrame]:
        """Yield each level's chunks, partitioned by bucket."""
        for level in levels:
            for folder in self._folders([level.batch], "level"):
                if level.bucketed:
                    chunks = self._buckets.read(
                        folder, f"{_STORED_SCHEMA}, bucket long"
                    )
                    yield chunks.withColumn("role", F.lit(role))
                else:
                    chunks = self._read([level.batch], "level", role)
                    yield self._buckets.deal(self._with_bucket(chunks))

    def _read(self, batch_ids: list[str], stored_role: str, role: str) -> DataFrame:
        paths = [folder.uri for folder in self._folders(batch_ids, stored_role)]
        return (
            self._spark.read.schema(_STORED_SCHEMA)
            .parquet(*paths)
            .withColumn("role", F.lit(role))
        )

    def _folders(self, batch_ids: list[str], stored_role: str) -> list[Location]:
        folders = [self._folder / batch_id for batch_id in batch_ids]
        for folder in folders:
            folder.require()
        # A batch's folder is empty if there was nothing to index yet.
        return [folder / f"role={stored_role}" for folder in folders if folder.names()]

    def _commit(self, batch_ids: list[str], levels: list[IndexLevel]) -> None:
        config = {"partitions": self.partitions, "sampling": asdict(self.sampling)}
        temp_file = self._folder / f"_draft-{batch_ids[-1]}"
        temp_file.write_text(
            json.dumps({**config, "batches": batch_ids, "levels": levels})
        )
        temp_file.move_to(self._folder / f"manifests/{len(batch_ids):010d}.json")
        self.batches, self.levels = batch_ids, levels


@dataclass(frozen=True)
class _PartitionProcessor:
    """Executor-side operations on chunks, which are rows holding packed suffixes of one partition."""

    sampling: SuffixSampling
    partitions: int

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sample suffixes and hash-partition them by key, keeping one per key in each Arrow batch.

        Duplicates are already known to be matches, so they can go to any partition.
        """
        for batch in batches:
            doc_ids, texts = batch["doc_id"].to_numpy(), Texts.of(batch["text"])
            sampled = [
                self.sampling.suffixes(doc_ids[rows], texts[rows])
                for rows in texts.portions()
            ]
            suffixes = self._joined(sampled)
            suffixes, duplicates = _deduplicate_by_key(
                suffixes.take(np.argsort(hash_keys(suffixes["key"])))
            )
            partition_ids = ((hash_keys(suffixes["key"]) >> 32) * self.partitions) >> 32
            run_starts = find_run_starts(partition_ids)
            yield _build_chunk_batch(
                partition_ids[run_starts],
                "new",
                suffixes,
                np.append(run_starts, len(suffixes)),
            )
            chunk_starts = np.arange(0, len(duplicates), 256)
            salted_ids = (
                splitmix64(
                    (chunk_starts + duplicates["doc_id"][chunk_starts]).view(np.uint64)
                )
                % self.partitions
            )
            yield _build_chunk_batch(
                salted_ids,
                "matches",
                duplicates,
                np.append(chunk_starts, len(duplicates)),
            )

    def merge_scan(self, chunks: pa.Table) -> pa.Table:
        """Return one partition of the new level and the matches found while building it."""

        def get_buffers(role: str) -> list[pa.Buffer]:
            rows = zip(chunks["role"].to_pylist(), chunks["suffixes"])
            return [
                suffixes.as_buffer()
                for chunk_role, suffixes in rows
                if chunk_role == role
            ]

        new, duplicates = _deduplicate_by_key(
            _sort_by_key(self._joined(get_buffers("new")))
        )
        matches = [*get_buffers("matches"), duplicates]
        runs_to_merge = []
        for role in ("staying", "merging"):
            for existing in filter(len, map(self._unpack, get_buffers(role))):
                keys = np.ascontiguousarray(existing["key"])
                indices = np.minimum(
                    np.searchsorted(keys, new["key"]), len(existing) - 1
                )
                is_match = keys[indices] == new["key"]
                matches += [new.compress(is_match), existing.take(indices[is_match])]
                new = new.compress(~is_match)
                if role == "merging":
                    runs_to_merge.append(existing)
        # The runs are already sorted, so a stable sort acts as a merge.
        level = _sort_by_key(self._joined([*runs_to_merge, new]))
        return pa.table(
            {
                "partition": chunks["partition"].take([0, 0]),
                "role": ["level", "matches"],
                "suffixes": [
                    _compress_suffixes(level),
                    _compress_suffixes(self._joined(matches)),
                ],
            }
        )

    def as_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch["suffixes"]:
                suffixes = self._unpack(chunk.as_buffer())
                yield pa.record_batch(
                    {
                        "key": hash_keys(suffixes["key"]).astype(np.int32),
                        "doc_id": suffixes["doc_id"].copy(),
                        "place": suffixes["place"].copy(),
                    }
                )

    def _joined(self, arrays: list) -> np.ndarray:
        return np.frombuffer(b"".join(arrays), self.sampling.dtype())

    def _unpack(self, compressed: pa.Buffer) -> np.ndarray:
        byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
        return self._joined(
            [byte_planes.reshape(self.sampling.dtype().itemsize, -1).T.copy()]
        )


def _compress_suffixes(suffixes: np.ndarray) -> bytes:
    """Compress suffixes transposed into byte planes, where sorted keys and small integers form long runs."""
    byte_planes = suffixes.view(np.uint8).reshape(-1, suffixes.itemsize).T
    return zstandard.compress(byte_planes.copy(), 1)


def _build_chunk_batch(
    partitions: np.ndarray, role: str, suffixes: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "partition": partitions.astype(np.int32),
            "role": pa.repeat(role, len(partitions)),
            "suffixes": Texts(
                suffixes.view(np.uint8), offsets * suffixes.itemsize
            ).to_arrow(),
        }
    )


def _sort_by_key(suffixes: np.ndarray) -> np.ndarray:
    return suffixes.take(np.argsort(suffixes["key"], kind="stable"))


def _deduplicate_by_key(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first suffix per key, and all suffixes whose key is duplicated.

    Equal keys must be adjacent in the input.
    """
    run_starts = find_run_starts(suffixes["key"])
    counts = np.diff(run_starts, append=len(suffixes))
    return suffixes.take(run_starts), suffixes.compress(np.repeat(counts > 1, counts))


def hash_keys(keys: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for offset in range(0, keys.itemsize, 8):
        hashes = splitmix64(
            hashes + keys.getfield("<u8", min(offset, keys.itemsize - 8))
        )
    return hashes
