"""Word shingle sets and their prefixes under several global orderings, for prefix filtering."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    get_window_starts,
)
from sparekeep.llm.texts import (
    WHITESPACE_SPLIT_TABLE,
    Texts,
    limit_arrow_batches,
    with_text_results,
)

# The frequency sketch is split into this many stripes so that it can be summed in parallel.
_NUM_STRIPES = 256


@dataclass(frozen=True)
class ShinglingConfig:
    """Settings for matching texts by the Jaccard similarity of their shingle sets.

    A shingle is `words` consecutive words, and two texts match if their similarity is at least
    `percent` percent. Each of the `orders` global orderings sorts rare shingles first and breaks
    ties with its own hash. Frequencies are estimated by a sketch of 2^`sketch_bits` counters.
    `orders` and `sketch_bits` affect performance only, never the result.
    """

    words: int = 5
    percent: int = 80
    orders: int = 3
    sketch_bits: int = 20

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.words < 1 or self.orders < 1:
            raise ValueError(
                f"percent must be 1 to 100, and words and orders positive: {self}"
            )

    def sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes as a ragged array.

        A text that is shorter than one shingle is padded to a single shingle, unless it has no words.
        """
        words = texts.words(WHITESPACE_SPLIT_TABLE).padded(self.words)
        shingles = words.grams(self.words)[get_window_starts(words.offsets, self.words)]
        offsets = lengths_to_offsets(np.maximum(words.counts() - self.words + 1, 0))
        _sort_lists_in_place(shingles, offsets)
        is_first = np.ones(len(shingles) + 1, bool)
        is_first[1:-1] = shingles[1:] != shingles[:-1]
        is_first[offsets] = True
        distinct_indices = np.flatnonzero(is_first[:-1])
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def with_shingles(docs: DataFrame, config: ShinglingConfig) -> DataFrame:
    """Add a `shingles` column with each document's distinct shingle hashes."""

    def compute(texts: Texts) -> dict[str, object]:
        shingles, offsets = config.sets(texts)
        return {"shingles": to_list_array(offsets, shingles.view(np.int64))}

    return with_text_results(docs, compute, "shingles array<long>")


def with_prefixes(docs: DataFrame, config: ShinglingConfig) -> DataFrame:
    """Add each shingle set's `size`, 128-bit `digest`, `parity` bitmap and `prefix_<n>` columns.

    A prefix holds the set's first tokens under one ordering, just enough that two matching sets
    must share a token. Orderings after the first only filter candidates, so their tokens are
    truncated to 32 bits.
    """
    log_frequencies = _estimate_log_frequencies(docs, config)

    def compute(texts: Texts) -> dict[str, object]:
        shingles, offsets = config.sets(texts)
        sizes = np.diff(offsets)
        prefix_lengths = np.minimum(sizes * (100 - config.percent) // 100 + 1, sizes)
        frequency_bits = (
            log_frequencies[shingles >> (64 - config.sketch_bits)].astype(np.uint64)
            << 58
        )
        columns = {
            "size": sizes,
            "digest": _compute_set_digests(shingles, offsets),
            "parity": _compute_parity_bitmaps(shingles, sizes),
        }
        for order in range(config.orders):
            tokens = frequency_bits | (splitmix64(shingles + order) >> 6)
            _sort_lists_in_place(tokens, offsets)
            prefixes = tokens[concat_ranges(offsets[:-1], prefix_lengths)].astype(
                np.int32 if order else np.int64
            )
            columns[f"prefix_{order}"] = to_list_array(
                lengths_to_offsets(prefix_lengths), prefixes
            )
        return columns

    filter_ddl = "".join(
        f", prefix_{order} array<int>" for order in range(1, config.orders)
    )
    schema_ddl = f"size long, digest binary, parity array<long>, prefix_0 array<long>{filter_ddl}"
    return with_text_results(docs, compute, schema_ddl)


def symmetric_difference_lower_bound(left: Column, right: Column) -> Column:
    """Return a lower bound on the symmetric difference size of two sets, given their `parity` bitmaps.

    Once the longer bitmap is XOR-folded to the length of the shorter, shared shingles flip the same
    bit in both and cancel out.
    """
    combined = F.concat(left, right)
    min_length = F.least(F.size(left), F.size(right))
    folded = F.aggregate(
        F.sequence(F.lit(1), F.size(combined), min_length),
        F.array_repeat(F.lit(0).cast("long"), min_length),
        lambda acc, start: F.zip_with(
            acc, F.slice(combined, start, min_length), lambda a, b: a.bitwiseXOR(b)
        ),
    )
    return F.aggregate(folded, F.lit(0), lambda acc, bits: acc + F.bit_count(bits))


def _estimate_log_frequencies(docs: DataFrame, config: ShinglingConfig) -> np.ndarray:
    """Return log2 of each sketch counter's excess over a noise floor derived from the median."""
    sketch_bits = config.sketch_bits

    def build_stripe_batch(stripe_ids: list[int], counts: np.ndarray) -> pa.RecordBatch:
        offsets = np.arange(len(stripe_ids) + 1) * ((1 << sketch_bits) // _NUM_STRIPES)
        return pa.record_batch(
            {"stripe": stripe_ids, "counts": to_list_array(offsets, counts)}
        )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << sketch_bits, np.int64)
        for batch in batches:
            texts = Texts.of(batch["text"])
            for rows in texts.portions():
                shingles, _ = config.sets(texts[rows])
                np.add.at(counts, (shingles >> (64 - sketch_bits)).view(np.int64), 1)
        if counts.any():
            yield build_stripe_batch(list(range(_NUM_STRIPES)), counts)

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for stripe, counts in zip(batch["stripe"].to_pylist(), batch["counts"]):
                totals[stripe] = totals.get(stripe, 0) + counts.values.to_numpy()
        if totals:
            yield build_stripe_batch(
                list(totals), np.concatenate(list(totals.values()))
            )

    limit_arrow_batches(docs.sparkSession)
    schema = "stripe long, counts array<long>"
    partial_counts = docs.select("text").mapInArrow(count_shingles, schema)
    sketch = (
        partial_counts.repartition("stripe")
        .mapInArrow(sum_stripes, schema)
        .toArrow()
        .sort_by("stripe")
    )
    if not len(sketch):
        return np.zeros(1 << sketch_bits, np.uint8)
    counts = sketch["counts"].combine_chunks().flatten().to_numpy()
    median = np.median(counts)
    return np.log2(np.maximum(counts - median - 3 * np.sqrt(median), 1)).astype(
        np.uint8
    )


def _sort_lists_in_place(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()


def _compute_set_digests(shingles: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a 128-bit digest per set, made of two sums of independent hashes."""
    sums = [
        np.diff(np.append(np.uint64(0), hashes.cumsum())[offsets])
        for hashes in (shingles, splitmix64(shingles))
    ]
    data = np.column_stack(sums).view(np.uint8).ravel()
    return Texts(data, np.arange(len(offsets)) * 16).to_arrow()


def _compute_parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Return a bitmap per set in which each shingle flips one bit.

    The bitmap length is a power of two, with two to four bits per shingle and at least 64 bits.
    """
    lengths = 1 << np.ceil(np.log2(np.maximum(sizes / 32, 1))).astype(np.int64)
    offsets = lengths_to_offsets(lengths)
    hashes = shingles.view(np.int64)
    indices = np.repeat(offsets[:-1], sizes) + (
        (hashes >> 6) & np.repeat(lengths - 1, sizes)
    )
    bitmaps = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(bitmaps, indices, 1 << (hashes & 63))
    return to_list_array(offsets, bitmaps)
