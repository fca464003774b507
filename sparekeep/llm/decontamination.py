"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of words, only the k-gram with the minimum hash is kept as a fingerprint. Two texts
that share a window select the same k-gram for it, so joining on fingerprints and extending each
match word by word finds every shared window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.llm.arrays import (
    group_into_lists,
    lengths_to_offsets,
    get_parent_indices,
    portions,
    concat_ranges,
    find_run_starts,
    splitmix64,
    sliding_argmin,
    get_window_starts,
)
from sparekeep.llm.rows import lookup_by_key, positions_to_spans
from sparekeep.llm.texts import PUNCTUATION_SPLIT_TABLE, Texts, Words, with_text_results
from sparekeep.operators.joins import lookup_join
from sparekeep.sources.scratch import materialize

_ROW_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: `gram`-word fingerprints detect every shared run of `window` words."""

    window: int = 10
    gram: int = 5

    def __post_init__(self) -> None:
        if self.window < 1 or self.gram < 1:
            raise ValueError(f"window and gram must be positive: {self}")

    def fingerprints(self, words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and positions of the k-grams selected from every `window`-word run."""
        gram_size = min(self.gram, window)
        hashes = words.grams(gram_size)
        positions = sliding_argmin(hashes, window - gram_size + 1)[
            get_window_starts(words.offsets, window)
        ]
        positions = positions[find_run_starts(positions)]
        return hashes[positions], positions

    def item_fingerprints(
        self, words: Words
    ) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Return the benchmark items' fingerprints, keyed by window size and sorted by hash.

        An item shorter than `window` is treated as a single window.
        """
        window_sizes = np.minimum(words.counts(), self.window)
        by_window = {}
        for window in np.unique(window_sizes[window_sizes > 0]).tolist():
            hashes, positions = self.fingerprints(words, window)
            indices = np.flatnonzero(
                window_sizes[get_parent_indices(positions, words.offsets)] == window
            )
            indices = indices[
                _deduplicate_by_context(words, positions[indices], window)
            ]
            indices = indices[np.argsort(hashes[indices])]
            by_window[window] = hashes[indices], positions[indices]
        return by_window


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Flag each document's words that fall in a window shared with a benchmark `(item_id, text)`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Adds
    `n_words`, `hit_words` (0-based positions), `hit_spans` (runs of those positions) and `item_ids`
    (the sorted, distinct IDs of the matched items, as strings).

    A benchmark of up to `broadcast_bytes` is broadcast to avoid shuffling the documents. A larger
    one uses a shuffle join, with the same result.

    Matching depends only on a row's text, so duplicate rows and null IDs need no special handling.
    Null or empty text has no words. An item with no words never matches; an item with a null ID
    still flags words but is omitted from `item_ids`.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").filter(
        F.col("text") != ""
    )
    row_bytes = F.octet_length(F.concat_ws("", "item_id", "text")) + _ROW_OVERHEAD_BYTES
    if (items.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_bytes:
        index = _BenchmarkIndex(items.toArrow(), config)
        result_schema = "n_words long, hit_words array<int>, item_ids array<string>"
        flagged_docs = with_text_results(docs, index.match, result_schema)
    else:
        flagged_docs = _match_by_shuffle(docs, items, config)
    return flagged_docs.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "hit_spans": positions_to_spans(F.col("hit_words")),
        }
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows with any word flagged by `with_contamination`, leaving the rest unchanged."""
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        with_contamination(wrapped, benchmark)
        .filter(F.size("hit_words") == 0)
        .select("row.*")
    )


def _deduplicate_by_context(
    words: Words, positions: np.ndarray, window: int
) -> np.ndarray:
    """Return indices into `positions`, keeping one per text and distinct surrounding context.

    Positions with the same surrounding words extend identically, so keeping them all would make it
    expensive to match a repetitive item against a repetitive document.
    """
    text_indices = get_parent_indices(positions, words.offsets)
    context_hashes = text_indices.astype(np.uint64)
    for neighbors in (positions + shift for shift in range(1 - window, window)):
        in_bounds = (words.offsets[text_indices] <= neighbors) & (
            neighbors < words.offsets[text_indices + 1]
        )
        context_hashes = (
            splitmix64(context_hashes + 1)
            + words.hashes.take(neighbors, mode="clip") * in_bounds
        )
    return np.unique(context_hashes, return_index=True)[1]


class _BenchmarkIndex:
    """In-memory index of words and sorted fingerprints for benchmark items that fit in one task."""

    def __init__(self, items: pa.Table, config: WinnowingConfig) -> None:
        self.winnowing = config
        self.ids = items["item_id"].combine_chunks()
        self.words = Texts.of(items["text"]).words(PUNCTUATION_SPLIT_TABLE)
        self.by_window = config.item_fingerprints(self.words)

    def match(self, texts: Texts) -> dict[str, object]:
        words = texts.words(PUNCTUATION_SPLIT_TABLE)
        is_hit = np.zeros(len(words.hashes), bool)
        matched_pairs = np.empty((2, 0), np.int64)
        for window in self.by_window:
            for text_pos, item_pos in self._hits(words, window):
                pairs, starts, lengths = self._extend(words, text_pos, item_pos, window)
                is_hit[concat_ranges(starts, lengths)] = True
                matched_pairs = np.unique(np.hstack([matched_pairs, pairs]), axis=1)
        hits = np.flatnonzero(is_hit)
        text_idx = get_parent_indices(hits, words.offsets)
        return {
            "n_words": words.counts(),
            "hit_words": group_into_lists(
                text_idx, hits - words.offsets[text_idx], len(texts)
            ),
            "item_ids": group_into_lists(
                matched_pairs[0], self.ids.take(matched_pairs[1]), len(texts)
            ),
        }

    def _hits(
        self, words: Words, window: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of text positions and item positions whose fingerprints match."""
        hashes, positions = self.winnowing.fingerprints(words, window)
        item_hashes, item_positions = self.by_window[window]
        starts = np.searchsorted(item_hashes, hashes)
        has_match = item_hashes.take(starts, mode="clip") == hashes
        starts = starts[has_match]
        positions = positions[has_match]
        counts = np.searchsorted(item_hashes, hashes[has_match], side="right") - starts
        for batch in portions(lengths_to_offsets(counts), 1 << 18):
            match_indices = concat_ranges(starts[batch], counts[batch])
            yield np.repeat(positions[batch], counts[batch]), item_positions[
                match_indices
            ]

    def _extend(
        self, words: Words, text_pos: np.ndarray, item_pos: np.ndarray, window: int
    ) -> tuple:
        """Return `(text, item)` pairs, starts and lengths of hits that extend to a full window."""
        text_idx = get_parent_indices(text_pos, words.offsets)
        item_idx = get_parent_indices(item_pos, self.words.offsets)
        lower_bound = np.maximum(
            words.offsets[text_idx] - text_pos, self.words.offsets[item_idx] - item_pos
        )
        upper_bound = np.minimum(
            words.offsets[text_idx + 1] - text_pos,
            self.words.offsets[item_idx + 1] - item_pos,
        )

        def count_consecutive_matches(shifts: range) -> np.ndarray:
            run_lengths = np.zeros(len(text_pos), np.int64)
            still_matching = np.ones(len(text_pos), bool)
            for shift in shifts:
                text_hashes = words.hashes.take(text_pos + shift, mode="clip")
                item_hashes = self.words.hashes.take(item_pos + shift, mode="clip")
                still_matching &= (
                    (text_hashes == item_hashes)
                    & (lower_bound <= shift)
                    & (shift < upper_bound)
                )
                run_lengths += still_matching
            return run_lengths

        left_lengths = count_consecutive_matches(range(-1, -window, -1))
        lengths = left_lengths + count_consecutive_matches(range(window))
        is_full = lengths >= window
        return (
            np.stack([text_idx, item_idx])[:, is_full],
            (text_pos - left_lengths)[is_full],
            lengths[is_full],
        )


def _match_by_shuffle(
    docs: DataFrame, items: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Shuffle-join on fingerprints, then extend the hits of each candidate text-item pair.

    Texts are deduplicated before matching. Fingerprints and items shared by many texts are salted
    to avoid skew.
    """
    digest = F.unhex(F.sha2("text", 256))
    texts = materialize(
        docs.select(digest.alias("key"), "text").dropDuplicates(["key"])
    )
    items = materialize(
        items.distinct().withColumn("item", F.monotonically_increasing_id())
    )
    pairs = materialize(_find_candidate_pairs(texts, items, config))
    pairs = lookup_join(pairs, items, "item", spread_by="key", how="inner")
    pairs = pairs.join(texts.withColumnRenamed("text", "document"), "key")

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.table, batches):
            index = _BenchmarkIndex(
                batch.group_by(["item_id", "text"]).aggregate([]), config
            )
            distinct_docs = batch.group_by(["key", "document"]).aggregate([])
            batch_matches = index.match(Texts.of(distinct_docs["document"]))
            yield pa.record_batch(
                {"key": distinct_docs["key"].combine_chunks(), **batch_matches}
            )

    def union_arrays(column: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column)))).alias(
            column
        )

    matches = (
        pairs.mapInArrow(
            match_batches,
            "key binary, n_words long, hit_words array<long>, item_ids array<string>",
        )
        .groupBy("key")
        .agg(union_arrays("hit_words"), union_arrays("item_ids"))
    )
    return lookup_by_key(
        _with_word_counts(docs), digest, materialize(matches), "doc_id"
    ).withColumns(
        {
            "hit_words": F.coalesce("hit_words", F.array()).cast("array<int>"),
            "item_ids": F.coalesce("item_ids", F.array()),
        }
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, config: WinnowingConfig
) -> DataFrame:
    """Return the distinct `(key, item)` pairs that share a fingerprint."""
    item_windows = _with_word_counts(items).select(
        F.least("n_words", F.lit(config.window))
    )
    window_sizes = [window for (window,) in item_windows.distinct().collect() if window]

    def explode_fingerprints(df: DataFrame, key: str, fingerprint_fn) -> DataFrame:
        def compute_fingerprints(batch: Texts) -> dict[str, object]:
            words = batch.words(PUNCTUATION_SPLIT_TABLE)
            empty = np.empty(0, np.uint64), np.empty(0, np.int64)
            hashes, positions = map(np.concatenate, zip(empty, *fingerprint_fn(words)))
            order = np.argsort(positions)
            text_indices = get_parent_indices(positions[order], words.offsets)
            return {
                "prints": group_into_lists(
                    text_indices, hashes[order].view(np.int64), len(batch)
                )
            }

        fingerprinted = with_text_results(
            df, compute_fingerprints, "prints array<long>"
        )
        return fingerprinted.select(
            key, F.explode(F.array_distinct("prints")).alias("print")
        )

    text_fingerprints = explode_fingerprints(
        texts,
        "key",
        lambda words: [config.fingerprints(words, window) for window in window_sizes],
    )
    item_fingerprints = explode_fingerprints(
        items, "item", lambda words: config.item_fingerprints(words).values()
    )
    matches = lookup_join(
        text_fingerprints,
        materialize(item_fingerprints),
        "print",
        spread_by="key",
        how="inner",
    )
    return matches.select("key", "item").distinct()


def _with_word_counts(docs: DataFrame) -> DataFrame:
    return with_text_results(
        docs,
        lambda texts: {"n_words": texts.words(PUNCTUATION_SPLIT_TABLE).counts()},
        "n_words long",
    )
