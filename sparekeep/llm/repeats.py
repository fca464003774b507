"""Exact substring deduplication across documents (Lee et al., 2022).

A byte is removed if it lies in a `min_bytes` window that also occurs in a document with a smaller
id. The suffix index supplies candidate windows, which are then verified byte for byte. Texts, match
positions and spans are each shuffled by document once and stay bucketed from then on.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_starts,
    find_marked_runs,
    unaligned_view,
    get_window_starts,
)
from sparekeep.llm.rows import (
    DOCUMENT_KEYS,
    select_document_texts,
    materialize_and_clean_up,
)
from sparekeep.llm.suffix_index import (
    POSITION_DTYPE,
    SuffixIndex,
    SuffixSampling,
    hash_keys,
)
from sparekeep.llm.texts import Texts, with_text_results
from sparekeep.operators.joins import lookup_join
from sparekeep.operators.tasks import get_shuffle_partitions
from sparekeep.sources.buckets import BucketSpec
from sparekeep.sources.scratch import materialize, create_scratch_folder

_TEXT_BYTES_PER_PARTITION = 16 << 20
_SUFFIXES_PER_TASK = 1 << 16


def remove_repeats(
    docs: DataFrame, sampling: SuffixSampling = SuffixSampling(), batches: int = 6
) -> DataFrame:
    """Index the corpus in `batches` id ranges, then deduplicate it as in `remove_matches`."""
    spark, doc_id = docs.sparkSession, F.col("doc_id")
    quantiles = [(batch + 1) / batches for batch in range(batches)]
    total_bytes, boundaries = docs.agg(
        F.sum(F.octet_length("text")), F.percentile_approx(doc_id, quantiles)
    ).first()
    num_partitions = max(
        get_shuffle_partitions(spark), (total_bytes or 0) // _TEXT_BYTES_PER_PARTITION
    )
    bucket_spec = BucketSpec(spark, "doc_id", num_partitions)

    def find_match_positions() -> DataFrame:
        index = SuffixIndex(
            spark, create_scratch_folder(spark), num_partitions, sampling
        )
        remaining_df = docs
        for boundary in sorted(set(boundaries or []))[:-1]:
            index.add(remaining_df.filter(doc_id <= boundary))
            remaining_df = docs.filter(doc_id > boundary)
        index.add(remaining_df)
        return _group_matches_by_document(
            index.matches(), bucket_spec, _SUFFIXES_PER_TASK
        )

    positions = materialize_and_clean_up(spark, find_match_positions, bucket_spec)
    return _remove_at_positions(
        docs, positions, bucket_spec, sampling, _SUFFIXES_PER_TASK
    )


def remove_matches(
    docs: DataFrame,
    matches: DataFrame,
    sampling: SuffixSampling,
    per_task: int = _SUFFIXES_PER_TASK,
) -> DataFrame:
    """Remove duplicate windows from `docs`, given the candidate `matches` from its `SuffixIndex`.

    Returns each row's `doc_id`, `n_bytes`, the maximal `removed` byte spans (end-exclusive) and the
    `kept` bytes, which are binary because a span boundary may split a character. Windows are
    evaluated on the original input and never cross documents. A window that repeats only within
    its own document is kept.

    Suffixes that share a key are compared in one task. Skewed keys, with more than `per_task`
    suffixes, fall back to a per-window aggregation that gives the same result.

    Null text is treated as empty. Rows with a null id are left unchanged and never cause removals
    from other rows. Rows that share an id are not deduplicated against each other.
    """
    spark = docs.sparkSession
    bucket_spec = BucketSpec(spark, "doc_id", get_shuffle_partitions(spark))
    positions = materialize_and_clean_up(
        spark,
        lambda: _group_matches_by_document(matches, bucket_spec, per_task),
        bucket_spec,
    )
    return _remove_at_positions(docs, positions, bucket_spec, sampling, per_task)


def _group_matches_by_document(
    matches: DataFrame, bucket_spec: BucketSpec, per_task: int
) -> DataFrame:
    """Collect match positions per document, with a separate row for skewed (`crowded`) keys."""
    matches = materialize(matches)
    skewed_keys = materialize(
        matches.groupBy("key").count().filter(F.col("count") > per_task)
    )
    return (
        bucket_spec.deal(lookup_join(matches, skewed_keys, "key", spread_by="doc_id"))
        .groupBy("doc_id", F.isnotnull("count").alias("crowded"))
        .agg(F.collect_set("place").alias("places"))
    )


def _remove_at_positions(
    docs: DataFrame,
    positions: DataFrame,
    bucket_spec: BucketSpec,
    sampling: SuffixSampling,
    per_task: int,
) -> DataFrame:
    # A text's rank within its id is almost always 1, so it compresses far better than a hash.
    variant_rank = F.dense_rank().over(Window.partitionBy("doc_id").orderBy("variant"))
    all_texts = select_document_texts(docs)
    texts_with_id = bucket_spec.deal(all_texts.filter(F.isnotnull("doc_id")))
    texts = bucket_spec.store(
        texts_with_id, create_scratch_folder(docs.sparkSession)
    ).withColumn("variant", variant_rank)

    def find_spans() -> DataFrame:
        regular_df = positions.filter("NOT crowded")
        skewed_df = positions.filter("crowded")
        (num_suffixes,) = regular_df.agg(F.zeroifnull(F.sum(F.size("places")))).first()
        num_buckets = max(
            num_suffixes // per_task, get_shuffle_partitions(docs.sparkSession)
        )
        spans = _find_spans_by_key(
            texts.join(regular_df, "doc_id"), sampling, num_buckets
        )
        if not skewed_df.isEmpty():
            spans = spans.union(
                _find_spans_by_window(texts.join(skewed_df, "doc_id"), sampling)
            )
        span_list = F.collect_list(F.struct("start", "end")).alias("spans")
        return bucket_spec.deal(spans).groupBy(*DOCUMENT_KEYS).agg(span_list)

    spans = materialize_and_clean_up(
        docs.sparkSession, find_spans, bucket_spec
    ).withColumnRenamed("variant", "owner")
    # Use the id as the only equi-join key, so the texts keep the partitioning used for ranking.
    join_condition = (texts["doc_id"] == spans["doc_id"]) & (
        F.col("variant") - F.col("owner") == 0
    )
    annotated_df = texts.join(spans, join_condition, "left").select(
        texts["doc_id"], "text", "spans"
    )
    annotated_df = annotated_df.unionByName(
        all_texts.filter(F.isnull("doc_id")), allowMissingColumns=True
    )
    result_schema = (
        "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    )
    deduplicated_df = with_text_results(
        annotated_df, _remove_spans, result_schema, F.col("spans")
    )
    return deduplicated_df.select("doc_id", "n_bytes", "removed", "kept")


def _extract_match_contexts(
    batch: pa.RecordBatch, sampling: SuffixSampling, num_buckets: int = 1
) -> pa.RecordBatch:
    """Extract the context (`stretch`) covered by each match's windows, sorted by key `bucket`."""
    texts = Texts.of(batch["text"])
    parent_indices = batch["places"].value_parent_indices().to_numpy()
    positions = batch["places"].flatten().to_numpy().view(POSITION_DTYPE)
    starts = texts.offsets[parent_indices] + positions["start"]
    lengths = positions["windows"].astype(np.int64) + sampling.min_bytes - 1
    # Skip out-of-bounds positions, which may come from a longer text with the same id.
    rows = np.flatnonzero(starts + lengths <= texts.offsets[parent_indices + 1])
    keys = unaligned_view(texts.data, f"S{sampling.key_bytes}")[
        (starts + positions["lead"])[rows]
    ]
    bucket_ids = (hash_keys(keys) % num_buckets).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    rows = rows[order]
    chunks = np.array_split(rows, len(rows) // 4096 + 1)
    data = np.concatenate(
        [texts.data[concat_ranges(starts[chunk], lengths[chunk])] for chunk in chunks]
    )
    return pa.record_batch(
        {
            "bucket": bucket_ids[order].astype(np.int64),
            **{name: batch[name].take(parent_indices[rows]) for name in DOCUMENT_KEYS},
            "start": positions["start"][rows],
            "stretch": Texts(data, lengths_to_offsets(lengths[rows])).to_arrow(),
        }
    )


def _find_spans_by_key(
    matched_docs: DataFrame, sampling: SuffixSampling, num_buckets: int
) -> DataFrame:
    """Shuffle match contexts by key as compressed payloads and find duplicate spans per bucket."""

    def serialize_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for contexts in (
            _extract_match_contexts(batch, sampling, num_buckets) for batch in batches
        ):
            bucket_starts = find_run_starts(contexts["bucket"].to_numpy()).tolist()
            rows = contexts.drop_columns("bucket")
            payloads = [
                _serialize_rows(rows[start:end])
                for start, end in zip(bucket_starts, [*bucket_starts[1:], None])
            ]
            bucket_ids = contexts["bucket"].take(pa.array(bucket_starts, pa.int64()))
            yield pa.record_batch(
                {"bucket": bucket_ids, "parcel": pa.array(payloads, pa.binary())}
            )

    def find_bucket_spans(payloads: pa.Table) -> pa.Table:
        tables = [
            pa.ipc.open_stream(payload.as_buffer()).read_all()
            for payload in payloads["parcel"]
        ]
        return _find_duplicate_spans(
            pa.concat_tables(tables).combine_chunks(), sampling.min_bytes
        )

    grouped_payloads = matched_docs.mapInArrow(
        serialize_buckets, "bucket long, parcel binary"
    ).groupBy("bucket")
    return grouped_payloads.applyInArrow(
        find_bucket_spans, "doc_id long, variant int, start int, end int"
    )


def _serialize_rows(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _find_duplicate_spans(contexts: pa.Table, min_bytes: int) -> pa.Table:
    """Return the part of each context covered by windows that occur in earlier documents.

    All windows in a context overlap, so that part is always a single span.
    """
    ids = contexts["doc_id"].to_numpy()
    strings = contexts["stretch"].combine_chunks()
    is_full_duplicate = _occurs_in_earlier_document(strings, ids)
    span_starts = np.zeros(len(ids), np.int32)
    span_ends = np.where(
        is_full_duplicate, np.diff(Texts.of(strings).offsets), 0
    ).astype(np.int32)

    remaining = np.flatnonzero(~is_full_duplicate)
    texts = Texts.of(strings.take(remaining))
    window_starts = get_window_starts(texts.offsets, min_bytes)
    parent_indices = get_parent_indices(window_starts, texts.offsets)
    windows = pa.py_buffer(unaligned_view(texts.data, f"S{min_bytes}")[window_starts])
    windows = pa.Array.from_buffers(
        pa.binary(min_bytes), len(window_starts), [None, windows]
    )
    is_duplicate = _occurs_in_earlier_document(windows, ids[remaining][parent_indices])
    rows = remaining[parent_indices[is_duplicate]]
    window_offsets = (window_starts - texts.offsets[parent_indices])[
        is_duplicate
    ].astype(np.int32)
    first_indices = find_run_starts(rows)
    span_starts[rows[first_indices]] = window_offsets[first_indices]
    np.maximum.at(span_ends, rows, window_offsets + min_bytes)

    context_starts = contexts["start"].to_numpy()
    spans = {"start": context_starts + span_starts, "end": context_starts + span_ends}
    return pa.table({name: contexts[name] for name in DOCUMENT_KEYS} | spans).filter(
        span_ends > 0
    )


def _occurs_in_earlier_document(strings: pa.Array, ids: np.ndarray) -> np.ndarray:
    """Return a mask of the strings that also occur with a smaller document id."""
    codes = strings.dictionary_encode().indices.to_numpy()
    min_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, codes, ids)
    return ids > min_ids[codes]


def _find_spans_by_window(
    matched_docs: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    """Like `_find_spans_by_key`, but emit one span per window using a skew-safe aggregation."""
    min_bytes = sampling.min_bytes
    contexts = matched_docs.mapInArrow(
        lambda batches: (_extract_match_contexts(batch, sampling) for batch in batches),
        "bucket long, doc_id long, variant int, start int, stretch binary",
    )
    offset = F.col("shift")
    max_offset = F.octet_length("stretch") - min_bytes
    windows = (
        materialize(contexts.filter(max_offset >= 0))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), max_offset)))
        .select(
            *DOCUMENT_KEYS,
            (F.col("start") + offset).alias("start"),
            F.substring("stretch", offset + 1, min_bytes).alias("window"),
        )
    )
    first_occurrences = materialize(
        windows.groupBy("window").agg(F.min("doc_id").alias("first_id"))
    )
    return (
        lookup_join(windows, first_occurrences, "window", spread_by="doc_id")
        .filter("doc_id > first_id")
        .select(*DOCUMENT_KEYS, "start", (F.col("start") + min_bytes).alias("end"))
    )


def _remove_spans(texts: Texts, spans: pa.ListArray) -> dict[str, object]:
    base_offsets = np.repeat(texts.offsets[:-1], spans.value_lengths().fill_null(0))
    start_counts, end_counts = (
        np.bincount(base_offsets + bound.to_numpy(), minlength=len(texts.data) + 1)
        for bound in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    starts, ends = find_marked_runs(is_removed, texts.offsets)
    base_offsets = texts.offsets[get_parent_indices(starts, texts.offsets)]
    removed_spans = pa.StructArray.from_arrays(
        [starts - base_offsets, ends - base_offsets], ["start", "end"]
    )
    list_offsets = np.searchsorted(starts, texts.offsets)
    kept_offsets = texts.offsets - lengths_to_offsets(ends - starts)[list_offsets]
    return {
        "n_bytes": np.diff(texts.offsets),
        "removed": to_list_array(list_offsets, removed_spans),
        "kept": Texts(texts.data[~is_removed], kept_offsets).to_arrow(),
    }
