import json
import random

import numpy as np
import pyarrow as pa
import pytest

from sparekeep.llm.repeats import remove_matches, remove_repeats
from sparekeep.llm.suffix_index import POSITION_DTYPE, SuffixIndex, SuffixSampling
from sparekeep.llm.texts import Texts
from tests.llm.corpora import (
    docs_frame,
    in_order,
    random_text,
    contiguous_ranges,
    with_conflicting_columns,
)
from tests.support.costs import counting_costs


def make_overlapping_texts():
    """Generate texts from substrings of earlier texts, many close to the window size."""
    rng = random.Random(4)
    texts = [random_text(seed, 60) + " é中" * 9 for seed in range(4)]
    for _ in range(120):
        substrings = []
        for source in rng.choices(texts, k=4):
            offset = rng.randrange(len(source))
            substrings.append(
                source[offset : offset + rng.choice([20, 48, 49, 50, 51, 52, 130])]
            )
        texts.append("".join(substrings))
    rng.shuffle(texts)
    return list(enumerate(texts, 100))


PASSAGE = random_text(50, 30)
LONG = random_text(51, 60_000)
DOCUMENTS = make_overlapping_texts() + [
    (None, PASSAGE),
    (1, None),
    (2, ""),
    (3, PASSAGE[:40]),
    (4, PASSAGE[40:80]),
    (5, PASSAGE + PASSAGE),
    (5, PASSAGE + PASSAGE),
    (5, PASSAGE[20:]),
    (6, PASSAGE[:49] + "|" + PASSAGE[:50]),
    (7, "a" * 300),
    (8, "ab" * 100 + "a" * 50),
    (-9, "b" * 50),
    (300, LONG),
    (301, "b" * 51 + LONG[-60:] + "|" + LONG[1000:9000]),
]


def brute_force(documents, window_size=50):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for offset in range(len(data) - window_size + 1):
            first_doc_ids.setdefault(data[offset : offset + window_size], doc_id)
    results = []
    for doc_id, data in rows:
        removed_offsets = set()
        for offset in range(len(data) - window_size + 1 if doc_id is not None else 0):
            if first_doc_ids[data[offset : offset + window_size]] < doc_id:
                removed_offsets.update(range(offset, offset + window_size))
        retained = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed_offsets
        )
        results.append(
            (doc_id, len(data), contiguous_ranges(removed_offsets), retained)
        )
    return in_order(results)


def test_remove_repeats_matches_brute_force(spark):
    docs = with_conflicting_columns(docs_frame(spark, DOCUMENTS))
    assert in_order(remove_repeats(docs).collect()) == brute_force(DOCUMENTS)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_handles_input_with_no_indexable_text(spark, rows):
    actual = remove_repeats(docs_frame(spark, rows), batches=2)
    assert in_order(actual.collect()) == brute_force(rows)


def test_handles_skewed_keys_and_out_of_order_batches(spark, tmp_path, cluster_like):
    docs = docs_frame(spark, DOCUMENTS)
    index = SuffixIndex(spark, tmp_path, 3, SuffixSampling(30, 9))
    index.add(docs.filter("doc_id > 150"))
    index.add(docs.filter("doc_id <= 150"))
    actual = remove_matches(docs, index.matches(), index.sampling, per_task=12)
    assert in_order(actual.collect()) == brute_force(DOCUMENTS, 30)


def test_equal_size_levels_are_compacted_and_match_later_batches(spark, tmp_path):
    rows = [(doc_id, random_text(doc_id, 99)[:400]) for doc_id in range(4)]
    rows.append((4, rows[0][1][:200] + rows[3][1][200:]))
    docs, level_sizes = docs_frame(spark, rows), []
    for doc_id in range(5):
        index = SuffixIndex(spark, tmp_path, partitions=2 + doc_id)
        index.add(docs.filter(f"doc_id = {doc_id}"))
        level_sizes.append([level.size // 400 for level in index.levels])
    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1]] and index.partitions == 2

    actual = remove_matches(docs, index.matches(since=4), index.sampling).filter(
        "doc_id = 4"
    )
    assert actual.collect() == [(4, 400, [(0, 400)], b"")]


def make_incompressible_texts(count, size):
    """Generate random texts that have no repeats and do not compress in a shuffle."""
    return [
        (doc_id, random.Random(doc_id).randbytes(size // 2).hex())
        for doc_id in range(count)
    ]


def test_new_batch_does_not_shuffle_stored_levels(spark, tmp_path):
    rows = make_incompressible_texts(40, 5000)
    index = SuffixIndex(spark, tmp_path / "it's an index", partitions=4)
    with counting_costs(spark) as initial_metrics:
        index.add(docs_frame(spark, rows))
    with counting_costs(spark) as incremental_metrics:
        index.add(docs_frame(spark, [(99, rows[7][1][:500])]))
    assert (
        0
        < incremental_metrics["shuffled_bytes"]
        < initial_metrics["shuffled_bytes"] / 20
    )
    assert {row.doc_id for row in index.matches().collect()} == {7, 99}
    assert len(list(tmp_path.glob(f"*/{index.batches[0]}/role=level/*.parquet"))) == 4
    assert not spark.catalog.listTables("default", "sparekeep_*")


def test_texts_are_shuffled_once(spark, tmp_path, cluster_like):
    rows = make_incompressible_texts(40, 5000)
    rows += [(100 + i, "ab" * 40) for i in range(20)] + [(99, rows[7][1][:80])]
    docs = docs_frame(spark, rows)
    index = SuffixIndex(spark, tmp_path, partitions=2)
    index.add(docs)
    with counting_costs(spark) as metrics:
        actual = remove_matches(
            docs, index.matches(), index.sampling, per_task=12
        ).collect()
    assert in_order(actual) == brute_force(rows)
    assert metrics["shuffled_bytes"] < 1.5 * 40 * 5000


def test_handles_unbucketed_levels_and_empty_batches(spark, tmp_path):
    docs = docs_frame(spark, DOCUMENTS)
    index = SuffixIndex(spark, tmp_path / "new", 3)
    index.add(docs.filter("doc_id > 150"))
    ((batch, size, _),), unbucketed_path = index.levels, tmp_path / "plain"
    batch_df = spark.read.parquet(str(tmp_path / "new" / batch)).drop("bucket")
    batch_df.write.parquet(str(unbucketed_path / batch), partitionBy="role")
    manifest = {
        "partitions": 3,
        "sampling": {},
        "batches": [batch],
        "levels": [[batch, size]],
    }
    (unbucketed_path / "manifests").mkdir()
    (unbucketed_path / "manifests/0000000001.json").write_text(json.dumps(manifest))

    index = SuffixIndex(spark, unbucketed_path, 3)
    for predicate in (
        "doc_id < 140",
        "doc_id IS NULL",
        "doc_id BETWEEN 140 AND 150",
        "false",
    ):
        index.add(docs.filter(predicate))
    actual = remove_matches(docs, index.matches(), index.sampling)
    assert in_order(actual.collect()) == brute_force(DOCUMENTS)


def test_each_window_contains_its_sampled_suffix():
    data = random_text(1, 2000).encode()
    suffixes = SuffixSampling().suffixes(np.array([7]), Texts.of(pa.array([data])))
    positions = zip(suffixes["key"], suffixes["place"].view(POSITION_DTYPE).tolist())
    windows = [
        (key, start + n) for key, (_, count, start) in positions for n in range(count)
    ]
    assert [offset for _, offset in windows] == list(range(len(data) - 49))
    assert all(key in data[offset : offset + 50] for key, offset in windows)
    assert len(suffixes) < len(data) / 12
