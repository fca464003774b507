import re

import pytest

from sparekeep.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    with_contamination,
)
from tests.llm.corpora import (
    docs_frame,
    in_order,
    random_text,
    contiguous_ranges,
    with_conflicting_columns,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"
PASSAGE = words(1, 30)
BENCHMARK = [
    (2, " ".join(PASSAGE)),
    (10, " ".join(PASSAGE[15:]) + " and more"),
    (3, "Short, Éclair item!"),
    (3, "seven words are fewer than a window"),
    (4, "lone"),
    (5, random_text(5, 300, vocabulary=2)),
    (6, "la " * 12),
    (None, "an item without an id"),
    (7, None),
    (8, "..."),
]
DOCUMENTS = [
    (1, random_text(2, 20) + " " + "-".join(PASSAGE).upper()),
    (2, " ".join(PASSAGE[:9] + ["break"] + PASSAGE[9:19])),
    (3, "short Éclair ITEM; short éclair item. Seven words are fewer than a window."),
    (4, " ".join(PASSAGE[:5])),
    (5, " ".join(PASSAGE[5:10])),
    (6, random_text(6, 400, vocabulary=2)),
    (7, random_text(7, 60_000) + " lone " + "la " * 500),
    (8, None),
    (9, ""),
    (None, "an item without an id"),
    (11, "lone"),
    (11, "lone"),
    (11, "alone"),
]


def brute_force(doc_id, text, window_size):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    tokens = tokenize(text)
    hits = set()
    item_ids = set()
    for item_id, item in (
        (item_id, tokenize(item)) for item_id, item in BENCHMARK if tokenize(item)
    ):
        size = min(window_size, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
        for i in range(len(tokens)):
            if tuple(tokens[i : i + size]) in ngrams:
                hits.update(range(i, i + size))
                item_ids.add(item_id)
    return (
        doc_id,
        len(tokens),
        sorted(hits),
        contiguous_ranges(hits),
        sorted(map(str, item_ids - {None})),
    )


@pytest.mark.parametrize(
    "winnowing, broadcast_bytes",
    [
        (WinnowingConfig(), 1 << 20),
        (WinnowingConfig(), 0),
        (WinnowingConfig(4, 2), 9999),
    ],
)
def test_hits_match_brute_force(spark, winnowing, broadcast_bytes):
    docs_df = with_conflicting_columns(docs_frame(spark, DOCUMENTS))
    benchmark_df = docs_frame(spark, BENCHMARK, ITEMS_SCHEMA)
    flagged_df = with_contamination(docs_df, benchmark_df, winnowing, broadcast_bytes)
    actual = flagged_df.select(
        "doc_id", "n_words", "hit_words", "hit_spans", "item_ids"
    ).collect()
    assert in_order(actual) == in_order(
        brute_force(*row, winnowing.window) for row in DOCUMENTS
    )


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = with_conflicting_columns(docs_frame(spark, DOCUMENTS))
    clean_df = drop_contaminated(docs_df, docs_frame(spark, BENCHMARK, ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    expected_df = docs_df.filter("doc_id IN (4, 5, 8, 9) OR text = 'alone'")
    assert in_order(clean_df.collect()) == in_order(expected_df.collect())


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_handles_empty_tables(spark, broadcast_bytes):
    def collect_hits(documents, items):
        docs_df = docs_frame(spark, documents)
        benchmark_df = docs_frame(spark, items, ITEMS_SCHEMA)
        flagged_df = with_contamination(
            docs_df, benchmark_df, broadcast_bytes=broadcast_bytes
        )
        return in_order(flagged_df.select("n_words", "hit_words", "item_ids").collect())

    assert collect_hits([], BENCHMARK) == []
    assert collect_hits([(1, "two words")], []) == [(2, [], [])]


def test_shuffle_join_detects_frequently_leaked_passage(spark, cluster_like):
    leaked_text = " ".join(PASSAGE[10:28])
    rows = [
        (doc_id, f"{random_text(doc_id, 15)} {leaked_text * (doc_id % 3 == 0)}")
        for doc_id in range(100, 1000)
    ]
    benchmark_df = docs_frame(spark, BENCHMARK, ITEMS_SCHEMA)
    flagged_df = with_contamination(
        docs_frame(spark, rows), benchmark_df, broadcast_bytes=0
    )
    actual = flagged_df.select(
        "doc_id", "n_words", "hit_words", "hit_spans", "item_ids"
    ).collect()
    assert in_order(actual) == in_order(brute_force(*row, 10) for row in rows)
    assert sum("2" in row.item_ids for row in actual) == 300


def test_rejects_zero_window_size():
    with pytest.raises(ValueError, match="positive"):
        WinnowingConfig(window=0)
