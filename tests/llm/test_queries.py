"""Test the named corpus queries on the sample tables against reference implementations."""

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from sparekeep.llm import queries
from sparekeep.sql import load_sql
from tests.llm import test_repeats
from tests.llm.corpora import docs_frame, in_order, random_text


@pytest.fixture(scope="module")
def documents(shop_folder):
    return (
        pd.read_parquet(f"{shop_folder}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


@pytest.fixture
def run(spark, shop_folder):
    return (
        lambda query: query(spark, shop_folder)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicates]
)
def test_query_matches_reference_sql(spark, shop_folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{shop_folder}/{name}.parquet").create_view(name)
        expected = connection.sql(load_sql(query.__name__))
        actual = query(spark, shop_folder)
        assert actual.columns == expected.columns
        assert in_order(actual.collect()) == in_order(expected.fetchall())


def test_shards_are_balanced_with_contiguous_slots(run, documents):
    actual = run(queries.balanced_shards)
    encoded = documents.text.str.encode("utf-8")
    assert list(actual["size"]) == [len(text) + 1 for text in encoded]
    assert list(actual.text_crc32) == list(map(zlib.crc32, encoded))
    shards = actual.groupby("shard")
    assert list(shards["size"].sum()) == pytest.approx(
        [actual["size"].sum() / 8] * 8, rel=0.01
    )
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards.slot)


def test_embedding_neighbours_meet_recall_target(spark, shop_folder):
    vectors = pd.read_parquet(f"{shop_folder}/embeddings.parquet")
    matrix = pd.DataFrame(np.stack(vectors.embedding).astype(float), vectors.vec_id)
    actual = (
        queries.embedding_neighbours(spark, shop_folder).toPandas().groupby("query_id")
    )
    assert set(actual.groups) == {vec_id for vec_id in matrix.index if vec_id % 20 == 0}
    recalls = []
    for query_id, rows in actual:
        scores = (matrix @ matrix.loc[query_id]).drop(query_id)
        assert list(rows.score) == pytest.approx(list(scores[rows.vec_id]), abs=1e-14)
        recalls.append(scores.nlargest(20).index.isin(rows.vec_id).mean())
    assert np.mean(recalls) >= 0.9


def test_token_counts_match_reference_tokenizer(run, documents):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = list(
        map(len, tokenizer.encode_batch(list(documents.text), add_special_tokens=False))
    )
    actual = run(queries.token_counts)
    assert list(actual.n_tokens) == expected
    assert list(actual.over_limit) == [count > 512 for count in expected]


def test_line_deduplication_keeps_first_occurrence(run, documents):
    seen, expected = set(), []
    for lines in documents.text.str.split("\n"):
        retained_lines = []
        for line in lines:
            trimmed = line.strip(" \t\r")
            if not trimmed or trimmed not in seen:
                retained_lines.append(line)
            seen.add(trimmed)
        expected.append(("\n".join(retained_lines), len(lines) - len(retained_lines)))
    actual = run(queries.line_deduplication)
    assert list(zip(actual.text, actual.n_removed)) == expected


def test_duplicate_lines_are_removed_regardless_of_context(spark, tmp_path):
    # All of this text is synthetic test data.
    passage = random_text(1, 60)
    full_text = random_text(2, 20)
    notice = "All rights reserved."
    texts = [
        f"a\n{passage}\nb",
        f"c\n{passage}\nd",
        full_text,
        full_text,
        f"e\n{notice}",
        f"{notice}\nf",
    ]
    docs_frame(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert in_order(queries.line_deduplication(spark, str(tmp_path)).collect()) == [
        (0, texts[0], 3, 0, 0, 1),
        (1, "c\nd", 3, 1, 1, 1),
        (2, full_text, 1, 0, 0, 1),
        (3, "", 1, 1, 1, 1),
        (4, texts[4], 2, 0, 0, 1),
        (5, "f", 2, 1, 1, 1),
    ]


def test_repeated_passages_match_brute_force(spark, shop_folder, documents):
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in test_repeats.brute_force(
            documents.text.items()
        )
    ]
    assert in_order(queries.repeated_passages(spark, shop_folder).collect()) == expected


def test_source_mix_is_within_tolerance_of_targets(run, documents):
    actual = run(queries.source_mix)
    assert list(actual["size"]) == [
        len(text.encode().split()) for text in documents.text
    ]
    assert (actual.taken <= 2 * actual["size"]).all()
    sources = actual.groupby("source")
    assert sources.target.first().sum() == pytest.approx(1.5 * actual["size"].sum())
    for _, rows in sources:
        assert abs(rows.taken.sum() - rows.target.iloc[0]) <= 2 * np.linalg.norm(
            rows["size"]
        )


def test_language_prediction_accuracy_on_held_out_documents(run, documents):
    actual = run(queries.predicted_languages)
    assert list(actual.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in actual.index
    ]
    assert (actual.lang_pred == documents.lang)[actual.held_out].mean() >= 0.98
