import pytest

import corpus_pipeline
from sparekeep.sources.scratch import materialize
from tests.llm.corpora import (
    FULL_DOCS_SCHEMA,
    SYLLABLES,
    docs_frame,
    synthetic_language_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = synthetic_language_text(SYLLABLES["aa"], -1, 14)
CLEAN_DOCS = [
    (
        doc_id,
        synthetic_language_text(SYLLABLES[lang], doc_id, 120),
        lang,
        [None, "x", "y"][doc_id % 3],
    )
    for doc_id, lang in enumerate(["aa", "bb"] * 20, 2)
]
DIRTY_DOCS = [
    CLEAN_DOCS[0],
    (100, None, None, None),
    (101, "12 34", "aa", "x"),
    (102, CLEAN_DOCS[1][1], "bb", "x"),
    (103, CLEAN_DOCS[2][1] + " kari", None, "x"),
    (
        104,
        synthetic_language_text(SYLLABLES["aa"], 104, 30_000) + " " + BENCHMARK_ITEM,
        "aa",
        "y",
    ),
    (None, synthetic_language_text(SYLLABLES["bb"], 105, 50), "bb", "y"),
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = docs_frame(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_outputs_expected_documents(spark, folder):
    docs_df = with_conflicting_columns(
        docs_frame(spark, CLEAN_DOCS + DIRTY_DOCS, FULL_DOCS_SCHEMA)
    )
    input_columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, folder))
        ids_by_stage[name] = sorted(row.doc_id or 0 for row in docs_df.collect())

    clean_ids = [0, *range(2, 42)]
    assert ids_by_stage["language_id"] == sorted([*clean_ids, 2, 102, 103, 104])
    assert ids_by_stage["near_duplicates"] == [*clean_ids, 104]
    assert ids_by_stage["decontamination"] == clean_ids
    assert (
        set(ids_by_stage["mixing"]) <= set(clean_ids)
        and 55 < len(ids_by_stage["mixing"]) < 68
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert {row.shard for row in docs_df.collect()} == set(range(8))
    assert {row.key for row in docs_df.collect()} == {"kept"}


def test_handles_empty_input(spark, folder):
    docs_frame(spark, [], FULL_DOCS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
