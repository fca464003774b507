from collections import Counter

import pytest

from sparekeep.llm import mixing
from tests.llm.corpora import docs_frame, in_order, with_conflicting_columns

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
SOURCE_WEIGHTS_SCHEMA = "source string, source_size long, weight double"


def compute_targets(spark, sources, **settings):
    rates_df = mixing.compute_repetition_rates(
        docs_frame(spark, sources, SOURCE_WEIGHTS_SCHEMA), **settings
    )
    return {row.source: row.target for row in rates_df.collect()}


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With a budget of 1500, `a` is capped in the first round and `b` in the second, leaving 880
    # for the other two non-empty sources.
    sources = [
        ("a", 60, 3),
        ("b", 250, 2),
        ("c", 390, 1),
        (None, 300, 1),
        ("empty", 0, 5),
    ]
    expected = {"a": 120, "b": 500, "c": 440, None: 440, "empty": 0}
    assert compute_targets(spark, sources, volume=1.5, max_repeats=2) == pytest.approx(
        expected
    )


def test_caps_excess_volume_and_excludes_zero_or_null_weights(spark):
    sources = [("a", 10, 1), ("b", 30, 1), ("unwanted", 50, 0), ("unknown", 10, None)]
    expected = {"a": 20, "b": 60, "unwanted": 0, "unknown": 0}
    assert compute_targets(spark, sources, volume=3, max_repeats=2) == expected


def test_weights_cycle_in_code_point_order(spark):
    sources = ["b", None, "src10", "B", "\U0001f600", "src2", "～"]
    docs_df = docs_frame(
        spark,
        [(1, "one word \t two\x0b", source) for source in sources],
        SOURCE_DOCS_SCHEMA,
    )
    weighted_df = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(docs_df, mixing.word_count()), (3, 1, 2)
    )
    expected_order = ["B", "b", "src10", "src2", "～", "\U0001f600", None]
    assert set(weighted_df.collect()) == set(
        zip(expected_order, [2] * 7, [3, 1, 2, 3, 1, 2, 3])
    )


def test_resampling_matches_rates_and_is_deterministic(spark, cluster_like):
    sources = [None, "thin", "whole", "unlisted"]
    rows = [(doc_id, "x", sources[doc_id % 4]) for doc_id in range(8000)]
    docs_df = with_conflicting_columns(docs_frame(spark, rows, SOURCE_DOCS_SCHEMA))
    rates_df = docs_frame(
        spark, zip(sources, [1.5, 0.25, 2]), "source string, rate double"
    )
    resampled_df = mixing.resample_documents(docs_df, rates_df)
    assert resampled_df.columns == docs_df.columns

    sampled_rows = resampled_df.collect()
    expected = {None: 3000, "thin": 500, "whole": 4000}
    assert dict(Counter(row.source for row in sampled_rows)) == pytest.approx(
        expected, abs=70
    )
    copy_counts = Counter((row.source, row.doc_id) for row in sampled_rows)
    distinct_counts = {(source, count) for (source, _), count in copy_counts.items()}
    assert distinct_counts == {(None, 1), (None, 2), ("thin", 1), ("whole", 2)}
    assert {row.rate for row in sampled_rows} == {"kept"}
    assert in_order(
        mixing.resample_documents(docs_df.repartition(5), rates_df).collect()
    ) == in_order(sampled_rows)
    assert in_order(
        mixing.resample_documents(docs_df, rates_df, seed=1).collect()
    ) != in_order(sampled_rows)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [
            (None, None, "a"),
            (1, "", "a"),
            (2, "x " * 99_999, "a"),
            *[(3, "y", None)] * 2,
        ],
    ],
)
def test_resamples_edge_case_rows_and_empty_input(spark, rows):
    docs_df = docs_frame(spark, rows, SOURCE_DOCS_SCHEMA)
    sources_df = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(docs_df, mixing.word_count()), [1]
    )
    rates_df = mixing.compute_repetition_rates(sources_df, volume=2, max_repeats=2)
    assert in_order(mixing.resample_documents(docs_df, rates_df).collect()) == in_order(
        rows * 2
    )
