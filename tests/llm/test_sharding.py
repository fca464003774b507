from collections import Counter, defaultdict

import pytest

from sparekeep.errors import SourceError
from sparekeep.llm.sharding import ShardMap, rebalance_slots, with_positions
from tests.llm.corpora import (
    docs_frame,
    in_order,
    random_text,
    with_conflicting_columns,
)

DOCUMENTS = [
    (doc_id, random_text(doc_id % 1900, 5 + doc_id % 1900 % 40))
    for doc_id in range(2000)
]


def shard_totals(rows):
    totals = Counter()
    for row in rows:
        totals[row.shard] += row.size
    return totals


def assert_shards_balanced(rows, num_shards):
    totals = shard_totals(rows)
    assert set(totals) == set(range(num_shards))
    assert max(totals.values()) < 1.02 * min(totals.values())


def test_adding_shard_rebalances_and_preserves_old_versions(spark, tmp_path):
    docs = docs_frame(spark, DOCUMENTS)
    shard_map = ShardMap(spark, tmp_path)
    assert (shard_map.rebalance(docs, 8), shard_map.rebalance(docs, 9)) == (1, 2)

    reopened = ShardMap(spark, tmp_path, slots=7)
    before, after = (
        sorted(reopened.assign(docs, version).collect()) for version in (1, None)
    )
    assert_shards_balanced(before, 8)
    assert_shards_balanced(after, 9)
    assert len({(row.text, row.shard) for row in after}) == len(
        {row.text for row in after}
    )
    moved = shard_totals(
        new for old, new in zip(before, after) if old.shard != new.shard
    )
    assert moved.total() < 1.05 * shard_totals(after)[8]
    assert reopened.history().count() == 2 * 4096


def test_large_duplicate_group_is_split_across_shards(spark, tmp_path):
    duplicates = [(doc_id, random_text(1, 30)) for doc_id in range(5000, 6000)]
    docs = docs_frame(spark, DOCUMENTS + duplicates)
    shard_map = ShardMap(spark, tmp_path)
    shard_map.rebalance(docs, 8)
    assert_shards_balanced(shard_map.assign(docs).collect(), 8)
    assert shard_map.history().filter("split").count() == 1


def test_positions_are_contiguous_with_edge_case_rows(spark, tmp_path, cluster_like):
    edge_cases = [(None, None), (None, ""), (1, "é"), (1, "é"), (2, "long " * 200_000)]
    docs = with_conflicting_columns(docs_frame(spark, DOCUMENTS[3:300] + edge_cases))
    shard_map = ShardMap(spark, tmp_path)
    shard_map.rebalance(docs, 3)
    rows = with_positions(shard_map.assign(docs), runs=4).collect()

    by_shard = defaultdict(list)
    for row in rows:
        by_shard[row.shard].append(row.position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in by_shard.values()
    )
    assert len(rows) == 302 and {(row.key, row["values"]) for row in rows} == {
        ("kept", "kept")
    }
    sizes = in_order((row.doc_id, row.size) for row in rows)[:5]
    assert sizes == [(None, 1), (None, 1), (1, 3), (1, 3), (2, 1_000_001)]


def test_positions_are_independent_of_runs_per_shard(spark, tmp_path):
    docs = docs_frame(spark, DOCUMENTS)
    shard_map = ShardMap(spark, tmp_path)
    shard_map.rebalance(docs, 3)
    sharded = shard_map.assign(docs)
    baseline, *results = (
        in_order(with_positions(sharded, runs).collect()) for runs in (1, 7, None)
    )
    assert results == [baseline, baseline]


def test_null_ids_are_numbered_without_partition_skew(spark, tmp_path, cluster_like):
    docs = docs_frame(spark, [(None, text) for _, text in DOCUMENTS])
    shard_map = ShardMap(spark, tmp_path)
    shard_map.rebalance(docs, 1)
    numbered = with_positions(shard_map.assign(docs))
    positions, partition_ids = zip(
        *numbered.selectExpr("position", "spark_partition_id()").collect()
    )
    assert sorted(positions) == list(range(len(DOCUMENTS)))
    assert max(Counter(partition_ids).values()) < len(DOCUMENTS) / 3


def test_with_positions_shuffles_texts_once_without_broadcast(
    spark, tmp_path, cluster_like, capsys
):
    docs = docs_frame(spark, DOCUMENTS)
    shard_map = ShardMap(spark, tmp_path)
    shard_map.rebalance(docs, 3)
    with_positions(shard_map.assign(docs)).explain()
    # Expect one exchange for the texts and one for the offsets.
    assert capsys.readouterr().out.count("Exchange") == 2


def test_empty_input_produces_shard_map(spark, tmp_path):
    docs = docs_frame(spark, [])
    shard_map = ShardMap(spark, tmp_path, slots=16)
    with pytest.raises(SourceError, match="no version"):
        shard_map.assign(docs)
    shard_map.rebalance(docs, 4)
    assert with_positions(shard_map.assign(docs)).isEmpty()
    assert Counter(row.shard for row in shard_map.history().collect()) == dict.fromkeys(
        range(4), 4
    )


def test_removing_shard_moves_only_its_slots():
    assert rebalance_slots([4, 4, 2, 2], [0, 1, 2, 2], shards=2, tolerance=0) == [
        0,
        1,
        0,
        1,
    ]
