import itertools
import random

import pytest

from sparekeep.llm import jaccard
from sparekeep.llm.components import find_connected_components
from sparekeep.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from sparekeep.llm.shingles import ShinglingConfig
from tests.llm.corpora import (
    docs_frame,
    in_order,
    random_text,
    with_conflicting_columns,
    words,
)


def make_near_duplicate_texts():
    """Generate texts by editing earlier ones, so many pairs are near the similarity threshold."""
    rng = random.Random(3)
    texts = [words(seed, 30 + 12 * seed) for seed in range(6)]
    for _ in range(250):
        tokens = list(rng.choice(texts))
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 2)] = words(
            pos, rng.randint(0, 2), vocabulary=3
        )
        texts.append(tokens)
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts), 100))


LONG_TEXT = random_text(9, 60_000)
DOCUMENTS = make_near_duplicate_texts() + [
    (1, None),
    (2, " \n"),
    (3, " \n"),
    (4, "Few words É"),
    (5, "few\tWORDS  É"),
    (6, "few words é"),
    (7, "a b c d e f g h"),
    (8, "a b c d e f g h i"),
    (8, "a b c d e f g h i"),
    (8, "another text under the same id"),
    (9, "a b c d e f g"),
    (None, "a b c d e f g h"),
    (10, LONG_TEXT),
    (11, LONG_TEXT[:300_000]),
    (12, LONG_TEXT[:200_000]),
]


def shingles(text, size):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - size + 1, bool(tokens)))
    return frozenset(tuple(tokens[i : i + size]) for i in starts)


def brute_force(shingling):
    rows = [(doc_id, shingles(text, shingling.words)) for doc_id, text in DOCUMENTS]
    min_ids = {}
    for doc_id, shingle_set in sorted(
        row for row in rows if row[0] is not None and row[1]
    ):
        min_ids.setdefault(shingle_set, doc_id)
    similar_pairs = [
        (left, right)
        for left, right in itertools.combinations(min_ids, 2)
        if 100 * len(left & right)
        >= shingling.percent * (len(left) + len(right) - len(left & right))
    ]
    clusters = {shingle_set: {shingle_set} for shingle_set in min_ids}
    for left, right in similar_pairs:
        merged = clusters[left] | clusters[right]
        clusters.update(dict.fromkeys(merged, merged))
    components = [
        (
            doc_id,
            len(shingle_set),
            doc_id
            and min(map(min_ids.get, clusters.get(shingle_set, [])), default=doc_id),
        )
        for doc_id, shingle_set in rows
    ]
    links = [
        (min_ids[left], min_ids[right], len(left & right) / len(left | right))
        for left, right in similar_pairs
    ]
    members = [
        (doc_id, doc_id and min_ids.get(shingle_set, doc_id))
        for doc_id, shingle_set in rows
    ]
    return map(in_order, (components, links, members))


@pytest.mark.parametrize(
    "shingling", [ShinglingConfig(), ShinglingConfig(2, 90, orders=1, sketch_bits=8)]
)
def test_jaccard_join_matches_brute_force(spark, shingling, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE", 4)
    expected_components, expected_links, expected_members = brute_force(shingling)
    join = JaccardJoin(
        with_conflicting_columns(docs_frame(spark, DOCUMENTS)), shingling
    )
    assert in_order(join.components().drop("variant").collect()) == expected_components
    assert in_order(join.links().collect()) == expected_links
    assert in_order(join.members().collect()) == expected_members


def test_candidate_pairs_scale_linearly_for_large_near_duplicate_cluster(
    spark, monkeypatch, cluster_like
):
    base_tokens, pair_counts = words(1, 150), []
    variants = (
        base_tokens[: n % 150] + [f"edit{n}"] + base_tokens[n % 150 + 1 :]
        for n in range(600)
    )
    rows = [
        *enumerate(map(" ".join, variants), 5),
        (None, "x"),
        (1, None),
        *[(2, "twice")] * 2,
    ]
    real_with_both_ends = jaccard._with_both_ends

    def spy_with_both_ends(pairs_df, nodes_df):
        pair_counts.append(pairs_df.count())
        return real_with_both_ends(pairs_df, nodes_df)

    monkeypatch.setattr(jaccard, "_with_both_ends", spy_with_both_ends)
    docs_df = with_conflicting_columns(docs_frame(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_df = docs_df.filter("doc_id IS NULL OR doc_id <= 5").distinct()
    assert in_order(deduplicated_df.collect()) == in_order(expected_df.collect())
    assert max(pair_counts) < 20 * 600


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(docs_frame(spark, [])).collect() == []


@pytest.mark.parametrize("edges_per_task", [1000, 30])
def test_connected_components_are_independent_of_partitioning(spark, edges_per_task):
    nodes = random.Random(1).sample(range(100), 40)
    chain_edges = list(zip(nodes, nodes[1:]))
    star_edges = [(500, leaf) for leaf in range(200, 210)]
    edges_df = docs_frame(spark, chain_edges + star_edges, "left long, right long")
    component_ids = dict(find_connected_components(edges_df, edges_per_task).collect())
    assert len(component_ids) == 51 and len(set(component_ids.values())) == 2
    assert {
        node for node in component_ids if component_ids[node] == component_ids[nodes[0]]
    } == set(nodes)
