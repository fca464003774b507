"""Test the generic operators against brute-force results, using the query plans for large data."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from sparekeep import schemas
from sparekeep.errors import SourceError
from sparekeep.operators.components import connected_components
from sparekeep.operators.frames import conform_to_schema, keep_first, map_columns
from sparekeep.operators.itemsets import frequent_pairs, frequent_itemsets
from sparekeep.operators.joins import lookup_join
from sparekeep.operators.ordering import (
    with_next_value,
    with_row_numbers,
    with_running_totals,
)
from sparekeep.operators.pareto import classify_abc
from tests.support.frames import frame, collect_sorted

pytestmark = pytest.mark.usefixtures("cluster_like")

HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
skewed_pairs_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "cold", None]), st.integers(-3, 9)),
    min_size=20,
)


def create_grouped_df(spark, pairs):
    rows = [(row_id, *pair) for row_id, pair in enumerate(pairs)]
    return frame(spark, "id long, grp string, value long", rows)


def rank_values_by_group(pairs):
    """Return `(ids, values)` for each group, sorted by value in descending order."""
    groups = defaultdict(list)
    for row_id, (group, value) in sorted(enumerate(pairs), key=lambda row: -row[1][1]):
        groups[group].append((row_id, value))
    return [tuple(zip(*members)) for members in groups.values()]


@HYPOTHESIS_SETTINGS
@given(pairs=skewed_pairs_strategy)
def test_classify_abc_matches_sequential_ranking(spark, pairs):
    expected = []
    for ids, values in rank_values_by_group(pairs):
        for rank, (row_id, running_total) in enumerate(zip(ids, accumulate(values)), 1):
            share = Fraction(100 * running_total, sum(values)) if sum(values) else 100
            abc_class = "A" if share <= 80 else "B" if share <= 95 else "C"
            expected.append((row_id, rank, f"{running_total}.00", abc_class))
    ranked_df = classify_abc(create_grouped_df(spark, pairs), "value", "id", by=["grp"])
    assert collect_sorted(
        ranked_df, "id", "value_rank", "running_value", "abc_class"
    ) == sorted(expected)


@HYPOTHESIS_SETTINGS
@given(pairs=skewed_pairs_strategy)
def test_next_value_crosses_partitions_but_not_groups(spark, pairs):
    expected = [
        row for ids, _ in rank_values_by_group(pairs) for row in following(sorted(ids))
    ]
    result_df = with_next_value(
        create_grouped_df(spark, pairs), "id", ["id"], by=["grp"]
    )
    assert collect_sorted(result_df, "id", "next_id") == sorted(expected)


def following(ids):
    return zip(ids, [*ids[1:], None])


def test_row_numbers_are_consecutive_from_offset(spark):
    df = spark.range(0, 30_000, 3).repartition(7)
    numbered_df = with_row_numbers(df, "key", [F.desc("id")], after=2**40)
    assert (
        numbered_df.filter(F.col("key") == 2**40 + 10_000 - F.col("id") / 3).count()
        == 10_000
    )


def max_partition_share(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_running_totals_distribute_tied_values_across_partitions(spark):
    df = spark.range(5000).withColumn("value", F.lit(2))
    totals_df = with_running_totals(df, {"value": F.col("value")}, ["value", "id"])
    assert (
        totals_df.filter(F.col("running_value") == 2 * (F.col("id") + 1)).count()
        == 5000
    )
    assert max_partition_share(totals_df) < 0.5


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_regular_join(spark, how):
    df = spark.range(600).selectExpr(
        "id", "elt(id % 3 + 1, '7', NULL, string(id)) AS key"
    )
    lookup_df = spark.range(300).selectExpr("string(id) AS key", "-id AS value")
    assert collect_sorted(
        lookup_join(df, lookup_df, "key", "id", how)
    ) == collect_sorted(df.join(lookup_df, "key", how))


def test_lookup_join_distributes_hot_key_with_mismatched_key_types(spark):
    df = spark.range(6000).selectExpr("id", "if(id % 10 > 0, 7, id) AS key")
    lookup_df = spark.range(6000).selectExpr("int(id) AS key")
    joined_df = lookup_join(df, lookup_df, "key", "id", "inner")
    assert joined_df.count() == 6000
    assert max_partition_share(joined_df) < 0.5


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = [(node, node + 1) for node in range(150)]
    star = [(5000, leaf) for leaf in range(1000, 1200)]
    edges_df = frame(
        spark, "left long, right long", [*chain, *star, (-1, -1), (-2, -3), (-3, -2)]
    )
    nodes_by_component = defaultdict(set)
    for node, component in (
        connected_components(edges_df).select("node", "component").collect()
    ):
        nodes_by_component[component].add(node)
    expected = [{-3, -2}, {-1}, set(range(151)), {5000, *range(1000, 1200)}]
    assert sorted(nodes_by_component.values(), key=min) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("narrow", [3, 100])
def test_frequent_itemsets_match_brute_force(spark, narrow):
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(14), rng.choice([1, 2, 3, 3, 5, 9]))) for _ in range(40)
    ]
    baskets.append(list(range(20)))
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    basket_items_df = frame(spark, "basket long, item long", rows)

    def brute_force_itemsets(*sizes):
        counts = Counter(
            subset
            for items in baskets
            for size in sizes
            for subset in combinations(items, size)
        )
        return sorted(
            (list(items), count) for items, count in counts.items() if count >= 3
        )

    pairs_df = frequent_pairs(basket_items_df, 3, narrow)
    assert collect_sorted(
        pairs_df, F.array("left", "right"), "count"
    ) == brute_force_itemsets(2)
    assert collect_sorted(
        frequent_itemsets(basket_items_df, 3, 4, narrow)
    ) == brute_force_itemsets(3, 4)


def test_frequent_pairs_counts_large_baskets_without_enumerating_pairs(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    basket_items_df = large_baskets_df.union(
        frame(spark, "basket long, item long", [(2, 5), (2, 99_999)])
    )
    assert collect_sorted(frequent_pairs(basket_items_df, 3)) == [(5, 99_999, 3)]


def test_keep_first_preserves_entire_row_including_nulls(spark):
    df = frame(
        spark, "code string, line long, note string", [("a", 2, "late"), ("a", 1, None)]
    )
    assert collect_sorted(keep_first(df, "code", "line")) == [("a", 1, None)]


def test_map_columns_matches_by_exact_name(spark):
    raw_df = frame(
        spark, "line_no long, `CÓD. PEÇA` string, OBS string", [(1, "", "x"), (2, " ")]
    )
    mapped_df = map_columns(raw_df, {"CÓD. PEÇA": "code"}, ["code", "note"])
    assert collect_sorted(mapped_df) == [(1, None, None), (2, " ", None)]
    with pytest.raises(SourceError, match="CODE"):
        map_columns(raw_df, {"CODE": "code"}, ["code"])
    with pytest.raises(ValueError, match="misspelt"):
        map_columns(raw_df, {"OBS": "misspelt"}, ["code"])


def test_conform_to_schema_rounds_decimals_and_enforces_not_null(spark):
    schema = schemas.table_schema(required=["id"], id=schemas.LONG, cost=schemas.AMOUNT)
    df = frame(
        spark,
        "cost decimal(9,3), extra int, id int",
        [("-1.005", 0, 1), ("2", 0, None)],
    )
    assert collect_sorted(conform_to_schema(df.dropna(), schema)) == [(1, "-1.01")]
    with pytest.raises(SparkRuntimeException, match="id must not be null"):
        conform_to_schema(df, schema).collect()
