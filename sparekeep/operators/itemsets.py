"""Frequent itemset mining with exact counts, for baskets of any size.

Enumerating every pair in a huge basket is infeasible and unnecessary. If two items share at least
`min_count` baskets, each can defer its `min_count` - 1 widest baskets and the pair is still found
in the narrowest basket they share (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
Deferred baskets are then probed only for candidate pairs found elsewhere, so counts stay exact.

`basket_items_df` must contain distinct `(basket, item)` rows, and is scanned several times.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.operators.components import symmetrize_edges
from sparekeep.operators.frames import union_by_name
from sparekeep.operators.joins import lookup_join
from sparekeep.sources.scratch import materialize

# Up to this many items, self-joining a basket is cheaper than probing it later.
MAX_NARROW_BASKET_SIZE = 128

_PAIR_COLUMNS = ["left", "right", "left_support", "right_support"]


def frequent_pairs(
    basket_items_df: DataFrame, min_count: int, narrow: int = MAX_NARROW_BASKET_SIZE
) -> DataFrame:
    """Return `(left, right, count)` for pairs `left` < `right` in at least `min_count` baskets."""
    return frequent_pairs_with_support(
        basket_items_df, min_count, narrow=narrow
    ).select("left", "right", "count")


def frequent_pairs_with_support(
    basket_items_df: DataFrame,
    min_count: int,
    min_share_pct: int = 0,
    narrow: int = MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Return the `frequent_pairs` found in at least `min_share_pct` percent of each item's baskets.

    Each item's basket count is included as `left_support` or `right_support`.
    """
    pairs_df = _count_frequent_itemsets(
        _candidate_cooccurrences(basket_items_df, min_count, narrow, min_share_pct),
        _PAIR_COLUMNS,
        min_count,
    )
    return pairs_df.filter(_meets_min_share(F.col("count"), min_share_pct))


def frequent_itemsets(
    basket_items_df: DataFrame,
    min_count: int,
    max_size: int,
    narrow: int = MAX_NARROW_BASKET_SIZE,
) -> DataFrame:
    """Return `(items, count)` for sets of 3 to `max_size` items in at least `min_count` baskets.

    Candidates grow one item at a time by joining two frequent itemsets from the same basket that
    differ only in their last item. They are pruned unless those last items form a frequent pair.
    """
    if max_size < 3:
        raise ValueError(f"max_size must be at least 3, got {max_size}")
    pair_cols = ["left", "right"]
    cooccurrences_df = materialize(
        _candidate_cooccurrences(basket_items_df, min_count, narrow).select(
            "basket", *pair_cols
        )
    )
    pairs_df = materialize(
        _count_frequent_itemsets(cooccurrences_df, pair_cols, min_count)
    )
    item_cols = ["item_1", "item_2"]
    occurrences_df = lookup_join(
        cooccurrences_df,
        _orient_pairs_by_degree(pairs_df),
        pair_cols,
        "basket",
        how="inner",
    )

    level_dfs = []
    while len(item_cols) < max_size:
        *prefix_cols, last_col = item_cols
        suffixes_df = materialize(
            occurrences_df.select("basket", *prefix_cols, F.col(last_col).alias("item"))
        )
        joined_df = _join_item_pairs_tiled(
            suffixes_df, ["basket", *prefix_cols], narrow
        )
        item_cols = [*item_cols, f"item_{len(item_cols) + 1}"]
        candidates_df = joined_df.join(pairs_df, pair_cols, "semi")
        extended_df = materialize(
            candidates_df.select("basket", *prefix_cols, *pair_cols).toDF(
                "basket", *item_cols
            )
        )
        frequent_df = _count_frequent_itemsets(extended_df, item_cols, min_count)
        if len(item_cols) < max_size:
            frequent_df = materialize(frequent_df)
            occurrences_df = lookup_join(
                extended_df, frequent_df, item_cols, "basket", how="semi"
            )
        level_dfs.append(
            frequent_df.select(
                F.sort_array(F.array(*item_cols)).alias("items"), "count"
            )
        )
    return union_by_name(level_dfs)


def _meets_min_share(basket_count: Column, min_share_pct: int) -> Column:
    return (
        basket_count * 100
        >= F.greatest("left_support", "right_support") * min_share_pct
    )


def _count_frequent_itemsets(
    occurrences_df: DataFrame, item_cols: list[str], min_count: int
) -> DataFrame:
    return occurrences_df.groupBy(item_cols).count().filter(F.col("count") >= min_count)


def _orient_pairs_by_degree(pairs_df: DataFrame) -> DataFrame:
    """Add each pair's lower-degree item as `item_1` and the other as `item_2`.

    Itemsets are extended from `item_1`, so this avoids enumerating combinations of a high-degree
    item's neighbors.
    """
    degrees_df = symmetrize_edges(pairs_df).groupBy("node").count()
    pairs_df = lookup_join(
        pairs_df, degrees_df.toDF("left", "left_degree"), "left", spread_by="right"
    )
    pairs_df = lookup_join(
        pairs_df, degrees_df.toDF("right", "right_degree"), "right", spread_by="left"
    )
    left, right = F.col("left"), F.col("right")
    is_ordered = F.col("left_degree") <= F.col("right_degree")
    return materialize(
        pairs_df.select(
            left,
            right,
            F.when(is_ordered, left).otherwise(right).alias("item_1"),
            F.when(is_ordered, right).otherwise(left).alias("item_2"),
        )
    )


def _candidate_cooccurrences(
    basket_items_df: DataFrame, min_count: int, narrow: int, min_share_pct: int = 0
) -> DataFrame:
    """Return a row per basket and pair, complete for every pair that can meet both thresholds.

    A pair's count cannot exceed the support of its rarer item. Infrequent items are therefore
    pruned before the self-join, and a very common item is paired only with those of similar support.
    """
    supports_df = basket_items_df.groupBy("item").agg(F.count("*").alias("support"))
    supports_df = materialize(supports_df.filter(F.col("support") >= min_count))
    basket_items_df = materialize(
        lookup_join(
            basket_items_df, supports_df, "item", spread_by="basket", how="inner"
        )
    )
    can_meet_min_share = _meets_min_share(
        F.least("left_support", "right_support"), min_share_pct
    )

    widths_df = basket_items_df.groupBy("basket").agg(F.count("*").alias("width"))
    wide_baskets_df = materialize(widths_df.filter(F.col("width") > narrow))
    if wide_baskets_df.isEmpty():
        return _join_item_pairs(basket_items_df, basket_items_df, ["basket"]).filter(
            can_meet_min_share
        )

    narrow_items_df = lookup_join(
        basket_items_df, wide_baskets_df, "basket", spread_by="item", how="anti"
    )
    wide_items_df = materialize(
        lookup_join(
            basket_items_df, wide_baskets_df, "basket", spread_by="item", how="inner"
        )
    )
    # Spark applies this rank limit before the shuffle, so a hot item shuffles only a few rows.
    widest_first = Window.partitionBy("item").orderBy(F.desc("width"), "basket")
    ranked_df = wide_items_df.withColumn("rank", F.row_number().over(widest_first))
    deferred_df = materialize(
        ranked_df.filter(F.col("rank") < min_count).select("basket", "item")
    )
    prefix_df = materialize(
        wide_items_df.drop("width").join(deferred_df, ["basket", "item"], "anti")
    )

    cooccurrences_df = _join_item_pairs(narrow_items_df, narrow_items_df, ["basket"])
    cooccurrences_df = cooccurrences_df.unionByName(
        _join_item_pairs_tiled(prefix_df, ["basket"], narrow)
    )
    cooccurrences_df = materialize(cooccurrences_df.filter(can_meet_min_share))
    return cooccurrences_df.unionByName(
        _recover_deferred_cooccurrences(
            cooccurrences_df, deferred_df, wide_items_df, min_count
        )
    )


def _join_item_pairs(
    left_df: DataFrame, right_df: DataFrame, on: list[str]
) -> DataFrame:
    left_df = left_df.withColumnsRenamed({"item": "left", "support": "left_support"})
    right_df = right_df.withColumnsRenamed(
        {"item": "right", "support": "right_support"}
    )
    return left_df.join(right_df, on).filter(F.col("left") < F.col("right"))


def _join_item_pairs_tiled(
    items_df: DataFrame, on: list[str], tile_size: int
) -> DataFrame:
    """Self-join each group's items, splitting large groups into square tiles to avoid skew."""
    large_groups_df = items_df.groupBy(on).agg(
        F.ceil(F.count("*") / tile_size).alias("bands")
    )
    large_groups_df = materialize(large_groups_df.filter(F.col("bands") > 1))
    num_bands = F.coalesce("bands", F.lit(1))
    banded_df = lookup_join(items_df, large_groups_df, on, spread_by="item").select(
        *items_df.columns,
        F.pmod(F.xxhash64("item"), num_bands),
        F.explode(F.sequence(F.lit(0), num_bands - 1)),
    )
    left_df = banded_df.toDF(*items_df.columns, "row", "column")
    right_df = banded_df.toDF(*items_df.columns, "column", "row")
    return _join_item_pairs(left_df, right_df, [*on, "row", "column"]).drop(
        "row", "column"
    )


def _recover_deferred_cooccurrences(
    cooccurrences_df: DataFrame,
    deferred_df: DataFrame,
    wide_items_df: DataFrame,
    min_count: int,
) -> DataFrame:
    """Find the candidate pairs' co-occurrences in baskets that either item deferred."""
    deferred_by_item_df = deferred_df.groupBy("item").agg(F.collect_list("basket"))
    pairs_df = materialize(cooccurrences_df.groupBy(_PAIR_COLUMNS).count())
    pairs_df = lookup_join(
        pairs_df,
        deferred_by_item_df.toDF("left", "left_held"),
        "left",
        "right",
        how="inner",
    )
    pairs_df = lookup_join(
        pairs_df,
        deferred_by_item_df.toDF("right", "right_held"),
        "right",
        "left",
        how="inner",
    )
    deferred_baskets = F.array_union("left_held", "right_held")
    probes_df = pairs_df.filter(
        F.col("count") + F.size(deferred_baskets) >= min_count
    ).select(F.explode(deferred_baskets).alias("basket"), *_PAIR_COLUMNS)
    for side in ("left", "right"):
        probes_df = probes_df.join(
            wide_items_df.withColumnRenamed("item", side), ["basket", side], "semi"
        )
    return probes_df
