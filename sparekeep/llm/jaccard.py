"""An exact Jaccard self-join by prefix filtering under multiple global orders (Rong et al., 2013).

Two sets that meet the similarity threshold share a prefix token under every token order. Candidate
pairs come from an inverted index on the first order and must also share a token under each other
order before their full sets are fetched and compared. Texts that only share a long passage pass
every prefix filter, so a bitmap filter with a few bits per shingle is also applied before the fetch
(Sandes, Teodoro and Melo, 2020).

Words are split on ASCII whitespace, with A-Z lowercased. Documents with identical sets are
deduplicated into one `node` up front. A text that is null or has no words has an empty set and
matches nothing. Rows with a null id also match nothing. Rows that share an id are each compared
using their own text.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.llm.components import find_connected_components
from sparekeep.llm.rows import (
    DOCUMENT_KEYS,
    document_key,
    select_document_texts,
    hint_shuffle_hash,
    one_row_per,
    materialize_and_clean_up,
)
from sparekeep.llm.shingles import (
    ShinglingConfig,
    symmetric_difference_lower_bound,
    with_prefixes,
    with_shingles,
)
from sparekeep.operators.components import with_component_totals
from sparekeep.operators.joins import lookup_join
from sparekeep.operators.tasks import get_shuffle_partitions
from sparekeep.sources.scratch import materialize

# Each token's posting list is self-joined in tiles of about this many postings per side.
_TILE = 512


class JaccardJoin:
    """A Jaccard self-join. The constructor indexes `docs` in scratch space for methods to query."""

    def __init__(
        self, docs: DataFrame, shingling: ShinglingConfig = ShinglingConfig()
    ) -> None:
        self._shingling = shingling
        self._texts = select_document_texts(docs)
        prefixed = with_prefixes(self._texts, shingling).drop("text")
        self._rows = materialize(
            prefixed.withColumn("node", F.monotonically_increasing_id())
        )
        self._sets = materialize(
            self._rows.filter(F.isnotnull("doc_id") & (F.col("size") > 0))
            .groupBy("digest")
            .agg(F.min("node").alias("node"), F.min("doc_id").alias("first_id"))
        )
        self._postings = materialize(self._shared_postings())

    def members(self) -> DataFrame:
        """Return each row's `doc_id` and `first_id`, the smallest id with an identical set."""
        return self._per_row(self._sets, "first_id").select("doc_id", "first_id")

    def links(self) -> DataFrame:
        """Return `left_id`, `right_id` and `jaccard` for all matching sets, keyed by `first_id`.

        A large group of near-duplicates has quadratically many edges; `components` avoids
        computing them all.
        """
        self_labelled_postings = self._postings.withColumn("label", F.col("node"))
        edges = self._verified(self._pairs_across(self_labelled_postings))
        for side in ("left", "right"):
            ids = self._sets.select("node", "first_id").toDF(side, f"{side}_id")
            edges = edges.join(ids, side)
        return edges.select(
            F.least("left_id", "right_id").alias("left_id"),
            F.greatest("left_id", "right_id").alias("right_id"),
            "jaccard",
        )

    def components(self) -> DataFrame:
        """Return each row's document key, `n_shingles` and `component_id` (smallest reachable id).

        Every set containing a token is first compared with one pivot set for that token, which
        connects a group of near-duplicates in linear work. All candidate pairs that are still in
        different components are then verified.
        """
        posting = F.struct("node", "size", "rest")
        pivot_posting = F.max_by(
            posting, F.struct(F.col("rest") / F.col("size"), -F.col("node"))
        )
        pivots = materialize(
            self._postings.groupBy("token").agg(pivot_posting.alias("one"))
        )
        non_pivots = lookup_join(
            self._postings, pivots, "token", "node", "inner"
        ).filter("node != one.node")
        non_pivots = materialize(non_pivots)
        labels = find_connected_components(
            self._verified(non_pivots.withColumn("other", posting))
        )

        labelled = non_pivots.drop("one").join(labels, "node", "left")
        labelled = materialize(
            labelled.withColumn("label", F.coalesce("component", "node"))
        )
        cross_component_edges = self._verified(self._pairs_across(labelled)).select(
            "left", "right"
        )
        if not cross_component_edges.isEmpty():
            labels = find_connected_components(
                cross_component_edges.union(labels.select("node", "component"))
            )

        connected_sets = materialize(
            labels.join(self._sets.select("node", "first_id"), "node")
        )
        min_ids = with_component_totals(
            connected_sets, "node", F.min("first_id").alias("smallest")
        )
        set_components = self._sets.join(
            min_ids.drop("first_id"), "node", "left"
        ).withColumn("component_id", F.coalesce("smallest", "first_id"))
        return self._per_row(materialize(set_components), "component_id")

    def _per_row(self, sets: DataFrame, name: str) -> DataFrame:
        """Join column `name` from `sets` onto every row; excluded rows get their own id."""
        rows = self._rows.select(
            *DOCUMENT_KEYS, F.col("size").alias("n_shingles"), "digest"
        )
        value = F.when(F.isnotnull("doc_id"), F.coalesce(name, "doc_id"))
        joined = lookup_join(
            rows, sets.select("digest", name), "digest", spread_by="doc_id"
        )
        return joined.withColumn(name, value).drop("digest")

    def _shared_postings(self) -> DataFrame:
        """Return the postings of prefix tokens that occur in more than one set.

        `rest` is the number of tokens in the set from that token onwards.
        """
        postings = (
            self._rows.join(hint_shuffle_hash(self._sets), "node", "semi")
            .select("node", "size", F.posexplode("prefix_0").alias("place", "token"))
            .select(
                "token", "node", "size", (F.col("size") - F.col("place")).alias("rest")
            )
        )
        # Counting `size` keeps both branches on the same columns, so they reuse the shuffle above.
        shared_tokens = (
            postings.groupBy("token")
            .agg(F.count("size").alias("sets"))
            .filter("sets > 1")
        )
        # Nothing downstream needs partitioning by token, so Spark can split skewed partitions.
        return postings.join(shared_tokens, "token", "semi")

    def _pairs_across(self, postings: DataFrame) -> DataFrame:
        """Return pairs of postings `one` and `other` with the same token and different labels.

        Postings with a token's most frequent label appear on only one side of the join, so they are
        never paired with each other.
        """
        total_count = F.sum("count")
        max_count = F.max("count")
        token_grids = (
            postings.groupBy("token", "label")
            .count()
            .groupBy("token")
            .agg(
                F.max_by("label", F.struct("count", "label")).alias("commonest"),
                F.ceil((total_count - max_count) / _TILE).alias("rows"),
                F.ceil(total_count / _TILE).alias("columns"),
            )
            .filter(F.col("rows") > 0)
        )
        multi_label_postings = materialize(
            postings.join(materialize(token_grids), "token")
        )

        def assign_tiles(
            df: DataFrame, name: str, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            return df.select(
                "token",
                F.pmod(F.xxhash64("node"), F.col(f"{hash_axis}s")).alias(hash_axis),
                F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)).alias(
                    replicate_axis
                ),
                F.struct("node", "size", "rest", "label", "commonest").alias(name),
            ).repartition(
                get_shuffle_partitions(df.sparkSession), "token", "row", "column"
            )

        return (
            assign_tiles(
                multi_label_postings.filter("label != commonest"),
                "one",
                "row",
                "column",
            )
            .join(
                assign_tiles(multi_label_postings, "other", "column", "row"),
                ["token", "row", "column"],
            )
            .filter("other.label = other.commonest OR one.label < other.label")
        )

    def _verified(self, posting_pairs: DataFrame) -> DataFrame:
        """Verify same-token postings `one` and `other`; return edges `(left, right, jaccard)`."""
        # At the first token two sets share, the smaller `rest` is an upper bound on their overlap.
        positional_filter = self._reaches(F.least("one.rest", "other.rest"))
        candidates = materialize(
            posting_pairs.filter(positional_filter)
            .select(
                F.least("one.node", "other.node").alias("left"),
                F.greatest("one.node", "other.node").alias("right"),
            )
            .distinct()
        )

        prefix_cols = [f"prefix_{order}" for order in range(1, self._shingling.orders)]
        prefix_filters = [
            F.arrays_overlap(f"one.{name}", f"other.{name}") for name in prefix_cols
        ]
        min_difference = symmetric_difference_lower_bound(
            F.col("one.parity"), F.col("other.parity")
        )
        bitmap_filter = self._reaches(
            (F.col("one.size") + F.col("other.size") - min_difference) / 2
        )
        filtered_pairs = materialize(
            _with_both_ends(
                candidates, self._rows.select("node", "size", "parity", *prefix_cols)
            )
            .filter(reduce(and_, [*prefix_filters, bitmap_filter]))
            .select("left", "right")
        )

        candidate_docs = self._rows.join(
            _get_distinct_nodes(filtered_pairs), "node", "semi"
        ).select("node", "size", *DOCUMENT_KEYS)
        texts = self._texts.join(
            hint_shuffle_hash(materialize(candidate_docs)), DOCUMENT_KEYS
        )
        sets = with_shingles(one_row_per(texts, DOCUMENT_KEYS), self._shingling)
        overlap = F.size(F.array_intersect("one.shingles", "other.shingles")).cast(
            "long"
        )
        jaccard = overlap / (F.col("one.size") + F.col("other.size") - overlap)
        return materialize(
            _with_both_ends(
                filtered_pairs, materialize(sets.select("node", "size", "shingles"))
            )
            .filter(self._reaches(overlap))
            .select("left", "right", jaccard.alias("jaccard"))
        )

    def _reaches(self, overlap: Column) -> Column:
        """Check whether `one` and `other` meet the threshold, given `overlap` shared tokens."""
        union_size = F.col("one.size") + F.col("other.size") - overlap
        return overlap * 100 >= union_size * self._shingling.percent


def find_near_duplicate_groups(
    docs: DataFrame, shingling: ShinglingConfig = ShinglingConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`; see `JaccardJoin.components`."""
    return _compute_components(docs, shingling).drop("variant")


def drop_near_duplicates(
    docs: DataFrame, shingling: ShinglingConfig = ShinglingConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. Duplicate rows are kept once."""
    duplicates = _compute_components(docs, shingling).filter("component_id != doc_id")
    duplicates = duplicates.select(F.struct(*DOCUMENT_KEYS).alias("document"))
    keyed_docs = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    retained_docs = keyed_docs.join(hint_shuffle_hash(duplicates), "document", "anti")
    return one_row_per(retained_docs, ["document"]).select("row.*")


def _compute_components(docs: DataFrame, shingling: ShinglingConfig) -> DataFrame:
    return materialize_and_clean_up(
        docs.sparkSession, lambda: JaccardJoin(docs, shingling).components()
    )


def _get_distinct_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("left", "right")).alias("node")).distinct()


def _with_both_ends(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the `nodes` rows for `left` and `right` onto `pairs` as structs `one` and `other`."""
    node_structs = nodes.select("node", F.struct(*nodes.drop("node").columns))
    pairs = lookup_join(
        hint_shuffle_hash(pairs),
        node_structs.toDF("left", "one"),
        "left",
        "right",
        "inner",
    )
    # This is the last join in its step, so Spark can split its skewed partitions.
    return pairs.join(hint_shuffle_hash(node_structs.toDF("right", "other")), "right")
