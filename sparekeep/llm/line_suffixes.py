"""Build a suffix array over sequences of line ids by prefix doubling (Manber and Myers, 1993).

A line that occurs only once cannot be part of a repeat. Such lines are discarded first (Dementiev
et al., 2008), which splits their documents into segments; a suffix runs to its segment's `end`.

Pass k gives each suffix a lexicographic `name`, an integer that sorts like its first 2^k lines,
derived from the names of the two halves. A segment is excluded from later passes once the order of
all its suffixes is resolved.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.llm.rows import DOCUMENT_KEYS
from sparekeep.operators.frames import union_by_name
from sparekeep.operators.joins import lookup_join
from sparekeep.operators.ordering import with_row_numbers
from sparekeep.sources.scratch import materialize

SUFFIX_KEYS = [*DOCUMENT_KEYS, "place"]


def build_line_suffix_array(lines: DataFrame) -> DataFrame:
    """Return each suffix's one-based `rank` and its `lcp` with the suffix ranked before it.

    `lcp` is the length of the longest common prefix, in lines. `lines` must have the document key,
    a consecutive position `place` and a non-negative `line` id. Duplicate rows count once.
    """
    levels = [_materialize_level(_split_into_segments(lines), 1)]
    while not (unresolved_segments := levels[-1].filter("open")).isEmpty():
        levels.append(
            _materialize_level(_rank_name_pairs(unresolved_segments), 1 << len(levels))
        )

    # Names from different passes aren't comparable, but the arrays of each suffix's names are.
    resolved = union_by_name(
        level.filter("NOT open").select(*SUFFIX_KEYS, "end", "names")
        for level in levels
    )
    ranked = with_row_numbers(
        resolved, "rank", [F.col("names")[0], "names", *SUFFIX_KEYS]
    )
    suffix = F.struct(*SUFFIX_KEYS, "end", "names")
    adjacent_pairs = ranked.select("rank", suffix.alias("one")).join(
        ranked.select((F.col("rank") + 1).alias("rank"), suffix.alias("other")),
        "rank",
        "left",
    )
    return _with_lcp(adjacent_pairs, levels).select(
        *[f"one.{key}" for key in SUFFIX_KEYS], "rank", "lcp"
    )


def _split_into_segments(lines: DataFrame) -> DataFrame:
    repeated_ids = materialize(
        lines.groupBy("line").count().filter("count > 1").select("line")
    )
    repeated_lines = (
        lookup_join(lines, repeated_ids, "line", "doc_id", "semi")
        .repartition(*DOCUMENT_KEYS)
        .distinct()
    )
    doc_window = Window.partitionBy(DOCUMENT_KEYS).orderBy("place")
    return repeated_lines.withColumn(
        "gaps", F.col("place") - F.row_number().over(doc_window)
    ).select(
        *SUFFIX_KEYS,
        (F.max("place").over(Window.partitionBy(*DOCUMENT_KEYS, "gaps")) + 1).alias(
            "end"
        ),
        F.col("line").alias("name"),
        F.array("line").alias("names"),
        F.lit(True).alias("shared"),
    )


def _materialize_level(suffixes: DataFrame, prefix_length: int) -> DataFrame:
    """Materialize the names covering `prefix_length` lines, each with the name that follows it.

    `following` is -1 past the end of the segment.
    """
    segment_window = Window.partitionBy(*DOCUMENT_KEYS, "end").orderBy("place")
    unbounded_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_unresolved = F.col("shared") & (F.col("end") - F.col("place") > prefix_length)
    next_name = F.lead("name", prefix_length, -1).over(segment_window)
    has_unresolved = F.max(is_unresolved).over(unbounded_window)
    return materialize(
        suffixes.withColumns({"following": next_name, "open": has_unresolved})
    )


def _rank_name_pairs(suffixes: DataFrame) -> DataFrame:
    """Assign ordered names to distinct `(name, following)` pairs, so duplicates are sorted once."""
    pair_cols = ["name", "following"]
    pairs = (
        suffixes.groupBy(pair_cols)
        .agg((F.count("*") > 1).alias("shared"))
        .orderBy(pair_cols)
    )
    pairs = materialize(pairs.withColumn("doubled", F.monotonically_increasing_id()))
    return lookup_join(
        suffixes.drop("shared"), pairs, pair_cols, "doc_id", "inner"
    ).select(
        *SUFFIX_KEYS,
        "end",
        F.col("doubled").alias("name"),
        F.array_append("names", F.col("doubled")).alias("names"),
        "shared",
    )


def _with_lcp(adjacent_pairs: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Add `lcp`, the longest common prefix length of the suffixes `one` and `other`.

    The last pass in which their names match gives the highest bit. If the LCP could be longer, each
    lower bit is found by comparing that pass's names just after the prefix known to be equal.
    """

    def suffix_length(side: str) -> Column:
        return F.col(f"{side}.end") - F.col(f"{side}.place")

    max_lcp = F.least(suffix_length("one"), suffix_length("other"))
    name_matches = F.filter(
        F.zip_with("one.names", "other.names", F.equal_null), lambda is_equal: is_equal
    )
    lower_bounds = materialize(
        adjacent_pairs.withColumn("passes", F.zeroifnull(F.array_size(name_matches)))
        .withColumn("lcp", F.least(F.expr("(1 << passes) >> 1"), max_lcp))
        .withColumn("doubtful", (F.col("passes") > 1) & (F.col("lcp") < max_lcp))
        .withColumns(
            {side: F.col(side).dropFields("names") for side in ("one", "other")}
        )
    )
    unresolved = lower_bounds.filter("doubtful")
    (max_passes,) = unresolved.agg(F.max("passes")).first()
    for bit in reversed(range((max_passes or 1) - 1)):
        for side in ("one", "other"):
            join_keys = {key: F.col(side)[key] for key in DOCUMENT_KEYS}
            join_keys["place"] = F.col(side)["place"] + F.col("lcp")
            level_names = levels[bit].select(
                *SUFFIX_KEYS, F.col("name").alias(f"{side}_name")
            )
            unresolved = unresolved.withColumns(join_keys).join(
                level_names, SUFFIX_KEYS, "left"
            )
        increment = F.when(
            F.col("one_name") == F.col("other_name"), 1 << bit
        ).otherwise(0)
        unresolved = unresolved.withColumn(
            "lcp", F.least(F.col("lcp") + increment, max_lcp)
        )
        unresolved = unresolved.select(*lower_bounds.columns)
    return lower_bounds.filter("NOT doubtful").unionByName(unresolved)
