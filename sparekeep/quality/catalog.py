"""Fuzzy matching of mistyped part codes and detection of duplicate parts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.functions.numeric import total_or_zero, total
from sparekeep.functions.text import (
    normalize_code,
    normalize_description,
    null_if_empty,
)
from sparekeep.operators.components import connected_components, with_component_totals
from sparekeep.operators.frames import explode_records
from sparekeep.operators.joins import lookup_join
from sparekeep.sources.scratch import materialize

# Longer codes are split into longer segments, which keeps the cost linear in the code length.
_MAX_CODE_SEGMENTS = 32


def suggest_parts(
    sale_lines: DataFrame, parts: DataFrame, part_lines: DataFrame
) -> DataFrame:
    """Suggest a part for each sale code missing from both the dimension and the catalog extract.

    Codes are compared ignoring punctuation, case and leading zeros, and match within a Levenshtein
    distance of 1. The closest matches are counted, and the one with the lowest part id is
    suggested.
    """
    known_codes = (
        parts.select("part_code").unionByName(part_lines.select("part_code")).distinct()
    )
    orphan_codes = materialize(
        sale_lines.filter(F.col("part_code").isNotNull())
        .groupBy("part_code")
        .agg(F.count("*").alias("line_count"))
        .join(known_codes, "part_code", "anti")
        .withColumn("typed", _normalize_code("part_code"))
    )
    stored_codes = parts.groupBy(_normalize_code("part_code").alias("stored")).agg(
        F.count("*").alias("parts"), F.min("part_id").alias("part_id")
    )
    best_matches = (
        _match_within_one_edit(orphan_codes.select("typed").distinct(), stored_codes)
        .groupBy("typed", "distance")
        .agg(F.sum("parts").alias("parts"), F.min("part_id").alias("part_id"))
        .groupBy("typed")
        .agg(F.min(F.struct("distance", "parts", "part_id")).alias("nearest"))
    )
    return lookup_join(
        orphan_codes, best_matches, "typed", spread_by="part_code"
    ).select(
        F.col("part_code").alias("orphan_code"),
        "line_count",
        "nearest.distance",
        F.zeroifnull("nearest.parts").alias("candidate_count"),
        F.col("nearest.part_id").alias("suggested_part_id"),
    )


def find_duplicate_parts(parts: DataFrame) -> DataFrame:
    """Return the `group_id` and `group_size` of each catalog entry that has duplicates.

    Entries are linked if they share a normalized code or description, and each connected component
    forms a group. The `group_id` is the lowest part id in the group.
    """
    exploded_keys = explode_records(
        {"kind": "code", "text": normalize_code("part_code")},
        {"kind": "description", "text": normalize_description("description")},
    )
    match_keys = materialize(parts.select("part_id", exploded_keys).dropna())
    shared_keys = (
        match_keys.groupBy("kind", "text")
        .agg(F.min("part_id").alias("left"), F.count("*").alias("parts"))
        .filter(F.col("parts") > 1)
    )
    # Linking each entry to the lowest part id with the same key needs n edges instead of n^2.
    edges = lookup_join(
        match_keys, shared_keys, ["kind", "text"], spread_by="part_id", how="inner"
    )
    components = connected_components(edges.withColumnRenamed("part_id", "right"))
    aggregates = F.min("node").alias("group_id"), F.count("*").alias("group_size")
    return with_component_totals(components, "node", *aggregates).withColumnRenamed(
        "node", "part_id"
    )


def duplicate_part_groups(parts: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the output of `find_duplicate_parts` with the revenue per part and per group."""
    part_revenue = sales.groupBy("part_id").agg(F.sum("line_total").alias("part_value"))
    duplicates = find_duplicate_parts(parts).join(part_revenue, "part_id", "left")
    duplicates = materialize(
        duplicates.withColumn("part_value", total_or_zero("part_value"))
    )
    group_revenue = duplicates.groupBy("group_id").agg(
        total("part_value").alias("group_value")
    )
    return lookup_join(duplicates, group_revenue, "group_id", "part_id").select(
        *duplicates.columns, "group_value"
    )


def _normalize_code(code_col: str) -> Column:
    return null_if_empty(F.ltrim(normalize_code(code_col), F.lit("0")))


def _match_within_one_edit(
    input_codes: DataFrame, stored_codes: DataFrame
) -> DataFrame:
    """Return all pairs of a `typed` and a `stored` code with a Levenshtein `distance` of 0 or 1.

    A single edit changes one segment of a stored code and leaves its prefix and suffix intact, so
    these serve as the blocking key for the join. For codes of typical length a segment is one
    character, so a block holds at most as many stored codes as there are letters and digits.
    """
    length = F.length("typed")
    possible_lengths = F.sequence(F.greatest(length - 1, F.lit(1)), length + 1)
    input_codes = input_codes.withColumn("length", F.explode(possible_lengths))
    stored_codes = stored_codes.withColumn("length", F.length("stored"))
    return (
        _with_segment_blocking_keys(input_codes, "typed")
        .join(_with_segment_blocking_keys(stored_codes, "stored"), "surroundings")
        .drop("surroundings")
        .distinct()
        .withColumn("distance", F.levenshtein("typed", "stored", threshold=1))
        .filter(F.col("distance") >= 0)
    )


def _with_segment_blocking_keys(codes: DataFrame, code_col: str) -> DataFrame:
    """Explode each code into one row per segment, keyed by a hash of the prefix and suffix.

    Segment boundaries are those of a stored code of the given `length`.
    """
    length, start = F.col("length"), F.col("start")
    segment_size = F.ceil(length / _MAX_CODE_SEGMENTS).cast("int")
    blocking_key = F.xxhash64(
        length,
        start,
        F.left(code_col, start),
        F.right(code_col, length - start - segment_size),
    )
    return (
        codes.withColumn(
            "start", F.explode(F.sequence(F.lit(0), length - 1, segment_size))
        )
        .withColumn("surroundings", blocking_key)
        .drop("length", "start")
    )
