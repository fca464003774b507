"""Deduplicate runs of lines across a corpus, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.llm.line_suffixes import SUFFIX_KEYS, build_line_suffix_array
from sparekeep.llm.rows import (
    DOCUMENT_KEYS,
    select_document_texts,
    hint_shuffle_hash,
    positions_to_spans,
    materialize_and_clean_up,
)
from sparekeep.operators.joins import lookup_join
from sparekeep.operators.ordering import with_running_totals
from sparekeep.sources.scratch import materialize


def remove_repeated_lines(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Remove every run of at least `min_lines` lines that also starts earlier, by id and then line.

    Texts are split on line feeds, and lines are trimmed for comparison. Blank lines are always kept
    and neither count towards nor break a run. Returns each row's `doc_id`, remaining `text`,
    original `n_lines`, `n_removed`, the `removed` spans of line numbers (zero-based, end-exclusive)
    and `longest_repeat`, the length of its longest repeated run, including first occurrences, or 0
    if it has none.

    A null text stays null and has no lines. Rows with a null id are excluded from matching.
    Duplicate rows count as one document; different texts with the same id are ordered by a hash.
    """
    texts = (
        select_document_texts(docs)
        .withColumn("lines", F.split("text", "\n"))
        .drop("text")
    )
    line_hashes = F.transform(F.filter("lines", _has_content), _line_hash)
    lines = texts.filter(F.isnotnull("doc_id")).select(
        *DOCUMENT_KEYS, F.posexplode(line_hashes).alias("place", "line")
    )
    repeated_runs = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_repeated_runs(materialize(lines), min_lines)
    )

    def take_elements(positions: Column, array: Column) -> Column:
        return F.transform(positions, lambda position: array[position])

    line_numbers = F.transform("lines", lambda _, i: i)
    non_blank_numbers = F.filter(
        line_numbers, lambda i: _has_content(F.col("lines")[i])
    )
    # Passing the array as a lambda argument evaluates it once per row instead of once per lookup.
    removed_numbers = F.transform(
        F.array(non_blank_numbers),
        lambda numbers: take_elements(F.col("places"), numbers),
    )[0]
    return (
        texts.join(hint_shuffle_hash(repeated_runs), DOCUMENT_KEYS, "left")
        .withColumn("gone", F.coalesce(removed_numbers, F.array()))
        .select(
            "doc_id",
            F.array_join(
                take_elements(F.array_except(line_numbers, "gone"), F.col("lines")),
                "\n",
            ).alias("text"),
            F.zeroifnull(F.array_size("lines")).cast("long").alias("n_lines"),
            F.size("gone").cast("long").alias("n_removed"),
            positions_to_spans(F.col("gone")).alias("removed"),
            F.zeroifnull("longest_repeat").cast("long").alias("longest_repeat"),
        )
    )


def _find_repeated_runs(lines: DataFrame, min_lines: int) -> DataFrame:
    """Return each document's duplicate line positions (`places`) and its `longest_repeat`.

    Suffixes with the same first `min_lines` lines form one interval of the suffix array, within
    which the LCP never drops below `min_lines`. All but the earliest occurrence are duplicates.
    """
    interval_start_flag = (F.col("lcp") < min_lines).cast("int")
    suffixes = materialize(build_line_suffix_array(lines))
    next_lcps = (
        suffixes.filter(interval_start_flag == 0)
        .select(F.col("rank") - 1, "lcp")
        .toDF("rank", "next")
    )
    repeated_suffixes = materialize(
        suffixes.join(next_lcps, "rank", "left")
        .withColumn("repeat", F.greatest("lcp", "next"))
        .filter(F.col("repeat") >= min_lines)
    )
    intervals = materialize(
        with_running_totals(
            repeated_suffixes, {"intervals": interval_start_flag}, ["rank"]
        )
    )
    suffix_key = F.struct(*SUFFIX_KEYS)
    first_occurrences = intervals.groupBy("running_intervals").agg(
        F.min(suffix_key).alias("earliest")
    )
    prefix_positions = F.sequence("place", F.col("place") + min_lines - 1)
    duplicate_positions = F.when(suffix_key != F.col("earliest"), prefix_positions)
    return (
        lookup_join(intervals, first_occurrences, "running_intervals", spread_by="rank")
        .groupBy(DOCUMENT_KEYS)
        .agg(
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_list(duplicate_positions)))
            ).alias("places"),
            F.max("repeat").alias("longest_repeat"),
        )
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _has_content(line: Column) -> Column:
    return _trim_line(line) != ""


def _line_hash(line: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(_trim_line(line)), 1)
