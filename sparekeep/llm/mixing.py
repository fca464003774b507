"""Mix sources to target weights by upsampling and downsampling their documents.

A null `source` is treated as a separate source. Only the small table of per-source totals is
shuffled, unless there are too many sources to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.llm.rows import lookup_by_key, uniform_hash
from sparekeep.operators.ordering import with_row_numbers, with_running_totals
from sparekeep.sources.scratch import materialize


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for a null text."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"\S+"))).cast("long")


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Sum `size`, such as a word or token count, into a `source_size` for each `source`."""
    return materialize(
        docs.groupBy("source").agg(F.zeroifnull(F.sum(size)).alias("source_size"))
    )


def with_cyclic_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `weight` by assigning `weights` round-robin in source code-point order, nulls last."""
    numbered_sources = with_row_numbers(sources, "number", [F.asc_nulls_last("source")])
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered_sources.withColumn(
        "weight", F.lit(list(map(float, weights)))[weight_index]
    ).drop("number")


def compute_repetition_rates(
    sources: DataFrame, volume: float = 1.0, max_repeats: float = 4.0
) -> DataFrame:
    """Compute the `target` size and repetition `rate` for each `(source, source_size, weight)`.

    A budget of `volume` times the total size is allocated by weight. Each target is capped at
    `max_repeats` times its source's size, and the excess is redistributed among the other sources.
    A source whose size or weight is zero or null gets a target of zero.
    """
    size = F.zeroifnull("source_size")
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    cap = F.when(weight > 0, size * float(max_repeats)).otherwise(0.0)

    # Water-filling: sources reach their caps in order of cap / weight. For each source, assume all
    # earlier ones are capped and the rest share the remaining budget. The highest resulting
    # allocation per unit of weight is the correct one.
    sum_cols = {"size": size, "weight": weight, "limit": cap}
    running_totals = with_running_totals(
        sources, sum_cols, [F.try_divide(cap, weight), "source"]
    )
    remaining_budget = F.col("overall_size") * float(volume) - (
        F.col("running_limit") - cap
    )
    remaining_weight = F.col("overall_weight") - (F.col("running_weight") - weight)
    (size_per_weight,) = (
        running_totals.filter(weight > 0)
        .agg(F.max(F.try_divide(remaining_budget, remaining_weight)))
        .first()
    )

    target = F.least(cap, weight * (size_per_weight or 0.0))
    rate = F.least(F.zeroifnull(F.try_divide(target, size)), F.lit(float(max_repeats)))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_copy_counts(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Join `rates` by source and add `copies`, the number of times each row appears in the mix.

    The rate is rounded stochastically: its integer part, plus one with probability equal to its
    fractional part. The random value is a hash of `doc_id` and `seed`, so it is the same across
    reruns and for rows with equal or null ids. A source missing from `rates` gets no copies.
    """
    keyed_rates = rates.withColumn("key", F.struct("source")).drop("source")
    docs_with_rates = lookup_by_key(
        docs, F.struct("source"), keyed_rates, spread_by="doc_id"
    )
    rate = F.zeroifnull("rate")
    has_extra_copy = uniform_hash("doc_id", F.lit(seed)) < rate - F.floor(rate)
    return docs_with_rates.withColumn(
        "copies", (F.floor(rate) + has_extra_copy.cast("int")).cast("int")
    )


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row, unchanged, the number of times given by `with_copy_counts`."""
    docs_with_counts = with_copy_counts(
        docs.select("doc_id", "source", F.struct("*").alias("row")), rates, seed
    )
    return docs_with_counts.select(
        "row", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("row.*")
