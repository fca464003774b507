"""Category prediction for new catalog codes, trained on existing part descriptions.

Most words in a description (brands, sides, materials) are uninformative, and with naive Bayes
their sampling noise can outweigh the one informative word. This model instead weights each word's
vote by its category purity. The model is stored as a DataFrame, so it scales to any vocabulary.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.functions.numeric import safe_divide
from sparekeep.functions.text import normalize_label
from sparekeep.operators.frames import keep_first
from sparekeep.operators.joins import lookup_join
from sparekeep.sources.scratch import materialize

# Raising a word's gain to this power down-weights words that are spread over many categories.
_VOTE_EXPONENT = 3


def predict_categories(parts: DataFrame, part_lines: DataFrame) -> DataFrame:
    """Predict a category from the description of each new part code that has one.

    Descriptions with no known words fall back to the most frequent category. `given_category` is
    the extract's label, included for comparison only; it is not a model input.
    """
    examples = parts.select(
        normalize_label("category").alias("name"), "description"
    ).dropna()
    category_counts = materialize(
        examples.groupBy("name").agg(F.count("*").alias("size"))
    )
    votes = materialize(_fit_word_votes(examples, category_counts))
    default_category = category_counts.agg(_argmax_name("size")).scalar()
    new_part_words = materialize(
        keep_first(part_lines.filter(F.isnotnull("part_code")), "part_code", "line_no")
        .join(parts, "part_code", "anti")
        .filter(F.isnotnull("description"))
        .select(
            "part_code",
            normalize_label("category").alias("given_category"),
            _explode_words("description"),
        )
    )
    return (
        lookup_join(new_part_words, votes, "word", spread_by="part_code")
        .groupBy("part_code", "given_category", "name")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("part_code", "given_category")
        .agg(
            F.coalesce(_argmax_name("votes"), default_category).alias(
                "predicted_category"
            )
        )
    )


def _fit_word_votes(examples: DataFrame, category_counts: DataFrame) -> DataFrame:
    """Compute a `vote` weight for each positively associated `word` and category `name`.

    Only the share above the category's base rate counts; otherwise every uninformative word would
    vote for the largest category.
    """
    # Add 1 to the denominator so that a word seen only once doesn't get a probability of 1.
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    word_shares = (
        examples.select("name", _explode_words("description"))
        .groupBy("word", "name")
        .count()
        .withColumn("share", share)
    )
    base_rates = category_counts.withColumn(
        "base_rate", F.col("size") / category_counts.agg(F.sum("size")).scalar()
    )
    gain = safe_divide(F.col("share") - F.col("base_rate"), 1 - F.col("base_rate"))
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    vote = F.pow(gain, _VOTE_EXPONENT).cast("decimal(12,11)")
    return (
        lookup_join(word_shares, base_rates, "name", spread_by="word")
        .filter(gain > 0)
        .select("word", "name", vote.alias("vote"))
    )


def _explode_words(text_col: str) -> Column:
    # Uppercasing first also case-folds letters such as the German sharp s, which becomes "SS".
    words = F.regexp_extract_all(F.lower(F.upper(text_col)), F.lit(r"\p{L}+"), 0)
    return F.explode_outer(F.array_distinct(words)).alias("word")


def _argmax_name(score_col: str) -> Column:
    """Return an aggregate for the `name` with the highest score, breaking ties alphabetically."""
    return F.min_by(
        "name", F.when(F.isnotnull("name"), F.struct(-F.col(score_col), "name"))
    )
