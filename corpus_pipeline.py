"""Pipeline that turns raw documents into training shards.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input schema. `sf_dir` holds `documents.parquet` and `benchmark.parquet`.
Empty input produces empty output, and extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from sparekeep.llm.decontamination import drop_contaminated
from sparekeep.llm.jaccard import drop_near_duplicates
from sparekeep.llm.language import drop_unidentified, fit_language_model
from sparekeep.llm.mixing import resample_documents, word_count
from sparekeep.llm.queries import assign_shards, compute_production_rates, read_table
from sparekeep.llm.sharding import with_positions
from sparekeep.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language in the training labels."""
    return drop_unidentified(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one copy of each duplicate row."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to approach the target source mix. Copies keep their id."""
    return resample_documents(docs, compute_production_rates(docs, word_count()))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `size`, `virtual_slot`, `shard` and `position` columns."""
    return with_positions(assign_shards(docs))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
