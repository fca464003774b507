"""Queries that run the operators with production settings on a folder of `<table>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparekeep.llm import mixing
from sparekeep.llm.decontamination import with_contamination
from sparekeep.llm.jaccard import find_near_duplicate_groups
from sparekeep.llm.language import fit_language_model, with_language
from sparekeep.llm.line_runs import remove_repeated_lines
from sparekeep.llm.neighbours import find_nearest_neighbours
from sparekeep.llm.repeats import remove_repeats
from sparekeep.llm.sharding import ShardMap, with_positions
from sparekeep.llm.token_counts import TokenCountCache
from sparekeep.llm.vocabulary import Vocabulary
from sparekeep.sources.scratch import materialize, create_scratch_folder

NUM_SHARDS = 8
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def compute_production_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute source rates with cyclic weights 3, 1, 2, a 150% corpus budget and a 2-epoch cap."""
    sources = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(docs, size), (3, 1, 2)
    )
    return mixing.compute_repetition_rates(sources, volume=1.5, max_repeats=2)


def assign_shards(docs: DataFrame) -> DataFrame:
    """Assign rows to `NUM_SHARDS` shards using a new shard map in scratch space."""
    shard_map = ShardMap(docs.sparkSession, create_scratch_folder(docs.sparkSession))
    shard_map.rebalance(docs, NUM_SHARDS)
    return shard_map.assign(docs)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of eight size-balanced shards, with its position as `slot`."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    sharded_df = assign_shards(read_table(spark, folder, "documents"))
    manifest = materialize(
        sharded_df.select("doc_id", "size", checksum, "shard", "virtual_slot")
    )
    return with_positions(manifest).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, count=20
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's byte-level BPE tokens and flag counts above `CONTEXT_TOKENS`."""
    cache = TokenCountCache(spark, create_scratch_folder(spark))
    docs = read_table(spark, folder, "documents")
    counts = cache.count(docs, Vocabulary.read("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Remove single lines and sequences of lines that occur earlier in the corpus."""
    return remove_repeated_lines(
        read_table(spark, folder, "documents"), min_lines=1
    ).select(
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        "longest_repeat",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in an earlier document."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix, including repeats."""
    docs = read_table(spark, folder, "documents")
    sizes_df = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    return mixing.with_copy_counts(
        sizes_df, compute_production_rates(sizes_df, F.col("size"))
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", is_held_out)
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")
