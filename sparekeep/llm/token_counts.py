"""Token counts cached by content digest, so that each text is encoded only once per tokenizer."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparekeep.llm.rows import lookup_by_key, one_row_per
from sparekeep.llm.texts import Texts, limit_arrow_batches
from sparekeep.llm.vocabulary import Vocabulary
from sparekeep.sources.location import Location
from sparekeep.sources.scratch import materialize
from sparekeep.sources.table import Table


class TokenCountCache:
    """Token counts keyed by tokenizer version and content digest, stored under `folder`.

    Null text is treated as empty. No other normalisation is applied, since it would change counts.
    Appends are atomic, so an interrupted job can safely be rerun.
    """

    def __init__(self, spark: SparkSession, folder: str | Location) -> None:
        schema = StructType.fromDDL("tokenizer string, digest binary, n_tokens long")
        self._table = Table(spark, folder, schema)

    def entries(self) -> DataFrame:
        return self._table.read()

    def count(self, docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Return `doc_id`, `n_bytes` and `n_tokens` for every row, adding new texts to the cache.

        Null or empty text has zero bytes and zero tokens. Duplicate rows and rows with a null ID
        are counted like any other.
        """
        n_bytes = F.zeroifnull(F.octet_length("text")).cast("long")
        doc_digests = materialize(
            docs.select("doc_id", n_bytes.alias("n_bytes"), _content_digest())
        )
        misses = materialize(
            doc_digests.groupBy("digest")
            .agg(F.min(_join_salt()).alias("copy"))
            .join(self._counts(vocabulary), "digest", "anti")
        )
        if not misses.isEmpty():
            self._table.append(_encode(docs, misses, vocabulary))
        counts = self._counts(vocabulary).withColumnRenamed("digest", "key")
        return lookup_by_key(
            doc_digests, F.col("digest"), counts, spread_by="doc_id"
        ).drop("digest")

    def _counts(self, vocabulary: Vocabulary) -> DataFrame:
        return (
            self.entries()
            .filter(F.col("tokenizer") == vocabulary.version())
            .drop("tokenizer")
        )


def _content_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")


def _join_salt() -> Column:
    """Return a join key salt that distinguishes duplicates of a text and spreads them across tasks."""
    return F.xxhash64("doc_id")


def _encode(docs: DataFrame, misses: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the texts for the `(digest, copy)` pairs in `misses` and return new cache entries."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = vocabulary.counter()
        for batch in batches:
            counts = counter(Texts.of(batch["text"]))
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    limit_arrow_batches(docs.sparkSession)
    return (
        docs.select(_content_digest(), _join_salt().alias("copy"), "text")
        .join(misses, misses.columns, "semi")
        .transform(one_row_per, misses.columns)
        .mapInArrow(count_tokens, "digest binary, n_tokens long")
        .withColumn("tokenizer", F.lit(vocabulary.version()))
    )
