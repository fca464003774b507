"""Language identification using per-byte GRU predictions, mean-pooled over each text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparekeep.llm.arrays import concat_ranges
from sparekeep.llm.gru import PAD, ByteGru, train
from sparekeep.llm.rows import uniform_hash
from sparekeep.llm.texts import Texts, with_text_results
from sparekeep.operators.joins import lookup_join
from sparekeep.sources.scratch import materialize

UNDETERMINED = "und"

# Texts are split into consecutive windows and processed in batches, so a long text needs no more
# memory or sequential steps than many short ones.
_WINDOW_BYTES = 256
_WINDOWS_PER_BATCH = 640

_EXCERPT_CHARACTERS = 512


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the network.

    Training uses one excerpt from each of at most `max_examples` documents, sampled by hash with an
    equal quota per language. Each step draws `batch` slices of `piece_bytes` from the excerpts.
    """

    max_examples: int = 8000
    hidden: int = 16
    steps: int = 200
    batch: int = 64
    piece_bytes: int = 64
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """The sorted `languages` and trained `network`; empty and None without training data."""

    languages: tuple[str, ...] = ()
    network: ByteGru | None = None

    def predict(self, texts: Texts) -> dict[str, object]:
        if self.network is None:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        lengths = np.diff(texts.offsets)
        window_counts = -(-lengths // _WINDOW_BYTES)
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            texts.offsets[text_indices]
            + concat_ranges(0, window_counts) * _WINDOW_BYTES
        )
        prob_sums = np.zeros((len(texts), len(self.languages)))
        for batch in np.array_split(
            np.arange(len(text_indices)), len(text_indices) // _WINDOWS_PER_BATCH + 1
        ):
            byte_ids = _encode_windows(
                texts, text_indices[batch], starts[batch], _WINDOW_BYTES
            )
            np.add.at(
                prob_sums,
                text_indices[batch],
                self.network.probabilities(byte_ids).sum(axis=0).T,
            )
        return {
            "lang_pred": [self.languages[label] for label in prob_sums.argmax(axis=1)],
            "score": np.minimum(prob_sums.max(axis=1) / np.maximum(lengths, 1), 1.0),
        }


def fit_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and a `text` that contains a letter.

    The result is deterministic for the same rows, regardless of partitioning.
    """
    examples = _sample_excerpts(labelled_docs, config).toArrow()
    if not len(examples):
        return LanguageModel()
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    texts = Texts.of(examples["excerpt"])
    max_offsets = np.maximum(np.diff(texts.offsets) - config.piece_bytes, 0)
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))
    rng = np.random.default_rng(config.seed)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            text_indices = rng.choice(len(texts), config.batch, p=sampling_probs)
            starts = texts.offsets[text_indices] + rng.integers(
                max_offsets[text_indices] + 1
            )
            yield _encode_windows(
                texts, text_indices, starts, config.piece_bytes
            ), labels[text_indices]

    network = ByteGru.random(config.hidden, len(languages), rng)
    train(
        network,
        generate_batches(),
        np.linspace(config.learning_rate, 0, config.steps, False),
    )
    return LanguageModel(tuple(languages), network)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score`, the language's mean probability over all bytes of the text.

    Uses only the `text` column and requires no shuffle. Ties go to the language that sorts first.
    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    is untrained.
    """
    predictions = with_text_results(
        docs, model.predict, "lang_pred string, score double"
    )
    return predictions.withColumns(
        {
            "lang_pred": F.when(_has_letter(), F.col("lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(_has_letter(), F.col("score")).otherwise(0.0),
        }
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows whose language score is at least `min_score`, unchanged.

    The default threshold keeps a text that is evenly split between two languages. With an untrained
    model, only texts without letters are dropped.
    """
    if model.network is None:
        return docs.filter(_has_letter())
    scored_docs = with_language(docs.select("text", F.struct("*").alias("row")), model)
    return scored_docs.filter(_has_letter() & (F.col("score") >= min_score)).select(
        "row.*"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_excerpts(labelled_docs: DataFrame, config: TrainingConfig) -> DataFrame:
    labelled_docs = labelled_docs.select("doc_id", "text", "lang").filter(
        F.isnotnull("lang")
    )
    lang_counts = materialize(labelled_docs.groupBy("lang").count())
    quota = config.max_examples / max(lang_counts.count(), 1)
    row_hash = uniform_hash("doc_id", "text", F.lit(config.seed))
    # A row's uniform hash times its language's row count approximates its rank in that language.
    rank = row_hash * F.col("count")
    max_offset = F.greatest(F.length("text") - _EXCERPT_CHARACTERS, F.lit(0))
    excerpt = F.substring(
        "text", F.pmod(F.hash("text"), max_offset + 1) + 1, _EXCERPT_CHARACTERS
    )
    return (
        lookup_join(labelled_docs, lang_counts, "lang", spread_by="doc_id", how="inner")
        .filter(rank < quota)
        .filter(_has_letter())
        .select(rank.alias("rank"), "lang", excerpt.alias("excerpt"))
        .orderBy("rank", "lang", "excerpt")
        .limit(config.max_examples)
    )


def _encode_windows(
    texts: Texts, text_indices: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return one column of `window_size` bytes per start, padded past the end of its text."""
    positions = starts + np.arange(window_size)[:, None]
    byte_ids = texts.data.take(positions, mode="clip").astype(np.intp)
    byte_ids[positions >= texts.offsets[text_indices + 1]] = PAD
    return byte_ids
