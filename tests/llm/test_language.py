import numpy as np
import pytest

from sparekeep.llm.gru import PAD, ByteGru
from sparekeep.llm.language import (
    TrainingConfig,
    drop_unidentified,
    fit_language_model,
    with_language,
)
from tests.llm.corpora import (
    FULL_DOCS_SCHEMA,
    SYLLABLES,
    docs_frame,
    in_order,
    synthetic_language_text,
    with_conflicting_columns,
)


def make_labelled_docs(doc_ids):
    languages = [list(SYLLABLES)[doc_id % 3] for doc_id in doc_ids]
    return [
        (doc_id, synthetic_language_text(SYLLABLES[lang], doc_id, 25), lang)
        for doc_id, lang in zip(doc_ids, languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "zz"), (900, "123", "zz"), (901, "no label", None)]
    train_df = with_conflicting_columns(
        docs_frame(
            spark, make_labelled_docs(range(150)) + invalid_rows, FULL_DOCS_SCHEMA
        )
    )
    return fit_language_model(train_df, TrainingConfig(steps=80))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(weights.astype(float) for weights in ByteGru.random(3, 2, rng)))
    tokens = np.array([[1, 2], [2, 0], [0, 1], [1, PAD], [2, PAD]])
    labels = np.array([0, 1])

    def compute_loss():
        return -np.log(
            network.probabilities(tokens)[:, labels, [0, 1]][tokens != PAD]
        ).mean()

    for weights, gradients in zip(network, network.gradients(tokens, labels)):
        for index in (index for index in np.ndindex(weights.shape) if max(index) < 4):
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradients[index], abs=1e-5
            )
            weights[index] -= 1e-7


def test_padding_does_not_affect_probabilities(model):
    tokens = np.frombuffer(b"kari schung", np.uint8).astype(int)[:, None]
    padded_probs = model.network.probabilities(np.vstack([tokens, [[PAD]] * 9]))
    np.testing.assert_allclose(
        padded_probs[:11], model.network.probabilities(tokens), atol=1e-6
    )
    assert not padded_probs[11:].any()


def test_held_out_accuracy_when_languages_differ_only_in_character_order(spark, model):
    rows = with_language(
        docs_frame(spark, make_labelled_docs(range(1000, 1150)), FULL_DOCS_SCHEMA),
        model,
    ).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert all(row.lang_pred == row.lang and 0.7 < row.score <= 1 for row in rows)


def test_classifies_edge_case_texts_and_long_mixed_language_text(spark, model):
    prefix, body = (
        synthetic_language_text(SYLLABLES[lang], 1, 20_000) for lang in ("aa", "bb")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 €"),
        (None, prefix + body * 2),
        *[(5, "schungö")] * 2,
    ]
    docs_df = with_conflicting_columns(docs_frame(spark, rows))
    predictions = in_order(
        with_language(docs_df, model).select("doc_id", "lang_pred", "score").collect()
    )
    assert [lang for _, lang, _ in predictions] == [
        "bb",
        "und",
        "und",
        "und",
        "bb",
        "bb",
    ]
    assert 0.6 < predictions[0][2] < 0.8 and predictions[1][2] == 0

    identified_df = drop_unidentified(docs_df, model, min_score=0.8)
    assert identified_df.collect() == docs_df.filter("doc_id = 5").collect()


def test_training_sample_is_independent_of_partitioning(spark):
    docs_df = docs_frame(spark, make_labelled_docs(range(90)), FULL_DOCS_SCHEMA)
    config = TrainingConfig(30, steps=2)
    base_model, repartitioned_model = (
        fit_language_model(df, config) for df in (docs_df, docs_df.repartition(4))
    )
    assert all(map(np.array_equal, base_model.network, repartitioned_model.network))


def test_handles_empty_training_and_prediction_input(spark, model):
    empty_df = docs_frame(spark, [], FULL_DOCS_SCHEMA)
    docs_df = docs_frame(spark, [(1, "word"), (2, "?")])
    untrained_model = fit_language_model(empty_df)
    assert set(
        with_language(docs_df, untrained_model).select("lang_pred", "score").collect()
    ) == {("und", 0)}
    assert drop_unidentified(docs_df, untrained_model).collect() == [(1, "word")]
    assert with_language(empty_df, model).isEmpty()
    assert (
        with_language(docs_frame(spark, [(1, None)]), model).first().lang_pred == "und"
    )
