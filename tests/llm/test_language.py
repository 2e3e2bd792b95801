"""Test language identification: gradient checks, held-out accuracy and edge cases."""

from __future__ import annotations

import numpy as np
import pytest

from tests.comparing import to_pandas_df
from tests.llm.building import (
    LATIN_SYLLABLES,
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    with_extra_columns,
)
from tsquality.llm.byte_network import ByteNetwork
from tsquality.llm.language import (
    LanguageSettings,
    identify_language,
    train_language_model,
)
from tsquality.llm.queries import language_predictions

# Three synthetic languages. Two share an alphabet and can only be distinguished by character order.
SYLLABLES = {
    "open": LATIN_SYLLABLES,
    "doubled": tuple(syllable[0] * 2 + syllable[1] * 2 for syllable in LATIN_SYLLABLES),
    "cyrillic": tuple(consonant + vowel for consonant in "бдклм" for vowel in "аио"),
}
TRAINING_ROWS = [
    (n, generate_text(n, 60, SYLLABLES[lang]), lang)
    for lang in SYLLABLES
    for n in range(40)
]
FAST_SETTINGS = LanguageSettings(training_windows=300, steps=120)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [*TRAINING_ROWS, (1, "no label", None), (2, None, "mute")]),
        FAST_SETTINGS,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_network = ByteNetwork.untrained(3, 2, (1, 3), 2, rng)
    embedding, *filters, output, bias = (
        weights.astype(float) for weights in initial_network.weights
    )
    network = ByteNetwork(embedding, tuple(filters), output, bias)
    windows = rng.integers(256, size=(5, 9), dtype=np.uint8)
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.predict(windows)[np.arange(5), labels]).mean()

    for weights, gradient in zip(network.weights, network.gradients(windows, labels)):
        step = 1e-7 * rng.normal(size=weights.shape)
        previous_loss = compute_loss()
        weights += step
        assert compute_loss() - previous_loss == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    sf_dir = data_root / "sf0.01"
    labels_df = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = to_pandas_df(
        language_predictions(spark, str(sf_dir)).join(labels_df, "doc_id")
    )
    assert (
        len(predictions) == labels_df.count() and predictions.score.between(0, 1).all()
    )
    assert 0.15 < predictions.held_out.mean() < 0.25
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.97


def test_classifies_unseen_texts_using_all_windows(spark, model):
    rows = [
        (0, generate_text(100 + n, 30, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for n in range(10)
    ]
    rows.append(
        (
            0,
            generate_text(1, 2000, SYLLABLES["open"])
            + " "
            + generate_text(2, 4000, SYLLABLES["cyrillic"]),
            "cyrillic",
        )
    )
    predictions = to_pandas_df(identify_language(documents(spark, rows), model))
    assert model.languages == ("cyrillic", "doubled", "open")
    assert (predictions.lang == predictions.lang_pred).all()


def test_batched_predictions_match_unbatched(model):
    texts = [
        generate_text(n, n * 7, SYLLABLES[lang]).encode()
        for n in range(12)
        for lang in SYLLABLES
    ]
    unbatched_probs = np.vstack([model.probabilities([text]) for text in texts])
    assert model.probabilities(texts) == pytest.approx(unbatched_probs, abs=1e-5)


def test_training_is_independent_of_row_order_ids_and_sources(spark, model):
    rows = [(None, text, lang, "other") for _, text, lang in TRAINING_ROWS[::-1]] + [
        (2, None, "mute")
    ]
    retrained = train_language_model(
        with_extra_columns(documents(spark, rows).repartition(3), "count", "window"),
        FAST_SETTINGS,
    )
    assert all(map(np.array_equal, retrained.network.weights, model.network.weights))


def test_edge_case_rows_preserve_columns_and_texts_without_letters_are_undetermined(
    spark, model
):
    docs = with_extra_columns(documents(spark, EDGE_CASE_DOCUMENTS), "result", "Score")
    predictions = identify_language(docs, model)
    assert predictions.columns == [
        *(name for name in docs.columns if name != "Score"),
        "lang_pred",
        "score",
    ]
    rows = predictions.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.result == "result"
        assert (
            (row.lang_pred in model.languages and row.score > 0)
            if has_letter
            else row[-2:] == ("und", 0)
        )


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_model = train_language_model(documents(spark, []))
    assert identify_language(
        documents(spark, [(1, "some words")]), empty_model
    ).first()[-2:] == ("und", 0)
