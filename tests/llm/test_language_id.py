import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, random_text
from tests.support import stored, tuples
from thermogate.llm import jobs
from thermogate.llm.language_id import (
    Architecture,
    Network,
    identify_languages,
    train_language_classifier,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ru"),
    "bb": ("ak", "ol", "im", "ur"),
    "cc": ("да", "не", "ви", "ро"),
}


def random_language_text(language, count, seed):
    return random_text(count, seed, syllables=SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    languages = [*SYLLABLES] * 30
    texts = [
        random_language_text(language, 40, seed)
        for seed, language in enumerate(languages)
    ]
    docs = documents(
        spark, [*texts, "unlabelled", None, "123"], langs=[*languages, None, "dd", "ee"]
    )
    return train_language_classifier(docs, documents_per_language=20, steps=150)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(size=shape) for shape in ((256, 3), (6, 5), 5, (5, 4), 4))
    )
    windows = rng.integers(0, 6, (7, 12), np.uint8)
    labels = rng.integers(0, 4, 7)

    def compute_loss(weights):
        logits = Network(*weights).logits(windows)
        return np.mean(
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(7), labels]
        )

    for layer, gradient in enumerate(network.gradients(windows, labels)):
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = [
            weights + step if i == layer else weights
            for i, weights in enumerate(network)
        ]
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_windows_cover_every_ngram():
    text = " ".join(map(str, range(1000, 1200)))
    windows, _ = Architecture().windows(pa.array([text]))
    assert all(
        any(word.encode() in window.tobytes() for window in windows)
        for word in text.split()
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    texts = [
        random_language_text("aa", 9, 500).upper(),
        random_language_text("bb", 9, 501),
        random_language_text("aa", 300, 1)
        + " "
        + random_language_text("cc", 30_000, 2),
    ]
    predictions = tuples(
        identify_languages(documents(spark, texts, langs=["bb", "cc", "aa"]), model)
    )
    assert (
        model.languages
        == ("aa", "bb", "cc")
        == tuple(language for _, language, _ in predictions)
    )


def test_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 🙂", "x"]
    predictions = tuples(
        identify_languages(
            documents(spark, texts, [None] * len(texts), clashing=True), model
        )
    )
    assert [row[1] == "und" for row in predictions] == [
        not any(map(str.isalpha, text or "")) for text in texts
    ]
    assert all(0 <= score <= 1 for _, _, score in predictions)


def test_model_trained_on_empty_table_predicts_undetermined(spark):
    untrained_model = train_language_classifier(documents(spark, []))
    assert tuples(identify_languages(documents(spark, ["word"]), untrained_model)) == [
        (0, "und", 0.0)
    ]
    assert tuples(identify_languages(documents(spark, []), untrained_model)) == []


def test_held_out_accuracy_exceeds_threshold(spark, data_dir):
    predictions = collect_by_id(jobs.language_predictions(spark, data_dir))
    input_rows = stored(data_dir, "documents")
    correct = [
        predictions[row["doc_id"]]["lang_pred"] == row["lang"]
        for row in input_rows
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert len(predictions) == len(input_rows) and np.mean(correct) > 0.98
