import math

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    words,
)
from tests.support import stored, tuples
from thermogate.llm import jobs
from thermogate.llm.quality import (
    Ftrl,
    drop_low_quality,
    score_quality,
    train_quality_model,
)


def make_low_quality_text(seed):
    return (
        " ".join([words(1, seed)[0]] * 60)
        if seed % 2
        else "!! ".join(words(60, seed)).upper()
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        random_text(60, seed) if seed % 3 else make_low_quality_text(seed)
        for seed in range(240)
    ]
    label_rows = [(seed, int(seed % 3 > 0)) for seed in range(240)]
    return documents(spark, texts), labels(
        spark, [*label_rows, *label_rows[:9], (None, 1), (5, None), (9999, 0)]
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_quality_model(*examples, max_examples=200, shard_examples=70)


def reference_weight(ftrl, z, n):
    return (
        0
        if abs(z) <= ftrl.l1
        else -(z - math.copysign(ftrl.l1, z))
        / ((ftrl.beta + n**0.5) / ftrl.alpha + ftrl.l2)
    )


def test_ftrl_update_matches_published_algorithm():
    ftrl, rng = Ftrl(), np.random.default_rng(0)
    z = np.zeros(6)
    n = np.zeros(6)
    expected_z = [0.0] * 6
    expected_n = [0.0] * 6
    for _ in range(50):
        indices, values, label = rng.permutation(6)[:3], rng.random(3), rng.integers(2)
        ftrl.learn(z, n, indices, values, label)
        weights = [
            reference_weight(ftrl, expected_z[i], expected_n[i]) for i in indices
        ]
        error = 1 / (1 + math.exp(-np.dot(weights, values))) - label
        for i, value, weight in zip(indices, values, weights):
            sigma = (
                (expected_n[i] + (error * value) ** 2) ** 0.5 - expected_n[i] ** 0.5
            ) / ftrl.alpha
            expected_z[i] += error * value - sigma * weight
            expected_n[i] += (error * value) ** 2
    assert z == pytest.approx(expected_z) and n == pytest.approx(expected_n)


def test_drops_low_quality_texts_with_unseen_words_and_preserves_other_rows(
    spark, model
):
    texts = [
        random_text(60, 1000),
        "zyx " * 80,
        "QWE!! RTZ!! UIOP!! ASD!! FGHJ!! " * 9,
        random_text(900, 1001),
    ]
    docs_df = documents(spark, texts, clashing=True)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and tuples(filtered_df) == tuples(
        docs_df.filter("doc_id IN (0, 3)")
    )


def test_training_is_independent_of_partitioning(examples, model):
    retrained = train_quality_model(
        *(df.repartition(5) for df in examples), max_examples=200, shard_examples=70
    )
    assert np.allclose(retrained.weights, model.weights)


def test_scores_edge_case_and_duplicate_rows(spark, model):
    ids = [None, *[1] * (2 * len(EDGE_CASE_TEXTS) - 1)]
    scored_df = score_quality(
        documents(spark, EDGE_CASE_TEXTS * 2, ids, clashing=True),
        model,
        ["doc_id", "Score", "a.b"],
    )
    scores = [score for _, _, score in tuples(scored_df)]
    assert scored_df.columns == ["doc_id", "a.b", "score"] and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] and scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )


def test_model_trained_without_labels_drops_no_rows(spark):
    docs_df = documents(spark, ["a", None])
    empty_df = documents(spark, [])
    untrained = train_quality_model(docs_df, labels(spark, []))
    assert tuples(score_quality(docs_df, untrained)) == [(0, 0.5), (1, 0.5)]
    assert (
        drop_low_quality(docs_df, untrained).count() == 2
        and tuples(score_quality(empty_df, untrained)) == []
    )


def test_held_out_recall_is_high_for_both_classes(spark, data_dir):
    predictions = collect_by_id(jobs.quality_scores(spark, data_dir))
    held_out = [
        row
        for row in stored(data_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    assert len(predictions) == len(stored(data_dir, "documents"))
    for label in (0, 1):
        is_correct = [
            predictions[row["doc_id"]]["predicted"] == label
            for row in held_out
            if row["quality"] == label
        ]
        assert np.mean(is_correct) > 0.9
