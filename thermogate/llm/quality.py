"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Training runs on shards of the examples in parallel, and their states are averaged after each pass.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.llm.arrays import random_uint64
from thermogate.llm.tasks import split_batches, filter_texts, map_batches, map_texts
from thermogate.llm.words import (
    TokenHashes,
    concat_with_delimiters,
    hash_ngrams,
    hash_spans,
)
from thermogate.sources.storage import scratch

ACCEPTANCE_THRESHOLD = 0.7

_BLANK, _LINE_END, _SIGN, _LOWER, _UPPER, _DIGIT = range(6)
_STATE_SCHEMA = pa.schema({"feature": pa.int64(), "z": pa.float64(), "n": pa.float64()})


def _byte_class(byte: int) -> int:
    character = chr(byte)
    if byte > 127 or character.islower():
        return _LOWER
    if character.isalnum():
        return _DIGIT if character.isdigit() else _UPPER
    if character.isspace():
        return _LINE_END if character == "\n" else _BLANK
    return _SIGN


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))


class Features(NamedTuple):
    """A sparse matrix in COO format with one row per text. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _tokenize(texts: pa.Array) -> tuple[TokenHashes, TokenHashes]:
    """Return lexical hashes and shapes (case, type, rough length) for words, punctuation runs and newlines."""
    data, offsets = concat_with_delimiters(texts, b" ", b" ")
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    token_types = np.minimum(classes, _LOWER)
    boundaries = np.flatnonzero(token_types[1:] != token_types[:-1]) + 1
    non_blank = np.flatnonzero(token_types[boundaries] != _BLANK)
    starts = boundaries[non_blank]
    ends = boundaries[non_blank + 1]
    shapes = np.frexp(ends - starts)[1] * 64 + classes[starts] * 8 + classes[ends - 1]
    offsets = np.searchsorted(starts, offsets)
    return TokenHashes(
        hash_spans(data.lower(), starts, ends - starts), offsets
    ), TokenHashes(shapes.astype(np.uint64), offsets)


def hashed_features(texts: pa.Array, bits: int) -> Features:
    """Hash lexical and shape unigrams and bigrams, weighted by the square root of their relative frequency in the text.

    Each lexical n-gram also contributes to a feature for its repetition count. Like the shape features,
    this lets what is learned about repetition, all-caps text or noise generalise to unseen words.
    """
    lexical, shapes = _tokenize(texts)
    parts = []
    for tokens, order in ((lexical, 1), (lexical, 2), (shapes, 1), (shapes, 2)):
        ngrams = hash_ngrams(tokens, order)
        totals = np.diff(ngrams.bounds)
        indices = np.repeat(np.arange(len(texts)) << bits, totals) | (
            ngrams.hashes >> (64 - bits)
        ).view(np.int64)
        indices, counts = np.unique(indices, return_counts=True)
        rows = indices >> bits
        frequencies = counts / totals[rows]
        parts.append((rows, indices & ((1 << bits) - 1), np.sqrt(frequencies)))
        if tokens is lexical:
            repeat_histogram = np.bincount(
                rows * 32 + np.minimum(np.frexp(counts)[1], 5), frequencies
            )
            indices = np.flatnonzero(repeat_histogram)
            columns = random_uint64(np.uint64(order), indices % 32) >> (64 - bits)
            parts.append(
                (
                    indices // 32,
                    columns.view(np.int64),
                    np.sqrt(repeat_histogram[indices]),
                )
            )
    return Features(*map(np.concatenate, zip(*parts)))


def _sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with per-coordinate learning rate ``alpha / (beta + sqrt(n))`` and L1 and L2 penalties."""

    alpha: float = 0.5
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights from the adjusted gradient sums ``z`` and squared gradient sums ``n``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        columns: np.ndarray,
        values: np.ndarray,
        label: float,
    ) -> None:
        """Update the state in place with one example. ``columns`` must be distinct."""
        old_n = n[columns]
        weights = self.weights(z[columns], old_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[columns] = new_n = old_n + gradient**2
        z[columns] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        rows, columns, values = hashed_features(
            texts, len(self.weights).bit_length() - 1
        )
        return _sigmoid(
            np.bincount(rows, self.weights[columns] * values, len(texts))
            + self.weights[-1]
        )


def _examples(
    batch: pa.RecordBatch, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    rows, columns, values = hashed_features(batch["text"], bits)
    indices, inverse = np.unique(rows << bits | columns, return_inverse=True)
    columns = indices & ((1 << bits) - 1)
    values = np.bincount(inverse, values)
    offsets = np.searchsorted(indices, np.arange(len(batch) + 1) << bits)
    for (start, end), label in zip(pairwise(offsets), batch["label"].to_pylist()):
        yield np.append(columns[start:end], 1 << bits), np.append(
            values[start:end], 1.0
        ), label


def _train_pass(
    shards: DataFrame, n_shards: int, state: np.ndarray, rule: Ftrl, bits: int
) -> np.ndarray:
    """Train every shard from the same state and return the mean of their states."""

    def train_shard(batches):
        z, n = state.copy()
        for batch in split_batches(batches):
            for example in _examples(batch, bits):
                rule.learn(z, n, *example)
        changed = np.flatnonzero(n != state[1])
        yield changed, (z - state[0])[changed], (n - state[1])[changed]

    deltas = map_batches(shards, train_shard, _STATE_SCHEMA)
    feature, *sums = deltas.groupBy("feature").sum("z", "n").toArrow().columns
    averaged = state.copy()
    averaged[:, feature.to_numpy()] += (
        np.array([values.to_numpy() for values in sums]) / n_shards
    )
    return averaged


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 32_000,
    shard_examples: int = 4_000,
    passes: int = 3,
    bits: int = 18,
    rule: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a quality classifier on ``documents`` (doc_id, text) and ``labels`` (doc_id, quality of 0 or 1).

    The model is fitted on at most ``max_examples`` labelled ids, sampled by hash, and only their
    texts are shuffled. Null ids and labels are ignored. Duplicate ids use the mean label and the
    first text in sort order. With no training examples, every score is 0.5.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    state = np.zeros((2, (1 << bits) + 1))
    with scratch(documents.sparkSession) as keep:
        examples = keep(
            labelled.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
        n_shards = math.ceil(examples.count() / shard_examples)
        for epoch in range(passes if n_shards else 0):
            shuffle_key = F.xxhash64(F.lit(epoch), "doc_id")
            shards = examples.repartitionById(
                n_shards, F.pmod(shuffle_key, n_shards).cast("int")
            ).sortWithinPartitions(shuffle_key)
            state = _train_pass(shards, n_shards, state, rule, bits)
    return QualityModel(rule.weights(*state))


def score_quality(
    documents: DataFrame, model: QualityModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns and full-text ``score`` for every row, including duplicates. Nulls score as empty text."""
    return map_texts(
        documents,
        lambda texts: [model.probabilities(texts)],
        pa.schema({"score": pa.float64()}),
        carry,
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. A model with all-zero weights drops no rows."""
    if not model.weights.any():
        return documents
    return filter_texts(
        documents, lambda texts: model.probabilities(texts) >= threshold
    )
