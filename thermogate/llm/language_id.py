"""Language identification with a byte-level convolutional network.

Bytes are embedded, passed through filters of several widths, max-pooled over a fixed-length
window and classified by softmax, following Kim, "Convolutional Neural Networks for Sentence
Classification" (2014). Each text is split into windows, and their predictions are averaged.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.llm.arrays import (
    lengths_to_offsets,
    expand_runs,
    pack_rows,
    unpack_rows,
)
from thermogate.llm.tasks import split_batches, map_batches, map_texts
from thermogate.llm.words import concat_with_delimiters

UNDETERMINED = "und"

# Pads the last window of a text; this byte never occurs in UTF-8.
_PADDING = 0xFF
_BATCH_WINDOWS = 256
_EXAMPLES_SCHEMA = pa.schema({"lang": pa.string(), "window": pa.binary()})
_PREDICTIONS_SCHEMA = pa.schema({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class Architecture:
    """Network hyperparameters. The defaults suit a handful of languages; add filters to support more."""

    window: int = 96
    embedding: int = 8
    widths: tuple[int, ...] = (1, 2, 3, 4)
    filters_per_width: int = 16

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return windows covering the lowercased texts, and the count per text. Windows overlap so no n-gram is lost."""
        stride = self.window - max(self.widths) + 1
        data, offsets = concat_with_delimiters(
            pc.utf8_lower(texts), b" ", b" " + bytes([_PADDING]) * self.window
        )
        counts = -(-(np.diff(offsets) - self.window - 1) // stride)
        text_idx, window_idx = expand_runs(counts)
        return (
            sliding_window_view(np.frombuffer(data, np.uint8), self.window)[
                offsets[text_idx] + stride * window_idx
            ],
            counts,
        )

    def reach(self) -> np.ndarray:
        """Return each filter's receptive field mask. Filters share one matrix, with the narrow ones zero-padded."""
        offsets = np.repeat(np.arange(max(self.widths)), self.embedding)
        return offsets[:, None] < np.repeat(self.widths, self.filters_per_width)


class Network(NamedTuple):
    """The weights of the three layers, or gradients of the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        embedded = self.embedding.take(windows, axis=0).reshape(len(windows), -1)
        return sliding_window_view(embedded, len(self.filters), axis=1)[
            :, :: self.embedding.shape[1]
        ]

    def logits(self, windows: np.ndarray) -> np.ndarray:
        """Run the forward pass. Pooling is fused with the convolution to avoid storing the full feature map."""
        pooled = np.full(
            (len(windows), len(self.filter_bias)), -np.inf, self.filters.dtype
        )
        for patch in self._patches(windows).swapaxes(0, 1):
            np.maximum(pooled, patch @ self.filters, out=pooled)
        return np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "Network":
        """Compute gradients of the mean cross-entropy, backpropagating through each filter's argmax position."""
        rows = np.arange(len(windows))
        embedding_dim = self.embedding.shape[1]
        patches = np.ascontiguousarray(self._patches(windows))
        max_idx = (self.filters.T @ patches.swapaxes(1, 2)).argmax(axis=2)
        max_patches = patches[rows[:, None], max_idx]
        hidden = np.maximum(
            np.einsum("nfi,if->nf", max_patches, self.filters) + self.filter_bias, 0
        )
        grad_logits = _softmax(hidden @ self.output + self.output_bias)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.output.T * (hidden > 0)
        grad_embedded = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, embedding_dim
        )
        byte_ids = sliding_window_view(
            windows, len(self.filters) // embedding_dim, axis=1
        )[rows[:, None], max_idx].ravel()
        return Network(
            np.column_stack(
                [np.bincount(byte_ids, grad, 256) for grad in grad_embedded.T]
            ),
            np.einsum("nfi,nf->if", max_patches, grad_pooled),
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained network and the language label for each output class."""

    languages: tuple[str, ...]
    architecture: Architecture
    network: Network | None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Predict each text's language and probability, averaging over windows weighted by non-padding bytes."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        windows, counts = self.architecture.windows(texts)
        batches = np.split(windows, range(_BATCH_WINDOWS, len(windows), _BATCH_WINDOWS))
        scores = _softmax(
            np.concatenate([self.network.logits(batch) for batch in batches]).astype(
                np.float64
            )
        )
        scores = np.add.reduceat(
            scores * (windows != _PADDING).sum(axis=1, keepdims=True),
            lengths_to_offsets(counts)[:-1],
        )
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        languages = np.where(
            has_letter,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return languages, has_letter * scores.max(axis=1) / scores.sum(axis=1)


def _fit(
    windows: np.ndarray,
    labels: np.ndarray,
    architecture: Architecture,
    steps: int,
    seed: int,
) -> Network:
    """Train with Adam and learning rate decay. Windows are randomly truncated so the model handles short texts."""
    rng = np.random.default_rng(seed)
    filter_mask = architecture.reach()
    n_languages = labels.max() + 1
    initial_weights = (
        rng.normal(0, 0.5, (256, architecture.embedding)),
        rng.normal(0, 1, filter_mask.shape)
        * filter_mask
        / np.sqrt(filter_mask.sum(axis=0)),
        np.zeros(filter_mask.shape[1]),
        rng.normal(0, 0.1, (filter_mask.shape[1], n_languages)),
        np.zeros(n_languages),
    )
    network = Network(*(weights.astype(np.float32) for weights in initial_weights))
    exp_avgs, exp_avg_sqs = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(windows), size=64)
        lengths = rng.integers(6, 3 * architecture.window, (len(batch_idx), 1))
        truncated = np.where(
            np.arange(architecture.window) < lengths, windows[batch_idx], _PADDING
        )
        learning_rate = (
            0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for weights, grad, exp_avg, exp_avg_sq in zip(
            network,
            network.gradients(truncated, labels[batch_idx]),
            exp_avgs,
            exp_avg_sqs,
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad**2 - exp_avg_sq)
            weights -= learning_rate * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)
        network.filters[~filter_mask] = 0
    return network


def train_language_classifier(
    documents: DataFrame,
    *,
    documents_per_language: int = 1_000,
    max_documents: int = 50_000,
    windows_per_document: int = 8,
    architecture: Architecture = Architecture(),
    steps: int = 1_000,
    seed: int = 0,
) -> LanguageClassifier:
    """Train a classifier on the rows of ``documents`` (text, lang) that are labelled and contain a letter.

    The network is fitted on a bounded sample. Each language's texts are hashed into
    ``documents_per_language`` buckets and one is sampled per bucket, up to ``max_documents`` in total.
    Up to ``windows_per_document`` evenly spaced windows per text are collected to the driver. With no
    training examples, the model always predicts ``und``.
    """
    labelled = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    labelled = labelled.select(
        "lang", "text", F.xxhash64("lang", "text").alias("ticket")
    )
    buckets = labelled.groupBy(
        "lang", F.pmod("ticket", documents_per_language).alias("slot")
    )
    sample_keys = (
        buckets.agg(F.min("ticket").alias("ticket"))
        .orderBy("slot", "ticket")
        .limit(max_documents)
    )
    sample = labelled.join(
        F.broadcast(sample_keys.select("ticket")), "ticket", "left_semi"
    ).distinct()

    def sample_windows(batches):
        for chunk in split_batches(batches):
            windows, counts = architecture.windows(chunk["text"])
            n_samples = np.minimum(counts, windows_per_document)
            text_idx, sample_idx = expand_runs(n_samples)
            window_idx = lengths_to_offsets(counts)[text_idx] + (
                2 * sample_idx + 1
            ) * counts[text_idx] // (2 * n_samples[text_idx])
            yield chunk["lang"].take(text_idx), pack_rows(windows[window_idx])

    examples = map_batches(sample, sample_windows, _EXAMPLES_SCHEMA).toArrow()
    if not len(examples):
        return LanguageClassifier((), architecture, None)
    examples = examples.sort_by([("lang", "ascending"), ("window", "ascending")])
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    network = _fit(
        unpack_rows(examples["window"], np.uint8), labels, architecture, steps, seed
    )
    return LanguageClassifier(tuple(languages), architecture, network)


def identify_languages(
    documents: DataFrame,
    model: LanguageClassifier,
    passthrough_cols: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``passthrough_cols``, ``lang_pred`` and a ``score`` from 0 to 1 for every row, including duplicates.

    Null texts and texts without letters get ``und`` and 0. Ties go to the language that sorts first.
    """
    return map_texts(documents, model.predict, _PREDICTIONS_SCHEMA, passthrough_cols)
