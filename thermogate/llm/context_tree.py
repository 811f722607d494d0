"""Context-tree weighting over byte n-gram counts (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, each identified by its bit prefix and with its own
context tree over the preceding bytes. A node has the Krichevsky-Trofimov probability Pe of its observed
bits and the weighted probability Pw = (Pe + product of the children's Pw) / 2. Both depend only on
counts, so the trees can be built from an aggregate. Predictions give a node's own estimate the mixture
weight Pe / 2Pw and assign the remainder to deeper contexts.

The subtrees rooted at two-byte contexts are independent, so their weights are computed on executors.
Only the two levels above them, at most 65,535 nodes, are collected to the driver.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.llm.tasks import map_groups
from thermogate.llm.words import (
    TokenHashes,
    sliding_uint64_view,
    concat_with_delimiters,
)

# A subtree holds at most 256 ** (depth - 1) n-grams, which must fit into one task.
SUPPORTED_DEPTHS = range(2, 5)

# Marks the start and end of each text; this byte never occurs in valid UTF-8.
_BOUNDARY = b"\xff"
_SHARD_GRAMS = 50_000
_BRANCHES_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "zeros": pa.float64(),
        "ones": pa.float64(),
        "log_pw": pa.float64(),
    }
)
_PROBABILITIES_SCHEMA = pa.schema(
    {"key": pa.int64(), "occurrences": pa.int64(), "log10_p": pa.float64()}
)


def byte_ngrams(texts: pa.Array, depth: int) -> TokenHashes:
    """Pack each byte or end marker with its ``depth`` preceding bytes into an integer, most recent byte highest."""
    data, offsets = concat_with_delimiters(texts, _BOUNDARY * depth, _BOUNDARY)
    within_text = np.ones(len(data), bool)
    within_text[offsets[1:, None] - np.arange(1, depth + 1)] = False
    ngrams = sliding_uint64_view(data) & np.uint64((1 << 8 * depth + 8) - 1)
    return TokenHashes(ngrams[within_text], offsets - depth * np.arange(len(offsets)))


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values.tolist()])[inverse]


class _Level(NamedTuple):
    """Bit counts, log probabilities and mixture weights for the nodes at one tree depth."""

    zeros: np.ndarray
    ones: np.ndarray
    log_pw: np.ndarray
    own_weight: np.ndarray

    def above(self, parents: np.ndarray, size: int = 0) -> "_Level":
        """Aggregate the nodes into their parent level."""
        return _build_level(
            *(
                np.bincount(parents, values, size)
                for values in (self.zeros, self.ones, self.log_pw)
            )
        )

    def predict(
        self, nodes: np.ndarray, bits: np.ndarray, child_probs: np.ndarray | float
    ) -> np.ndarray:
        """Mix each node's bit probability estimate with the prediction from deeper contexts."""
        zeros = self.zeros[nodes]
        ones = self.ones[nodes]
        weight = self.own_weight[nodes]
        return (
            weight * (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
            + (1 - weight) * child_probs
        )


def _build_level(
    zeros: np.ndarray, ones: np.ndarray, children_log_pw: np.ndarray | None = None
) -> _Level:
    log_pe = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - 2 * math.lgamma(0.5)
    )
    if children_log_pw is None:
        return _Level(zeros, ones, log_pe, np.ones(len(zeros)))
    log_sum = np.logaddexp(log_pe, children_log_pw)
    return _Level(zeros, ones, log_sum - math.log(2), np.exp(log_pe - log_sum))


def _compute_subtree_weights(ngrams: pa.RecordBatch, depth: int) -> Iterator[tuple]:
    """Compute weights bottom-up from the leaves to depth 2 for each of the eight bit positions.

    Yields the depth-2 level, its node keys (decision, last byte, second-to-last byte), and each
    n-gram's node index, bit value, and probability of that bit based on the subtree alone.
    """
    keys = ngrams["key"].to_numpy()
    counts = ngrams["trained"].to_numpy().astype(np.float64)
    symbols = keys >> 8 * depth | 256
    contexts = keys & ((1 << 8 * depth) - 1)
    for shift in range(8):
        bits = symbols >> shift & 1
        node_keys, nodes = np.unique(
            (symbols >> shift + 1) << 8 * depth | contexts, return_inverse=True
        )
        level = _build_level(
            np.bincount(nodes, counts * (1 - bits)), np.bincount(nodes, counts * bits)
        )
        probs = level.predict(nodes, bits, 0.0)
        for _ in range(depth - 2):
            node_keys, parents = np.unique(node_keys >> 8, return_inverse=True)
            level = level.above(parents)
            nodes = parents[nodes]
            probs = level.predict(nodes, bits, probs)
        yield level, node_keys, nodes, bits, probs


def ngram_probabilities(counts: DataFrame, num_ngrams: int, depth: int) -> DataFrame:
    """Compute ``log10_p``, the weighted log probability of each n-gram's last byte given its context.

    ``counts`` has ``num_ngrams`` rows with columns ``key``, ``trained`` and ``occurrences``. The trees are
    built from ``trained``, which is 0 for n-grams that are scored but not used for training.
    """
    subtree_key = F.shiftright("key", 8 * (depth - 2)).bitwiseAND(0xFFFF)
    sharded_counts = counts.withColumn(
        "shard", F.pmod(F.xxhash64(subtree_key), num_ngrams // _SHARD_GRAMS + 1)
    )

    def compute_subtree_stats(ngrams: pa.RecordBatch) -> list[np.ndarray]:
        stats = [
            (node_keys >> 8, *level[:3])
            for level, node_keys, *_ in _compute_subtree_weights(ngrams, depth)
        ]
        return [np.concatenate(values) for values in zip(*stats)]

    subtree_stats = map_groups(
        sharded_counts, ["shard"], "key", compute_subtree_stats, _BRANCHES_SCHEMA
    )
    node, *sums = (
        subtree_stats.groupBy("node").sum("zeros", "ones", "log_pw").toArrow().columns
    )
    first_level = _build_level(
        *(np.bincount(node.to_numpy(), values.to_numpy(), 1 << 16) for values in sums)
    )
    root_level = first_level.above(np.arange(1 << 16) >> 8)

    def score_ngrams(ngrams: pa.RecordBatch) -> tuple:
        log10_p = np.zeros(len(ngrams))
        for _, node_keys, nodes, bits, probs in _compute_subtree_weights(ngrams, depth):
            parents = node_keys[nodes] >> 8
            log10_p += np.log10(
                root_level.predict(
                    parents >> 8, bits, first_level.predict(parents, bits, probs)
                )
            )
        return ngrams["key"], ngrams["occurrences"], log10_p

    return map_groups(
        sharded_counts, ["shard"], "key", score_ngrams, _PROBABILITIES_SCHEMA
    )
