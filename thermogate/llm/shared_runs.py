"""Exact matching of word n-grams between texts and reference passages."""

from collections.abc import Iterator

import numpy as np

from thermogate.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, expand_runs
from thermogate.llm.latent_space import PADDING_TERM, PASSAGE_WORDS, STRIDE, Passages

_PREFILTER_BITS = 22


def _ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the n-gram of ``length`` words starting at each position."""
    ngrams = np.zeros(max(len(hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        ngrams += hashes[offset : offset + len(ngrams)]
        ngrams *= GOLDEN_GAMMA
    return ngrams


class NgramIndex:
    """Index of all n-grams of ``length`` words in the reference passages, given as padded rows of word hashes."""

    def __init__(self, references: np.ndarray, length: int):
        sizes = (references != PADDING_TERM).sum(axis=1)
        rows, positions = expand_runs(np.maximum(sizes - length + 1, 0))
        ngrams = _ngram_hashes(references.ravel(), length)[
            rows * PASSAGE_WORDS + positions
        ]
        order = np.argsort(ngrams)
        self._length = length
        self._n_wanted = len(references)
        self._runs = ngrams[order]
        self._rows = rows[order]
        self._to_middle = (sizes[rows] // 2 - positions)[order]
        # Prefilter on the hash prefix so that most query n-grams skip the binary search.
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[ngrams >> 64 - _PREFILTER_BITS] = True

    def pairs(
        self, passages: Passages, max_pairs: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (passage, reference row) index pairs for all shared n-grams.

        Each match reports the text's passage that, with its margins, covers the whole reference when aligned on the n-gram.
        """
        ngrams = _ngram_hashes(passages.rows.ravel(), self._length)
        positions = np.flatnonzero(
            self._sieve[(ngrams >> 64 - _PREFILTER_BITS).view(np.int64)]
        )
        starts, ends = (
            np.searchsorted(self._runs, ngrams[positions], side)
            for side in ("left", "right")
        )
        offsets = lengths_to_offsets(ends - starts)
        for batch_start in range(0, offsets[-1], max_pairs):
            pair_indices = np.arange(
                batch_start, min(batch_start + max_pairs, offsets[-1])
            )
            hit = np.searchsorted(offsets, pair_indices, "right") - 1
            entry = starts[hit] + pair_indices - offsets[hit]
            text_ids = passages.texts[
                np.searchsorted(passages.firsts, positions[hit] // STRIDE, "right") - 1
            ]
            text_start, text_end = (
                np.searchsorted(passages.texts, text_ids, side)
                for side in ("left", "right")
            )
            row = (positions[hit] + self._to_middle[entry] - STRIDE // 2) // STRIDE
            passage = np.clip(
                text_start + row - passages.firsts[text_start], text_start, text_end - 1
            )
            yield np.divmod(
                np.unique(passage * self._n_wanted + self._rows[entry]), self._n_wanted
            )
