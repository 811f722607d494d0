"""Latent semantic analysis of passages: TF-IDF over hashed terms, reduced by a randomised SVD.

The SVD uses the subspace iteration of Halko, Martinsson and Tropp (2011). Each task multiplies its
rows of the passage matrix by a thin basis, and Spark sums the partial products. Only that sum, whose
size depends on the number of terms and the rank, is collected to the driver. Passages are not sampled.
"""

import math
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from thermogate.functions.columns import with_columns, union_by_name
from thermogate.llm.arrays import (
    lengths_to_offsets,
    split_bytes,
    expand_runs,
    pack_rows,
    concat_bytes,
    unpack_rows,
)
from thermogate.llm.tasks import split_batches, map_batches, map_groups, map_texts
from thermogate.llm.words import TokenHashes, tokenize_alphanumeric

STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE
TERM_BITS = 15
N_TERMS = 1 << TERM_BITS
# Padding value for both word hashes and terms. Its IDF weight is zero.
PADDING_TERM = 0

_OVERSAMPLING = 16
_SHARD_PASSAGES = 32_768
# Each step updates the sum of every term in it, so larger steps cost less per word.
_STEP_BYTES = 1 << 20
_STEP_PASSAGES = 1 << 14
# Number of vectors gathered at a time, small enough to stay in the CPU cache until they are summed.
_GATHER_BATCH_SIZE = 1 << 10
_HALF_PASSAGE_BYTES = 2 * STRIDE
_BAND_TERMS = 512
_TERMS_SCHEMA = pa.schema({"terms": pa.binary()})
_FREQUENCIES_SCHEMA = pa.schema({"term": pa.int64(), "passages": pa.int64()})
_BANDS_SCHEMA = pa.schema({"band": pa.int64(), "values": pa.binary()})


def hashes_to_terms(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to its term index (hash bucket)."""
    return np.maximum(hashes >> 64 - TERM_BITS, hashes != PADDING_TERM).view(np.int64)


class Passages(NamedTuple):
    """Texts stored as rows of ``STRIDE`` word hashes, with padding rows around each text.

    Passage ``i`` consists of row ``firsts[i]`` and the next row, so passages overlap by half. It
    belongs to text ``texts[i]``. Every text has at least one passage.
    """

    rows: np.ndarray
    firsts: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, words: TokenHashes) -> "Passages":
        """Split tokenised texts into overlapping passages that cover every word."""
        lengths = np.diff(words.bounds)
        passage_counts = np.maximum(-(-lengths // STRIDE) - 1, 1)
        first_rows = lengths_to_offsets(passage_counts + 2) + 1
        rows = np.full(first_rows[-1] * STRIDE, PADDING_TERM, np.uint64)
        shifts = np.repeat(first_rows[:-1] * STRIDE - words.bounds[:-1], lengths)
        rows[np.arange(len(shifts)) + shifts] = words.hashes
        text_ids, positions = expand_runs(passage_counts)
        return cls(rows.reshape(-1, STRIDE), first_rows[text_ids] + positions, text_ids)

    def words(
        self, passages: np.ndarray | slice = slice(None), margin: int = 0
    ) -> np.ndarray:
        """Return the word hashes of the selected passages, with ``margin`` extra rows on each side."""
        row_indices = self.firsts[passages, None] + np.arange(-margin, 2 + margin)
        return self.rows[row_indices].reshape(
            len(row_indices), row_indices.shape[1] * STRIDE
        )


def _pack_terms(texts: pa.Array) -> pa.Array:
    passages = Passages.of(tokenize_alphanumeric(texts))
    is_used = np.zeros(len(passages.rows), bool)
    is_used[passages.firsts] = is_used[passages.firsts + 1] = True
    halves = hashes_to_terms(passages.rows).astype(np.uint16)[is_used]
    return split_bytes(
        halves.tobytes(),
        lengths_to_offsets(np.bincount(passages.texts) + 1) * _HALF_PASSAGE_BYTES,
    )


def text_terms(documents: DataFrame) -> DataFrame:
    """Encode each text as packed 16-bit ``terms``, padded to the end of its last passage."""
    return map_texts(documents, lambda texts: [_pack_terms(texts)], _TERMS_SCHEMA, [])


def _passage_groups(
    packed_terms: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of passages as (half-passage terms, first-half indices, text indices)."""
    data, offsets = concat_bytes(packed_terms)
    halves = np.frombuffer(data, np.uint16).reshape(-1, STRIDE)
    all_text_ids = np.repeat(
        np.arange(len(packed_terms)), np.diff(offsets) // _HALF_PASSAGE_BYTES - 1
    )
    for start in range(0, len(all_text_ids), _STEP_PASSAGES):
        text_ids = all_text_ids[start : start + _STEP_PASSAGES]
        first_rows = start + np.arange(len(text_ids)) + text_ids
        yield halves[first_rows[0] : first_rows[-1] + 2], first_rows - first_rows[
            0
        ], text_ids


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF weight over all passages in the ``text_terms`` output, and the passage count."""

    def count_doc_freq(batches):
        doc_freq = np.zeros(N_TERMS, np.int64)
        for halves, first_rows, _ in (
            group for batch in batches for group in _passage_groups(batch["terms"])
        ):
            terms = np.sort(
                np.hstack([halves[first_rows], halves[first_rows + 1]]).astype(np.int32)
            )
            terms[:, 1:] *= terms[:, 1:] != terms[:, :-1]
            counts = np.bincount(terms.ravel(), minlength=N_TERMS)
            counts[PADDING_TERM] = len(terms)
            doc_freq += counts
        yield np.flatnonzero(doc_freq), doc_freq[doc_freq > 0]

    totals = (
        map_batches(texts.select("terms"), count_doc_freq, _FREQUENCIES_SCHEMA)
        .groupBy("term")
        .sum("passages")
        .toArrow()
    )
    doc_freq = np.bincount(*(column.to_numpy() for column in totals.columns), N_TERMS)
    weights = np.log((doc_freq[PADDING_TERM] + 2) / (doc_freq + 1))
    weights[PADDING_TERM] = 0
    return weights.astype(np.float32), int(doc_freq[PADDING_TERM])


def project(terms: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum the ``table`` rows indexed by each row of ``terms`` (a sparse-dense matrix product)."""
    sums = np.empty((len(terms), table.shape[1]), table.dtype)
    for start in range(0, len(terms), 64):
        np.add.reduce(
            table.take(terms[start : start + 64].T, axis=0),
            out=sums[start : start + 64],
        )
    return sums


def _add_by_term(sums: np.ndarray, terms: np.ndarray, vectors: np.ndarray) -> None:
    """Scatter-add each row's vector into ``sums`` for each of its terms (the transpose of ``project``)."""
    source_rows = np.argsort(terms.ravel(), kind="stable") // terms.shape[1]
    counts = np.bincount(terms.ravel())
    unique_terms = np.flatnonzero(counts[1:]) + 1
    starts = lengths_to_offsets(counts)[unique_terms]
    counts = counts[unique_terms]
    # Group terms by frequency so that their row indices form a matrix and each sum is updated only once.
    order = np.argsort(counts, kind="stable")
    for frequency, group_start, group_size in zip(
        *np.unique(counts[order], return_index=True, return_counts=True)
    ):
        group = order[group_start : group_start + group_size]
        step = max(_GATHER_BATCH_SIZE // frequency, 1)
        rows = source_rows[starts[group] + np.arange(frequency)[:, None]]
        targets = unique_terms[group]
        for start in range(0, group_size, step):
            total = sums.take(targets[start : start + step], axis=0)
            for offset in range(0, frequency, _GATHER_BATCH_SIZE):
                total += vectors.take(
                    rows[offset : offset + _GATHER_BATCH_SIZE, start : start + step],
                    axis=0,
                ).sum(axis=0)
            sums[targets[start : start + step]] = total


def _squared_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return each row's squared TF-IDF norm. The n-th occurrence of a term adds 2n - 1 to its squared count."""
    terms, positions = np.sort(terms.astype(np.int32)), np.arange(
        terms.shape[1], dtype=np.int8
    )
    run_starts = np.maximum.accumulate(
        positions * (np.diff(terms, prepend=np.int32(-1)) != 0), axis=1
    )
    return (idf.take(terms) ** 2 * (2 * (positions - run_starts) + 1)).sum(axis=1)


def _steps(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded batches of passages as (16-bit half-passage terms, first-half indices, weights)."""
    for batch in batches:
        encoded, raw = batch.filter(batch["terms"].is_valid()), batch.filter(
            batch["terms"].is_null()
        )
        packed_chunks = (
            (_pack_terms(chunk["text"]), chunk["weight"])
            for chunk in split_batches([raw], _STEP_BYTES)
        )
        for packed_terms, weights in chain(
            [(encoded["terms"], encoded["weight"])], packed_chunks
        ):
            for halves, first_rows, text_ids in _passage_groups(packed_terms):
                yield halves, first_rows, weights.to_numpy()[text_ids]


def _gram_product(shards: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``, where each row of A is a passage's TF-IDF vector with squared norm ``weight``."""
    weighted_basis = basis * idf[:, None]

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        product = np.zeros_like(weighted_basis)
        for halves, first_rows, weights in _steps(batches):
            squared_norms = _squared_norms(
                np.hstack([halves[first_rows], halves[first_rows + 1]]), idf
            )
            scales = np.zeros((len(halves) - 1, 1), np.float32)
            scales[first_rows, 0] = weights / np.maximum(squared_norms, 1e-9)
            vectors = project(halves, weighted_basis)
            coordinates = (vectors[:-1] + vectors[1:]) * scales
            # Each half-passage gets the summed coordinates of the two passages that contain it.
            vectors[:-1], vectors[-1] = coordinates, 0
            vectors[1:] += coordinates
            _add_by_term(product, halves, vectors)
        product *= idf[:, None]
        bands = product.reshape(N_TERMS // _BAND_TERMS, -1)
        for band_id in range(len(bands)):
            yield [band_id], pack_rows(bands[band_id : band_id + 1])

    def sum_band(partials: pa.RecordBatch) -> tuple:
        return partials["band"][:1], pack_rows(
            unpack_rows(partials["values"], np.float32).sum(axis=0, keepdims=True)
        )

    bands = map_groups(
        map_batches(shards, multiply_partition, _BANDS_SCHEMA),
        ["band"],
        "values",
        sum_band,
        _BANDS_SCHEMA,
    ).toArrow()
    return unpack_rows(bands.sort_by("band")["values"], np.float32).reshape(basis.shape)


def _left_singular_vectors(matrix: np.ndarray) -> np.ndarray:
    """Return a tall matrix's left singular vectors by descending singular value. Those beyond its rank are zero."""
    matrix = matrix.astype(np.float64)
    eigvals, eigvecs = (
        values[..., ::-1] for values in np.linalg.eigh(matrix.T @ matrix)
    )
    return (
        matrix
        @ (eigvecs / np.sqrt(np.where(eigvals > 1e-12 * eigvals[0], eigvals, np.inf)))
    ).astype(np.float32)


def fit_projection(
    passages: DataFrame,
    idf: np.ndarray,
    rank: int,
    iterations: int,
    seed: int,
    texts: DataFrame | None = None,
) -> np.ndarray:
    """Fit an IDF-weighted latent vector for each term, which ``project`` uses to embed passages.

    ``passages`` must be a non-empty, materialised table of packed 16-bit ``terms`` and a ``weight``.
    ``texts`` adds all passages of each ``text``, weighted by that row's ``weight``. The texts are scanned
    once per iteration and never shuffled; pass materialised ``text_terms`` output to avoid tokenising
    them each time. Every task emits a full-size product, so the texts are coalesced to one partition per core.
    """
    shards = with_columns(passages, text="string(NULL)").repartition(
        math.ceil(passages.count() / _SHARD_PASSAGES)
    )
    if texts is not None:
        shards = union_by_name(
            [shards, texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)]
        )
    basis = np.random.default_rng(seed).standard_normal(
        (N_TERMS, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(iterations):
        basis = _left_singular_vectors(_gram_product(shards, idf, basis))
    return np.ascontiguousarray(basis[:, :rank] * idf[:, None])
