"""Benchmark decontamination by latent semantic retrieval.

Documents and benchmark items are split into overlapping 32-word passages and projected into a
latent space (see ``latent_space``). Candidate pairs are passages that are close in that space or
share an n-gram (see ``shared_runs``), so no verbatim item is missed. A candidate is confirmed as
contamination if the longest common subsequence (LCS) covers most of the benchmark passage, if the
shared n-gram is long, or if the document contains the item's answer and enough of its words in any
order. Documents are never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.llm.arrays import expand_runs, to_list_array, pack_rows, unpack_rows
from thermogate.llm.latent_space import (
    PADDING_TERM,
    PASSAGE_WORDS,
    STRIDE,
    Passages,
    fit_projection,
    compute_idf,
    project,
    hashes_to_terms,
    text_terms,
)
from thermogate.llm.shared_runs import NgramIndex
from thermogate.llm.tasks import split_batches, filter_texts, map_batches, map_texts
from thermogate.llm.words import TokenHashes, tokenize_alphanumeric
from thermogate.sources.storage import PersistFn, scratch

_QUERIES_SCHEMA = pa.schema(
    {
        "item_id": pa.int64(),
        "words": pa.binary(),
        "terms": pa.binary(),
        "answer": pa.binary(),
    }
)
_CONTAMINATION_SCHEMA = pa.schema(
    {
        "item_ids": pa.list_(pa.int64()),
        "lcs_share": pa.float64(),
        "cosine": pa.float64(),
    }
)
# Maximum number of cosine similarities and candidate pairs a task holds in memory at once.
_MAX_COSINES = 1 << 18
_MAX_CANDIDATES = 1 << 12
# Number of slots in the hash table that records which words a passage contains.
_SLOTS = 1 << 10
_ROUNDING_MARGIN = 1.001


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds and search settings for contamination detection.

    A passage is a candidate if its latent cosine similarity to a benchmark passage is at least
    ``min_cosine`` and its scalar projection onto that passage is at least ``min_extent`` times the
    latter's norm. The second condition excludes passages that are similar because of a single word.
    It is the only condition for items shorter than a passage, since the surrounding words dilute the
    cosine. A passage that shares an n-gram of ``min_words`` words is a candidate regardless of similarity.

    A candidate must cover ``min_weight_share`` of the benchmark passage's IDF weight. It is a match if
    their LCS, within a window of twice that passage's length, covers ``min_lcs_share`` of its words
    and at least ``min_words``, or if the document also contains the item's answer verbatim.
    Any ``run_words`` consecutive words from an item are also a match, regardless of weight.
    Items shorter than ``min_words`` words are inconclusive and are ignored. An item without an answer
    is treated as a completion task, with its last ``closing_words`` words as the answer.

    Term weights and the latent space are fitted on all passages, and all passages are searched. During
    fitting, the benchmark gets ``benchmark_share`` of the total weight, and each of the ``iterations``
    scans the persisted terms once. The benchmark is sent to tasks in blocks of about ``block_bytes``,
    with one scan per block.
    """

    min_cosine: float = 0.5
    min_extent: float = 0.4
    min_weight_share: float = 0.5
    min_lcs_share: float = 0.6
    min_words: int = 8
    closing_words: int = 5
    rank: int = 128
    iterations: int = 2
    benchmark_share: float = 0.9
    block_bytes: int = 1 << 25
    seed: int = 0
    run_words: int = 13

    def __post_init__(self):
        if not 1 <= self.run_words <= STRIDE + 1:
            raise ValueError(
                f"run_words must be from 1 to {STRIDE + 1}, so that each run lies within a passage"
            )


def common_subsequence_lengths(match_masks: np.ndarray) -> np.ndarray:
    """Compute LCS lengths for a batch of pairs with the bit-vector algorithm of Crochemore et al. (2001).

    Bit ``k`` of ``match_masks[pair, j]`` is set if word ``k`` of one sequence equals word ``j`` of the other.
    """
    unmatched = ~np.zeros(len(match_masks), match_masks.dtype)
    for mask in match_masks.T:
        unmatched = (unmatched + (unmatched & mask)) | (unmatched & ~mask)
    return np.bitwise_count(~unmatched)


def _windowed_lcs_lengths(match_masks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the maximum LCS length over windows of twice the benchmark passage's length.

    In a wider window, all the stop words of a short passage would match by chance.
    """
    positions = np.arange(match_masks.shape[1])
    starts = positions[::4, None, None]
    windows = match_masks * (
        (positions >= starts) & (positions < starts + 2 * lengths[:, None])
    )
    return (
        common_subsequence_lengths(windows.reshape(-1, len(positions)))
        .reshape(len(starts), -1)
        .max(axis=0)
    )


def _has_common_ngram(match_masks: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the pairs that share ``length`` consecutive words."""
    ngram_ends = match_masks
    for offset in range(1, length):
        ngram_ends = ngram_ends[:, :-1] << 1 & match_masks[:, offset:]
    return ngram_ends.any(axis=1)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes & _SLOTS - 1).astype(np.int16)


class _BenchmarkBlock:
    """A block of benchmark passages (queries) and their latent vectors, indexed for matching against texts."""

    def __init__(
        self,
        queries: pa.Table,
        idf: np.ndarray,
        projection: np.ndarray,
        config: ContaminationConfig,
    ):
        self._search = config
        self._projection = projection
        self._item_ids = queries["item_id"].to_numpy()
        self._answers = queries["answer"].to_pylist()
        self._words = unpack_rows(queries["words"], np.uint64)
        self._lengths = (self._words != PADDING_TERM).sum(axis=1)
        weights = idf[hashes_to_terms(self._words)]
        self._weight_shares = weights / weights.sum(axis=1, keepdims=True)
        vectors = project(hashes_to_terms(self._words), projection)
        self._norms = np.linalg.norm(vectors, axis=1)
        self._directions = np.ascontiguousarray(
            vectors.T / np.maximum(self._norms, 1e-20)
        )
        self._by_extent = np.argsort(config.min_extent * self._norms)
        self._min_extents = config.min_extent * self._norms[self._by_extent]
        self._sorted_directions = self._directions.T[self._by_extent]
        self._min_cosines = np.where(
            self._lengths < PASSAGE_WORDS, -np.inf, config.min_cosine
        )
        self._slots = _slots(self._words)
        self._runs = NgramIndex(self._words, min(config.min_words, config.run_words))

    def _weight_bounds(
        self, windows: np.ndarray, window: np.ndarray, query_idx: np.ndarray
    ) -> np.ndarray:
        """Return a cheap upper bound on the share of query IDF weight covered in each (window, query) pair."""
        present = np.zeros(len(windows) * _SLOTS, bool)
        present[np.arange(len(windows))[:, None] * _SLOTS + _slots(windows)] = True
        return (
            present.take(window[:, None] * _SLOTS + self._slots[query_idx])
            * self._weight_shares[query_idx]
        ).sum(axis=1)

    def _reaching(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (vector index, query index, cosine) batches for pairs that pass the ``min_extent`` threshold.

        A scalar projection cannot exceed the vector's norm, so the many low-norm vectors skip most queries.
        """
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        for bucket in np.split(
            np.argsort(norms), [len(norms) * 3 // 4, len(norms) * 19 // 20]
        ):
            n_queries = np.searchsorted(
                self._min_extents,
                norms[bucket].max(initial=0) * _ROUNDING_MARGIN,
                "right",
            )
            extents = vectors[bucket] @ self._sorted_directions[:n_queries].T
            row, col = np.divmod(
                np.flatnonzero(extents > self._min_extents[:n_queries]),
                max(n_queries, 1),
            )
            yield bucket[row], self._by_extent[col], extents[row, col] / norms[
                bucket[row]
            ]

    def _latent_candidates(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (passage index, query index, cosine) batches for pairs that are close in the latent space."""
        chunk_size = max(_MAX_COSINES // max(len(self._norms), 64), 64)
        for start in range(0, len(passages.firsts), chunk_size):
            first_rows = passages.firsts[start : start + chunk_size]
            half_vectors = project(
                hashes_to_terms(passages.rows[first_rows[0] : first_rows[-1] + 2]),
                self._projection,
            )
            vectors = (half_vectors[:-1] + half_vectors[1:])[first_rows - first_rows[0]]
            passage_idx, query_idx, cosines = map(
                np.concatenate, zip(*self._reaching(vectors))
            )
            similar = np.flatnonzero(cosines >= self._min_cosines[query_idx])
            windows = passages.words(slice(start, start + chunk_size), margin=1)
            for batch in (
                np.split(similar, range(_MAX_CANDIDATES, len(similar), _MAX_CANDIDATES))
                if len(similar)
                else ()
            ):
                upper_bounds = self._weight_bounds(
                    windows, passage_idx[batch], query_idx[batch]
                )
                batch = batch[upper_bounds >= self._search.min_weight_share]
                if len(batch):
                    yield start + passage_idx[batch], query_idx[batch], cosines[batch]

    def _exact_candidates(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (passage index, query index, cosine) batches for pairs that share an n-gram."""
        for passage_idx, query_idx in self._runs.pairs(passages, _MAX_CANDIDATES):
            vectors = project(
                hashes_to_terms(passages.words(passage_idx)), self._projection
            )
            extents = np.einsum("ij,ji->i", vectors, self._directions[:, query_idx])
            yield passage_idx, query_idx, extents / np.maximum(
                np.linalg.norm(vectors, axis=1), 1e-20
            )

    def _leaks(self, words: TokenHashes) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text index, query index, LCS share, cosine) batches for confirmed matches."""
        passages = Passages.of(words)
        config = self._search
        for passage_idx, query_idx, cosines in chain(
            self._latent_candidates(passages), self._exact_candidates(passages)
        ):
            query_words = self._words[query_idx][:, None, :]
            is_equal = (
                passages.words(passage_idx, margin=1)[:, :, None] == query_words
            ) & (query_words != PADDING_TERM)
            masks = np.packbits(is_equal, axis=2, bitorder="little").view("<u4")[
                :, :, 0
            ]
            has_ngram = _has_common_ngram(masks, config.run_words)
            has_min_weight = (
                is_equal.any(axis=1) * self._weight_shares[query_idx]
            ).sum(axis=1) >= config.min_weight_share
            passed = has_ngram | has_min_weight
            if not passed.any():
                continue
            text_idx = passages.texts[passage_idx[passed]]
            query_idx = query_idx[passed]
            cosines = cosines[passed]
            masks = masks[passed]
            lcs_lengths = _windowed_lcs_lengths(masks, self._lengths[query_idx])
            lcs_shares = lcs_lengths / self._lengths[query_idx]
            is_match = has_ngram[passed] | (
                (lcs_shares >= config.min_lcs_share) & (lcs_lengths >= config.min_words)
            )
            for i in np.flatnonzero(~is_match):
                start, end = words.bounds[text_idx[i] : text_idx[i] + 2]
                is_match[i] = (
                    self._answers[query_idx[i]] in words.hashes[start:end].tobytes()
                )
            yield text_idx[is_match], query_idx[is_match], lcs_shares[
                is_match
            ], cosines[is_match]

    def findings(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return each text's matched item ids and the maximum LCS share and cosine over its matches."""
        max_shares = np.zeros(len(texts))
        max_cosines = np.zeros(len(texts))
        pairs = set()
        for text_idx, query_idx, lcs_shares, cosines in self._leaks(
            tokenize_alphanumeric(texts)
        ):
            np.maximum.at(max_shares, text_idx, lcs_shares)
            np.maximum.at(max_cosines, text_idx, np.minimum(cosines, 1))
            pairs.update(zip(text_idx.tolist(), self._item_ids[query_idx].tolist()))
        matched_idx, item_ids = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
        return (
            to_list_array(
                item_ids, np.searchsorted(matched_idx, np.arange(len(texts) + 1))
            ),
            max_shares,
            max_cosines,
        )

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts that match no benchmark passage in this block."""
        return self.findings(texts)[0].value_lengths().to_numpy() == 0


def _benchmark_passages(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Split benchmark items into overlapping passages.

    The last passage is aligned to the end of the item, so only short items produce short passages.
    """

    def split_into_passages(batches):
        for chunk in split_batches(batches):
            words = tokenize_alphanumeric(chunk["text"])
            answers = tokenize_alphanumeric(chunk["answer"])
            lengths = np.diff(words.bounds)
            last_starts = np.maximum(lengths - PASSAGE_WORDS, 0)
            item_idx, passage_idx = expand_runs(
                np.where(lengths < config.min_words, 0, 1 - (-last_starts // STRIDE))
            )
            starts = words.bounds[item_idx] + np.minimum(
                passage_idx * STRIDE, last_starts[item_idx]
            )
            positions = starts[:, None] + np.arange(PASSAGE_WORDS)
            passages = np.where(
                positions < words.bounds[item_idx + 1, None],
                words.hashes.take(positions, mode="clip"),
                PADDING_TERM,
            )
            answer_hashes, text_hashes = np.split(
                answers.hashes, answers.bounds[1:-1]
            ), np.split(words.hashes, words.bounds[1:-1])
            answer_bytes = [
                answer_hashes[i].tobytes()
                or text_hashes[i][-config.closing_words :].tobytes()
                for i in item_idx
            ]
            terms = hashes_to_terms(passages).astype(np.uint16)
            yield chunk["item_id"].take(item_idx), pack_rows(passages), pack_rows(
                terms
            ), answer_bytes

    answer_expr = "answer" if "answer" in benchmark.columns else "NULL"
    items = benchmark.selectExpr(
        "coalesce(bigint(item_id), -1) AS item_id",
        "text",
        f"string({answer_expr}) AS answer",
    )
    return map_batches(items.distinct(), split_into_passages, _QUERIES_SCHEMA)


def _fit_latent_space(
    corpus: DataFrame,
    n_passages: int,
    queries: DataFrame,
    idf: np.ndarray,
    config: ContaminationConfig,
) -> np.ndarray:
    texts = corpus.select(
        "terms", F.lit((1 - config.benchmark_share) / n_passages).alias("weight")
    )
    passages = queries.select(
        "terms", F.lit(config.benchmark_share / queries.count()).alias("weight")
    )
    return fit_projection(
        passages, idf, config.rank, config.iterations, config.seed, texts
    )


def _benchmark_blocks(
    documents: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> Iterator[_BenchmarkBlock]:
    with scratch(documents.sparkSession) as persist:
        queries = persist(_benchmark_passages(benchmark, config))
        n_bytes = queries.agg(
            F.sum(F.length("answer") + 4 * config.rank + 32 * PASSAGE_WORDS)
        ).first()[0]
        corpus = persist(text_terms(documents))
        idf, n_passages = compute_idf(corpus)
        if not n_bytes or not n_passages:
            return
        projection = _fit_latent_space(corpus, n_passages, queries, idf, config)
        n_blocks = math.ceil(n_bytes / config.block_bytes)
        for block_id in range(n_blocks):
            block = queries.filter(
                F.pmod(F.xxhash64("item_id", "words"), n_blocks) == block_id
            ).toArrow()
            if len(block):
                yield _BenchmarkBlock(block, idf, projection, config)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and the matched benchmark ``item_ids``.

    ``lcs_share`` and ``cosine`` are the maximum over the document's matches, or 0 for a clean document.
    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``; a null item id is reported as -1.
    Matching ignores case and punctuation. Null and empty texts are clean, as are all documents if the
    benchmark is empty. Rows with the same ``doc_id``, including null, are aggregated into one.
    """
    blocks = _benchmark_blocks(documents, benchmark, config)
    scans = [
        map_texts(documents, block.findings, _CONTAMINATION_SCHEMA, ["doc_id"])
        for block in blocks
    ]
    defaults = documents.selectExpr(
        "doc_id", "cast(array() AS array<long>) item_ids", "0D lcs_share", "0D cosine"
    )
    results = reduce(DataFrame.union, scans or [defaults]).groupBy("doc_id")
    results = results.agg(
        F.expr(
            "array_sort(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
        ),
        *(F.max(name).alias(name) for name in ("lcs_share", "cosine")),
    )
    return results.selectExpr(
        "doc_id",
        "size(item_ids) > 0 AS contaminated",
        "item_ids",
        "lcs_share",
        "cosine",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop rows whose own text is contaminated according to ``find_contamination``, leaving the rest unchanged."""
    blocks = _benchmark_blocks(documents, benchmark, config)
    return reduce(filter_texts, (block.is_clean for block in blocks), documents)
