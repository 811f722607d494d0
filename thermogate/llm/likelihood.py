"""Language-model scoring of documents with a byte-level context tree and a word unigram baseline.

Both models assign a log probability to each key (a byte n-gram or a 64-bit word hash) and score a
text by summing over its keys. The key table grows with the corpus and stays distributed. A bounded
number of the most frequent keys is sent to the tasks, and the rest are looked up with a join. This
avoids shuffling the texts and keeps hot keys from skewing the join.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from thermogate.llm.arrays import GOLDEN_GAMMA, to_list_array
from thermogate.llm.context_tree import (
    SUPPORTED_DEPTHS,
    byte_ngrams,
    ngram_probabilities,
)
from thermogate.llm.tasks import split_batches, map_batches, map_texts
from thermogate.llm.words import TokenHashes, tokenize_whitespace
from thermogate.sources.storage import materialize, scratch

_END_OF_TEXT = np.uint64(0)
_COUNTING_BYTES = 1 << 21
_TALLY_KEYS = 1 << 20
_COUNTS_SCHEMA = pa.schema(
    {
        "is_word": pa.bool_(),
        "key": pa.int64(),
        "trained": pa.int64(),
        "occurrences": pa.int64(),
    }
)
_SUM_FIELDS = {
    "n_tokens": pa.int64(),
    "n_known": pa.int64(),
    "base_score": pa.float64(),
}
_SUM_FIELDS |= {"n_bytes": pa.int64(), "score": pa.float64()}
_PARTIAL_SCORES_SCHEMA = pa.schema(
    _SUM_FIELDS
    | {"rare_words": pa.list_(pa.int64()), "rare_grams": pa.list_(pa.int64())}
)


def _keys(texts: pa.Array, depth: int) -> tuple[TokenHashes, TokenHashes]:
    """Return the tokens and byte n-grams of the texts. The end-of-text marker gives every text at least one of each."""
    texts = pc.ascii_lower(texts)
    hashes, offsets = tokenize_whitespace(texts)
    return TokenHashes(
        np.insert(hashes, offsets[1:], _END_OF_TEXT), offsets + np.arange(len(offsets))
    ), byte_ngrams(texts, depth)


class _BoundedCounter:
    """Map-side counter for word or n-gram keys that flushes partial counts to bound memory use."""

    def __init__(self, is_word: bool):
        self._is_word = is_word
        self._parts: list[tuple[np.ndarray, ...]] = []

    def add(self, keys: np.ndarray, is_training: bool) -> Iterator[tuple]:
        keys, counts = np.unique(keys.view(np.int64), return_counts=True)
        self._parts.append((keys, counts * is_training, counts))
        if sum(len(part[0]) for part in self._parts) > 1.5 * _TALLY_KEYS:
            self._merge()
            if len(self._parts[0][0]) > _TALLY_KEYS:
                yield from self.flush()

    def flush(self) -> Iterator[tuple]:
        if self._parts:
            self._merge()
            columns = self._parts.pop()
            yield np.full(len(columns[0]), self._is_word), *columns

    def _merge(self) -> None:
        keys, *counts = zip(*self._parts)
        keys = np.concatenate(keys)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self._parts = [
            (
                keys[starts],
                *(
                    np.add.reduceat(np.concatenate(parts)[order], starts)
                    for parts in counts
                ),
            )
        ]


def _count_keys(texts: DataFrame, depth: int) -> DataFrame:
    def count_partition(batches):
        counters = _BoundedCounter(is_word=True), _BoundedCounter(is_word=False)
        for chunk in split_batches(batches, _COUNTING_BYTES):
            for is_training in pc.unique(chunk["training"]).to_pylist():
                selected_texts = chunk["text"].filter(
                    pc.equal(chunk["training"], is_training)
                )
                for counter, keys in zip(counters, _keys(selected_texts, depth)):
                    yield from counter.add(keys.hashes, is_training)
        for counter in counters:
            yield from counter.flush()

    totals = [F.sum(name).alias(name) for name in ("trained", "occurrences")]
    return (
        map_batches(texts.select("text", "training"), count_partition, _COUNTS_SCHEMA)
        .groupBy("is_word", "key")
        .agg(*totals)
    )


class _FrequentKeys:
    """Sorted lookup table of frequent keys. A hash index serves most lookups, with binary search as the fallback."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by("key")
        self._keys, self._log10_p, self._known = (
            rows[name].to_numpy() for name in ("key", "log10_p", "known")
        )
        self._shift = 63 - len(rows).bit_length()
        self._slots = np.zeros(1 << 64 - self._shift, np.int32)
        frequency_order = np.argsort(rows["occurrences"].to_numpy())
        self._slots[self._slot(self._keys[frequency_order])] = frequency_order

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> self._shift).view(np.int64)

    def add_up(self, texts: TokenHashes) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's known-key count and log probability over its frequent keys, and its remaining keys."""
        keys = texts.hashes.view(np.int64)
        starts = texts.bounds[:-1]
        if not len(self._keys):
            return (
                np.zeros(len(starts), np.int64),
                np.zeros(len(starts)),
                to_list_array(keys, texts.bounds),
            )
        indices = self._slots.take(self._slot(keys)).astype(np.intp)
        misses = np.flatnonzero(self._keys.take(indices) != keys)
        indices[misses] = np.searchsorted(self._keys[:-1], keys[misses])
        rare_positions = misses[self._keys[indices[misses]] != keys[misses]]
        is_known = self._known.take(indices)
        log10_p = self._log10_p.take(indices)
        is_known[rare_positions], log10_p[rare_positions] = False, 0.0
        rare_keys = to_list_array(
            keys[rare_positions], np.searchsorted(rare_positions, texts.bounds)
        )
        return (
            np.add.reduceat(is_known, starts, dtype=np.int64),
            np.add.reduceat(log10_p, starts),
            rare_keys,
        )


def _collect_frequent_keys(
    table: DataFrame, histogram: Sequence[Row], max_keys: int
) -> _FrequentKeys:
    """Collect up to ``max_keys`` of the most frequent keys to the driver, taking only whole histogram bins."""
    cumulative_keys, is_frequent = 0, F.lit(False)
    for row in sorted(histogram, key=lambda row: -row.least):
        cumulative_keys += row.n_keys
        if cumulative_keys <= max_keys:
            is_frequent = F.col("occurrences") >= row.least
    return _FrequentKeys(
        table.filter(is_frequent)
        .select("key", "log10_p", "known", "occurrences")
        .toArrow()
    )


def _histograms(counts: DataFrame) -> tuple[list[Row], list[Row]]:
    """Return log-scale key frequency histograms for words and n-grams, with eight bins per doubling."""
    bins = counts.groupBy("is_word", F.floor(8 * F.log2("occurrences"))).agg(
        F.min("occurrences").alias("least"),
        F.count("*").alias("n_keys"),
        F.count_if(F.col("trained") > 0).alias("n_trained_keys"),
        F.sum("trained").alias("trained"),
    )
    rows = bins.collect()
    return [row for row in rows if row.is_word], [
        row for row in rows if not row.is_word
    ]


def _add_rare_key_scores(
    partial: DataFrame, words: DataFrame, ngrams: DataFrame
) -> DataFrame:
    """Add the rare keys' scores. Duplicate rows contribute equal sums, so totals are divided by the row count."""

    def join_rare_keys(keys_col: str, table: DataFrame) -> DataFrame:
        return partial.select(
            "doc_id", "version", F.explode(keys_col).alias("key")
        ).join(table, "key")

    frequent_scores = partial.drop("rare_words", "rare_grams")
    word_scores = join_rare_keys("rare_words", words).selectExpr(
        "doc_id", "version", "bigint(known) n_known", "log10_p base_score"
    )
    ngram_scores = join_rare_keys("rare_grams", ngrams).selectExpr(
        "doc_id", "version", "log10_p AS score"
    )
    all_scores = frequent_scores.unionByName(
        word_scores, allowMissingColumns=True
    ).unionByName(ngram_scores, allowMissingColumns=True)
    means = [
        F.expr(
            f"sum({name}) {'div' if dtype == pa.int64() else '/'} count(training)"
        ).alias(name)
        for name, dtype in _SUM_FIELDS.items()
    ]
    return (
        all_scores.groupBy("doc_id", "version")
        .agg(F.max("training").alias("training"), *means)
        .drop("version")
    )


def score_likelihood(
    documents: DataFrame,
    learn_from: Column,
    *,
    depth: int = 4,
    max_frequent_keys: int = 1 << 20,
) -> DataFrame:
    """Score all ``documents`` (doc_id, text) with models trained on the rows where ``learn_from`` is true.

    ASCII letters are lower-cased and null text is treated as empty. The result has ``doc_id``, ``training`` and:

    - ``score``, the log10 probability of the text's bytes and end-of-text marker under context-tree weighting
      with contexts of up to ``depth`` bytes; ``n_bytes``, which includes the marker; and ``bits_per_byte``.
    - ``base_score``, the log10 probability of its words and end-of-text marker under a unigram model with
      add-one smoothing; ``n_tokens``; ``n_known``, the number of those tokens seen in training; and
      ``train_tokens``, the token count of the training set.

    Rows with the same id and text all count in training but are deduplicated in the result. Null ids are
    treated like any other id. ``max_frequent_keys`` limits the size of the lookup tables sent to the
    tasks and does not affect the scores.
    """
    if depth not in SUPPORTED_DEPTHS:
        raise ValueError(
            f"depth must be from {SUPPORTED_DEPTHS[0]} to {SUPPORTED_DEPTHS[-1]}"
        )
    texts = documents.select(
        "doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("training")
    )
    with scratch(documents.sparkSession) as persist:
        counts = persist(_count_keys(texts, depth))
        word_histogram, ngram_histogram = _histograms(counts)
        train_tokens = sum(row.trained for row in word_histogram)
        smoothed_total = (
            train_tokens + sum(row.n_trained_keys for row in word_histogram) + 1
        )
        words = counts.filter("is_word").withColumns(
            {
                "log10_p": F.log10((F.col("trained") + 1) / smoothed_total),
                "known": F.col("trained") > 0,
            }
        )
        ngrams = ngram_probabilities(
            counts.filter("NOT is_word"),
            sum(row.n_keys for row in ngram_histogram),
            depth,
        )
        ngrams = persist(ngrams).withColumn("known", F.lit(True))
        frequent_words = _collect_frequent_keys(
            words, word_histogram, max_frequent_keys
        )
        frequent_ngrams = _collect_frequent_keys(
            ngrams, ngram_histogram, max_frequent_keys
        )

        def score_frequent_keys(chunk: pa.Array) -> tuple:
            tokens, ngram_keys = _keys(chunk, depth)
            n_known, base_score, rare_words = frequent_words.add_up(tokens)
            _, score, rare_ngrams = frequent_ngrams.add_up(ngram_keys)
            return (
                np.diff(tokens.bounds),
                n_known,
                base_score,
                np.diff(ngram_keys.bounds),
                score,
                rare_words,
                rare_ngrams,
            )

        versioned_texts = texts.withColumn("version", F.xxhash64("text", "training"))
        partial_scores = persist(
            map_texts(
                versioned_texts,
                score_frequent_keys,
                _PARTIAL_SCORES_SCHEMA,
                ["doc_id", "version", "training"],
            )
        )
        scores = materialize(
            _add_rare_key_scores(partial_scores, words, ngrams), "likelihood"
        )
    bits_per_byte = -F.col("score") / math.log10(2) / F.col("n_bytes")
    return scores.withColumns(
        {
            "bits_per_byte": bits_per_byte,
            "train_tokens": F.lit(train_tokens).cast("long"),
        }
    )
