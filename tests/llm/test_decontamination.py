"""Tests for benchmark decontamination. All benchmark questions defined here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    words,
)
from tests.support import collect_dicts, stored, tuples
from thermogate.llm import decontamination, jobs, latent_space
from thermogate.llm.arrays import pack_rows
from thermogate.llm.decontamination import (
    ContaminationConfig,
    common_subsequence_lengths,
    drop_contaminated,
    find_contamination,
)
from thermogate.llm.words import tokenize_alphanumeric


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string, answer string")


@given(st.text("abc", max_size=32), st.text("abc", min_size=1, max_size=64))
def test_bit_parallel_lcs_matches_dynamic_programming(pattern, text):
    row = [0] * (len(pattern) + 1)
    for char in text:
        prev_row = row.copy()
        for i, pattern_char in enumerate(pattern):
            row[i + 1] = (
                prev_row[i] + 1
                if char == pattern_char
                else max(prev_row[i + 1], row[i])
            )
    masks = [
        sum(1 << i for i, pattern_char in enumerate(pattern) if pattern_char == char)
        for char in text
    ]
    assert common_subsequence_lengths(np.array([masks], np.uint32)) == [row[-1]]


def test_randomised_svd_recovers_leading_subspace(spark, monkeypatch):
    monkeypatch.setattr(latent_space, "_SHARD_PASSAGES", 150)
    rng = np.random.default_rng(0)
    terms = (
        1 + rng.integers(6, size=(400, 1)) * 10 + rng.integers(10, size=(400, 32))
    ).astype(np.uint16)
    idf = rng.uniform(1, 2, latent_space.N_TERMS).astype(np.float32)
    passages_df = spark.createDataFrame(
        pa.table({"terms": pack_rows(terms), "weight": np.ones(400)})
    )
    basis = (
        latent_space.fit_projection(passages_df, idf, rank=6, iterations=2, seed=0)
        / idf[:, None]
    )[:61]
    matrix = np.array([np.bincount(row, minlength=61) for row in terms]) * idf[:61]
    exact_basis = np.linalg.svd(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[
        2
    ][:6]
    assert np.linalg.svd(exact_basis @ basis)[1] == pytest.approx(np.ones(6), abs=1e-3)


@pytest.mark.parametrize(
    "search", [ContaminationConfig(), ContaminationConfig(block_bytes=400_000)]
)
def test_detects_copies_excerpts_and_paraphrases_when_item_count_exceeds_rank(
    spark, search
):
    rng = random.Random(1)
    items = [words(rng.randint(12, 70), seed) for seed in range(400)]

    def paraphrase(item):
        return [
            f"other{i}" if i % 5 == 2 else f"{word} so" if i % 9 == 4 else word
            for i, word in enumerate(item)
        ]

    transforms = [
        lambda item: item,
        lambda item: [f"{word.upper()}," for word in item],
        lambda item: item[-30:],
        paraphrase,
    ]
    leaks = [" ".join(transforms[n % 4](item)) for n, item in enumerate(items[:200])]
    texts = [
        f"{random_text(n % 90, 1000 + n)} {leak} {random_text(n % 70, 2000 + n)}"
        for n, leak in enumerate(leaks)
    ]
    texts += [random_text(300, 3000 + n) for n in range(200)]
    benchmark_df = benchmark(
        spark, [(n, " ".join(item), None) for n, item in enumerate(items)]
    )
    actual = collect_by_id(
        find_contamination(documents(spark, texts), benchmark_df, search)
    )
    assert not any(actual[n]["contaminated"] for n in range(200, 400))
    assert all(actual[n]["item_ids"] == [n] for n in range(200) if n % 4 < 3)
    assert np.mean([actual[n]["item_ids"] == [n] for n in range(3, 200, 4)]) >= 0.95


def test_detects_short_items_in_large_benchmark(spark):
    items = [words(8 + n % 13, n) for n in range(10_000)]
    leaks = dict(enumerate(items[:2000]))
    # Replace every sixth word so that the paraphrases share no long n-gram with their benchmark item.
    paraphrased_ids = [n for n in range(2000, 3000) if len(items[n]) >= 12]
    leaks |= {
        n: ["other" if i % 6 == 3 else word for i, word in enumerate(items[n])]
        for n in paraphrased_ids
    }
    texts = [
        " ".join(words(n % 53, 20_000 + n) + leak + words(n % 47, 30_000 + n))
        for n, leak in leaks.items()
    ]
    clean_ids = range(40_000, 40_200)
    docs = documents(
        spark, texts + [random_text(300, n) for n in clean_ids], [*leaks, *clean_ids]
    )
    actual = collect_by_id(
        find_contamination(
            docs,
            benchmark(
                spark, [(n, " ".join(item), None) for n, item in enumerate(items)]
            ),
        )
    )
    missed = [
        sum(n not in actual[n]["item_ids"] for n in ids)
        for ids in (range(2000), paraphrased_ids)
    ]
    assert missed[0] == 0 and missed[1] <= 0.01 * len(
        paraphrased_ids
    ), f"missed {missed} of {[2000, len(paraphrased_ids)]}"
    assert not any(actual[n]["contaminated"] for n in clean_ids)


def test_detects_verbatim_items_at_any_offset_without_latent_search(spark):
    items = [random_text(length, length) for length in (8, 17, 31, 32, 33, 70)]
    cases = [
        (n, prefix_len, suffix_len)
        for n in range(len(items))
        for prefix_len in range(34)
        for suffix_len in (0, 40)
    ]
    texts = [
        f"{random_text(prefix_len, 100)} {items[n]} {random_text(suffix_len, 101)}"
        for n, prefix_len, suffix_len in cases
    ]
    benchmark_df = benchmark(spark, [(n, item, None) for n, item in enumerate(items)])
    actual = collect_by_id(
        find_contamination(
            documents(spark, texts), benchmark_df, ContaminationConfig(min_extent=1e9)
        )
    )
    assert [
        (actual[n]["item_ids"], actual[n]["lcs_share"]) for n in sorted(actual)
    ] == [([c[0]], 1) for c in cases]


def test_detects_long_excerpts_from_any_item_offset(spark):
    item = [f"rare{n}" for n in range(70)]
    spans = [
        (start, length)
        for length in (12, 13, 19, 21)
        for start in range(len(item) - length + 1)
    ]
    texts = [
        " ".join(words(n % 37, n) + item[start : start + length] + words(n % 5, n))
        for n, (start, length) in enumerate(spans)
    ]
    actual = collect_by_id(
        find_contamination(
            documents(spark, texts), benchmark(spark, [(1, " ".join(item), "unquoted")])
        )
    )
    misclassified = [
        span
        for n, span in enumerate(spans)
        if actual[n]["contaminated"] != (span[1] >= 13)
    ]
    assert (
        not misclassified
    ), f"{len(misclassified)} of {len(spans)} excerpts are misjudged"


def test_flags_reordered_question_only_when_answer_is_present(spark):
    question = words(24, 1)
    reordered = " ".join(question[16:] + question[8:16] + question[:8])
    texts = [
        f"{reordered}? {random_text(200, 2)} Forty-two moons.",
        f"{reordered}? Nobody knows.",
        random_text(3000, 3),
    ]
    benchmark_df = benchmark(spark, [(7, " ".join(question), "forty two moons")])
    actual = collect_by_id(find_contamination(documents(spark, texts), benchmark_df))
    assert [actual[n]["item_ids"] for n in range(3)] == [[7], [], []] and actual[0][
        "lcs_share"
    ] < 0.6


def test_does_not_flag_widely_scattered_words_of_short_item(spark):
    item = [f"rare{n}" for n in range(12)]
    texts = [
        " ".join(f"{word} {random_text(gap, word)}" for word in item) for gap in (3, 1)
    ] + [random_text(30_000, 3)]
    actual = collect_by_id(
        find_contamination(
            documents(spark, texts), benchmark(spark, [(1, " ".join(item), None)])
        )
    )
    assert [actual[n]["contaminated"] for n in range(3)] == [False, True, False]


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = random_text(20, 1)
    texts = [*EDGE_CASE_TEXTS, f"{random_text(40_000, 2)} {item}", item, "x"]
    docs = documents(spark, texts, [*range(9), None, 3], clashing=True)
    benchmark_df = benchmark(
        spark,
        [
            (None, item, None),
            (5, item, ""),
            (5, item, ""),
            (6, None, "x"),
            (7, "a b", None),
        ],
    )
    actual = {
        doc_id: row["item_ids"]
        for doc_id, row in collect_by_id(find_contamination(docs, benchmark_df)).items()
    }
    assert actual == dict.fromkeys(range(8), []) | {8: [-1, 5], None: [-1, 5]}
    assert collect_dicts(drop_contaminated(docs, benchmark_df)) == collect_dicts(
        docs.filter("doc_id < 8")
    )


def test_handles_empty_tables(spark):
    assert tuples(
        find_contamination(documents(spark, ["a"]), benchmark(spark, []))
    ) == [(0, False, [], 0, 0)]
    assert (
        tuples(
            find_contamination(
                documents(spark, []), benchmark(spark, [(1, random_text(20, 1), None)])
            )
        )
        == []
    )


def test_job_matches_brute_force_substring_search(spark, data_dir):
    items = stored(data_dir, "benchmark")
    expected = {
        row["doc_id"]: [
            item["item_id"]
            for item in items
            if item["text"].lower() in row["text"].lower()
        ]
        for row in stored(data_dir, "documents")
    }
    actual = collect_by_id(jobs.benchmark_contamination(spark, data_dir))
    assert (
        any(expected.values())
        and {doc_id: row["item_ids"] for doc_id, row in actual.items()} == expected
    )


def test_gram_product_over_full_texts_matches_dense_computation(spark):
    long_text = random_text(270_000, 3, syllables=("ka", "lo", "mi"))
    texts = [
        None,
        "",
        random_text(5, 1),
        random_text(100, 2),
        random_text(100, 2),
        long_text,
    ]
    weights = [1, 1, 2, 3, 3, 0.05]
    rng = np.random.default_rng(0)
    idf = rng.uniform(1, 2, latent_space.N_TERMS).astype(np.float32)
    idf[latent_space.PADDING_TERM] = 0
    basis = rng.standard_normal((latent_space.N_TERMS, 4), np.float32)
    table = pa.table(
        {"terms": pa.nulls(len(texts), pa.binary()), "text": texts, "weight": weights}
    )
    actual = latent_space._gram_product(
        spark.createDataFrame(table).coalesce(1), idf, basis
    )

    passages = latent_space.Passages.of(tokenize_alphanumeric(pa.array(texts)))
    term_ids, term_indices = np.unique(
        latent_space.hashes_to_terms(passages.words()), return_inverse=True
    )
    matrix = (
        np.array([np.bincount(row, minlength=len(term_ids)) for row in term_indices])
        * idf[term_ids]
    )
    scales = np.take(weights, passages.texts) / np.maximum(
        (matrix**2).sum(axis=1), 1e-9
    )
    assert actual[term_ids] == pytest.approx(
        matrix.T @ (matrix @ basis[term_ids] * scales[:, None]), rel=1e-4, abs=1e-3
    )


def test_every_document_in_large_corpus_contributes_to_latent_space(spark):
    topics = [f"topic{n}" for n in range(40)]
    docs = documents(spark, [f"{topic} " * 50_000 for topic in topics])
    (block,) = decontamination._benchmark_blocks(
        docs, benchmark(spark, [(1, random_text(20, 1), None)]), ContaminationConfig()
    )
    vectors = block._projection[
        latent_space.hashes_to_terms(tokenize_alphanumeric(pa.array(topics)).hashes)
    ]
    assert (np.linalg.norm(vectors, axis=1) > 1).sum() == len(topics)


def test_fit_uses_stored_terms_and_matches_fit_on_raw_text(spark, monkeypatch):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, *(random_text(length, length) for length in range(1, 200))],
    )
    original_fit = decontamination.fit_projection
    columns = []
    expected = []

    def fit_on_text_and_terms(*args):
        *leading_args, corpus_df = args
        columns.extend(corpus_df.columns)
        expected.append(
            original_fit(
                *leading_args,
                docs.selectExpr("text", f"{corpus_df.first().weight}D AS weight"),
            )
        )
        return original_fit(*args)

    monkeypatch.setattr(decontamination, "fit_projection", fit_on_text_and_terms)
    (block,) = decontamination._benchmark_blocks(
        docs,
        benchmark(spark, [(1, random_text(20, 1), None)]),
        ContaminationConfig(rank=2),
    )
    assert columns == ["terms", "weight"]
    assert np.allclose(np.abs(block._projection), np.abs(expected[0]), atol=1e-3)


@pytest.mark.parametrize("n_vectors", [1, 500])
def test_pruning_by_norm_preserves_all_candidate_pairs(n_vectors):
    rng = np.random.default_rng(0)
    query_words = latent_space.Passages.of(
        tokenize_alphanumeric(pa.array([random_text(8 + n % 24, n) for n in range(60)]))
    ).words()
    queries = pa.table(
        {
            "item_id": range(len(query_words)),
            "words": pack_rows(query_words),
            "answer": [b"x"] * len(query_words),
        }
    )
    projection = rng.standard_normal((latent_space.N_TERMS, 3))
    block = decontamination._BenchmarkBlock(
        queries, np.ones(latent_space.N_TERMS), projection, ContaminationConfig()
    )
    vectors = rng.standard_normal((n_vectors, 3)) * rng.lognormal(size=(n_vectors, 1))
    actual = [
        pair
        for vector_indices, query_indices, _ in block._reaching(vectors)
        for pair in zip(vector_indices, query_indices)
    ]
    assert sorted(actual) == list(
        zip(*np.nonzero(vectors @ block._directions > 0.4 * block._norms))
    )
