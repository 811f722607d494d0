import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    reference_components,
    documents,
    random_text,
    words,
)
from tests.support import to_multiset, collect_dicts, stored, tuples
from thermogate.llm import jobs, near_duplicates
from thermogate.llm.darts import WeightedSets, dart_signatures
from thermogate.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)


def reference_clusters(texts_by_id):
    def count_shingles(text):
        tokens = (text or "").lower().split()
        return Counter(tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)))

    shingles = {doc_id: count_shingles(text) for doc_id, text in texts_by_id.items()}
    candidate_pairs = (
        pair
        for pair in combinations(shingles, 2)
        if not shingles[pair[0]].keys().isdisjoint(shingles[pair[1]])
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * (shingles[a] & shingles[b]).total()
        >= 4 * (shingles[a] | shingles[b]).total()
    ]
    return reference_components(shingles, edges)


def classes(df):
    return {doc_id: row["cluster_id"] for doc_id, row in collect_by_id(df).items()}


@pytest.mark.parametrize(("size", "scale"), [(3, 0.4), (40, 3.0), (4000, 1.0)])
def test_signature_match_rate_estimates_weighted_jaccard_similarity(size, scale):
    rng = np.random.default_rng(size)
    elements = rng.integers(2**63, size=(40, 1, size), dtype=np.uint64)
    weights = rng.exponential(scale, (40, 2, size))
    sets = WeightedSets(
        np.repeat(np.arange(80), size),
        np.repeat(elements, 2, axis=1).ravel(),
        weights.ravel(),
    )
    signatures = dart_signatures(sets, 80, 256).reshape(40, 2, 256)
    similarities = weights.min(axis=1).sum(axis=1) / weights.max(axis=1).sum(axis=1)
    errors = (signatures[:, 0] == signatures[:, 1]).mean(axis=1) - similarities
    assert abs(errors.mean()) < 0.015 and errors.std() < 0.045


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [random_text(count, count) for count in (0, 1, 7, 500, 3000)]
    batch_signatures = NearDuplicateConfig().signatures(pa.array(texts))
    assert all(
        (NearDuplicateConfig().signatures(pa.array([text])) == row).all()
        for text, row in zip(texts, batch_signatures)
    )


@pytest.mark.parametrize(
    ("session", "block_members"), [("spark", 512), ("spark_at_scale", 12)]
)
def test_clusters_match_brute_force(request, monkeypatch, session, block_members):
    monkeypatch.setattr(near_duplicates, "_BLOCK_MEMBERS", block_members)
    rng = random.Random(9)
    base_words = words(150, 1)
    window_words = words(700, 2)
    threshold_words = words(104, 3)

    def make_edited_text(n_edits):
        positions = rng.sample(range(len(base_words)), n_edits)
        return " ".join(
            f"edit{rng.random()}" if i in positions else word
            for i, word in enumerate(base_words)
        )

    texts = [make_edited_text(rng.randint(1, 5)) for _ in range(60)]
    texts += [
        " ".join(window_words[start : start + 200]) for start in range(0, 500, 18)
    ]
    texts += [
        f"{random_text(60, 4)} {random_text(rng.randint(3, 40), 100 + seed)}"
        for seed in range(50)
    ]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:84]),
        " ".join(threshold_words[-83:]),
        "\n".join(threshold_words).upper(),
    ]
    texts += [
        texts[0],
        texts[0],
        "la " * 100,
        "la " * 90,
        "la " * 50,
        *(random_text(80, 200 + seed) for seed in range(30)),
    ]
    ids = rng.sample(range(-100, 1000), len(texts))
    actual = classes(
        cluster_near_duplicates(documents(request.getfixturevalue(session), texts, ids))
    )
    assert actual == reference_clusters(dict(zip(ids, texts)))


def make_texts_with_shared_passage(suffix_lengths):
    """Build one text per suffix length: a shared 124-word prefix followed by that many unique words."""
    passage = random_text(124, 5)
    return [
        " ".join([passage, *(f"own{n}x{i}" for i in range(length))])
        for n, length in enumerate(suffix_lengths)
    ]


@pytest.fixture
def searches(monkeypatch):
    """Defer every bucket that requires tiling, and record the number of nodes passed to each search."""
    node_counts = []
    original_link = near_duplicates._link
    monkeypatch.setattr(near_duplicates, "_BLOCK_MEMBERS", 8)
    monkeypatch.setattr(near_duplicates, "_CHEAP_STRIPS", 0)
    monkeypatch.setattr(
        near_duplicates,
        "_link",
        lambda df, *args: node_counts.append(df.count()) or original_link(df, *args),
    )
    return node_counts


def test_prunes_texts_sharing_only_a_passage_before_pairwise_comparison(
    spark, searches
):
    texts = make_texts_with_shared_passage(range(16, 96))
    assert classes(
        cluster_near_duplicates(documents(spark, texts))
    ) == reference_clusters(dict(enumerate(texts)))
    assert searches == [len(texts)]


def test_pruning_large_buckets_preserves_pairs_at_exact_threshold(
    spark_at_scale, searches
):
    texts = make_texts_with_shared_passage([*[24] * 40, *range(31, 71)])
    texts += [
        f"{text} {random_text(36 + i % 2, 300 + i)}"
        for i, text in enumerate(texts[:12])
    ]
    expected = reference_clusters(dict(enumerate(texts)))
    assert len(set(expected.values())) == len(texts) - 6
    assert (
        classes(cluster_near_duplicates(documents(spark_at_scale, texts))) == expected
    )
    assert len(searches) == 2 and searches[1] <= 46


def test_handles_edge_cases_and_duplicate_ids(spark_at_scale):
    texts = [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + "more",
        "x",
        "x",
        "x",
        "one version",
        "another version",
    ]
    docs = documents(
        spark_at_scale, texts, [*range(9), 3, None, None, 9, 9], clashing=True
    )
    roots = [0, 0, 0, 3, 4, 5, 6, 7, 7, 9]
    expected = [
        (doc_id, root, doc_id == root)
        for doc_id, root in [*enumerate(roots), (None, None), (None, None)]
    ]
    assert to_multiset(cluster_near_duplicates(docs)) == to_multiset(expected)
    deduplicated_rows = collect_dicts(drop_near_duplicates(docs))
    input_rows = collect_dicts(docs)
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        [*set(roots), None, None]
    )
    assert all(row in input_rows for row in deduplicated_rows)


def test_handles_empty_table(spark):
    assert tuples(drop_near_duplicates(documents(spark, []))) == []


def test_job_matches_brute_force(spark, tiny_dir):
    expected = reference_clusters(
        {row["doc_id"]: row["text"] for row in stored(tiny_dir, "documents")}
    )
    assert (
        len(set(expected.values())) < len(expected)
        and classes(jobs.near_duplicates(spark, tiny_dir)) == expected
    )
