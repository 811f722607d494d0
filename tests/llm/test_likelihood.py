import math
from collections import defaultdict
from fractions import Fraction
from functools import cache

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    run_sql,
)
from tests.support import tuples
from thermogate.llm import context_tree, jobs, likelihood
from thermogate.llm.expected import UNIGRAM_BASELINE
from thermogate.llm.likelihood import score_likelihood


def binary_decisions(text, depth):
    """Yield (prefix within the byte, context, bit) for each bit of a text. The context is most recent byte first."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (bits[:i], data[offset - depth : offset][::-1], int(bits[i]))
            for i in range(8)
        )


@cache
def weighted(events):
    """Compute the context tree weighting (CTW) probability of (context, bit) pairs as an exact fraction."""
    kt_estimate = Fraction(1)
    bit_counts = [0, 0]
    children = defaultdict(tuple)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]] += ((context[1:], bit),)
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


def reference_score(text, train_texts, depth):
    trees = defaultdict(tuple)
    for prefix, context, bit in (
        event
        for train_text in train_texts
        for event in binary_decisions(train_text, depth)
    ):
        trees[prefix] += ((context, bit),)
    return sum(
        math.log10(weighted((*trees[prefix], (context, bit))) / weighted(trees[prefix]))
        for prefix, context, bit in binary_decisions(text, depth)
    )


@pytest.mark.parametrize(("depth", "max_frequent_keys"), [(2, 0), (4, 12), (3, 10_000)])
def test_scores_match_reference_ctw(spark, monkeypatch, depth, max_frequent_keys):
    monkeypatch.setattr(context_tree, "_SHARD_GRAMS", 10)
    monkeypatch.setattr(likelihood, "_TALLY_KEYS", 8)
    train_texts = ["Abra cadabra abra", "abra abra", "abra abra", "é", None]
    texts = [*train_texts, "cad abra", "zz ñ", ""]
    docs = documents(spark, texts).coalesce(2)
    actual = collect_by_id(
        score_likelihood(
            docs, F.col("doc_id") < 5, depth=depth, max_frequent_keys=max_frequent_keys
        )
    )
    assert [actual[n]["score"] for n in range(8)] == pytest.approx(
        [reference_score(t, train_texts, depth) for t in texts]
    )
    assert (actual[5]["n_tokens"], actual[5]["n_known"], actual[5]["train_tokens"]) == (
        3,
        2,
        13,
    )
    assert actual[5]["base_score"] == pytest.approx(math.log10(1 * 7 * 6 / 18**3))


def test_handles_edge_cases_and_duplicate_ids(spark_at_scale):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        random_text(400, 1),
        random_text(40, 2),
        "Qzx#7 jjw%",
    ]
    docs = documents(spark_at_scale, texts, [*range(8), 3, None, 20, 21], clashing=True)
    actual = collect_by_id(
        score_likelihood(docs, ~F.col("doc_id").isin(20, 21) | F.col("doc_id").isNull())
    )
    assert len(actual) == len(texts) - 1 and all(
        -math.inf < row["score"] < 0 for row in actual.values()
    )
    assert actual[0]["score"] == actual[1]["score"] and (
        actual[3]["n_tokens"],
        actual[3]["n_bytes"],
    ) == (2, 2)
    assert (
        actual[6]["bits_per_byte"]
        < 0.1
        < actual[20]["bits_per_byte"]
        < 3
        < actual[21]["bits_per_byte"]
    )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = collect_by_id(
        score_likelihood(documents(spark, ["abc"]), F.lit(None).cast("boolean"))
    ).values()
    assert (row["bits_per_byte"], row["base_score"], row["train_tokens"]) == (
        pytest.approx(8),
        0,
        0,
    )
    assert tuples(score_likelihood(documents(spark, []), F.lit(True))) == []


def test_unigram_baseline_matches_reference_sql(spark, tiny_dir):
    expected = sorted(
        run_sql(
            UNIGRAM_BASELINE, documents=pq.read_table(f"{tiny_dir}/documents.parquet")
        )
    )
    actual = sorted(tuples(jobs.likelihood_scores(spark, tiny_dir)))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
