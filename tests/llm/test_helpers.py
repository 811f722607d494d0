import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import reference_components
from tests.support import tuples
from thermogate.llm.components import connected_components
from thermogate.llm.tasks import split_batches, map_batches, map_groups
from thermogate.llm.words import tokenize_alphanumeric, hash_ngrams, tokenize_whitespace
from thermogate.sources.storage import scratch


def hashes_per_text(tokens):
    return [
        tokens.hashes[start:end].tolist()
        for start, end in zip(tokens.bounds, tokens.bounds[1:])
    ]


@given(st.lists(st.none() | st.text("ab\0é \n\t", max_size=40), min_size=1, max_size=8))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    hashes = hashes_per_text(
        tokenize_whitespace(pa.array(["skipped", *texts], pa.string())[1:])
    )
    pairs = {
        pair
        for text, text_hashes in zip(texts, hashes)
        for pair in zip((text or "").split(), text_hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_tokenize_alphanumeric_ignores_case_and_punctuation_and_splits_ideographs():
    actual, expected = hashes_per_text(
        tokenize_alphanumeric(
            pa.array(["“Élan”—«VITAL», l'été… 日本。", "élan vital l été 日 本"])
        )
    )
    assert actual == expected and len(expected) == 6


def test_ngrams_do_not_cross_text_boundaries():
    actual = hashes_per_text(
        hash_ngrams(
            tokenize_whitespace(
                pa.array(["a b c d", "", "b c d", "b c", None, "c b d"])
            ),
            3,
        )
    )
    assert list(map(len, actual)) == [2, 1, 1, 1, 1, 1]
    assert (
        actual[0][1:] == actual[2] != actual[5] and actual[1] == actual[4] != actual[3]
    )


def test_split_batches_limits_size_and_preserves_rows():
    texts = ["a" * 900, None, "b" * 50_000, *["c"] * 20]
    batches = list(split_batches([pa.record_batch({"text": texts})], 2000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 4


def batch_sizes(session):
    df = session.range(0, 1000, 1, 1).selectExpr("rpad(string(id), 10000, 'x') AS text")
    schema = pa.schema({"rows": pa.int64()})
    return [
        size
        for (size,) in tuples(
            map_batches(df, lambda batches: [[list(map(len, batches))]], schema)
        )
    ]


def test_map_batches_uses_small_batches_for_long_texts(spark):
    sizes = batch_sizes(spark.newSession())
    assert sum(sizes) == 1000 and max(sizes) < 250


def test_map_batches_respects_session_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    assert batch_sizes(session) == [1000]


def test_map_groups_reassembles_groups_spanning_multiple_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(200).selectExpr("id", "bigint(sqrt(id)) AS part")
    schema = pa.schema({"part": pa.int64(), "ids": pa.list_(pa.int64())})
    actual = map_groups(
        df,
        ["part"],
        "id",
        lambda group: (group["part"][:1], [group["id"].to_pylist()]),
        schema,
    )
    assert dict(tuples(actual)) == {
        part: list(range(part**2, min((part + 1) ** 2, 200))) for part in range(15)
    }


def test_connected_components_match_reference_for_chain_star_and_random_edges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    chain = rng.sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    edges += np.random.default_rng(1).integers(2000, 2300, (200, 2)).tolist()
    edges_df = session.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    with scratch(session) as checkpoint:
        actual = dict(tuples(connected_components(edges_df, checkpoint)))
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in expected.items() if node != root}
