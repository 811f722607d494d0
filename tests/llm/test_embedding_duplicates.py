import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import run_sql
from tests.support import to_multiset, tuples
from thermogate.llm import jobs
from thermogate.llm.binary_codes import Quantiser, normalize_rows
from thermogate.llm.embedding_duplicates import (
    CosineSearchConfig,
    cluster_embedding_duplicates,
)
from thermogate.llm.expected import EMBEDDING_COMPONENTS
from thermogate.sources.tables import create_local_table

EMBEDDINGS_SCHEMA = {
    "vec_id": "bigint",
    "embedding": "array<float>",
    "label": "int",
    "node": "string",
    "copies": "string",
}


def embeddings(spark, rows):
    return create_local_table(
        spark, [dict(zip(EMBEDDINGS_SCHEMA, row)) for row in rows], EMBEDDINGS_SCHEMA
    )


def make_pairs_with_cosine(cosine, count, dimension=64):
    base, noise = np.random.default_rng(5).normal(size=(2, count, dimension))
    base = normalize_rows(base)
    orthogonal = normalize_rows(
        noise - (noise * base).sum(axis=1, keepdims=True) * base
    )
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cosine", [0.0, 0.93])
def test_cosine_estimates_are_unbiased_and_within_reported_deviation(cosine):
    quantiser, (left, right) = Quantiser(64, seed=0), make_pairs_with_cosine(
        cosine, 2000
    )
    codes = quantiser.encode(left), quantiser.encode(right)
    errors = (quantiser.estimate(*codes).diagonal() - cosine) / quantiser.deviation(
        *codes, cosine
    )
    assert codes[0].signs.shape == (2000, 16)
    assert abs(errors.mean()) < 0.1 and errors.std() < 1.05 and abs(errors).max() < 5


@pytest.mark.parametrize("population", [10**4, 10**6, 10**8])
def test_pairs_at_similarity_threshold_share_a_cell(population):
    config = CosineSearchConfig()
    left_cells, right_cells = (
        config.cells(vectors, population)
        for vectors in make_pairs_with_cosine(config.threshold, 3000)
    )
    assert (left_cells[:, :, None] == right_cells[:, None, :]).any(
        axis=(1, 2)
    ).mean() > 0.99


@pytest.mark.parametrize(
    "search", [CosineSearchConfig(), CosineSearchConfig(cell_rows=40, tile_rows=30)]
)
def test_edges_and_components_match_brute_force(spark_at_scale, search):
    rng = np.random.default_rng(8)
    arc = np.column_stack(
        [np.cos(np.arange(9) * 0.3), np.sin(np.arange(9) * 0.3), np.zeros((9, 14))]
    )
    cluster = rng.normal(size=16) + 0.25 * rng.normal(size=(130, 16))
    vectors = np.concatenate(
        [
            arc,
            cluster,
            np.repeat(cluster[:3], 9, axis=0),
            5 * cluster[:4],
            rng.normal(size=(150, 16)),
        ]
    )
    labels = [0] * 9 + rng.choice([0, 0, 0, 1], len(vectors) - 9).tolist()
    embeddings_df = embeddings(
        spark_at_scale,
        zip(rng.permutation(len(vectors)).tolist(), vectors.tolist(), labels),
    )
    expected = run_sql(EMBEDDING_COMPONENTS, embeddings=embeddings_df.toArrow())
    assert max(row[1] for row in expected) > 30
    assert to_multiset(
        cluster_embedding_duplicates(embeddings_df, search)
    ) == to_multiset(expected)


def test_invalid_vectors_form_singleton_clusters(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e38, 2e38], 1),
        (31, None, 1),
    ]
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(12), 20, 21, 22, None)
    ]
    actual = cluster_embedding_duplicates(embeddings(spark, rows))
    assert to_multiset(actual) == to_multiset(
        [*singletons, (30, 1, 30, True), (31, 1, 30, False)]
    )
    assert tuples(cluster_embedding_duplicates(embeddings(spark, []))) == []


def test_job_matches_reference_sql(spark, tiny_dir):
    expected = run_sql(
        EMBEDDING_COMPONENTS, embeddings=pq.read_table(f"{tiny_dir}/embeddings.parquet")
    )
    assert to_multiset(jobs.embedding_duplicates(spark, tiny_dir)) == to_multiset(
        expected
    )
