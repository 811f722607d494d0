import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import reference_components
from tests.support import tuples
from thermogate.llm.linkage import link_within_buckets
from thermogate.sources.storage import scratch
from thermogate.sources.tables import create_local_table

MEMBERS_SCHEMA = {
    "bucket": "bigint",
    "node": "bigint",
    "payload": "bigint",
    "anchor": "boolean",
    "load": "double",
}


def link_points(spark, points, is_anchor=lambda point: True, **options):
    """Link 1-D points at most 1 apart, in blocks of ten. Return the connected components and deferred nodes."""

    def make_comparator(payloads):
        positions = payloads.to_numpy()
        return lambda indices: np.abs(positions[indices, None] - positions) <= 1

    rows = [
        dict(zip(MEMBERS_SCHEMA, (7, node, point, is_anchor(point), 0.1)))
        for node, point in enumerate(points)
    ]
    with scratch(spark) as checkpoint:
        edges, deferred = map(
            tuples,
            link_within_buckets(
                create_local_table(spark, rows, MEMBERS_SCHEMA),
                make_comparator,
                checkpoint,
                **options
            ),
        )
    assert all(parent <= node for node, parent in edges)
    return reference_components(range(len(points)), edges), {
        node for (node,) in deferred
    }


def reference_point_components(points):
    nodes = range(len(points))
    return reference_components(
        nodes,
        [(a, b) for a, b in combinations(nodes, 2) if abs(points[a] - points[b]) <= 1],
    )


def test_outlier_with_smallest_id_does_not_defer_other_nodes(spark):
    points = [500, *[0, 1] * 50]
    assert link_points(spark, points, max_strips=1) == (
        reference_point_components(points),
        set(),
    )


@pytest.mark.parametrize(
    "is_anchor", [lambda point: True, lambda point: point % 2 == 0]
)
def test_tiling_finds_cross_block_edges(spark, is_anchor):
    points = random.Random(1).sample(range(150), 90)
    assert link_points(spark, points, is_anchor) == (
        reference_point_components(points),
        set(),
    )


def test_defers_entire_bucket_when_max_strips_is_exceeded(spark):
    assert link_points(spark, range(0, 120, 2), max_strips=2)[1] == set(range(60))
