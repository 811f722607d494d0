"""Single-linkage clustering within buckets of any size, with bounded task sizes and no pairwise self-join.

A large bucket is split into blocks, and its pivot (``leader``), the highest-degree member of one
block, is replicated to all of them. Members that reach the pivot within their block are already
connected and need no comparison with one another, so a bucket of near-duplicates takes linear time.
The unconnected members (flagged ``straggles``) are split into strips, and each strip is compared
with each block. One such (strip, block) pair is a tile.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.execution import lookup
from thermogate.functions.columns import alias_columns
from thermogate.llm.components import EDGES_SCHEMA, find_component_roots
from thermogate.llm.tasks import map_groups
from thermogate.sources.storage import PersistFn

# Takes a block's payloads and returns a function that maps member indices to their rows of the adjacency matrix.
Comparison = Callable[[pa.Array], Callable[[np.ndarray], np.ndarray]]

_PIVOTS_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "blocks": pa.int64(), "leader": pa.int64()}
)
_LINK_RESULTS_SCHEMA = pa.schema(
    [
        ("bucket", pa.int64()),
        *EDGES_SCHEMA,
        ("straggles", pa.bool_()),
        ("load", pa.float64()),
    ]
)


class Linkage(NamedTuple):
    """The ``links`` (node, parent) found, and the ``deferred`` members (node), whose links may be incomplete."""

    links: DataFrame
    deferred: DataFrame


def _block_count_expr(condition: str) -> str:
    return f"least(count_if({condition}), ceil(sum(IF({condition}, load, 0))))"


def _select_pivots(
    members: DataFrame, large_buckets: DataFrame, compare: Comparison
) -> DataFrame:
    """Select the highest-degree member of one block as each large bucket's pivot.

    An outlier pivot would leave a whole bucket of near-duplicates to be compared in tiles.
    """

    def select_pivot(block: pa.RecordBatch) -> list[pa.Array]:
        degrees = compare(block["payload"])(np.arange(len(block))).sum(axis=1)
        return (
            block.select(["bucket", "blocks", "node"])
            .slice(degrees.argmax(), 1)
            .columns
        )

    bucket_members = lookup(
        members, large_buckets, ["bucket"], "inner", spread_by=["node"]
    )
    candidates = bucket_members.filter(
        "pmod(xxhash64(node), blocks) = pmod(xxhash64(smallest), blocks)"
    )
    return map_groups(
        candidates.select("bucket", "blocks", "node", "payload"),
        ["bucket"],
        "node",
        select_pivot,
        _PIVOTS_SCHEMA,
    )


def _link_in_blocks(block_members: DataFrame, compare: Comparison) -> DataFrame:
    def link_block(block: pa.RecordBatch) -> tuple:
        nodes = block["node"].to_numpy()
        get_adjacency = compare(block["payload"])
        pivot_index = block["leads"].to_numpy(zero_copy_only=False).argmax()
        matches_pivot = get_adjacency(np.array([pivot_index]))[0]
        parents = np.where(matches_pivot, nodes[matches_pivot.argmax()], nodes)
        unmatched_indices = np.flatnonzero(~matches_pivot)
        if len(unmatched_indices):
            left, right = np.nonzero(get_adjacency(unmatched_indices))
            parents = find_component_roots(parents, unmatched_indices[left], right)
        return (
            block["bucket"],
            nodes,
            parents,
            parents != parents[pivot_index],
            block["load"],
        )

    link_inputs = block_members.select(
        "bucket", "block", "node", "payload", "load", "leads"
    )
    return map_groups(
        link_inputs, ["bucket", "block"], "node", link_block, _LINK_RESULTS_SCHEMA
    )


def _assign_blocks(members: DataFrame, pivots: DataFrame) -> DataFrame:
    hash_block_expr = "array(pmod(xxhash64(node), coalesce(blocks, 1)))"
    return lookup(members, pivots, ["bucket"], "left", spread_by=["node"]).selectExpr(
        "*",
        "node <=> leader AS leads",
        f"explode(IF(node = leader, sequence(0, blocks - 1), {hash_block_expr})) AS block",
    )


def _link_in_tiles(
    members: DataFrame,
    block_results: DataFrame,
    tiled_buckets: DataFrame,
    compare: Comparison,
) -> DataFrame:
    """Find the links missed by the per-block pass.

    Every such link touches an anchor and a member not connected to the pivot, so the smaller of
    those two sets is used as the probe side.
    """

    def link_tile(tile: pa.RecordBatch) -> tuple:
        nodes = tile["node"].to_numpy()
        probe_indices = np.flatnonzero(tile["asks"].to_numpy(zero_copy_only=False))
        left, right = np.nonzero(compare(tile["payload"])(probe_indices))
        parents = find_component_roots(nodes, probe_indices[left], right)
        return nodes[nodes != parents], parents[nodes != parents]

    bucket_members = lookup(
        members, tiled_buckets, ["bucket"], "inner", spread_by=["node"]
    )
    unconnected = bucket_members.filter("strips < anchor_strips").join(
        block_results.filter("straggles"), ["bucket", "node"], "semi"
    )
    common_cols = ("bucket", "node", "payload")
    probes = unconnected.unionByName(
        bucket_members.filter("strips = anchor_strips AND anchor")
    ).selectExpr(
        *common_cols,
        "true AS asks",
        "pmod(xxhash64(node), strips) AS strip",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    candidates = bucket_members.selectExpr(
        *common_cols,
        "false AS asks",
        "explode(sequence(0, strips - 1)) AS strip",
        "pmod(xxhash64(node), blocks) AS block",
    )
    return map_groups(
        probes.unionByName(candidates),
        ["bucket", "strip", "block"],
        "node",
        link_tile,
        EDGES_SCHEMA,
    )


def link_within_buckets(
    members: DataFrame,
    compare: Comparison,
    keep: PersistFn,
    max_strips: float = math.inf,
) -> Linkage:
    """Find links that give the same connected components as an all-pairs comparison within each bucket.

    ``members`` has the integer columns ``bucket`` and ``node``; the ``payload`` passed to ``compare``;
    ``load``, the fraction of a block's capacity that the member uses; and the flag ``anchor``. Links
    between two non-anchor members may be omitted. Tiling replicates each member once per strip. A bucket
    that would need more than ``max_strips`` is not tiled, and its members are returned as deferred.
    """
    members = keep(members)
    bucket_sizes = members.groupBy("bucket").agg(
        *alias_columns(
            smallest="min(node)",
            blocks=_block_count_expr("true"),
            anchor_strips=_block_count_expr("anchor"),
        )
    )
    large_buckets = keep(bucket_sizes.filter("blocks > 1"))
    if large_buckets.isEmpty():
        single_block_results = _link_in_blocks(
            members.selectExpr("*", "0L AS block", "false AS leads"), compare
        )
        return Linkage(
            single_block_results.select(*EDGES_SCHEMA.names),
            members.select("node").filter("false"),
        )

    block_results = keep(
        _link_in_blocks(
            _assign_blocks(
                members, keep(_select_pivots(members, large_buckets, compare))
            ),
            compare,
        )
    )
    grouped_results = lookup(
        block_results, large_buckets, ["bucket"], "inner", spread_by=["node"]
    ).groupBy(*large_buckets.columns)
    strip_count_expr = f"least({_block_count_expr('straggles')}, anchor_strips)"
    large_buckets = keep(
        grouped_results.agg(
            *alias_columns(
                root="min(IF(straggles, NULL, node))", strips=strip_count_expr
            )
        )
    )
    links = lookup(block_results, large_buckets, ["bucket"], "left", spread_by=["node"])
    links = links.selectExpr(
        "node", "IF(straggles, parent, coalesce(root, parent)) AS parent"
    )
    tiled_buckets = large_buckets.filter(F.col("strips").between(1, max_strips))
    deferred_buckets = large_buckets.filter(F.col("strips") > max_strips)
    if not tiled_buckets.isEmpty():
        links = links.unionByName(
            _link_in_tiles(members, block_results, tiled_buckets, compare)
        )
    return Linkage(
        links,
        lookup(
            members, deferred_buckets, ["bucket"], "left_semi", spread_by=["node"]
        ).select("node"),
    )
