"""Near-duplicate detection for embeddings by cosine similarity, prefiltered with randomised binary codes.

Each vector is assigned to its few nearest cells. The number of cells grows with the number of vectors
per label to keep cells small, and oversized cells are split into tiles. The first pass shuffles only
the codes, which are used to estimate all inner products in a cell. Full vectors are shuffled only to
tiles where a confidence bound reaches the threshold. Tasks emit counts and spanning trees, never pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.execution import lookup, split_by_bloom_filter
from thermogate.llm.arrays import to_list_array, pack_rows, unpack_rows
from thermogate.llm.binary_codes import Codes, Quantiser, normalize_rows
from thermogate.llm.components import (
    EDGES_SCHEMA,
    connected_components,
    find_component_roots,
)
from thermogate.llm.tasks import map_batches, map_groups
from thermogate.sources.storage import PersistFn, materialize, scratch

_VALID_EMBEDDING_FILTER = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)
_INDEX_SCHEMA = pa.schema(
    {
        "space": pa.int64(),
        "node": pa.int64(),
        "dimension": pa.int32(),
        "signs": pa.binary(),
        "factor": pa.float32(),
        "levels": pa.binary(),
        "step": pa.float32(),
        "cells": pa.list_(pa.int64()),
    }
)
_TILE_KEYS = ["space", "cell", "low", "high"]
_CANDIDATES_SCHEMA = pa.schema(
    dict.fromkeys([*_TILE_KEYS, "block", "node"], pa.int64())
)
_TILE_RESULTS_SCHEMA = EDGES_SCHEMA.append(pa.field("n_links", pa.int64()))


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and search settings for linking near-duplicate vectors.

    Pairs below ``threshold`` are never linked. A pair above it is missed if its estimate is more than
    ``confidence`` standard deviations too low, or if it shares no cell. Each of n vectors is assigned
    to ``probe_factor * n**0.1`` cells. With the defaults, recall is over 99% for pairs exactly at the
    threshold (tested up to n = 100 million), and higher for more similar pairs.
    """

    threshold: float = 0.93
    confidence: float = 6.0
    probe_factor: float = 5.5
    cell_rows: int = 512
    tile_rows: int = 1024
    seed: int = 0
    _quantisers: dict[int, Quantiser] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def _quantiser(self, batch: pa.RecordBatch) -> Quantiser:
        dimension = batch["dimension"][0].as_py()
        return self._quantisers.setdefault(dimension, Quantiser(dimension, self.seed))

    def cells(self, unit_vectors: np.ndarray, n_vectors: int) -> np.ndarray:
        """Return the cell ids for each vector. A cell is a pair of random directions, one from each of two sets."""
        n_probes = math.ceil(self.probe_factor * n_vectors**0.1)
        grid_size = math.ceil(math.sqrt(n_vectors * n_probes / self.cell_rows))
        directions = normalize_rows(
            np.random.default_rng([self.seed, grid_size]).normal(
                size=(2 * grid_size, unit_vectors.shape[1])
            )
        )
        scores = (unit_vectors @ directions.T).reshape(len(unit_vectors), 2, grid_size)
        top_idx = np.argpartition(-scores, min(n_probes, grid_size) - 1)[
            :, :, :n_probes
        ]
        scores = np.take_along_axis(scores, top_idx, axis=2)
        cell_scores = (scores[:, 0, :, None] + scores[:, 1, None, :]).reshape(
            len(unit_vectors), -1
        )
        cell_ids = (
            top_idx[:, 0, :, None] * grid_size + top_idx[:, 1, None, :]
        ).reshape(len(unit_vectors), -1)
        return np.take_along_axis(
            cell_ids, np.argsort(-cell_scores)[:, :n_probes], axis=1
        )

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Compute each vector's binary code, correction factor and cell ids."""
        for batch in batches:
            spaces = batch["space"].to_numpy()
            for space in np.unique(spaces):
                row_idx = np.flatnonzero(spaces == space)
                for start in range(0, len(row_idx), self.tile_rows):
                    chunk = batch.take(row_idx[start : start + self.tile_rows])
                    unit_vectors = normalize_rows(_to_matrix(chunk["embedding"]))
                    signs, factors, levels, steps = self._quantiser(chunk).encode(
                        unit_vectors
                    )
                    cells = self.cells(unit_vectors, chunk["population"][0].as_py())
                    cells = to_list_array(
                        cells.ravel(), np.arange(len(chunk) + 1) * cells.shape[1]
                    )
                    passthrough_cols = chunk.select(
                        ["space", "node", "dimension"]
                    ).columns
                    yield *passthrough_cols, pack_rows(signs), factors, pack_rows(
                        levels
                    ), steps, cells

    def _doubtful_pairs(
        self, tile: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the candidate pairs that the binary codes cannot rule out.

        Return the row and column indices with at least one candidate, and a boolean matrix over them.
        """
        signs, levels = (
            unpack_rows(tile[name], np.uint8) for name in ("signs", "levels")
        )
        codes = Codes(signs, tile["factor"].to_numpy(), levels, tile["step"].to_numpy())
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        quantiser = self._quantiser(tile)
        rows, columns = (
            np.flatnonzero(tile["block"].to_numpy() == block) for block in (low, high)
        )
        block_codes = codes.take(rows), codes.take(columns)
        min_estimates = self.threshold - self.confidence * quantiser.deviation(
            *block_codes, self.threshold
        )
        is_candidate = quantiser.estimate(*block_codes) >= min_estimates[:, None]
        if low == high:
            is_candidate = np.triu(is_candidate, 1)
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        return (
            rows[row_mask],
            columns[column_mask],
            is_candidate[row_mask][:, column_mask],
        )

    def screen_tile(self, tile: pa.RecordBatch) -> list[pa.Array]:
        """Return the candidate rows of a tile, whose full vectors are needed for exact comparison."""
        rows, columns, _ = self._doubtful_pairs(tile)
        return (
            tile.select(_CANDIDATES_SCHEMA.names)
            .take(np.union1d(rows, columns))
            .columns
        )

    def link_tile(self, tile: pa.RecordBatch) -> tuple:
        """Return each linked node with its component root (smallest node id) and link count within the tile."""
        nodes = tile["node"].to_numpy()
        unit_vectors = normalize_rows(_to_matrix(tile["embedding"]))
        rows, columns, is_candidate = self._doubtful_pairs(tile)
        cells = _to_matrix(tile["cells"])
        is_candidate &= ~_share_earlier_cell(
            cells[rows], cells[columns], tile["cell"][0].as_py()
        )
        left, right = np.nonzero(
            is_candidate
            & (unit_vectors[rows] @ unit_vectors[columns].T >= self.threshold)
        )
        left = rows[left]
        right = columns[right]
        copies = tile["copies"].to_numpy()
        n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        is_linked = n_links > 0
        return (
            nodes[is_linked],
            find_component_roots(nodes, left, right)[is_linked],
            n_links[is_linked].astype(np.int64),
        )


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _share_earlier_cell(
    left_cells: np.ndarray, right_cells: np.ndarray, cell: int
) -> np.ndarray:
    """Return a mask of the pairs that also share a lower cell id. A pair counts only in its first shared cell."""
    earlier_cells = np.intersect1d(
        left_cells[left_cells < cell], right_cells[right_cells < cell]
    )

    def build_membership_matrix(cells: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(cells), len(earlier_cells)), np.float32)
        rows, probes = np.nonzero(np.isin(cells, earlier_cells))
        matrix[rows, np.searchsorted(earlier_cells, cells[rows, probes])] = 1
        return matrix

    return (
        build_membership_matrix(left_cells) @ build_membership_matrix(right_cells).T > 0
    )


def _build_index(
    unique_vectors: DataFrame, config: CosineSearchConfig, persist: PersistFn
) -> DataFrame:
    """Build the search index. Vectors are only comparable within a space, i.e. the same label and dimension."""
    unique_vectors = unique_vectors.withColumn("dimension", F.size("embedding"))
    spaces = unique_vectors.groupBy("label", "dimension").agg(
        F.min("node").alias("space"), F.count("*").alias("population")
    )
    with_space = lookup(
        unique_vectors,
        persist(spaces),
        ["label", "dimension"],
        "inner",
        spread_by=["node"],
    )
    return persist(map_batches(with_space.drop("label"), config.index, _INDEX_SCHEMA))


def _link(
    index: DataFrame,
    unique_vectors: DataFrame,
    config: CosineSearchConfig,
    persist: PersistFn,
) -> DataFrame:
    assignments = index.withColumn("cell", F.explode("cells")).drop("cells")
    block_counts = assignments.groupBy("space", "cell").agg(
        F.ceil(F.count("*") / config.tile_rows).alias("blocks")
    )
    tiles = (
        lookup(
            assignments,
            persist(block_counts.filter("blocks > 1")),
            ["space", "cell"],
            "left",
            spread_by=["node"],
        )
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        .selectExpr(
            "* EXCEPT (blocks, partner)",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )
    candidates = persist(
        map_groups(tiles, _TILE_KEYS, "node", config.screen_tile, _CANDIDATES_SCHEMA)
    )
    codes, vectors = (
        split_by_bloom_filter(df, candidates, ["node"])[0]
        for df in (index.drop("space"), unique_vectors.drop("label"))
    )
    candidate_vectors = candidates.join(codes.join(vectors, "node"), "node")
    return persist(
        map_groups(
            candidate_vectors,
            _TILE_KEYS,
            "node",
            config.link_tile,
            _TILE_RESULTS_SCHEMA,
        )
    )


def cluster_embedding_duplicates(
    embeddings: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Cluster near-duplicate ``embeddings`` (vec_id, embedding, label) by label, returning one row per ``vec_id``.

    ``n_links`` is the number of other vectors it links to, ``component_id`` is the smallest id in its
    connected component, and ``kept`` is true for the vector with that id. A vector has no links if it is
    null or zero, contains a null or non-finite value, or has no label. Vectors of different dimensions
    are never linked. Rows with the same id are deduplicated to the first valid row in sort order.
    A row with a null id has no links and a null ``component_id``, and is kept.
    """
    with_id = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "label", "embedding"
    ).filter("vec_id IS NOT NULL")
    with scratch(embeddings.sparkSession) as persist:
        first_valid = with_id.groupBy("vec_id").agg(
            F.expr(
                f"min(IF({_VALID_EMBEDDING_FILTER}, struct(label, embedding), NULL)) AS first"
            )
        )
        vectors = persist(first_valid.select("vec_id", "first.*"))
        valid_groups = vectors.filter("label IS NOT NULL").groupBy("label", "embedding")
        unique_vectors = persist(
            valid_groups.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        edges = _link(
            _build_index(unique_vectors, config, persist),
            unique_vectors,
            config,
            persist,
        )
        degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        linked_nodes = persist(
            degrees.join(connected_components(edges, persist), "node", "left")
        )

        exact_duplicates = persist(unique_vectors.filter("copies > 1"))
        members = lookup(
            vectors,
            exact_duplicates,
            ["label", "embedding"],
            "left",
            spread_by=["vec_id"],
        )
        members = members.selectExpr(
            "vec_id", "coalesce(node, vec_id) AS node", "coalesce(copies, 1) AS copies"
        )
        clusters = lookup(
            members, linked_nodes, ["node"], "left", spread_by=["vec_id"]
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS component_id",
        )
        clusters = materialize(clusters, "classes").withColumn(
            "kept", F.col("vec_id") == F.col("component_id")
        )
    without_id = embeddings.filter("vec_id IS NULL").selectExpr(
        "vec_id", "0L n_links", "NULL component_id", "true kept"
    )
    return clusters.unionByName(without_id)
