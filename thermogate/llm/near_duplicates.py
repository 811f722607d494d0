"""Near-duplicate detection by weighted Jaccard similarity of word shingles, using DartMinHash.

1. Compute a signature for each text and collapse exact duplicates into one representative.
2. Assign representatives that share a signature band to the same LSH bucket.
3. Within each bucket, link documents with similar signatures into candidate groups.
4. Within each candidate group, verify similarity on the texts. Only verified edges define clusters.

Steps 3 and 4 emit spanning trees rather than all pairs, and only step 4 shuffles text.

Texts that share one passage but little else create oversized buckets of non-matches, which would
take quadratic time to compare. These buckets are deferred. Counting their shared shingles then prunes
most members as having too much unique text for another match, and steps 2 to 4 are rerun on the rest.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.execution import lookup, split_by_bloom_filter, sparse_lookup
from thermogate.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    pack_rows,
    unpack_rows,
)
from thermogate.llm.components import connected_components
from thermogate.llm.darts import WeightedSets, dart_signatures
from thermogate.llm.linkage import Linkage, link_within_buckets
from thermogate.llm.tasks import map_texts
from thermogate.llm.words import hash_ngrams, tokenize_whitespace
from thermogate.sources.storage import PersistFn, materialize, scratch

# Size limits for the block that a task compares at a time.
_BLOCK_MEMBERS = 512
_BLOCK_BYTES = 1 << 22
_BLOCK_COLUMNS = 4096
# Defer a bucket if tiling would replicate each member more than this many times. Does not affect the final clusters.
_CHEAP_STRIPS = 4
_SHINGLE_BITS = 48
_DIGEST_EXPR = "unhex(sha1(coalesce(text, '')))"


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    Texts are lowercased and split on whitespace. Shingles are weighted by frequency, and a text with
    fewer than ``shingle_words`` words is a single shingle. With the defaults, the false negative rate
    exactly at the threshold is about 2 in 100,000, and pairs below the threshold are never linked.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_length: int = 5

    def shingles(self, texts: pa.Array) -> WeightedSets:
        """Return the distinct shingles of each text with their counts."""
        hashes, offsets = hash_ngrams(
            tokenize_whitespace(pc.utf8_lower(texts)), self.shingle_words
        )
        text_prefixes = np.repeat(
            np.arange(len(texts), dtype=np.uint64) << _SHINGLE_BITS, np.diff(offsets)
        )
        keys, counts = np.unique(
            text_prefixes | hashes >> 64 - _SHINGLE_BITS, return_counts=True
        )
        return WeightedSets(
            (keys >> _SHINGLE_BITS).view(np.int64),
            keys & (1 << _SHINGLE_BITS) - 1,
            counts,
        )

    def occurrences(self, texts: pa.Array) -> pa.Array:
        """Return one hash per shingle occurrence in each text. The hashes two texts share give their overlap."""
        text_ids, hashes, _ = self.shingles(texts).strips()
        return to_list_array(
            hashes.view(np.int64), lengths_to_offsets(np.bincount(text_ids))
        )

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return the DartMinHash signatures as one row of 16-bit values per text."""
        return dart_signatures(
            self.shingles(texts), len(texts), self.bands * self.band_length
        )

    def compare_signatures(
        self, packed: pa.Array
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a matcher for signatures whose similarity is at most 4.5 standard deviations below the threshold."""
        coordinates = np.ascontiguousarray(unpack_rows(packed, np.uint16).T)
        expected = len(coordinates) * self.threshold
        min_matches = expected - 4.5 * math.sqrt(expected * (1 - self.threshold))

        def match_rows(rows: np.ndarray) -> np.ndarray:
            match_counts = [
                (coordinates == coordinates[:, [row]]).sum(axis=0, dtype=np.int16)
                for row in rows
            ]
            return np.reshape(match_counts, (len(rows), len(packed))) >= min_matches

        return match_rows

    def compare_texts(self, texts: pa.Array) -> Callable[[np.ndarray], np.ndarray]:
        """Return an exact similarity matcher. Intersection sizes are products of a text-by-shared-shingle matrix."""
        text_ids, occurrences, _ = self.shingles(texts).strips()
        sizes = np.bincount(text_ids)
        order = np.argsort(occurrences)
        is_repeat = np.diff(occurrences[order]) == 0
        equals_prev = np.concatenate([[False], is_repeat])
        equals_next = np.concatenate([is_repeat, [False]])
        is_shared = equals_prev | equals_next
        shared_text_ids = text_ids[order[is_shared]]
        columns = np.cumsum(~equals_prev[is_shared]) - 1

        def match_rows(rows: np.ndarray) -> np.ndarray:
            intersection = np.zeros((len(rows), len(texts)))
            for first_column in range(0, columns.max(initial=-1) + 1, _BLOCK_COLUMNS):
                start, end = np.searchsorted(
                    columns, [first_column, first_column + _BLOCK_COLUMNS]
                )
                matrix = np.zeros(
                    (len(texts), columns[end - 1] - first_column + 1), np.float32
                )
                matrix[
                    shared_text_ids[start:end], columns[start:end] - first_column
                ] = 1
                intersection += matrix[rows] @ matrix.T
            return (
                intersection / (sizes[rows, None] + sizes - intersection)
                >= self.threshold
            )

        return match_rows


def _build_lsh_buckets(
    representatives: DataFrame, resemblance: NearDuplicateConfig, keep: PersistFn
) -> DataFrame:
    """Return the members of all non-singleton LSH buckets, deduplicating buckets with identical membership."""
    width = 2 * resemblance.band_length
    bands = representatives.select(
        "node",
        "signature",
        F.expr(f"explode(sequence(0, {resemblance.bands - 1})) band"),
    )
    bands = bands.selectExpr(
        "node",
        f"xxhash64(band, substring(signature, band * {width} + 1, {width})) AS bucket",
    )
    bucket_stats = bands.groupBy("bucket").agg(
        F.expr("count(*) size"), F.expr("bit_xor(xxhash64(node)) AS members")
    )
    buckets = (
        bucket_stats.filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("bucket").alias("bucket"))
    )
    members = sparse_lookup(
        bands,
        keep(buckets.select("bucket")),
        ["bucket"],
        "left_semi",
        spread_by=["node"],
    )
    members = members.join(representatives, "node")
    return members.selectExpr(
        "bucket",
        "node",
        "anchor",
        "signature AS payload",
        f"1 / {_BLOCK_MEMBERS} AS load",
    )


def _compute_signatures(
    texts: DataFrame, resemblance: NearDuplicateConfig
) -> DataFrame:
    """Return each id's row count, plus the ``digest`` and ``signature`` of its text with the smallest digest."""
    schema = pa.schema({"signature": pa.binary()})
    signatures = map_texts(
        texts,
        lambda chunk: [pack_rows(resemblance.signatures(chunk))],
        schema,
        ["doc_id", "digest"],
    )
    per_doc = signatures.groupBy("doc_id").agg(
        F.expr("min(struct(digest, signature)) first"), F.expr("count(*) n_rows")
    )
    return per_doc.select("doc_id", "n_rows", "first.*")


def _join_texts(nodes: DataFrame, texts: DataFrame, keep: PersistFn) -> DataFrame:
    """Replace each node's ``digest`` with its ``text``."""
    keyed_nodes = keep(nodes.withColumn("doc_id", F.col("node")))
    joined = sparse_lookup(
        texts, keyed_nodes, ["doc_id", "digest"], "inner", spread_by=["doc_id"]
    )
    return joined.drop("doc_id", "digest").fillna({"text": ""}).distinct()


def _get_candidate_texts(
    groups: DataFrame, representatives: DataFrame, texts: DataFrame, keep: PersistFn
) -> DataFrame:
    """Return the members of the candidate groups with their texts."""
    members = groups.unionByName(groups.selectExpr("root AS node", "root").distinct())
    members = members.join(representatives, "node").selectExpr(
        "root AS bucket", "node", "anchor", "digest"
    )
    load = F.greatest(F.lit(1 / _BLOCK_MEMBERS), F.octet_length("text") / _BLOCK_BYTES)
    return (
        _join_texts(members, texts, keep)
        .withColumn("load", load)
        .withColumnRenamed("text", "payload")
    )


def _link(
    nodes: DataFrame,
    texts: DataFrame,
    resemblance: NearDuplicateConfig,
    keep: PersistFn,
    max_strips: float,
) -> Linkage:
    """Return the verified edges between ``nodes``, and the nodes whose bucket or candidate group was deferred."""
    approximate = link_within_buckets(
        _build_lsh_buckets(nodes, resemblance, keep),
        resemblance.compare_signatures,
        keep,
        max_strips,
    )
    candidates = _get_candidate_texts(
        connected_components(approximate.links, keep), nodes, texts, keep
    )
    verified = link_within_buckets(
        candidates, resemblance.compare_texts, keep, max_strips
    )
    return Linkage(verified.links, approximate.deferred.union(verified.deferred))


def _filter_linkable_nodes(
    candidates: DataFrame, resemblance: NearDuplicateConfig, keep: PersistFn
) -> DataFrame:
    """Return the ``candidates`` (node, root, text) that could match a node of another root, with no false negatives.

    The number of shingles a text shares with other roots is an upper bound on its overlap. This bound
    must reach the threshold in the best case, where the other text has no other shingles. The shorter
    text of a pair, the ``anchor``, must also reach the threshold against a text of its own size.
    """
    schema = pa.schema({"shingles": pa.list_(pa.int64())})
    shingles = map_texts(
        candidates,
        lambda chunk: [resemblance.occurrences(chunk)],
        schema,
        ["node", "root"],
    )
    shingles = shingles.withColumn("size", F.size("shingles")).selectExpr(
        "node", "root", "size", "explode(shingles) shingle"
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.expr("min(root) < max(root) AS several")
    )
    shared = keep(shingle_stats.filter("several").select("shingle"))
    overlaps = (
        sparse_lookup(shingles, shared, ["shingle"], "left_semi", spread_by=["node"])
        .groupBy("node", "size")
        .count()
    )
    is_anchor = F.expr("count / (2L * size - count)") >= resemblance.threshold
    return overlaps.filter(F.expr("count / size") >= resemblance.threshold).select(
        "node", is_anchor.alias("anchor")
    )


def _find_cluster_roots(
    representatives: DataFrame,
    texts: DataFrame,
    resemblance: NearDuplicateConfig,
    keep: PersistFn,
) -> DataFrame:
    """Return ``node`` and ``root`` for each representative connected to one with a smaller id."""
    edges, deferred = _link(
        representatives.withColumn("anchor", F.lit(True)),
        texts,
        resemblance,
        keep,
        _CHEAP_STRIPS,
    )
    roots = connected_components(edges, keep)
    if deferred.isEmpty():
        return roots
    candidates = representatives.join(deferred.distinct(), "node").join(
        roots, "node", "left"
    )
    candidates = keep(
        _join_texts(
            candidates.selectExpr("node", "coalesce(root, node) AS root", "digest"),
            texts,
            keep,
        )
    )
    remaining = keep(
        representatives.join(
            _filter_linkable_nodes(candidates, resemblance, keep), "node"
        )
    )
    if remaining.filter("anchor").isEmpty():
        return roots
    extra_edges = _link(remaining, texts, resemblance, keep, math.inf).links
    return connected_components(extra_edges.union(roots), keep)


def _assign_clusters(
    documents: DataFrame, resemblance: NearDuplicateConfig
) -> DataFrame:
    """Return the text ``digest``, row count and ``cluster_id`` for each non-null id."""
    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "text", f"{_DIGEST_EXPR} AS digest"
    ).filter("doc_id IS NOT NULL")
    with scratch(documents.sparkSession) as keep:
        signatures = keep(_compute_signatures(texts, resemblance))
        by_digest = signatures.groupBy("digest", "signature")
        representatives = keep(
            by_digest.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
        )
        roots = _find_cluster_roots(representatives, texts, resemblance, keep)

        duplicated = representatives.filter("copies > 1").select("digest", "node")
        members = lookup(
            signatures.drop("signature"),
            duplicated,
            ["digest"],
            "left",
            spread_by=["doc_id"],
        )
        members = members.withColumn("node", F.coalesce("node", "doc_id"))
        clusters = lookup(members, roots, ["node"], "left", spread_by=["doc_id"])
        clusters = clusters.selectExpr(
            "doc_id", "digest", "n_rows", "coalesce(root, node) AS cluster_id"
        )
        return materialize(clusters, "classes")


def cluster_near_duplicates(
    documents: DataFrame, resemblance: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per ``doc_id`` with ``cluster_id`` (the smallest connected id) and ``kept`` (whether they are equal).

    Null, empty and blank texts are duplicates of one another. Rows that share an id count as one
    document, represented by the text with the smallest digest. Rows with a null id are never
    matched: they get a null ``cluster_id`` and are kept.
    """
    clusters = _assign_clusters(documents, resemblance).selectExpr(
        "doc_id", "cluster_id", "doc_id = cluster_id AS kept"
    )
    null_id_rows = documents.filter("doc_id IS NULL").selectExpr(
        "doc_id", "NULL AS cluster_id", "true AS kept"
    )
    return clusters.unionByName(null_id_rows)


def drop_near_duplicates(
    documents: DataFrame, resemblance: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one unchanged row for each document that ``cluster_near_duplicates`` keeps.

    Nearly all rows that are not duplicates and have a unique id avoid the shuffle.
    """
    duplicates = _assign_clusters(documents, resemblance).filter(
        "doc_id != cluster_id OR n_rows > 1"
    )
    rows = documents.selectExpr(
        "bigint(doc_id) AS doc_id", f"{_DIGEST_EXPR} AS digest", "struct(*) AS original"
    )
    unique_rows = sparse_lookup(
        rows, duplicates.select("doc_id"), ["doc_id"], "left_anti", spread_by=["digest"]
    )
    repeated_keys = duplicates.filter("doc_id = cluster_id").select("doc_id", "digest")
    versions = split_by_bloom_filter(rows, repeated_keys, ["doc_id"])[0].dropDuplicates(
        ["doc_id", "digest"]
    )
    deduplicated = versions.join(repeated_keys, ["doc_id", "digest"], "left_semi")
    return unique_rows.select("original.*").union(deduplicated.select("original.*"))
