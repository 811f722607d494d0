"""Publish approved candidates.

The manifest is a release's commit marker. Artifacts are first written to a per-attempt folder, then
read back and verified, and the manifest listing them is written last. Readers that start from the
manifests never see a partial release or the orphaned files of an interrupted attempt::

    <root>/artifacts/<attempt>/<artifact>/release_id=<id>/part-*
    <root>/manifests/release_id=<id>/part-*.json
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogate.execution import concurrently, lookup, shuffle_partitions
from thermogate.functions.columns import (
    with_columns,
    first_matching_code,
    alias_columns,
    named_struct,
    text,
    explode_structs,
)
from thermogate.functions.times import timestamp, utc_now
from thermogate.operators import gate
from thermogate.operators.consumer import RELEASE_MANIFEST
from thermogate.operators.digests import content_digests, part_files
from thermogate.operators.export import CURATED_FILE
from thermogate.schemas import CURATED, PHYSICAL_KEY, ddl
from thermogate.sources.formats import in_order, read_files, read_json
from thermogate.sources.small_files import append_documents, append_texts, write_tables
from thermogate.sources.storage import exists, scratch
from thermogate.sources.tables import create_local_table

MANIFEST_SCHEMA = {
    "release_id": "string",
    "candidate_id": "bigint",
    "batch_id": "bigint",
    "attempt": "string",
    "published_at": "timestamp_ntz",
    "content_sha256": "string",
    "row_count": "bigint",
    "artifacts": "array<struct<key:string,name:string,bytes:bigint,sha256:string,rows:bigint>>",
}
_DOCUMENTS = ("candidate_manifest", "review")
_FILE_KEY_EXPR = "substring_index(path, '/', -5)"
_FILE_RELEASE_ID_EXPR = "split_part(split_part(path, '/', -2), '=', 2)"


def check_release_eligibility(
    submissions: gate.Submissions, reviews: DataFrame, gate_results: DataFrame
) -> DataFrame:
    """Derive each candidate's ``outcome`` from its gate result and review. An approval never overrides the gate.

    The release id is derived from the candidate id and digest, so it is deterministic across attempts.
    """
    evaluated_candidates = submissions.candidate_manifests.join(
        gate_results, "candidate_id"
    )
    outcome_expr = first_matching_code(
        {"GATE_REJECTED": "decision != 'PASS'", "NOT_APPROVED": "status != 'APPROVED'"},
        "PUBLISHED",
    )
    return gate.match_approvals(evaluated_candidates, reviews).selectExpr(
        "candidate_id",
        "batch_id",
        f"{outcome_expr} AS outcome",
        "IF(outcome = 'PUBLISHED', concat('r', candidate_id, '-', left(digest, 12)), NULL) AS release_id",
        "content_sha256",
        "row_count",
        "review_id",
    )


class ReleaseStore:
    """Storage for all releases under one root folder. Concurrent publishers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root.rstrip("/")

    def manifests(self) -> DataFrame:
        """Return one manifest per committed release, keeping the earliest if several attempts committed it."""
        path = f"{self._root}/manifests"
        if not exists(self._spark, path):
            return create_local_table(self._spark, [], MANIFEST_SCHEMA)
        earliest_expr = f"min_by(struct({', '.join(MANIFEST_SCHEMA)}), struct(published_at, attempt))"
        attempts = read_json(self._spark, path, ddl(MANIFEST_SCHEMA))
        return (
            attempts.groupBy("release_id")
            .agg(*alias_columns(first=earliest_expr))
            .select("first.*")
        )

    def rows(self, release_id: str) -> DataFrame:
        """Read a release's curated rows from the files listed in its manifest."""
        manifest = self.manifests().filter(F.col("release_id") == release_id).first()
        if manifest is None:
            raise KeyError(f"there is no finished release {release_id}")
        files = [
            f"{self._root}/{entry.key}"
            for entry in manifest.artifacts
            if entry.rows is not None
        ]
        return self._spark.read.schema(ddl(CURATED)).parquet(*files)

    def as_objects(self) -> DataFrame:
        """Return all files in the schema ``consumer.check_artifacts`` expects, with the release id as ``batch_id``."""
        return read_files(self._spark, self._root).selectExpr(
            "path AS object_uri",
            "'release' AS area",
            f"{_FILE_RELEASE_ID_EXPR} AS batch_id",
            f"IF(split_part(path, '/', -3) = 'manifests', {text(RELEASE_MANIFEST)}, {_FILE_KEY_EXPR}) AS object_key",
            "content AS content_bytes",
        )

    def publish(
        self, eligibility: DataFrame, submissions: gate.Submissions, reviews: DataFrame
    ) -> None:
        """Publish the eligible releases from ``check_release_eligibility``, skipping any that already have a manifest."""
        attempt_id = uuid.uuid4().hex[:12]
        folder = f"{self._root}/artifacts/{attempt_id}"
        pending_releases = eligibility.filter("release_id IS NOT NULL").join(
            self.manifests(), "release_id", "left_anti"
        )
        with scratch(self._spark) as persist:
            releases = persist(
                self._with_documents(
                    pending_releases, submissions.candidate_manifests, reviews
                )
            )
            if releases.isEmpty():
                return
            written_rows = self._write_artifacts(
                releases, submissions.candidate_rows, folder
            )
            integrity_results = persist(self._read_back(releases, written_rows, folder))
            corrupt_release = (
                integrity_results.filter("NOT intact").select("release_id").first()
            )
            if corrupt_release:
                raise RuntimeError(
                    f"release {corrupt_release.release_id} did not read back as written; nothing was published"
                )
            manifests = with_columns(
                integrity_results,
                attempt=text(attempt_id),
                published_at=timestamp(utc_now()),
            ).select(*MANIFEST_SCHEMA)
            append_documents(
                self._by_release(manifests), f"{self._root}/manifests", "release_id"
            )

    def _by_release(self, documents: DataFrame) -> DataFrame:
        return documents.repartition(
            shuffle_partitions(self._spark), "release_id"
        ).sortWithinPartitions("release_id")

    @staticmethod
    def _with_documents(
        releases: DataFrame, candidates: DataFrame, reviews: DataFrame
    ) -> DataFrame:
        json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
        manifests = candidates.selectExpr(
            "candidate_id", f"{json_expr} AS candidate_manifest"
        )
        review_documents = reviews.selectExpr(
            "review_id", f"{json_expr} AS review"
        ).distinct()
        releases_with_reviews = lookup(
            releases,
            review_documents,
            ["review_id"],
            "inner",
            spread_by=["candidate_id"],
        )
        return releases_with_reviews.join(manifests, "candidate_id")

    def _write_artifacts(
        self, releases: DataFrame, rows: DataFrame, folder: str
    ) -> DataFrame:
        def write_documents(name: str) -> None:
            documents = self._by_release(releases.select("release_id", name))
            append_texts(documents, f"{folder}/{name}", "release_id", name)

        release_ids = releases.select("candidate_id", "release_id")
        release_rows = lookup(
            rows, release_ids, ["candidate_id"], "inner", spread_by=PHYSICAL_KEY
        )
        sorted_rows = in_order(
            release_rows.selectExpr(*CURATED, "release_id"),
            ["record_id"],
            ["release_id"],
        )
        written_rows, *_ = concurrently(
            self._spark,
            partial(
                write_tables, sorted_rows, f"{folder}/{CURATED_FILE.name}", "release_id"
            ),
            *(partial(write_documents, name) for name in _DOCUMENTS),
        )
        return written_rows

    def _read_back(
        self, releases: DataFrame, written_rows: DataFrame, folder: str
    ) -> DataFrame:
        """List each release's files and verify its rows and documents against their expected digests."""
        rows_per_file = written_rows.groupBy(
            *alias_columns(path="_metadata.file_path")
        ).agg(*alias_columns(rows="count(*)"))
        expected_digests = releases.selectExpr(
            "release_id",
            explode_structs(
                named_struct(artifact=text(name), meant=f"sha2({name} || '\\n', 256)")
                for name in _DOCUMENTS
            ),
        )
        files = with_columns(
            part_files(self._spark, folder),
            key=_FILE_KEY_EXPR,
            release_id=_FILE_RELEASE_ID_EXPR,
            artifact="split_part(path, '/', -3)",
        )
        release_artifacts = (
            files.join(
                rows_per_file.selectExpr(f"{_FILE_KEY_EXPR} AS key", "rows"),
                "key",
                "left",
            )
            .join(expected_digests, ["release_id", "artifact"], "left")
            .groupBy("release_id")
            .agg(
                *alias_columns(
                    artifacts="sort_array(collect_list(struct(key, artifact AS name, bytes, sha256, rows)))",
                    sound_documents="count_if(sha256 = meant)",
                )
            )
        )
        actual_digests = content_digests(written_rows, "release_id", sizes=releases)
        joined = (
            releases.drop("row_count")
            .join(release_artifacts, "release_id", "left")
            .join(actual_digests, "release_id", "left")
        )
        return joined.selectExpr(
            "release_id",
            "candidate_id",
            "batch_id",
            "content_sha256",
            "row_count",
            "artifacts",
            f"(digest = content_sha256 AND sound_documents = {len(_DOCUMENTS)}) IS TRUE AS intact",
        )
