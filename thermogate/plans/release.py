"""Jobs that gate, audit, publish and verify release candidates."""

from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import repartition_if_needed
from thermogate.functions.columns import with_columns
from thermogate.functions.times import timestamp, utc_now
from thermogate.operators import (
    candidate_audits,
    candidate_quality,
    consumer,
    contracts,
    gate,
    probes,
    publication,
)
from thermogate.schemas import CURATED, PHYSICAL_KEY
from thermogate.sources.commits import CommitLog, job_output
from thermogate.sources.formats import write_csv, write_json, write_table
from thermogate.sources.storage import materialize, scratch, new_scratch_path
from thermogate.sources.tables import read_table, read_tables


def read_submissions(spark: SparkSession, data_dir: str) -> gate.Submissions:
    """Read the input tables for the release gate."""
    return gate.Submissions(
        *read_tables(
            spark, data_dir, *(field.name for field in fields(gate.Submissions))
        )
    )


def _read_candidates(
    spark: SparkSession, data_dir: str, *extra_tables: str
) -> list[DataFrame]:
    return read_tables(
        spark, data_dir, "candidate_manifests", "candidate_rows", *extra_tables
    )


def release_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Determine whether each candidate is eligible for owner review, without publishing it.

    Writes one result per candidate, with the recomputed digest and statistics used in the decision.
    """
    submissions = read_submissions(spark, data_dir)
    with job_output(spark, out_dir, "gate") as folder, scratch(spark) as persist:
        results = with_columns(
            gate.evaluate_submissions(submissions, contract, persist),
            evaluated_at=timestamp(utc_now()),
        )
        return write_table(results, f"{folder}/results.parquet").select(
            "candidate_id", "decision", "reasons"
        )


def run_gate_fault_probes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Inject seven types of fault into copies of passing candidates and check that the gate rejects them.

    Writes the full result of every probe and a CSV summary. Nothing is published.
    """
    submissions = read_submissions(spark, data_dir)
    baseline = replace(
        submissions,
        candidate_rows=repartition_if_needed(submissions.candidate_rows, PHYSICAL_KEY),
    )
    with job_output(spark, out_dir, "probes") as folder, scratch(spark) as persist:
        results = write_table(
            probes.run_probes(baseline, persist, contract), f"{folder}/results.parquet"
        )
        summary = results.select(
            "candidate_id", "probe_id", "decision", "reasons", "eligible_for_review"
        )
        write_csv(summary, f"{folder}/summary.csv")
    return summary


def publish_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Publish each approved candidate that passes the gate as a separate release in ``out_dir``.

    A rerun completes any releases left incomplete by an interrupted run and skips the others.
    """
    submissions = read_submissions(spark, data_dir)
    reviews = read_table(spark, data_dir, "owner_reviews")
    with scratch(spark) as persist:
        eligibility = publication.check_release_eligibility(
            submissions,
            reviews,
            gate.evaluate_submissions(submissions, contract, persist),
        )
        outcomes = materialize(eligibility, "outcomes")
    store = publication.ReleaseStore(
        spark, out_dir or new_scratch_path(spark, "releases")
    )
    store.publish(outcomes, submissions, reviews)
    published = store.manifests().selectExpr(
        "candidate_id", "release_id", "row_count AS read_back"
    )
    return outcomes.join(published, ["candidate_id", "release_id"], "left").selectExpr(
        "candidate_id",
        "outcome",
        "coalesce(read_back, 0L) AS published_rows",
        "release_id",
    )


def _read_releases(
    spark: SparkSession, data_dir: str, releases_dir: str | None
) -> DataFrame:
    if releases_dir:
        return publication.ReleaseStore(spark, releases_dir).as_objects()
    return read_table(spark, data_dir, "store_objects")


def verify_release(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    releases_dir: str | None = None,
) -> DataFrame:
    """Check every published release against its manifest, and write a log with one line per artifact.

    Reads the output of ``publish_release`` from ``releases_dir`` if given, otherwise reads ``store_objects``.
    """
    objects = _read_releases(spark, data_dir, releases_dir)
    with job_output(spark, out_dir, "release-verification") as folder, scratch(
        spark
    ) as persist:
        verification_log = write_json(
            consumer.check_artifacts(objects, persist),
            f"{folder}/verification_log.json",
        )
    return consumer.summarize_releases(objects, verification_log)


def schema_allowlist_check(
    spark: SparkSession, data_dir: str, releases_dir: str | None = None
) -> DataFrame:
    """Check that each released data file has exactly the allowed columns and types, and no restricted columns.

    Reads the output of ``publish_release`` from ``releases_dir`` if given, otherwise reads ``store_objects``.
    """
    return consumer.check_released_schemas(
        _read_releases(spark, data_dir, releases_dir)
    )


def load_verified_releases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    releases_dir: str | None = None,
) -> DataFrame:
    """Append the observations of every valid release to a single table for analysts, and return that table.

    A release that is incomplete, corrupt or violates the column allowlist is rejected entirely, with its
    reason in ``refused.json``, and is retried on the next run. Each release is loaded at most once.
    Reads the output of ``publish_release`` from ``releases_dir`` if given, otherwise reads ``store_objects``.
    """
    commit_log = CommitLog(spark, out_dir or new_scratch_path(spark, "loaded-releases"))
    objects = with_columns(
        _read_releases(spark, data_dir, releases_dir), release="string(batch_id)"
    )
    objects = objects.join(
        commit_log.read("releases", {"release": "string"}), "release", "left_anti"
    )
    with commit_log.append() as folder, scratch(spark) as persist:
        artifacts = persist(consumer.inspect_artifacts(objects, persist))
        release_statuses = persist(consumer.validate_releases(objects, artifacts))
        valid_releases = release_statuses.filter("status = 'LOADED'")
        observations = consumer.read_released_rows(
            objects, artifacts.join(valid_releases, "batch_id", "left_semi")
        )
        write_table(observations, f"{folder}/observations.parquet")
        write_table(
            valid_releases.selectExpr("string(batch_id) AS release"),
            f"{folder}/releases",
        )
        write_json(
            release_statuses.filter("status != 'LOADED'"), f"{folder}/refused.json"
        )
    return commit_log.read(
        "observations.parquet",
        {"batch_id": "bigint", "release_id": "string", **CURATED},
    )


def consumer_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Run the nine consumer checks on each candidate, and write a report that passes only if every check passes."""
    tables = _read_candidates(
        spark, data_dir, "catalog_entries", "artifact_inventory", "qa_reference"
    )
    with job_output(spark, out_dir, "consumer-check") as folder, scratch(
        spark
    ) as persist:
        reports = write_json(
            consumer.check_candidates(*tables, contract, persist),
            f"{folder}/reports.json",
        )
    return reports.selectExpr("candidate_id", "inline(checks)")


def gate_stats(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return the content statistics that the gate uses to evaluate each candidate."""
    return gate.compute_content_statistics(
        *_read_candidates(spark, data_dir, "qa_reference"), contract
    )


def threshold_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every candidate against all eight thresholds of each valid version of the data contract."""
    contract_versions = contracts.collect_valid_contracts(
        read_table(spark, data_dir, "data_contracts")
    )
    return candidate_quality.gate_on_thresholds(
        *_read_candidates(spark, data_dir, "sensors", "qa_reference"), contract_versions
    )


def verify_candidate_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate's rows still match the digest in its manifest."""
    candidates, candidate_rows = _read_candidates(spark, data_dir)
    return gate.with_digests(candidates, candidate_rows).selectExpr(
        "candidate_id", "row_count", f"{gate.DIGEST_OK} AS digest_ok"
    )


def approval_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each candidate has an active approval that exactly matches its digest and row count."""
    candidates, candidate_rows, reviews = _read_candidates(
        spark, data_dir, "owner_reviews"
    )
    candidate_counts = candidate_quality.with_limit_counts(candidates, candidate_rows)
    return gate.match_approvals(candidate_counts, reviews).select(
        "candidate_id", "review_id", "status"
    )


def find_candidate_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate record IDs within each candidate, distinguishing exact duplicates from conflicts."""
    return candidate_audits.find_duplicate_keys(
        read_table(spark, data_dir, "candidate_rows")
    )


def candidate_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records that a resubmitted candidate adds, removes or changes."""
    return candidate_audits.diff_resubmissions(*_read_candidates(spark, data_dir))


def audit_candidate_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every candidate row references one existing record in a trusted source object."""
    return candidate_audits.audit_provenance(
        *_read_candidates(spark, data_dir, "trusted_manifests")
    )
