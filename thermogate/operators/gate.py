"""The release gate. It fails closed: a candidate is rejected if evidence is missing or cannot be computed."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import lookup
from thermogate.functions.columns import (
    all_matching_codes,
    with_columns,
    double,
    first_matching_code,
    alias_columns,
    safe_divide,
    text,
    texts,
)
from thermogate.operators import catalog, lineage, qa
from thermogate.operators.digests import EMPTY_SHA256, content_digests
from thermogate.operators.export import CURATED_FILE
from thermogate.operators.metrics import join_counts
from thermogate.operators.verification import check_archived_sources
from thermogate.schemas import CURATED
from thermogate.sources.storage import PersistFn, retain

STATISTIC_COLUMNS = (
    "row_count",
    "distinct_record_ids",
    "duplicate_rows",
    "null_temperature_rows",
    "out_of_range_rows",
    "required_failure_rows",
    "qa_rows",
    "qa_matched_ids",
    "qa_agreeing_ids",
    "qa_coverage",
    "qa_agreement",
)
DIGEST_OK = "digest <=> content_sha256"
# Rejection codes for the non-content checks, mapped to their SQL failure conditions.
EVIDENCE_RULES = {
    "INTEGRITY": f"NOT {DIGEST_OK}",
    "METADATA": "(catalog_valid AND lowest_claim = row_count AND highest_claim = row_count) IS NOT TRUE",
    "INPUT_INTEGRITY": "sources_intact IS NOT TRUE",
    "LINEAGE": "outputs_recorded IS NOT TRUE",
}


@dataclass(frozen=True)
class Evidence:
    """Candidate manifests and supporting metadata. Each field has the schema of the table with the same name."""

    candidate_manifests: DataFrame
    catalog_entries: DataFrame
    lineage_events: DataFrame
    trusted_manifests: DataFrame
    artifact_inventory: DataFrame


@dataclass(frozen=True)
class Submissions(Evidence):
    """The evidence together with the candidates' rows and their batches' reference measurements."""

    candidate_rows: DataFrame
    qa_reference: DataFrame


def content_rules(contract: Contract) -> dict[str, str]:
    """Map rejection codes to SQL failure conditions on the output of ``compute_content_statistics``."""
    return {
        "REQUIRED": "required_failure_rows > 0",
        "VALUE": "out_of_range_rows > 0",
        "UNIQUENESS": "duplicate_rows > 0",
        "COVERAGE": f"(qa_coverage >= {double(contract.thresholds.qa_coverage)}) IS NOT TRUE",
        "AGREEMENT": f"(qa_agreement >= {double(contract.thresholds.qa_agreement)}) IS NOT TRUE",
    }


def _aggregate_content(rows: DataFrame, contract: Contract) -> DataFrame:
    return rows.groupBy("candidate_id").agg(
        *alias_columns(
            row_count="count(*)",
            distinct_record_ids="count(DISTINCT record_id)",
            null_temperature_rows="count_if(temperature_c IS NULL)",
            out_of_range_rows=f"count_if(NOT {contract.in_range('temperature_c')})",
            required_failure_rows=f"count_if({' OR '.join(f'{name} IS NULL' for name in CURATED)})",
        )
    )


def _combine_statistics(
    candidates: DataFrame, content_counts: DataFrame, qa_counts: DataFrame
) -> DataFrame:
    statistics = with_columns(
        join_counts(candidates, ["candidate_id"], content_counts, qa_counts),
        duplicate_rows="row_count - distinct_record_ids",
        qa_coverage=safe_divide("qa_matched_ids", "qa_rows"),
        qa_agreement=safe_divide("qa_agreeing_ids", "qa_rows"),
    )
    return statistics.selectExpr("candidate_id", *STATISTIC_COLUMNS)


def compute_content_statistics(
    candidates: DataFrame,
    rows: DataFrame,
    qa_reference: DataFrame,
    contract: Contract = DEFAULT_CONTRACT,
    keep: PersistFn = retain,
) -> DataFrame:
    """Compute ``STATISTIC_COLUMNS`` per candidate. Coverage and agreement are relative to all QA rows in its batch."""
    qa_counts = qa.count_matches(candidates, rows, qa_reference, keep)
    return _combine_statistics(
        candidates, _aggregate_content(rows, contract), qa_counts
    )


def with_digests(
    candidates: DataFrame, rows: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Add the ``row_count`` and ``digest`` computed from each candidate's rows. See ``content_digests``."""
    joined = candidates.join(content_digests(rows, sizes=sizes), "candidate_id", "left")
    return with_columns(
        joined,
        row_count="coalesce(row_count, 0L)",
        digest=f"coalesce(digest, {text(EMPTY_SHA256)})",
    )


def measure(
    candidates: DataFrame,
    rows: DataFrame,
    qa_reference: DataFrame,
    contract: Contract,
    keep: PersistFn = retain,
) -> DataFrame:
    """Compute the gate's content inputs for each candidate: ``STATISTIC_COLUMNS`` and ``digest``."""
    content_counts = keep(_aggregate_content(rows, contract))
    digests = with_digests(candidates, rows, sizes=content_counts).select(
        "candidate_id", "digest"
    )
    statistics = _combine_statistics(
        candidates,
        content_counts,
        qa.count_matches(candidates, rows, qa_reference, keep),
    )
    return statistics.join(digests, "candidate_id")


def with_decision(rule_inputs: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Add the rejection ``reasons``, in alphabetical order, and the PASS or REJECT ``decision``."""
    return with_columns(
        rule_inputs,
        reasons=all_matching_codes(dict(sorted(rules.items()))),
        decision="IF(reasons = '', 'PASS', 'REJECT')",
    )


def evaluate_submissions(
    submissions: Submissions,
    contract: Contract = DEFAULT_CONTRACT,
    keep: PersistFn = retain,
) -> DataFrame:
    """Return one decision per candidate, with rejection reasons, the recomputed digest and statistics."""
    candidates = submissions.candidate_manifests
    rows = submissions.candidate_rows
    return evaluate_evidence(
        measure(candidates, rows, submissions.qa_reference, contract, keep),
        submissions,
        contract,
    )


def list_checks(results: DataFrame) -> DataFrame:
    """Explode ``evaluate_submissions`` results into one row per candidate and check, with a PASS or FAIL ``status``."""
    codes = texts([*content_rules(DEFAULT_CONTRACT), *EVIDENCE_RULES])
    return results.selectExpr(
        "candidate_id", "reasons", f"explode(array({codes})) AS code"
    ).selectExpr(
        "candidate_id",
        "code",
        "IF(array_contains(split(reasons, ';'), code), 'FAIL', 'PASS') AS status",
    )


def evaluate_evidence(
    statistics: DataFrame, evidence: Evidence, contract: Contract
) -> DataFrame:
    """Apply the gate rules to precomputed statistics. Evidence is aggregated to one row per join key before joining."""
    candidates = evidence.candidate_manifests
    source_checks = (
        check_archived_sources(evidence.trusted_manifests, evidence.artifact_inventory)
        .groupBy("batch_id")
        .agg(*alias_columns(sources_intact="bool_and(intact)"))
    )
    declared_count = (
        f"IF(dataset_id = {text(CURATED_FILE.dataset_id)}, row_count, NULL)"
    )
    catalog_checks = (
        catalog.validate_entries(evidence.catalog_entries)
        .groupBy("candidate_id")
        .agg(
            *alias_columns(
                catalog_valid="bool_and(valid)",
                lowest_claim=f"min({declared_count})",
                highest_claim=f"max({declared_count})",
            )
        )
    )
    lineage_checks = lineage.check_required_outputs(candidates, evidence.lineage_events)
    rule_inputs = (
        lookup(
            candidates, source_checks, ["batch_id"], "left", spread_by=["candidate_id"]
        )
        .join(statistics, "candidate_id")
        .join(catalog_checks, "candidate_id", "left")
        .join(
            lineage_checks.selectExpr("candidate_id", "ok AS outputs_recorded"),
            "candidate_id",
            "left",
        )
    )
    return with_decision(
        rule_inputs, content_rules(contract) | EVIDENCE_RULES
    ).selectExpr("candidate_id", "decision", "reasons", "digest", *STATISTIC_COLUMNS)


def match_approvals(candidates: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add the latest review of each candidate's digest, and whether it approves the candidate's actual ``row_count``.

    A review with a null timestamp is treated as the oldest; a later rejection revokes an approval.
    """
    latest_reviews = reviews.groupBy(
        *alias_columns(content_sha256="candidate_sha256")
    ).agg(
        *alias_columns(
            review="max(struct(reviewed_at, review_id, decision, release_authorized, row_count))"
        )
    )
    joined = lookup(
        candidates,
        latest_reviews,
        ["content_sha256"],
        "left",
        spread_by=["candidate_id"],
    )
    rejection_rules = {
        "NO_REVIEW": "review IS NULL",
        "NOT_APPROVED": "(review.decision = 'APPROVED' AND review.release_authorized) IS NOT TRUE",
        "ROW_COUNT": "NOT review.row_count <=> row_count",
    }
    return with_columns(
        joined,
        review_id="review.review_id",
        status=first_matching_code(rejection_rules, "APPROVED"),
    ).drop("review")
