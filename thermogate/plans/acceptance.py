"""Jobs that curate the input and verify that the written outputs are complete, deterministic and ready for release."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import concurrently
from thermogate.functions.times import iso_utc, utc_now
from thermogate.operators import checks, qa
from thermogate.operators.counterexamples import run_counterexamples
from thermogate.operators.curation import CurationOutputs, get_superseded_versions
from thermogate.operators.digests import code_sha256, fingerprint_tables
from thermogate.operators.export import write_outputs
from thermogate.schemas import PHYSICAL_KEY
from thermogate.sources.commits import job_output
from thermogate.sources.formats import write_table
from thermogate.sources.storage import write_document
from thermogate.sources.tables import (
    read_envelopes,
    read_intake,
    read_table,
    read_tables,
    create_local_table,
)

_REPLAY_SCHEMA = {
    "output_name": "string",
    "base_rows": "bigint",
    "replay_rows": "bigint",
    "base_digest": "string",
    "replay_digest": "string",
    "digests_match": "boolean",
}
_CHECK_SCHEMA = {
    "check_id": "string",
    "checked": "bigint",
    "passed": "bigint",
    "status": "string",
}


def conservation_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Run curation and reconcile the written outputs per source object to find missing, extra or duplicate records."""
    envelopes, sensors = read_intake(spark, data_dir)
    with job_output(spark, out_dir, "conservation") as job_dir:
        outputs = write_outputs(envelopes, sensors, job_dir, contract)
        return write_table(
            checks.reconcile_outputs(envelopes, outputs),
            f"{job_dir}/conservation.parquet",
        )


def winner_order_audit(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Check that no superseded version outranks the one kept by deduplication, and count decisions per tie-breaker."""
    return checks.audit_winner_order(
        get_superseded_versions(read_envelopes(spark, data_dir), contract)
    )


def _curate_twice(
    spark: SparkSession, data_dir: str, job_dir: str, contract: Contract
) -> list[CurationOutputs]:
    """Run curation twice independently, reordering and repartitioning the inputs for the second run."""
    envelopes, sensors = read_tables(spark, data_dir, "envelopes", "sensors")
    reordered_inputs = checks.reordered(envelopes, PHYSICAL_KEY), checks.reordered(
        sensors, sensors.columns
    )
    return concurrently(
        spark,
        lambda: write_outputs(
            *read_intake(spark, data_dir), f"{job_dir}/base", contract
        ),
        lambda: write_outputs(*reordered_inputs, f"{job_dir}/replay", contract),
    )


def _compare_runs(
    spark: SparkSession, base: CurationOutputs, replay: CurationOutputs
) -> list[dict]:
    base_fingerprints, replay_fingerprints = concurrently(
        spark,
        lambda: fingerprint_tables(**base._asdict()),
        lambda: fingerprint_tables(**replay._asdict()),
    )
    return [
        {
            "output_name": name,
            "base_rows": base_fingerprints[name]["records"],
            "replay_rows": replay_fingerprints[name]["records"],
            "base_digest": base_fingerprints[name]["digest"],
            "replay_digest": replay_fingerprints[name]["digest"],
            "digests_match": base_fingerprints[name] == replay_fingerprints[name],
        }
        for name in CurationOutputs._fields
    ]


def replay_curation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Run curation on the original and reordered input, and compare the content digests of all three outputs."""
    started_at = utc_now()
    with job_output(spark, out_dir, "replay") as job_dir:
        comparisons = _compare_runs(
            spark, *_curate_twice(spark, data_dir, job_dir, contract)
        )
        raw_count = read_table(spark, data_dir, "envelopes").count()
        replay_count = sum(comparison["replay_rows"] for comparison in comparisons)
        replay_record = {
            "run_id": str(uuid.uuid4()),
            "started_at": iso_utc(started_at),
            "completed_at": iso_utc(utc_now()),
            "contract_sha256": contract.sha256,
            "code_sha256": code_sha256(),
            "outputs": comparisons,
            "reconciliation": {
                "n_raw": raw_count,
                "sum_outputs": replay_count,
                "conservation_delta": raw_count - replay_count,
            },
        }
        write_document(spark, f"{job_dir}/replay_record.json", replay_record)
    return create_local_table(spark, comparisons, _REPLAY_SCHEMA)


def acceptance_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Run curation, read back the outputs and run the acceptance suite on them. A check with no data fails.

    Writes one evidence document per check and a summary that is ALL_PASS only if every check passes.
    """
    envelopes, qa_reference = read_tables(spark, data_dir, "envelopes", "qa_reference")
    with job_output(spark, out_dir, "acceptance") as job_dir:
        (base, replay), case_results = concurrently(
            spark,
            lambda: _curate_twice(spark, data_dir, job_dir, contract),
            lambda: run_counterexamples(spark, contract),
        )
        routing_counts, curated_counts, match_counts, comparisons = concurrently(
            spark,
            lambda: checks.count_routed_once(envelopes, base).first(),
            lambda: checks.count_curated(base.curated).first(),
            lambda: qa.count_exact_id_matches(
                base.curated, qa.filter_to_staged_batches(qa_reference, envelopes)
            ).first(),
            lambda: _compare_runs(spark, base, replay),
        )
        replay_counts = {
            "changed_outputs": sum(
                not comparison["digests_match"] for comparison in comparisons
            )
        }
        column_counts = checks.count_allowed_columns(
            spark.read.parquet(f"{job_dir}/base/curated.parquet")
        )
        counts = (
            routing_counts.asDict()
            | curated_counts.asDict()
            | match_counts.asDict()
            | replay_counts
            | column_counts
            | checks.count_cases(case_results)
        )
        counts_df = create_local_table(spark, [counts], dict.fromkeys(counts, "bigint"))
        check_results = [
            row.asDict()
            for row in checks.evaluate_acceptance_checks(
                counts_df, contract.thresholds
            ).collect()
        ]
        details = {
            "REPLAY": {"outputs": comparisons},
            "COUNTEREXAMPLES": {"cases": case_results},
        }
        for result in check_results:
            evidence = result | details.get(result["check_id"], {})
            write_document(
                spark, f"{job_dir}/evidence/{result['check_id'].lower()}.json", evidence
            )
        statuses = {result["check_id"]: result["status"] for result in check_results}
        overall_status = "ALL_PASS" if set(statuses.values()) == {"PASS"} else "FAIL"
        write_document(
            spark,
            f"{job_dir}/summary.json",
            {"status": overall_status, "checks": statuses},
        )
    return create_local_table(spark, check_results, _CHECK_SCHEMA)
