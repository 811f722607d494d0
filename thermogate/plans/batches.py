"""Restartable job that processes delivered files through to a gate decision per batch, without publishing.

All pending batches are processed together, with ``batch_id`` in every key: there is no per-batch loop,
and batches are isolated from each other. Each run commits one directory::

    envelopes.parquet, sensors.parquet, qa_reference.parquet   staged inputs
    curated.parquet, quarantine.csv, duplicates.csv            outputs, partitioned by batch
    metrics.json, acceptance.json, parts.json, inventory.json  metrics and metadata for those files
    candidate_manifests.json, catalog.json, lineage.jsonl
    results                                                    gate results, written last
"""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import concurrently
from thermogate.functions.columns import with_columns, union_by_name, text
from thermogate.functions.run_ids import resolve_run_id
from thermogate.functions.times import utc_now
from thermogate.operators import (
    batch_records,
    candidate_quality,
    checks,
    consumer,
    curation,
    export,
    gate,
    intake_quality,
    metrics,
    qa,
    staging,
)
from thermogate.operators.counterexamples import run_counterexamples
from thermogate.operators.curation import CurationOutputs
from thermogate.operators.descriptions import Ownership
from thermogate.operators.digests import summarize_files
from thermogate.plans.intake import open_delivery
from thermogate.schemas import CURATED, PHYSICAL_KEY, SOURCE_FIELDS, TABLES, Schema, ddl
from thermogate.sources.commits import CommitLog, job_output
from thermogate.sources.deliveries import Delivery
from thermogate.sources.formats import read_json, write_json, write_table
from thermogate.sources.storage import (
    PersistFn,
    retain,
    scratch,
    scratch_folder,
    new_scratch_path,
)
from thermogate.sources.tables import read_candidate, table_path

RESULT_SCHEMA = {
    "batch_id": "bigint",
    "status": "string",
    **dict.fromkeys(checks.COUNT_COLUMNS, "bigint"),
    "reasons": "string",
    "decision": "string",
}

_BATCH_KEY = ("batch_id",)
_ACCEPTANCE_SCHEMA = {
    "batch_id": "bigint",
    "check_id": "string",
    "checked": "bigint",
    "passed": "bigint",
    "status": "string",
}


@dataclass(frozen=True)
class _RunContext:
    """Run state after staging: output directory, batch statuses and the staged tables of verified batches."""

    run_id: str
    folder: str
    started: datetime
    statuses: DataFrame
    sources: DataFrame
    envelopes: DataFrame
    sensors: DataFrame
    qa_reference: DataFrame

    @property
    def candidates(self) -> DataFrame:
        return self.statuses.filter("status = 'VERIFIED'").selectExpr(
            "batch_id AS candidate_id", "batch_id"
        )


def _stage(
    validation: staging.BatchValidationResult, run_id: str, run_dir: str
) -> _RunContext:
    started_at = utc_now()
    tables = {
        "envelopes": staging.build_envelopes(validation.delivery, started_at),
        "sensors": staging.parse_batch_registries(validation.delivery),
        "qa_reference": validation.qa_reference,
    }
    write_tasks = (
        partial(write_table, df, table_path(run_dir, name))
        for name, df in tables.items()
    )
    staged_dfs = concurrently(validation.statuses.sparkSession, *write_tasks)
    return _RunContext(
        run_id,
        run_dir,
        started_at,
        validation.statuses,
        validation.measured,
        *staged_dfs,
    )


def _curate(
    run: _RunContext, contract: Contract, persist: PersistFn
) -> tuple[DataFrame, CurationOutputs]:
    """Return the validated ID groups, which are reused for pre-curation metrics, and the three written outputs."""
    key_checked = curation.validate_keys(run.envelopes, contract)
    id_groups = intake_quality.aggregate_by_id(
        key_checked, curation.RELEASED_VALUE_COLUMNS, _BATCH_KEY
    )
    validated_ids = persist(
        curation.validate(id_groups, run.sensors, contract, _BATCH_KEY)
    )
    outputs = curation.split_envelopes(key_checked, validated_ids, _BATCH_KEY, persist)
    written_outputs = export.write_artifacts(outputs, run.folder, _BATCH_KEY)
    export.write_empty_artifacts(run.candidates, outputs, run.folder)
    return validated_ids, written_outputs


def _replay(
    run: _RunContext, contract: Contract, replay_dir: str, persist: PersistFn
) -> CurationOutputs:
    """Rerun curation on reordered and repartitioned inputs."""
    inputs = checks.reordered(run.envelopes, PHYSICAL_KEY), checks.reordered(
        run.sensors, run.sensors.columns
    )
    return export.write_artifacts(
        curation.curate(*inputs, contract, _BATCH_KEY, persist), replay_dir
    )


def _get_candidate_rows(outputs: CurationOutputs) -> DataFrame:
    return with_columns(outputs.curated, candidate_id="batch_id")


def _write_acceptance_results(
    run: _RunContext,
    outputs: CurationOutputs,
    replay_outputs: CurationOutputs,
    cases: list[dict],
    contract: Contract,
) -> DataFrame:
    """Write the results of the acceptance suite for each batch."""
    counts = metrics.join_counts(
        run.candidates,
        _BATCH_KEY,
        checks.count_routed_once(run.envelopes, outputs, _BATCH_KEY),
        checks.count_curated(outputs.curated, _BATCH_KEY),
        checks.count_changed_outputs(outputs, replay_outputs, _BATCH_KEY),
        qa.count_exact_id_matches(outputs.curated, run.qa_reference, _BATCH_KEY),
    )
    # All files come from the same write, so reading the schema from one batch partition is enough.
    first_batch = outputs.curated.select("batch_id").first() or run.candidates.first()
    curated_path = f"{run.folder}/{export.CURATED_FILE.name}"
    schema_df = (
        counts.sparkSession.read.parquet(
            f"{curated_path}/batch_id={first_batch.batch_id}"
        )
        if first_batch
        else outputs.curated
    )
    shared_counts = checks.count_allowed_columns(
        schema_df.drop("batch_id")
    ) | checks.count_cases(cases)
    counts = with_columns(
        counts, **{name: str(count) for name, count in shared_counts.items()}
    )
    return write_json(
        checks.evaluate_acceptance_checks(counts, contract.thresholds, _BATCH_KEY),
        f"{run.folder}/acceptance.json",
    )


def _write_manifests(
    run: _RunContext,
    outputs: CurationOutputs,
    file_stats: DataFrame,
    acceptance: DataFrame,
    contract: Contract,
) -> DataFrame:
    """Write and return the candidate manifests."""
    manifests = batch_records.candidate_manifests(
        gate.with_digests(run.candidates, _get_candidate_rows(outputs)),
        checks.reconcile_outputs(run.envelopes, outputs, _BATCH_KEY),
        file_stats,
        acceptance,
        run.folder,
        contract,
    )
    return write_json(
        batch_records.with_run_ids(manifests, run.run_id),
        f"{run.folder}/candidate_manifests.json",
    )


def _compute_release_metrics(
    candidates: DataFrame,
    candidate_rows: DataFrame,
    sensors: DataFrame,
    qa_reference: DataFrame,
    contract: Contract,
    persist: PersistFn,
) -> DataFrame:
    limit_exprs = candidate_quality.limit_count_exprs(contract)
    counts = candidate_quality.count_candidates(
        candidates,
        candidate_rows,
        sensors,
        qa_reference,
        limit_exprs,
        _BATCH_KEY,
        persist,
    )
    return metrics.evaluate(
        counts, metrics.POST_CURATION, contract.thresholds, ["candidate_id"]
    )


def _write_metrics(
    run: _RunContext,
    validated_ids: DataFrame,
    outputs: CurationOutputs,
    contract: Contract,
    persist: PersistFn,
) -> None:
    """Write each batch's metrics before and after curation."""
    counts = metrics.join_counts(
        run.candidates,
        _BATCH_KEY,
        intake_quality.count_intake(validated_ids, contract, _BATCH_KEY),
    )
    pre_metrics = metrics.evaluate(
        counts, metrics.PRE_CURATION, contract.thresholds, ["candidate_id"]
    )
    post_metrics = _compute_release_metrics(
        run.candidates,
        _get_candidate_rows(outputs),
        run.sensors,
        run.qa_reference,
        contract,
        persist,
    )
    results = union_by_name(
        [
            with_columns(pre_metrics, phase="'before'"),
            with_columns(post_metrics, phase="'after'"),
        ]
    )
    write_json(
        batch_records.with_run_ids(results, run.run_id), f"{run.folder}/metrics.json"
    )


def _gate_candidates(
    run: _RunContext, outputs: CurationOutputs, contract: Contract, persist: PersistFn
) -> DataFrame:
    """Apply the gate's content rules to each candidate, using its own batch's reference measurements."""
    statistics = gate.compute_content_statistics(
        run.candidates,
        _get_candidate_rows(outputs),
        run.qa_reference,
        contract,
        persist,
    )
    return persist(gate.with_decision(statistics, gate.content_rules(contract)))


def _write_catalog_and_lineage(
    run: _RunContext,
    manifests_with_sources: DataFrame,
    outputs: CurationOutputs,
    contract: Contract,
    ownership: Ownership,
) -> None:
    """Write catalog entries and lineage events for the rows returned by ``batch_records.with_sources``."""
    source_df = run.envelopes.selectExpr(*SOURCE_FIELDS)
    datasets = {
        **dict(
            zip(
                batch_records.INPUT_DATASETS.values(),
                (source_df, source_df, run.qa_reference, run.sensors),
            )
        ),
        **{artifact.dataset_id: df for artifact, df in zip(export.ARTIFACTS, outputs)},
    }
    schemas = {
        dataset_id: df.drop("batch_id").schema for dataset_id, df in datasets.items()
    }
    write_json(
        batch_records.build_catalog_entries(
            manifests_with_sources, schemas, contract, ownership
        ),
        f"{run.folder}/catalog.json",
    )
    write_json(
        batch_records.lineage_events(manifests_with_sources, run.started, run.run_id),
        f"{run.folder}/lineage.jsonl",
    )


def process_batches(
    delivery: Delivery,
    manifests: DataFrame,
    out_dir: str,
    contract: Contract = DEFAULT_CONTRACT,
    ownership: Ownership = Ownership(),
    run_id: str | None = None,
) -> DataFrame:
    """Process and gate delivered batches with no candidate in ``out_dir`` yet, and return results for all batches.

    Batches that failed verification are retried, since their missing inputs may have arrived.
    """
    spark = manifests.sparkSession
    run_id = resolve_run_id(run_id)
    commit_log = CommitLog(spark, out_dir)
    processed_batches = commit_log.read("results", RESULT_SCHEMA).filter(
        "status = 'VERIFIED'"
    )
    with commit_log.append() as run_dir, scratch(spark) as persist, scratch_folder(
        spark
    ) as replay_dir:
        source_stats = persist(
            delivery.measure().join(processed_batches, "batch_id", "left_anti")
        )
        run = _stage(
            staging.validate_batches(delivery, source_stats, manifests, persist),
            run_id,
            run_dir,
        )
        (validated_ids, outputs), replay_outputs, cases = concurrently(
            spark,
            lambda: _curate(run, contract, persist),
            lambda: _replay(run, contract, replay_dir, persist),
            lambda: run_counterexamples(spark, contract),
        )
        # With one file per batch and output, per-file overhead dominates the scan, so read once and persist.
        *persisted_outputs, file_stats = concurrently(
            spark,
            *(partial(persist, df) for df in outputs),
            lambda: export.measure_artifacts(spark, run_dir, per_batch=True),
        )
        outputs = CurationOutputs(*persisted_outputs)
        candidate_manifests, decisions, *_ = concurrently(
            spark,
            lambda: _write_manifests(
                run,
                outputs,
                file_stats,
                _write_acceptance_results(
                    run, outputs, replay_outputs, cases, contract
                ),
                contract,
            ),
            lambda: _gate_candidates(run, outputs, contract, persist),
            lambda: _write_metrics(run, validated_ids, outputs, contract, persist),
            lambda: write_json(
                batch_records.inventory(run.sources, {run_dir: file_stats}),
                f"{run_dir}/inventory.json",
            ),
        )
        _write_catalog_and_lineage(
            run,
            batch_records.with_sources(candidate_manifests, manifests),
            outputs,
            contract,
            ownership,
        )
        gate_results = candidate_manifests.select(
            "candidate_id", "batch_id", "reconciliation.*"
        ).join(decisions, "candidate_id")
        results = with_columns(
            run.statuses.join(gate_results, "batch_id", "left"),
            decision="coalesce(decision, 'REJECT')",
        )
        write_table(commit_log.as_revision(results), f"{run_dir}/results")
    return commit_log.read_latest("results", RESULT_SCHEMA, _BATCH_KEY)


def _read_records(commit_log: CommitLog, file_name: str, schema: Schema) -> DataFrame:
    if not commit_log.folders:
        raise FileNotFoundError(f"no run has completed in {commit_log.root}")
    return read_json(
        commit_log.spark,
        [f"{run_dir}/{file_name}" for run_dir in commit_log.folders],
        ddl(schema),
    )


def load_submissions(
    delivery: Delivery, manifests: DataFrame, out_dir: str
) -> gate.Submissions:
    """Load the output of ``process_batches`` for the full release gate and for publication.

    The inventory is recomputed so that the checks detect sources or artifacts modified since the run.
    """
    spark = manifests.sparkSession
    commit_log = CommitLog(spark, out_dir)
    candidates = _read_records(
        commit_log, "candidate_manifests.json", batch_records.MANIFEST_SCHEMA
    )
    curated_df = union_by_name(
        read_candidate(
            spark, f"{run_dir}/{export.CURATED_FILE.name}", {"batch_id": "bigint"}
        )
        for run_dir in commit_log.folders
    )
    file_stats_by_dir = {
        run_dir: summarize_files(
            retain(export.list_artifact_parts(spark, run_dir, per_batch=True)),
            ["batch_id", "name"],
        )
        for run_dir in commit_log.folders
    }
    return gate.Submissions(
        candidate_manifests=candidates,
        catalog_entries=_read_records(
            commit_log, "catalog.json", TABLES["catalog_entries"]
        ),
        lineage_events=_read_records(
            commit_log, "lineage.jsonl", TABLES["lineage_events"]
        ),
        trusted_manifests=manifests,
        artifact_inventory=batch_records.inventory(
            delivery.measure(), file_stats_by_dir
        ),
        candidate_rows=curated_df.selectExpr("batch_id AS candidate_id", *CURATED),
        qa_reference=commit_log.read("qa_reference.parquet", TABLES["qa_reference"]),
    )


def evaluate_candidates(
    submissions: gate.Submissions, out_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Run metrics, gate and consumer checks on ``load_submissions`` output; write reports to ``<out_dir>/judgements``."""
    candidates = submissions.candidate_manifests
    commit_log = CommitLog(candidates.sparkSession, out_dir)
    sensors = commit_log.read(
        "sensors.parquet", {"batch_id": "bigint", **TABLES["sensors"]}
    )
    with job_output(
        commit_log.spark, f"{out_dir}/judgements", "judgements"
    ) as job_dir, scratch(commit_log.spark) as persist:
        expensive_dfs = (submissions.candidate_rows, submissions.artifact_inventory)
        candidate_rows, inventory = concurrently(
            commit_log.spark, *(partial(persist, df) for df in expensive_dfs)
        )
        submissions = replace(
            submissions, candidate_rows=candidate_rows, artifact_inventory=inventory
        )
        catalog = submissions.catalog_entries
        qa_reference = submissions.qa_reference

        def write_release_metrics() -> DataFrame:
            batch_rows = with_columns(candidate_rows, batch_id="candidate_id")
            results = _compute_release_metrics(
                candidates, batch_rows, sensors, qa_reference, contract, persist
            )
            run_ids = candidates.select("candidate_id", "run_id", "parent_run_id")
            return write_json(
                results.join(run_ids, "candidate_id"), f"{job_dir}/metrics.json"
            )

        def write_consumer_reports() -> DataFrame:
            results = consumer.check_candidates(
                candidates,
                candidate_rows,
                catalog,
                inventory,
                qa_reference,
                contract,
                persist,
            )
            return write_json(results, f"{job_dir}/consumer_reports.json")

        def write_gate_results() -> DataFrame:
            return write_json(
                gate.evaluate_submissions(submissions, contract, persist),
                f"{job_dir}/gate_results.json",
            )

        release_metrics, reports, decisions = concurrently(
            commit_log.spark,
            write_release_metrics,
            write_consumer_reports,
            write_gate_results,
        )
    results_by_stage = {
        "measure": with_columns(release_metrics, check_name="rule_id"),
        "acceptance": _read_records(
            commit_log, "acceptance.json", _ACCEPTANCE_SCHEMA
        ).selectExpr(
            "batch_id AS candidate_id",
            "check_id AS check_name",
            "passed numerator",
            "checked denominator",
            "status",
        ),
        "gate": with_columns(gate.list_checks(decisions), check_name="code"),
        "consumer": reports.selectExpr(
            "candidate_id", "inline(checks)"
        ).withColumnRenamed("result", "status"),
    }
    return union_by_name(
        with_columns(results, stage=text(stage))
        for stage, results in results_by_stage.items()
    ).selectExpr(
        "candidate_id AS batch_id",
        "stage",
        "check_name",
        "numerator",
        "denominator",
        "status",
    )


def run_batches_end_to_end(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
    objects_path: str | None = None,
    manifests_path: str | None = None,
    run_id: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Verify, stage, curate, measure, catalog and gate each delivered batch independently.

    ``objects_path`` and ``manifests_path`` locate the two input tables when they are stored outside ``data_dir``.
    """
    out_dir = out_dir or new_scratch_path(spark, "batches")
    run_id = resolve_run_id(run_id)
    with scratch(spark) as persist:
        delivery, manifests = open_delivery(
            spark, data_dir, persist, from_files, objects_path, manifests_path
        )
        return process_batches(delivery, manifests, out_dir, contract, run_id=run_id)


def gate_written_candidates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
    run_id: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Return metrics and acceptance, gate and consumer check results for each batch's candidate as stored on disk.

    Candidates missing from ``out_dir`` are built first; existing ones are not rewritten. Nothing is published.
    """
    out_dir = out_dir or new_scratch_path(spark, "batches")
    run_id = resolve_run_id(run_id)
    with scratch(spark) as persist:
        delivery, manifests = open_delivery(spark, data_dir, persist, from_files)
        process_batches(delivery, manifests, out_dir, contract, run_id=run_id)
        return evaluate_candidates(
            load_submissions(delivery, manifests, out_dir), out_dir, contract
        )
