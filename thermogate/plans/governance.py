"""Data governance jobs: catalog, lineage and retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import concurrently
from thermogate.functions.columns import (
    with_columns,
    alias_columns,
    union_by_name,
    text,
)
from thermogate.functions.run_ids import resolve_run_id
from thermogate.functions.times import iso_utc, utc_now
from thermogate.operators import catalog, lineage, qa, retention
from thermogate.operators.descriptions import Ownership, catalog_entries
from thermogate.operators.digests import fingerprint_tables
from thermogate.operators.export import ARTIFACTS, export_candidate
from thermogate.operators.staging import SOURCE_FORMAT_EXPR
from thermogate.operators.verification import REGISTRY_FILE
from thermogate.schemas import SOURCE_FIELDS
from thermogate.sources import openlineage
from thermogate.sources.commits import job_output
from thermogate.sources.formats import append_json, write_json, write_table
from thermogate.sources.storage import new_scratch_path, write_document
from thermogate.sources.tables import (
    read_intake,
    read_table,
    read_tables,
    create_local_table,
    table_path,
)

# Source table for each input dataset of a curation run.
_INPUT_TABLES = {
    "source_a": "envelopes",
    "source_b": "envelopes",
    "qa_sample": "qa_reference",
    "registry": "sensors",
}
_DATASET_STATS_SCHEMA = {
    "dataset_id": "string",
    "location_uri": "string",
    "row_count": "bigint",
    "sha256": "string",
    "bytes": "bigint",
    "input_manifest_sha256": "string",
    "quality_report": "string",
}


def _read_catalog_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    envelopes, sensors, qa_reference = read_tables(
        spark, data_dir, "envelopes", "sensors", "qa_reference"
    )
    return {
        "source_a": envelopes.filter(f"{SOURCE_FORMAT_EXPR} = 'CSV'").selectExpr(
            *SOURCE_FIELDS
        ),
        "source_b": envelopes.filter(f"{SOURCE_FORMAT_EXPR} = 'JSONL'").selectExpr(
            *SOURCE_FIELDS
        ),
        "qa_sample": qa.filter_to_staged_batches(qa_reference, envelopes).drop(
            "batch_id"
        ),
        "registry": sensors,
    }


def _collect_input_metadata(inputs: dict[str, DataFrame], data_dir: str) -> list[dict]:
    return [
        {
            "dataset_id": dataset_id,
            "location_uri": table_path(data_dir, _INPUT_TABLES[dataset_id]),
            "row_count": fingerprint["records"],
            "sha256": fingerprint["digest"],
        }
        for dataset_id, fingerprint in fingerprint_tables(**inputs).items()
    ]


def _collect_output_metadata(manifest: dict, job_dir: str) -> list[dict]:
    return [
        {
            "dataset_id": artifact.dataset_id,
            "location_uri": f"{job_dir}/{artifact.name}",
            "row_count": entry["records"],
            "sha256": entry["sha256"],
            "bytes": entry["bytes"],
        }
        for artifact, entry in zip(ARTIFACTS, manifest["artifacts"])
    ]


def build_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
    ownership: Ownership = Ownership(),
) -> DataFrame:
    """Run curation and write a validated JSON catalog of its four inputs and three outputs."""
    inputs = _read_catalog_inputs(spark, data_dir)
    with job_output(spark, out_dir, "catalog") as job_dir:
        candidate, input_metadata = concurrently(
            spark,
            lambda: export_candidate(
                *read_intake(spark, data_dir), job_dir, contract
            ).require_conserved(),
            lambda: _collect_input_metadata(inputs, data_dir),
        )
        shared_metadata = {
            "input_manifest_sha256": write_document(
                spark, f"{job_dir}/input_manifest.json", {"inputs": input_metadata}
            ),
            "quality_report": f"{job_dir}/reconciliation.json",
        }
        dataset_stats = [
            metadata | shared_metadata
            for metadata in input_metadata
            + _collect_output_metadata(candidate.manifest, job_dir)
        ]
        datasets = inputs | {
            artifact.dataset_id: df
            for artifact, df in zip(ARTIFACTS, candidate.outputs)
        }
        schemas = {dataset_id: df.schema for dataset_id, df in datasets.items()}
        entries = catalog_entries(
            create_local_table(spark, dataset_stats, _DATASET_STATS_SCHEMA),
            schemas,
            contract,
            ownership,
        )
        return catalog.summarize_entries(
            write_json(entries.coalesce(1), f"{job_dir}/catalog.json")
        )


def merge_catalog_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the candidates' catalogs into the stored catalog and return its current entries."""
    store = catalog.CatalogStore(
        spark, out_dir or new_scratch_path(spark, "catalog-store")
    )
    store.merge(*read_tables(spark, data_dir, "catalog_entries", "candidate_manifests"))
    return store.current().select(
        "batch_id",
        "dataset_id",
        "candidate_id",
        "steward",
        "location_uri",
        "row_count",
        "versions",
    )


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every catalog entry and report the invalid fields."""
    validated_entries = catalog.validate_entries(
        read_table(spark, data_dir, "catalog_entries")
    )
    return validated_entries.select(
        "candidate_id", "dataset_id", "valid", "failed_fields"
    )


def lookup_catalog_dataset(
    spark: SparkSession, data_dir: str, dataset_id: str = "curated_candidate"
) -> DataFrame:
    """Look up a dataset by exact ID across all catalogs."""
    return catalog.find_dataset(
        read_table(spark, data_dir, "catalog_entries"), dataset_id
    )


def list_restricted_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the restricted datasets in the catalog, with their location, allowed use and retention."""
    return catalog.filter_restricted_entries(
        read_table(spark, data_dir, "catalog_entries")
    )


def build_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the column descriptions of all catalogs into one data dictionary."""
    return catalog.dictionary(read_table(spark, data_dir, "catalog_entries"))


def record_lineage(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
    run_id: str | None = None,
) -> DataFrame:
    """Run curation, log its events to ``lineage.jsonl``, and return one row per event and dataset.

    Emits START before writing any output, COMPLETE once all outputs are committed, and FAIL if curation raises.
    Each event is one line regardless of input count, as it references the table ``runs/<run id>/inputs.parquet``.
    """
    out_dir, run_id = out_dir or new_scratch_path(spark, "lineage"), resolve_run_id(
        run_id
    )
    log_path = f"{out_dir}/lineage.jsonl"
    run_dir = f"{out_dir}/runs/{run_id}"
    registry_name_df = create_local_table(
        spark, [{"name": REGISTRY_FILE}], {"name": "string"}
    )
    input_names = union_by_name(
        [
            read_table(spark, data_dir, "envelopes").selectExpr(
                "source_object AS name"
            ),
            registry_name_df,
        ]
    ).distinct()
    inputs = with_columns(input_names, namespace=F.lit(data_dir), run_id=text(run_id))
    inputs = write_table(inputs, f"{run_dir}/{lineage.INPUT_LIST_FILE}")

    def emit_event(event_type: str, job_dir: str, manifest: dict | None = None) -> None:
        dataset_cols = alias_columns(
            inputs=lineage.build_input_list_reference(run_dir),
            outputs=lineage.build_candidate_outputs(job_dir, manifest),
        )
        append_json(
            lineage.as_events(
                registry_name_df.select(*dataset_cols),
                event_type,
                F.lit(run_id),
                utc_now(),
            ),
            log_path,
        )

    with job_output(spark, out_dir, "lineage") as job_dir:
        emit_event("START", job_dir)
        try:
            candidate = export_candidate(
                *read_intake(spark, data_dir), job_dir, contract
            ).require_conserved()
        except Exception:
            emit_event("FAIL", job_dir)
            raise
    emit_event("COMPLETE", job_dir, candidate.manifest)
    return lineage.explode_event_datasets(
        lineage.read_lineage_log(spark, log_path).filter(f"run_id = {text(run_id)}"),
        inputs,
    )


def export_lineage_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export lineage events in OpenLineage format, one per line, and return the written log flattened into rows."""
    events = openlineage.to_run_events(read_table(spark, data_dir, "lineage_events"))
    with job_output(spark, out_dir, "openlineage") as job_dir:
        write_json(events, f"{job_dir}/{openlineage.LOG_FILE}")
    return openlineage.flatten_event_log(
        openlineage.read_lines_and_events(spark, f"{job_dir}/{openlineage.LOG_FILE}")
    )


def lineage_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every run has exactly one START and one COMPLETE event."""
    return lineage.pair_events(read_table(spark, data_dir, "lineage_events"))


def check_lineage_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that completed runs record all three artifacts of each candidate."""
    return lineage.check_required_outputs(
        *read_tables(spark, data_dir, "candidate_manifests", "lineage_events")
    )


def trace_upstream_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every dataset upstream to its root sources."""
    return lineage.find_upstream_sources(read_table(spark, data_dir, "lineage_events"))


def lineage_tamper_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find everything downstream of source objects that no longer match their trusted manifest."""
    table_names = (
        "trusted_manifests",
        "candidate_manifests",
        "artifact_inventory",
        "lineage_events",
    )
    return lineage.analyze_tamper_impact(*read_tables(spark, data_dir, *table_names))


def restricted_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find derived datasets that may contain restricted data but are not classified as restricted in any catalog."""
    return lineage.find_restricted_exposure(
        list_restricted_datasets(spark, data_dir),
        read_table(spark, data_dir, "lineage_events"),
    )


def reconcile_governance_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that are missing or inconsistent across the artifact inventory, catalog and lineage."""
    return lineage.reconcile_records(
        *read_tables(
            spark, data_dir, "artifact_inventory", "catalog_entries", "lineage_events"
        )
    )


def build_retention_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Write the retention plan and policy for all stored artifacts as of the cutoff. Dry run: nothing is deleted."""
    plan = retention.plan_retention(
        *read_tables(spark, data_dir, "artifact_inventory", "lineage_events"),
        contract.as_of,
    )
    policy = {
        "execution_mode": retention.DRY_RUN,
        "as_of": iso_utc(contract.as_of),
        "ttl_days": retention.TTL_DAYS,
    }
    with job_output(spark, out_dir, "retention") as job_dir:
        write_document(spark, f"{job_dir}/policy.json", policy)
        return write_table(
            with_columns(plan, execution_mode=text(retention.DRY_RUN)),
            f"{job_dir}/plan.parquet",
        ).drop("execution_mode")


def evaluate_transitive_retention(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Exempt expired artifacts from review while any direct or transitive downstream dataset is in use."""
    inventory, events = read_tables(
        spark, data_dir, "artifact_inventory", "lineage_events"
    )
    return retention.protect_upstream(
        retention.plan_retention(inventory, events, contract.as_of), inventory, events
    )
