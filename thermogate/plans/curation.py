"""Jobs that curate the staged envelopes, plus views of the intermediate steps."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.functions.columns import with_columns
from thermogate.functions.times import timestamp
from thermogate.operators import curation, export
from thermogate.operators.incremental import CurationStore
from thermogate.operators.verification import audit_staged_records
from thermogate.schemas import CURATED, PHYSICAL_KEY
from thermogate.sources.commits import job_output
from thermogate.sources.storage import scratch, new_scratch_path
from thermogate.sources.tables import (
    read_envelopes,
    read_intake,
    read_table,
    create_local_table,
)

# Default cutoff for jobs that split the input into historical and recent data.
RECENT_FROM = datetime(2026, 2, 5, tzinfo=UTC)

_MANIFEST_SCHEMA = {
    "artifact_name": "string",
    "format": "string",
    "classification": "string",
    "records": "bigint",
    "size_bytes": "bigint",
    "sha256": "string",
    "n_raw": "bigint",
    "conservation_delta": "bigint",
    "status": "string",
}


def curate_observations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Build a release candidate from the envelopes and return its rows: one valid observation per record ID.

    Writes the curated rows, the quarantine and duplicate ledgers, their reconciliation and the candidate manifest.
    Replaces the previous run in ``out_dir`` only if every envelope appears in exactly one output.
    """
    envelopes, sensors = read_intake(spark, data_dir)
    with job_output(spark, out_dir, "candidate") as job_dir:
        return (
            export.export_candidate(envelopes, sensors, job_dir, contract)
            .require_conserved()
            .outputs.curated
        )


def write_candidate_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Build a release candidate and return its manifest, one row per artifact."""
    envelopes, sensors = read_intake(spark, data_dir)
    with job_output(spark, out_dir, "candidate") as job_dir:
        manifest = export.export_candidate(
            envelopes, sensors, job_dir, contract
        ).manifest
    rows = [
        {
            **artifact,
            **manifest["reconciliation"],
            "artifact_name": artifact["name"],
            "size_bytes": artifact["bytes"],
        }
        for artifact in manifest["artifacts"]
    ]
    return create_local_table(spark, rows, _MANIFEST_SCHEMA)


def quarantine_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Write rejected envelopes to CSV with their values, payload and rejection reasons, and return the written rows."""
    envelopes, sensors = read_intake(spark, data_dir)
    with job_output(spark, out_dir, "quarantine") as job_dir, scratch(spark) as persist:
        rejected = curation.get_rejected_envelopes(
            envelopes, sensors, contract, persist
        )
        return export.QUARANTINE_FILE.write(
            persist(curation.as_quarantine(rejected)), job_dir
        )


def duplicate_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Write superseded versions to CSV, each with its winning version, and return the written rows."""
    envelopes = read_envelopes(spark, data_dir)
    with job_output(spark, out_dir, "duplicates") as job_dir, scratch(spark) as persist:
        superseded = curation.get_superseded_envelopes(envelopes, contract, persist)
        return export.DUPLICATES_FILE.write(
            persist(curation.as_duplicates(superseded)), job_dir
        )


def merge_new_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
    recent_from: datetime = RECENT_FROM,
) -> DataFrame:
    """Merge recently staged batches into the curation store and return the curated rows that changed.

    An empty store is first backfilled with the batches staged before ``recent_from``.
    """
    envelopes, sensors = read_intake(spark, data_dir)
    store = CurationStore(spark, out_dir or new_scratch_path(spark, "curation-store"))
    recent_filter = f"staged_at >= {timestamp(recent_from)}"
    if store.is_new:
        store.merge(envelopes.filter(f"NOT {recent_filter}"), sensors, contract)
    return store.merge(envelopes.filter(recent_filter), sensors, contract).to_curated()


def _load_store(
    spark: SparkSession, data_dir: str, out_dir: str | None, contract: Contract
) -> CurationStore:
    store = CurationStore(spark, out_dir or new_scratch_path(spark, "curation-store"))
    if store.is_new:
        store.merge(*read_intake(spark, data_dir), contract)
    return store


def requalify_quarantine(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Release winning versions that were quarantined only for an unknown sensor that is now registered.

    Returns every winning version for those sensors, with its curated values or remaining rejection reasons.
    An empty store is first backfilled with all envelopes.
    """
    registrations = read_table(spark, data_dir, "sensor_registrations")
    revalidated_df = (
        _load_store(spark, data_dir, out_dir, contract)
        .requalify(registrations, contract)
        .added
    )
    mask_exprs = {
        name: f"IF(all_reasons IS NULL, {name}, NULL)"
        for name in ("site", "event_ts", "ingest_ts", "is_late")
    }
    action_expr = "IF(all_reasons IS NULL, 'REQUALIFIED', 'STILL_QUARANTINED')"
    result_df = curation.as_curated(
        with_columns(revalidated_df, **mask_exprs), ["all_reasons"]
    )
    return result_df.selectExpr(
        *CURATED, f"{action_expr} AS action", "all_reasons AS remaining_reasons"
    )


def withdraw_untrusted_sources(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Remove all stored records from source objects that fail validation against their trusted manifest.

    Returns every reclassified envelope: those withdrawn and those promoted to replace them.
    An empty store is first backfilled with all envelopes.
    """
    envelopes, sensors = read_intake(spark, data_dir)
    audit = audit_staged_records(
        envelopes, read_table(spark, data_dir, "trusted_manifests")
    )
    store = _load_store(spark, data_dir, out_dir, contract)
    return store.withdraw(audit.filter("status != 'OK'"), sensors, contract).moves()


def type_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope's normalized keys and its parsed reading and timestamps."""
    typed_df = curation.cast_envelopes(read_envelopes(spark, data_dir))
    return typed_df.selectExpr(
        *PHYSICAL_KEY,
        "record_id",
        "sensor_id",
        "unit",
        "parsed",
        "value_num",
        "event_ts",
        "ingest_ts",
    )


def screen_keys(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return each envelope's eligibility for deduplication, with any key validation failures."""
    key_checked = curation.with_reasons(
        curation.validate_keys(read_envelopes(spark, data_dir), contract), "key_reasons"
    )
    return key_checked.selectExpr(
        *PHYSICAL_KEY, "record_id", "eligible", "primary_reason", "all_reasons"
    )


def select_winners(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Deduplicate by record ID and return each winning version with the number of eligible versions."""
    winners = curation.select_winners(
        curation.validate_keys(read_envelopes(spark, data_dir), contract), carry=()
    )
    return winners.selectExpr("record_id", *PHYSICAL_KEY, "ingest_ts", "versions")


def validate_winners(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return the validation result and failed rules for each deduplicated record."""
    winners = curation.get_validated_winners(*read_intake(spark, data_dir), contract)
    return winners.selectExpr("record_id", "valid", "primary_reason", "all_reasons")


def normalize_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized sensor registry used by curation, with counts of duplicate and conflicting entries."""
    return curation.normalize_registry(read_table(spark, data_dir, "sensors"))
