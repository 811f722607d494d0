"""Jobs that verify delivered files and stage their records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from thermogate.execution import concurrently
from thermogate.functions.times import utc_now
from thermogate.operators import contracts, staging, verification
from thermogate.schemas import ENVELOPES, PHYSICAL_KEY, SOURCE_FIELDS, STAGED_RECORD
from thermogate.sources.commits import CommitLog, job_output
from thermogate.sources.deliveries import (
    DeliveredFiles,
    Delivery,
    StoredObjects,
    read_manifests,
)
from thermogate.sources.formats import write_json, write_table
from thermogate.sources.storage import PersistFn, retain, scratch, new_scratch_path
from thermogate.sources.tables import read_table, read_table_at, read_tables, table_path


def _read_delivery(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "store_objects", "trusted_manifests")


def open_delivery(
    spark: SparkSession,
    data_dir: str,
    keep: PersistFn,
    from_files: bool,
    objects_path: str | None = None,
    manifests_path: str | None = None,
) -> tuple[Delivery, DataFrame]:
    """Load the delivered objects and their manifests from two tables, or from per-batch folders if ``from_files``."""
    if from_files:
        return DeliveredFiles.scan(spark, data_dir, keep), keep(
            read_manifests(spark, data_dir)
        )
    objects, manifests = (
        read_table_at(spark, path or table_path(data_dir, name), name)
        for name, path in (
            ("store_objects", objects_path),
            ("trusted_manifests", manifests_path),
        )
    )
    return StoredObjects.of(objects), manifests


def stage_inputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store_id: str,
    from_files: bool = False,
) -> DataFrame:
    """Stage every record of each verified batch as an envelope, and return all records staged in ``out_dir``.

    Each run appends a snapshot of the verified objects, their inventory under ``store_id`` and a list
    of the rejected batches. It writes the three input tables for the curation and quality jobs:
    envelopes, sensors and reference measurements. Previously staged batches are skipped.
    """
    staging.require_store_id(store_id)
    commit_log = CommitLog(spark, out_dir or new_scratch_path(spark, "staging"))
    now = utc_now()
    with commit_log.append() as folder, scratch(spark) as persist:
        delivery, manifests = open_delivery(spark, data_dir, persist, from_files)
        staged_batches = commit_log.read(
            "batches", {"batch_id": "bigint", "status": "string"}
        ).filter("status = 'VERIFIED'")
        object_stats = persist(
            delivery.measure().join(staged_batches, "batch_id", "left_anti")
        )
        batch_statuses = write_table(
            verification.verify_measured_batches(object_stats, manifests),
            f"{folder}/batches",
        )
        accepted_objects = staging.filter_accepted_objects(object_stats, batch_statuses)
        rejected_batches = batch_statuses.filter("status != 'VERIFIED'").select(
            "batch_id", "status"
        )
        tables = staging.build_staged_tables(
            delivery.only(accepted_objects, snapshot=f"{folder}/snapshot"), now
        )
        concurrently(
            spark,
            *(
                partial(write_table, df, table_path(folder, name))
                for name, df in tables.items()
            ),
            partial(
                write_json,
                staging.input_inventory(accepted_objects, store_id, now),
                f"{folder}/inventory.json",
            ),
            partial(write_json, rejected_batches, f"{folder}/refused.json"),
        )
    return commit_log.read("envelopes.parquet", ENVELOPES).selectExpr(*STAGED_RECORD)


def build_input_inventory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    store_id: str,
    from_files: bool = False,
) -> DataFrame:
    """Write the format, record count, size and digest of every object in the verified batches as JSON.

    ``store_id`` is required and identifies the store that holds the objects.
    """
    staging.require_store_id(store_id)
    with job_output(spark, out_dir, "inventory") as folder, scratch(spark) as persist:
        delivery, manifests = open_delivery(spark, data_dir, persist, from_files)
        object_stats = persist(delivery.measure())
        accepted_objects = staging.filter_accepted_objects(
            object_stats, verification.verify_measured_batches(object_stats, manifests)
        )
        inventory = staging.input_inventory(accepted_objects, store_id, utc_now())
        return write_json(inventory, f"{folder}/inventory.json").drop(
            "store_id", "bucket"
        )


def verify_batches(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> DataFrame:
    """Verify each delivered batch against its trusted manifest, accepting or rejecting it as a whole."""
    if not from_files:
        return verification.verify_batches(*_read_delivery(spark, data_dir))
    with scratch(spark) as persist:
        delivery, manifests = open_delivery(spark, data_dir, persist, from_files)
        return retain(
            verification.verify_measured_batches(delivery.measure(), manifests)
        )


def verify_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered objects that are missing, not in the manifest, modified or have the wrong record count."""
    return verification.verify_objects(*_read_delivery(spark, data_dir))


def probe_tamper_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that verification rejects each valid object after a single-byte change. Only copies are modified."""
    return verification.probe_tampering(*_read_delivery(spark, data_dir))


def check_manifest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each trusted manifest lists the four expected objects once each, and nothing else."""
    return verification.check_key_sets(read_table(spark, data_dir, "trusted_manifests"))


def read_csv_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV source files, verified or not, as string columns with source row numbers."""
    return staging.csv_observations(
        read_table(spark, data_dir, "store_objects")
    ).selectExpr(*PHYSICAL_KEY, *SOURCE_FIELDS)


def read_jsonl_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all JSON Lines source files, verified or not. Malformed lines are kept and flagged in ``parse_ok``."""
    records = staging.json_observations(read_table(spark, data_dir, "store_objects"))
    return records.selectExpr(*PHYSICAL_KEY, "parse_ok", *SOURCE_FIELDS, "raw_payload")


def read_qa_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Strictly parse the delivered reference measurements, and report each rejected file with its invalid values."""
    delivery = StoredObjects.of(read_table(spark, data_dir, "store_objects"))
    with job_output(spark, out_dir, "qa-files") as folder:
        records = write_table(staging.parse_qa_records(delivery), f"{folder}/records")
        invalid_values = records.filter("NOT value_ok").select(
            "batch_id", *PHYSICAL_KEY, "cell"
        )
        write_json(invalid_values, f"{folder}/refused.json")
    return staging.with_file_validity(records, invalid_values).select(
        "batch_id", "source_row", "record_id", "reference_c", "value_ok", "file_ok"
    )


def audit_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that staging preserved every record of each source object, using digests, counts and row numbers."""
    return verification.audit_staged_records(
        *read_tables(spark, data_dir, "envelopes", "trusted_manifests")
    )


def detect_source_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source files whose field names have drifted, before staging blanks or drops their values."""
    return staging.detect_schema_drift(read_table(spark, data_dir, "store_objects"))


def report_contract_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each version of the data contract and return its limits and thresholds."""
    return contracts.parse_contracts(
        read_table(spark, data_dir, "data_contracts")
    ).drop("schema_version")
