"""Jobs that export staged batches as plain files and re-verify them before computing quality metrics.

Staging and measurement run at different times, possibly by different teams. Metrics computed on
files that no longer match the trusted manifest would be misleading. A handover folder contains::

    snapshot/batch-<id>/<key>   a byte-for-byte copy of every delivered object
    envelopes.csv               the envelopes of the batches that were verified at staging
"""

from pyspark.sql import DataFrame, SparkSession

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import concurrently
from thermogate.functions.columns import with_columns, union_by_name, text
from thermogate.functions.run_ids import resolve_run_id
from thermogate.functions.times import utc_now
from thermogate.operators import (
    curation,
    intake_quality,
    metrics,
    reports,
    staging,
    verification,
)
from thermogate.operators.digests import fingerprint_tables
from thermogate.sources.commits import get_latest_output_folder, job_output
from thermogate.sources.deliveries import (
    DeliveredFiles,
    StoredObjects,
    export_deliveries,
)
from thermogate.sources.files import read_envelope_csv
from thermogate.sources.formats import write_csv, write_table
from thermogate.sources.storage import scratch
from thermogate.sources.tables import read_table

_BATCH_KEY = ["batch_id"]


def write_handover(
    objects: DataFrame, manifests: DataFrame, out_dir: str | None
) -> str:
    """Write the snapshot files and the envelopes, and return the output folder."""
    spark = objects.sparkSession
    delivery = StoredObjects.of(objects)
    with job_output(spark, out_dir, "handover") as folder, scratch(spark) as persist:
        object_stats, _ = concurrently(
            spark,
            lambda: persist(delivery.measure()),
            lambda: export_deliveries(objects, f"{folder}/snapshot"),
        )
        accepted_objects = persist(
            staging.filter_accepted_objects(
                object_stats,
                verification.verify_measured_batches(object_stats, manifests),
            )
        )
        write_csv(
            staging.build_envelopes(delivery.only(accepted_objects), utc_now()),
            f"{folder}/envelopes.csv",
        )
    return folder


def measure_handover(
    handover_folder: str,
    manifests: DataFrame,
    out_dir: str | None,
    contract: Contract,
    run_id: str,
) -> DataFrame:
    """Re-verify the snapshot, and compute metrics for each verified batch using that batch's sensor registry."""
    spark = manifests.sparkSession
    started_at = utc_now()
    envelopes = read_envelope_csv(spark, f"{handover_folder}/envelopes.csv")
    with job_output(spark, out_dir, "snapshot-quality") as folder, scratch(
        spark
    ) as persist:
        snapshot = DeliveredFiles.scan(spark, f"{handover_folder}/snapshot", persist)
        object_stats = write_table(
            snapshot.measure(), f"{folder}/snapshot_files.parquet"
        )
        validation = staging.validate_batches(
            snapshot, object_stats, manifests, persist
        )
        sensors = persist(staging.parse_batch_registries(validation.delivery))
        id_groups = intake_quality.aggregate_by_id(
            curation.validate_keys(envelopes, contract),
            curation.OBSERVED_VALUE_COLUMNS,
            _BATCH_KEY,
        )
        batch_counts = intake_quality.count_intake(
            curation.validate(id_groups, sensors, contract, _BATCH_KEY),
            contract,
            _BATCH_KEY,
        )
        batch_statuses = validation.statuses.withColumnRenamed(
            "status", "snapshot_status"
        )
        input_tables = {
            "snapshot": object_stats,
            "envelopes": envelopes,
            "sensors": sensors,
            "qa_reference": validation.qa_reference,
        }
        counts, input_fingerprints = concurrently(
            spark,
            lambda: persist(
                metrics.join_counts(
                    batch_statuses.filter("snapshot_status = 'VERIFIED'"),
                    _BATCH_KEY,
                    batch_counts,
                )
            ),
            lambda: fingerprint_tables(**input_tables),
        )
        metrics_df = metrics.evaluate(
            counts, metrics.PRE_CURATION, contract.thresholds, batch_statuses.columns
        )
        results = reports.label(metrics_df, "intake", contract, run_id)
        rejected_batches = batch_statuses.filter("snapshot_status != 'VERIFIED'")
        report_files = {
            "metrics.csv": results,
            "metrics.json": results,
            "refused.json": rejected_batches,
        }
        written_reports = reports.write_reports(
            folder, report_files, run_id, started_at, contract, input_fingerprints
        )
    rejections = with_columns(
        written_reports["refused.json"],
        rule_id="'SNAPSHOT'",
        status="'REFUSED'",
        run_id=text(run_id),
    )
    return union_by_name([written_reports["metrics.json"], rejections]).select(
        "batch_id",
        "rule_id",
        "snapshot_status",
        "numerator",
        "denominator",
        "value",
        "status",
        "run_id",
    )


def measure_verified_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
    run_id: str | None = None,
    handover_dir: str | None = None,
) -> DataFrame:
    """Compute metrics from the files of each delivered batch whose snapshot still matches the trusted manifest.

    The batches are exported to ``<out_dir>/handover``, unless ``handover_dir`` points to an existing handover.
    A rejected batch produces one row with the rejection reason and no metrics.
    """
    run_id = resolve_run_id(run_id)
    manifests = read_table(spark, data_dir, "trusted_manifests")
    if handover_dir:
        handover_folder = get_latest_output_folder(spark, handover_dir)
    else:
        handover_folder = write_handover(
            read_table(spark, data_dir, "store_objects"),
            manifests,
            out_dir and f"{out_dir}/handover",
        )
    return measure_handover(handover_folder, manifests, out_dir, contract, run_id)
