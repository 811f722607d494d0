"""Jobs for analysts and sensor maintainers: diagnostics, summaries, estimates and models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.functions.times import timestamp
from thermogate.models import calibration, daily_cycle, quarantine_risk
from thermogate.models.fault_clusters import cluster_sensors
from thermogate.operators import diagnostics, qa, summaries
from thermogate.operators.curation import (
    get_validated_winners,
    validate_keys,
    get_valid_observations,
)
from thermogate.operators.intake_quality import validate_id_groups
from thermogate.plans.curation import RECENT_FROM
from thermogate.sources.commits import job_output
from thermogate.sources.formats import write_table
from thermogate.sources.storage import scratch, write_document
from thermogate.sources.tables import (
    read_envelopes,
    read_intake,
    read_table,
    read_tables,
)


def _read_valid_observations(
    spark: SparkSession, data_dir: str, contract: Contract
) -> DataFrame:
    return get_valid_observations(*read_intake(spark, data_dir), contract)


def _winners(spark: SparkSession, data_dir: str, contract: Contract) -> DataFrame:
    return get_validated_winners(*read_intake(spark, data_dir), contract)


def _read_staged_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.filter_to_staged_batches(
        *read_tables(spark, data_dir, "qa_reference", "envelopes")
    )


def version_conflicts(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Distinguish harmless redeliveries from version conflicts, and find valid versions superseded by an invalid one."""
    return diagnostics.find_version_conflicts(*read_intake(spark, data_dir), contract)


def report_unknown_sensors(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """List unregistered sensors with the rows that registering them would recover, and sensors that never report."""
    return diagnostics.reconcile_registry(
        _winners(spark, data_dir, contract), read_table(spark, data_dir, "sensors")
    )


def explain_qa_failures(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Report the cause and source row for each reference measurement with no match or a mismatched value."""
    return qa.explain_failures(
        validate_id_groups(*read_intake(spark, data_dir), contract),
        _read_staged_measurements(spark, data_dir),
    )


def sensor_reporting_gaps(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Find gaps of over six hours in each sensor's curated time series, distinguishing missing from quarantined data."""
    return diagnostics.find_reporting_gaps(_winners(spark, data_dir, contract))


def summarize_site_daily_temperature(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Summarize the curated temperatures per site and day."""
    return summaries.aggregate_daily_temperatures(
        _read_valid_observations(spark, data_dir, contract)
    )


def draw_qa_sample(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Draw a deterministic sample of 100 curated records per site for the next round of QA measurements."""
    return summaries.draw_sample(
        _read_valid_observations(spark, data_dir, contract),
        read_table(spark, data_dir, "qa_reference"),
    )


def estimate_key_uniqueness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Write one record ID sketch per arrival day, and use the sketches to estimate daily and overall distinct counts."""
    sketches = summaries.build_daily_key_sketches(
        validate_keys(read_envelopes(spark, data_dir), contract)
    )
    with job_output(spark, out_dir, "key-sketches") as job_dir:
        return summaries.estimate_distinct_keys(
            write_table(sketches, f"{job_dir}/daily_sketches.parquet")
        )


def estimate_lag_quantiles(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Estimate arrival lag quantiles per site to help assess the lateness threshold."""
    return summaries.compute_lag_quantiles(
        _read_valid_observations(spark, data_dir, contract)
    )


def estimate_frequent_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent invalid values per field so that data producers can prioritize fixes."""
    return summaries.find_frequent_invalid_values(*read_intake(spark, data_dir))


def profile_envelope_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw fields of both sources: blanks, lengths and estimated cardinality."""
    return summaries.profile_fields(read_envelopes(spark, data_dir))


def fit_sensor_calibration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Fit and write each sensor's gain and bias against the reference measurements."""
    model = calibration.fit_calibration(
        _read_valid_observations(spark, data_dir, contract),
        _read_staged_measurements(spark, data_dir),
    )
    with job_output(spark, out_dir, "calibration") as job_dir:
        return write_table(model, f"{job_dir}/calibration.parquet")


def score_reading_anomalies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
    recent_from: datetime = RECENT_FROM,
) -> DataFrame:
    """Fit each sensor's daily cycle on historical events, and score recent readings by their deviation from it.

    Saves the model, scores with the saved copy, and reports holdout error against a baseline.
    """
    recent_filter = f"event_ts >= {timestamp(recent_from)}"
    with job_output(spark, out_dir, "anomalies") as job_dir, scratch(spark) as persist:
        observations = persist(
            _read_valid_observations(spark, data_dir, contract).select(
                "record_id", "sensor_id", "site", "event_ts", "temperature_c"
            )
        )
        model = write_table(
            daily_cycle.fit(observations.filter(f"NOT {recent_filter}"), persist),
            f"{job_dir}/model.parquet",
        )
        scored_df = daily_cycle.score(
            observations.filter(recent_filter),
            model,
            untrained_c=(contract.min_c + contract.max_c) / 2,
        )
        scores = write_table(scored_df, f"{job_dir}/scores.parquet")
        write_document(
            spark, f"{job_dir}/evaluation.json", daily_cycle.evaluate(scores)
        )
    return scores.drop("baseline_error")


def predict_quarantine_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
    recent_from: datetime = RECENT_FROM,
) -> DataFrame:
    """Fit a quarantine risk model by sensor and source on historical arrivals, and score recent deduplicated records.

    Saves the model, scores with the saved copy, and reports holdout performance against a baseline.
    """
    recent_filter = f"ingest_ts >= {timestamp(recent_from)}"
    required_cols = (
        "record_id",
        "sensor_id",
        "sensor_known",
        "source_object",
        "ingest_ts",
        "valid",
    )
    with job_output(spark, out_dir, "quarantine-risk") as job_dir, scratch(
        spark
    ) as persist:
        winners = persist(_winners(spark, data_dir, contract).select(*required_cols))
        model = write_table(
            quarantine_risk.fit(winners.filter(f"NOT {recent_filter}")),
            f"{job_dir}/model.parquet",
        )
        scores = write_table(
            quarantine_risk.score(winners.filter(recent_filter), model),
            f"{job_dir}/scores.parquet",
        )
        write_document(
            spark, f"{job_dir}/evaluation.json", quarantine_risk.evaluate(scores)
        )
    return scores.drop("baseline")


def cluster_sensor_faults(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Cluster sensors by their defect, lateness and redelivery patterns, and write the cluster assignments."""
    with job_output(spark, out_dir, "fault-clusters") as job_dir, scratch(
        spark
    ) as persist:
        return write_table(
            cluster_sensors(_winners(spark, data_dir, contract), persist),
            f"{job_dir}/clusters.parquet",
        )
