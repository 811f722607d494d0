"""Jobs that compute data quality metrics before and after curation and report row-level defects."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import concurrently
from thermogate.functions.columns import with_columns, alias_columns, union_by_name
from thermogate.functions.run_ids import resolve_run_id
from thermogate.functions.times import utc_now
from thermogate.operators import (
    candidate_quality,
    contracts,
    curation,
    defects,
    intake_quality,
    metrics,
    qa,
    reports,
)
from thermogate.operators.digests import fingerprint_tables
from thermogate.sources.commits import job_output
from thermogate.sources.formats import write_csv, write_table
from thermogate.sources.storage import scratch
from thermogate.sources.tables import (
    read_envelopes,
    read_intake,
    read_table,
    read_tables,
)


def measure_quality_before(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
    run_id: str | None = None,
) -> DataFrame:
    """Compute intake metrics before curation. Denominators include invalid rows that remain after deduplication.

    Writes the metrics, population counts, defect counts and samples, and a run record with the
    input and output digests.
    """
    envelopes, sensors = read_intake(spark, data_dir)
    run_id = resolve_run_id(run_id)
    started_at = utc_now()
    with job_output(spark, out_dir, "quality-before") as folder, scratch(
        spark
    ) as persist:
        id_groups = persist(
            intake_quality.validate_id_groups(envelopes, sensors, contract)
        )
        defects_df = defects.list_defects(
            curation.validate_keys(envelopes, contract),
            id_groups.filter("versions > 0"),
        )
        counts, samples, input_fingerprints = concurrently(
            spark,
            lambda: write_table(
                intake_quality.count_intake(id_groups, contract),
                f"{folder}/counts.parquet",
            ),
            lambda: persist(
                defects.sample_defects(defects_df, defects.count_defects(id_groups))
            ),
            lambda: fingerprint_tables(envelopes=envelopes, sensors=sensors),
        )
        metrics_df = metrics.evaluate(counts, metrics.PRE_CURATION, contract.thresholds)
        results = reports.label(metrics_df, "intake", contract, run_id)
        report_files = {
            "metrics.csv": results,
            "metrics.json": results,
            "populations.json": counts.selectExpr(
                *intake_quality.populations(contract)
            ),
            "defect_counts.json": samples.filter("sample_number = 1").select(
                "defect_code", "population", "defect_count"
            ),
            "defect_samples.csv": samples,
        }
        reports.write_reports(
            folder, report_files, run_id, started_at, contract, input_fingerprints
        )
    return results.selectExpr(*metrics.RESULT_COLUMNS)


def measure_quality_after(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
    run_id: str | None = None,
) -> DataFrame:
    """Compute the eight release metrics for every candidate, including reference coverage and agreement.

    Writes the metrics, the counts of remaining late rows, and a run record with the input and
    output digests.
    """
    table_names = ("candidate_manifests", "candidate_rows", "sensors", "qa_reference")
    tables = read_tables(spark, data_dir, *table_names)
    run_id = resolve_run_id(run_id)
    started_at = utc_now()
    with job_output(spark, out_dir, "quality-after") as folder, scratch(
        spark
    ) as persist:
        compute_counts = partial(
            candidate_quality.count_candidates,
            *tables,
            candidate_quality.limit_count_exprs(contract),
        )
        counts, input_fingerprints = concurrently(
            spark,
            lambda: write_table(
                compute_counts(keep=persist), f"{folder}/counts.parquet"
            ),
            lambda: fingerprint_tables(**dict(zip(table_names, tables))),
        )
        metrics_df = metrics.evaluate(
            counts, metrics.POST_CURATION, contract.thresholds, ["candidate_id"]
        )
        results = reports.label(metrics_df, "curated_candidate", contract, run_id)
        report_files = {
            "metrics.csv": results,
            "metrics.json": results,
            "late_rows.json": candidate_quality.build_late_rows_report(counts),
        }
        reports.write_reports(
            folder, report_files, run_id, started_at, contract, input_fingerprints
        )
    return results.selectExpr("candidate_id", *metrics.RESULT_COLUMNS).drop("severity")


def compare_before_after(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Curate the intake, compute candidate metrics on the result, and write comparable before/after metrics."""
    envelopes, sensors = read_intake(spark, data_dir)
    with job_output(spark, out_dir, "before-after") as folder, scratch(
        spark
    ) as persist:
        id_groups = persist(
            intake_quality.validate_id_groups(envelopes, sensors, contract)
        )
        curated = with_columns(
            id_groups.filter("valid").drop("sensor_known"),
            event_time_utc="event_ts",
            ingest_time_utc="ingest_ts",
        )
        combined_counts = union_by_name(
            [
                intake_quality.count_intake(id_groups, contract),
                candidate_quality.compute_row_metric_counts(
                    curated, sensors, candidate_quality.limit_count_exprs(contract)
                ),
            ]
        )
        counts = combined_counts.agg(
            *alias_columns(**{name: f"max({name})" for name in combined_counts.columns})
        )
        comparison = write_csv(
            metrics.side_by_side(counts), f"{folder}/before_after.csv"
        )
    return comparison.drop("metric_name", "before_cohort", "after_cohort")


def intake_population_counts(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Count the populations used by the intake metrics, from raw to deduplicated records."""
    return intake_quality.count_populations(read_envelopes(spark, data_dir), contract)


def disposition_summary(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Report how much of the intake is retained, quarantined and superseded."""
    counts = intake_quality.count_intake(
        intake_quality.validate_id_groups(*read_intake(spark, data_dir), contract),
        contract,
    )
    return intake_quality.summarize_dispositions(
        counts, read_table(spark, data_dir, "envelopes").count()
    )


def report_winner_quality_flags(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return the quality flags and ingestion lag of every deduplicated record, valid or not."""
    flag_columns = (
        "required_complete",
        "finite_numeric",
        "unit_supported",
        "value_valid",
        "sensor_known",
        "chronology_valid",
    )
    deduplicated = curation.get_validated_winners(
        *read_intake(spark, data_dir), contract
    )
    return deduplicated.selectExpr(
        "record_id", *flag_columns, "lag_seconds", "timely", "is_late"
    )


def build_quality_scorecard(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Aggregate intake quality by site, sensor, ingestion date and source object."""
    return intake_quality.build_scorecard(
        curation.get_validated_winners(*read_intake(spark, data_dir), contract)
    )


def count_quarantine_reasons(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Count quarantined rows by primary reason and by combination of failed rules."""
    return intake_quality.count_quarantine_reasons(
        intake_quality.summarize_rejections(*read_intake(spark, data_dir), contract)
    )


def defect_rows(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """List every defect by source row, excluding restricted columns."""
    envelopes, sensors = read_intake(spark, data_dir)
    key_checked = curation.validate_keys(envelopes, contract)
    return defects.list_defects(
        key_checked,
        curation.validate(curation.select_winners(key_checked), sensors, contract),
    )


def defect_counts(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Count defects by type. A row can have several defects, so the total is not a row count."""
    return defects.count_defects(
        intake_quality.validate_id_groups(*read_intake(spark, data_dir), contract)
    )


def defect_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Count defects by type and write the first five rows of each type as CSV, for investigation."""
    envelopes, sensors = read_intake(spark, data_dir)
    with job_output(spark, out_dir, "defect-samples") as folder, scratch(
        spark
    ) as persist:
        id_groups = persist(
            intake_quality.validate_id_groups(envelopes, sensors, contract)
        )
        defects_df = defects.list_defects(
            curation.validate_keys(envelopes, contract),
            id_groups.filter("versions > 0"),
        )
        return write_csv(
            defects.sample_defects(defects_df, defects.count_defects(id_groups)),
            f"{folder}/defect_samples.csv",
        )


def report_top_defects(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Return the three most frequent defect types among invalid rows, each with an example."""
    return defects.get_top_defects(
        intake_quality.summarize_rejections(*read_intake(spark, data_dir), contract)
    )


def scan_restricted_values(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Count email addresses that have leaked into analyst-visible columns."""
    id_columns = ("record_id", "sensor_id", "source_object")
    return defects.scan_for_email_addresses(
        {
            "candidate_rows": (
                read_table(spark, data_dir, "candidate_rows"),
                (*id_columns, "site", "source_sha256"),
            ),
            "defect_rows": (defect_rows(spark, data_dir, contract), id_columns),
        }
    )


def late_summary(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Count the remaining late rows and incorrect ``is_late`` flags in each candidate."""
    candidates, candidate_rows = read_tables(
        spark, data_dir, "candidate_manifests", "candidate_rows"
    )
    return candidate_quality.build_late_rows_report(
        candidate_quality.with_limit_counts(candidates, candidate_rows, contract)
    )


def compare_with_qa_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate with its batch's reference measurements by record ID."""
    return qa.match_references(
        *read_tables(
            spark, data_dir, "candidate_manifests", "candidate_rows", "qa_reference"
        )
    )


def contract_change_impact(
    spark: SparkSession, data_dir: str, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Count the envelopes whose disposition would change under each valid version of the data contract."""
    proposed_contracts = contracts.collect_valid_contracts(
        read_table(spark, data_dir, "data_contracts")
    )
    return contracts.analyze_change_impact(
        *read_intake(spark, data_dir), contract, proposed_contracts
    )
