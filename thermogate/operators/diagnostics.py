"""Root cause reports for data quality metrics: version conflicts, registry mismatches and reporting gaps."""

from pyspark.sql import DataFrame

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.functions.columns import with_columns, alias_columns
from thermogate.functions.times import seconds_between
from thermogate.operators.curation import (
    attach_winners,
    group_versions,
    normalize_registry,
    validate_keys,
    validate,
)


def find_version_conflicts(
    envelopes: DataFrame, sensors: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Summarize how each duplicated id's versions differ and whether an invalid winner supersedes a valid version."""
    screened = validate_keys(envelopes, contract)
    duplicate_ids = group_versions(screened, carry=()).filter("versions > 1")
    versions = attach_winners(screened, duplicate_ids).filter(
        "eligible AND winner_source_row IS NOT NULL"
    )
    version_stats = (
        validate(versions, sensors, contract)
        .groupBy("record_id")
        .agg(
            *alias_columns(
                versions="count(*)",
                objects="count(DISTINCT source_object)",
                contents="count(DISTINCT struct(sensor_id, event_ts, value_num, unit))",
                winner_valid="bool_or(valid AND NOT superseded)",
                valid_losers="count_if(valid AND superseded)",
            )
        )
    )
    return with_columns(version_stats, masked="NOT winner_valid AND valid_losers > 0")


def reconcile_registry(winners: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return sensors missing from the registry (UNREGISTERED) and registered sensors with no winners (SILENT)."""
    sensor_stats = winners.groupBy("sensor_id").agg(
        *alias_columns(
            winners="count(*)",
            recoverable="count_if(all_reasons = 'REFERENCE')",
            first_arrival="min(ingest_ts)",
            last_arrival="max(ingest_ts)",
        )
    )
    return (
        sensor_stats.join(normalize_registry(sensors), "sensor_id", "full")
        .filter("sensor_id IS NOT NULL AND (winners IS NULL OR entries IS NULL)")
        .selectExpr(
            "sensor_id",
            "IF(entries IS NULL, 'UNREGISTERED', 'SILENT') AS finding",
            "coalesce(winners, 0L) AS winners",
            "coalesce(recoverable, 0L) AS recoverable",
            "first_arrival",
            "last_arrival",
        )
    )


def find_reporting_gaps(
    winners: DataFrame, longer_than_seconds: int = 21600
) -> DataFrame:
    """Find gaps in each sensor's curated time series and count its invalid winners within each gap.

    Events are grouped into time buckets of ``longer_than_seconds``, so no gap fits inside one bucket. Each
    bucket has at most one row per second and is aggregated to a single row before the per-sensor sort.
    This avoids task skew when one sensor produces most of the rows.
    """
    timestamp_stats = winners.groupBy("sensor_id", "event_ts").agg(
        *alias_columns(curated="bool_or(valid)", invalid="count_if(NOT valid)")
    )
    bucket_window = "OVER (PARTITION BY sensor_id, slot)"
    bucketed = with_columns(
        timestamp_stats.filter("sensor_id IS NOT NULL AND event_ts IS NOT NULL"),
        slot=f"""{seconds_between("TIMESTAMP_NTZ '0001-01-01'", "event_ts")} DIV {longer_than_seconds}""",
    )
    bucket_stats = (
        with_columns(
            bucketed,
            first_curated=f"min(IF(curated, event_ts, NULL)) {bucket_window}",
            last_curated=f"max(IF(curated, event_ts, NULL)) {bucket_window}",
        )
        .groupBy("sensor_id", "slot", "first_curated", "last_curated")
        .agg(
            *alias_columns(
                invalid="sum(invalid)",
                before_first="sum(IF(event_ts < first_curated, invalid, 0))",
                after_last="sum(IF(event_ts > last_curated, invalid, 0))",
            )
        )
    )
    sensor_window = "OVER (PARTITION BY sensor_id ORDER BY slot)"
    curated_buckets = with_columns(
        bucket_stats, so_far=f"sum(invalid) {sensor_window}"
    ).filter("first_curated IS NOT NULL")
    gaps = with_columns(
        curated_buckets,
        gap_start=f"lag(last_curated) {sensor_window}",
        quarantined_inside=f"so_far - invalid + before_first - lag(so_far - after_last) {sensor_window}",
    )
    return gaps.selectExpr(
        "sensor_id",
        "gap_start",
        "first_curated AS gap_end",
        f"{seconds_between('gap_start', 'first_curated')} AS gap_seconds",
        "quarantined_inside",
    ).filter(f"gap_seconds > {longer_than_seconds}")
