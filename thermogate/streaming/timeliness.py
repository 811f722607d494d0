"""Monitor streaming ingestion timeliness per site and event hour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.functions.columns import with_columns, double, alias_columns
from thermogate.functions.times import hour_start, seconds_between
from thermogate.operators.curation import validate_keys, with_sites
from thermogate.sources.storage import new_scratch_path
from thermogate.sources.tables import read_table, stream_table
from thermogate.streaming.runtime import AVAILABLE_NOW, Trigger, UpsertTable, await_all

HOURLY_TIMELINESS_TABLE = UpsertTable(
    "hours",
    {
        "site": "string",
        "hour_start": "timestamp_ntz",
        **dict.fromkeys(("records", "late_records", "max_lag_seconds"), "bigint"),
        "status": "string",
    },
    key=("site", "hour_start"),
)


def aggregate_hourly_timeliness(
    envelopes: DataFrame, sensors: DataFrame, contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Count all versions of eligible envelopes with correctly ordered timestamps, for streaming or batch input.

    No watermark is set, because it would drop the late rows being measured. The state is one small row per
    site and hour, regardless of the number of envelopes.
    """
    valid_df = validate_keys(envelopes, contract).filter(
        f"eligible AND {contract.in_order('event_ts', 'ingest_ts')}"
    )
    hourly_df = (
        with_sites(valid_df, sensors)
        .groupBy(
            *alias_columns(site="coalesce(site, '')", hour_start=hour_start("event_ts"))
        )
        .agg(
            *alias_columns(
                records="count(*)",
                late_records=f"count_if({contract.late('event_ts', 'ingest_ts')})",
                max_lag_seconds=f"max({seconds_between('event_ts', 'ingest_ts')})",
            )
        )
    )
    meets_threshold = f"(records - late_records) / records >= {double(contract.thresholds.timeliness)}"
    return with_columns(hourly_df, status=f"IF({meets_threshold}, 'PASS', 'FAIL')")


def start_monitoring(
    envelopes: DataFrame,
    sensors: DataFrame,
    out_dir: str,
    contract: Contract = DEFAULT_CONTRACT,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that upserts the output of ``aggregate_hourly_timeliness`` into the timeliness table."""
    return HOURLY_TIMELINESS_TABLE.start(
        aggregate_hourly_timeliness(envelopes, sensors, contract), out_dir, trigger
    )


def stream_hourly_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Process the available envelopes and return timeliness metrics per site and event hour."""
    out_dir = out_dir or new_scratch_path(spark, "stream-timeliness")
    envelopes = stream_table(spark, data_dir, "envelopes")
    sensors = read_table(spark, data_dir, "sensors")
    await_all(start_monitoring(envelopes, sensors, out_dir, contract))
    return HOURLY_TIMELINESS_TABLE.read(spark, out_dir)
