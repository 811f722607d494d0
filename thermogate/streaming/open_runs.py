"""Stream the lineage log to track runs that failed or never completed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermogate.functions.columns import first_matching_code, alias_columns
from thermogate.sources.storage import new_scratch_path
from thermogate.sources.tables import stream_table
from thermogate.streaming.runtime import AVAILABLE_NOW, Trigger, UpsertTable, await_all

RUNS = UpsertTable(
    "runs",
    {
        **dict.fromkeys(("run_id", "state", "job_name"), "string"),
        **dict.fromkeys(("started_at", "last_event_at"), "timestamp_ntz"),
    },
    key=("run_id",),
)


def aggregate_run_states(events: DataFrame) -> DataFrame:
    """Compute the state of each run. All aggregates are min or max, so event order and duplicates have no effect.

    Completed runs stay in the state store; otherwise a late START would reopen them. For a large log, use the
    RocksDB state store.
    """
    state_conditions = {
        "COMPLETE": "bool_or(event_type = 'COMPLETE')",
        "FAILED": "bool_or(event_type IN ('FAIL', 'ABORT'))",
    }
    return (
        events.filter(
            "run_id IS NOT NULL AND event_type IN ('START', 'COMPLETE', 'FAIL', 'ABORT')"
        )
        .groupBy("run_id")
        .agg(
            *alias_columns(
                state=first_matching_code(state_conditions, "OPEN"),
                job_name="min(job_name)",
                started_at="min(IF(event_type = 'START', event_time, NULL))",
                last_event_at="max(event_time)",
            )
        )
    )


def start_tracking(
    events: DataFrame, out_dir: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a query that upserts the output of ``aggregate_run_states`` into the runs table."""
    return RUNS.start(aggregate_run_states(events), out_dir, trigger)


def read_unfinished_runs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the runs that are currently OPEN or FAILED."""
    return RUNS.read(spark, out_dir).filter("state != 'COMPLETE'")


def stream_open_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the available lineage events and return the unfinished runs."""
    out_dir = out_dir or new_scratch_path(spark, "stream-runs")
    await_all(start_tracking(stream_table(spark, data_dir, "lineage_events"), out_dir))
    return read_unfinished_runs(spark, out_dir)
