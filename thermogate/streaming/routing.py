"""Validate each envelope's keys on arrival and route it to the eligible table or to quarantine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import concurrently, repartition_if_needed
from thermogate.functions.columns import alias_columns, union_by_name
from thermogate.operators.curation import as_quarantine, validate_keys, with_reasons
from thermogate.schemas import ENVELOPES, PHYSICAL_KEY, QUARANTINE
from thermogate.sources.commits import CommitLog
from thermogate.sources.formats import write_table
from thermogate.sources.storage import new_scratch_path
from thermogate.sources.tables import stream_table
from thermogate.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    create_checkpointed_writer,
    make_batch_committer,
)

ELIGIBLE_SCHEMA = {
    **ENVELOPES,
    "value_num": "double",
    "event_ts": "timestamp_ntz",
    "ingest_ts": "timestamp_ntz",
}


def start_routing(
    envelopes: DataFrame,
    out_dir: str,
    contract: Contract = DEFAULT_CONTRACT,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append to ``eligible`` and ``quarantine`` in one commit, so the two tables always reconcile with the input."""

    def write_batch(batch_df: DataFrame, log: CommitLog, folder: str) -> None:
        validated_df = validate_keys(
            repartition_if_needed(batch_df, PHYSICAL_KEY), contract
        )
        quarantine_df = as_quarantine(
            with_reasons(validated_df.filter("NOT eligible"), "key_reasons")
        )
        concurrently(
            log.spark,
            lambda: write_table(
                validated_df.filter("eligible").selectExpr(*ELIGIBLE_SCHEMA),
                f"{folder}/eligible",
            ),
            lambda: write_table(quarantine_df, f"{folder}/quarantine"),
        )

    sink = make_batch_committer(
        out_dir, write_batch, {"eligible": ELIGIBLE_SCHEMA, "quarantine": QUARANTINE}
    )
    return (
        create_checkpointed_writer(envelopes, out_dir, trigger)
        .foreachBatch(sink)
        .start()
    )


def build_routing_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the committed row count and source row range for each source object and route."""
    log = CommitLog(spark, out_dir)
    eligible_df = log.read("eligible", ELIGIBLE_SCHEMA).selectExpr(
        *PHYSICAL_KEY, "'ELIGIBLE' AS route"
    )
    quarantine_df = log.read("quarantine", QUARANTINE).selectExpr(
        *PHYSICAL_KEY, "primary_reason AS route"
    )
    return (
        union_by_name([eligible_df, quarantine_df])
        .groupBy("source_object", "route")
        .agg(
            *alias_columns(
                records="count(*)",
                first_row="min(source_row)",
                last_row="max(source_row)",
            )
        )
    )


def stream_key_routing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Route the available envelopes by key validity and return the routing report."""
    out_dir = out_dir or new_scratch_path(spark, "stream-routing")
    await_all(
        start_routing(stream_table(spark, data_dir, "envelopes"), out_dir, contract)
    )
    return build_routing_report(spark, out_dir)
