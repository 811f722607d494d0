"""Incrementally update the curated table and both ledgers as envelopes arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import repartition_if_needed
from thermogate.operators.incremental import CurationStore
from thermogate.schemas import PHYSICAL_KEY
from thermogate.sources.storage import new_scratch_path
from thermogate.sources.tables import read_table, stream_table
from thermogate.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    create_checkpointed_writer,
)


def start_curation(
    envelopes: DataFrame,
    sensors: DataFrame,
    out_dir: str,
    contract: Contract = DEFAULT_CONTRACT,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Merge each micro-batch into the ``CurationStore`` in ``out_dir``.

    A record version may arrive at any time, so deduplication state could never be evicted from a state
    store. The stored tables already hold that state, so the query itself is stateless.
    """

    def merge_batch(batch_df: DataFrame, epoch: int) -> None:
        CurationStore(batch_df.sparkSession, out_dir).merge(
            repartition_if_needed(batch_df, PHYSICAL_KEY), sensors, contract, epoch
        )

    return (
        create_checkpointed_writer(envelopes, out_dir, trigger)
        .foreachBatch(merge_batch)
        .start()
    )


def curate_available_now(
    envelopes: DataFrame,
    sensors: DataFrame,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Merge all currently available envelopes and return the curated table."""
    spark = envelopes.sparkSession
    out_dir = out_dir or new_scratch_path(spark, "stream-curation")
    await_all(start_curation(envelopes, sensors, out_dir, contract))
    return CurationStore(spark, out_dir).curated()


def stream_curation_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    contract: Contract = DEFAULT_CONTRACT,
    files_per_trigger: int = 1000,
) -> DataFrame:
    """Upsert the available envelope files into the curated table in micro-batches."""
    envelopes = stream_table(spark, data_dir, "envelopes", files_per_trigger)
    return curate_available_now(
        envelopes, read_table(spark, data_dir, "sensors"), out_dir, contract
    )
