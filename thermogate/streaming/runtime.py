"""Shared streaming utilities: triggers, checkpoints and exactly-once micro-batch sinks."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from thermogate.schemas import Schema
from thermogate.sources.commits import CommitLog
from thermogate.sources.formats import write_table

# Keyword arguments for ``DataStreamWriter.trigger``, such as {"processingTime": "1 minute"} for a long-running job.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = MappingProxyType({"availableNow": True})


def create_checkpointed_writer(
    stream_df: DataFrame, out_dir: str, trigger: Trigger
) -> DataStreamWriter:
    """Create a stream writer that checkpoints inside ``out_dir``, so the checkpoint and output stay together."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{out_dir}/_checkpoint"
    ).trigger(**trigger)


def make_batch_committer(
    out_dir: str,
    write_batch: Callable[[DataFrame, CommitLog, str], None],
    table_schemas: Mapping[str, Schema],
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that atomically commits all tables from ``write_batch(batch_df, log, folder)``.

    Spark may replay a micro-batch after a restart; epochs that are already committed are skipped.
    Commit folders are compacted as they accumulate, so reads stay cheap however long the stream runs.
    """

    def commit_batch(batch_df: DataFrame, epoch: int) -> None:
        log = CommitLog(batch_df.sparkSession, out_dir)
        if epoch > log.epoch:
            with log.append(epoch) as folder:
                write_batch(batch_df, log, folder)
        log.fold(table_schemas)

    return commit_batch


@dataclass(frozen=True)
class UpsertTable:
    """A table that stores the result of a streaming aggregation, upserted by key.

    Each micro-batch appends the rows that changed. Once there are more than ``fold_after`` commit folders,
    they are compacted into one snapshot, so reads stay cheap however long the stream runs.
    """

    name: str
    schema: Schema
    key: tuple[str, ...]
    fold_after: int = 50

    def read(self, spark: SparkSession, out_dir: str) -> DataFrame:
        """Return the latest row for each key."""
        return CommitLog(spark, out_dir).read_latest(self.name, self.schema, self.key)

    def start(
        self, aggregated_df: DataFrame, out_dir: str, trigger: Trigger
    ) -> StreamingQuery:
        """Start a query that upserts the aggregation's updated rows into the table."""
        writer = create_checkpointed_writer(aggregated_df, out_dir, trigger).outputMode(
            "update"
        )
        return writer.foreachBatch(
            lambda updates_df, epoch: self._upsert(updates_df, epoch, out_dir)
        ).start()

    def _upsert(self, updates_df: DataFrame, epoch: int, out_dir: str) -> None:
        log = CommitLog(updates_df.sparkSession, out_dir)

        def write_revision(rows: DataFrame, folder: str) -> None:
            write_table(log.as_revision(rows), f"{folder}/{self.name}")

        if epoch <= log.epoch:
            # Already committed, but Spark saves the aggregation state only if the micro-batch is fully consumed.
            updates_df.write.format("noop").mode("append").save()
            return
        with log.append(epoch) as folder:
            write_revision(updates_df, folder)
        if len(log.folders) > self.fold_after:
            with log.replace() as folder:
                write_revision(
                    log.read_latest(self.name, self.schema, self.key), folder
                )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate. If one fails, stop the others and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
