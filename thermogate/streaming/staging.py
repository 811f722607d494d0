"""Verify and stage observation files individually as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermogate.functions.columns import alias_columns
from thermogate.functions.times import utc_now
from thermogate.operators.metrics import join_counts
from thermogate.operators.staging import build_envelopes
from thermogate.operators.verification import (
    CSV_SOURCE,
    JSON_SOURCE,
    select_raw_objects,
    verify_each_object,
)
from thermogate.schemas import ENVELOPES
from thermogate.sources.commits import CommitLog
from thermogate.sources.deliveries import StoredObjects
from thermogate.sources.formats import write_table
from thermogate.sources.storage import new_scratch_path
from thermogate.sources.tables import read_table, stream_table
from thermogate.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    create_checkpointed_writer,
    make_batch_committer,
)

VERDICT_SCHEMA = {"object_uri": "string", "status": "string"}


def start_staging(
    objects: DataFrame,
    manifests: DataFrame,
    out_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Record each incoming file's verification status and append the envelopes of files that match their manifest."""

    def write_batch(batch_df: DataFrame, _: CommitLog, folder: str) -> None:
        verification_df = write_table(
            verify_each_object(batch_df, manifests).select(*VERDICT_SCHEMA),
            f"{folder}/verdicts",
        )
        accepted_df = batch_df.join(
            verification_df.filter("status != 'OK'"), "object_uri", "left_anti"
        )
        write_table(
            build_envelopes(StoredObjects.of(accepted_df), utc_now()),
            f"{folder}/envelopes",
        )

    sink = make_batch_committer(
        out_dir, write_batch, {"verdicts": VERDICT_SCHEMA, "envelopes": ENVELOPES}
    )
    return (
        create_checkpointed_writer(
            select_raw_objects(objects, CSV_SOURCE, JSON_SOURCE), out_dir, trigger
        )
        .foreachBatch(sink)
        .start()
    )


def build_staging_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the verification status and the staged and malformed row counts of each processed file."""
    log = CommitLog(spark, out_dir)
    staged_counts = (
        log.read("envelopes", ENVELOPES)
        .groupBy(*alias_columns(object_uri="source_object"))
        .agg(
            *alias_columns(
                staged_rows="count(*)", malformed_rows="count_if(parse_ok = 'false')"
            )
        )
    )
    return join_counts(
        log.read("verdicts", VERDICT_SCHEMA), ["object_uri"], staged_counts
    )


def stream_stage_objects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage the available observation files without waiting for the rest of their batches."""
    out_dir = out_dir or new_scratch_path(spark, "stream-staging")
    objects = stream_table(spark, data_dir, "store_objects")
    manifests = read_table(spark, data_dir, "trusted_manifests")
    await_all(start_staging(objects, manifests, out_dir))
    return build_staging_report(spark, out_dir)
