"""Incrementally join candidate rows with reference measurements, regardless of arrival order.

Either side may be arbitrarily late, so a stream-stream join would keep every row in state indefinitely
and send an id duplicated on both sides to a single task. Instead, incoming rows are stored in two
narrow tables bucketed by id, and each pair is written once, when its later side arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermogate.execution import split_by_bloom_filter
from thermogate.functions.columns import alias_columns, union_by_name
from thermogate.operators import qa
from thermogate.sources.buckets import (
    BUCKET_SCHEMA,
    build_bucket_filter,
    with_bucket,
    write_table_folder,
)
from thermogate.sources.commits import CommitLog
from thermogate.sources.storage import new_scratch_path
from thermogate.sources.tables import read_table, stream_table
from thermogate.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    await_all,
    create_checkpointed_writer,
    make_batch_committer,
)

_TABLE_SCHEMAS = {
    "observed": qa.OBSERVED | BUCKET_SCHEMA,
    "measured": qa.MEASURED_SCHEMA | BUCKET_SCHEMA,
    "pairs": qa.VALUE_PAIRS_SCHEMA,
}


def _write_pairs(arrivals: DataFrame, log: CommitLog, folder: str) -> None:
    def write_bucketed(table: str, condition: str) -> DataFrame:
        return write_table_folder(
            with_bucket(arrivals.filter(condition)).select(*_TABLE_SCHEMAS[table]),
            f"{folder}/{table}",
        )

    def read_prefiltered(table: str, keys_df: DataFrame) -> DataFrame:
        return split_by_bloom_filter(
            log.read(table, _TABLE_SCHEMAS[table]).filter(build_bucket_filter(keys_df)),
            keys_df,
            qa.MATCH_KEY,
        )[0]

    observed_df = write_bucketed("observed", "candidate_id IS NOT NULL")
    measured_df = write_bucketed("measured", "candidate_id IS NULL")
    new_row_pairs = qa.build_value_pairs(
        observed_df,
        union_by_name([measured_df, read_prefiltered("measured", observed_df)]),
    )
    stored_row_pairs = qa.build_value_pairs(
        read_prefiltered("observed", measured_df), measured_df
    )
    write_table_folder(
        union_by_name([new_row_pairs, stored_row_pairs]), f"{folder}/pairs"
    )


def start_matching(
    candidate_rows: DataFrame,
    qa_reference: DataFrame,
    candidates: DataFrame,
    out_dir: str,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Join the two streams on batch and normalized record id; ``candidates`` provides each row's batch."""
    combined_df = union_by_name(
        [
            qa.select_observed_values(candidates, candidate_rows),
            qa.select_measured_values(qa_reference),
        ]
    )
    return (
        create_checkpointed_writer(combined_df, out_dir, trigger)
        .foreachBatch(make_batch_committer(out_dir, _write_pairs, _TABLE_SCHEMAS))
        .start()
    )


def read_stored_pairs(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read all committed pairs, as produced by ``qa.build_value_pairs``."""
    return CommitLog(spark, out_dir).read("pairs", qa.VALUE_PAIRS_SCHEMA)


def build_agreement_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """Count the total and agreeing pairs committed for each candidate and record id."""
    grouped_pairs = read_stored_pairs(spark, out_dir).groupBy(
        "candidate_id", "record_id"
    )
    return grouped_pairs.agg(
        *alias_columns(pairs="sum(pairs)", agreeing_pairs="sum(IF(agrees, pairs, 0))")
    )


def stream_qa_agreement(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match the available candidate rows and reference measurements, and return the agreement report."""
    out_dir = out_dir or new_scratch_path(spark, "stream-qa")
    candidate_rows, qa_reference = (
        stream_table(spark, data_dir, name)
        for name in ("candidate_rows", "qa_reference")
    )
    await_all(
        start_matching(
            candidate_rows,
            qa_reference,
            read_table(spark, data_dir, "candidate_manifests"),
            out_dir,
        )
    )
    return build_agreement_report(spark, out_dir)
