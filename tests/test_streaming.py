"""Tests that streaming matches batch results when input arrives in out-of-order increments, restarting after each."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import plain_readers
from tests.support import (
    Stop,
    to_multiset,
    expected,
    expected_multiset,
    stored,
    make_table,
)
from thermogate.operators.incremental import CurationStore
from thermogate.operators.verification import CSV_SOURCE, JSON_SOURCE
from thermogate.sources import commits
from thermogate.streaming import (
    curation,
    open_runs,
    qa_pairs,
    routing,
    staging,
    timeliness,
)
from thermogate.streaming.runtime import UpsertTable

NUM_INCREMENTS = 3


@pytest.fixture
def feed(spark, rough_dir, tmp_path, out_dir, monkeypatch):
    """Run a job after each input increment, injecting a crash just before the second commit and just after the third."""
    write_document = commits.write_document
    monkeypatch.setattr(commits, "FOLD_AFTER", 2)

    def make_failing_commit(after_commit):
        def commit(*args):
            if after_commit:
                write_document(*args)
            raise Stop

        return commit

    def run(job, *table_names):
        for increment in range(NUM_INCREMENTS):
            for name in table_names:
                rows = pq.read_table(f"{rough_dir}/{name}.parquet")
                folder = Path(tmp_path, f"{name}.parquet")
                folder.mkdir(exist_ok=True)
                pq.write_table(
                    rows.take(list(range(increment, len(rows), NUM_INCREMENTS))),
                    folder / f"{increment}.parquet",
                )
            for static_table in Path(rough_dir).iterdir():
                if not (tmp_path / static_table.name).exists():
                    (tmp_path / static_table.name).symlink_to(static_table)
            if increment:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="Stop"
                ):
                    patch.setattr(
                        commits,
                        "write_document",
                        make_failing_commit(after_commit=increment == 2),
                    )
                    job(spark, str(tmp_path), out_dir)
            result = job(spark, str(tmp_path), out_dir)
        return to_multiset(result)

    return run


@pytest.mark.parametrize(
    ("job", "streams"),
    [
        (routing.stream_key_routing, ["envelopes"]),
        (timeliness.stream_hourly_intake, ["envelopes"]),
        (qa_pairs.stream_qa_agreement, ["candidate_rows", "qa_reference"]),
    ],
)
def test_incremental_input_and_crashes_do_not_change_result(
    feed, rough_dir, job, streams
):
    assert feed(job, *streams) == expected_multiset(rough_dir, job.__name__)


def test_read_stored_pairs_returns_values_and_counts(spark, tmp_path, out_dir):
    reading, near_ref, far_ref = map(Decimal, ("1.00", "1.05", "2.00"))
    ids = {"candidate_id": 3, "batch_id": 4, "record_id": "R1"}
    make_table(spark, "candidate_manifests", ids).write.parquet(
        f"{tmp_path}/candidate_manifests.parquet"
    )
    for readings, references in (([reading, reading], [near_ref]), ([None], [far_ref])):
        for name, values in (
            ("candidate_rows", readings),
            ("qa_reference", references),
        ):
            df = make_table(
                spark,
                name,
                *(
                    ids | {"temperature_c": value, "reference_c": value}
                    for value in values
                ),
            )
            df.write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
        qa_pairs.stream_qa_agreement(spark, str(tmp_path), out_dir)
    actual_df = qa_pairs.read_stored_pairs(spark, out_dir).select(
        "temperature_c", "reference_c", "agrees", "pairs"
    )
    expected_rows = [
        (reading, near_ref, True, 2),
        (reading, far_ref, False, 2),
        (None, near_ref, False, 1),
        (None, far_ref, False, 1),
    ]
    assert to_multiset(actual_df) == to_multiset(expected_rows)


def test_compaction_preserves_open_runs(spark, feed, rough_dir, out_dir, monkeypatch):
    monkeypatch.setattr(
        open_runs,
        "RUNS",
        UpsertTable("runs", open_runs.RUNS.schema, open_runs.RUNS.key, fold_after=1),
    )
    assert feed(open_runs.stream_open_runs, "lineage_events") == expected_multiset(
        rough_dir, "stream_open_runs"
    )
    assert len(commits.CommitLog(spark, out_dir).folders) < NUM_INCREMENTS


def test_streaming_curation_updates_all_three_outputs(spark, feed, rough_dir, out_dir):
    assert feed(curation.stream_curation_upsert, "envelopes") == expected_multiset(
        rough_dir, "curate_observations"
    )
    outputs = CurationStore(spark, out_dir).outputs()
    assert len(commits.CommitLog(spark, out_dir).folders) < NUM_INCREMENTS
    assert to_multiset(outputs.quarantine) == expected_multiset(
        rough_dir, "quarantine_ledger"
    )
    assert to_multiset(outputs.duplicates) == expected_multiset(
        rough_dir, "duplicate_ledger"
    )


def test_landing_files_are_staged_or_rejected_independently(feed, rough_dir):
    statuses = {
        (row["batch_id"], row["object_key"]): row["status"]
        for row in expected(rough_dir, "verify_objects")
    }
    expected_rows = []
    for row in stored(rough_dir, "store_objects"):
        if row["area"] == "raw" and row["object_key"] in (CSV_SOURCE, JSON_SOURCE):
            status = statuses[row["batch_id"], row["object_key"]]
            staged = plain_readers.envelopes(row) if status == "OK" else []
            expected_rows.append(
                (
                    row["object_uri"],
                    status,
                    len(staged),
                    sum(record["parse_ok"] == "false" for record in staged),
                )
            )
    assert feed(staging.stream_stage_objects, "store_objects") == to_multiset(
        expected_rows
    )
