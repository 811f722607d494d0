"""Tests for incremental merges into the curation store. The input data is synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    Stop,
    to_multiset,
    envelopes,
    overwrite_file,
    parts,
    registry,
    stop,
    make_table,
    tuples,
)
from thermogate.operators import curation, incremental
from thermogate.operators.curation import curate
from thermogate.operators.incremental import CurationStore, diff_curated
from thermogate.sources.commits import get_latest_output_folder
from thermogate.sources.storage import retain


def to_multisets(outputs):
    return [to_multiset(df) for df in outputs]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_incremental_merges_match_full_curation(request, session, out_dir):
    spark = request.getfixturevalue(session)
    rng = random.Random(6)
    versions = (
        {
            "record_id": rng.choice(
                [
                    f"R{rng.randrange(60):06d}",
                    f" r{rng.randrange(60):06d}",
                    "R000000",
                    "bad",
                ]
            ),
            "ingest_time": rng.choice(
                [f"2026-02-01T10:0{rng.randrange(4)}:00Z"] * 5 + [""]
            ),
            "reading": rng.choice(["20", "21.5", "900", ""]),
            "source_object": rng.choice(["a.csv", "b.jsonl"]),
        }
        for _ in range(400)
    )
    envelopes_df = envelopes(spark, *versions)
    sensors_df = registry(spark)
    expected_outputs = to_multisets(curate(envelopes_df, sensors_df))
    for batch_filter in (
        "source_row > 250",
        "source_row < 120",
        "source_row BETWEEN 100 AND 300",
    ):
        CurationStore(spark, out_dir).merge(
            envelopes_df.filter(batch_filter), sensors_df
        )
    store = CurationStore(spark, out_dir)
    assert to_multisets(store.outputs()) == expected_outputs

    store.compact()
    store.merge(envelopes_df, sensors_df)
    assert to_multisets(store.outputs()) == expected_outputs


def test_invalid_correction_deletes_row_and_interrupted_merge_preserves_state(
    spark, out_dir, monkeypatch
):
    versions = [("10:01", "20"), ("10:05", "900"), ("10:03", "22")]
    envelopes_df = envelopes(
        spark,
        *(
            {
                "record_id": "R000001",
                "ingest_time": f"2026-02-01T{time}:00Z",
                "reading": value,
            }
            for time, value in versions
        ),
    )
    store = CurationStore(spark, out_dir)
    sensors_df = registry(spark)
    store.merge(envelopes_df.filter("source_row = 1"), sensors_df)
    before = store.outputs()

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(incremental, "concurrently", stop)
        store.merge(envelopes_df.filter("source_row = 2"), sensors_df)
    assert to_multisets(CurationStore(spark, out_dir).outputs()) == to_multisets(before)

    store.compact()
    store.merge(envelopes_df.filter("source_row = 2"), sensors_df)
    store.merge(envelopes_df.filter("source_row = 3"), sensors_df)
    after = store.outputs()
    assert tuples(
        diff_curated(before.curated, after.curated).select("record_id", "action")
    ) == [("R000001", "DELETE")]
    assert sorted(
        tuples(after.duplicates.select("source_row", "winner_source_row"))
    ) == [(1, 2), (3, 2)]
    assert tuples(after.quarantine.select("source_row", "all_reasons")) == [
        (2, "RANGE")
    ]


def test_merge_skips_committed_epoch(spark, out_dir):
    CurationStore(spark, out_dir).merge(envelopes(spark, {}), registry(spark), epoch=0)
    store = CurationStore(spark, out_dir)
    store.merge(envelopes(spark, {}, {}), registry(spark), epoch=0)
    assert store.outputs().curated.count() == 1


def test_small_merge_prunes_unrelated_id_buckets(spark, out_dir):
    history = [
        {"record_id": f"R{bucket}00000{suffix}"}
        for bucket in (1, 2, 3)
        for suffix in (1, 2)
    ]
    correction = {
        "record_id": "R2000001",
        "ingest_time": "2026-02-01T10:05:00Z",
        "reading": "21",
    }
    envelopes_df = envelopes(spark, *history, correction, {"record_id": "R4000001"})
    store = CurationStore(spark, out_dir)
    store.merge(envelopes_df.filter("source_row <= 6"), registry(spark))
    unrelated_files = [
        file
        for file in parts(out_dir)
        if file.parent.name != "bucket=2" and "retired" not in file.parts
    ]
    assert {"bucket=1", "bucket=3", "curated"} <= {
        file.parent.name for file in unrelated_files
    }
    for file in unrelated_files:
        overwrite_file(file, b"unreadable")
    changes_df = store.merge(
        envelopes_df.filter("source_row > 6"), registry(spark)
    ).to_curated()
    actual_rows = sorted(
        tuples(changes_df.select("record_id", "action", "old_source_row"))
    )
    assert actual_rows == [("R2000001", "UPDATE", 3), ("R4000001", "INSERT", None)]


def test_requalify_and_withdraw_match_full_curation_and_are_idempotent(
    spark_at_scale, out_dir, monkeypatch
):
    spark, rng = spark_at_scale, random.Random(7)
    versions = (
        {
            "record_id": rng.choice(
                [f"R{rng.randrange(2)}{rng.randrange(40):06d}"] * 9 + ["bad"]
            ),
            "sensor_id": rng.choice(["S1", "s2 ", "S3"]),
            "ingest_time": f"2026-02-01T10:0{rng.randrange(4)}:00Z",
            "reading": rng.choice(["20", "21.5", "900"]),
            "source_object": rng.choice("abc"),
        }
        for _ in range(300)
    )
    envelopes_df = envelopes(spark, *versions)
    store = CurationStore(spark, out_dir)
    registrations_df = make_table(
        spark,
        "sensors",
        {"sensor_id": " S2", "site": "roof"},
        {"sensor_id": "S1", "site": "attic"},
    )
    updated_sensors_df = registry(spark).union(registrations_df.filter("site = 'roof'"))

    def withdraw(source_object):
        return store.withdraw(
            spark.createDataFrame(
                [(source_object, "ROW_COUNT")], ["source_object", "status"]
            ),
            updated_sensors_df,
        )

    store.merge(envelopes_df, registry(spark))
    assert not store.requalify(registrations_df).moves().isEmpty()
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(incremental, "concurrently", stop)
        withdraw("a")
    assert to_multisets(CurationStore(spark, out_dir).outputs()) == to_multisets(
        curate(envelopes_df, updated_sensors_df)
    )

    withdraw("a")
    assert (
        withdraw("a").moves().isEmpty()
        and store.requalify(registrations_df).moves().isEmpty()
    )
    assert to_multisets(store.outputs()) == to_multisets(
        curate(envelopes_df.filter("source_object != 'a'"), updated_sensors_df)
    )
    assert tuples(store.withdrawals()) == [
        ("a", "ROW_COUNT", envelopes_df.filter("source_object = 'a'").count())
    ]


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def retain_in_single_partition(spark, versions):
    rows = (
        version | {"source_object": f"{index % 100}.csv"}
        for index, version in enumerate(versions)
    )
    return retain(envelopes(spark, *rows).coalesce(1))


def ledger_file_row_counts(spark, out_dir):
    return [
        pq.read_metadata(file).num_rows
        for file in parts(f"{get_latest_output_folder(spark, out_dir)}/ledger")
    ]


def test_merge_joins_only_duplicate_ids_to_winners(
    spark_at_scale, out_dir, monkeypatch
):
    envelopes_df = envelopes(
        spark_at_scale, *[{}] * 200, {"record_id": " r000001"}, {"record_id": None}
    )
    expected_outputs = to_multisets(curate(envelopes_df, registry(spark_at_scale)))
    joined_counts = []
    original_fn = curation.attach_winners
    monkeypatch.setattr(
        curation,
        "attach_winners",
        lambda *args: joined_counts.append(args[0].count()) or original_fn(*args),
    )
    store = CurationStore(spark_at_scale, out_dir)
    store.merge(envelopes_df, registry(spark_at_scale))
    assert to_multisets(store.outputs()) == expected_outputs and joined_counts == [2]


def test_large_requalification_is_written_by_multiple_tasks(small_tasks, out_dir):
    store = CurationStore(small_tasks, out_dir)
    store.merge(
        retain_in_single_partition(small_tasks, [{"sensor_id": "S2"}] * 2000),
        registry(small_tasks),
    )
    store.requalify(
        make_table(small_tasks, "sensors", {"sensor_id": "S2", "site": "roof"})
    )
    row_counts = ledger_file_row_counts(small_tasks, out_dir)
    assert sum(row_counts) == store.curated().count() == 2000 and max(row_counts) < 1000


def test_large_merge_is_written_by_multiple_tasks(small_tasks, out_dir):
    store = CurationStore(small_tasks, out_dir)
    envelopes_df = retain_in_single_partition(small_tasks, [{}] * 4000)
    for batch_filter in ("source_row <= 2000", "source_row > 2000"):
        store.merge(envelopes_df.filter(batch_filter), registry(small_tasks))
        row_counts = ledger_file_row_counts(small_tasks, out_dir)
        assert sum(row_counts) == 2000 and max(row_counts) < 1000


def test_versions_promoted_by_large_withdrawal_are_written_by_multiple_tasks(
    small_tasks, out_dir
):
    corrections_df = envelopes(
        small_tasks, *[{"ingest_time": "2026-02-01T10:05:00Z"}] * 2000
    )
    store = CurationStore(small_tasks, out_dir)
    sensors_df = registry(small_tasks)
    store.merge(
        retain(
            retain_in_single_partition(small_tasks, [{}] * 2000)
            .union(corrections_df)
            .coalesce(1)
        ),
        sensors_df,
    )
    store.withdraw(
        small_tasks.createDataFrame(
            [("a.csv", "ROW_COUNT")], ["source_object", "status"]
        ),
        sensors_df,
    )
    row_counts = ledger_file_row_counts(small_tasks, out_dir)
    assert sum(row_counts) == store.curated().count() == 2000 and max(row_counts) < 1000


def test_merge_ranks_only_records_with_multiple_versions(
    spark_at_scale, out_dir, monkeypatch
):
    correction = {
        "record_id": " r000001",
        "ingest_time": "2026-02-01T10:05:00Z",
        "source_object": "b.csv",
    }
    envelopes_df = envelopes(
        spark_at_scale, *[{}] * 100, *[{"source_object": "b.csv"}] * 100, correction
    )
    store = CurationStore(spark_at_scale, out_dir)
    sensors_df = registry(spark_at_scale)
    ranked_counts = []
    original_fn = curation.group_versions

    def group_versions_spy(df, *args, **kwargs):
        ranked_counts.append(df.count())
        return original_fn(df, *args, **kwargs)

    monkeypatch.setattr(curation, "group_versions", group_versions_spy)
    store.merge(envelopes_df.filter("source_row <= 100"), sensors_df)
    changes_df = store.merge(
        envelopes_df.filter("source_row > 90"), sensors_df
    ).to_curated()
    assert to_multiset(changes_df.select("action")) == {
        ("INSERT",): 100,
        ("UPDATE",): 1,
    } and ranked_counts == [0, 2]
