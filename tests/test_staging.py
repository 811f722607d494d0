"""Tests for verification and staging. The small deliveries are synthetic test data."""

import hashlib
import json
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from tests import plain_readers
from tests.deliveries import DELIVERY_FILES, write_delivery, manifest_entries
from tests.support import (
    Stop,
    to_multiset,
    collect_dicts,
    envelopes,
    expected,
    read_json_lines,
    make_raw_object,
    stop,
    stored,
    make_table,
    tuples,
)
from thermogate.operators import verification
from thermogate.operators.verification import (
    CSV_SOURCE,
    EXPECTED_KEYS,
    JSON_SOURCE,
    QA_FILE,
    REGISTRY_FILE,
)
from thermogate.plans import intake
from thermogate.schemas import CURATED, STAGED_RECORD
from thermogate.sources import files
from thermogate.sources.commits import get_latest_output_folder
from thermogate.sources.deliveries import (
    MANIFEST_FILE,
    export_deliveries,
    import_deliveries,
)
from thermogate.sources.formats import write_csv
from thermogate.sources.tables import read_candidate, read_table


def test_verify_batches_reports_status_for_each_failure_type(spark):
    cases = [
        ("VERIFIED", DELIVERY_FILES | {"note.txt": "unlisted"}, manifest_entries()),
        ("KEY_SET", DELIVERY_FILES, None),
        ("KEY_SET", DELIVERY_FILES, manifest_entries() + manifest_entries()[:1]),
        ("KEY_SET", DELIVERY_FILES, manifest_entries(key=CSV_SOURCE.upper())),
        (
            "INPUT_INTEGRITY",
            DELIVERY_FILES | {JSON_SOURCE: "Not json\n"},
            manifest_entries(),
        ),
        (
            "INPUT_INTEGRITY",
            {CSV_SOURCE: DELIVERY_FILES[CSV_SOURCE]},
            manifest_entries(),
        ),
        ("INPUT_INTEGRITY", DELIVERY_FILES, manifest_entries(bytes=None, records=2)),
        ("ROW_COUNT", DELIVERY_FILES, manifest_entries(records=None)),
    ]
    objects = [
        make_raw_object(key, content, batch)
        for batch, case in enumerate(cases)
        for key, content in case[1].items()
    ]
    manifests = [
        {"batch_id": batch, "folder_uri": "x", "objects": case[2]}
        for batch, case in enumerate([*cases, cases[0]])
    ]
    status_df = verification.verify_batches(
        make_table(spark, "store_objects", *objects, make_raw_object(QA_FILE, "", 99)),
        make_table(spark, "trusted_manifests", *manifests),
    )
    assert [row.status for row in sorted(status_df.collect())] == [
        case[0] for case in cases
    ] + ["NO_MANIFEST"]


def test_object_with_duplicate_manifest_entries_must_match_both(spark):
    objects = make_table(
        spark, "store_objects", make_raw_object(CSV_SOURCE, DELIVERY_FILES[CSV_SOURCE])
    )
    manifests = make_table(
        spark,
        "trusted_manifests",
        {
            "batch_id": 1,
            "objects": [manifest_entries()[0], manifest_entries(records=2)[0], None],
        },
    )
    assert tuples(verification.verify_objects(objects, manifests)) == [
        (1, CSV_SOURCE, "ROW_COUNT", True, True, False)
    ]


@pytest.mark.parametrize(
    ("ordinals", "status"),
    [((1, 2, 3), "OK"), ((1, 1, 3), "ORDINALS"), ((0, 1, 2), "ORDINALS")],
)
def test_staged_ordinals_must_be_contiguous_from_one(spark, ordinals, status):
    staged = envelopes(
        spark, *({"source_object": "in/a.csv", "source_row": row} for row in ordinals)
    )
    manifest = {
        "folder_uri": "in",
        "objects": [{"key": "a.csv", "records": 3, "sha256": "a" * 64}],
    }
    assert (
        verification.audit_staged_records(
            staged, make_table(spark, "trusted_manifests", manifest)
        )
        .first()
        .status
        == status
    )


@pytest.fixture(scope="module")
def verified_objects(data_dir):
    verified_batch_ids = {
        row["batch_id"]
        for row in expected(data_dir, "verify_batches")
        if row["status"] == "VERIFIED"
    }
    objects = stored(data_dir, "store_objects")
    return [
        row
        for row in objects
        if row["area"] == "raw"
        and row["batch_id"] in verified_batch_ids
        and row["object_key"] in EXPECTED_KEYS
    ]


def test_stages_records_of_verified_batches_exactly_once(
    spark, data_dir, out_dir, verified_objects, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(intake, "write_json", stop)
        intake.stage_inputs(spark, data_dir, out_dir, store_id="test")

    expected_rows = to_multiset(
        tuple(row.values())
        for file in verified_objects
        for row in plain_readers.envelopes(file)
    )
    assert (
        to_multiset(
            intake.stage_inputs(spark, data_dir, out_dir, store_id="test").drop(
                "raw_payload"
            )
        )
        == expected_rows
    )
    folder = get_latest_output_folder(spark, out_dir)
    snapshot = spark.read.parquet(f"{folder}/snapshot").select(
        "object_uri", "content_bytes"
    )
    assert to_multiset(snapshot) == to_multiset(
        (row["object_uri"], row["content_bytes"]) for row in verified_objects
    )
    assert len(read_json_lines(f"{folder}/inventory.json")) == len(verified_objects)
    rejection_counts = Counter(
        row["status"]
        for row in expected(data_dir, "verify_batches")
        if row["status"] != "VERIFIED"
    )
    assert (
        Counter(row["status"] for row in read_json_lines(f"{folder}/refused.json"))
        == rejection_counts
    )

    assert (
        to_multiset(
            intake.stage_inputs(spark, data_dir, out_dir, store_id="test").drop(
                "raw_payload"
            )
        )
        == expected_rows
    )


def test_inventory_records_metadata_for_each_verified_object(
    spark, data_dir, out_dir, verified_objects
):
    def to_inventory_row(row):
        content = row["content_bytes"]
        is_json = row["object_key"] == JSON_SOURCE
        record_count = len(
            content.splitlines() if is_json else plain_readers.csv_fields(content)
        )
        location = row["object_uri"], row["batch_id"], row["object_key"]
        return (
            *location,
            "JSONL" if is_json else "CSV",
            record_count,
            len(content),
            hashlib.sha256(content).hexdigest(),
        )

    inventory = intake.build_input_inventory(
        spark, data_dir, out_dir, store_id="test-store"
    )
    assert to_multiset(inventory.drop("retrieved_at_utc")) == to_multiset(
        map(to_inventory_row, verified_objects)
    )
    assert (
        len({row["retrieved_at_utc"] for row in collect_dicts(inventory)} - {None}) == 1
    )
    written_rows = read_json_lines(
        f"{get_latest_output_folder(spark, out_dir)}/inventory.json"
    )
    assert {(row["store_id"], row["bucket"]) for row in written_rows} == {
        ("test-store", "raw")
    }


@pytest.mark.parametrize("job", [intake.build_input_inventory, intake.stage_inputs])
def test_inventory_requires_store_id(spark, data_dir, job):
    with pytest.raises(TypeError, match="store_id"):
        job(spark, data_dir)
    for blank_id in (None, " "):
        with pytest.raises(ValueError, match="store_id"):
            job(spark, data_dir, store_id=blank_id)


def test_staging_from_file_splits_matches_table_input(
    spark, data_dir, tmp_path, out_dir, verified_objects
):
    session = spark.newSession()
    root = tmp_path / "in + out"
    session.conf.set("spark.sql.files.maxPartitionBytes", 30_000)
    export_deliveries(read_table(spark, data_dir, "store_objects"), str(root))
    for manifest in stored(data_dir, "trusted_manifests"):
        if (folder := root / f"batch-{manifest['batch_id']}").exists():
            (folder / MANIFEST_FILE).write_text(json.dumps(manifest))

    objects_by_path = {
        f"batch-{row['batch_id']}/{row['object_key']}": row for row in verified_objects
    }
    source_files = [
        row | {"object_uri": f"file:{root}/{path}"}
        for path, row in objects_by_path.items()
    ]
    staged = intake.stage_inputs(
        session, str(root), out_dir, store_id="test", from_files=True
    )
    expected_rows = to_multiset(
        tuple(row.values())
        for file in source_files
        for row in plain_readers.envelopes(file)
    )
    assert to_multiset(staged.drop("raw_payload")) == expected_rows
    snapshot = Path(get_latest_output_folder(spark, out_dir), "snapshot")
    snapshot_files = {
        str(file.relative_to(snapshot)): file.read_bytes()
        for file in snapshot.glob("*/*")
    }
    assert snapshot_files == {
        path: row["content_bytes"] for path, row in objects_by_path.items()
    }


def test_empty_file_matching_manifest_passes_verification(spark, tmp_path):
    write_delivery(tmp_path / "in" / "batch-1")
    empty_file_entry = {
        "key": JSON_SOURCE,
        "bytes": 0,
        "records": 0,
        "sha256": hashlib.sha256().hexdigest(),
    }
    entries = [
        empty_file_entry if entry["key"] == JSON_SOURCE else entry
        for entry in manifest_entries()
    ]
    (tmp_path / "in" / "batch-1" / JSON_SOURCE).write_text("")
    (tmp_path / "in" / "batch-1" / MANIFEST_FILE).write_text(
        json.dumps({"objects": entries})
    )
    imported_dir = import_deliveries(spark, f"{tmp_path}/in", f"{tmp_path}/tables")
    assert tuples(intake.verify_batches(spark, imported_dir)) == [(1, "VERIFIED", 1)]
    assert tuples(intake.verify_batches(spark, f"{tmp_path}/in", from_files=True)) == [
        (1, "VERIFIED", 1)
    ]


def test_rejected_reference_files_are_reported_with_invalid_values(
    spark, tmp_path, out_dir
):
    contents = [
        "record_id,reference_c\n r1,1.005\nr2,\n",
        "record_id,reference_c\nr1,2\nr2,pending\n",
    ]
    objects = make_table(
        spark,
        "store_objects",
        *(
            make_raw_object(QA_FILE, content, batch)
            for batch, content in enumerate(contents)
        ),
    )
    objects.write.parquet(f"{tmp_path}/store_objects.parquet")
    assert sorted(tuples(intake.read_qa_files(spark, str(tmp_path), out_dir))) == [
        (0, 1, "R1", Decimal("1.01"), True, True),
        (0, 2, "R2", None, True, True),
        (1, 1, "R1", Decimal("2.00"), True, False),
        (1, 2, "R2", None, False, False),
    ]
    report = read_json_lines(f"{get_latest_output_folder(spark, out_dir)}/refused.json")
    assert [(row["batch_id"], row["source_row"], row["cell"]) for row in report] == [
        (1, 2, "pending")
    ]


def test_single_files_are_read_with_their_declared_schemas(spark, tmp_path):
    staged = envelopes(
        spark, {"reading": " 007 ", "raw_payload": '{"a": "b,\n"}'}
    ).select(*STAGED_RECORD)
    write_csv(staged, f"{tmp_path}/envelopes")
    reloaded_df = files.read_envelope_csv(spark, f"{tmp_path}/envelopes")
    assert to_multiset(reloaded_df.drop("staged_at")) == to_multiset(
        staged.selectExpr("*", "0 AS batch_id")
    )

    for key, content in (
        DELIVERY_FILES | {"bad.csv": "record_id,reference_c\nR1,warm\n"}
    ).items():
        (tmp_path / key).write_text(content)
    assert tuples(files.read_registry_csv(spark, f"{tmp_path}/{REGISTRY_FILE}")) == [
        ("S1", "yard")
    ]
    assert tuples(files.read_qa_csv(spark, f"{tmp_path}/{QA_FILE}")) == [
        ("R000001", Decimal("10.05"), 0)
    ]
    with pytest.raises(Exception, match="bad reference value: warm"):
        files.read_qa_csv(spark, f"{tmp_path}/bad.csv").collect()

    empty_df = read_candidate(spark, None)
    assert empty_df.isEmpty() and dict(empty_df.dtypes) == CURATED
