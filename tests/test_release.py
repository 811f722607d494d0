"""Tests for the release gate, publication and consumer-side validation. Corrupt releases are synthetic."""

import hashlib
import io
import json
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.deliveries import write_delivery
from tests.support import (
    Stop,
    to_multiset,
    collect_dicts,
    expected,
    read_json_lines,
    overwrite_file,
    parts,
    make_raw_object,
    stop,
    stored,
    make_table,
    tuples,
)
from thermogate.operators import consumer, gate, publication
from thermogate.operators.consumer import RELEASE_MANIFEST, RELEASED_DATA
from thermogate.operators.publication import ReleaseStore
from thermogate.operators.verification import JSON_SOURCE
from thermogate.plans import batches, release
from thermogate.plans.intake import open_delivery
from thermogate.sources.commits import get_latest_output_folder
from thermogate.sources.storage import materialize, retain
from thermogate.sources.tables import read_table


@pytest.mark.parametrize(
    ("evidence", "reasons"),
    [
        ("catalog_entries", "METADATA"),
        ("lineage_events", "LINEAGE"),
        ("trusted_manifests", "INPUT_INTEGRITY"),
        ("artifact_inventory", "INPUT_INTEGRITY"),
        ("qa_reference", "AGREEMENT;COVERAGE"),
        ("candidate_rows", "AGREEMENT;COVERAGE;INTEGRITY;METADATA"),
    ],
)
def test_gate_rejects_candidates_with_missing_evidence(
    spark, tiny_dir, evidence, reasons
):
    passing_ids = {
        row["candidate_id"]
        for row in expected(tiny_dir, "release_gate")
        if row["decision"] == "PASS"
    }
    decisions_df = gate.evaluate_submissions(
        replace(
            release.read_submissions(spark, tiny_dir),
            **{evidence: make_table(spark, evidence)},
        )
    )
    assert {
        (row.decision, row.reasons)
        for row in decisions_df.collect()
        if row.candidate_id in passing_ids
    } == {("REJECT", reasons)}


def reference_outcomes(data_dir):
    approved_ids = {
        row["candidate_id"]
        for row in expected(data_dir, "approval_match")
        if row["status"] == "APPROVED"
    }
    return {
        row["candidate_id"]: (
            "GATE_REJECTED"
            if row["reasons"]
            else "PUBLISHED" if row["candidate_id"] in approved_ids else "NOT_APPROVED"
        )
        for row in expected(data_dir, "release_gate")
    }


@pytest.fixture(scope="module")
def clearance(spark, data_dir):
    submissions = release.read_submissions(spark, data_dir)
    reviews_df = read_table(spark, data_dir, "owner_reviews")
    eligibility_df = publication.check_release_eligibility(
        submissions, reviews_df, gate.evaluate_submissions(submissions)
    )
    return materialize(eligibility_df, "outcomes"), submissions, reviews_df


def test_restart_completes_partial_releases_without_rewriting_published_ones(
    spark, data_dir, out_dir, clearance, monkeypatch
):
    eligibility_df, submissions, reviews_df = clearance
    store = ReleaseStore(spark, out_dir)
    expected_outcomes = reference_outcomes(data_dir)
    store.publish(
        eligibility_df.filter("candidate_id % 2 = 0"), submissions, reviews_df
    )
    original_mtimes = {file: file.stat().st_mtime_ns for file in parts(out_dir)}
    manifests = parts(f"{out_dir}/manifests")

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(ReleaseStore, "_read_back", stop)
        store.publish(eligibility_df, submissions, reviews_df)
    assert manifests and parts(f"{out_dir}/manifests") == manifests

    results = collect_dicts(release.publish_release(spark, data_dir, out_dir))
    assert {row["candidate_id"]: row["outcome"] for row in results} == expected_outcomes
    assert all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )
    published = {
        row["release_id"]: row["candidate_id"]
        for row in results
        if row["outcome"] == "PUBLISHED"
    }
    assert (
        len(parts(f"{out_dir}/manifests"))
        == len(published)
        == list(expected_outcomes.values()).count("PUBLISHED")
    )
    assert {file.parent.name for file in parts(out_dir)} == {
        f"release_id={release_id}" for release_id in published
    }

    rows_by_candidate = defaultdict(list)
    for row in stored(data_dir, "candidate_rows"):
        rows_by_candidate[row.pop("candidate_id")].append(row.values())
    assert all(
        row["published_rows"]
        == len(rows_by_candidate[published.get(row["release_id"])])
        for row in results
    )
    assert to_multiset(store.rows(min(published))) == to_multiset(
        rows_by_candidate[published[min(published)]]
    )

    objects_df = store.as_objects()
    summary_df = consumer.summarize_releases(
        objects_df, consumer.check_artifacts(objects_df)
    )
    assert dict(summary_df.select("batch_id", "status").collect()) == dict.fromkeys(
        published, "PASS"
    )


def test_rows_modified_after_gate_are_not_published(spark, out_dir, clearance):
    eligibility_df, submissions, reviews_df = clearance
    modified_submissions = replace(
        submissions, candidate_rows=submissions.candidate_rows.filter("source_row != 1")
    )
    store = ReleaseStore(spark, out_dir)
    with pytest.raises(RuntimeError, match="did not read back"):
        store.publish(eligibility_df, modified_submissions, reviews_df)
    assert store.manifests().isEmpty()


def try_read_parquet(content):
    try:
        return pq.read_table(pa.BufferReader(content))
    except (pa.ArrowException, OSError):
        return None


def reference_verification(files):
    def fails_verification(entry):
        content = files.get(entry["key"])
        if content is None or (len(content), hashlib.sha256(content).hexdigest()) != (
            entry.get("bytes"),
            entry.get("sha256"),
        ):
            return True
        return (
            entry.get("rows") is not None
            and getattr(try_read_parquet(content), "num_rows", None) != entry["rows"]
        )

    if RELEASE_MANIFEST not in files:
        return "NO_MANIFEST", 0, ""
    try:
        artifacts = json.loads(files[RELEASE_MANIFEST])["artifacts"]
        failed_keys = sorted(
            {entry["key"] for entry in artifacts if fails_verification(entry)}
        )
    except (ValueError, TypeError, KeyError):
        artifacts = failed_keys = []
    return (
        "BAD_MANIFEST" if not artifacts else "FAIL" if failed_keys else "PASS",
        len(artifacts),
        ";".join(failed_keys),
    )


def to_parquet_bytes(table):
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    return buffer.getvalue()


def test_release_verification_matches_reference_implementation(
    spark, data_dir, tmp_path, out_dir
):
    data = to_parquet_bytes(pa.table({"x": [1, 2]}))
    data_entry = {
        "key": "d",
        "bytes": len(data),
        "sha256": hashlib.sha256(data).hexdigest(),
        "rows": 2,
    }
    text_entry = {"key": "n", "bytes": 4, "sha256": hashlib.sha256(b"PAR1").hexdigest()}
    overrides = [
        {},
        {"rows": None},
        {"rows": 3},
        {"rows": "2"},
        {"bytes": None},
        {"bytes": str(len(data))},
        {"key": "D"},
    ]
    artifact_lists = [
        [data_entry | override, data_entry | override, text_entry]
        for override in overrides
    ] + [[text_entry | {"rows": 0}], [], None, [1], "d"]
    manifests = [json.dumps({"artifacts": artifacts}) for artifacts in artifact_lists]
    objects = stored(data_dir, "store_objects")
    for batch_id, manifest in enumerate(
        [*manifests, manifests[0] + "x", f"[{manifests[0]}]", "{}", ""]
    ):
        objects += [
            make_raw_object(*file, batch_id, "release")
            for file in {"d": data, "n": "PAR1", RELEASE_MANIFEST: manifest}.items()
        ]
    make_table(
        spark, "store_objects", *objects, make_raw_object("d", data, 99, "release")
    ).write.parquet(f"{tmp_path}/store_objects.parquet")

    files_by_batch = defaultdict(dict)
    for row in stored(tmp_path, "store_objects"):
        if row["area"] == "release":
            files_by_batch[row["batch_id"]][row["object_key"]] = row["content_bytes"]
    expected_rows = sorted(
        (batch_id, *reference_verification(files))
        for batch_id, files in files_by_batch.items()
    )
    assert (
        sorted(tuples(release.verify_release(spark, str(tmp_path), out_dir)))
        == expected_rows
    )
    assert len(read_json_lines(get_latest_output_folder(spark, out_dir))) == sum(
        result[2] for result in expected_rows
    )


def test_schema_check_uses_embedded_schema_of_each_released_file(spark, tiny_dir):
    table = pq.read_table(f"{tiny_dir}/candidate_rows.parquet").drop_columns(
        "candidate_id"
    )

    def cast_column(name, data_type):
        return table.set_column(
            table.column_names.index(name), name, table[name].cast(data_type)
        )

    valid_bytes = to_parquet_bytes(table)
    cases = [
        (valid_bytes, (True, True, False, "PASS")),
        (
            to_parquet_bytes(cast_column("site", pa.large_string()).slice(0, 0)),
            (True, True, False, "PASS"),
        ),
        (
            to_parquet_bytes(cast_column("event_time_utc", pa.timestamp("ms", "UTC"))),
            (True, True, False, "PASS"),
        ),
        (
            to_parquet_bytes(cast_column("source_row", pa.int32())),
            (True, False, False, "FAIL"),
        ),
        (
            to_parquet_bytes(cast_column("temperature_c", pa.decimal128(9, 2))),
            (True, False, False, "FAIL"),
        ),
        (
            to_parquet_bytes(table.select(table.column_names[::-1])),
            (False, True, False, "FAIL"),
        ),
        (
            to_parquet_bytes(table.rename_columns({"site": "Site"})),
            (False, True, False, "FAIL"),
        ),
        (
            to_parquet_bytes(table.append_column("reading", table["is_late"])),
            (False, True, True, "FAIL"),
        ),
        *(
            (content, (None, None, None, "UNREADABLE"))
            for content in (
                b"",
                valid_bytes[:-9],
                valid_bytes[:4] + bytes(200) + valid_bytes[204:],
            )
        ),
    ]
    objects = [
        make_raw_object(RELEASED_DATA, content, batch_id, "release")
        for batch_id, (content, _) in enumerate(cases)
    ]
    actual_df = consumer.check_released_schemas(
        make_table(
            spark,
            "store_objects",
            *objects,
            make_raw_object(RELEASED_DATA, valid_bytes),
        )
    )
    assert to_multiset(actual_df) == to_multiset(
        (row["object_uri"], *result) for row, (_, result) in zip(objects, cases)
    )


def test_consumer_report_passes_only_if_all_checks_pass(spark, data_dir, out_dir):
    release.consumer_check(spark, data_dir, out_dir)
    reports = read_json_lines(get_latest_output_folder(spark, out_dir))
    outcomes = {
        (
            report["overall"],
            all(check["result"] == "PASS" for check in report["checks"]),
        )
        for report in reports
    }
    assert outcomes == {("PASS", True), ("FAIL", False)}


def described(key, content, **extra_fields):
    return {
        "key": key,
        "bytes": len(content),
        "sha256": hashlib.sha256(content).hexdigest(),
        **extra_fields,
    }


def test_load_skips_invalid_releases_and_is_idempotent(
    spark_at_scale, tiny_dir, tmp_path, out_dir
):
    table = pq.read_table(f"{tiny_dir}/candidate_rows.parquet").drop_columns(
        "candidate_id"
    )
    non_utc_table = table.set_column(
        3,
        "event_time_utc",
        table["event_time_utc"].cast(pa.timestamp("ns", "Asia/Tokyo")),
    )
    invalid_utf8_table = table.set_column(
        2, "site", pa.array([b"\xff"] * len(table)).view(pa.string())
    )
    valid_bytes = to_parquet_bytes(table)
    cases = [
        (
            "LOADED",
            valid_bytes,
            {
                "release_id": "first",
                "artifacts": [described(RELEASED_DATA, valid_bytes, rows=len(table))]
                * 2,
            },
        ),
        ("LOADED", to_parquet_bytes(non_utc_table), {"release_id": 7}),
        (
            "DAMAGED",
            valid_bytes,
            {
                "artifacts": [
                    described(RELEASED_DATA, valid_bytes),
                    described("lost", b"x"),
                ]
            },
        ),
        (
            "NO_DATA",
            valid_bytes,
            {"artifacts": [described("copy.parquet", valid_bytes)]},
        ),
        ("UNREADABLE", valid_bytes[:4] + bytes(200) + valid_bytes[204:], {}),
        ("UNREADABLE", to_parquet_bytes(invalid_utf8_table), {}),
        (
            "SCHEMA",
            to_parquet_bytes(table.append_column("operator_email", table["site"])),
            {},
        ),
        ("BAD_MANIFEST", valid_bytes, {"artifacts": []}),
    ]
    objects = []
    for batch_id, (_, content, manifest) in enumerate(cases):
        manifest = json.dumps(
            {"artifacts": [described(RELEASED_DATA, content)]} | manifest
        )
        files = {
            RELEASED_DATA: content,
            "copy.parquet": valid_bytes,
            RELEASE_MANIFEST: manifest,
        }
        objects += [
            make_raw_object(key, data, batch_id, "release")
            for key, data in files.items()
        ]
    make_table(spark_at_scale, "store_objects", *objects).write.parquet(
        f"{tmp_path}/store_objects.parquet"
    )

    expected_rows = to_multiset(
        (*release_key, *row.values())
        for release_key in ((0, "first"), (1, None))
        for row in table.to_pylist()
    )
    for _ in range(2):
        assert (
            to_multiset(
                release.load_verified_releases(spark_at_scale, str(tmp_path), out_dir)
            )
            == expected_rows
        )
        rejected = read_json_lines(
            f"{get_latest_output_folder(spark_at_scale, out_dir)}/refused.json"
        )
        assert {row["batch_id"]: row["status"] for row in rejected} == {
            i: cases[i][0] for i in range(2, len(cases))
        }


def test_end_to_end_pipeline_loads_raw_files_and_detects_tampering(
    spark, tmp_path, out_dir
):
    input_dir = str(tmp_path / "in")
    releases_dir = str(tmp_path / "releases")
    write_delivery(tmp_path / "in" / "batch-01")
    write_delivery(tmp_path / "in" / "batch-02", with_manifest=False)
    assert sorted(
        tuples(
            batches.run_batches_end_to_end(spark, input_dir, out_dir, from_files=True)
        )
    ) == [
        (1, "VERIFIED", 2, 1, 1, 0, "", "PASS"),
        (2, "NO_MANIFEST", None, None, None, None, None, "REJECT"),
    ]

    def load_submissions():
        return batches.load_submissions(
            *open_delivery(spark, input_dir, retain, from_files=True), out_dir
        )

    submissions = load_submissions()
    assert to_multiset(
        batches.evaluate_candidates(submissions, out_dir).select("status")
    ) == {("PASS",): 34}
    approval = {
        "review_id": 1,
        "row_count": 1,
        "decision": "APPROVED",
        "release_authorized": True,
    }
    digest = submissions.candidate_manifests.first().content_sha256
    reviews_df = make_table(
        spark, "owner_reviews", approval | {"candidate_sha256": digest}
    )
    eligibility_df = publication.check_release_eligibility(
        submissions, reviews_df, gate.evaluate_submissions(submissions)
    )
    ReleaseStore(spark, releases_dir).publish(eligibility_df, submissions, reviews_df)
    for job in (release.verify_release, release.schema_allowlist_check):
        assert tuples(
            job(spark, input_dir, releases_dir=releases_dir).select("status")
        ) == [("PASS",)]
    loaded_df = release.load_verified_releases(
        spark, input_dir, releases_dir=releases_dir
    )
    assert tuples(
        loaded_df.select("batch_id", "record_id", "site", "temperature_c")
    ) == [(1, "R000001", "yard", 10)]

    # Inject a restricted column into the release and update the manifest's size and checksum to match.
    data_path, manifest_path = (
        file for file in parts(releases_dir) if file.suffix in (".parquet", ".json")
    )
    tampered_bytes = to_parquet_bytes(
        try_read_parquet(data_path.read_bytes()).append_column(
            "operator_email", [["a@example.invalid"]]
        )
    )
    manifest = json.loads(manifest_path.read_bytes())
    (entry,) = (entry for entry in manifest["artifacts"] if entry["rows"])
    entry.update(described(entry["key"], tampered_bytes))
    overwrite_file(data_path, tampered_bytes)
    overwrite_file(manifest_path, json.dumps(manifest).encode())
    schema_checks_df = release.schema_allowlist_check(
        spark, input_dir, releases_dir=releases_dir
    )
    assert tuples(schema_checks_df.select("has_forbidden", "status")) == [
        (True, "FAIL")
    ]
    assert release.load_verified_releases(
        spark, input_dir, releases_dir=releases_dir
    ).isEmpty()

    (curated_path,) = parts(
        f"{get_latest_output_folder(spark, out_dir)}/curated.parquet"
    )
    tampered_values = pa.array([Decimal("10.01")], pa.decimal128(8, 2))
    overwrite_file(
        curated_path,
        to_parquet_bytes(
            try_read_parquet(curated_path.read_bytes()).set_column(
                5, "temperature_c", tampered_values
            )
        ),
    )
    (tmp_path / "in" / "batch-01" / JSON_SOURCE).write_text("changed\n")
    failed_checks_df = batches.evaluate_candidates(load_submissions(), out_dir).filter(
        "status = 'FAIL'"
    )
    assert {row.check_name for row in failed_checks_df.collect()} == {
        "INTEGRITY",
        "curated_hash",
        "INPUT_INTEGRITY",
    }


def test_publish_leaves_no_auxiliary_files(spark, out_dir, clearance):
    ReleaseStore(spark, out_dir).publish(*clearance)
    assert parts(out_dir) and sorted(
        file for file in Path(out_dir).rglob("*") if file.is_file()
    ) == parts(out_dir)
