"""Tests for curation rules, written outputs and the acceptance suite. The small inputs are synthetic."""

import csv
import random
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_multiset,
    collect_dicts,
    hash_part_files,
    document,
    envelopes,
    expected,
    parts,
    registry,
    make_table,
    tuples,
)
from thermogate import DEFAULT_CONTRACT
from thermogate.operators import checks, curation, export
from thermogate.operators.counterexamples import run_counterexamples
from thermogate.plans import acceptance
from thermogate.plans import curation as jobs
from thermogate.schemas import CURATED, RESTRICTED_COLUMNS
from thermogate.sources.commits import CommitLog, get_latest_output_folder


def test_validation_rules_and_boundary_values(spark):
    cases = [
        ({"reading": "-30"}, None),
        ({"reading": "140", "unit": " f"}, None),
        ({"reading": "60.001"}, "RANGE"),
        ({"reading": "1e308", "unit": "F"}, "RANGE"),
        ({"reading": "500", "unit": "K"}, "UNIT"),
        ({"reading": "\u00a0"}, "REQUIRED;NUMERIC"),
        ({"reading": "\t"}, "NUMERIC"),
        ({"unit": None, "sensor_id": ""}, "REQUIRED;UNIT;REFERENCE"),
        ({"sensor_id": "S2"}, "REFERENCE"),
        ({"operator_email": None, "parse_ok": "TRUE"}, None),
        ({"event_time": "2026-02-01T10:01:01Z"}, "TIME_ORDER"),
        ({"ingest_time": "2026-02-09T00:00:00Z"}, None),
        ({"ingest_time": "2026-02-09T00:00:01Z"}, "TIME_ORDER"),
        ({"event_time": "soon", "ingest_time": "2026-02-09T00:00:01Z"}, "TIME_PARSE"),
        ({"parse_ok": None, "reading": "x"}, "PARSE"),
        ({"record_id": "R999999\n"}, "KEY"),
        (
            {"parse_ok": "false", "record_id": "", "ingest_time": ""},
            "PARSE;KEY;INGEST_PARSE",
        ),
    ]
    quarantine_df = curation.curate(
        envelopes(spark, *(overrides for overrides, _ in cases)), registry(spark)
    ).quarantine
    assert sorted(
        tuples(quarantine_df.select("source_row", "all_reasons", "primary_reason"))
    ) == [
        (row, reasons, reasons.split(";")[0])
        for row, (_, reasons) in enumerate(cases, 1)
        if reasons
    ]


def test_late_threshold_is_exclusive_and_late_rows_are_retained(spark):
    envelopes_df = envelopes(
        spark,
        {"ingest_time": "2026-02-01T10:15:00Z"},
        {"ingest_time": "2026-02-01T10:15:01Z"},
    )
    assert dict(
        curation.curate(envelopes_df, registry(spark))
        .curated.select("source_row", "is_late")
        .collect()
    ) == {
        1: False,
        2: True,
    }


def test_deduplication_breaks_ties_by_object_byte_order_then_row_number(spark):
    physical_keys = [("a.csv", 1), ("B.csv", 10), ("B.csv", 9)]
    versions = [
        {"record_id": "R000001", "source_object": name, "source_row": row}
        for name, row in physical_keys
    ]
    older = {
        "record_id": " r000001",
        "source_object": "A.csv",
        "ingest_time": "2026-02-01T10:00:59Z",
    }
    unparsed = {"record_id": "R000001", "source_object": "A.csv", "parse_ok": "false"}
    outputs = curation.curate(
        envelopes(spark, *versions, older, unparsed), registry(spark)
    )
    assert tuples(outputs.curated.select("source_object", "source_row")) == [
        ("B.csv", 9)
    ]
    assert (
        tuples(outputs.duplicates.select("winner_source_object", "winner_source_row"))
        == [("B.csv", 9)] * 3
    )
    assert tuples(outputs.quarantine.select("all_reasons")) == [("PARSE",)]


def test_duplicate_registry_rows_do_not_cause_join_fanout(spark):
    sensors_df = make_table(
        spark,
        "sensors",
        *(
            {"sensor_id": " s1", "site": site}
            for site in ("yard", "Yard", None, "yard")
        ),
    )
    assert tuples(
        curation.curate(envelopes(spark, {}), sensors_df).curated.select("site")
    ) == [("Yard",)]


def test_curate_uses_contract_limits(spark):
    contract = replace(
        DEFAULT_CONTRACT,
        as_of=datetime(2026, 2, 2),
        max_c=90,
        late_threshold_seconds=59,
        record_id_pattern="Q.",
    )
    envelopes_df = envelopes(
        spark,
        {"record_id": "q1", "reading": "80"},
        {"record_id": "Q2", "ingest_time": "2026-02-03T00:00:00Z"},
        {},
    )
    curated_df = curation.curate(envelopes_df, registry(spark), contract).curated
    assert tuples(curated_df.select("record_id", "temperature_c", "is_late")) == [
        ("Q1", Decimal("80.00"), True)
    ]


def test_counterexamples_pass_and_detect_incorrect_version_order(spark, monkeypatch):
    assert [case["holds"] for case in run_counterexamples(spark)] == [True] * 4
    monkeypatch.setattr(
        curation, "VERSION_ORDER", "ingest_ts AS age, source_object, source_row"
    )
    assert [case["holds"] for case in run_counterexamples(spark)] == [
        True,
        True,
        True,
        False,
    ]


def test_reconciliation_detects_missing_unexpected_and_duplicate_keys_when_counts_match(
    spark,
):
    def make_envelopes(*source_rows):
        return envelopes(spark, *({"source_row": row} for row in source_rows))

    outputs = curation.CurationOutputs(
        make_envelopes(1, 9), make_envelopes(1), make_envelopes(2)
    )
    assert tuples(checks.reconcile_outputs(make_envelopes(1, 2, 3, 4), outputs)) == [
        ("a.csv", 4, 2, 1, 1, 1, 2, 1, "FAIL")
    ]
    assert tuples(checks.count_routed_once(make_envelopes(1, 2, 3, 4), outputs)) == [
        (4, 1)
    ]


def test_order_audit_detects_incorrect_winner(spark):
    superseded_df = curation.get_superseded_versions(
        envelopes(spark, {"record_id": "R000001"}, {"record_id": "R000001"})
    )
    misordered_df = superseded_df.withColumn(
        "winner_source_row", superseded_df.source_row + 1
    )
    assert ("VIOLATION", 1, 1) in tuples(checks.audit_winner_order(misordered_df))


def test_schema_check_detects_extra_columns_and_type_mismatches(spark):
    def get_column_counts(df):
        return tuple(checks.count_allowed_columns(df).values())

    curated_df = make_table(spark, "candidate_rows").drop("candidate_id")
    assert get_column_counts(curated_df) == (10, 10)
    assert get_column_counts(curated_df.selectExpr("*", "'' AS operator_email")) == (
        11,
        10,
    )
    assert get_column_counts(curated_df.withColumn("is_late", curated_df.site)) == (
        10,
        9,
    )


def test_ledger_payloads_round_trip_through_spark_and_standard_csv_readers(
    spark, tmp_path
):
    rng = random.Random(5)
    fragments = [*'",\n\r \t\\#é\u2028\x00', '""', "\r\n", '\\"', "null", "x" * 5000]
    payloads = fragments + ["".join(rng.choices(fragments, k=5)) for _ in range(300)]
    rejected_df = envelopes(
        spark,
        *(
            {"parse_ok": "false", "raw_payload": payload, "reading": payload}
            for payload in payloads
        ),
    )
    written_df = export.QUARANTINE_FILE.write(
        curation.curate(rejected_df, registry(spark)).quarantine, str(tmp_path)
    )
    assert tuples(
        written_df.orderBy("source_row").select("raw_payload", "reading")
    ) == list(zip(payloads, payloads))
    assert [row["raw_payload"] for row in csv_records(tmp_path)] == payloads


def csv_records(folder):
    for part in parts(folder):
        with part.open(newline="", encoding="utf-8") as file:
            yield from csv.DictReader(file)


def test_candidate_is_sorted_matches_manifest_and_is_replaced_on_rerun(
    spark, data_dir, out_dir
):
    manifest_rows = collect_dicts(
        jobs.write_candidate_manifest(spark, data_dir, out_dir)
    )
    first_run_dir = get_latest_output_folder(spark, out_dir)
    curated = pq.read_table(parts(f"{first_run_dir}/curated.parquet"))
    assert curated.column_names == list(CURATED) and not set(RESTRICTED_COLUMNS) & set(
        curated.column_names
    )
    assert curated["record_id"].to_pylist() == sorted(curated["record_id"].to_pylist())
    for ledger in ("quarantine.csv", "duplicates.csv"):
        keys = [
            (row["source_object"], int(row["source_row"]))
            for row in csv_records(f"{first_run_dir}/{ledger}")
        ]
        assert keys == sorted(keys)

    (totals,) = expected(data_dir, "disposition_summary")
    artifacts = document(f"{first_run_dir}/candidate_manifest.json")["artifacts"]
    for row, entry, count_column in zip(
        manifest_rows,
        artifacts,
        ("curated_records", "quarantined_records", "duplicate_versions"),
    ):
        (file,) = parts(f"{first_run_dir}/{row['artifact_name']}")
        assert row["records"] == entry["records"] == totals[count_column]
        assert row["size_bytes"] == entry["bytes"] == file.stat().st_size
        assert row["sha256"] == entry["sha256"] == hash_part_files(file.parent)
        assert (row["n_raw"], row["conservation_delta"], row["status"]) == (
            totals["raw_records"],
            0,
            "CONSERVED",
        )

    rerun_df = jobs.curate_observations(spark, data_dir, out_dir)
    assert first_run_dir not in CommitLog(spark, out_dir).folders
    assert to_multiset(rerun_df) == to_multiset(
        row.values() for row in curated.to_pylist()
    )


def test_run_with_missing_rows_is_not_committed(spark, tiny_dir, out_dir, monkeypatch):
    original_fn = curation.as_duplicates
    monkeypatch.setattr(
        curation, "as_duplicates", lambda *args: original_fn(*args).limit(1)
    )
    with pytest.raises(RuntimeError, match="do not account"):
        jobs.curate_observations(spark, tiny_dir, out_dir)
    assert not CommitLog(spark, out_dir).folders


def test_replay_on_reordered_input_produces_same_outputs(spark, tiny_dir, out_dir):
    rows = collect_dicts(acceptance.replay_curation(spark, tiny_dir, out_dir))
    row_counts = [
        len(expected(tiny_dir, name))
        for name in ("curate_observations", "quarantine_ledger", "duplicate_ledger")
    ]
    assert [
        (row["base_rows"], row["replay_rows"], row["digests_match"]) for row in rows
    ] == [(n, n, True) for n in row_counts]
    record = document(f"{get_latest_output_folder(spark, out_dir)}/replay_record.json")
    assert (
        record["outputs"] == rows
        and record["reconciliation"]["conservation_delta"] == 0
    )


def test_acceptance_is_all_pass_only_if_every_check_passes(spark, tiny_dir, out_dir):
    lenient = replace(
        DEFAULT_CONTRACT.thresholds, timeliness=0.5, qa_coverage=0.5, qa_agreement=0.5
    )
    for thresholds, expected_status in (
        (lenient, "ALL_PASS"),
        (replace(lenient, timeliness=1.0), "FAIL"),
    ):
        check_results = collect_dicts(
            acceptance.acceptance_checks(
                spark,
                tiny_dir,
                out_dir,
                replace(DEFAULT_CONTRACT, thresholds=thresholds),
            )
        )
        folder = get_latest_output_folder(spark, out_dir)
        assert document(f"{folder}/summary.json")["status"] == expected_status
        for result in check_results:
            assert (
                result.items()
                <= document(
                    f"{folder}/evidence/{result['check_id'].lower()}.json"
                ).items()
            )
