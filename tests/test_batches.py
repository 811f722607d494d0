"""Compare the multi-batch job with a reference that stages each batch in Python and curates it separately in SQL."""

import uuid
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests import plain_readers
from tests.support import (
    Stop,
    to_multiset,
    document,
    expected,
    read_json_lines,
    parts,
    stop,
    stored,
)
from thermogate.operators import export, gate, lineage
from thermogate.operators.verification import REGISTRY_FILE
from thermogate.plans import batches, snapshots
from thermogate.sources.commits import CommitLog, get_latest_output_folder
from thermogate.sources.deliveries import StoredObjects
from thermogate.sources.tables import read_tables

RUN_ID = "0f0e0d0c-0b0a-4908-8706-050403020100"


def arrow_table(data_dir, name, rows):
    return pa.Table.from_pylist(
        list(rows), pq.read_schema(f"{data_dir}/{name}.parquet")
    )


def reference_staging(data_dir, files, measurements):
    sensors = plain_readers.parse_csv_rows(files[REGISTRY_FILE]["content_bytes"])[1:]
    tables = {
        "envelopes": (
            row | {"batch_id": 1}
            for file in files.values()
            for row in plain_readers.envelopes(file)
        ),
        "sensors": (
            {"sensor_id": sensor_id or None, "site": site or None}
            for sensor_id, site in sensors
        ),
        "qa_reference": (row | {"batch_id": 1} for row in measurements),
        "candidate_manifests": [{"candidate_id": 1, "batch_id": 1}],
    }
    staged_tables = {
        name: arrow_table(data_dir, name, rows) for name, rows in tables.items()
    }
    curated = (
        row | {"candidate_id": 1}
        for row in expected(data_dir, "curate_observations", **staged_tables)
    )
    return staged_tables | {
        "candidate_rows": arrow_table(data_dir, "candidate_rows", curated)
    }


def reference_processing(data_dir, staged_tables):
    (counts,) = expected(data_dir, "disposition_summary", **staged_tables)
    (stats,) = expected(data_dir, "gate_stats", **staged_tables)
    violations = {
        "AGREEMENT": (stats["qa_agreement"] or 0) < 0.95,
        "COVERAGE": (stats["qa_coverage"] or 0) < 1,
        "REQUIRED": stats["required_failure_rows"],
        "UNIQUENESS": stats["duplicate_rows"],
        "VALUE": stats["out_of_range_rows"],
    }
    reasons = ";".join(code for code, failed in violations.items() if failed)
    return *list(counts.values())[:4], reasons, "REJECT" if reasons else "PASS"


@pytest.fixture(scope="module")
def by_hand(data_dir):
    """Map each batch ID to its expected status and reference tables (None unless the batch is verified)."""
    files = defaultdict(dict)
    measurements = defaultdict(list)
    for row in stored(data_dir, "store_objects"):
        files[row["area"], row["batch_id"]][row["object_key"]] = row
    for row in expected(data_dir, "read_qa_files"):
        measurements[row["batch_id"]].append(row)
    reference_batches = {}
    for verification in expected(data_dir, "verify_batches"):
        batch, status = verification["batch_id"], verification["status"]
        if status == "VERIFIED" and not all(
            row["file_ok"] for row in measurements[batch]
        ):
            status = "BAD_REFERENCE"
        tables = (
            reference_staging(data_dir, files["raw", batch], measurements[batch])
            if status == "VERIFIED"
            else None
        )
        reference_batches[batch] = status, tables
    return reference_batches


@pytest.fixture(scope="module")
def wanted(data_dir, by_hand):
    rejected_result = (*[None] * 5, "REJECT")
    return [
        (
            batch,
            status,
            *(reference_processing(data_dir, tables) if tables else rejected_result),
        )
        for batch, (status, tables) in by_hand.items()
    ]


def test_restart_processes_remaining_batches_without_duplicates(
    spark, data_dir, out_dir, wanted, monkeypatch
):
    objects_df, manifests_df = read_tables(
        spark, data_dir, "store_objects", "trusted_manifests"
    )
    partial_delivery = StoredObjects.of(
        objects_df.filter("batch_id % 2 = 0 OR object_key = 'sensors.csv'")
    )
    first_run_df = batches.process_batches(partial_delivery, manifests_df, out_dir)
    assert to_multiset(first_run_df.filter("batch_id % 2 = 0")) == to_multiset(
        row for row in wanted if row[0] % 2 == 0
    )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(export, "measure_artifacts", stop)
        batches.run_batches_end_to_end(spark, data_dir, out_dir)
    assert to_multiset(
        batches.run_batches_end_to_end(spark, data_dir, out_dir)
    ) == to_multiset(wanted)

    verified = {row[0]: row for row in wanted if row[1] == "VERIFIED"}
    folders = CommitLog(spark, out_dir).folders

    def count_rows_by_batch(name):
        return Counter(
            row["candidate_id"]
            for folder in folders
            for row in read_json_lines(f"{folder}/{name}")
        )

    assert count_rows_by_batch("candidate_manifests.json") == dict.fromkeys(verified, 1)
    assert count_rows_by_batch("catalog.json") == dict.fromkeys(verified, 7)
    assert count_rows_by_batch("metrics.json") == dict.fromkeys(verified, 7 + 8)
    curated_counts = Counter(
        batch
        for folder in folders
        for batch in pq.read_table(f"{folder}/curated.parquet")["batch_id"].to_pylist()
    )
    assert curated_counts == Counter({batch: row[3] for batch, row in verified.items()})
    runs = [
        run
        for folder in folders
        for run in lineage.pair_events(
            lineage.read_lineage_log(spark, f"{folder}/lineage.jsonl")
        ).collect()
    ]
    assert [(run.paired, uuid.UUID(run.run_id).version) for run in runs] == [
        (True, 4)
    ] * len(verified)


def reference_checks(data_dir, tables, reasons):
    def make_result(passed):
        return None, None, "PASS" if passed else "FAIL"

    metrics = {
        row["rule_id"]: row
        for row in expected(data_dir, "measure_quality_after", **tables)
    }
    acceptance_checks = expected(data_dir, "acceptance_checks", **tables)
    residual_rules = ("Q_TIMELINESS", "Q_REFERENCE_COVERAGE", "Q_REFERENCE_AGREEMENT")
    consumer_checks = dict.fromkeys(
        ("catalog_count", "publication_status", "conserved", "retention_mode"), True
    ) | {
        **dict.fromkeys(("curated_hash", "quarantine_hash", "duplicates_hash"), True),
        "acceptance_status": all(row["status"] == "PASS" for row in acceptance_checks),
        "residual_quality": all(
            metrics[rule]["status"] == "PASS" for rule in residual_rules
        ),
    }
    codes = (
        "AGREEMENT",
        "COVERAGE",
        "REQUIRED",
        "UNIQUENESS",
        "VALUE",
        *gate.EVIDENCE_RULES,
    )
    return [
        *(
            ("measure", rule, row["numerator"], row["denominator"], row["status"])
            for rule, row in metrics.items()
        ),
        *(
            (
                "acceptance",
                row["check_id"],
                row["passed"],
                row["checked"],
                row["status"],
            )
            for row in acceptance_checks
        ),
        *(
            ("gate", code, *make_result(code not in reasons.split(";")))
            for code in codes
        ),
        *(
            ("consumer", name, *make_result(passed))
            for name, passed in consumer_checks.items()
        ),
    ]


def test_checks_on_written_candidate_artifacts_match_reference(
    spark, data_dir, out_dir, by_hand, wanted
):
    checks_df = batches.gate_written_candidates(spark, data_dir, out_dir, run_id=RUN_ID)
    reasons = {row[0]: row[6] for row in wanted if row[1] == "VERIFIED"}
    expected_rows = [
        (batch, *row)
        for batch in reasons
        for row in reference_checks(data_dir, by_hand[batch][1], reasons[batch])
    ]
    assert len(expected_rows) == 34 * len(reasons) and to_multiset(
        checks_df
    ) == to_multiset(expected_rows)

    folder = get_latest_output_folder(spark, out_dir)
    events = read_json_lines(f"{folder}/lineage.jsonl")
    metrics = read_json_lines(f"{folder}/metrics.json")
    outputs = {
        f"{dataset['namespace']}/{dataset['name']}"
        for event in events
        for dataset in event["outputs"]
    }
    assert len(outputs) == 3 * len(reasons) and all(
        any(Path(uri).glob("part-*")) for uri in outputs
    )
    assert outputs < {
        entry["location_uri"] for entry in read_json_lines(f"{folder}/catalog.json")
    }
    assert outputs < {
        entry["artifact_uri"] for entry in read_json_lines(f"{folder}/inventory.json")
    }
    runs = {(row["parent_run_id"], row["run_id"]) for row in metrics}
    assert runs == {(RUN_ID, event["run_id"]) for event in events} and {
        e["parent_run_id"] for e in events
    } == {RUN_ID}


def test_snapshot_metrics_are_computed_only_for_unmodified_batches(
    spark, data_dir, out_dir, by_hand
):
    expected_rows = []
    for batch, (status, tables) in by_hand.items():
        metrics = (
            expected(data_dir, "measure_quality_before", **tables)
            if tables
            else [{"rule_id": "SNAPSHOT"}]
        )
        for row in metrics:
            metric_values = map(row.get, ("numerator", "denominator", "value"))
            expected_rows.append(
                (
                    batch,
                    row["rule_id"],
                    status,
                    *metric_values,
                    row.get("status", "REFUSED"),
                    RUN_ID,
                )
            )
    assert to_multiset(
        snapshots.measure_verified_snapshot(
            spark, data_dir, out_dir, run_id=RUN_ID.upper()
        )
    ) == to_multiset(expected_rows)
    assert (
        document(f"{get_latest_output_folder(spark, out_dir)}/run_record.json")[
            "run_id"
        ]
        == RUN_ID
    )

    tampered_batch = min(batch for batch, (_, tables) in by_hand.items() if tables)
    handover_dir = f"{out_dir}/handover"
    registry_path = Path(
        get_latest_output_folder(spark, handover_dir),
        "snapshot",
        f"batch-{tampered_batch}",
        REGISTRY_FILE,
    )
    registry_path.write_bytes(registry_path.read_bytes().swapcase())
    rerun_df = snapshots.measure_verified_snapshot(
        spark, data_dir, out_dir, run_id=RUN_ID, handover_dir=handover_dir
    )
    rejected_row = (
        tampered_batch,
        "SNAPSHOT",
        "INPUT_INTEGRITY",
        None,
        None,
        None,
        "REFUSED",
        RUN_ID,
    )
    assert to_multiset(rerun_df) == to_multiset(
        [rejected_row, *(row for row in expected_rows if row[0] != tampered_batch)]
    )
    assert tampered_batch not in {
        row["batch_id"]
        for row in read_json_lines(
            f"{get_latest_output_folder(spark, out_dir)}/metrics.json"
        )
    }


@pytest.mark.parametrize("run_id", ["", "7", RUN_ID.replace("-", ""), f"{RUN_ID}\n"])
def test_run_id_must_be_a_uuid(spark, data_dir, run_id):
    with pytest.raises(ValueError, match="UUID"):
        snapshots.measure_verified_snapshot(spark, data_dir, run_id=run_id)


def test_artifact_folders_contain_only_part_files(spark, tiny_dir, out_dir):
    batches.run_batches_end_to_end(spark, tiny_dir, out_dir)
    for artifact in export.ARTIFACTS:
        folder = Path(get_latest_output_folder(spark, out_dir), artifact.name)
        assert parts(folder) and sorted(
            file for file in folder.rglob("*") if file.is_file()
        ) == parts(folder)


def test_quality_gate_limits_partition_discovery_parallelism(
    spark, tiny_dir, out_dir, monkeypatch
):
    task_limits = []
    original_parquet = DataFrameReader.parquet

    def spy_parquet(reader, *paths):
        if paths[0].endswith(export.CURATED_FILE.name):
            task_limits.append(
                int(
                    spark.conf.get(
                        "spark.sql.sources.parallelPartitionDiscovery.parallelism"
                    )
                )
            )
        return original_parquet(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", spy_parquet)
    checks_df = batches.gate_written_candidates(spark, tiny_dir, out_dir)
    assert set(
        to_multiset(
            checks_df.filter("check_name = 'SCHEMA'").select("numerator", "status")
        )
    ) == {(10, "PASS")}
    assert max(task_limits) <= spark.sparkContext.defaultParallelism


def test_driver_lists_batch_partition_files_only_once(
    spark, tiny_dir, out_dir, monkeypatch
):
    listing_counts = Counter()

    def make_spy(original_read):
        def spy_read(reader, *paths, **options):
            df = original_read(reader, *paths, **options)
            files = [file for file in df.inputFiles() if "/batch_id=" in file]
            if len({Path(file).parent for file in files}) > 1:
                listing_counts.update({Path(file).parent.parent.name for file in files})
            return df

        return spy_read

    for name in ("parquet", "csv", "load"):
        monkeypatch.setattr(
            DataFrameReader, name, make_spy(getattr(DataFrameReader, name))
        )
    checks_df = batches.gate_written_candidates(spark, tiny_dir, out_dir)
    assert set(
        to_multiset(
            checks_df.filter("check_name RLIKE '_hash|REPLAY|CONSERVATION'").select(
                "status"
            )
        )
    ) == {("PASS",)}
    assert listing_counts == {export.CURATED_FILE.name: 1}
