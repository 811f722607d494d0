"""Tests for metrics, reference matching and the output files of the data quality jobs."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    to_multiset,
    hash_part_files,
    document,
    envelopes,
    expected,
    read_json_lines,
    parts,
    registry,
    stored,
    make_table,
    tuples,
)
from thermogate import Thresholds
from thermogate.operators import metrics, qa
from thermogate.plans import quality
from thermogate.schemas import STAGED_RECORD
from thermogate.sources.commits import get_latest_output_folder
from thermogate.sources.formats import write_csv
from thermogate.sources.tables import create_local_table


def measure(spark, rule, numerator, denominator):
    counts_df = create_local_table(
        spark, [{"n": numerator, "d": denominator}], {"n": "bigint", "d": "bigint"}
    )
    result = metrics.evaluate(
        counts_df, [metrics.Metric(rule, "all", "n", "d")], Thresholds()
    ).first()
    return result.value, result.status


@pytest.mark.parametrize(
    ("rule", "numerator", "denominator", "outcome"),
    [
        (metrics.TIMELINESS, 19, 20, (0.95, "PASS")),
        (metrics.TIMELINESS, 18, 20, (0.9, "FAIL")),
        (metrics.COMPLETENESS, 0, 0, (None, "NOT_EVALUATED")),
        (metrics.INTAKE_REQUIRED_FAILURES, 0, 0, (None, "NOT_EVALUATED")),
        (metrics.INTAKE_REQUIRED_FAILURES, 1, 4, (0.25, "OBSERVED")),
    ],
)
def test_metric_status(spark, rule, numerator, denominator, outcome):
    assert measure(spark, rule, numerator, denominator) == outcome


@pytest.mark.parametrize(
    ("numerator", "denominator"), [(2, 1), (-1, 1), (0, -1), (None, 1)]
)
def test_invalid_counts_raise_error(spark, numerator, denominator):
    with pytest.raises(Exception, match="0 <= numerator <= denominator"):
        measure(spark, metrics.COMPLETENESS, numerator, denominator)


def test_reference_matching_equals_brute_force_pairwise_comparison(spark):
    rng = random.Random(7)

    def generate_readings(count):
        return [
            (
                f"R{rng.randrange(150)}",
                rng.choice([None] + [Decimal(rng.randint(-9, 9)) / 100] * 9),
            )
            for _ in range(count)
        ]

    observations = generate_readings(300)
    references = generate_readings(300)
    diffs_by_key = defaultdict(list)
    for key, reference in references:
        diffs_by_key[key] += [
            None if None in (value, reference) else abs(value - reference)
            for observed_key, value in observations
            if observed_key == key
        ]
    expected_rows = []
    for key, diffs in diffs_by_key.items():
        within_tolerance = [
            diff is not None and diff <= Decimal("0.05") for diff in diffs
        ]
        max_diff = max(
            (float(diff) for diff in diffs if diff is not None), default=None
        )
        expected_rows.append(
            (
                1,
                key,
                bool(diffs),
                bool(diffs) and all(within_tolerance),
                any(within_tolerance),
                max_diff,
            )
        )

    actual_df = qa.match_references(
        make_table(spark, "candidate_manifests", {"candidate_id": 1, "batch_id": 5}),
        make_table(
            spark,
            "candidate_rows",
            *(
                {"candidate_id": 1, "record_id": k.lower(), "temperature_c": v}
                for k, v in observations
            ),
        ),
        make_table(
            spark,
            "qa_reference",
            *(
                {"batch_id": 5, "record_id": f" {k}", "reference_c": v}
                for k, v in references
            ),
        ),
    )
    assert to_multiset(actual_df) == to_multiset(expected_rows)


def test_reference_comparison_handles_join_key_skew_on_both_sides(spark):
    num_rows = 200_000
    base_df = spark.range(num_rows).selectExpr(
        "id", "'R1' AS record_id", "CAST(id % 100 / 100 AS DECIMAL(8,2)) AS value"
    )
    candidates_df = spark.range(num_rows // 100).selectExpr(
        "id AS candidate_id", "1L AS batch_id"
    )
    candidate_rows_df = base_df.selectExpr(
        "id DIV 100 AS candidate_id",
        "record_id",
        "id AS source_row",
        "value AS temperature_c",
    )
    reference_df = base_df.selectExpr(
        "1L AS batch_id", "record_id", "value AS reference_c"
    )
    comparison_df = qa.compare_to_reference(
        qa.select_observed_values(candidates_df, candidate_rows_df),
        reference_df,
        qa.summarize_measurements(reference_df),
    )
    num_agreeing_pairs = sum(abs(a - b) <= 5 for a in range(100) for b in range(100))
    assert tuples(comparison_df.selectExpr("sum(pairs)", "sum(agreeing_pairs)")) == [
        (num_rows**2, num_agreeing_pairs * (num_rows // 100) ** 2)
    ]


def test_missing_input_fails_before_writing_output(spark, tmp_path):
    make_table(spark, "envelopes").write.parquet(f"{tmp_path}/envelopes.parquet")
    with pytest.raises(AnalysisException, match="sensors"):
        quality.measure_quality_before(spark, str(tmp_path), f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def assert_run_record_covers(run_dir):
    run_record = document(f"{run_dir}/run_record.json")
    assert {row["run_id"] for row in read_json_lines(f"{run_dir}/metrics.json")} == {
        run_record["run_id"]
    }
    for name, metadata in run_record["outputs"].items():
        assert metadata["sha256"] == hash_part_files(f"{run_dir}/{name}")
    return run_record


def test_pre_curation_output_files(spark, tiny_dir, out_dir):
    metrics_df = quality.measure_quality_before(spark, tiny_dir, out_dir)
    run_dir = get_latest_output_folder(spark, out_dir)
    written_metrics = read_json_lines(f"{run_dir}/metrics.json")
    assert [
        tuple(row[name] for name in metrics_df.columns) for row in written_metrics
    ] == tuples(metrics_df)
    assert all(
        row[name]
        for row in written_metrics
        for name in (
            "metric_name",
            "cohort",
            "measure",
            "dataset_id",
            "dataset_version",
        )
    )
    assert read_json_lines(f"{run_dir}/populations.json") == expected(
        tiny_dir, "intake_population_counts"
    )
    assert to_multiset(
        map(dict.values, read_json_lines(f"{run_dir}/defect_counts.json"))
    ) == to_multiset(map(dict.values, expected(tiny_dir, "defect_counts")))
    header = parts(f"{run_dir}/defect_samples.csv")[0].read_bytes().splitlines()[0]
    assert (
        b"source_row" in header and b"email" not in header and b"payload" not in header
    )
    assert assert_run_record_covers(run_dir)["inputs"]["envelopes"]["records"] == len(
        stored(tiny_dir, "envelopes")
    )


def test_post_curation_output_files(spark, tiny_dir, out_dir):
    quality.measure_quality_after(spark, tiny_dir, out_dir)
    run_dir = get_latest_output_folder(spark, out_dir)
    assert to_multiset(
        map(dict.values, read_json_lines(f"{run_dir}/late_rows.json"))
    ) == to_multiset(map(dict.values, expected(tiny_dir, "late_summary")))
    assert set(assert_run_record_covers(run_dir)["outputs"]) == {
        "metrics.csv",
        "metrics.json",
        "late_rows.json",
    }


def test_csv_input_run_uses_given_run_id_and_digest_covers_all_columns(
    spark, tmp_path, out_dir
):
    run_id = "0F0E0D0C-0B0A-4908-8706-050403020100"
    digests = set()
    for i, overrides in enumerate(
        [{}, {"raw_payload": "[]"}, {"operator_email": "other@example.invalid"}]
    ):
        write_csv(
            envelopes(spark, overrides).select(*STAGED_RECORD),
            f"{tmp_path}/{i}/envelopes.csv",
        )
        write_csv(registry(spark), f"{tmp_path}/{i}/sensors.csv")
        metrics_df = quality.measure_quality_before(
            spark, f"{tmp_path}/{i}", out_dir, run_id=run_id
        )
        run_record = assert_run_record_covers(get_latest_output_folder(spark, out_dir))
        assert (
            run_record["run_id"] == run_id.lower()
            and metrics_df.filter("status = 'PASS'").count() == 6
        )
        digests.add(run_record["inputs"]["envelopes"]["digest"])
    assert len(digests) == 3
