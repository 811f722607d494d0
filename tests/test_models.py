"""Tests for the models, using held-out rows and synthetic sensors with injected patterns."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from statistics import fmean, median

import pytest

from tests.support import (
    to_multiset,
    collect_dicts,
    document,
    envelopes,
    expected,
    registry,
    make_table,
    tuples,
)
from thermogate.models import calibration, daily_cycle, quarantine_risk
from thermogate.models.fault_clusters import cluster_sensors
from thermogate.operators.curation import get_validated_winners, get_valid_observations
from thermogate.plans import insights
from thermogate.sources.commits import get_latest_output_folder
from thermogate.sources.storage import scratch
from thermogate.sources.tables import read_intake

RECENT = datetime(2026, 2, 5)


def baseline(train_rows, get_target):
    """Return baseline predictions: the per-sensor mean, defaulting to the global mean for unseen sensors."""
    values_by_sensor = defaultdict(list)
    for row in train_rows:
        values_by_sensor[row["sensor_id"]].append(get_target(row))
    global_mean = fmean(map(get_target, train_rows))
    return defaultdict(
        lambda: global_mean,
        {sensor: fmean(values) for sensor, values in values_by_sensor.items()},
    )


def auc(predictions):
    negatives = sorted(score for score, label in predictions if not label)
    positives = [score for score, label in predictions if label]
    return (
        fmean(
            bisect_left(negatives, score) + bisect_right(negatives, score)
            for score in positives
        )
        / 2
        / len(negatives)
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "data_dir"])
def test_daily_cycle_halves_median_error_of_sensor_mean_baseline(
    request, spark, tables, out_dir
):
    input_dir = request.getfixturevalue(tables)
    curated_rows = expected(input_dir, "curate_observations")
    sensor_means = baseline(
        [row for row in curated_rows if row["event_time_utc"] < RECENT],
        lambda row: float(row["temperature_c"]),
    )
    scores = collect_dicts(insights.score_reading_anomalies(spark, input_dir, out_dir))
    assert sorted(row["record_id"] for row in scores) == sorted(
        row["record_id"] for row in curated_rows if row["event_time_utc"] >= RECENT
    )
    assert all(
        row["anomaly_score"] == abs(float(row["temperature_c"]) - row["expected_c"])
        for row in scores
    )
    baseline_errors = [
        abs(float(row["temperature_c"]) - sensor_means[row["sensor_id"]])
        for row in scores
    ]
    assert median(row["anomaly_score"] for row in scores) <= median(baseline_errors) / 2
    assert document(f"{get_latest_output_folder(spark, out_dir)}/evaluation.json")[
        "baseline_mean_error"
    ] == pytest.approx(fmean(baseline_errors))


def test_daily_cycle_fit_is_independent_of_partitioning(spark, tiny_dir):
    observations_df = get_valid_observations(*read_intake(spark, tiny_dir))
    single_partition_fit, multi_partition_fit = (
        set(tuples(daily_cycle.fit(observations_df.repartition(n)))) for n in (1, 7)
    )
    assert single_partition_fit == multi_partition_fit


def test_unseen_sensors_fall_back_to_site_then_global_model(spark):
    sites = {"S1": "yard", "S2": "hall", "S3": "hall", "S4": "roof"}
    sensors_df = make_table(
        spark,
        "sensors",
        *({"sensor_id": sensor, "site": site} for sensor, site in sites.items()),
    )
    readings = (
        {"sensor_id": sensor, "reading": value}
        for sensor, value in zip(sites, ("10", "30", "0", "0"))
    )
    observations_df = get_valid_observations(envelopes(spark, *readings), sensors_df)

    def fit_and_predict(train_filter):
        model = daily_cycle.fit(observations_df.filter(train_filter))
        return dict(
            daily_cycle.score(observations_df, model, untrained_c=15)
            .select("sensor_id", "expected_c")
            .collect()
        )

    assert fit_and_predict("source_row <= 2") == pytest.approx(
        {"S1": 10, "S2": 30, "S3": 30, "S4": 20}
    )
    assert fit_and_predict("source_row < 0") == dict.fromkeys(sites, 15)


@pytest.mark.parametrize("tables", ["tiny_dir", "data_dir", "rough_dir"])
def test_quarantine_risk_auc_is_comparable_to_sensor_rate_baseline(
    request, spark, tables, out_dir
):
    input_dir = request.getfixturevalue(tables)
    deduped_rows = expected(input_dir, "winning_envelopes")
    quarantine_rates = baseline(
        [row for row in deduped_rows if row["ingest_ts"] < RECENT],
        lambda row: not row["valid"],
    )
    holdout_rows = [row for row in deduped_rows if row["ingest_ts"] >= RECENT]
    scores = collect_dicts(insights.predict_quarantine_risk(spark, input_dir, out_dir))
    assert to_multiset(
        (row["record_id"], row["quarantined"]) for row in scores
    ) == to_multiset((row["record_id"], not row["valid"]) for row in holdout_rows)
    assert all(0 <= row["risk"] <= 1 for row in scores)
    exact_aucs = {
        "auc": auc([(row["risk"], row["quarantined"]) for row in scores]),
        "baseline_auc": auc(
            [
                (quarantine_rates[row["sensor_id"]], not row["valid"])
                for row in holdout_rows
            ]
        ),
    }
    assert exact_aucs["auc"] >= exact_aucs["baseline_auc"] - 0.05
    evaluation = document(f"{get_latest_output_folder(spark, out_dir)}/evaluation.json")
    error_bounds = evaluation.pop("approximation")["max_error"]
    assert evaluation == pytest.approx(exact_aucs, abs=0.005)
    assert abs(evaluation["auc"] - exact_aucs["auc"]) <= error_bounds["auc"] + 1e-12


def test_quarantine_risk_defaults_to_half_without_training_data(spark):
    deduped_df = get_validated_winners(
        envelopes(spark, {}, {"sensor_id": None}), registry(spark)
    )
    model = quarantine_risk.fit(deduped_df.filter("versions > 1"))
    assert (
        tuples(quarantine_risk.score(deduped_df, model).select("risk")) == [(0.5,)] * 2
    )


def test_calibration_recovers_known_gain_and_requires_distinct_reference_values(spark):
    observations_df = get_valid_observations(
        envelopes(spark, *({"reading": value} for value in ("1", "12", "23"))),
        registry(spark),
    )

    def fit(*references):
        rows = (
            {"record_id": f"r{i:06d}", "reference_c": Decimal(value)}
            for i, value in enumerate(references, 1)
        )
        return tuples(
            calibration.fit_calibration(
                observations_df, make_table(spark, "qa_reference", *rows)
            )
        )

    assert fit(0, 10, 20) == [("S1", 3, 1.1, 10.0, 2.0)]
    assert fit(5, 5, 5) == fit(0, 10) == []


def test_clustering_recovers_injected_fault_types(spark):
    fault_overrides = {
        "none": {},
        "late": {"ingest_time": "2026-02-01T12:00:00Z"},
        "bad_unit": {"unit": "K"},
    }
    sensor_ids = [
        f"{fault_type}-{i}" for fault_type in fault_overrides for i in range(6)
    ]
    rows = [
        {
            "sensor_id": sensor_id,
            **(fault_overrides[sensor_id[:-2]] if i < 20 + int(sensor_id[-1]) else {}),
        }
        for sensor_id in sensor_ids
        for i in range(60)
    ]
    deduped_df = get_validated_winners(
        envelopes(spark, *rows),
        make_table(
            spark, "sensors", *({"sensor_id": sensor_id} for sensor_id in sensor_ids)
        ),
    )
    with scratch(spark) as materialize:
        clusters = collect_dicts(cluster_sensors(deduped_df, materialize, clusters=3))
    assert {row["sensor_id"].lower(): row["main_fault"] for row in clusters} == {
        sensor_id: sensor_id[:-2] for sensor_id in sensor_ids
    }
    assert {(row["cluster_id"], row["cluster_sensors"]) for row in clusters} == {
        (1, 6),
        (2, 6),
        (3, 6),
    }
