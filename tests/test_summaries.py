"""Tests for approximate aggregates against exact counts, and for reporting gaps at time bucket boundaries."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

from tests.support import (
    to_multiset,
    collect_dicts,
    envelopes,
    expected,
    registry,
    stored,
)
from thermogate.functions.values import SPACE_SEPARATORS
from thermogate.operators import diagnostics, summaries
from thermogate.plans import insights
from thermogate.schemas import SOURCE_FIELDS
from thermogate.sources.commits import get_latest_output_folder
from thermogate.sources.tables import create_local_table


def close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def filled(value):
    return bool((value or "").strip(SPACE_SEPARATORS))


def test_distinct_key_estimates_use_stored_mergeable_sketches(spark, data_dir, out_dir):
    ids = defaultdict(list)
    for row in expected(data_dir, "judged_envelopes"):
        if row["eligible"]:
            for period in ("ALL", str(row["ingest_ts"].date())):
                ids[period].append(row["record_id"])
    estimates = collect_dicts(
        insights.estimate_key_uniqueness(spark, data_dir, out_dir)
    )
    assert {row["period"]: row["eligible_records"] for row in estimates} == {
        period: len(ids[period]) for period in ids
    }
    assert all(
        close(row["distinct_ids"], len(set(ids[row["period"]]))) for row in estimates
    )

    sketches = spark.read.parquet(
        f"{get_latest_output_folder(spark, out_dir)}/daily_sketches.parquet"
    )
    merged_estimates = collect_dicts(
        summaries.estimate_distinct_keys(sketches.union(sketches))
    )
    assert all(
        close(row["distinct_ids"], len(set(ids[row["period"]])))
        for row in merged_estimates
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, rough_dir):
    lags_by_site = defaultdict(list)
    for row in expected(rough_dir, "curate_observations"):
        lags_by_site[row["site"] or ""].append(
            (row["ingest_time_utc"] - row["event_time_utc"]).total_seconds()
        )
    quantiles = collect_dicts(insights.estimate_lag_quantiles(spark, rough_dir))
    assert sorted(row["site"] for row in quantiles) == sorted(lags_by_site)
    for row in quantiles:
        sorted_lags, n = sorted(lags_by_site[row["site"]]), row["observations"]
        assert (n, row["max_lag_seconds"]) == (len(sorted_lags), sorted_lags[-1])
        for percentile in (50, 95, 99):
            allowed = [
                lag
                for rank, lag in enumerate(sorted_lags, 1)
                if abs(rank - percentile * n / 100) <= 0.005 * n + 1
            ]
            assert row[f"p{percentile}_seconds"] in allowed


def test_frequent_invalid_values_match_exact_counts(spark, rough_dir):
    invalid_counts = defaultdict(Counter)
    for row in expected(rough_dir, "judged_envelopes"):
        invalid_flags = {
            "reading": row["value_num"] is None,
            "unit": "UNIT" in row["faults"],
            "sensor_id": "REFERENCE" in row["faults"],
            "event_time": row["event_ts"] is None,
            "ingest_time": row["ingest_ts"] is None,
        }
        for field, is_invalid in invalid_flags.items():
            if row["parsed"] and is_invalid and filled(row[field]):
                invalid_counts[field][row[field]] += 1
    estimates = {
        (row["field_name"], row["bad_value"]): row
        for row in collect_dicts(
            insights.estimate_frequent_invalid_values(spark, rough_dir)
        )
    }
    frequencies = {
        (field, value): count / counts.total()
        for field, counts in invalid_counts.items()
        for value, count in counts.items()
    }
    assert {key for key, frequency in frequencies.items() if frequency >= 0.05} <= set(
        estimates
    )
    for (field, value), row in estimates.items():
        assert (
            frequencies[field, value] >= 0.04
            and row["field_total"] == invalid_counts[field].total()
        )
        assert (
            abs(row["occurrences"] - invalid_counts[field][value])
            <= 0.01 * row["field_total"]
        )


def test_finds_frequent_invalid_value_when_cardinality_exceeds_sketch_capacity(spark):
    reading_expr = "CASE WHEN n % 20 = 0 THEN 'ERR' WHEN n % 30 = 1 THEN 'rare' ELSE 'x' || n END AS reading"
    noisy_df = (
        envelopes(spark, {})
        .selectExpr("*", "explode(sequence(1, 60000)) AS n")
        .selectExpr("* EXCEPT (reading)", reading_expr)
    )
    (row,) = summaries.find_frequent_invalid_values(
        noisy_df.repartition(4), registry(spark)
    ).collect()
    assert (row.bad_value, row.field_total) == ("ERR", 60000) and abs(
        row.occurrences - 3000
    ) <= 600


def test_field_profile_matches_exact_counts(spark, rough_dir):
    values = defaultdict(list)
    for row in stored(rough_dir, "envelopes"):
        for field in SOURCE_FIELDS:
            values[
                "CSV" if row["source_object"].endswith(".csv") else "JSONL", field
            ].append(row[field])
    profile = collect_dicts(insights.profile_envelope_fields(spark, rough_dir))
    assert len(profile) == len(values)
    for row in profile:
        column = values[row["source_format"], row["field_name"]]
        non_blank = list(filter(filled, column))
        assert (row["records"], row["blank_values"]) == (
            len(column),
            len(column) - len(non_blank),
        )
        assert row["max_length"] == max(map(len, non_blank)) and close(
            row["distinct_values"], len(set(non_blank))
        )


def test_time_bucketed_gap_detection_matches_full_series_scan(spark):
    rng = random.Random(9)
    start = datetime(1969, 12, 31, 23, 58)
    observations = [
        {
            "sensor_id": f"S{rng.randrange(20)}",
            "event_ts": start + timedelta(seconds=rng.randrange(240)),
            "valid": rng.random() < 0.3,
        }
        for _ in range(2000)
    ]
    expected_gaps = []
    for sensor in {row["sensor_id"] for row in observations}:
        series = [row for row in observations if row["sensor_id"] == sensor]
        for gap_start, gap_end in pairwise(
            sorted({row["event_ts"] for row in series if row["valid"]})
        ):
            if (gap_end - gap_start).seconds > 10:
                rows_in_gap = sum(
                    gap_start < row["event_ts"] < gap_end for row in series
                )
                expected_gaps.append(
                    (
                        sensor,
                        gap_start,
                        gap_end,
                        (gap_end - gap_start).seconds,
                        rows_in_gap,
                    )
                )
    df = create_local_table(
        spark,
        observations,
        {"sensor_id": "string", "event_ts": "timestamp_ntz", "valid": "boolean"},
    )
    assert to_multiset(
        diagnostics.find_reporting_gaps(df, longer_than_seconds=10)
    ) == to_multiset(expected_gaps)
