"""Tests for the query plan properties and skew handling that the jobs rely on at scale."""

import re
from collections import Counter

import pytest

from tests.support import (
    to_multiset,
    envelopes,
    expected_multiset,
    final_plan,
    registry,
    tuples,
)
from thermogate.execution import estimated_bytes, top_n_per_group, lookup
from thermogate.operators import checks, curation, defects, gate, picking, verification
from thermogate.plans import curation as curation_jobs
from thermogate.plans import governance, insights, intake, quality, release
from thermogate.schemas import PHYSICAL_KEY, TABLES
from thermogate.sources.storage import retain
from thermogate.sources.tables import read_tables, create_local_table


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    row_counts = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS task", "*")
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(row_counts) / sum(row_counts)


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with auto-broadcast joins and AQE disabled so that neither can mask join skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


def make_plan_recorder(plans):
    """Return a ``PersistFn`` that appends each DataFrame's query plan to ``plans`` before persisting it."""
    return lambda df: plans.append(final_plan(df)) or retain(df)


def make_duplicate_records(spark, count):
    return envelopes(spark, {}).selectExpr(
        "* EXCEPT (source_row)", f"explode(sequence(1L, {count})) AS source_row"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_lookups_match_plain_join(spark, unaided, how):
    for session, strategy in ((spark, "BroadcastHashJoin"), (unaided, "_salt")):
        df = session.range(200).selectExpr("id", "nullif(id % 7, 6) AS k")
        lookup_df = session.range(8).selectExpr("nullif(id % 5, 4) AS k", "id AS v")
        joined_df = lookup(df, lookup_df, ["k"], how, spread_by=["id"])
        assert strategy in final_plan(joined_df)
        assert to_multiset(joined_df) == to_multiset(df.join(lookup_df, "k", how))


@pytest.mark.parametrize(
    ("cores", "least", "salts"), [(8, 4, 4), (4000, 4, 400), (4000, 1, 1)]
)
def test_salt_count_scales_with_parallelism_and_is_capped_by_table_size(
    spark, monkeypatch, cores, least, salts
):
    session = spark.newSession()
    df = session.range(0, 900, 1, 2).selectExpr("id", "0L AS k")
    lookup_df = session.range(0, 100, 1, 2).toDF("k")
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", estimated_bytes(lookup_df) // 10
    )
    monkeypatch.setattr(type(session.sparkContext), "defaultParallelism", cores)
    joined_df = lookup(df, lookup_df, ["k"], "inner", spread_by=["id"], salts=least)
    assert (
        f"sequence(0, {salts - 1},"
        in joined_df._jdf.queryExecution().analyzed().toString()
    )
    assert joined_df.count() == 900


def test_skewed_sensor_and_record_ids_are_spread_across_partitions(unaided):
    validated_df = curation.validate_keys(make_duplicate_records(unaided, 4000))
    assert (
        max_partition_fraction(
            curation.with_sites(validated_df, registry(unaided)).filter("sensor_known")
        )
        < 0.3
    )
    assert (
        max_partition_fraction(
            curation.attach_winners(
                validated_df, curation.select_winners(validated_df)
            ).filter("superseded")
        )
        < 0.3
    )


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group(spark, limit):
    df = spark.range(3000).selectExpr("IF(id < 2, 'small', 'large') AS g", "id")
    assert sorted(tuples(top_n_per_group(df, "g", ["id"], limit))) == [
        *(("large", rank + 1, rank) for rank in range(1, limit + 1)),
        *(("small", rank - 1, rank) for rank in (1, 2)),
    ]


def test_sampling_applies_group_limit_before_shuffle(unaided, tiny_dir):
    defect_sample_df = defects.sample_defects(
        quality.defect_rows(unaided, tiny_dir), quality.defect_counts(unaided, tiny_dir)
    )
    for sample_df in (defect_sample_df, insights.draw_qa_sample(unaided, tiny_dir)):
        assert re.search("WindowGroupLimit.*Partial", final_plan(sample_df))


def test_defects_are_counted_in_one_scan(unaided, tiny_dir):
    assert (
        len(
            re.findall(
                "FileScan.*envelopes.parquet",
                final_plan(quality.defect_counts(unaided, tiny_dir)),
            )
        )
        == 1
    )


def test_gate_scans_candidate_rows_three_times_with_no_count_only_scan(
    unaided, tiny_dir, monkeypatch
):
    plans, dataframe_cls = [], type(unaided.range(0))
    monkeypatch.setattr(
        dataframe_cls,
        "isEmpty",
        lambda df: plans.append(final_plan(df)) or not df.count(),
    )
    plans.append(
        final_plan(
            gate.evaluate_submissions(
                release.read_submissions(unaided, tiny_dir),
                keep=make_plan_recorder(plans),
            )
        )
    )
    scans = Counter(re.findall(r"FileScan.*/(\w+)\.parquet", "".join(plans)))
    assert (scans["candidate_rows"], scans["qa_reference"]) == (3, 2)


def test_only_ledger_payloads_are_shuffled(unaided, tiny_dir, monkeypatch):
    monkeypatch.setattr(picking, "_MAX_WORDS", 7)
    plans = []
    outputs = curation.curate(
        *read_tables(unaided, tiny_dir, "envelopes", "sensors"),
        keep=make_plan_recorder(plans),
    )
    payload_plans = [
        plan
        for plan in plans
        if re.search("FileScan.*raw_payload.*envelopes.parquet", plan)
    ]
    assert len(payload_plans) > 2
    for plan in payload_plans:
        above_scan, _, scan = plan.partition("FileScan")
        assert "Exchange" not in above_scan and re.search(
            r"Than\w*\(source_object", scan.splitlines()[0]
        )
    job_names = ("curate_observations", "quarantine_ledger", "duplicate_ledger")
    assert [to_multiset(df) for df in outputs] == [
        expected_multiset(tiny_dir, name) for name in job_names
    ]


@pytest.mark.parametrize(
    "job",
    [
        intake.verify_objects,
        quality.contract_change_impact,
        quality.defect_rows,
        release.threshold_gate,
        release.candidate_diff,
        insights.version_conflicts,
        insights.sensor_reporting_gaps,
    ],
)
def test_plan_has_no_forced_broadcast_or_cartesian_product(unaided, tiny_dir, job):
    plan = job(unaided, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition|raw_payload", plan)


def test_select_winners_uses_one_scan_and_one_shuffle_with_partial_aggregation(
    unaided, tiny_dir
):
    plan = final_plan(curation_jobs.select_winners(unaided, tiny_dir))
    assert (
        plan.count("Exchange") == plan.count("FileScan") == 1 and "partial_min" in plan
    )
    assert (
        "struct<record_id:string,ingest_time:string,source_object:string,source_row:bigint,parse_ok:string>"
        in plan
    )


def test_ordinals_are_audited_without_sorting_envelopes(unaided):
    ordinals = {
        "whole": range(1, 201),
        "doubled": [*range(1, 64), 63, *range(65, 201)],
        "unnumbered": [None] * 200,
    }
    rows = (
        {"source_object": f"raw/{key}", "source_row": row}
        for key, row_numbers in ordinals.items()
        for row in row_numbers
    )
    manifest_entries = [
        {"key": key, "bytes": 1, "records": 200, "sha256": "a" * 64} for key in ordinals
    ]
    manifest = {"batch_id": 1, "folder_uri": "raw", "objects": manifest_entries}
    manifests_df = create_local_table(unaided, [manifest], TABLES["trusted_manifests"])
    audit_df = verification.audit_staged_records(
        envelopes(unaided, *rows), manifests_df
    ).select("source_object", "status")
    assert dict(tuples(audit_df)) == {
        "raw/whole": "OK",
        "raw/doubled": "ORDINALS",
        "raw/unnumbered": "ORDINALS",
    }
    assert re.findall(
        r"(\w+)Aggregate.*partial_min\(source_row", final_plan(audit_df)
    ) == ["Hash"]


def test_filters_are_pushed_down_to_scan(unaided, tiny_dir):
    assert "EqualTo(dataset_id,curated_candidate)" in final_plan(
        governance.lookup_catalog_dataset(unaided, tiny_dir)
    )
    assert "EqualTo(object_key,observations_a.csv)" in final_plan(
        intake.read_csv_source(unaided, tiny_dir)
    )


def test_replay_changes_row_order_and_partitioning_without_shuffle(unaided):
    df = unaided.range(0, 2000, 1, 2)
    reordered_df = checks.reordered(df, ["id"])
    assert "Exchange" not in final_plan(reordered_df) and to_multiset(
        reordered_df
    ) == to_multiset(df)
    ids, partition_ids = zip(
        *reordered_df.selectExpr("id", "spark_partition_id()").collect()
    )
    assert (
        len(set(partition_ids)) == 4
        and 900 < sum(prev > curr for prev, curr in zip(ids, ids[1:])) < 1100
    )


def test_replay_reorders_versions_without_sorting_all_payloads(unaided, tiny_dir):
    plans, (envelopes_df, sensors_df) = [], read_tables(
        unaided, tiny_dir, "envelopes", "sensors"
    )
    outputs = curation.curate(
        checks.reordered(envelopes_df, PHYSICAL_KEY),
        sensors_df,
        keep=make_plan_recorder(plans),
    )
    (payload_plan,) = [
        plan
        for plan in plans
        if re.search("FileScan.*raw_payload.*envelopes.parquet", plan)
    ]
    above_scan = payload_plan.partition("FileScan")[0]
    assert (
        "Exchange" not in above_scan
        and "Sort" not in above_scan[above_scan.index("BroadcastHashJoin") :]
    )
    assert "Sort [_order" in plans[0].partition("partial_min")[2]
    job_names = ("curate_observations", "quarantine_ledger", "duplicate_ledger")
    assert [to_multiset(df) for df in outputs] == [
        expected_multiset(tiny_dir, name) for name in job_names
    ]


def test_valid_single_version_records_skip_winner_join(unaided, monkeypatch):
    joined_counts = []
    original_fn = curation.attach_winners
    monkeypatch.setattr(
        curation,
        "attach_winners",
        lambda *args: joined_counts.append(args[0].count()) or original_fn(*args),
    )
    envelopes_df = envelopes(
        unaided,
        *[{}] * 200,
        {"record_id": "R000001"},
        {"reading": "900"},
        {"record_id": None},
    )
    outputs = curation.curate(envelopes_df, registry(unaided), keep=retain)
    assert [output.count() for output in outputs] == [200, 2, 1] and joined_counts == [
        4
    ]


def test_single_version_records_skip_deduplication_shuffle(spark, unaided, monkeypatch):
    versions = [
        *[{}] * 200,
        {"record_id": " r000001"},
        {"reading": "900"},
        {"record_id": None},
        {"ingest_time": ""},
    ]
    expected_outputs = [
        to_multiset(df)
        for df in curation.curate(
            envelopes(spark, *versions), registry(spark), keep=retain
        )
    ]
    ranked_counts = []
    original_fn = curation.group_versions
    monkeypatch.setattr(
        curation,
        "group_versions",
        lambda *args: ranked_counts.append(args[0].count()) or original_fn(*args),
    )
    outputs = curation.curate(
        envelopes(unaided, *versions), registry(unaided), keep=retain
    )
    assert [
        to_multiset(df) for df in outputs
    ] == expected_outputs and ranked_counts == [2]


def test_replay_reorders_objects_and_rows_but_keeps_rows_clustered_by_object(unaided):
    df = unaided.range(0, 4000, 1, 1).selectExpr(
        "id DIV 100 AS source_object", "id % 100 AS source_row"
    )
    objects, ordinals = zip(*checks.reordered(df, PHYSICAL_KEY).collect())
    deltas = [curr - prev for prev, curr in zip(objects, objects[1:]) if prev != curr]
    assert len(deltas) == 2 * 40 - 1 and 25 < sum(delta < 0 for delta in deltas) < 55
    assert 1800 < sum(prev > curr for prev, curr in zip(ordinals, ordinals[1:])) < 2200
