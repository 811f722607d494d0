"""Tests for lineage, graph traversal and retention, using synthetic graphs."""

import json
import random
import uuid
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.support import (
    Stop,
    to_multiset,
    collect_dicts,
    envelopes,
    expected_multiset,
    read_json_lines,
    registry,
    stop,
    stored,
    make_table,
    tuples,
)
from thermogate.operators import lineage, retention
from thermogate.plans import governance
from thermogate.sources import openlineage
from thermogate.sources.commits import get_latest_output_folder
from thermogate.sources.tables import read_table


def run(inputs, outputs, job_name="rollup", event_type="COMPLETE"):
    def make_datasets(names):
        return [{"namespace": "n", "name": str(name)} for name in names]

    return {
        "event_type": event_type,
        "job_name": job_name,
        "inputs": make_datasets(inputs),
        "outputs": make_datasets(outputs),
    }


@pytest.fixture(scope="module")
def tangle():
    """Return lineage events (a chain, cycles, self-loops, a hub, high fan-out runs) and all-pairs shortest distances."""
    rng = random.Random(8)
    flows = [([f"c{step}"], [f"c{step + 1}"]) for step in range(9)] + [
        (["c9"], [0, "c4"]),
        (["alone"], ["alone"]),
    ]
    flows += [
        (rng.sample(range(30), rng.randint(1, 2)), rng.sample(range(30), 2))
        for _ in range(25)
    ]
    flows += [
        (["hub"], range(0, 30, 3)),
        ([*"pqrst", 5], [*"tuvwxy"]),
        ([*"uvwxy"], range(30, 36)),
    ]
    successors = defaultdict(set)
    for inputs, outputs in flows:
        for src in inputs:
            successors[f"n/{src}"] |= {f"n/{dst}" for dst in outputs if dst != src}
    distances = {}
    for origin in list(successors):
        frontier, hops = {origin}, 0
        while frontier:
            distances |= {(origin, node): hops for node in frontier}
            frontier, hops = {
                dst
                for node in frontier
                for dst in successors[node]
                if (origin, dst) not in distances
            }, hops + 1
    return [run(*flow) for flow in flows] + [
        run(["c0"], ["c9"], event_type="FAIL")
    ], distances


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_upstream_sources_match_breadth_first_search(request, session, tangle):
    events, distances = tangle
    derived_nodes = {node for (_, node), hops in distances.items() if hops}
    expected_rows = [
        (node, origin, hops)
        for (origin, node), hops in distances.items()
        if hops and origin not in derived_nodes
    ]
    events_df = make_table(request.getfixturevalue(session), "lineage_events", *events)
    assert to_multiset(lineage.find_upstream_sources(events_df)) == to_multiset(
        expected_rows
    )


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_nearest_restricted_origin_matches_breadth_first_search(
    request, session, tangle
):
    spark, (events, distances) = request.getfixturevalue(session), tangle
    origins = {"n/c1", "n/hub", "n/q", "n/p", "n/7"}
    nearest_origins = {}
    for (origin, node), hops in sorted(distances.items(), key=lambda path: path[::-1]):
        if origin in origins and node not in origins:
            nearest_origins.setdefault(node, (origin, hops))
    restricted_df = make_table(
        spark,
        "catalog_entries",
        *({"location_uri": uri} for uri in [*origins, *origins, None]),
    )
    exposure_df = lineage.find_restricted_exposure(
        restricted_df, make_table(spark, "lineage_events", *events)
    )
    assert to_multiset(exposure_df) == to_multiset(
        (node, *path) for node, path in nearest_origins.items()
    )


def test_upstream_sources_are_exact_for_large_in_memory_log(spark):
    events_df = make_table(
        spark, "lineage_events", *(run([f"in{i}"], [f"out{i}"]) for i in range(3000))
    )
    assert to_multiset(lineage.find_upstream_sources(events_df)) == to_multiset(
        (f"n/out{i}", f"n/in{i}", 1) for i in range(3000)
    )


def test_edge_count_is_linear_in_datasets_per_run(spark):
    assert (
        lineage.build_dataset_edges(
            make_table(spark, "lineage_events", run(range(300), range(300, 600)))
        ).count()
        == 600
    )


def test_only_curated_output_stops_restricted_data_propagation(spark):
    events = [
        run(["raw"], ["curated.parquet", "quarantine.csv"], "curate"),
        run(["curated.parquet"], ["report"]),
    ]
    restricted_df = make_table(spark, "catalog_entries", {"location_uri": "n/raw"})
    assert tuples(
        lineage.find_restricted_exposure(
            restricted_df, make_table(spark, "lineage_events", *events)
        )
    ) == [("n/quarantine.csv", "n/raw", 1)]


def test_holds_and_dependencies_override_expiry(spark):
    now = datetime(2026, 2, 9)
    cases = {
        "due": ({"hold_reason": ""}, "ELIGIBLE_FOR_REVIEW"),
        "young": (
            {"clock_at": now - timedelta(days=30, seconds=-1)},
            "KEEP_NOT_EXPIRED",
        ),
        "undated": ({"clock_at": None}, "KEEP_NOT_EXPIRED"),
        "unclassed": ({"data_class": "other"}, "KEEP_NOT_EXPIRED"),
        "held": ({"hold_reason": "legal", "in_use": True}, "KEEP_HOLD"),
        "parent": ({}, "KEEP_ACTIVE_DEPENDENCY"),
        "ancestor": ({}, "ELIGIBLE_FOR_REVIEW"),
    }
    expired_defaults = {
        "data_class": "raw_source",
        "clock_at": now - timedelta(days=30),
    }
    inventory_df = make_table(
        spark,
        "artifact_inventory",
        *(
            {"artifact_uri": f"n/{name}", **expired_defaults, **case[0]}
            for name, case in cases.items()
        ),
    )
    flows = [
        (["parent"], ["held"]),
        (["ancestor"], ["unlisted"]),
        (["unlisted"], ["parent"]),
        (["due"], ["x"]),
        (["x"], ["due"]),
    ]
    events_df = make_table(spark, "lineage_events", *(run(*flow) for flow in flows))
    plan_df = retention.plan_retention(inventory_df, events_df, now)
    assert dict(plan_df.select("artifact_uri", "action").collect()) == {
        f"n/{name}": case[1] for name, case in cases.items()
    }
    assert sorted(
        tuples(retention.protect_upstream(plan_df, inventory_df, events_df))
    ) == [
        ("n/ancestor", "KEEP_ACTIVE_DEPENDENCY", "n/held", 3),
        ("n/due", "ELIGIBLE_FOR_REVIEW", None, None),
    ]


def test_complete_event_is_logged_only_after_outputs_are_written(
    spark, tiny_dir, out_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(governance, "export_candidate", stop)
        governance.record_lineage(spark, tiny_dir, out_dir)
    assert sorted(
        event["event_type"] for event in read_json_lines(f"{out_dir}/lineage.jsonl")
    ) == ["FAIL", "START"]

    rows = collect_dicts(governance.record_lineage(spark, tiny_dir, out_dir))
    intake_rows = stored(tiny_dir, "envelopes")
    datasets = [
        ("input", name)
        for name in {row["source_object"] for row in intake_rows} | {"sensors.csv"}
    ]
    datasets += [("output", name) for name in lineage.REQUIRED_OUTPUTS]
    assert to_multiset(
        (row["event_type"], row["role"], row["dataset_name"]) for row in rows
    ) == to_multiset(
        (event_type, *dataset)
        for event_type in ("START", "COMPLETE")
        for dataset in datasets
    )
    rows_with_facets = [
        row for row in rows if row["row_count"] is not None or row["version"]
    ]
    assert [
        (row["event_type"], row["role"], len(row["version"]))
        for row in rows_with_facets
    ] == [("COMPLETE", "output", 64)] * 3
    assert sum(row["row_count"] for row in rows_with_facets) == len(intake_rows)
    (run_id,) = {str(uuid.UUID(row["run_id"])) for row in rows}
    runs_df = lineage.pair_events(
        lineage.read_lineage_log(spark, f"{out_dir}/lineage.jsonl")
    )
    assert {(row.run_id == run_id, row.paired) for row in runs_df.collect()} == {
        (True, True),
        (False, False),
    }


def test_run_with_many_inputs_is_logged_as_single_paired_run(spark, tmp_path, out_dir):
    intake_df = envelopes(spark, {}).selectExpr(
        "* EXCEPT (source_object)", "explode(sequence(1, 25000)) AS number"
    )
    intake_df.selectExpr("*", "number || '.csv' AS source_object").write.parquet(
        f"{tmp_path}/envelopes.parquet"
    )
    registry(spark).write.parquet(f"{tmp_path}/sensors.parquet")
    run_id = str(uuid.uuid4())
    lineage_df = governance.record_lineage(spark, str(tmp_path), out_dir, run_id=run_id)
    assert lineage_df.count() == lineage_df.distinct().count() == 2 * (25_000 + 1 + 3)

    events_df = lineage.read_lineage_log(spark, f"{out_dir}/lineage.jsonl")
    events_df.write.parquet(f"{tmp_path}/lineage_events.parquet")
    assert [
        row[:5] for row in tuples(governance.lineage_pairing(spark, str(tmp_path)))
    ] == [(run_id, 1, 1, 0, True)]
    ((input_manifest,),) = {tuple(row.inputs) for row in events_df.collect()}
    assert spark.read.parquet("/".join(input_manifest)).count() == 25_001


def test_openlineage_round_trip_preserves_events(spark_at_scale, rough_dir, out_dir):
    def drop_null_datasets(event):
        return event | {
            field: [dataset for dataset in event[field] or [] if dataset]
            for field in ("inputs", "outputs")
        }

    events = list(map(drop_null_datasets, stored(rough_dir, "lineage_events")))
    exported_df = governance.export_lineage_log(spark_at_scale, rough_dir, out_dir)
    export_dir = get_latest_output_folder(spark_at_scale, out_dir)
    assert sorted(
        map(
            repr,
            collect_dicts(read_table(spark_at_scale, export_dir, "lineage_events")),
        )
    ) == sorted(map(repr, events))
    assert to_multiset(
        governance.lineage_pairing(spark_at_scale, export_dir)
    ) == expected_multiset(rough_dir, "lineage_pairing")

    expected_rows = []
    for event in events:
        event_fields = tuple(event[name] for name in exported_df.columns[:5])
        expected_rows.append((*event_fields, "event", *[None] * 5))
        expected_rows += [
            (*event_fields, "input", pos, *dataset.values(), None, None)
            for pos, dataset in enumerate(event["inputs"], 1)
        ]
        expected_rows += [
            (*event_fields, "output", pos, *dataset.values())
            for pos, dataset in enumerate(event["outputs"], 1)
        ]
    assert to_multiset(exported_df.drop("log_line")) == to_multiset(expected_rows)


def test_export_preserves_fractional_seconds_and_includes_short_facet_names(
    spark_at_scale, tmp_path
):
    output = {"namespace": "n", "name": "line\nbreak", "row_count": 2, "version": "v"}
    event = {
        "run_id": "r",
        "event_time": datetime(2025, 3, 9, 2, 30, 0, 123456),
        "outputs": [None, output],
    }
    make_table(spark_at_scale, "lineage_events", event).write.parquet(
        f"{tmp_path}/lineage_events.parquet"
    )
    (row,) = collect_dicts(
        governance.export_lineage_log(spark_at_scale, str(tmp_path)).filter(
            "role = 'event'"
        )
    )
    payload = json.loads(row["log_line"])
    facets = payload["outputs"][0]["facets"]
    assert (payload["eventTime"], payload["run"], payload["inputs"]) == (
        "2025-03-09T02:30:00.123456Z",
        {"runId": "r"},
        [],
    )
    assert (facets["stats"]["rowCount"], facets["version"]["version"]) == (2, "v")
    assert row["event_time"] == event["event_time"]


def test_openlineage_reader_accepts_utc_offsets_and_short_facet_names(spark, tmp_path):
    output = {
        "namespace": "n",
        "name": "d",
        "facets": {"stats": {"rowCount": 2}, "version": {"version": "v"}},
    }
    (tmp_path / "log.jsonl").write_text(
        json.dumps({"eventTime": "2026-02-01T12:00:00.5+02:00", "outputs": [output]})
    )
    event = openlineage.read_events(spark, str(tmp_path)).first()
    assert (event.event_time, event.outputs) == (
        datetime(2026, 2, 1, 10, 0, 0, 500_000),
        [("n", "d", 2, "v")],
    )
