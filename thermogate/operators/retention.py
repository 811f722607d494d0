"""Dry-run retention planning. Artifacts are at most marked eligible for review, never deleted."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from thermogate.execution import lookup
from thermogate.functions.columns import with_columns, first_matching_code, text
from thermogate.functions.times import timestamp
from thermogate.operators.lineage import (
    filter_completed_events,
    build_dataset_edges,
    find_reachable_datasets,
    dataset_uris_expr,
)

DRY_RUN = "DRY_RUN_ONLY"
# Retention period in days for each data class.
TTL_DAYS = {
    "raw_source": 30,
    "curated_candidate": 90,
    "quarantine_and_duplicates": 7,
    "audit_evidence": 180,
}


def _find_live_artifact_inputs(inventory: DataFrame, events: DataFrame) -> DataFrame:
    """Return the inputs of completed runs that have an output in use, without cross joining inputs and outputs."""
    flows = with_columns(
        filter_completed_events(events), flow="sha2(to_json(outputs), 256)"
    )
    outputs = flows.selectExpr(
        "flow", f"explode({dataset_uris_expr('outputs')}) AS artifact_uri"
    )
    inputs = flows.selectExpr(
        "flow", f"explode({dataset_uris_expr('inputs')}) AS artifact_uri"
    )
    live_artifacts = inventory.filter("in_use").select("artifact_uri")
    live_flows = (
        lookup(
            outputs, live_artifacts, ["artifact_uri"], "left_semi", spread_by=["flow"]
        )
        .select("flow")
        .distinct()
    )
    live_inputs = lookup(
        inputs, live_flows, ["flow"], "left_semi", spread_by=["artifact_uri"]
    )
    return live_inputs.selectExpr(
        "artifact_uri", "true AS feeds_live_artifact"
    ).distinct()


def plan_retention(
    inventory: DataFrame,
    events: DataFrame,
    as_of: datetime,
    ttl_days: Mapping[str, int] = TTL_DAYS,
) -> DataFrame:
    """Return the retention action for each artifact.

    Holds and direct dependencies override expiry. Artifacts of unknown age never expire.
    """
    ttl_cases = " ".join(
        f"WHEN {text(data_class)} THEN {days}" for data_class, days in ttl_days.items()
    )
    retention_rules = {
        "KEEP_HOLD": "hold_reason != ''",
        "KEEP_ACTIVE_DEPENDENCY": "in_use OR feeds_live_artifact",
        "KEEP_NOT_EXPIRED": f"expires_at IS NULL OR expires_at > {timestamp(as_of)}",
    }
    return inventory.join(
        _find_live_artifact_inputs(inventory, events), "artifact_uri", "left"
    ).selectExpr(
        "artifact_uri",
        f"CASE data_class {ttl_cases} END AS ttl_days",
        "clock_at + make_dt_interval(ttl_days) AS expires_at",
        f"{first_matching_code(retention_rules, 'ELIGIBLE_FOR_REVIEW')} AS action",
    )


def protect_upstream(
    plan: DataFrame, inventory: DataFrame, events: DataFrame
) -> DataFrame:
    """Re-evaluate the plan's eligible artifacts, retaining all transitive dependencies of artifacts in use.

    Traverses lineage upstream from all artifacts in use at once, tracking only the nearest one for each node.
    """
    reversed_edges = build_dataset_edges(events).selectExpr(
        "head AS tail", "tail AS head", "length"
    )
    live_artifacts = inventory.filter("in_use").selectExpr("artifact_uri AS origin")
    upstream = find_reachable_datasets(
        live_artifacts, reversed_edges, nearest_only=True
    ).withColumnRenamed("node", "artifact_uri")
    return (
        plan.filter("action = 'ELIGIBLE_FOR_REVIEW'")
        .join(upstream, "artifact_uri", "left")
        .selectExpr(
            "artifact_uri",
            "IF(origin IS NULL, action, 'KEEP_ACTIVE_DEPENDENCY') AS action",
            "origin AS blocker_uri",
            "hops",
        )
    )
