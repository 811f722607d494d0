"""Build and validate lineage events, and trace dataset dependencies across runs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogate import __version__
from thermogate.execution import lookup
from thermogate.functions.columns import (
    all_matching_codes,
    with_columns,
    alias_columns,
    named_struct,
    union_by_name,
    text,
    texts,
)
from thermogate.functions.times import seconds_between, timestamp
from thermogate.operators.export import ARTIFACTS, CURATED_FILE, subfolder
from thermogate.operators.graph import shortest_paths
from thermogate.operators.verification import check_archived_sources
from thermogate.schemas import LINEAGE_EVENTS, ddl
from thermogate.sources.formats import read_json

CURATION_JOB = "curate"
PRODUCER = f"thermogate/{__version__}"
REQUIRED_OUTPUTS = sorted(artifact.name for artifact in ARTIFACTS)
# A run may read millions of objects, too many for one log line, so its events reference this table of inputs instead.
INPUT_LIST_FILE = "inputs.parquet"

# Events whose input and output counts both exceed this limit are not expanded into direct edges.
_MAX_DIRECT_FANOUT = 4
# Dataset URIs always contain a slash; junction node names never do.
_IS_DATASET = "contains(node, '/')"


def filter_completed_events(events: DataFrame) -> DataFrame:
    """Return the COMPLETE events, which confirm a run's inputs and outputs."""
    return events.filter("event_type = 'COMPLETE'")


def dataset_uris_expr(datasets: str) -> str:
    """Build a SQL expression for the distinct URIs in a dataset array, skipping null namespaces and names."""
    return f"array_distinct(array_compact(transform({datasets}, dataset -> dataset.namespace || '/' || dataset.name)))"


def as_events(
    datasets: DataFrame, event_type: str, run_id: Column, event_time: datetime
) -> DataFrame:
    """Convert rows with ``inputs`` and ``outputs`` columns into lineage events for the curation job."""
    return datasets.select(
        *alias_columns(
            run_id=run_id,
            event_type=text(event_type),
            event_time=timestamp(event_time),
            job_name=text(CURATION_JOB),
        ),
        "inputs",
        "outputs",
        *alias_columns(producer=text(PRODUCER)),
    )


def build_candidate_outputs(folder: str, manifest: dict | None = None) -> Column:
    """Build ``outputs`` for a run that writes a candidate. Row counts and versions are null without a manifest."""
    artifacts = (
        manifest["artifacts"]
        if manifest
        else [{"name": artifact.name} for artifact in ARTIFACTS]
    )
    outputs = (
        alias_columns(
            namespace=F.lit(folder),
            name=F.lit(artifact["name"]),
            row_count=F.lit(artifact.get("records")).cast("bigint"),
            version=F.lit(artifact.get("sha256")).cast("string"),
        )
        for artifact in artifacts
    )
    return F.array(*map(F.struct, outputs))


def build_input_list_reference(folder: str) -> Column:
    """Build an ``inputs`` column that references the ``INPUT_LIST_FILE`` in ``folder``."""
    return F.array(
        F.struct(*alias_columns(namespace=F.lit(folder), name=text(INPUT_LIST_FILE)))
    )


def read_lineage_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines lineage log using the ``lineage_events`` schema."""
    return read_json(spark, path, ddl(LINEAGE_EVENTS))


def with_listed_inputs(events: DataFrame, input_lists: DataFrame) -> DataFrame:
    """Expand each event to one row per entry in its run's ``INPUT_LIST_FILE``, as required for graph traversal."""
    run_inputs = input_lists.selectExpr(
        "run_id", "array(struct(namespace, name)) AS inputs"
    )
    return lookup(
        run_inputs,
        events.drop("inputs"),
        ["run_id"],
        "inner",
        spread_by=["inputs"],
        salts=64,
    )


def explode_event_datasets(events: DataFrame, input_lists: DataFrame) -> DataFrame:
    """Return one row per event and dataset it references, directly or through its run's ``INPUT_LIST_FILE``."""
    event_columns = ("event_type", "job_name", "run_id")
    inputs = with_listed_inputs(events, input_lists).selectExpr(
        *event_columns, "'input' AS role", "inline(inputs)"
    )
    outputs = events.selectExpr(*event_columns, "'output' AS role", "inline(outputs)")
    return union_by_name([inputs, outputs]).selectExpr(
        "event_type",
        "role",
        "name AS dataset_name",
        "job_name",
        "row_count",
        "version",
        "run_id",
    )


def pair_events(events: DataFrame) -> DataFrame:
    """Count START and COMPLETE events per run, check that there is exactly one of each, and compute the duration."""
    runs = (
        events.filter("run_id IS NOT NULL")
        .groupBy("run_id")
        .agg(
            *alias_columns(
                events="count(*)",
                starts="count_if(event_type = 'START')",
                completes="count_if(event_type = 'COMPLETE')",
                started_at="min(IF(event_type = 'START', event_time, NULL))",
                completed_at="max(IF(event_type = 'COMPLETE', event_time, NULL))",
            )
        )
    )
    return runs.selectExpr(
        "run_id",
        "starts",
        "completes",
        "events - starts - completes AS others",
        "starts = 1 AND completes = 1 AS paired",
        "started_at",
        "completed_at",
        f"{seconds_between('started_at', 'completed_at')} AS duration_seconds",
    )


def check_required_outputs(candidates: DataFrame, events: DataFrame) -> DataFrame:
    """For each candidate, list the required artifacts that no completed run recorded in its folder."""
    outputs = with_columns(
        filter_completed_events(events).selectExpr("inline(outputs)"),
        artifact="substring_index(name, '/', 1)",
        subfolder="substr(name, length(artifact) + 1)",
    )
    presence_flags = {
        f"has_{index}": f"bool_or(artifact = {text(name)})"
        for index, name in enumerate(REQUIRED_OUTPUTS)
    }
    recorded_outputs = (
        outputs.filter(f"artifact IN ({texts(REQUIRED_OUTPUTS)})")
        .groupBy(*alias_columns(folder_uri="namespace"), "subfolder")
        .agg(*alias_columns(**presence_flags))
    )
    missing_expr = all_matching_codes(
        {
            name: f"has_{index} IS NOT TRUE"
            for index, name in enumerate(REQUIRED_OUTPUTS)
        }
    )
    candidate_locations = with_columns(candidates, subfolder=subfolder(candidates))
    return lookup(
        candidate_locations,
        recorded_outputs,
        ["folder_uri", "subfolder"],
        "left",
        spread_by=["candidate_id"],
    ).selectExpr(
        "candidate_id",
        f"{missing_expr} AS missing_outputs",
        "missing_outputs = '' AS ok",
    )


def _build_flow_edges(flows: DataFrame) -> DataFrame:
    """Build edges from each of a flow's ``inputs`` to each of its ``outputs``.

    Flows with high fan-in and fan-out are routed through a junction node, with incoming edges of length 0
    and outgoing edges of length 1. This preserves distances while using m + n edges instead of m * n.
    """
    endpoints = flows.select(
        *alias_columns(
            tails=dataset_uris_expr("inputs"), heads=dataset_uris_expr("outputs")
        )
    )
    junction = "array(sha2(to_json(heads), 256))"
    direct_edges = named_struct(tails="tails", heads="heads", length="1")
    junction_edges = f"{named_struct(tails='tails', heads=junction, length='0')}, {named_struct(tails=junction, heads='heads', length='1')}"
    exceeds_fanout = (
        f"size(tails) > {_MAX_DIRECT_FANOUT} AND size(heads) > {_MAX_DIRECT_FANOUT}"
    )
    return (
        endpoints.selectExpr(
            f"inline(IF({exceeds_fanout}, array({junction_edges}), array({direct_edges})))"
        )
        .selectExpr("explode(tails) AS tail", "heads", "length")
        .selectExpr("tail", "explode(heads) AS head", "length")
        .filter("tail != head")
    )


def build_dataset_edges(events: DataFrame) -> DataFrame:
    """Build the lineage graph of completed runs as an edge list for ``graph.shortest_paths``."""
    return _build_flow_edges(filter_completed_events(events))


def find_reachable_datasets(
    origins: DataFrame, edges: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Run ``graph.shortest_paths`` and exclude junction nodes from the result."""
    return shortest_paths(origins, edges, nearest_only).filter(_IS_DATASET)


def find_upstream_sources(events: DataFrame) -> DataFrame:
    """Return each dataset's upstream root sources and the minimum number of hops (runs) from each."""
    edges = build_dataset_edges(events)
    sources = (
        edges.selectExpr("posexplode(array(tail, head)) AS (incoming, origin)")
        .groupBy("origin")
        .agg(*alias_columns(incoming="max(incoming)"))
        .filter("incoming = 0")
    )
    return (
        find_reachable_datasets(sources, edges)
        .filter("hops > 0")
        .selectExpr("node AS dataset_uri", "origin AS source_uri", "hops")
    )


def analyze_tamper_impact(
    manifests: DataFrame, candidates: DataFrame, inventory: DataFrame, events: DataFrame
) -> DataFrame:
    """Find sources in submitted batches that no longer match their manifest, along with all downstream datasets."""
    submitted_manifests = manifests.join(
        candidates.select("batch_id").distinct(), "batch_id", "left_semi"
    )
    suspect_sources = check_archived_sources(submitted_manifests, inventory).filter(
        "NOT intact AND object_uri IS NOT NULL"
    )
    affected_datasets = find_reachable_datasets(
        suspect_sources.selectExpr("object_uri AS origin"), build_dataset_edges(events)
    )
    in_use = inventory.filter("in_use").selectExpr("artifact_uri AS node", "in_use")
    return lookup(
        affected_datasets, in_use, ["node"], "left", spread_by=["origin"]
    ).selectExpr(
        "origin AS suspect_uri",
        "node AS dataset_uri",
        "hops",
        "in_use IS TRUE AS in_use",
    )


def find_restricted_exposure(restricted: DataFrame, events: DataFrame) -> DataFrame:
    """Find unlisted datasets downstream of a restricted ``location_uri``, each with its nearest restricted source.

    Curation removes restricted fields, so exposure does not propagate from its inputs to its curated output.
    """
    non_curated_outputs = (
        f"filter(outputs, dataset -> dataset.name != {text(CURATED_FILE.name)})"
    )
    flows = with_columns(
        filter_completed_events(events),
        outputs=f"IF(job_name = {text(CURATION_JOB)}, {non_curated_outputs}, outputs)",
    )
    origins = restricted.selectExpr("location_uri AS origin").filter(
        "origin IS NOT NULL"
    )
    exposed_datasets = find_reachable_datasets(
        origins, _build_flow_edges(flows), nearest_only=True
    ).filter("hops > 0")
    return exposed_datasets.selectExpr(
        "node AS dataset_uri", "origin AS restricted_uri", "hops"
    )


def reconcile_records(
    inventory: DataFrame, catalog: DataFrame, events: DataFrame
) -> DataFrame:
    """Report each URI's presence in the inventory, catalog and lineage, and flag digest or row count conflicts."""
    origins = ("inventory", "catalog", "lineage")
    outputs = filter_completed_events(events).selectExpr("inline(outputs)")
    metadata_records = union_by_name(
        [
            inventory.selectExpr(
                "artifact_uri AS uri", "'inventory' AS origin", "sha256"
            ),
            catalog.selectExpr(
                "location_uri AS uri",
                "'catalog' AS origin",
                "provenance.sha256",
                "row_count",
            ),
            outputs.selectExpr(
                "namespace || '/' || name AS uri",
                "'lineage' AS origin",
                "version AS sha256",
                "row_count",
            ),
        ]
    )
    uri_summary = (
        metadata_records.filter("uri IS NOT NULL")
        .groupBy("uri")
        .agg(
            *alias_columns(
                **{
                    f"in_{origin}": f"bool_or(origin = '{origin}')"
                    for origin in origins
                },
                digests="count(DISTINCT sha256)",
                row_counts="count(DISTINCT row_count)",
            )
        )
    )
    return with_columns(uri_summary, conflicting="digests > 1 OR row_counts > 1")
