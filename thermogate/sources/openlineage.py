"""Convert lineage logs to and from the OpenLineage format for exchange with other tools."""

from pyspark.sql import DataFrame, SparkSession

from thermogate.functions.columns import alias_columns, named_struct, text
from thermogate.functions.times import as_utc
from thermogate.sources.formats import read_lines

LOG_FILE = "lineage_events.jsonl"

_SCHEMA_URL = "https://openlineage.io/spec/1-0-5/OpenLineage.json#/definitions/RunEvent"
_JOB_NAMESPACE = "thermogate"
_EVENT_SCHEMA = """
    eventType string, eventTime string, producer string,
    run struct<runId: string>,
    job struct<name: string>,
    inputs array<struct<namespace: string, name: string>>,
    outputs array<struct<
        namespace: string,
        name: string,
        facets: struct<version: struct<datasetVersion: string, version: string>, stats: struct<rowCount: bigint>>,
        outputFacets: struct<outputStatistics: struct<rowCount: bigint>>
    >>"""


def read_lines_and_events(spark: SparkSession, path: str) -> DataFrame:
    """Read events like ``read_events``, keeping each raw ``log_line``. A malformed line raises an error."""
    output_struct = named_struct(
        namespace="made.namespace",
        name="made.name",
        row_count="coalesce(made.outputFacets.outputStatistics.rowCount, made.facets.stats.rowCount)",
        version="coalesce(made.facets.version.datasetVersion, made.facets.version.version)",
    )
    event_expr = f"from_json(value, {text(_EVENT_SCHEMA)}, map('mode', 'FAILFAST'))"
    lines = (
        read_lines(spark, path)
        .filter("trim(value) != ''")
        .selectExpr("value", f"{event_expr} AS event")
    )
    return lines.select("value", "event.*").selectExpr(
        "run.runId AS run_id",
        "eventType AS event_type",
        f"{as_utc('try_cast(eventTime AS TIMESTAMP_LTZ)')} AS event_time",
        "job.name AS job_name",
        "inputs",
        f"transform(outputs, made -> {output_struct}) AS outputs",
        "producer",
        "value AS log_line",
    )


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines log as ``lineage_events`` rows. Row counts and versions may use standard or short facet names."""
    return read_lines_and_events(spark, path).drop("log_line")


def to_run_events(events: DataFrame) -> DataFrame:
    """Convert ``lineage_events`` rows to OpenLineage run events, ready to be written as JSON Lines.

    Arrays are never null and contain no nulls. Row counts and versions use both the standard and short facet names.
    """
    stats_struct = named_struct(rowCount="made.row_count")
    output_struct = named_struct(
        namespace="made.namespace",
        name="made.name",
        facets=named_struct(
            version=named_struct(datasetVersion="made.version", version="made.version"),
            stats=stats_struct,
        ),
        outputFacets=named_struct(outputStatistics=stats_struct),
    )
    return events.select(
        *alias_columns(
            eventType="event_type",
            eventTime="replace(string(event_time), ' ', 'T') || 'Z'",
            run=named_struct(runId="run_id"),
            job=named_struct(namespace=text(_JOB_NAMESPACE), name="job_name"),
            inputs="coalesce(array_compact(inputs), array())",
            outputs=f"coalesce(transform(array_compact(outputs), made -> {output_struct}), array())",
            producer="producer",
            schemaURL=text(_SCHEMA_URL),
        )
    )


def flatten_event_log(events: DataFrame) -> DataFrame:
    """Flatten ``read_lines_and_events`` output to one row per event (with its line) and one per dataset (with its position)."""

    def build_entry(
        role: str,
        position="int(NULL)",
        namespace="string(NULL)",
        name="string(NULL)",
        **overrides: str,
    ) -> str:
        defaults = {
            "row_count": "bigint(NULL)",
            "version": "string(NULL)",
            "log_line": "string(NULL)",
        }
        return named_struct(
            role=text(role),
            position=position,
            namespace=namespace,
            dataset_name=name,
            **defaults | overrides,
        )

    dataset_fields = ("at + 1", "dataset.namespace", "dataset.name")
    output_entry = build_entry(
        "output",
        *dataset_fields,
        row_count="dataset.row_count",
        version="dataset.version",
    )
    entry_arrays = (
        f"array({build_entry('event', log_line='log_line')})",
        f"transform(inputs, (dataset, at) -> {build_entry('input', *dataset_fields)})",
        f"transform(outputs, (dataset, at) -> {output_entry})",
    )
    explode_expr = f"inline(flatten(array_compact(array({', '.join(entry_arrays)}))))"
    return events.selectExpr(
        "run_id", "event_type", "event_time", "job_name", "producer", explode_expr
    )
