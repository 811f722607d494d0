"""Build manifests, catalog entries and lineage events for multiple batches curated in one run.

Each batch yields one candidate, which uses the batch's id. Its partition of an artifact is stored
in ``<artifact>/batch_id=<id>`` under the run's folder. Each batch's curation has its own ``run_id``
so that START and COMPLETE events can be paired; ``parent_run_id`` identifies the overall run.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermogate.contract import Contract
from thermogate.functions.columns import (
    with_columns,
    alias_columns,
    named_struct,
    union_by_name,
    text,
)
from thermogate.functions.run_ids import child_run_id
from thermogate.functions.times import timestamp, utc_now
from thermogate.operators import checks, lineage
from thermogate.operators.descriptions import Ownership, catalog_entries
from thermogate.operators.digests import code_sha256
from thermogate.operators.export import ARTIFACTS, CURATED_FILE, UNPUBLISHED
from thermogate.operators.metrics import join_counts
from thermogate.operators.retention import DRY_RUN
from thermogate.operators.verification import (
    CSV_SOURCE,
    JSON_SOURCE,
    QA_FILE,
    REGISTRY_FILE,
)
from thermogate.schemas import TABLES

# Maps each input object to its catalog dataset id.
INPUT_DATASETS = {
    CSV_SOURCE: "source_a",
    JSON_SOURCE: "source_b",
    QA_FILE: "qa_sample",
    REGISTRY_FILE: "registry",
}
MANIFEST_SCHEMA = TABLES["candidate_manifests"] | dict.fromkeys(
    ("subfolder", "run_id", "parent_run_id"), "string"
)

_SUBFOLDER_EXPR = "concat('/batch_id=', batch_id)"
_PARTITION_PATH_EXPR = "file.name || subfolder"


def with_run_ids(df: DataFrame, parent_run_id: str) -> DataFrame:
    """Add ``run_id`` and ``parent_run_id``, which link each candidate's metrics, manifest and lineage."""
    return with_columns(
        df,
        run_id=child_run_id(parent_run_id, "candidate_id"),
        parent_run_id=text(parent_run_id),
    )


def candidate_manifests(
    candidates: DataFrame,
    reconciliation: DataFrame,
    files: DataFrame,
    acceptance_results: DataFrame,
    folder: str,
    contract: Contract,
) -> DataFrame:
    """Build one manifest per candidate from its content ``digest``, file sizes and checksums, and check results.

    Evaluating the manifest of a batch that fails reconciliation raises an error.
    """
    file_stats = files.groupBy("batch_id").agg(
        *alias_columns(
            **{
                artifact.dataset_id: f"max(IF(name = {text(artifact.name)}, struct(bytes, sha256), NULL))"
                for artifact in ARTIFACTS
            }
        )
    )
    batch_acceptance = acceptance_results.groupBy("batch_id").agg(
        *alias_columns(accepted="bool_and(status = 'PASS')")
    )
    candidate_stats = join_counts(
        candidates, ["batch_id"], reconciliation.drop("status")
    )
    candidate_stats = candidate_stats.join(file_stats, "batch_id", "left").join(
        batch_acceptance, "batch_id", "left"
    )
    artifact_structs = (
        named_struct(
            name=text(artifact.name),
            format=text(artifact.format),
            records=artifact.count,
            bytes=f"{artifact.dataset_id}.bytes",
            sha256=f"{artifact.dataset_id}.sha256",
            classification=text(artifact.classification),
        )
        for artifact in ARTIFACTS
    )
    error_expr = "raise_error(concat('the outputs do not account for the envelopes of batch ', batch_id))"
    return candidate_stats.select(
        "candidate_id",
        "batch_id",
        *alias_columns(
            folder_uri=F.lit(folder),
            created_at=timestamp(utc_now()),
            content_sha256="digest",
            contract_sha256=text(contract.sha256),
            code_sha256=text(code_sha256()),
            artifacts=f"array({', '.join(artifact_structs)})",
            reconciliation=f"IF({' + '.join(checks.VIOLATION_COLUMNS)} = 0, struct({', '.join(checks.COUNT_COLUMNS)}), {error_expr})",
            publication_status=text(UNPUBLISHED),
            acceptance_status="IF(accepted, 'ALL_PASS', 'FAIL')",
            retention_mode=text(DRY_RUN),
            subfolder=_SUBFOLDER_EXPR,
        ),
    )


def with_sources(manifests: DataFrame, trusted_manifests: DataFrame) -> DataFrame:
    """Add the verified source ``objects`` and their ``source_folder`` to each candidate's manifest."""
    return manifests.join(
        trusted_manifests.selectExpr(
            "batch_id", "folder_uri AS source_folder", "objects"
        ),
        "batch_id",
    )


def build_catalog_entries(
    runs: DataFrame,
    schemas: Mapping[str, StructType],
    contract: Contract,
    ownership: Ownership,
) -> DataFrame:
    """Build seven catalog entries for each row of ``with_sources``."""
    dataset_ids = INPUT_DATASETS | {
        artifact.name: artifact.dataset_id for artifact in ARTIFACTS
    }
    id_map_expr = (
        "map("
        + ", ".join(
            f"{text(name)}, {text(dataset_id)}"
            for name, dataset_id in dataset_ids.items()
        )
        + ")"
    )
    file_stat_exprs = {
        "row_count": "file.records",
        "sha256": "file.sha256",
        "bytes": "file.bytes",
    }
    input_struct = named_struct(
        dataset_id=f"{id_map_expr}[file.key]",
        location_uri="source_folder || '/' || file.key",
        **file_stat_exprs,
    )
    output_struct = named_struct(
        dataset_id=f"{id_map_expr}[file.name]",
        location_uri=f"folder_uri || '/' || {_PARTITION_PATH_EXPR}",
        **file_stat_exprs,
    )
    dataset_metadata = runs.selectExpr(
        "candidate_id",
        "sha2(to_json(objects), 256) AS input_manifest_sha256",
        "folder_uri || '/metrics.json' AS quality_report",
        f"inline(concat(transform(objects, file -> {input_struct}), transform(artifacts, file -> {output_struct})))",
    )
    return catalog_entries(dataset_metadata, schemas, contract, ownership)


def lineage_events(
    runs: DataFrame, started_at: datetime, parent_run_id: str
) -> DataFrame:
    """Build a START and a COMPLETE event for each row of ``with_sources``."""
    inputs_expr = f"transform(objects, file -> {named_struct(namespace='source_folder', name='file.key')})"

    def build_events(
        event_type: str, event_time: datetime, row_count: str, version: str
    ) -> DataFrame:
        output_struct = named_struct(
            namespace="folder_uri",
            name=_PARTITION_PATH_EXPR,
            row_count=row_count,
            version=version,
        )
        datasets = with_columns(
            runs,
            inputs=inputs_expr,
            outputs=f"transform(artifacts, file -> {output_struct})",
        )
        return lineage.as_events(datasets, event_type, F.col("run_id"), event_time)

    start_events = build_events("START", started_at, "bigint(NULL)", "string(NULL)")
    complete_events = build_events("COMPLETE", utc_now(), "file.records", "file.sha256")
    return with_columns(
        union_by_name([start_events, complete_events]),
        parent_run_id=text(parent_run_id),
    )


def inventory(
    sources: DataFrame, artifacts_by_folder: Mapping[str, DataFrame]
) -> DataFrame:
    """Combine the file metadata of source objects and of each run folder's artifacts into ``artifact_inventory``."""
    data_class_expr = f"IF(name = {text(CURATED_FILE.name)}, 'curated_candidate', 'quarantine_and_duplicates')"
    outputs = (
        with_columns(
            files,
            artifact_uri=f"concat({text(folder)}, '/', name, {_SUBFOLDER_EXPR})",
            data_class=data_class_expr,
        )
        for folder, files in artifacts_by_folder.items()
    )
    inputs = with_columns(
        sources,
        artifact_uri="object_uri",
        data_class="'raw_source'",
        bytes="size_bytes",
    )
    all_files = with_columns(
        union_by_name([inputs, *outputs]),
        size_bytes="bytes",
        clock_at=timestamp(utc_now()),
    )
    return with_columns(all_files, hold_reason="string(NULL)", in_use="false").select(
        *TABLES["artifact_inventory"]
    )
