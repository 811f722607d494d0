"""Export a release candidate: the three curation outputs and their manifest."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.execution import concurrently
from thermogate.functions.columns import with_columns, alias_columns, union_by_name
from thermogate.functions.times import iso_utc, utc_now
from thermogate.operators import checks
from thermogate.operators.curation import CurationOutputs, curate
from thermogate.operators.digests import (
    EMPTY_SHA256,
    code_sha256,
    part_files,
    summarize_files,
)
from thermogate.schemas import PHYSICAL_KEY
from thermogate.sources.formats import (
    build_empty_file,
    in_order,
    write_csv,
    write_json,
    write_table,
)
from thermogate.sources.raw_files import write_files
from thermogate.sources.small_files import (
    hash_parts,
    is_mounted,
    write_csvs,
    write_tables,
)
from thermogate.sources.storage import scratch, write_document

UNPUBLISHED = "LOCAL_CANDIDATE_NOT_PUBLISHED"
PART_LIST_FILE = "parts.json"


@dataclass(frozen=True)
class Artifact:
    """An output file's name, format, access classification, sort order, catalog ID and reconciliation count column."""

    name: str
    format: str
    classification: str
    order: tuple[str, ...]
    dataset_id: str
    count: str

    def write(
        self, rows: DataFrame, folder: str, scope: Sequence[str] = ()
    ) -> DataFrame:
        """Write the sorted rows, partitioned by ``scope``, and return a DataFrame over the written files.

        When partitioning by batch, read the result only once and persist it; see ``write_tables``.
        """
        sorted_rows = in_order(rows, self.order, scope)
        path = f"{folder}/{self.name}"
        if tuple(scope) == ("batch_id",):
            return (write_tables if self.format == "parquet" else write_csvs)(
                sorted_rows, path, "batch_id", read_once=True
            )
        return (write_table if self.format == "parquet" else write_csv)(
            sorted_rows, path, scope
        )


CURATED_FILE = Artifact(
    "curated.parquet",
    "parquet",
    "analyst-release",
    ("record_id",),
    "curated_candidate",
    "n_curated",
)
QUARANTINE_FILE = Artifact(
    "quarantine.csv",
    "csv",
    "restricted-staging",
    (*PHYSICAL_KEY,),
    "quarantine",
    "n_quarantine",
)
DUPLICATES_FILE = Artifact(
    "duplicates.csv",
    "csv",
    "restricted-staging",
    (*PHYSICAL_KEY,),
    "duplicates",
    "n_duplicates",
)
ARTIFACTS = (CURATED_FILE, QUARANTINE_FILE, DUPLICATES_FILE)


def subfolder(candidates: DataFrame) -> str:
    """Return the SQL expression for the path suffix after ``folder_uri/name``, empty unless candidates share a folder."""
    return "subfolder" if "subfolder" in candidates.columns else "''"


@dataclass(frozen=True)
class Candidate:
    """An exported candidate's outputs, read back from storage, and its manifest."""

    outputs: CurationOutputs
    manifest: dict

    def require_conserved(self) -> "Candidate":
        """Raise unless every envelope is in exactly one output."""
        if self.manifest["reconciliation"]["status"] != "CONSERVED":
            raise RuntimeError(
                f"the outputs do not account for the envelopes: {self.manifest['reconciliation']}"
            )
        return self


def write_artifacts(
    outputs: CurationOutputs, folder: str, scope: Sequence[str] = ()
) -> CurationOutputs:
    """Write the three outputs to ``folder`` and read them back. Curate them with ``keep`` from ``scratch`` first."""
    write_tasks = (
        partial(artifact.write, rows, folder, scope)
        for artifact, rows in zip(ARTIFACTS, outputs)
    )
    return CurationOutputs(*concurrently(outputs.curated.sparkSession, *write_tasks))


def write_outputs(
    envelopes: DataFrame,
    sensors: DataFrame,
    folder: str,
    contract: Contract = DEFAULT_CONTRACT,
) -> CurationOutputs:
    """Curate the envelopes and write the outputs with ``write_artifacts``."""
    with scratch(envelopes.sparkSession) as keep:
        return write_artifacts(curate(envelopes, sensors, contract, keep=keep), folder)


def list_artifact_parts(
    spark: SparkSession, folder: str, per_batch: bool = False
) -> DataFrame:
    """List the artifacts' ``part_files`` with the artifact ``name`` and, if ``per_batch`` is set, the ``batch_id``."""
    list_parts = hash_parts if per_batch and is_mounted(spark, folder) else part_files
    files = list_parts(spark, *(f"{folder}/{artifact.name}" for artifact in ARTIFACTS))
    if not per_batch:
        return with_columns(files, name="split_part(path, '/', -2)").drop("path")
    batch_id_expr = "bigint(split_part(split_part(path, '/', -2), '=', 2))"
    return with_columns(
        files, name="split_part(path, '/', -3)", batch_id=batch_id_expr
    ).drop("path")


def measure_artifacts(
    spark: SparkSession, folder: str, per_batch: bool = False
) -> DataFrame:
    """Write the part file list to ``parts.json`` and aggregate it into ``bytes`` and ``sha256`` per artifact."""
    parts = write_json(
        list_artifact_parts(spark, folder, per_batch=per_batch),
        f"{folder}/{PART_LIST_FILE}",
    )
    return summarize_files(parts, ["batch_id", "name"] if per_batch else ["name"])


def write_empty_artifacts(
    batches: DataFrame, outputs: CurationOutputs, folder: str
) -> None:
    """Write a placeholder file for each empty batch partition so that every batch has all its artifacts."""
    placeholders = (
        batches.join(
            rows.select("batch_id").distinct(), "batch_id", "left_anti"
        ).select(
            F.format_string(
                f"{artifact.name}/batch_id=%d/part-empty.{artifact.format}", "batch_id"
            ).alias("path"),
            F.lit(
                build_empty_file(rows.drop("batch_id").schema, artifact.format)
            ).alias("content"),
        )
        for artifact, rows in zip(ARTIFACTS, outputs)
    )
    write_files(union_by_name(placeholders), folder)


def _reconcile(conservation_counts: DataFrame) -> dict:
    sum_exprs = {
        name: f"coalesce(sum({name}), 0L)"
        for name in checks.COUNT_COLUMNS + checks.VIOLATION_COLUMNS
    }
    totals = conservation_counts.agg(*alias_columns(**sum_exprs)).first().asDict()
    output_count = sum(totals[artifact.count] for artifact in ARTIFACTS)
    is_conserved = totals["n_raw"] == output_count and not any(
        totals[name] for name in checks.VIOLATION_COLUMNS
    )
    return {
        **totals,
        "sum_outputs": output_count,
        "conservation_delta": totals["n_raw"] - output_count,
        "status": "CONSERVED" if is_conserved else "MISMATCH",
    }


def export_candidate(
    envelopes: DataFrame,
    sensors: DataFrame,
    folder: str,
    contract: Contract = DEFAULT_CONTRACT,
) -> Candidate:
    """Write the artifacts, reconcile them against the input envelopes, and write the manifest last."""
    spark = envelopes.sparkSession
    outputs = write_outputs(envelopes, sensors, folder, contract)
    conservation_counts, artifact_stats = concurrently(
        spark,
        lambda: write_table(
            checks.reconcile_outputs(envelopes, outputs),
            f"{folder}/conservation.parquet",
        ),
        lambda: {
            row.name: row.asDict() for row in measure_artifacts(spark, folder).collect()
        },
    )
    reconciliation = _reconcile(conservation_counts)
    manifest = {
        "created_at": iso_utc(utc_now()),
        "contract_sha256": contract.sha256,
        "code_sha256": code_sha256(),
        "publication_status": UNPUBLISHED,
        "artifacts": [
            {
                "name": artifact.name,
                "format": artifact.format,
                "classification": artifact.classification,
                "records": reconciliation[artifact.count],
                **artifact_stats.get(
                    artifact.name, {"bytes": 0, "sha256": EMPTY_SHA256}
                ),
            }
            for artifact in ARTIFACTS
        ],
        "parts": PART_LIST_FILE,
        "reconciliation": reconciliation,
    }
    write_document(spark, f"{folder}/reconciliation.json", reconciliation)
    write_document(spark, f"{folder}/candidate_manifest.json", manifest)
    return Candidate(outputs, manifest)
