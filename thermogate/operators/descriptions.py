"""Catalog entries for the seven datasets of a curation run."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermogate.contract import Contract
from thermogate.functions.columns import with_columns
from thermogate.functions.times import iso_utc
from thermogate.operators.catalog import validate_entries
from thermogate.operators.digests import code_sha256
from thermogate.operators.export import CURATED_FILE, DUPLICATES_FILE, QUARANTINE_FILE
from thermogate.operators.retention import TTL_DAYS
from thermogate.schemas import CATALOG_ENTRY
from thermogate.sources.tables import create_local_table


@dataclass(frozen=True)
class Ownership:
    """The data owner and steward responsible for a run's datasets."""

    owner_name: str = "telemetry data owner"
    steward: str = "telemetry data steward"


@dataclass(frozen=True)
class DatasetMetadata:
    """Descriptive and governance metadata that cannot be derived from a dataset's rows."""

    title: str
    purpose: str
    classification: str
    allowed_use: str
    data_class: str


DATASETS = {
    "source_a": DatasetMetadata(
        "Observations delivered as CSV",
        "Input to curation",
        "restricted-raw",
        "Curation and investigation",
        "raw_source",
    ),
    "source_b": DatasetMetadata(
        "Observations delivered as JSON Lines",
        "Input to curation",
        "restricted-raw",
        "Curation and investigation",
        "raw_source",
    ),
    "qa_sample": DatasetMetadata(
        "Reference measurements",
        "Independent check of curated temperatures",
        "internal",
        "Evaluation only, never repair",
        "raw_source",
    ),
    "registry": DatasetMetadata(
        "Sensor registry",
        "Known sensors and their sites",
        "internal",
        "Curation and analysis",
        "raw_source",
    ),
    CURATED_FILE.dataset_id: DatasetMetadata(
        "Curated observations",
        "One valid Celsius observation per record id",
        CURATED_FILE.classification,
        "Analysis, once published",
        "curated_candidate",
    ),
    QUARANTINE_FILE.dataset_id: DatasetMetadata(
        "Quarantine",
        "Rejected records with their reasons",
        QUARANTINE_FILE.classification,
        "Investigation of defects",
        "quarantine_and_duplicates",
    ),
    DUPLICATES_FILE.dataset_id: DatasetMetadata(
        "Duplicate ledger",
        "Superseded versions with their winners",
        DUPLICATES_FILE.classification,
        "Audit of deduplication",
        "quarantine_and_duplicates",
    ),
}

COLUMN_DESCRIPTIONS = {
    "record_id": "Business key of the observation",
    "sensor_id": "Sensor that took the reading",
    "site": "Where the sensor is installed",
    "event_time": "Time of the reading, as delivered",
    "ingest_time": "Time of arrival, as delivered",
    "reading": "Temperature, as delivered",
    "unit": "Unit of the reading",
    "operator_email": "Contact address of the operator; restricted",
    "reference_c": "Independently measured temperature",
    "event_time_utc": "Time of the reading",
    "ingest_time_utc": "Time of arrival",
    "temperature_c": "Temperature, rounded to two places",
    "is_late": "Whether the arrival lagged by more than the contract allows",
    "source_object": "URI of the delivered file",
    "source_row": "Position of the record in that file, from 1",
    "source_sha256": "Digest of that file",
    "raw_payload": "The record as delivered; restricted",
    "primary_reason": "First rule that the record fails",
    "all_reasons": "All rules that the record fails",
    "winner_source_object": "File of the version that won",
    "winner_source_row": "Position of the version that won",
    "winner_source_sha256": "Digest of the winner's file",
    "reason": "Why the version was set aside",
}
COLUMN_UNITS = {
    "reference_c": "°C",
    "temperature_c": "°C",
    "event_time_utc": "UTC",
    "ingest_time_utc": "UTC",
}

_MEASURED_FIELDS = (
    "location_uri",
    "row_count",
    "input_manifest_sha256",
    "quality_report",
    "provenance",
)


def _build_description(
    dataset_id: str, schema: StructType, contract: Contract, ownership: Ownership
) -> dict:
    metadata = DATASETS[dataset_id]
    columns = [
        {
            "name": field.name,
            "type": field.dataType.simpleString(),
            "meaning": COLUMN_DESCRIPTIONS.get(field.name),
            "unit": COLUMN_UNITS.get(field.name),
            "nullable": field.nullable,
        }
        for field in schema
    ]
    return {
        "dataset_id": dataset_id,
        **asdict(metadata),
        **asdict(ownership),
        "schema_version": contract.schema_version,
        "as_of": iso_utc(contract.as_of),
        "column_list": columns,
        "contract_sha256": contract.sha256,
        "code_sha256": code_sha256(),
        "retention": {
            "policy": metadata.data_class,
            "ttl_days": TTL_DAYS[metadata.data_class],
        },
    }


def catalog_entries(
    dataset_stats: DataFrame,
    schemas: Mapping[str, StructType],
    contract: Contract,
    ownership: Ownership,
) -> DataFrame:
    """Build catalog entries from dataset statistics and metadata. An invalid entry raises an error when evaluated.

    ``dataset_stats`` must contain ``dataset_id``, ``location_uri``, ``row_count``, ``sha256``, ``bytes``,
    ``input_manifest_sha256`` and ``quality_report``. Any extra columns are passed through as the leading columns.
    """
    descriptions = create_local_table(
        dataset_stats.sparkSession,
        [
            _build_description(dataset_id, schemas[dataset_id], contract, ownership)
            for dataset_id in DATASETS
        ],
        {
            name: dtype
            for name, dtype in CATALOG_ENTRY.items()
            if name not in _MEASURED_FIELDS
        },
    )
    stats = with_columns(dataset_stats, provenance="struct(sha256, bytes)").drop(
        "sha256", "bytes"
    )
    # Safe to broadcast: there is one description per DATASETS entry, regardless of the number of runs.
    validated = validate_entries(stats.join(F.broadcast(descriptions), "dataset_id"))
    error_expr = (
        "raise_error(concat('invalid catalog entry ', dataset_id, ': ', failed_fields))"
    )
    extra_columns = [name for name in stats.columns if name not in CATALOG_ENTRY]
    return with_columns(
        validated, dataset_id=f"IF(valid, dataset_id, {error_expr})"
    ).selectExpr(*extra_columns, *CATALOG_ENTRY)
