"""Stage CSV and JSON Lines records as envelopes: raw string fields with source metadata."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.execution import lookup
from thermogate.functions.columns import (
    with_columns,
    alias_columns,
    union_by_name,
    texts,
)
from thermogate.functions.times import timestamp
from thermogate.functions.values import (
    parse_exact_hundredths,
    parse_finite_number,
    normalize_identifier,
)
from thermogate.operators.verification import (
    CSV_SOURCE,
    EXPECTED_KEYS,
    JSON_SOURCE,
    QA_FILE,
    REGISTRY_FILE,
    verify_measured_batches,
    select_raw_objects,
)
from thermogate.schemas import ENVELOPES, SOURCE_FIELDS, TABLES
from thermogate.sources.deliveries import Delivery
from thermogate.sources.records import (
    IS_JSON_LINES,
    split_csv_files,
    csv_records,
    json_records,
)
from thermogate.sources.storage import PersistFn

# Maps canonical field names to JSON Lines keys. The CSV source already uses the canonical names.
JSON_KEYS = {
    "record_id": "id",
    "sensor_id": "sensor",
    "event_time": "timestamp",
    "ingest_time": "arrived_at",
    "reading": "temperature",
    "unit": "temperature_unit",
    "operator_email": "operator",
}
SOURCE_FORMAT_EXPR = "IF(endswith(source_object, '.csv'), 'CSV', 'JSONL')"


def csv_observations(objects: DataFrame, *keep: str) -> DataFrame:
    """Parse the data records of all CSV source objects."""
    return csv_records(
        select_raw_objects(objects, CSV_SOURCE), list(SOURCE_FIELDS), keep
    )


def json_observations(objects: DataFrame, *keep: str) -> DataFrame:
    """Parse all JSON Lines source objects into records with canonical field names."""
    return json_records(select_raw_objects(objects, JSON_SOURCE), JSON_KEYS, keep)


def filter_accepted_objects(objects: DataFrame, batch_statuses: DataFrame) -> DataFrame:
    """Return the expected objects of batches marked VERIFIED in ``batch_statuses``."""
    verified_batches = batch_statuses.filter("status = 'VERIFIED'").select("batch_id")
    return select_raw_objects(objects, *EXPECTED_KEYS).join(
        verified_batches, "batch_id", "left_semi"
    )


def as_envelopes(
    csv_df: DataFrame, json_df: DataFrame, staged_at: datetime
) -> DataFrame:
    """Union CSV and JSON records into the envelope schema. Only JSON records can fail to parse."""
    records = union_by_name([with_columns(csv_df, parse_ok="true"), json_df])
    return with_columns(
        records, parse_ok="string(parse_ok)", staged_at=timestamp(staged_at)
    ).selectExpr(*ENVELOPES)


def build_envelopes(delivery: Delivery, staged_at: datetime) -> DataFrame:
    """Build one envelope per physical record in the delivered observation files."""
    csv_df = delivery.csv_records(CSV_SOURCE, list(SOURCE_FIELDS))
    return as_envelopes(
        csv_df, delivery.json_records(JSON_SOURCE, JSON_KEYS), staged_at
    )


def require_store_id(store_id: str | None) -> None:
    """Raise ``ValueError`` if ``store_id`` is missing or blank, since an inventory must identify its store."""
    if not (store_id and store_id.strip()):
        raise ValueError("an inventory must name its store: store_id is empty")


def input_inventory(
    accepted_objects: DataFrame, store_id: str, retrieved_at: datetime
) -> DataFrame:
    """Return the provenance, format, record count, size and digest of each measured, accepted object."""
    require_store_id(store_id)
    return accepted_objects.select(
        "object_uri",
        "batch_id",
        "object_key",
        *alias_columns(format=f"IF({IS_JSON_LINES}, 'JSONL', 'CSV')"),
        "records",
        "size_bytes",
        "sha256",
        *alias_columns(
            retrieved_at_utc=timestamp(retrieved_at),
            store_id=F.lit(store_id),
            bucket="regexp_extract(object_uri, '^[^:/]+://([^/]*)', 1)",
        ),
    )


def parse_qa_records(delivery: Delivery) -> DataFrame:
    """Parse all QA reference files. Empty cells become null; other unparseable values set ``value_ok`` to false."""
    records = delivery.csv_records(QA_FILE, ["record_id", "reference_c"])
    typed_records = with_columns(
        records.withColumnRenamed("reference_c", "cell"),
        record_id=normalize_identifier("record_id"),
        number=parse_finite_number("cell"),
        reference_c=parse_exact_hundredths("cell", "number"),
        value_ok="cell = '' OR reference_c IS NOT NULL",
    )
    return typed_records.select(
        "batch_id",
        "source_object",
        "source_row",
        "record_id",
        "reference_c",
        "value_ok",
        "cell",
    )


def with_file_validity(records: DataFrame, invalid_records: DataFrame) -> DataFrame:
    """Add ``file_ok`` to QA reference records. A single invalid value invalidates the whole file."""
    rejected_files = invalid_records.selectExpr(
        "source_object", "true AS refused"
    ).distinct()
    flagged_records = lookup(
        records, rejected_files, ["source_object"], "left", spread_by=["source_row"]
    )
    return with_columns(flagged_records, file_ok="refused IS NULL").drop("refused")


def parse_batch_registries(delivery: Delivery) -> DataFrame:
    """Parse the sensor registry included in each batch. Empty cells become null."""
    records = delivery.csv_records(REGISTRY_FILE, ["sensor_id", "site"])
    return records.selectExpr(
        "batch_id", "nullif(sensor_id, '') AS sensor_id", "nullif(site, '') AS site"
    )


def build_staged_tables(
    delivery: Delivery, staged_at: datetime
) -> dict[str, DataFrame]:
    """Build ``envelopes``, ``sensors`` and ``qa_reference`` from verified objects, excluding invalid QA files."""
    qa_records = parse_qa_records(delivery)
    valid_qa_records = with_file_validity(
        qa_records, qa_records.filter("NOT value_ok")
    ).filter("file_ok")
    return {
        "envelopes": build_envelopes(delivery, staged_at),
        "sensors": parse_batch_registries(delivery),
        "qa_reference": valid_qa_records.select(*TABLES["qa_reference"]),
    }


class BatchValidationResult(NamedTuple):
    """The ``status`` of every batch, plus the objects and QA reference records of the VERIFIED batches."""

    statuses: DataFrame
    measured: DataFrame
    delivery: Delivery
    qa_reference: DataFrame


def validate_batches(
    delivery: Delivery,
    measured_objects: DataFrame,
    manifests: DataFrame,
    keep: PersistFn,
) -> BatchValidationResult:
    """Validate each measured batch independently: it must match its manifest and have a valid QA reference file."""
    manifest_statuses = verify_measured_batches(measured_objects, manifests)
    qa_records = keep(parse_qa_records(delivery))
    qa_validity = qa_records.groupBy("batch_id").agg(
        *alias_columns(file_ok="bool_and(value_ok)")
    )
    status_expr = (
        "IF(status = 'VERIFIED' AND NOT file_ok, 'BAD_REFERENCE', status) AS status"
    )
    statuses = keep(
        manifest_statuses.join(qa_validity, "batch_id", "left").selectExpr(
            "batch_id", status_expr
        )
    )
    accepted_objects = filter_accepted_objects(measured_objects, statuses)
    valid_qa_records = qa_records.join(
        statuses.filter("status = 'VERIFIED'"), "batch_id", "left_semi"
    )
    return BatchValidationResult(
        statuses,
        accepted_objects,
        delivery.only(accepted_objects),
        valid_qa_records.select(*TABLES["qa_reference"]),
    )


def detect_schema_drift(objects: DataFrame) -> DataFrame:
    """Report UNEXPECTED and MISSING fields per source file, with the number of records affected by each."""
    csv_fields = split_csv_files(select_raw_objects(objects, CSV_SOURCE)).selectExpr(
        "object_uri AS source_object",
        "header AS names",
        f"array({texts(SOURCE_FIELDS)}) AS expected",
        "size(records) AS affected",
    )
    json_fields = json_observations(objects).selectExpr(
        "source_object",
        "IF(parse_ok, json_object_keys(raw_payload), NULL) AS names",
        f"array({texts(JSON_KEYS.values())}) AS expected",
        "1 AS affected",
    )
    drifted_fields = union_by_name([csv_fields, json_fields]).selectExpr(
        "*",
        "explode(concat(array_except(names, expected), array_except(expected, names))) AS field_name",
    )
    return (
        with_columns(
            drifted_fields,
            drift="IF(array_contains(expected, field_name), 'MISSING', 'UNEXPECTED')",
        )
        .groupBy("source_object", "field_name", "drift")
        .agg(*alias_columns(records="sum(affected)"))
        .filter("records > 0")
    )
