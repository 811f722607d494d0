"""Explicit schemas, each a mapping from column name to Spark SQL type. Schema inference is never used."""

Schema = dict[str, str]


def ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _string_fields(*names: str) -> Schema:
    return dict.fromkeys(names, "string")


SOURCE_FIELDS = _string_fields(
    "record_id",
    "sensor_id",
    "event_time",
    "ingest_time",
    "reading",
    "unit",
    "operator_email",
)
PHYSICAL_KEY = {"source_object": "string", "source_row": "bigint"}
PROVENANCE = {**PHYSICAL_KEY, "source_sha256": "string"}
WINNER_PROVENANCE = {
    f"winner_{name}": data_type for name, data_type in PROVENANCE.items()
}

STAGED_RECORD = {
    **SOURCE_FIELDS,
    **PROVENANCE,
    **_string_fields("parse_ok", "raw_payload"),
}
ENVELOPES = {**STAGED_RECORD, "batch_id": "bigint", "staged_at": "timestamp_ntz"}

# Column allowlist: a release must have exactly these columns, in this order.
CURATED = {
    **_string_fields("record_id", "sensor_id", "site"),
    "event_time_utc": "timestamp_ntz",
    "ingest_time_utc": "timestamp_ntz",
    "temperature_c": "decimal(8,2)",
    "is_late": "boolean",
    **PROVENANCE,
}
# Columns that must never be exposed to analysts.
RESTRICTED_COLUMNS = ("operator_email", "raw_payload", "operator", "reading")

QUARANTINE = {
    **PROVENANCE,
    **SOURCE_FIELDS,
    **_string_fields("raw_payload", "primary_reason", "all_reasons"),
}
DUPLICATES = {
    **PROVENANCE,
    **SOURCE_FIELDS,
    **WINNER_PROVENANCE,
    **_string_fields("reason", "raw_payload"),
}

CATALOG_ENTRY = {
    **_string_fields(
        "dataset_id",
        "title",
        "purpose",
        "owner_name",
        "steward",
        "classification",
        "allowed_use",
    ),
    **_string_fields("location_uri", "schema_version", "as_of"),
    "row_count": "bigint",
    "column_list": "array<struct<name:string,type:string,meaning:string,unit:string,nullable:boolean>>",
    **_string_fields(
        "input_manifest_sha256", "contract_sha256", "code_sha256", "quality_report"
    ),
    "retention": "struct<policy:string,ttl_days:bigint>",
    "provenance": "struct<sha256:string,bytes:bigint>",
}

LINEAGE_EVENTS = {
    **_string_fields("run_id", "event_type"),
    "event_time": "timestamp_ntz",
    "job_name": "string",
    "inputs": "array<struct<namespace:string,name:string>>",
    "outputs": "array<struct<namespace:string,name:string,row_count:bigint,version:string>>",
    "producer": "string",
}

TABLES: dict[str, Schema] = {
    "envelopes": ENVELOPES,
    "sensors": _string_fields("sensor_id", "site"),
    "sensor_registrations": {
        "registration_id": "bigint",
        **_string_fields("sensor_id", "site"),
        "registered_at": "timestamp_ntz",
    },
    "qa_reference": {
        "record_id": "string",
        "reference_c": "decimal(8,2)",
        "batch_id": "bigint",
    },
    "store_objects": {
        **_string_fields("object_uri", "area"),
        "batch_id": "bigint",
        "object_key": "string",
        "content_bytes": "binary",
        "stored_at": "timestamp_ntz",
    },
    "trusted_manifests": {
        "batch_id": "bigint",
        **_string_fields("folder_uri", "as_of"),
        "objects": "array<struct<key:string,bytes:bigint,records:bigint,sha256:string>>",
    },
    "data_contracts": {
        "contract_id": "bigint",
        **_string_fields("contract_json", "sha256"),
    },
    "candidate_manifests": {
        "candidate_id": "bigint",
        "batch_id": "bigint",
        "folder_uri": "string",
        "created_at": "timestamp_ntz",
        **_string_fields("content_sha256", "contract_sha256", "code_sha256"),
        "artifacts": (
            "array<struct<name:string,format:string,records:bigint,bytes:bigint,sha256:string,classification:string>>"
        ),
        "reconciliation": "struct<n_raw:bigint,n_curated:bigint,n_quarantine:bigint,n_duplicates:bigint>",
        **_string_fields("publication_status", "acceptance_status", "retention_mode"),
    },
    "candidate_rows": {"candidate_id": "bigint", **CURATED},
    "owner_reviews": {
        "review_id": "bigint",
        "candidate_sha256": "string",
        "row_count": "bigint",
        "reviewer": "string",
        "reviewed_at": "timestamp_ntz",
        "decision": "string",
        "release_authorized": "boolean",
        "reason": "string",
    },
    "catalog_entries": {"candidate_id": "bigint", **CATALOG_ENTRY},
    "lineage_events": LINEAGE_EVENTS,
    "artifact_inventory": {
        **_string_fields("artifact_uri", "data_class"),
        "size_bytes": "bigint",
        "sha256": "string",
        "clock_at": "timestamp_ntz",
        "hold_reason": "string",
        "in_use": "boolean",
    },
}
