"""Dirty and empty variants of the test tables. The defects are synthetic and respect the tables' constraints."""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from thermogate.schemas import TABLES

NON_NULLABLE_COLUMNS = {
    "envelopes": {
        "batch_id",
        "source_object",
        "source_row",
        "source_sha256",
        "staged_at",
    },
    "qa_reference": {"batch_id"},
    "store_objects": set(TABLES["store_objects"]),
    "trusted_manifests": {"batch_id", "folder_uri"},
    "data_contracts": {"contract_id", "contract_json"},
    "candidate_manifests": {"batch_id", "candidate_id", "created_at", "folder_uri"},
    "candidate_rows": {"candidate_id"},
    "owner_reviews": {"review_id"},
    "catalog_entries": {"candidate_id"},
    "artifact_inventory": {"artifact_uri"},
}
TABLES_ALLOWING_DUPLICATES = {
    "sensors",
    "qa_reference",
    "candidate_rows",
    "owner_reviews",
    "catalog_entries",
    "lineage_events",
}


def _inject_nulls(value, rng):
    """Return the value with random nulls at every nesting level and occasional duplicate list items."""
    if rng.random() < 0.04:
        return None
    if isinstance(value, list):
        items = [_inject_nulls(item, rng) for item in value]
        return items + items[:1] if rng.random() < 0.1 else items
    if isinstance(value, dict):
        return {key: _inject_nulls(item, rng) for key, item in value.items()}
    return value


def _inject_dirty_rows(table_name, rows, rng):
    for row in rows:
        # Leave half of the candidates and batches unchanged so that some still pass every check.
        if row.get("candidate_id", row.get("batch_id", rng.randrange(16))) % 20 < 10:
            yield row
            continue
        non_nullable = NON_NULLABLE_COLUMNS.get(table_name, ())
        row = {
            column: value if column in non_nullable else _inject_nulls(value, rng)
            for column, value in row.items()
        }
        if table_name == "envelopes" and rng.random() < 0.5:
            row["record_id"] = rng.choice(["R000000", " r000000"])
        if table_name == "candidate_rows" and rng.random() < 0.01:
            # A timestamp with fractional seconds that falls in New York's daylight saving time gap.
            row["event_time_utc"] = datetime(2025, 3, 9, 2, 30, 0, 500_000)
        yield row
        if table_name in TABLES_ALLOWING_DUPLICATES and rng.random() < 0.05:
            yield row


def write_dirty_tables(data_dir, out_dir):
    rng = random.Random(11)
    for name in TABLES:
        original = pq.read_table(f"{data_dir}/{name}.parquet")
        rows = list(_inject_dirty_rows(name, original.to_pylist(), rng))
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), out_dir / f"{name}.parquet"
        )
    return str(out_dir)


def write_empty_tables(data_dir, out_dir):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{data_dir}/{name}.parquet").empty_table(),
            out_dir / f"{name}.parquet",
        )
    return str(out_dir)
