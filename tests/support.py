"""Helpers for building small synthetic test inputs and for reading and comparing results."""

import hashlib
import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from thermogate.expected import expected_sql
from thermogate.schemas import TABLES
from thermogate.sources.tables import create_local_table


class Stop(Exception):
    """Raised to simulate a crash at a specific point in a job."""


def stop(*_, **__):
    raise Stop


def make_table(spark, name, *rows):
    return create_local_table(spark, rows, TABLES[name])


def envelopes(spark, *overrides):
    """Build one envelope per dict of overrides, defaulting to valid values and a unique record ID and source row."""
    defaults = {
        "sensor_id": "S1",
        "event_time": "2026-02-01T10:00:00Z",
        "ingest_time": "2026-02-01T10:01:00Z",
        "reading": "20",
        "unit": "C",
        "operator_email": "someone@example.invalid",
        "source_object": "a.csv",
        "source_sha256": "a" * 64,
        "parse_ok": "true",
        "raw_payload": "{}",
        "batch_id": 1,
    }
    rows = (
        {**defaults, "record_id": f"R{i:06d}", "source_row": i, **override}
        for i, override in enumerate(overrides, 1)
    )
    return make_table(spark, "envelopes", *rows)


def registry(spark):
    return make_table(spark, "sensors", {"sensor_id": "S1", "site": "yard"})


def make_raw_object(key, content, batch_id=1, area="raw"):
    data = content.encode() if isinstance(content, str) else content
    uri = f"store://{area}/b{batch_id}/{key}"
    return {
        "object_uri": uri,
        "area": area,
        "batch_id": batch_id,
        "object_key": key,
        "content_bytes": data,
    }


def collect_dicts(frame):
    return frame.toArrow().to_pylist()


def tuples(frame):
    return [tuple(row.values()) for row in collect_dicts(frame)]


def to_multiset(rows):
    """Return the rows as a multiset, rounding floats so that summation order does not affect comparisons."""
    rows = tuples(rows) if hasattr(rows, "toArrow") else rows
    return Counter(
        tuple(round(value, 8) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def stored(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def query_data_dir(data_dir, sql, **table_overrides):
    """Run a DuckDB query over the tables in a data directory, optionally overriding some with Arrow tables."""
    with duckdb.connect() as connection:
        for name in TABLES | table_overrides:
            if name in table_overrides:
                connection.register(name, table_overrides[name])
            else:
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def expected(data_dir, name, **table_overrides):
    return query_data_dir(data_dir, expected_sql(name), **table_overrides)


def expected_multiset(data_dir, name):
    return to_multiset(row.values() for row in expected(data_dir, name))


def parts(folder):
    return sorted(Path(folder).rglob("part-*"))


def hash_part_files(folder):
    lines = (
        f"{p.name} {p.stat().st_size} {hashlib.sha256(p.read_bytes()).hexdigest()}\n"
        for p in parts(folder)
    )
    return hashlib.sha256("".join(lines).encode()).hexdigest()


def overwrite_file(path, content):
    """Overwrite a file outside Spark and delete its .crc file to simulate a store without checksum sidecars."""
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def read_json_lines(folder):
    return [
        json.loads(line)
        for part in parts(folder)
        for line in part.read_bytes().splitlines()
    ]


def document(path):
    return json.loads(Path(path).read_bytes())


def final_plan(frame):
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
