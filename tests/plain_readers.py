"""Reference readers that parse the source formats record by record with the Python standard library."""

import csv
import hashlib
import io
import json

from thermogate.operators.staging import JSON_KEYS
from thermogate.operators.verification import CSV_SOURCE, JSON_SOURCE
from thermogate.schemas import SOURCE_FIELDS


def parse_csv_rows(content):
    return [row for row in csv.reader(io.StringIO(content.decode(), newline="")) if row]


def csv_fields(content):
    """Return (row number, seven source fields) for each CSV data record."""
    header, *records = parse_csv_rows(content) or [[]]
    padded = (dict(zip(header, record + [""] * len(header))) for record in records)
    return [
        (row_number, *(row.get(field, "") for field in SOURCE_FIELDS))
        for row_number, row in enumerate(padded, 1)
    ]


def parse_json_object(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            line, parse_float=str, parse_int=str, parse_constant=reject_constant
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_fields(content):
    """Return (row number, parse success flag, seven source fields, raw line) for each JSON line."""
    records = []
    for row_number, line in enumerate(content.splitlines(), 1):
        parsed = parse_json_object(line.decode())
        fields = ((parsed or {}).get(key) or "" for key in JSON_KEYS.values())
        records.append((row_number, parsed is not None, *fields, line.decode()))
    return records


def envelopes(stored_object):
    """Parse an observation file into envelopes without payloads. Return an empty list for any other object."""
    content = stored_object["content_bytes"]
    if stored_object["object_key"] == CSV_SOURCE:
        records = [
            (row_number, True, fields) for row_number, *fields in csv_fields(content)
        ]
    elif stored_object["object_key"] == JSON_SOURCE:
        records = [
            (row_number, parse_ok, fields)
            for row_number, parse_ok, *fields, _ in json_fields(content)
        ]
    else:
        records = []
    return [
        {
            **dict(zip(SOURCE_FIELDS, fields)),
            "source_object": stored_object["object_uri"],
            "source_row": row_number,
            "source_sha256": hashlib.sha256(content).hexdigest(),
            "parse_ok": str(parse_ok).lower(),
        }
        for row_number, parse_ok, fields in records
    ]
