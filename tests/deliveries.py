"""A small synthetic delivery for tests, with one valid CSV record and one malformed JSON line."""

import hashlib
import json

from thermogate.operators.verification import (
    CSV_SOURCE,
    JSON_SOURCE,
    QA_FILE,
    REGISTRY_FILE,
)
from thermogate.sources.deliveries import MANIFEST_FILE

DELIVERY_FILES = {
    CSV_SOURCE: (
        "record_id,sensor_id,event_time,ingest_time,reading,unit\n"
        "R000001,s1,2026-02-01T10:00:00Z,2026-02-01T10:01:00Z,50,F\n"
    ),
    JSON_SOURCE: "not json\n",
    QA_FILE: "record_id,reference_c\nR000001,10.05\n",
    REGISTRY_FILE: "sensor_id,site\nS1,yard\n",
}


def manifest_entries(**overrides):
    """Build the manifest entries, applying ``overrides`` to the first entry."""
    entries = [
        {
            "key": key,
            "bytes": len(content),
            "records": 1,
            "sha256": hashlib.sha256(content.encode()).hexdigest(),
        }
        for key, content in DELIVERY_FILES.items()
    ]
    return [{**entries[0], **overrides}, *entries[1:]]


def write_delivery(delivery_dir, with_manifest=True):
    delivery_dir.mkdir(parents=True)
    for key, content in DELIVERY_FILES.items():
        (delivery_dir / key).write_text(content)
    if with_manifest:
        (delivery_dir / MANIFEST_FILE).write_text(
            json.dumps({"objects": manifest_entries()}, indent=1)
        )
