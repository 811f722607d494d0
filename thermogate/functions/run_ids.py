"""Run IDs for correlating the metrics, records and lineage events of a run."""

import re
import uuid

from thermogate.functions.columns import text


def resolve_run_id(run_id: str | None) -> str:
    """Return the UUID in lower case, or generate one if it is None. Raise ValueError for an invalid UUID."""
    if run_id is None:
        return str(uuid.uuid4())
    if not re.fullmatch(r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", run_id.lower()):
        raise ValueError(f"run_id is not a UUID: {run_id!r}")
    return run_id.lower()


def child_run_id(parent_run_id: str, key: str) -> str:
    """Build a SQL expression that derives a deterministic child run UUID for each value of ``key``."""
    digest = f"md5(concat({text(parent_run_id)}, {key}))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.*)', '$1-$2-4$3-8$4-$5')"
