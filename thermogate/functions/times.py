"""Helpers for UTC timestamps stored as ``timestamp_ntz``.

``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and shift
timestamps that fall in a daylight saving gap. These helpers do not depend on the session time zone.
"""

from datetime import UTC, datetime

from thermogate.functions.columns import text

# Matches exactly yyyy-MM-ddTHH:mm:ssZ, excluding year 0000.
ISO_UTC_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
# Exceeds the gap between any two supported timestamps but still fits in a SQL interval.
_MAX_INTERVAL_SECONDS = 10**12


def _to_naive_utc(dt: datetime) -> datetime:
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def utc_now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return datetime.now(UTC).replace(microsecond=0)


def iso_utc(dt: datetime) -> str:
    """Format a datetime as yyyy-MM-ddTHH:mm:ssZ. Naive datetimes are treated as UTC."""
    return _to_naive_utc(dt).isoformat(timespec="seconds") + "Z"


def timestamp(dt: datetime) -> str:
    """Format a datetime as a UTC ``TIMESTAMP_NTZ`` literal. Naive datetimes are treated as UTC."""
    return f"TIMESTAMP_NTZ '{_to_naive_utc(dt).isoformat(sep=' ')}'"


def parse_utc(value: str) -> str:
    """Parse a string matching ``ISO_UTC_PATTERN``; null for any other format or an invalid timestamp."""
    # Matching strings are ASCII, and slicing bytes is cheaper than slicing characters.
    without_z = f"string(substr(binary({value}), 1, 19))"
    return f"IF({value} RLIKE {text(ISO_UTC_PATTERN)}, try_cast({without_z} AS TIMESTAMP_NTZ), NULL)"


def as_utc(ts: str) -> str:
    """Convert a timestamp with time zone to a ``timestamp_ntz`` in UTC."""
    return f"(TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_micros({ts}) * 0.000001BD))"


def format_utc(ts: str) -> str:
    """Format a timestamp to match ``ISO_UTC_PATTERN``, dropping fractional seconds."""
    return f"concat(replace(substring_index(string({ts}), '.', 1), ' ', 'T'), 'Z')"


def seconds_between(start: str, end: str) -> str:
    """Compute the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return f"CAST({end} - {start} AS BIGINT)"


def longer_than(start: str, end: str, seconds: int) -> str:
    """Check whether the interval from ``start`` to ``end``, including fractional seconds, exceeds ``seconds``."""
    return (
        f"({end} - {start} > INTERVAL '{min(seconds, _MAX_INTERVAL_SECONDS)}' SECOND)"
    )


def descending_time_key(ts: str) -> str:
    """Build a sort key that orders timestamps descending, for use inside ``min(struct(...))``."""
    return f"({timestamp(datetime.min)} - {ts})"


def hour_start(ts: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"(CAST(date({ts}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({ts})))"
