"""The data contract: limits and thresholds used for curation, quality metrics and release gates."""

import hashlib
import json
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from thermogate.functions.columns import double
from thermogate.functions.times import iso_utc, longer_than, timestamp

SUPPORTED_UNITS = ("C", "F")
# Maximum allowed difference between a temperature and its reference measurement, in hundredths of a degree.
QA_TOLERANCE_HUNDREDTHS = 5
QA_TOLERANCE = f"{QA_TOLERANCE_HUNDREDTHS / 100:.2f}BD"


@dataclass(frozen=True)
class Thresholds:
    """The minimum acceptable value of each release metric."""

    required_completeness: float = 1.0
    business_key_uniqueness: float = 1.0
    value_validity: float = 1.0
    sensor_consistency: float = 1.0
    chronology: float = 1.0
    timeliness: float = 0.95
    qa_coverage: float = 1.0
    qa_agreement: float = 0.95

    def __post_init__(self):
        for name, value in asdict(self).items():
            if not 0 <= value <= 1:
                raise ValueError(f"threshold {name} must lie within 0..1, not {value}")


@dataclass(frozen=True)
class Contract:
    """Versioned validation rules. SQL predicates inline the limits as literals so Spark can constant-fold them."""

    as_of: datetime = datetime(2026, 2, 9, tzinfo=UTC)
    min_c: float = -30.0
    max_c: float = 60.0
    late_threshold_seconds: int = 900
    record_id_pattern: str = "R[0-9]{6,}"
    thresholds: Thresholds = Thresholds()
    schema_version: str = "telemetry-1"

    def __post_init__(self):
        if self.late_threshold_seconds < 0:
            raise ValueError("late_threshold_seconds must not be negative")

    def in_range(self, celsius: str) -> str:
        """Return a SQL predicate checking that the temperature is within the valid range, bounds inclusive."""
        return (
            f"({celsius} >= {double(self.min_c)} AND {celsius} <= {double(self.max_c)})"
        )

    def in_order(self, event_ts: str, ingest_ts: str) -> str:
        """Return a SQL predicate checking that event time <= ingest time <= the ``as_of`` cutoff."""
        return f"({event_ts} <= {ingest_ts} AND {ingest_ts} <= {timestamp(self.as_of)})"

    def late(self, event_ts: str, ingest_ts: str) -> str:
        """Return a SQL predicate checking that ingest lag exceeds the threshold. A lag equal to it is on time."""
        return longer_than(event_ts, ingest_ts, self.late_threshold_seconds)

    def to_json(self) -> str:
        """Serialize the contract to the JSON format that ``operators.contracts`` reads."""
        return json.dumps(
            {
                "schema_version": self.schema_version,
                "as_of": iso_utc(self.as_of),
                "supported_units": SUPPORTED_UNITS,
                "temperature_range_c": {"min": self.min_c, "max": self.max_c},
                "late_threshold_seconds": self.late_threshold_seconds,
                "record_id_pattern": self.record_id_pattern,
                "release_thresholds": asdict(self.thresholds),
            },
            indent=2,
        )

    @property
    def sha256(self) -> str:
        """The checksum that identifies this contract in manifests and run records."""
        return hashlib.sha256(self.to_json().encode()).hexdigest()


DEFAULT_CONTRACT = Contract()
