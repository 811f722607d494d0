"""Synthetic edge cases that the acceptance suite uses to verify curation."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from thermogate.contract import DEFAULT_CONTRACT, Contract
from thermogate.functions.columns import union_by_name
from thermogate.operators.curation import curate
from thermogate.schemas import STAGED_RECORD, TABLES
from thermogate.sources.tables import create_local_table

_BASE_RECORD = {
    "sensor_id": "BENCH-1",
    "event_time": "2026-01-15T08:00:00Z",
    "ingest_time": "2026-01-15T08:02:00Z",
    "reading": "18.5",
    "unit": "C",
    "operator_email": "nobody@example.invalid",
    "source_sha256": "0" * 64,
    "parse_ok": "true",
}


@dataclass(frozen=True)
class Counterexample:
    """Versions of one record, as overrides of the base record, with the expected temperature or reason for each."""

    claim: str
    versions: tuple[Mapping[str, str], ...]
    expected: tuple[str, ...]


COUNTEREXAMPLES = (
    Counterexample("32 F gives 0.00", ({"reading": "32", "unit": "F"},), ("0.00",)),
    Counterexample(
        "unit K is quarantined", ({"reading": "291.5", "unit": "K"},), ("UNIT",)
    ),
    Counterexample("a blank email is kept", ({"operator_email": ""},), ("18.50",)),
    Counterexample(
        "a newer invalid version leaves its id uncurated",
        ({}, {"ingest_time": "2026-01-15T08:10:00Z", "reading": "1e9"}),
        ("SUPERSEDED", "RANGE"),
    ),
)


def run_counterexamples(
    spark: SparkSession, contract: Contract = DEFAULT_CONTRACT
) -> list[dict]:
    """Run the cases through ``curate`` and return their expected and actual outcomes and whether they match."""
    envelopes = [
        {
            **_BASE_RECORD,
            "record_id": f"R{case_number:06d}",
            "source_object": case.claim,
            "source_row": row,
            **overrides,
        }
        for case_number, case in enumerate(COUNTEREXAMPLES, start=1)
        for row, overrides in enumerate(case.versions, start=1)
    ]
    outputs = curate(
        create_local_table(spark, envelopes, STAGED_RECORD),
        create_local_table(
            spark,
            [{"sensor_id": _BASE_RECORD["sensor_id"], "site": "bench"}],
            TABLES["sensors"],
        ),
        replace(
            contract,
            as_of=DEFAULT_CONTRACT.as_of,
            record_id_pattern=DEFAULT_CONTRACT.record_id_pattern,
        ),
    )
    outcomes = union_by_name(
        df.selectExpr(
            "source_object", "source_row", f"string({outcome_column}) AS fate"
        )
        for df, outcome_column in zip(
            outputs, ("temperature_c", "primary_reason", "reason")
        )
    ).collect()
    results = []
    for case in COUNTEREXAMPLES:
        actual = tuple(
            row.fate for row in sorted(outcomes) if row.source_object == case.claim
        )
        results.append(
            {
                "claim": case.claim,
                "expected": case.expected,
                "found": actual,
                "holds": actual == case.expected,
            }
        )
    return results
