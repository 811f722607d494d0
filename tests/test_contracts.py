"""Tests for contract parsing, loading and change impact. The invalid documents are synthetic."""

import json
from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import envelopes, registry, make_table, tuples
from thermogate import DEFAULT_CONTRACT, Contract, Thresholds
from thermogate.operators.contracts import (
    analyze_change_impact,
    load_contract,
    parse_contracts,
)

DEFAULT_CONTRACT_DICT = json.loads(DEFAULT_CONTRACT.to_json())


def make_contract_json(**overrides):
    return json.dumps(DEFAULT_CONTRACT_DICT | overrides)


def test_parse_contracts_assigns_status_by_error_type(spark):
    thresholds = DEFAULT_CONTRACT_DICT["release_thresholds"]
    cases = {
        "OK": [
            make_contract_json(
                remark={"any": [1]},
                supported_units=["F", "C", "F"],
                late_threshold_seconds=0,
            ),
            '{"as_of": "soon", ' + make_contract_json()[1:],
        ],
        "MALFORMED": [
            make_contract_json()[:-1],
            make_contract_json() + " x",
            f"[{make_contract_json()}]",
            "null",
            "",
        ],
        "UNITS": [
            "{}",
            *(
                make_contract_json(supported_units=units)
                for units in (["C"], ["C", "F", None], ["c", "f"], "CF")
            ),
        ],
        "INVALID": [
            make_contract_json(as_of="2026-02-30T00:00:00Z"),
            *(
                make_contract_json(temperature_range_c=bounds)
                for bounds in ({"min": "-30", "max": 60}, {"min": 0}, 5, [1], None)
            ),
            *(
                make_contract_json(late_threshold_seconds=seconds)
                for seconds in (-1, 1.5, "900", True, None)
            ),
            *(
                make_contract_json(record_id_pattern=pattern)
                for pattern in ("R[0-9", 5, None)
            ),
            *(
                make_contract_json(
                    release_thresholds=thresholds | {"chronology": value}
                )
                for value in (1.01, -0.1, "1", True, None)
            ),
        ],
    }
    documents = [(status, text) for status, texts in cases.items() for text in texts]
    rows = [
        {"contract_id": contract_id, "contract_json": text}
        for contract_id, (_, text) in enumerate(documents)
    ]
    rows.append({"contract_id": len(rows), "contract_json": "cut", "sha256": "0" * 64})
    parsed = sorted(
        parse_contracts(make_table(spark, "data_contracts", *rows)).collect()
    )
    assert [row.status for row in parsed] == [status for status, _ in documents] + [
        "CHECKSUM"
    ]
    assert all((row.max_c is not None) == (row.status == "OK") for row in parsed)


def test_contract_round_trips_through_json_file(spark, tmp_path):
    contract = Contract(
        datetime(2027, 1, 2, 3, 4, 5),
        -1.5,
        44.0,
        60,
        r"Q\d+'",
        Thresholds(timeliness=0.5),
        "trial",
    )
    path = tmp_path / "contract.json"
    path.write_text(contract.to_json())
    assert load_contract(spark, str(path), contract.sha256) == contract
    with pytest.raises(ValueError, match="CHECKSUM"):
        load_contract(spark, str(path), DEFAULT_CONTRACT.sha256)


def test_rejects_out_of_range_parameters():
    with pytest.raises(ValueError):
        Thresholds(timeliness=95)
    with pytest.raises(ValueError):
        Contract(late_threshold_seconds=-1)


def test_relaxed_id_pattern_makes_new_ids_eligible_for_deduplication(spark):
    envelopes_df = envelopes(
        spark,
        {"record_id": "Q1"},
        {"record_id": "q1"},
        {"record_id": "Q1", "ingest_time": ""},
        {"record_id": None},
    )
    impact_df = analyze_change_impact(
        envelopes_df,
        registry(spark),
        DEFAULT_CONTRACT,
        {7: replace(DEFAULT_CONTRACT, record_id_pattern=".*")},
    )
    assert sorted(tuples(impact_df)) == [
        (7, "KEY", outcome, 1)
        for outcome in ("INGEST_PARSE", "KEY", "ON_TIME", "SUPERSEDED")
    ]
