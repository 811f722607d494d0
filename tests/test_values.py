"""Tests for scalar parsing and casting, including formats that engines handle inconsistently."""

import sys
import unicodedata
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from thermogate.functions import times, values
from thermogate.functions.columns import all_matching_codes, first_matching_code, text
from thermogate.sources.tables import create_local_table


def evaluate(spark, expression, inputs, data_type="string"):
    df = create_local_table(spark, [{"x": value} for value in inputs], {"x": data_type})
    return dict(df.selectExpr("x", expression).collect())


def test_normalizing_strips_space_separators_only(spark):
    cases = {
        " r1 ": "R1",
        "\u00a0s1\u3000": "S1",
        "é 1": "É 1",
        "\tr1": "\tR1",
        "r1\n": "R1\n",
    }
    cases |= dict.fromkeys([None, "", "  ", "\u2003 \u00a0"])
    assert evaluate(spark, values.normalize_identifier("x"), cases) == cases
    assert evaluate(spark, values.is_blank("x"), cases) == {
        value: result is None for value, result in cases.items()
    }


def test_space_separators_match_unicode_zs_category():
    characters = map(chr, range(sys.maxunicode))
    assert set(values.SPACE_SEPARATORS) == {
        character for character in characters if unicodedata.category(character) == "Zs"
    }


def test_parses_only_finite_decimal_numbers(spark):
    cases = {
        "21.5": 21.5,
        ".5": 0.5,
        "21.": 21.0,
        "+1E2": 100.0,
        " -3\t": -3.0,
        "4\r\n": 4.0,
        "1e-400": 0.0,
    }
    invalid = [
        "NaN",
        "inf",
        "-Infinity",
        "1e400",
        "-1e400",
        "1.5d",
        "1.5f",
        "1,5",
        "1_000",
        "0x1A",
        "0x1p3",
        "１２",
    ]
    cases |= dict.fromkeys(
        [*invalid, "−3.5", "\u00a05", "1 2", ".", "+", "1e", "", None]
    )
    assert evaluate(spark, values.parse_finite_number("x"), cases) == cases


def test_reference_values_use_exact_decimal_rounding(spark):
    cases = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "2.0049": "2",
        " 1e2\t": "100",
        "999999.994": "999999.99",
        "5.": "5",
    }
    cases |= {
        "0e99": "0",
        "1e-999999999": "0",
        "0.00" + "4" + "9" * 60: "0",
        ".005": "0.01",
    }
    expected = {value: Decimal(result) for value, result in cases.items()}
    expected |= dict.fromkeys(
        ["999999.995", "1e6", "1e999999999", "1.5d", " ", "pending"]
    )
    assert (
        evaluate(
            spark,
            values.parse_exact_hundredths("x", values.parse_finite_number("x")),
            expected,
        )
        == expected
    )


def test_temperatures_round_half_away_from_zero_after_scaling(spark):
    inputs = [step / 1000 for step in range(-3000, 3001)]
    expected = {
        value: Decimal(value * 100).quantize(Decimal(1), ROUND_HALF_UP) / 100
        for value in inputs
    }
    assert expected[1.005] == Decimal("1.00") and expected[-0.125] == Decimal("-0.13")
    assert evaluate(spark, values.to_hundredths("x"), inputs, "double") == expected


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_timestamp_format_is_strict_in_any_time_zone(request, session):
    spark = request.getfixturevalue(session)
    valid = [
        "2026-03-08T02:30:00Z",
        "2024-02-29T23:59:59Z",
        "0001-01-01T00:00:00Z",
        "1582-10-10T00:00:00Z",
    ]
    invalid = [
        *(
            "2026-02-30T00:00:00Z",
            "2026-02-01T24:00:00Z",
            "2026-02-01T10:00:60Z",
            "0000-01-01T00:00:00Z",
        ),
        *(
            "2026-2-1T1:2:3Z",
            "2026-02-01t10:00:00z",
            "2026-02-01 10:00:00Z",
            "2026-02-01T10:00:00",
        ),
        *(
            " 2026-02-01T10:00:00Z",
            "2026-02-01T10:00:00Z\n",
            "2026-02-01T10:00:00.5Z",
            "2026-02-01T10:00:00+00:00",
        ),
    ]
    parsed = times.parse_utc("x")
    timestamps = {value: datetime.fromisoformat(value[:-1]) for value in valid}
    assert evaluate(spark, parsed, valid + invalid) == timestamps | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, times.format_utc(parsed), valid) == dict(zip(valid, valid))
    assert evaluate(spark, times.hour_start(parsed), valid) == {
        value: ts.replace(minute=0, second=0) for value, ts in timestamps.items()
    }
    assert evaluate(
        spark,
        times.seconds_between(times.timestamp(datetime(2026, 3, 8)), parsed),
        valid[:1],
    ) == {valid[0]: 9000}


def test_id_pattern_requires_full_match(spark):
    df = create_local_table(
        spark,
        [{"x": value} for value in ("R1", "R1\n", "QR1", "Q", None)],
        {"x": "string"},
    )
    assert [
        row[0] for row in df.select(values.is_full_match("x", "^R[0-9]$|Q")).collect()
    ] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_matching_codes_preserve_order_and_treat_null_as_false(spark):
    conditions = {"B": "x > 1", "A": "x > 0"}
    assert evaluate(spark, all_matching_codes(conditions), [2, 1, 0, None], "int") == {
        2: "B;A",
        1: "A",
        0: "",
        None: "",
    }
    assert evaluate(
        spark, first_matching_code(conditions, "OK"), [2, 1, None], "int"
    ) == {2: "B", 1: "A", None: "OK"}


def test_string_literals_escape_quotes_and_backslashes(spark):
    special_chars = "it's \\d '' \"x\" \\"
    assert evaluate(spark, text(special_chars), ["x"]) == {"x": special_chars}
