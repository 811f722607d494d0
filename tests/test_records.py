"""Tests comparing the CSV and JSON Lines readers with the standard library on synthetic valid and malformed files."""

import csv
import io
import json
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import plain_readers
from tests.support import (
    to_multiset,
    collect_dicts,
    make_raw_object,
    stored,
    make_table,
    tuples,
)
from thermogate.operators import staging
from thermogate.operators.verification import CSV_SOURCE, JSON_SOURCE, measure_objects
from thermogate.plans import intake
from thermogate.schemas import SOURCE_FIELDS
from thermogate.sources import large_files
from thermogate.sources.storage import retain

CSV_COLUMNS = ("source_row", *SOURCE_FIELDS)
JSON_COLUMNS = ("source_row", "parse_ok", *SOURCE_FIELDS, "raw_payload")
EDGE_CASE_LINES = [
    *(
        "",
        " ",
        "{}",
        " {} ",
        "null",
        "5",
        '"x"',
        '""',
        "[]",
        '[{"id":"a"}]',
        "{'id':'a'}",
        '{"id":"a",}',
        "{id:1}",
        "{1:2}",
    ),
    *(
        '{"id":"a"} x',
        '{"id":"a"}{"id":"b"}',
        '{"id":"a"},{"id":"b"}',
        '{"id":"a"}]}',
        '{"id":"a"}],"x":[{"id":"b"}',
    ),
    *(
        '{"id":"a"}],"items":[{},{"id":"b"}',
        '{"id":"\\x,"a":1}',
        '{"x":"\\q"}',
        '{"id":"a\tb"}',
        '{"id":"a"} // note',
    ),
    *(
        '{"id":"a","id":"b"}',
        '{"id":"a","id":null}',
        '{"ID":"a"}',
        '{"x":{"id":"a"}}',
        '{"id":"\\u00e9\\n\u2028"}',
    ),
    *(
        '{"temperature":0.0001}',
        '{"temperature":12345678.90}',
        '{"temperature":-0}',
        '{"temperature":1e400}',
    ),
    *(
        '{"temperature":NaN}',
        '{"temperature":01}',
        '{"temperature":.5}',
        '{"temperature":1.}',
        '{"temperature":+1}',
    ),
    *(
        '{"id":": 12,","sensor":"\\" 3}","x":[1,{"y":2}],"temperature": 7 }',
        '{"damage":"x","items":[],"id":"a"}',
    ),
]


def random_csv(rng, num_records):
    header = rng.sample(
        [*SOURCE_FIELDS, "unit", "battery", "#9", ""], rng.randint(1, 11)
    )
    cells = [
        "",
        " a ",
        "b,c",
        'say "hi"',
        "two\nlines",
        "\r\n",
        "\n\n",
        "back\\",
        '\\"',
        "é\u2028",
        "#note",
        '"',
    ]
    buffer = io.StringIO()
    line_ending = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    writer.writerows(
        [[]] * rng.randint(0, 1)
        + [header]
        + [rng.choices(cells, k=rng.randint(0, 13)) for _ in range(num_records)]
    )
    return buffer.getvalue().removesuffix(rng.choice(["", line_ending])).encode()


def random_json_lines(rng, num_lines):
    valid_line = '{"id": "R1", "temperature": -21.50, "extra": [1, {"a": "b\\"c"}], "operator": null}'

    def mutate_line():
        pos = rng.randrange(len(valid_line))
        return (
            valid_line[:pos]
            + rng.choice(["", "", '"', ",", "}", "]", "\\", " ", "0"])
            + valid_line[pos + rng.randint(0, 2) :]
        )

    lines = [
        rng.choice([mutate_line(), rng.choice(EDGE_CASE_LINES)])
        for _ in range(num_lines)
    ]
    return "".join(
        line + rng.choice(["\n", "\r\n", "\r"]) for line in lines
    ).encode() + rng.choice([b"", b"{}"])


def assert_matches_reference_reader(spark, object_key, contents):
    objects_df = make_table(
        spark,
        "store_objects",
        *(
            make_raw_object(object_key, content, batch_id)
            for batch_id, content in enumerate(contents)
        ),
    )
    reader, reference_reader, columns = {
        CSV_SOURCE: (staging.csv_observations, plain_readers.csv_fields, CSV_COLUMNS),
        JSON_SOURCE: (
            staging.json_observations,
            plain_readers.json_fields,
            JSON_COLUMNS,
        ),
    }[object_key]
    expected_rows = [
        (batch_id, *record)
        for batch_id, content in enumerate(contents)
        for record in reference_reader(content)
    ]
    assert (
        sorted(tuples(reader(objects_df, "batch_id").select("batch_id", *columns)))
        == expected_rows
    )
    record_counts = dict(
        tuples(measure_objects(objects_df).select("batch_id", "records"))
    )
    assert record_counts == {
        batch_id: len(reference_reader(content))
        for batch_id, content in enumerate(contents)
    }


def test_csv_records_match_standard_library(spark):
    rng = random.Random(1)
    edge_cases = [
        b"",
        b"\n",
        b"record_id",
        b'record_id\n""\n \n',
        b'record_id,unit\n5" pipe,C\nb,F',
    ]
    assert_matches_reference_reader(
        spark,
        CSV_SOURCE,
        [*edge_cases, random_csv(rng, 4500), *(random_csv(rng, 8) for _ in range(150))],
    )


def test_json_lines_match_standard_library(spark):
    rng = random.Random(2)
    contents = [
        b"",
        b"\n",
        b"\r\n\r",
        "\n".join(EDGE_CASE_LINES).encode(),
        *(random_json_lines(rng, 200) for _ in range(30)),
    ]
    assert_matches_reference_reader(spark, JSON_SOURCE, contents)


def test_long_values_do_not_cause_stack_overflow(spark):
    value = 'a"b,\n\\' * 20_000
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["reading"], [value]])
    assert_matches_reference_reader(spark, CSV_SOURCE, [buffer.getvalue().encode()])
    assert_matches_reference_reader(
        spark,
        JSON_SOURCE,
        [json.dumps({"x": ["y", 1] * 20_000, "temperature": value}).encode()],
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=20))
def test_arbitrary_text_round_trips_as_json_value(spark, texts):
    assert_matches_reference_reader(
        spark,
        JSON_SOURCE,
        [
            "\n".join(
                json.dumps({"id": text}, ensure_ascii=False) for text in texts
            ).encode()
        ],
    )


def test_csv_raw_payload_preserves_all_fields(spark):
    objects_df = make_table(
        spark,
        "store_objects",
        make_raw_object(CSV_SOURCE, "unit,#4,unit\nC\nC,x,F,more"),
    )
    payloads = [
        json.loads(row["raw_payload"])
        for row in collect_dicts(staging.csv_observations(objects_df))
    ]
    assert payloads == [
        {"#1 unit": "C"},
        {"#1 unit": "C", "#2 #4": "x", "unit": "F", "#4": "more"},
    ]


@pytest.mark.parametrize(
    ("job", "key", "plain"),
    [
        (intake.read_csv_source, CSV_SOURCE, plain_readers.csv_fields),
        (intake.read_jsonl_source, JSON_SOURCE, plain_readers.json_fields),
    ],
)
def test_source_reader_jobs_match_standard_library(spark, data_dir, job, key, plain):
    files = [
        row for row in stored(data_dir, "store_objects") if row["object_key"] == key
    ]
    assert to_multiset(job(spark, data_dir)) == to_multiset(
        (row["object_uri"], *record)
        for row in files
        for record in plain(row["content_bytes"])
    )


def test_schema_drift_counts_match_reference_implementation(spark, data_dir):
    expected_counts = Counter()
    for row in stored(data_dir, "store_objects"):
        if row["object_key"] == CSV_SOURCE:
            csv_rows = plain_readers.parse_csv_rows(row["content_bytes"])
            expected_fields, records = set(SOURCE_FIELDS), csv_rows[:1] * len(
                csv_rows[1:]
            )
        elif row["object_key"] == JSON_SOURCE:
            parsed = (
                plain_readers.parse_json_object(line.decode())
                for line in row["content_bytes"].splitlines()
            )
            expected_fields, records = set(staging.JSON_KEYS.values()), [
                value for value in parsed if value is not None
            ]
        else:
            continue
        for record in records:
            expected_counts.update(
                (
                    row["object_uri"],
                    field,
                    "MISSING" if field in expected_fields else "UNEXPECTED",
                )
                for field in expected_fields ^ set(record)
            )
    assert expected_counts and to_multiset(
        intake.detect_source_schema_drift(spark, data_dir)
    ) == to_multiset((*key, count) for key, count in expected_counts.items())


@pytest.fixture(params=[257, 1 << 20], ids=["many splits", "one split"])
def splitting(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    return session


def collect_scanned_rows(df, columns):
    return sorted(
        tuples(
            df.selectExpr(
                "int(substring_index(source_object, '/', -1)) AS file", *columns
            )
        )
    )


def test_large_csv_row_numbers_are_independent_of_input_splits(splitting, tmp_path):
    rng = random.Random(3)
    contents = [random_csv(rng, 80) for _ in range(4)]
    for file_id, content in enumerate(contents):
        (tmp_path / str(file_id)).write_bytes(content)
    expected_rows = [
        (file_id, *record)
        for file_id, content in enumerate(contents)
        for record in plain_readers.csv_fields(content)
    ]
    assert (
        collect_scanned_rows(
            large_files.scan_csv(splitting, str(tmp_path), list(SOURCE_FIELDS), retain),
            CSV_COLUMNS,
        )
        == expected_rows
    )


def test_large_json_row_numbers_are_independent_of_input_splits(splitting, tmp_path):
    rng = random.Random(4)
    contents = [random_json_lines(rng, 80) for _ in range(3)]
    for file_id, content in enumerate(contents):
        (tmp_path / str(file_id)).write_bytes(content)
    expected_rows = [
        (file_id, *record)
        for file_id, content in enumerate(contents)
        for record in plain_readers.json_fields(content)
    ]
    actual_df = large_files.scan_json_lines(
        splitting, str(tmp_path), staging.JSON_KEYS, retain
    )
    assert collect_scanned_rows(actual_df, JSON_COLUMNS) == expected_rows


@pytest.mark.parametrize("split_bytes", [23, 1 << 20])
def test_both_csv_readers_agree_on_stray_and_unclosed_quotes(
    spark, tmp_path, split_bytes
):
    session = spark.newSession()
    rng = random.Random(5)
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    tokens = ['"', '""', ",", ",", "\n", "\n", "\r\n", "a", "bc", ',"', '"\n']
    bodies = [
        'R1,5" a\nR2,1\nR3,6" b\nR4,2\n',
        '"R1\n' + "R2,\n\n" * 20,
        '"R1\n' + 'R2,""\n\n' * 20 + '",x\nR3',
    ]
    bodies += ["".join(rng.choices(tokens, k=40)) for _ in range(40)]
    contents = [f"record_id,sensor_id,unit\n{body}" for body in bodies]
    for file_id, content in enumerate(contents):
        (tmp_path / str(file_id)).write_text(content)
    files = (
        make_raw_object(CSV_SOURCE, content) | {"object_uri": str(file_id)}
        for file_id, content in enumerate(contents)
    )
    columns = (*CSV_COLUMNS, "raw_payload")
    expected_rows = collect_scanned_rows(
        staging.csv_observations(make_table(spark, "store_objects", *files)), columns
    )
    assert [
        sum(row[0] == file_id for row in expected_rows) for file_id in range(3)
    ] == [4, 21, 2]
    assert (
        collect_scanned_rows(
            large_files.scan_csv(session, str(tmp_path), list(SOURCE_FIELDS), retain),
            columns,
        )
        == expected_rows
    )
