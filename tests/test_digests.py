import hashlib
from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import (
    to_multiset,
    hash_part_files,
    overwrite_file,
    parts,
    make_table,
    tuples,
)
from thermogate.operators.digests import (
    content_digests,
    fingerprint_tables,
    part_files,
    summarize_files,
)
from thermogate.sources.tables import read_table


@pytest.mark.parametrize("rows_in_memory", [1, 100])
def test_content_digest_matches_sha256_of_sorted_lines(spark_at_scale, rows_in_memory):
    populated_row = {
        "record_id": "R1",
        "site": "é",
        "event_time_utc": datetime(2026, 3, 8, 2, 30, 0, 999_999),
        "temperature_c": Decimal("-0.50"),
        "is_late": False,
        "source_row": 12,
    }
    ids = ["\U0001f321", "Ａ", "a", None]
    df = make_table(
        spark_at_scale,
        "candidate_rows",
        *(
            {"candidate_id": 1, **row}
            for row in [*({"record_id": i} for i in ids), populated_row, populated_row]
        ),
    )
    lines = ["R1||é|2026-03-08T02:30:00Z||-0.50|false||12|"] * 2 + [
        (record_id or "") + "|" * 9 for record_id in ids
    ]
    expected_digest = hashlib.sha256(
        b"\n".join(sorted(line.encode() for line in lines))
    ).hexdigest()
    assert tuples(content_digests(df, rows_in_memory=rows_in_memory)) == [
        (1, 6, expected_digest)
    ]


@pytest.mark.parametrize("key", ["candidate_id", "name"])
def test_distributed_sort_digest_matches_in_memory_digest(spark, data_dir, key):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    df = read_table(session, data_dir, "candidate_rows").selectExpr(
        "IF(source_row % 3 = 0, 0L, candidate_id) AS candidate_id",
        "* EXCEPT (candidate_id)",
    )
    df = df.selectExpr("*", "string(candidate_id) AS name")
    assert to_multiset(content_digests(df, key, rows_in_memory=60)) == to_multiset(
        content_digests(df, key)
    )


def test_fingerprint_ignores_row_order_and_detects_content_changes(spark):
    a = {"sensor_id": "a", "site": None}
    b = {"sensor_id": "b", "site": "x"}
    variants = {
        "original": [a, b],
        "lost": [a],
        "empty": [],
        "repeated": [a, b, b],
        "other_repeated": [a, a, b],
        "twice_repeated": [a, b, b, b],
        "null_moved": [{"sensor_id": None, "site": "a"}, b],
        "null_emptied": [{"sensor_id": "a", "site": ""}, b],
        "cells_swapped": [
            {"sensor_id": "a", "site": "x"},
            {"sensor_id": "b", "site": None},
        ],
    }
    tables = {
        name: make_table(spark, "sensors", *rows) for name, rows in variants.items()
    }
    fingerprints = fingerprint_tables(
        **tables, reordered=make_table(spark, "sensors", b, a).repartition(3)
    )
    assert fingerprints.pop("reordered") == fingerprints["original"]
    assert len({fingerprint["digest"] for fingerprint in fingerprints.values()}) == len(
        variants
    )


def test_swapping_part_file_contents_changes_digest(spark, out_dir):
    def compute_digest():
        return summarize_files(part_files(spark, out_dir), []).first().sha256

    spark.range(10, 40, numPartitions=3).write.csv(out_dir)
    original_digest, (first_part, second_part, _) = compute_digest(), parts(out_dir)
    assert original_digest == hash_part_files(out_dir)
    contents = first_part.read_bytes(), second_part.read_bytes()
    overwrite_file(first_part, contents[1])
    overwrite_file(second_part, contents[0])
    assert original_digest != compute_digest() == hash_part_files(out_dir)
