"""Tests for output partitioned by key, using synthetic rows with edge-case strings."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import to_multiset, parts
from thermogate.operators.digests import part_files
from thermogate.sources import formats, small_files
from thermogate.sources.tables import create_local_table

TEXTS = [
    None,
    "",
    " outer ",
    'a "quote"',
    "a,b",
    "line\nbreak\r\n",
    "back\\slash\\",
    "#🙂\t",
    '"',
    "\0",
]


@pytest.fixture
def rows(spark):
    values = {"at": datetime(2026, 2, 1, 10), "celsius": Decimal("-1.50"), "late": True}
    records = [
        {"n": n, "text": text, "key": n % 3 - 1, **(values if n % 2 else {})}
        for n, text in enumerate(TEXTS)
    ]
    schema = {
        "n": "bigint",
        "at": "timestamp_ntz",
        "celsius": "decimal(8,2)",
        "late": "boolean",
        "text": "string",
    }
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    return (
        create_local_table(session, records, schema | {"key": "bigint"})
        .coalesce(1)
        .sortWithinPartitions("key", "n")
    )


def read_part_files(folder):
    return [
        (file.parent.name, file.suffix, file.read_bytes()) for file in parts(folder)
    ]


@pytest.mark.parametrize("mounted", [True, False])
def test_output_matches_native_spark_writers(
    spark, rows, tmp_path, monkeypatch, mounted
):
    monkeypatch.setattr(small_files, "_is_mounted", lambda *_: mounted)
    monkeypatch.setattr(formats, "CSV_ROWS_PER_FILE", 3)
    monkeypatch.setattr(formats, "PARQUET_ROWS_PER_FILE", 3)
    text_df = rows.filter("text IS NOT NULL")
    small_files.write_csvs(rows, f"{tmp_path}/found/csv", "key")
    small_files.append_documents(rows, f"{tmp_path}/found/json", "key")
    small_files.append_texts(text_df, f"{tmp_path}/found/text", "key", "text")
    formats.write_csv(rows, f"{tmp_path}/wanted/csv", ["key"])
    formats.append_json(rows, f"{tmp_path}/wanted/json", ["key"])
    text_df.select("key", "text").write.partitionBy("key").text(
        f"{tmp_path}/wanted/text"
    )
    assert read_part_files(tmp_path / "found") == read_part_files(tmp_path / "wanted")

    path = f"{tmp_path}/table"
    assert (
        to_multiset(small_files.write_tables(rows, path, "key")) == to_multiset(rows)
        and len(parts(path)) == 4
    )
    assert spark.read.parquet(f"{path}/key=0").dtypes == rows.drop("key").dtypes


@pytest.mark.parametrize("write", [small_files.write_tables, small_files.write_csvs])
def test_writes_empty_table_and_rejects_existing_path(rows, out_dir, write):
    assert write(rows.filter("n < 0"), out_dir, "key").isEmpty()
    with pytest.raises(FileExistsError):
        write(rows, out_dir, "key")


@pytest.mark.parametrize("write", [small_files.write_tables, small_files.write_csvs])
def test_task_reads_and_checksums_match_native_spark_readers(
    spark, rows, tmp_path, write
):
    edge_cases = [
        "NULL",
        "NaN",
        " ",
        "\r",
        "\n\n",
        '""',
        '\\"',
        "\ufeffa",
        "a\0b",
        "x" * 2_000_000,
    ]
    extra_df = create_local_table(
        rows.sparkSession,
        [{"text": text, "key": 7} for text in edge_cases],
        dict(rows.dtypes),
    )
    rows = rows.union(extra_df)
    path = f"{tmp_path}/found"
    actual = write(rows, path, "key", read_once=True)
    expected = write(rows, f"{tmp_path}/wanted", "key")
    (tmp_path / "found/key=0/.draft").write_bytes(b"unfinished")
    assert (
        not actual.inputFiles()
        and actual.dtypes == expected.dtypes
        and to_multiset(actual) == to_multiset(expected)
    )
    assert to_multiset(small_files.hash_parts(spark, path)) == to_multiset(
        part_files(spark, path)
    )
    assert write(
        rows.filter("n < 0"), f"{tmp_path}/none", "key", read_once=True
    ).isEmpty()
