"""The pages and archive corruption in these tests are synthetic."""

import io
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import AnalysisException

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, random_text, run_sql
from tests.support import to_multiset, collect_dicts, tuples
from thermogate.llm import jobs, warc
from thermogate.llm.expected import ARCHIVED_PAGES
from thermogate.llm.seekable import BundleReader, BundleWriter
from thermogate.llm.warc_records import Capture, format_capture, parse_captures
from thermogate.sources.tables import create_local_table

PAGES_SCHEMA = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "payload": "int",
    "sha1": "int",
}
SMALL_LAYOUT = warc.ArchiveLayout(frame_bytes=1500, bundle_bytes=30_000)
HTML_SAMPLES = [
    *EDGE_CASE_TEXTS,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    *(random_text(80, seed % 90) for seed in range(150)),
]
LISTING_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def pages(spark, rows):
    return create_local_table(
        spark, [dict(zip(PAGES_SCHEMA, row)) for row in rows], PAGES_SCHEMA
    )


@pytest.fixture(scope="module")
def given_pages(spark_at_scale):
    urls = [
        None,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "http://example.org/é",
    ]
    return pages(
        spark_at_scale, [(i, urls[i % 3], html) for i, html in enumerate(HTML_SAMPLES)]
    ).coalesce(1)


@pytest.fixture(scope="module")
def archive(given_pages, tmp_path_factory):
    archive_dir = f"{tmp_path_factory.mktemp('warc')}/my archive"
    warc.write_archive(given_pages, archive_dir, layout=SMALL_LAYOUT)
    return archive_dir


def test_all_pages_round_trip(spark_at_scale, given_pages, archive):
    records_df = warc.scan_archive(spark_at_scale, archive)
    by_id = collect_by_id(records_df, "record_id")
    payloads = {
        row["page_id"]: by_id[row["refers_to_record"] or record_id]["payload"]
        for record_id, row in by_id.items()
    }
    assert payloads == {
        page_id: (html or "").encode() for page_id, html in enumerate(HTML_SAMPLES)
    }
    expected = run_sql(ARCHIVED_PAGES, pages=given_pages.toArrow())
    assert to_multiset(
        warc.resolve_revisits(records_df).select(*LISTING_COLUMNS)
    ) == to_multiset(expected)


def test_bundles_are_valid_zstandard_streams(archive):
    bundles = list(Path(archive, "bundles").iterdir())
    contents = [
        zstandard.ZstdDecompressor().stream_reader(path.read_bytes()).readall()
        for path in bundles
    ]
    assert len(bundles) > 2 and all(
        data.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for data in contents
    )
    assert sum(len(list(parse_captures(data))) for data in contents) == len(
        HTML_SAMPLES
    )


def test_records_are_fetched_by_id(spark, archive):
    ids_df = (
        warc.read_index(spark, archive).filter("page_id % 7 = 0").select("record_id")
    )
    ids_df = ids_df.union(ids_df).union(
        spark.createDataFrame([("unknown",), (None,)], "record_id string")
    )
    assert to_multiset(warc.fetch_records(ids_df, archive)) == to_multiset(
        warc.scan_archive(spark, archive).filter("page_id % 7 = 0")
    )


def test_corruption_is_detected_and_isolated_to_its_frame():
    writer = BundleWriter(frame_bytes=10, level=3)
    assert [writer.add(record) for record in (b"first", b"second", b"third")] == [
        (0, 0),
        (0, 5),
        (1, 0),
    ]
    corrupted = writer.finish().replace(b"first", b"burst")
    reader = BundleReader(io.BytesIO(corrupted), len(corrupted))
    assert reader.frame(1) == b"third"
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    for truncated in (corrupted[:-1], corrupted[1:], b""):
        with pytest.raises(ValueError):
            BundleReader(io.BytesIO(truncated), len(truncated))
    with pytest.raises(ValueError, match="digest"):
        list(
            parse_captures(
                format_capture(
                    Capture(1, None, bytes(20)),
                    "2026-01-01T00:00:00Z",
                    b"changed",
                    None,
                )
            )
        )


def test_write_archive_handles_small_payloads_duplicates_and_null_ids(spark, out_dir):
    rows = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]
    warc.write_archive(pages(spark, rows), out_dir, min_revisit_bytes=3)
    actual = collect_by_id(
        warc.resolve_revisits(warc.scan_archive(spark, out_dir)), "page_id"
    )
    assert {page_id: row["refers_to"] for page_id, row in actual.items()} == {
        1: None,
        2: None,
        3: 4,
        4: None,
        None: 4,
    }
    with pytest.raises(AnalysisException, match="already exists"):
        warc.write_archive(pages(spark, rows), out_dir)


def test_write_archive_is_deterministic(spark, tmp_path):
    df = pages(spark, [(1, "u", "a")])
    date = datetime(2026, 1, 1, tzinfo=UTC)
    first, second = (
        collect_dicts(warc.write_archive(df, f"{tmp_path}/{name}", captured_at=date))
        for name in "ab"
    )
    assert first == second


def test_empty_archive_round_trips(spark, out_dir):
    warc.write_archive(pages(spark, []), out_dir)
    assert tuples(warc.resolve_revisits(warc.scan_archive(spark, out_dir))) == []


def test_job_matches_reference_sql(spark, data_dir):
    expected = run_sql(ARCHIVED_PAGES, pages=pq.read_table(f"{data_dir}/pages.parquet"))
    assert to_multiset(jobs.warc_round_trip(spark, data_dir)) == to_multiset(expected)
