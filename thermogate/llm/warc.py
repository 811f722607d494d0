"""Read and write WARC archives as seekable Zstandard bundles, with an index from record id to frame and offset.

An archive is a directory containing ``bundles/*.warc.zst`` and ``index.parquet``. Tasks write the bundles
through Arrow's file systems (local, HDFS, S3 or GCS) and return the index rows, which Spark commits.
Bundles are content-addressed and written atomically, so task retries are idempotent.
Readers only follow the index, so they never see orphaned files from failed tasks.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from thermogate.execution import lookup, split_by_bloom_filter, shuffle_partitions
from thermogate.llm.seekable import BundleReader, BundleWriter
from thermogate.llm.tasks import map_batches
from thermogate.llm.warc_records import (
    Capture,
    Record,
    format_capture,
    format_warcinfo,
    parse_captures,
)
from thermogate.sources.formats import read_parquet, write_table
from thermogate.sources.raw_files import make_atomic_writer, make_filesystem_factory
from thermogate.sources.storage import PersistFn, materialize, scratch

# Number of frames per scan split, and number of rows a task converts to Python objects at a time.
_FRAMES_PER_SPLIT = 16
_ROWS_PER_BATCH = 256
_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "bundle": pa.string(),
    }
)
_RECORD_TYPES = {
    "page_id": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload": pa.binary(),
}
_RECORD_SCHEMA = pa.schema(
    {name: _RECORD_TYPES.get(name, pa.string()) for name in Record._fields}
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Target sizes for frames (``frame_bytes``, uncompressed) and bundles (``bundle_bytes``, compressed).

    Larger frames compress better; smaller ones make fetching a single record cheaper.
    """

    frame_bytes: int = 1 << 18
    bundle_bytes: int = 1 << 26
    level: int = 3


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _build_captures(
    pages: DataFrame, min_revisit_bytes: int, persist: PersistFn
) -> DataFrame:
    """Return each distinct ``capture`` with its ``payload`` and, for revisits, its ``original``.

    Only digests are aggregated, and only pages whose payload may be a duplicate are shuffled.
    """
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    captures = captures.withColumn("sha1", F.unhex(F.sha1("payload")))
    captures = captures.selectExpr(
        "sha1", "struct(page_id, url, sha1) AS capture", "payload"
    )
    digest_counts = captures.groupBy("sha1").agg(
        F.max("capture").alias("original"), F.count("*").alias("copies")
    )
    duplicate_digests = persist(digest_counts.where("copies > 1").drop("copies"))
    candidates, unique_captures = split_by_bloom_filter(
        captures, duplicate_digests, ["sha1"]
    )
    is_revisit = f"capture != original AND length(payload) >= {min_revisit_bytes}"
    resolved = lookup(
        candidates.distinct(),
        duplicate_digests,
        ["sha1"],
        "left",
        spread_by=["capture"],
    )
    resolved = resolved.selectExpr(
        "capture", "payload", f"IF({is_revisit}, original, NULL) AS original"
    )
    return resolved.unionByName(unique_captures.drop("sha1"), allowMissingColumns=True)


def write_archive(
    pages: DataFrame,
    archive_path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as a new archive and return its index.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id (then URL; nulls sort lowest)
    is written as a response and the others as revisits. Rows with the same id, URL and payload are
    written once. A missing URL becomes ``about:blank``. Empty input produces no bundles. Fails if
    the archive already exists.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    open_atomic = make_atomic_writer(pages.sparkSession, archive_path)

    def save_bundle(content: bytes) -> str:
        path = f"bundles/{hashlib.sha256(content).hexdigest()[:32]}.warc.zst"
        with open_atomic(path) as stream:
            stream.write(content)
        return path

    def write_bundles(batches):
        rows = _rows(batches)
        while True:
            writer = BundleWriter(layout.frame_bytes, layout.level)
            index_entries = []
            for row in rows:
                capture = Capture(**row["capture"])
                original = row["original"] and Capture(**row["original"])
                if not index_entries:
                    writer.add(format_warcinfo(capture, date))
                record = format_capture(capture, date, row["payload"], original)
                index_entries.append(
                    (
                        capture.record_id,
                        capture.page_id,
                        *writer.add(record),
                        len(record),
                    )
                )
                if writer.compressed_bytes >= layout.bundle_bytes:
                    break
            if not index_entries:
                return
            yield *zip(*index_entries), [save_bundle(writer.finish())] * len(
                index_entries
            )

    with scratch(pages.sparkSession) as persist:
        index = map_batches(
            _build_captures(pages, min_revisit_bytes, persist),
            write_bundles,
            _INDEX_SCHEMA,
        )
        return write_table(index, f"{archive_path}/index.parquet")


def read_index(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the index: each record's ``record_id``, ``page_id``, ``bundle``, ``frame``, in-frame ``offset`` and ``length``."""
    return read_parquet(
        spark, [f"{archive_path}/index.parquet"], from_arrow_schema(_INDEX_SCHEMA)
    )


def scan_archive(
    spark: SparkSession, archive_path: str, *, payloads: bool = True
) -> DataFrame:
    """Read all responses and revisits with the fields of ``Record``, verifying each payload against its digest.

    Bundles are split at frame boundaries, which tasks locate through the seek table.
    """
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )
    get_filesystem = make_filesystem_factory(spark, archive_path)

    def read_splits(batches):
        for split in _rows(batches):
            with get_filesystem().open_input_file(split["bundle"]) as file:
                reader = BundleReader(file, file.size())
                for frame in range(reader.n_frames)[split["first"] :][
                    :_FRAMES_PER_SPLIT
                ]:
                    if records := list(parse_captures(reader.frame(frame))):
                        yield list(zip(*records))[: len(schema)]

    splits = (
        read_index(spark, archive_path)
        .selectExpr("bundle", f"frame - frame % {_FRAMES_PER_SPLIT} AS first")
        .distinct()
    )
    return map_batches(
        splits.repartition(shuffle_partitions(spark)), read_splits, schema
    )


def fetch_records(record_ids: DataFrame, archive_path: str) -> DataFrame:
    """Fetch one record per distinct ``record_id``, reading only the frames needed. Unknown ids are ignored."""
    get_filesystem = make_filesystem_factory(record_ids.sparkSession, archive_path)

    def read_positions(batches):
        for path, bundle_entries in groupby(_rows(batches), itemgetter("bundle")):
            with get_filesystem().open_input_file(path) as file:
                reader = BundleReader(file, file.size())
                for frame, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    data = reader.frame(frame)
                    records = b"".join(
                        data[entry["offset"] : entry["offset"] + entry["length"]]
                        for entry in frame_entries
                    )
                    yield list(zip(*parse_captures(records)))

    index = read_index(record_ids.sparkSession, archive_path)
    positions = index.join(
        record_ids.select("record_id").distinct(), "record_id", "left_semi"
    )
    positions = positions.repartition("bundle", "frame").sortWithinPartitions(
        "bundle", "frame"
    )
    return map_batches(positions, read_positions, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add ``refers_to``, the page id of each revisit's original response, and drop payloads and URLs.

    A revisit takes its payload size and digest from that response, or nulls if the response is missing.
    """
    records = materialize(records.drop("payload", "url"), "warc-records")
    responses = records.where("refers_to_record IS NULL")
    payload_cols = ("payload_bytes", "payload_digest")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    )
    revisits = records.where("refers_to_record IS NOT NULL").drop(*payload_cols)
    originals, _ = split_by_bloom_filter(originals, revisits, ["refers_to_record"])
    resolved = lookup(
        revisits, originals, ["refers_to_record"], "left", spread_by=["record_id"]
    )
    return responses.unionByName(resolved, allowMissingColumns=True)
