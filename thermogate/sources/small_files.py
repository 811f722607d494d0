"""Read and write output partitioned by a high-cardinality key, with at least one file per key.

On a mounted file system, Hadoop may spawn several processes per file just to set permissions, and
then commits the files sequentially. To avoid this, tasks write their files directly through Arrow.
Each file is written atomically, and a retried task produces the same file names. Other file systems
use Spark's writers. Listing, reading and hashing also run in tasks, so the driver holds no per-file metadata.

Rows with the same key must be contiguous within each partition, as ``formats.in_order`` ensures.
Keys must be non-null numbers or simple names.
"""

import hashlib
import os
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import csv
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermogate.execution import shuffle_partitions
from thermogate.sources import formats
from thermogate.sources.raw_files import make_atomic_writer
from thermogate.sources.storage import exists, qualify_path

_Encoder = Callable[[Iterator[pa.RecordBatch], pa.NativeFile], None]
_Decoder = Callable[[str, pa.Schema], Iterable[pa.RecordBatch]]

_FILE_SCHEME = "file:"
# Limits on each batch a task yields to Spark: number of paths and bytes of buffered file content.
_BATCH_NAMES = 1 << 8
_BATCH_BYTES = 1 << 22


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a mounted file system."""
    return qualify_path(spark, path).startswith(_FILE_SCHEME)


def _is_mounted(rows: DataFrame, path: str) -> bool:
    return is_mounted(rows.sparkSession, path)


def _require_path_absent(rows: DataFrame, path: str) -> None:
    if exists(rows.sparkSession, path):
        raise FileExistsError(path)


def _write_parts(
    rows: DataFrame,
    path: str,
    key: str,
    extension: str,
    rows_per_file: int,
    encode: _Encoder,
) -> None:
    open_atomic = make_atomic_writer(rows.sparkSession, path)
    write_id = uuid.uuid4().hex

    def split_by_file(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.RecordBatch]]:
        prefix = f"part-{TaskContext.get().partitionId():05d}-{write_id}"
        current_folder = None
        row_count = 0
        for batch in batches:
            key_runs = pc.run_end_encode(batch[key])
            data = batch.drop_columns(key)
            for key_value, (start, end) in zip(
                key_runs.values.to_pylist(),
                pairwise([0, *key_runs.run_ends.to_pylist()]),
            ):
                folder = f"{key}={quote(str(key_value), safe='')}"
                current_folder, row_count = folder, (
                    row_count if folder == current_folder else 0
                )
                while start < end:
                    file_index, rows_in_file = divmod(row_count, rows_per_file)
                    length = min(end - start, rows_per_file - rows_in_file)
                    yield f"{folder}/{prefix}-c{file_index:03d}.{extension}", data.slice(
                        start, length
                    )
                    start = start + length
                    row_count = row_count + length

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, slices in groupby(split_by_file(batches), itemgetter(0)):
            with open_atomic(file) as stream:
                encode(map(itemgetter(1), slices), stream)
        yield from ()

    rows.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def _write_lines(
    rows: DataFrame,
    line: Column,
    path: str,
    key: str,
    extension: str,
    header: bytes = b"",
    rows_per_file: int = sys.maxsize,
) -> None:
    def encode(batches: Iterator[pa.RecordBatch], stream: pa.NativeFile) -> None:
        stream.write(header)
        for batch in batches:
            stream.write(b"".join(batch["line"].to_pylist()))

    lines_df = rows.select(
        key, F.concat(line, F.lit("\n")).cast("binary").alias("line")
    )
    _write_parts(lines_df, path, key, extension, rows_per_file, encode)


def _map_files(
    spark: SparkSession,
    folders: Sequence[str],
    read: Callable[[Iterator[str]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Distribute subfolders across tasks and ``read`` their files, skipping hidden and empty files as Spark does."""
    roots = [
        qualify_path(spark, folder).removeprefix(_FILE_SCHEME) for folder in folders
    ]

    def list_visible_paths(folder: str) -> Iterator[str]:
        with os.scandir(folder) as entries:
            yield from (
                entry.path for entry in entries if not entry.name.startswith((".", "_"))
            )

    def list_subfolders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in batched(
            (path for root in roots for path in list_visible_paths(root)), _BATCH_NAMES
        ):
            yield pa.record_batch({"path": paths})

    def walk_files(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
        for batch in batches:
            pending = batch["path"].to_pylist()
            while pending:
                path = pending.pop()
                if os.path.isdir(path):
                    pending.extend(sorted(list_visible_paths(path), reverse=True))
                elif os.path.getsize(path):
                    yield path

    paths_df = spark.range(0, 1, 1, 1).mapInArrow(list_subfolders, "path string")
    repartitioned_df = paths_df.repartition(
        max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism), "path"
    )
    return repartitioned_df.mapInArrow(
        lambda batches: read(walk_files(batches)), schema
    )


def _read_parts(rows: DataFrame, path: str, key: str, decode: _Decoder) -> DataFrame:
    """Read back the part files that ``_write_parts`` wrote for ``rows``."""
    data_schema = rows.drop(key).schema.toNullable()
    arrow_schema = to_arrow_schema(data_schema)

    def read(files: Iterator[str]) -> Iterator[pa.RecordBatch]:
        buffered_batches, buffered_bytes = [], 0
        for file in files:
            key_value = pa.scalar(
                unquote(os.path.dirname(file).rpartition("=")[2]), pa.string()
            )
            for batch in decode(file, arrow_schema):
                typed_batch = (
                    batch if batch.schema == arrow_schema else batch.cast(arrow_schema)
                )
                buffered_batches.append(
                    typed_batch.append_column(key, pa.repeat(key_value, len(batch)))
                )
                buffered_bytes += batch.get_total_buffer_size()
                if (
                    buffered_bytes >= _BATCH_BYTES
                    or len(buffered_batches) >= _BATCH_NAMES
                ):
                    yield pa.concat_batches(buffered_batches)
                    buffered_batches, buffered_bytes = [], 0
        if buffered_batches:
            yield pa.concat_batches(buffered_batches)

    decoded_df = _map_files(
        rows.sparkSession, [path], read, data_schema.add(key, "string")
    )
    return decoded_df.withColumn(
        key, F.col(key).cast(rows.schema[key].dataType)
    ).select(rows.columns)


def hash_parts(spark: SparkSession, *folders: str) -> DataFrame:
    """Return the ``path``, name (``part``), ``bytes`` and ``sha256`` of each data file under the mounted folders."""

    def hash_file(file: str) -> dict:
        with open(file, "rb") as stream:
            digest = hashlib.file_digest(stream, "sha256").hexdigest()
            return {
                "path": _FILE_SCHEME + file,
                "part": os.path.basename(file),
                "bytes": stream.tell(),
                "sha256": digest,
            }

    def read(files: Iterator[str]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(chunk))
            for chunk in batched(map(hash_file, files), _BATCH_NAMES)
        )

    return _map_files(
        spark, folders, read, "path string, part string, bytes bigint, sha256 string"
    )


def write_tables(
    rows: DataFrame, path: str, key: str, read_once: bool = False
) -> DataFrame:
    """Write Parquet to a new folder, partitioned by ``key``, and return the written rows.

    ``read_once`` lowers per-file read overhead, but the result has no size statistics: materialize it before a join.
    """
    if not _is_mounted(rows, path):
        return formats.write_table(rows, path, [key])

    def encode(batches: Iterator[pa.RecordBatch], stream: pa.NativeFile) -> None:
        first_batch = next(batches)
        with pq.ParquetWriter(
            stream,
            first_batch.schema,
            store_schema=False,
            store_decimal_as_integer=True,
        ) as writer:
            writer.write_batch(first_batch)
            for batch in batches:
                writer.write_batch(batch)

    def decode(file: str, _: pa.Schema) -> Iterator[pa.RecordBatch]:
        with pa.OSFile(file) as stream:
            yield from pq.ParquetFile(stream).iter_batches(use_threads=False)

    _require_path_absent(rows, path)
    _write_parts(rows, path, key, "parquet", formats.PARQUET_ROWS_PER_FILE, encode)
    if read_once:
        return _read_parts(rows, path, key, decode)
    return formats.read_parquet(rows.sparkSession, [path], rows.schema)


def write_csvs(
    rows: DataFrame, path: str, key: str, read_once: bool = False
) -> DataFrame:
    """Write partitioned output like ``write_tables``, using the CSV dialect of ``formats.write_csv``."""
    if not _is_mounted(rows, path):
        return formats.write_csv(rows, path, [key])

    def decode(file: str, arrow_schema: pa.Schema) -> list[pa.RecordBatch]:
        # Each record must fit within a single block.
        read_options = csv.ReadOptions(
            use_threads=False, block_size=min(os.path.getsize(file), 1 << 30)
        )
        convert_options = csv.ConvertOptions(
            column_types=arrow_schema, null_values=[""], strings_can_be_null=True
        )
        with pa.OSFile(file) as stream:
            return csv.read_csv(
                stream,
                read_options,
                csv.ParseOptions(newlines_in_values=True),
                convert_options,
            ).to_batches()

    schema = rows.drop(key).schema
    line = formats.to_csv_line(schema.names)
    header = formats.build_empty_file(schema, "csv")
    _require_path_absent(rows, path)
    _write_lines(rows, line, path, key, "csv", header, formats.CSV_ROWS_PER_FILE)
    if read_once:
        return _read_parts(rows, path, key, decode)
    return formats.read_csv(rows.sparkSession, path, rows.schema)


def append_documents(rows: DataFrame, path: str, key: str) -> None:
    """Append the rows as JSON Lines, partitioned by ``key``."""
    if _is_mounted(rows, path):
        _write_lines(
            rows, formats.to_json_line(rows.drop(key).columns), path, key, "json"
        )
    else:
        formats.append_json(rows, path, [key])


def append_texts(rows: DataFrame, path: str, key: str, column: str) -> None:
    """Append the values of ``column`` as text lines, partitioned by ``key``."""
    if _is_mounted(rows, path):
        _write_lines(rows, F.col(column), path, key, "txt")
    else:
        rows.select(key, column).write.mode("append").partitionBy(key).text(path)
