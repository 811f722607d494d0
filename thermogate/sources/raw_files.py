"""List, hash, copy and write plain files on executors.

Spark's binary file reader skips empty files and loads each remaining file into a single value. This module
streams files through Arrow filesystems (local, HDFS, S3 or GCS) instead. Each ``path`` is relative to a
root directory. Task code is defined in nested functions so executors do not need this library installed.
"""

import hashlib
import os
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

import pyarrow as pa
from pyarrow.fs import (
    FileSelector,
    FileSystem,
    FileType,
    LocalFileSystem,
    SubTreeFileSystem,
)
from pyspark.sql import DataFrame, SparkSession

from thermogate.execution import shuffle_partitions
from thermogate.sources.storage import make_folder, qualify_path

_BLOCK_BYTES = 1 << 22
_HIDDEN_PATH_PATTERN = "(^|/)[._]"


def make_filesystem_factory(spark: SparkSession, root: str) -> Callable[[], FileSystem]:
    """Return a factory that tasks call to open a filesystem rooted at ``root``."""
    uri = qualify_path(spark, root)

    def open_filesystem() -> FileSystem:
        fs, base_path = (
            (LocalFileSystem(), uri[5:])
            if uri.startswith("file:")
            else FileSystem.from_uri(uri)
        )
        return SubTreeFileSystem(base_path, fs)

    return open_filesystem


def make_atomic_writer(
    spark: SparkSession, root: str
) -> Callable[[str], AbstractContextManager[pa.NativeFile]]:
    """Return a context manager factory that tasks use to atomically write a file in a subdirectory of ``root``."""
    make_folder(spark, root)
    open_filesystem = make_filesystem_factory(spark, root)

    def open_writer(path: str) -> Iterator[pa.NativeFile]:
        fs = open_filesystem()
        parent_dir = os.path.dirname(path)
        temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        fs.create_dir(parent_dir)
        with fs.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        fs.move(temp_path, path)

    return lambda path: contextmanager(open_writer)(path)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path``, ``size_bytes`` and ``stored_at`` of non-hidden files in the subdirectories of ``root``."""
    open_filesystem = make_filesystem_factory(spark, root)
    arrow_schema = pa.schema(
        {"path": pa.string(), "size_bytes": pa.int64(), "stored_at": pa.timestamp("us")}
    )

    def make_lister(file_type: FileType, recursive: bool) -> Callable:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs = open_filesystem()
            for directory in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                entries = fs.get_file_info(FileSelector(directory, recursive=recursive))
                entries = [
                    entry
                    for entry in entries
                    if entry.type == file_type
                    and not re.search(_HIDDEN_PATH_PATTERN, entry.path)
                ]
                rows = [
                    {
                        "path": entry.path,
                        "size_bytes": entry.size,
                        "stored_at": entry.mtime,
                    }
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return list_entries

    schema_ddl = "path string, size_bytes bigint, stored_at timestamp_ntz"
    directories = (
        spark.range(0, 1, 1, 1)
        .selectExpr("'' AS path")
        .mapInArrow(make_lister(FileType.Directory, False), schema_ddl)
    )
    return directories.repartition(shuffle_partitions(spark)).mapInArrow(
        make_lister(FileType.File, True), schema_ddl
    )


def hash_files(files: DataFrame, root: str, copy_to: str | None = None) -> DataFrame:
    """Add each file's ``sha256`` using constant memory. If ``copy_to`` is set, copy the exact bytes hashed to it."""
    open_filesystem = make_filesystem_factory(files.sparkSession, root)
    open_writer = copy_to and make_atomic_writer(files.sparkSession, copy_to)

    def hash_file(fs: FileSystem, path: str) -> str:
        hasher = hashlib.sha256()
        writer = open_writer(path) if open_writer else nullcontext()
        with fs.open_input_stream(
            path, compression=None
        ) as input_stream, writer as output_stream:
            while block := input_stream.read(_BLOCK_BYTES):
                hasher.update(block)
                if open_writer:
                    output_stream.write(block)
        return hasher.hexdigest()

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = open_filesystem()
        for batch in batches:
            checksums = [hash_file(fs, path) for path in batch["path"].to_pylist()]
            yield batch.append_column("sha256", pa.array(checksums, pa.string()))

    repartitioned = files.repartition(shuffle_partitions(files.sparkSession), "path")
    return repartitioned.mapInArrow(
        hash_batches, f"{files.schema.toDDL()}, sha256 string"
    )


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``path``, byte for byte. Paths must be unique and inside subdirectories."""
    open_writer = make_atomic_writer(files.sparkSession, root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                with open_writer(path) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    files.select("path", "content").mapInArrow(
        write_batches, "path string"
    ).write.format("noop").mode("append").save()
