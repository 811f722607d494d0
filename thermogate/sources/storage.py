"""Helpers for folders and small JSON documents on any file system that Spark supports."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from thermogate.execution import fits_broadcast
from thermogate.sources.formats import write_table

# Persistence strategy for an intermediate result that is used more than once; see ``scratch``.
PersistFn = Callable[[DataFrame], DataFrame]


def recompute(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, so they are recomputed on each use (a no-op ``PersistFn``)."""
    return rows


def persist_for_size_stats(rows: DataFrame, persist: PersistFn) -> DataFrame:
    """Persist a result that is probably small but inherits the size estimate of the large table it was filtered from.

    Joins are then planned with its actual size, which may avoid shuffling the other side.
    """
    return rows if fits_broadcast(rows) else persist(rows)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI, in the format Spark uses for the files under it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_document(spark: SparkSession, path: str, document: dict) -> str:
    """Atomically write a JSON document of bounded size and return its SHA-256. Fail if the path exists."""
    content = json.dumps(document, indent=2).encode() + b"\n"
    fs, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{target_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)
    return hashlib.sha256(content).hexdigest()


def read_document(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by ``write_document``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="thermogate-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, where files outlive any executor."""
    return f"{_get_checkpoint_dir(spark)}/thermogate-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the rows as a table in shared storage. It is not cleaned up, as a returned plan may still read it."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose))


def retain(rows: DataFrame) -> DataFrame:
    """Materialize rows for a plan that is returned unevaluated. Do not use this ``PersistFn`` for restricted data."""
    return materialize(rows, "retained")


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder in shared storage and delete it on exit."""
    folder = new_scratch_path(spark, "scratch")
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function that materializes a DataFrame as a table in shared storage and returns that table.

    This truncates lineage in a way that survives executor loss and gives later joins accurate size statistics.
    The tables may contain restricted values, so their temporary folder is deleted on exit.
    """
    with scratch_folder(spark) as folder:
        yield lambda rows: write_table(rows, f"{folder}/{uuid.uuid4().hex}")
