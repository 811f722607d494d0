"""Parquet, CSV, JSON Lines and raw file I/O. Writers produce directories of part files and never overwrite a path."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermogate.execution import shuffle_partitions

# Standard CSV options that preserve quotes, leading and trailing whitespace, and all line breaks on a round trip.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSS]'Z'",
}
# Limit file sizes because each part file is hashed whole and multiline CSV files are not splittable.
PARQUET_ROWS_PER_FILE = 4_000_000
CSV_ROWS_PER_FILE = 50_000

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_LOCK = threading.Lock()


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap file listing at one task per core. Spark's default of one per directory costs more than the listing itself."""
    with _LISTING_LOCK:
        original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_KEY,
            min(int(original_parallelism), spark.sparkContext.defaultParallelism),
        )
        try:
            yield
        finally:
            spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)


def in_order(
    rows: DataFrame, sort_columns: Sequence[str], folders: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort rows for writing, so a large output partition is spread across tasks.

    When partitioning by ``folders``, the file count dominates the cost, so small partitions are not coalesced.
    """
    if not folders:
        return rows.orderBy(*sort_columns)
    repartitioned = rows.repartitionByRange(
        shuffle_partitions(rows.sparkSession), *folders, *sort_columns
    )
    return repartitioned.sortWithinPartitions(*folders, *sort_columns)


def write_table(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Write Parquet partitioned by the ``folders`` columns and return the written rows."""
    rows.write.option("maxRecordsPerFile", PARQUET_ROWS_PER_FILE).partitionBy(
        *folders
    ).parquet(path)
    return read_parquet(rows.sparkSession, [path], rows.schema)


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read one or more Parquet directories into a single DataFrame."""
    with _limit_listing_parallelism(spark):
        return spark.read.schema(schema).parquet(*paths)


def write_csv(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """Write CSV with a header and return the written rows. Empty strings are read back as null."""
    rows.write.options(maxRecordsPerFile=CSV_ROWS_PER_FILE, **_CSV_OPTIONS).partitionBy(
        *folders
    ).csv(path)
    return read_csv(rows.sparkSession, path, rows.schema)


def to_csv_line(columns: Sequence[str]) -> Column:
    """Serialize the columns as ``write_csv`` does, without the line terminator."""
    return F.to_csv(F.struct(*columns), _CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read standard CSV with a header, failing on a header or record that does not match the schema."""
    with _limit_listing_parallelism(spark):
        return (
            spark.read.schema(schema)
            .options(mode="FAILFAST", enforceSchema="false", **_CSV_OPTIONS)
            .csv(path)
        )


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of the first file in a directory."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def build_empty_file(schema: StructType, file_format: str) -> bytes:
    """Return the bytes of a CSV or Parquet file with the given schema and no rows."""
    if file_format == "csv":
        return ",".join(f'"{name}"' for name in schema.names).encode() + b"\n"
    buffer = pa.BufferOutputStream()
    pq.write_table(to_arrow_schema(schema).empty_table(), buffer)
    return buffer.getvalue().to_pybytes()


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines and return the written rows."""
    rows.write.options(**_JSON_OPTIONS).json(path)
    return read_json(rows.sparkSession, path, rows.schema)


def to_json_line(columns: Sequence[str]) -> Column:
    """Serialize the columns as ``write_json`` does, without the line terminator."""
    return F.to_json(F.struct(*columns), _JSON_OPTIONS)


def append_json(rows: DataFrame, path: str, folders: Sequence[str] = ()) -> None:
    """Append JSON Lines files to a new or existing directory."""
    rows.write.mode("append").options(**_JSON_OPTIONS).partitionBy(*folders).json(path)


def read_json(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read JSON Lines as written by this module, failing on any line that does not match the schema."""
    with _limit_listing_parallelism(spark):
        return (
            spark.read.schema(schema)
            .options(mode="FAILFAST", **_JSON_OPTIONS)
            .json(path)
        )


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None, names: str = "*"
) -> DataFrame:
    """Recursively read files matching the ``names`` glob, one row per line. By default LF, CRLF and CR end a line."""
    with _limit_listing_parallelism(spark):
        return spark.read.text(
            path, lineSep=line_end, recursiveFileLookup=True, pathGlobFilter=names
        )


def read_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Recursively read data files as binary, one row per file with its ``path``, ``length`` and ``content``."""
    with _limit_listing_parallelism(spark):
        return (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(list(folders))
        )
