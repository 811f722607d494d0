"""Partition stored state by record ID range, so that incremental runs read only the affected ranges.

IDs are sequential, so new records fall into a few ranges, whereas hash partitioning would spread them
across all partitions. Ranges are assigned round-robin to a fixed number of partition folders (buckets).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogate.functions.columns import with_columns, union_by_name
from thermogate.functions.values import normalize_identifier
from thermogate.schemas import Schema, ddl
from thermogate.sources.formats import read_parquet, write_table

BUCKET_SCHEMA = {"bucket": "int"}
# Both constants define the storage layout: state written with different values cannot be updated.
IDS_PER_RANGE = 1_000_000
NUM_BUCKETS = 1024
# Salt each bucket across _NUM_SLICES write tasks, in runs of _RUN_ROWS consecutive rows, which compress well.
_NUM_SLICES = 8
_RUN_ROWS = 1024


def with_bucket(df: DataFrame) -> DataFrame:
    """Add a ``bucket`` column derived from ``record_id``. IDs without a numeric suffix go to bucket -1."""
    numeric_suffix = f"try_cast(regexp_extract({normalize_identifier('record_id')}, '[0-9]{{1,18}}$', 0) AS BIGINT)"
    return with_columns(
        df,
        bucket=f"coalesce(int({numeric_suffix} DIV {IDS_PER_RANGE} % {NUM_BUCKETS}), -1)",
    )


def build_bucket_filter(df: DataFrame) -> Column:
    """Return a partition-pruning predicate that limits a scan of stored state to the buckets in ``df``."""
    return F.col("bucket").isin(
        [row.bucket for row in with_bucket(df).select("bucket").distinct().collect()]
    )


def repartition_for_bucketed_write(envelopes: DataFrame) -> DataFrame:
    """Rebalance bucketed rows to about the advisory partition size, as each task sorts all its output by ``bucket``."""
    salted = with_columns(
        envelopes,
        _slice=f"pmod(xxhash64(source_object, source_row DIV {_RUN_ROWS}), {_NUM_SLICES})",
    )
    return salted.hint("rebalance", "bucket", "_slice").drop("_slice")


def write_table_folder(df: DataFrame, path: str, gather: bool = False) -> DataFrame:
    """Write a table, partitioned by ``bucket`` if present. ``gather`` adds a shuffle to avoid small files."""
    partition_columns = [name for name in BUCKET_SCHEMA if name in df.columns]
    return write_table(
        df.hint("rebalance", *partition_columns) if gather else df,
        path,
        partition_columns,
    )


def read_table_folders(
    spark: SparkSession, paths: Sequence[str], schema: Schema
) -> DataFrame:
    """Read folders written by ``write_table_folder`` into a single DataFrame."""
    path_groups = [[path] for path in paths] if "bucket" in schema else [paths]
    return union_by_name(
        read_parquet(spark, group, ddl(schema)) for group in path_groups
    )
