"""Readers for the input tables, each stored as ``<name>.parquet`` (a file or a folder) in one data folder.

Some tables may instead be supplied in the export format of an upstream tool; see ``_HANDOVER_READERS``.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermogate.execution import repartition_if_needed
from thermogate.schemas import CURATED, PHYSICAL_KEY, TABLES, Schema, ddl
from thermogate.sources import files, openlineage
from thermogate.sources.formats import read_parquet
from thermogate.sources.storage import exists

_HANDOVER_READERS = {
    "envelopes": ("envelopes.csv", files.read_envelope_csv),
    "sensors": ("sensors.csv", files.read_registry_csv),
    "qa_reference": ("qa_reference.csv", files.read_qa_csv),
    "lineage_events": (openlineage.LOG_FILE, openlineage.read_events),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the Parquet path of a table in the data folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table_at(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet with the declared schema of the named table. Fail fast if the path is missing."""
    return spark.read.schema(ddl(TABLES[table_name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data folder."""
    if table_name in _HANDOVER_READERS and not exists(
        spark, table_path(data_dir, table_name)
    ):
        filename, reader = _HANDOVER_READERS[table_name]
        if exists(spark, f"{data_dir}/{filename}"):
            return reader(spark, f"{data_dir}/{filename}")
    return read_table_at(spark, table_path(data_dir, table_name), table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from the data folder."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def read_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the envelopes and repartition if needed, since type conversion costs far more per byte than the scan."""
    return repartition_if_needed(read_table(spark, data_dir, "envelopes"), PHYSICAL_KEY)


def read_intake(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the two curation inputs: envelopes and sensors."""
    return read_envelopes(spark, data_dir), read_table(spark, data_dir, "sensors")


def read_candidate(
    spark: SparkSession, path: str | None, partition_schema: Schema | None = None
) -> DataFrame:
    """Read curated rows with the release schema plus partition columns. Return an empty table if no path is given."""
    schema = CURATED | (partition_schema or {})
    return (
        read_parquet(spark, [path], ddl(schema))
        if path
        else create_local_table(spark, [], schema)
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a file stream that picks up newly added files."""
    reader = spark.readStream.schema(ddl(TABLES[table_name]))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The file source accepts a single file only as a glob pattern, hence the braces.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))


def create_local_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker and has a known size."""
    spark_schema = StructType.fromDDL(ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )
