"""Readers for input tables supplied as CSV instead of Parquet. Files without a ``batch_id`` column default to batch 0."""

from pyspark.sql import DataFrame, SparkSession

from thermogate.functions.columns import with_columns
from thermogate.functions.values import parse_exact_hundredths, parse_finite_number
from thermogate.schemas import ENVELOPES, STAGED_RECORD, TABLES, ddl
from thermogate.sources.formats import read_csv_header, read_csv


def read_envelope_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read envelopes or plain staged records. Source fields remain strings; an invalid row number raises an error."""
    if "batch_id" in read_csv_header(spark, path):
        return read_csv(spark, path, ddl(ENVELOPES))
    return with_columns(
        read_csv(spark, path, ddl(STAGED_RECORD)),
        batch_id="0L",
        staged_at="TIMESTAMP_NTZ '1970-01-01'",
    )


def read_registry_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a sensor registry CSV file."""
    return read_csv(spark, path, ddl(TABLES["sensors"]))


def read_qa_csv(spark: SparkSession, path: str) -> DataFrame:
    """A file of reference measurements. A value that is no decimal(8,2) raises an error."""
    df = with_columns(
        read_csv(spark, path, "record_id string, reference_c string"),
        number=parse_finite_number("reference_c"),
    )
    error_expr = "IF(reference_c IS NULL, NULL, raise_error('bad reference value: ' || reference_c))"
    reference_expr = (
        f"coalesce({parse_exact_hundredths('reference_c', 'number')}, {error_expr})"
    )
    return df.selectExpr(
        "record_id", f"{reference_expr} AS reference_c", "0L AS batch_id"
    )
