"""Inspect and read Parquet files stored in a binary column."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thermogate.functions.columns import text
from thermogate.schemas import Schema, ddl

_PARQUET_MAGIC = "PAR1"


def inspect_parquet(content_expr: str) -> Column:
    """Return a struct of the file's row count (``rows``) and ``columns`` (name and type), both null if it is unreadable.

    Spark's reader applies one schema to all files and fails on a corrupt one, so each file is opened
    with Arrow on the executor. All pages are decoded because a valid footer does not guarantee valid data.
    Types use Spark SQL names, with 'timestamp' for every precision and time zone. ``valid`` indicates
    that every value conforms to its type: strings are UTF-8, and no decimal exceeds its precision.
    """

    def to_spark_type_name(arrow_type: pa.DataType) -> str:
        if pa.types.is_dictionary(arrow_type):
            arrow_type = arrow_type.value_type
        if pa.types.is_timestamp(arrow_type):
            return "timestamp"
        if pa.types.is_decimal(arrow_type):
            return f"decimal({arrow_type.precision},{arrow_type.scale})"
        type_mapping = {
            "large_string": "string",
            "string_view": "string",
            "int64": "bigint",
            "bool": "boolean",
        }
        return type_mapping.get(str(arrow_type), str(arrow_type))

    def is_valid(batch: pa.RecordBatch) -> bool:
        try:
            batch.validate(full=True)
        except pa.ArrowInvalid:
            return False
        return True

    def summarize_file(buffer: pa.Buffer) -> dict:
        try:
            parquet_file = pq.ParquetFile(pa.BufferReader(buffer))
            batch_stats = [
                (batch.num_rows, is_valid(batch))
                for batch in parquet_file.iter_batches(use_threads=False)
            ]
            return {
                "rows": sum(num_rows for num_rows, _ in batch_stats),
                "valid": sum(num_rows for num_rows, valid in batch_stats if valid)
                == parquet_file.metadata.num_rows,
                "columns": [
                    (field.name, to_spark_type_name(field.type))
                    for field in parquet_file.schema_arrow
                ],
            }
        except (pa.ArrowException, OSError, ValueError):
            return {}

    @F.arrow_udf(
        "rows bigint, valid boolean, columns array<struct<name: string, type: string>>"
    )
    def inspect(files: pa.Array) -> pa.Array:
        column_struct = pa.struct([("name", pa.string()), ("type", pa.string())])
        summaries = [
            summarize_file(file.as_buffer()) if file.is_valid else {} for file in files
        ]
        return pa.array(
            summaries,
            pa.struct(
                {
                    "rows": pa.int64(),
                    "valid": pa.bool_(),
                    "columns": pa.list_(column_struct),
                }
            ),
        )

    return inspect(
        F.expr(
            f"IF(endswith({content_expr}, binary({text(_PARQUET_MAGIC)})), {content_expr}, NULL)"
        )
    )


def read_parquet_objects(files: DataFrame, schema: Schema) -> DataFrame:
    """Decode each ``content`` into rows, prepending the file's other columns. Timestamps are UTC, truncated to microseconds.

    The files must have passed ``inspect_parquet`` with columns matching ``schema``.
    """
    output_schema = StructType(
        files.drop("content").schema.fields + StructType.fromDDL(ddl(schema)).fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                parquet_file = pq.ParquetFile(
                    pa.BufferReader(content.as_buffer()),
                    coerce_int96_timestamp_unit="us",
                )
                for rows in parquet_file.iter_batches(use_threads=False):
                    passthrough_columns = [
                        pa.repeat(values[index], len(rows))
                        for values in batch.drop_columns("content").columns
                    ]
                    columns = zip(
                        passthrough_columns + rows.columns,
                        arrow_schema.types,
                        strict=True,
                    )
                    yield pa.record_batch(
                        [
                            values.cast(arrow_type, safe=False)
                            for values, arrow_type in columns
                        ],
                        schema=arrow_schema,
                    )

    return files.mapInArrow(decode_batches, output_schema)
