"""Run vectorized functions over text columns in Spark tasks, in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Small enough for the arrays derived from a chunk to fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# Per-row overhead added to the text size, so that chunks of very short texts are bounded too.
_ROW_BYTES = 512
# Each batch is copied several times off-heap, and Spark's default lets it reach 64 MB.
_BATCH_BYTES = 1 << 21
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names not in ``excluded``, comparing case-insensitively as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each chunk's ``text`` exceeds ``max_bytes`` by at most one row."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + _ROW_BYTES
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // max_bytes, prepend=-1)
        )
        for start, end in pairwise([*starts, len(sizes)]):
            yield batch.slice(start, end - start)


def record_batch(schema: pa.Schema, columns: Sequence) -> pa.RecordBatch:
    """Build a record batch with the given schema from lists, NumPy arrays or Arrow arrays."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _map_in_arrow(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing unused worker memory at the end of each task.

    Spark reads the batch size at execution time, so it stays set on the session. An existing value is not overridden.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        # Include the system pool because NumPy uses the same allocator.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: pa.Schema,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields sequences of columns instead of record batches."""
    return _map_in_arrow(
        df,
        lambda batches: (record_batch(schema, columns) for columns in func(batches)),
        from_arrow_schema(schema),
    )


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_col: str,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each group, sorted by ``sort_col``. Keys must be integers and group sizes must be bounded.

    Unlike ``applyInArrow``, this transfers many groups to and from Python per batch, which matters when most are small.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group_slices, current_key = [], None
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in group_cols])
            results = []
            for start, end in pairwise(
                [0, *np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, len(keys)]
            ):
                if group_slices and keys[start].tolist() != current_key:
                    results.append(
                        record_batch(schema, func(pa.concat_batches(group_slices)))
                    )
                    group_slices = []
                group_slices.append(batch.slice(start, end - start))
                current_key = keys[start].tolist()
            if results:
                yield pa.concat_batches(results)
        if group_slices:
            yield record_batch(schema, func(pa.concat_batches(group_slices)))

    return _map_in_arrow(
        df.repartition(*group_cols).sortWithinPartitions(*group_cols, sort_col),
        process_groups,
        from_arrow_schema(schema),
    )


def _passthrough_aliases(names: Sequence[str]) -> dict[str, str]:
    """Map column names to positional aliases that are safe to pass through a task. Only ``text`` keeps its name."""
    return {
        name: "text" if name == "text" else f"carried_{i}"
        for i, name in enumerate(names)
    }


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: pa.Schema,
    passthrough_cols: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``passthrough_cols`` plus the columns that ``func`` derives from each row's text, without a shuffle.

    A computed column replaces a passthrough column of the same name.
    """
    aliases = _passthrough_aliases(exclude_columns(passthrough_cols, schema.names))
    input_df = documents.select(
        *(
            column(name).alias(alias)
            for name, alias in (aliases | {"text": "text"}).items()
        )
    )

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, chunk_bytes):
            computed = record_batch(schema, func(chunk["text"]))
            yield pa.record_batch(
                chunk.columns[: len(aliases)] + computed.columns,
                [*aliases.values(), *schema.names],
            )

    fields = input_df.schema.fields[: len(aliases)] + from_arrow_schema(schema).fields
    return _map_in_arrow(input_df, append_columns, StructType(fields)).toDF(
        *aliases, *schema.names
    )


def filter_texts(
    documents: DataFrame, accept: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return the rows whose text satisfies ``accept``, with all columns unchanged and without a shuffle."""
    input_df = documents.toDF(*_passthrough_aliases(documents.columns).values())
    filtered_df = _map_in_arrow(
        input_df,
        lambda batches: (
            chunk.filter(accept(chunk["text"])) for chunk in split_batches(batches)
        ),
        input_df.schema,
    )
    return filtered_df.toDF(*documents.columns)
