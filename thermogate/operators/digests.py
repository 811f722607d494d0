"""Digests of tables, output files and the library source. All are independent of row order and partitioning."""

import hashlib
from collections.abc import Iterator, Sequence
from functools import cache
from importlib import resources
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from thermogate.execution import lookup, shuffle_partitions
from thermogate.functions.columns import alias_columns, union_by_name, text
from thermogate.functions.times import format_utc
from thermogate.schemas import CURATED, PHYSICAL_KEY
from thermogate.sources.formats import read_files
from thermogate.sources.storage import materialize

EMPTY_SHA256 = hashlib.sha256().hexdigest()

# About 4 MB of text.
_MAX_ROWS_IN_MEMORY = 20_000


def multiset_digest(columns: Sequence[str]) -> str:
    """Build a SQL aggregate for a 64-digit hex digest that detects modified, added, duplicated or missing rows.

    It sums two independently seeded row hashes, so partial aggregates can be merged without sorting.
    It only detects accidental changes; to detect tampering, use ``content_digests`` or per-file digests.
    """
    # xxhash64 skips nulls, so prefix each value with a null indicator.
    hash_args = ", ".join(f"isnull(`{name}`), `{name}`" for name in columns)
    hash_sums = ", ".join(
        f"string(sum(CAST(xxhash64({seed}, {hash_args}) AS DECIMAL(28,0))))"
        for seed in (1, 2)
    )
    return f"sha2(concat_ws(':', string(count(*)), {hash_sums}), 256)"


def fingerprint_tables(**tables: DataFrame) -> dict[str, dict]:
    """Return each table's row count (``records``) and the ``multiset_digest`` of all its columns, keyed by name."""
    summaries = union_by_name(
        df.select(
            *alias_columns(
                name=text(name), records="count(*)", digest=multiset_digest(df.columns)
            )
        )
        for name, df in tables.items()
    )
    return {
        row.name: {"records": row.records, "digest": row.digest}
        for row in summaries.collect()
    }


def part_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Return the ``path``, file name (``part``), ``bytes`` and ``sha256`` of every data file under the folders."""
    files = read_files(spark, *folders)
    return files.selectExpr(
        "path",
        "split_part(path, '/', -1) AS part",
        "length AS bytes",
        "sha2(content, 256) sha256",
    )


def summarize_files(files: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Aggregate ``part_files`` output into total ``bytes`` and a combined ``sha256`` per group.

    Regardless of file count, the digest is the SHA-256 of one ``<name> <bytes> <sha256>`` line per file, sorted by name.
    """
    listing_expr = r"array_join(sort_array(collect_list(concat(part, ' ', bytes, ' ', sha256, '\n'))), '')"
    return files.groupBy(*group_columns).agg(
        *alias_columns(bytes="sum(bytes)", sha256=f"sha2({listing_expr}, 256)")
    )


def _to_canonical_lines(df: DataFrame, key: str) -> DataFrame:
    field_exprs = ", ".join(
        f"coalesce({format_utc(name) if dtype == 'timestamp_ntz' else f'string({name})'}, '')"
        for name, dtype in CURATED.items()
    )
    return df.selectExpr(key, f"binary(concat_ws('|', {field_exprs})) AS text")


def _hash_in_memory(lines: DataFrame, key: str) -> DataFrame:
    text_expr = r"array_join(sort_array(collect_list(string(text))), '\n')"
    return (
        lines.repartition(key)
        .groupBy(key)
        .agg(*alias_columns(row_count="count(*)", digest=f"sha2({text_expr}, 256)"))
    )


def _sort_into_blocks(lines: DataFrame, key: str) -> DataFrame:
    """Sort the lines across executors and concatenate them into blocks, with ``position`` giving the block order."""

    def concat_lines_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = pc.run_end_encode(batch.column(key))
            blocks = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch.column("text")
            )
            block_text = pc.binary_join(
                blocks, pa.scalar(b"\n", batch.column("text").type)
            )
            yield pa.record_batch(
                {key: runs.values, "text": block_text, "lines": blocks.value_lengths()}
            )

    partitioned = lines.repartitionByRange(
        shuffle_partitions(lines.sparkSession), key, "text"
    )
    blocks = partitioned.sortWithinPartitions(key, "text").mapInArrow(
        concat_lines_by_key, f"{lines.schema.toDDL()}, lines int"
    )
    return blocks.selectExpr("*", "monotonically_increasing_id() AS position")


def _hash_streaming(lines: DataFrame, key: str) -> DataFrame:
    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for key_value, key_blocks in groupby(blocks, itemgetter(key)):
            hasher, row_count = hashlib.sha256(), 0
            for block in key_blocks:
                hasher.update(b"\n" if row_count else b"")
                hasher.update(block["text"])
                row_count += block["lines"]
            yield pa.record_batch(
                {
                    key: [key_value],
                    "row_count": [row_count],
                    "digest": [hasher.hexdigest()],
                }
            )

    sorted_blocks = (
        _sort_into_blocks(lines, key)
        .repartition(key)
        .sortWithinPartitions(key, "position")
    )
    return sorted_blocks.mapInArrow(
        hash_blocks, f"{key} {dict(lines.dtypes)[key]}, row_count bigint, digest string"
    )


def content_digests(
    df: DataFrame,
    key: str = "candidate_id",
    sizes: DataFrame | None = None,
    rows_in_memory: int = _MAX_ROWS_IN_MEMORY,
) -> DataFrame:
    """Return the ``row_count`` and SHA-256 ``digest`` of the release rows per ``key``, hashed as sorted text lines.

    Keys with up to ``rows_in_memory`` rows are hashed in a single aggregation. Larger keys are formatted and
    sorted across the cluster, then streamed through one task per key in constant memory, because SHA-256
    is sequential. Rows are counted eagerly to choose between the two strategies,
    unless ``sizes`` provides an approximate ``row_count`` per key.
    """
    if sizes is None:
        sizes = df.groupBy(key).agg(*alias_columns(row_count="count(*)"))
    large_keys = sizes.filter(f"row_count > {rows_in_memory}").select(key)
    if large_keys.isEmpty():
        return _hash_in_memory(_to_canonical_lines(df, key), key)
    large_keys = materialize(large_keys, "large-keys")
    small_key_lines, large_key_lines = (
        _to_canonical_lines(
            lookup(df, large_keys, [key], how, spread_by=["record_id", *PHYSICAL_KEY]),
            key,
        )
        for how in ("left_anti", "left_semi")
    )
    return union_by_name(
        [_hash_in_memory(small_key_lines, key), _hash_streaming(large_key_lines, key)]
    )


@cache
def code_sha256() -> str:
    """Hash the library's source files to identify the code version in manifests and run records."""
    hasher = hashlib.sha256()
    pending = [resources.files("thermogate")]
    while pending:
        entry = pending.pop()
        if entry.is_dir():
            pending.extend(sorted(entry.iterdir(), key=lambda child: child.name))
        elif entry.name.endswith(".py"):
            hasher.update(hashlib.sha256(entry.read_bytes()).digest())
    return hasher.hexdigest()
