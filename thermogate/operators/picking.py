"""Select a small subset of envelopes by physical key without shuffling the rest.

The requested row ordinals of each source object are encoded as a bitmap and broadcast to the scan.
The bitmap grows with the input, so it is split into ranges of bounded size, each applied only to the
envelopes of its own source objects. Staging clusters envelopes by source object, so each scan can
use Parquet statistics to skip files outside its range.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogate.execution import concurrently
from thermogate.functions.columns import with_columns, alias_columns, union_by_name
from thermogate.sources.storage import PersistFn

# Maximum number of 64-bit words per broadcast, enough to cover at least 250 million envelopes.
_MAX_WORDS = 1 << 22
_RANGES_PER_BATCH = 4
_WORD_INDEX_EXPR = "shiftright(source_row, 6)"
_BIT_MASK_EXPR = "shiftleft(1L, int(source_row & 63))"


def _iter_range_predicates(words: DataFrame) -> Iterator[Column]:
    """Yield predicates that split the (source_object, word) key space into ranges of up to about ``_MAX_WORDS`` words."""
    n_ranges, boundaries = math.ceil(words.count() / _MAX_WORDS), []
    if n_ranges > 1:
        partitioned_words = words.repartitionByRange(
            n_ranges, "source_object", "word"
        ).withColumn("range", F.spark_partition_id())
        min_keys = partitioned_words.groupBy("range").agg(
            *alias_columns(first="min(struct(source_object, word))")
        )
        boundaries = sorted(min_keys.select("first.*").collect())[1:]
    # Keep the source_object bounds separate from the word bounds to allow Parquet predicate pushdown.
    object_col = F.col("source_object")
    word_col = F.col("word")
    lower_bounds = [
        (object_col >= name) & ((object_col > name) | (word_col >= index))
        for name, index in boundaries
    ]
    upper_bounds = [
        (object_col <= name) & ((object_col < name) | (word_col < index))
        for name, index in boundaries
    ]
    for lower, upper in zip([F.lit(True), *lower_bounds], [*upper_bounds, F.lit(True)]):
        yield lower & upper


def filter_by_key_bitmap(
    rows: DataFrame, keys: DataFrame, keep: PersistFn
) -> DataFrame:
    """Filter rows to the given physical keys. A 64-bit hash collision between bitmap words may add false positives."""
    words = keep(
        keys.groupBy("source_object", *alias_columns(word=_WORD_INDEX_EXPR)).agg(
            *alias_columns(bits=f"bit_or({_BIT_MASK_EXPR})")
        )
    )
    slot_expr = "xxhash64(source_object, word)"
    indexed_rows = with_columns(rows, word=_WORD_INDEX_EXPR, slot=slot_expr)

    def filter_range(predicate: Column) -> DataFrame:
        bitmap = (
            words.filter(predicate)
            .groupBy(*alias_columns(wanted_slot=slot_expr))
            .agg(*alias_columns(bits="bit_or(bits)"))
        )
        # Spark pushes the semi join down to the scan, so unmatched rows are dropped before any sort in the plan of ``rows``.
        join_condition = F.expr(f"slot = wanted_slot AND bits & {_BIT_MASK_EXPR} != 0")
        return keep(
            indexed_rows.filter(predicate)
            .join(F.broadcast(bitmap), join_condition, "left_semi")
            .select(*rows.columns)
        )

    task_batches = batched(
        (
            partial(filter_range, predicate)
            for predicate in _iter_range_predicates(words)
        ),
        _RANGES_PER_BATCH,
    )
    return union_by_name(
        matched_rows
        for tasks in task_batches
        for matched_rows in concurrently(rows.sparkSession, *tasks)
    )
