"""Spark execution helpers: size estimates, skew-safe joins and rankings, and concurrent actions."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogate.functions.columns import with_columns

# Below this size, an extra shuffle stage costs more than the added parallelism saves.
_MIN_REPARTITION_BYTES = 1 << 19
# Maximum Bloom filter size in 64-bit words. The false positive rate is about 3% at 16 million keys.
_BLOOM_FILTER_WORDS = 1 << 21


def _get_sql_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().conf()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return _get_sql_conf(spark).numShufflePartitions()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes for a scan and pessimistic after a join."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows)
        <= _get_sql_conf(rows.sparkSession).autoBroadcastJoinThreshold()
    )


def is_single_wave(scan: DataFrame) -> bool:
    """Return whether the scan runs in about one wave of tasks, so a straggler would leave the other cores idle."""
    spark = scan.sparkSession
    bytes_per_wave = (
        spark.sparkContext.defaultParallelism
        * _get_sql_conf(spark).filesMaxPartitionBytes()
    )
    return _MIN_REPARTITION_BYTES <= estimated_bytes(scan) < 2 * bytes_per_wave


def repartition_if_needed(scan: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition a scan across all cores only if it has so few input splits that most cores would be idle."""
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if (
        is_single_wave(scan)
        and 2 * scan._jdf.queryExecution().toRdd().getNumPartitions() <= parallelism
    ):
        return scan.repartition(parallelism, *partition_cols)
    return scan


def salt_count(table: DataFrame, min_salts: int) -> int:
    """Return one salt per core, capped to keep data per core within the broadcast threshold, but at least ``min_salts``."""
    spark = table.sparkSession
    budget_bytes = (
        spark.sparkContext.defaultParallelism
        * _get_sql_conf(spark).autoBroadcastJoinThreshold()
    )
    return max(
        min_salts,
        min(
            spark.sparkContext.defaultParallelism,
            budget_bytes // max(estimated_bytes(table), 1),
        ),
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    salts: int = 8,
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, with a smaller lookup ``table``.

    The table is broadcast if it is small enough. Otherwise it is replicated once per salt, and
    ``rows`` is salted with a hash of ``spread_by``, which should vary within a join key.
    Salting also forces a dedicated shuffle on both sides. Adaptive query execution needs that to
    split a partition that is still skewed, for example by exact duplicates: it does not apply skew
    handling to a join directly above an aggregate.

    ``salts`` is the minimum salt count; the actual count scales with the cluster. Pass 1 for unskewed keys to fix it at 1.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot keep unmatched rows of its table: {how}")
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), list(on), how)
    salts = salt_count(table, salts) if salts > 1 else 1
    salted_df = with_columns(
        rows, _salt=f"int(pmod(xxhash64({', '.join(spread_by)}), {salts}))"
    )
    replicated_df = table.selectExpr("*", f"explode(sequence(0, {salts - 1})) AS _salt")
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def mark_possible_matches(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Add a ``_possible`` flag without shuffling ``rows``. It is false only if the key is definitely not in ``table``.

    The keys are broadcast as a Bloom filter of bounded size. More keys raise the false positive
    rate but never cause false negatives. The key columns must have the same types on both sides.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod(_hash, {_BLOOM_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in (34, 40, 46, 52)
    )
    bloom_df = (
        with_columns(table, _hash=key_hash, _word=word_index)
        .groupBy("_word")
        .agg(F.expr(f"bit_or({mask}) AS _bits"))
    )
    probe_df = with_columns(rows, _hash=key_hash, _word=word_index).join(
        F.broadcast(bloom_df), "_word", "left"
    )
    return with_columns(
        probe_df, _possible=f"({mask}) & ~coalesce(_bits, 0L) = 0"
    ).drop("_hash", "_word", "_bits")


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches in ``table`` and definite non-matches, using ``mark_possible_matches``."""
    flagged_df = mark_possible_matches(rows, table, on)
    return flagged_df.filter("_possible").drop("_possible"), flagged_df.filter(
        "NOT _possible"
    ).drop("_possible")


def split_possible_duplicates(
    rows: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows with a definitely unique key. Only the keys are shuffled."""
    return split_by_bloom_filter(
        rows, rows.groupBy(*on).count().filter("count > 1"), on
    )


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    salts: int = 8,
) -> DataFrame:
    """Run a ``lookup`` for wide rows with a low match rate. Rows ruled out by a Bloom filter skip the shuffle."""
    if fits_broadcast(table):
        return lookup(rows, table, on, how, spread_by=spread_by, salts=salts)
    possible_matches_df, unmatched_df = split_by_bloom_filter(rows, table, on)
    joined_df = lookup(
        possible_matches_df, table, on, how, spread_by=spread_by, salts=salts
    )
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def top_n_per_group(
    rows: DataFrame, group_by: str, order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in ``place``, without shuffling a whole group to one task.

    Spark applies a small limit in each task before the shuffle. For a larger limit, each group is
    first ranked within hash buckets. ``order_by`` must order the rows of a group without ties.
    """
    order_clause = ", ".join(order_by)

    def rank_and_limit(df: DataFrame, partition_by: str) -> DataFrame:
        rank_expr = (
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_clause})"
        )
        return with_columns(df, place=rank_expr).filter(f"place <= {limit}")

    if limit > _get_sql_conf(rows.sparkSession).windowGroupLimitThreshold():
        rows = rank_and_limit(
            rows,
            f"{group_by}, pmod(xxhash64({order_clause}), {4 * shuffle_partitions(rows.sparkSession)})",
        )
    return rank_and_limit(rows, group_by)


def concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Shared inputs must be read from files. Spark evaluates expressions over in-memory rows during
    query planning, and two threads that do so with the same expressions get incorrect results.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
