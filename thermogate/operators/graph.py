"""Shortest paths over an edge table, with no depth limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermogate.execution import fits_broadcast, lookup, split_by_bloom_filter
from thermogate.functions.columns import with_columns, alias_columns, union_by_name
from thermogate.sources.formats import read_parquet, write_table
from thermogate.sources.storage import new_scratch_path

# Per-job overhead dominates on small graphs, so run several iterations in each job.
_SMALL_GRAPH_ITERATIONS_PER_JOB = 6


def shortest_paths(
    origins: DataFrame, edges: DataFrame, nearest_only: bool = False
) -> DataFrame:
    """Return each ``node`` reachable from an ``origin`` via ``edges(tail, head, length)``, with the minimum ``hops``.

    An origin reaches itself in 0 hops. With ``nearest_only``, each node keeps only its closest origin
    (the smallest on a tie), so the work stays linear in graph size regardless of the number of origins.

    Only paths that improve on known paths are extended, so the search terminates on cyclic graphs. Each job's
    results are checkpointed to shared storage: the plan does not grow with depth and a lost executor costs one job.
    """
    spark = origins.sparkSession
    folder = new_scratch_path(spark, "paths")
    key_columns = ["node"] if nearest_only else ["origin", "node"]
    sort_key = "hops, origin" if nearest_only else "hops"

    # Add zero-length self-loops so that a single join both extends and retains each path.
    forward_edges = edges.selectExpr("tail AS node", "head", "length", "1 AS move")
    self_loops = edges.selectExpr("head AS node", "head", "0 AS length", "0 AS move")
    initial_paths = origins.selectExpr(
        "origin", "origin AS node", "0 AS hops", "0 AS moves"
    )
    checkpoint_dirs = [f"{folder}/found-0"]
    frontier = write_table(initial_paths.distinct(), checkpoint_dirs[0])
    all_edges = write_table(
        union_by_name([forward_edges, self_loops]).distinct(), f"{folder}/steps"
    )
    can_broadcast = fits_broadcast(all_edges)
    iterations_per_job = _SMALL_GRAPH_ITERATIONS_PER_JOB if can_broadcast else 1

    def read_known_paths() -> DataFrame:
        return read_parquet(spark, checkpoint_dirs, initial_paths.schema)

    def select_shortest_paths(paths: DataFrame) -> DataFrame:
        return (
            paths.groupBy(*key_columns)
            .agg(*alias_columns(best=f"min(struct({sort_key}, moves))"))
            .selectExpr(*key_columns, "best.*")
        )

    def extend_paths(paths: DataFrame) -> DataFrame:
        if can_broadcast:
            joined = paths.join(F.broadcast(all_edges), "node")
        else:
            joined = lookup(
                all_edges.filter("move = 1"),
                paths,
                ["node"],
                "inner",
                spread_by=["head"],
                salts=4,
            )
        return select_shortest_paths(
            joined.selectExpr(
                "origin",
                "head AS node",
                "hops + length AS hops",
                "moves + move AS moves",
            )
        )

    def filter_improved_paths(paths: DataFrame) -> DataFrame:
        known_paths = read_known_paths()
        if not can_broadcast:
            # Use a Bloom filter to shuffle only the known paths that may share a key with a new path.
            paths = write_table(paths, f"{folder}/reached-{len(checkpoint_dirs)}")
            known_paths, _ = split_by_bloom_filter(known_paths, paths, key_columns)
        known_ranks = known_paths.selectExpr(
            *(f"{name} AS known_{name}" for name in key_columns),
            f"struct({sort_key}) AS known_rank",
        )
        join_conditions = [
            *(f"{name} = known_{name}" for name in key_columns),
            f"known_rank <= struct({sort_key})",
        ]
        return paths.join(
            known_ranks, F.expr(" AND ".join(join_conditions)), "left_anti"
        )

    while not frontier.isEmpty():
        extended_paths = with_columns(frontier, moves="0")
        for _ in range(iterations_per_job):
            extended_paths = extend_paths(extended_paths)
        checkpoint_dir = f"{folder}/found-{len(checkpoint_dirs)}"
        # A path with fewer moves than iterations has already been extended within this job.
        frontier = write_table(
            filter_improved_paths(extended_paths), checkpoint_dir
        ).filter(f"moves = {iterations_per_job}")
        checkpoint_dirs.append(checkpoint_dir)
    return select_shortest_paths(read_known_paths()).select("origin", "node", "hops")
