"""Atomic commits for outputs stored as plain files.

A job writes to a new folder that is not yet visible to readers, then commits it by writing the next numbered
entry in ``_commits``, which lists the active folders. A failure before the commit leaves the previous
state readable. Nothing is overwritten or deleted. Concurrent writers to the same output are not supported.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from thermogate.functions.columns import with_columns, alias_columns
from thermogate.schemas import Schema
from thermogate.sources.buckets import read_table_folders, write_table_folder
from thermogate.sources.storage import (
    exists,
    read_document,
    new_scratch_path,
    write_document,
)
from thermogate.sources.tables import create_local_table

# Compaction threshold: this many folders of one generation are merged into one folder of the next.
FOLD_AFTER = 12


class CommitLog:
    """The committed state of one output folder, as of the time it was opened or last committed to.

    ``number`` is the latest commit number, ``folders`` lists the active data folders, and ``epoch`` is
    the ID of the last committed streaming micro-batch, or -1 if there is none.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.number = self._last_number()
        latest_commit = (
            read_document(spark, self._path(self.number))
            if self.number
            else {"folders": [], "epoch": -1}
        )
        self._names: list[str] = latest_commit["folders"]
        self._generations: list[int] = latest_commit.get(
            "generations", [0] * len(self._names)
        )
        self.epoch: int = latest_commit["epoch"]

    @property
    def folders(self) -> list[str]:
        """The paths of the active folders, oldest first."""
        return [f"{self.root}/{name}" for name in self._names]

    def append(self, epoch: int | None = None) -> AbstractContextManager[str]:
        """Yield a new folder that is appended to the active folders if the block succeeds."""
        return self._commit(len(self._names), epoch, 0)

    def replace(self, epoch: int | None = None) -> AbstractContextManager[str]:
        """Yield a new folder that replaces the active folders if the block succeeds."""
        return self._commit(0, epoch, max(self._generations, default=0))

    def read(self, table: str, schema: Schema) -> DataFrame:
        """Read a Parquet table across all active folders."""
        if not self._names:
            return create_local_table(self.spark, [], schema)
        return read_table_folders(
            self.spark, [f"{folder}/{table}" for folder in self.folders], schema
        )

    def as_revision(self, rows: DataFrame) -> DataFrame:
        """Tag rows with the next commit number, so they supersede earlier rows with the same key in ``read_latest``."""
        return with_columns(rows, revision=f"{self.number + 1}L")

    def read_latest(self, table: str, schema: Schema, key: Sequence[str]) -> DataFrame:
        """Merge appended upserts on read, returning the row with the highest ``revision`` for each key."""
        df = self.read(table, {"revision": "bigint", **schema})
        if len(self._names) > 1:
            value_columns = ", ".join(name for name in schema if name not in key)
            df = (
                df.groupBy(*key)
                .agg(
                    *alias_columns(latest=f"max_by(struct({value_columns}), revision)")
                )
                .select(*key, "latest.*")
            )
        return df.select(*schema)

    def fold(self, tables: Mapping[str, Schema]) -> None:
        """Compact the latest folders into one once their generation reaches ``FOLD_AFTER`` folders.

        Calling this after every commit keeps the folder count and write amplification logarithmic
        in the number of commits. ``tables`` must include every table to be retained.
        """
        while self._generations:
            latest_generation = self._generations[-1]
            num_folders = len(
                list(
                    takewhile(
                        lambda generation: generation <= latest_generation,
                        reversed(self._generations),
                    )
                )
            )
            if num_folders < FOLD_AFTER:
                return
            with self._commit(
                len(self._names) - num_folders, None, latest_generation + 1
            ) as compacted_folder:
                for table, schema in tables.items():
                    paths = [
                        f"{folder}/{table}" for folder in self.folders[-num_folders:]
                    ]
                    write_table_folder(
                        read_table_folders(self.spark, paths, schema),
                        f"{compacted_folder}/{table}",
                        gather=True,
                    )

    def _path(self, number: int) -> str:
        return f"{self.root}/_commits/{number:010d}.json"

    def _last_number(self) -> int:
        # Commit numbers are contiguous, so an exponential search finds the last one without a directory listing.
        last, step = 0, 1
        while step:
            if exists(self.spark, self._path(last + step)):
                last, step = last + step, step * 2
            else:
                step //= 2
        return last

    @contextmanager
    def _commit(self, kept: int, epoch: int | None, generation: int) -> Iterator[str]:
        number = self.number + 1
        epoch = self.epoch if epoch is None else epoch
        name = f"v{number}-{uuid.uuid4().hex[:12]}"
        names = [*self._names[:kept], name]
        generations = [*self._generations[:kept], generation]
        yield f"{self.root}/{name}"
        write_document(
            self.spark,
            self._path(number),
            {"folders": names, "generations": generations, "epoch": epoch},
        )
        self.number, self._names, self._generations, self.epoch = (
            number,
            names,
            generations,
            epoch,
        )


def job_output(
    spark: SparkSession, out_dir: str | None, purpose: str
) -> AbstractContextManager[str]:
    """Yield the output folder for a job run. On success, it replaces the previous run's output."""
    return CommitLog(spark, out_dir or new_scratch_path(spark, purpose)).replace()


def get_latest_output_folder(spark: SparkSession, out_dir: str) -> str:
    """Return the output folder of a job's last successful run."""
    folders = CommitLog(spark, out_dir).folders
    if not folders:
        raise FileNotFoundError(f"no run has completed in {out_dir}")
    return folders[-1]


def resolve_data_dir(spark: SparkSession, folder: str) -> str:
    """Return a ``data_dir`` path or glob for another job's committed tables, or ``folder`` if it has no commits."""
    names = [path.rpartition("/")[2] for path in CommitLog(spark, folder).folders]
    return (
        f"{folder}/{{{','.join(names)}}}"
        if len(names) > 1
        else "/".join([folder, *names])
    )
