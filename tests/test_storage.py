from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import Stop, tuples
from thermogate.sources import commits
from thermogate.sources.buckets import write_table_folder
from thermogate.sources.commits import CommitLog, get_latest_output_folder
from thermogate.sources.formats import write_table
from thermogate.sources.storage import scratch, new_scratch_path


def mock_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_uses_cluster_checkpoint_dir():
    assert new_scratch_path(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/thermogate-x-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session({}), "x")


def test_scratch_tables_are_removed_even_after_an_error(spark):
    with pytest.raises(Stop), scratch(spark) as materialize:
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        raise Stop
    assert not file.parent.parent.exists() and file.parent.parent.parent.exists()


def test_only_committed_folders_are_read(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        get_latest_output_folder(spark, out_dir)
    log = CommitLog(spark, out_dir)
    with log.append(epoch=4) as folder:
        write_table(spark.range(1), f"{folder}/t")
    with pytest.raises(Stop), log.append(epoch=5) as folder:
        write_table(spark.range(7), f"{folder}/t")
        raise Stop
    reopened = CommitLog(spark, out_dir)
    assert (reopened.epoch, tuples(reopened.read("t", {"id": "bigint"}))) == (4, [(0,)])


def test_compaction_preserves_rows_and_epoch_and_skips_old_generations(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(commits, "FOLD_AFTER", 2)
    schema = {"id": "bigint", "bucket": "int"}
    folders = []
    for epoch in range(7):
        log = CommitLog(spark, out_dir)
        with log.append(epoch) as folder:
            write_table_folder(
                spark.range(epoch, epoch + 1).selectExpr("id", "int(id % 2) AS bucket"),
                f"{folder}/t",
            )
        log.fold({"t": schema})
        folders.append(log.folders)
    reopened = CommitLog(spark, out_dir)
    assert (
        list(map(len, folders)) == [1, 1, 2, 1, 2, 2, 3]
        and folders[3] == folders[6][:1]
        and reopened.epoch == 6
    )
    assert sorted(tuples(reopened.read("t", schema))) == [
        (row_id, row_id % 2) for row_id in range(7)
    ]


def test_finds_latest_commit_for_any_log_length(spark, out_dir):
    for commit_number in range(1, 19):
        with CommitLog(spark, out_dir).replace() as folder:
            pass
        reopened = CommitLog(spark, out_dir)
        assert (reopened.number, reopened.folders) == (commit_number, [folder])


def test_stale_writer_fails_on_commit_conflict(spark, out_dir):
    slow_writer = CommitLog(spark, out_dir)
    fast_writer = CommitLog(spark, out_dir)
    with pytest.raises(
        FileExistsError
    ), slow_writer.append(), fast_writer.append() as committed_folder:
        pass
    assert CommitLog(spark, out_dir).folders == [committed_folder]
