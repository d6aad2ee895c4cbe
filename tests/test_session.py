"""Test intermediate result storage and concurrent Spark actions."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rentloom.session import run_concurrently, scratch_table, get_shared_folder


def make_fake_cluster_session(conf):
    """Return a minimal cluster session stub for testing shared folder selection."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None, chosen=[])
    context.setCheckpointDir = context.chosen.append
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_folder(session) == "hdfs:///shared"
    assert session.sparkContext.chosen == ["hdfs:///shared/"]


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_scratch_table_is_written_to_shared_folder(spark):
    files = scratch_table(spark.range(3)).inputFiles()
    assert files and all(
        get_shared_folder(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_table_writes_only_data_files_and_detects_corruption(spark):
    scratch_df = scratch_table(
        spark.range(0, 10_000, 1, 1).selectExpr("xxhash64(id) AS noise")
    )
    (data_file,) = Path(urlparse(scratch_df.inputFiles()[0]).path).parent.iterdir()
    # Flip one bit to simulate file corruption.
    content = bytearray(data_file.read_bytes())
    content[len(content) // 2] ^= 1
    data_file.write_bytes(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scratch_df.collect()


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []

    def run_slow_action():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, run_slow_action)
    assert finished == [True]
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
