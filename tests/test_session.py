"""Tests for the checkpoint and scratch directories that hold intermediate results."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from shipmeter.session import list_folders, scratch_folder, shared_folder


def make_stub_session(master, conf):
    """Return a mock SparkSession with no checkpoint directory set."""
    return Mock(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(shared_folder(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="shared by all executors"):
        shared_folder(make_stub_session("yarn", {}))


def test_scratch_folder_cleans_up_only_its_own_dir(spark):
    with scratch_folder(spark, "outer") as outer_dir:
        with scratch_folder(spark, "inner") as inner_dir:
            spark.range(1).write.parquet(f"{inner_dir}/rows")
        remaining_dirs = list_folders(spark, outer_dir.rpartition("/")[0])
    assert Path(outer_dir).name in remaining_dirs
    assert Path(inner_dir).name not in remaining_dirs
