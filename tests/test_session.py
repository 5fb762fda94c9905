"""Finding the work folder: the configured shared folder, or a local fallback."""

from __future__ import annotations

import os

import pytest

from shoplens import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = f"app-{master}"
        self.checkpoint = None

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, value, master="local[2]"):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_configured_folder_is_used():
    assert session.work_dir(_Session("/shared/work", "spark://cluster:7077")) == "/shared/work"


def test_local_session_without_setting_gets_one_folder():
    stub = _Session(None)
    first = session.work_dir(stub)
    assert os.path.isdir(first) and session.work_dir(stub) == first
    assert stub.sparkContext.checkpoint.startswith(first)


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        session.work_dir(_Session(None, "yarn"))


def test_new_folder_is_fresh_each_time(spark):
    a, b = session.new_folder(spark, "job"), session.new_folder(spark, "job")
    assert a != b
    spark.range(1).write.parquet(a)
    assert spark.read.parquet(a).count() == 1


def test_shuffle_partitions_scale_with_input():
    assert session.shuffle_partitions_for(0, 8) == 16
    assert session.shuffle_partitions_for(100 * 2**40, 8000) == 409_600
    assert session.shuffle_partitions_for(10 * 2**30, 1000) == 2000
