"""The work root: the shared checkpoint folder, or a local folder only for local sessions."""

from __future__ import annotations

import os

import pytest

from tallyspark.session import new_work_dir, work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("core settings cannot be changed at run time")


class _Session:
    """A stand-in for a session without a local SparkContext and without a checkpoint folder."""

    def __init__(self, master):
        self.conf = _Conf({"spark.master": master})

    @property
    def sparkContext(self):
        raise RuntimeError("no local SparkContext")


def test_configured_folder_is_used(spark):
    assert work_root(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(work_root(spark))


def test_local_session_without_setting_gets_one_stable_local_folder():
    session = _Session("local[2]")
    root = work_root(session)
    assert os.path.isdir(root) and work_root(session) == root


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_root(_Session("yarn"))
