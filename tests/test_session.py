"""Where jobs keep their intermediate tables."""

from __future__ import annotations

import pytest

from carelens.session import work_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, master, setting=None, folder=None):
        self.conf, self.sparkContext = _Conf(setting), _Context(master, folder)


def test_setting_wins_and_sets_context():
    s = _Session("yarn", setting="hdfs://shared/ck")
    assert work_root(s) == "hdfs://shared/ck" and s.sparkContext.folder == "hdfs://shared/ck"


def test_context_folder_is_used():
    s = _Session("yarn", folder="hdfs://shared/ck/uuid")
    assert work_root(s) == "hdfs://shared/ck/uuid"


def test_local_session_gets_its_own_folder():
    s = _Session("local[2]")
    root = work_root(s)
    assert root and s.sparkContext.folder == root and work_root(s) == root


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError):
        work_root(_Session("yarn"))


def test_live_session_has_a_root(spark):
    assert work_root(spark)
