"""Where jobs keep their tables: the shared checkpoint folder, or a local fallback."""

from __future__ import annotations

import os

import pytest

from wayfare import session


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self.checkpoint_dir = checkpoint_dir

    def getCheckpointDir(self):
        return self.checkpoint_dir


class _Session:
    def __init__(self, master, conf):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(master)


def test_checkpoint_root_prefers_the_setting():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert session.checkpoint_root(s) == "hdfs://nn/shared/ckpt"
    assert session.shared_path(s, "tables", "x") == "hdfs://nn/shared/ckpt/wayfare/tables/x"


def test_local_session_without_setting_gets_its_own_folder():
    s = _Session("local[4]", {})
    root = session.checkpoint_root(s)
    assert os.path.isdir(root)
    assert s.conf.get("spark.checkpoint.dir") == root
    assert session.checkpoint_root(s) == root


def test_cluster_session_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Session("yarn", {}))


def test_dataset_tag_is_stable_and_distinct():
    assert session.dataset_tag("/data/sf1") == session.dataset_tag("/data/sf1/")
    assert session.dataset_tag("/data/sf1") != session.dataset_tag("/other/sf1")
