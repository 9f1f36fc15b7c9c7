"""Where intermediate data goes: the session's checkpoint folder, else one under the warehouse."""

from __future__ import annotations

from regiopanel.sources import workspace


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)


class _Context:
    def __init__(self, checkpoint=None, conf_dir=None):
        self.checkpoint = checkpoint
        self.conf = _Conf({"spark.checkpoint.dir": conf_dir} if conf_dir else {})

    def getCheckpointDir(self):
        return self.checkpoint

    def getConf(self):
        return self.conf

    def setCheckpointDir(self, path):
        self.checkpoint = path + "/run-id"


class _Session:
    def __init__(self, context, warehouse="file:/shared/warehouse"):
        self.sparkContext = context
        self.conf = _Conf({"spark.sql.warehouse.dir": warehouse})


def test_uses_the_session_setting():
    assert workspace.checkpoint_root(_Session(_Context(checkpoint="hdfs:///ck/abc/"))) == "hdfs:///ck/abc"
    assert workspace.checkpoint_root(_Session(_Context(conf_dir="s3a://b/ck"))) == "s3a://b/ck"


def test_falls_back_to_the_warehouse_and_sets_it():
    ctx = _Context()
    root = workspace.checkpoint_root(_Session(ctx))
    assert root == "file:/shared/warehouse/_checkpoints/run-id"
    assert ctx.checkpoint == root


def test_new_dirs_are_fresh():
    session = _Session(_Context(checkpoint="hdfs:///ck"))
    a, b = workspace.new_dir(session, "store"), workspace.new_dir(session, "store")
    assert a != b and a.startswith("hdfs:///ck/store-")
