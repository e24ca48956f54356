"""Where jobs keep what they write: the setting, the context's folder, or an error."""

from __future__ import annotations

import pytest

from quillspark.session import shared_root


class Context:
    def __init__(self, folder=None):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class Session:
    """Stands in for a session, since one process has one Spark context with one folder."""

    def __init__(self, setting=None, folder=None):
        self.conf = {"spark.checkpoint.dir": setting} if setting else {}
        self.sparkContext = Context(folder)


def test_setting_wins_and_becomes_the_checkpoint_folder():
    session = Session(setting="hdfs:///shared/")
    assert shared_root(session) == "hdfs:///shared"
    assert session.sparkContext.folder == "hdfs:///shared/"


def test_folder_set_on_the_context_is_used():
    assert shared_root(Session(folder="hdfs:///set")) == "hdfs:///set"


def test_without_a_folder_the_error_names_the_setting():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(Session())
