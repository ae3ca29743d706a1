"""Where intermediate tables go."""

import os
from types import SimpleNamespace

import pytest

from soundcheck.llm.shared import shared_folder


def _session(**settings):
    return SimpleNamespace(conf={name.replace("_", "."): value for name, value in settings.items()})


def test_the_setting_decides():
    assert shared_folder(_session(spark_checkpoint_dir="/shared/", spark_master="spark://host")) == "/shared"


def test_without_the_setting_only_local_sessions_get_a_folder():
    local = _session(spark_master="local[2]")
    assert os.path.isdir(shared_folder(local)) and shared_folder(local) == shared_folder(local)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(_session(spark_master="spark://host"))
