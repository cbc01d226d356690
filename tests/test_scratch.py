from unittest.mock import Mock

import pytest

from annals.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    ScratchSpace,
    materialize,
    shared_root,
)
from tests.helpers import list_files


def make_session(master, checkpoint_dir):
    spark = Mock()
    spark.conf.get = {CHECKPOINT_DIR_KEY: checkpoint_dir}.get
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_root_is_read_from_session_config():
    assert shared_root(make_session("yarn", "hdfs:///shared")) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_root(make_session(master, None))


def test_scratch_space_cleans_up_only_its_own_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("annals.sources.scratch.shared_root", lambda _: str(tmp_path))
    result = materialize(spark.range(3))
    files_before = list_files(tmp_path)
    with ScratchSpace(spark) as scratch:
        assert scratch.keep(spark.range(5)).count() == 5
        assert list_files(tmp_path) > files_before
    assert list_files(tmp_path) == files_before
    assert result.count() == 3
