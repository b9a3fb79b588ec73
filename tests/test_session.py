"""Test checkpoint directory resolution, using mock sessions to simulate other deployments."""

from unittest.mock import Mock

import pytest

from tidetable.session import get_shared_dir


def make_mock_session(master, settings):
    context = Mock(master=master)
    context.getCheckpointDir.return_value = None
    return Mock(sparkContext=context, conf=settings)


@pytest.mark.parametrize("master", ["yarn", "local[8]"])
def test_uses_configured_checkpoint_dir(master):
    spark = make_mock_session(master, {"spark.checkpoint.dir": "hdfs:///scratch"})
    assert get_shared_dir(spark) == "hdfs:///scratch"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master, {}))
