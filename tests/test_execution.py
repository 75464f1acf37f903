"""Tests for checkpoint directory selection and error handling in concurrent steps."""

from unittest.mock import Mock

import pytest

from turnwire.execution import run_concurrently, get_shared_dir


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", "hdfs:///scratch")
    assert get_shared_dir(spark) == "hdfs:///scratch"
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_falls_back_to_temp_dir_only_in_local_mode():
    assert "turnwire-" in get_shared_dir(session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session("yarn", None))


def test_run_concurrently_raises_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
