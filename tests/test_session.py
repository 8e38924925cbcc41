from __future__ import annotations

from unittest.mock import Mock

import pytest

from feedvitals.session import CHECKPOINT_DIR_KEY, new_work_dir, get_shared_dir


def make_mock_session(
    master: str, conf: dict[str, str], checkpoint_dir: str | None = None
) -> Mock:
    return Mock(
        conf=conf,
        sparkContext=Mock(master=master, getCheckpointDir=lambda: checkpoint_dir),
    )


def test_work_dirs_are_unique_and_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in new_work_dir(spark)
    assert new_work_dir(spark) != new_work_dir(spark)


@pytest.mark.parametrize("in_use", [None, "file:/elsewhere/1"])
def test_configured_checkpoint_dir_takes_precedence(in_use):
    session = make_mock_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"}, in_use)
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_checkpoint_dir_matching_config_is_reused():
    session = make_mock_session(
        "yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"}, "hdfs://names/shared/1"
    )
    assert get_shared_dir(session) == "hdfs://names/shared/1"
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_cluster_session_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_mock_session("yarn", {}))
