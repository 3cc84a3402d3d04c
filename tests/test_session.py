from unittest import mock

import pytest

from quaywatch.session import (
    checkpointed,
    run_in_parallel,
    new_scratch_folder,
    get_shared_folder,
)
from tests.support import Outage


def test_scratch_folders_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpointed(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_scratch_folder(spark).startswith(checkpoint_dir)
    assert new_scratch_folder(spark) != new_scratch_folder(spark)


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_parallel_steps_all_finish_before_a_failure_is_raised(spark):
    failing_step = mock.Mock(side_effect=Outage)
    other_step = mock.Mock()
    with pytest.raises(Outage):
        run_in_parallel(spark, failing_step, other_step)
    other_step.assert_called_once()
