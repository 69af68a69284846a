from unittest.mock import Mock

import pytest

from cartlake.errors import CartlakeError, StepsFailed
from cartlake.session import (
    checkpoint_root,
    default_settings,
    run_concurrently,
    scratch_path,
)
from cartlake.sources.warehouse import Warehouse


def session_without_settings(master):
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = None
    return spark


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_path(spark, "job")
    second = scratch_path(spark, "job")
    assert first != second
    assert first.removeprefix("file:").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_cluster_does_not_fall_back_to_local_disk(master):
    with pytest.raises(CartlakeError, match="spark.checkpoint.dir"):
        checkpoint_root(session_without_settings(master))
    with pytest.raises(CartlakeError, match="spark.cartlake.warehouse.url"):
        Warehouse.from_settings(session_without_settings(master))


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {user_key: "3", unset_key: "5"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == ("8", None)


def test_failed_step_is_reported_after_other_steps_finish(spark):
    finished = []
    steps = {"broken": lambda: 1 / 0, "sound": lambda: finished.append("sound")}
    with pytest.raises(StepsFailed, match="nightly job failed for broken"):
        run_concurrently(spark, "nightly job", steps)
    assert finished == ["sound"]
