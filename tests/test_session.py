import time
from types import SimpleNamespace

import pytest

from tallyhouse.session import default_settings, materialize, run_concurrently
from tallyhouse.sources.files import IterationCheckpointer, exists, scratch_folder

UNCONFIGURED_CLUSTER_SESSION = SimpleNamespace(
    conf={}, sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
)


def test_materialize_writes_to_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_default_settings_preserve_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with default_settings(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished


def test_scratch_folder_cleanup_preserves_other_files(spark, tmp_path):
    (tmp_path / "kept").write_text("mine")
    with scratch_folder(spark, str(tmp_path)) as scratch_dir:
        spark.range(1).write.parquet(f"{scratch_dir}/rows")
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_checkpointer_deletes_previous_iteration_after_writing_next(spark):
    checkpointer, df, checkpoint_files = (
        IterationCheckpointer(spark),
        spark.range(1, numPartitions=1),
        [],
    )
    for _ in range(3):
        df = checkpointer.conclude(checkpointer.store(df).selectExpr("id + 1 AS id"))
        checkpoint_files += df.inputFiles()
    assert df.collect() == [(3,)]
    assert [exists(spark, path) for path in checkpoint_files] == [False, False, True]
