from pathlib import Path
from unittest.mock import Mock

import pytest

from featurelab.runtime import get_shared_dir, spread, temporary_folder


def _session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_dir_uses_configured_checkpoint_dir():
    assert get_shared_dir(_session("yarn", "hdfs:///scratch/")) == "hdfs:///scratch"


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert Path(get_shared_dir(_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(_session("yarn", None))


def test_temporary_folder_deletes_only_its_own_directory(spark):
    with temporary_folder(spark, "outer") as outer:
        spark.range(1).write.parquet(outer)
        with temporary_folder(spark, "inner") as inner:
            spark.range(1).write.parquet(inner)
        assert Path(outer).exists() and not Path(inner).exists()


def test_spread_repartitions_only_when_there_are_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, parallelism)
    assert spread(partitioned_df, "id") is partitioned_df
    assert spread(spark.range(0, 100, 1, 1), "id").rdd.getNumPartitions() == parallelism
