"""Tests for behavior required to run on a multi-node cluster."""

import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from daymark.models import forecast, seasonality
from daymark.operators import paths
from daymark.operators.joins import get_shuffle_partitions
from daymark.session import changed_settings
from daymark.sources.workspace import new_temp_path, get_shared_dir


def make_mock_session(master, conf):
    """Return a mock SparkSession with a default parallelism of 2 and no checkpoint directory set."""
    spark_context = SimpleNamespace(
        master=master,
        defaultParallelism=2,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda directory: None,
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_temp_paths_use_configured_checkpoint_dir():
    session = make_mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path = new_temp_path(session, "job")
    second_path = new_temp_path(session, "job")
    assert first_path != second_path and first_path.startswith(
        "hdfs:///shared/daymark/job-"
    )


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn", {}))


def test_shuffle_partitions_are_not_capped_by_current_cluster_size(spark):
    conf = spark.newSession().conf
    conf.unset("spark.sql.shuffle.partitions")
    assert (
        get_shuffle_partitions(make_mock_session("yarn", conf)),
        get_shuffle_partitions(make_mock_session("local[2]", conf)),
    ) == (200, 2)
    conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "5000")
    assert get_shuffle_partitions(make_mock_session("yarn", conf)) == 5000


def test_executor_functions_unpickle_without_importing_package(tmp_path):
    pickled_functions = cloudpickle.dumps(
        [
            paths._propagate_start_times,
            seasonality._fit_margins,
            forecast._fit_and_predict,
        ]
    )
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'daymark' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_functions,
        cwd=tmp_path,
        check=True,
    )


def test_changed_settings_restores_conf_after_failure(spark):
    existing_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxPartitionNum"
    original_value = spark.conf.get(existing_key)
    with pytest.raises(InterruptedError), changed_settings(
        spark, {existing_key: "3", unset_key: "1024"}
    ):
        assert (spark.conf.get(existing_key), spark.conf.get(unset_key)) == (
            "3",
            "1024",
        )
        raise InterruptedError("stopped by the test")
    assert (spark.conf.get(existing_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )
