"""Scratch directories and Spark session configuration."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from airledger.session import (
    configure_session,
    new_scratch_path,
    get_shared_dir,
    repartition_across_cores,
)


def make_mock_session(master: str, settings: dict[str, str]) -> Mock:
    spark_context = Mock(master=master)
    spark_context.getCheckpointDir.return_value = None
    spark_context.setCheckpointDir.side_effect = lambda path: setattr(
        spark_context.getCheckpointDir, "return_value", path
    )
    return Mock(conf=settings, sparkContext=spark_context)


def test_scratch_paths_use_configured_checkpoint_dir():
    cluster_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_path = new_scratch_path(cluster_session, "work")
    second_path = new_scratch_path(cluster_session, "work")
    assert (
        first_path.startswith("hdfs:///shared/airledger/work-")
        and first_path != second_path
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session(master, {}))


def test_local_session_reuses_one_temp_dir():
    local_session = make_mock_session("local[2]", {})
    assert get_shared_dir(local_session) == get_shared_dir(local_session)


def test_configure_session_preserves_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    configure_session(session)
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_repartitions_only_inputs_with_too_few_partitions(spark):
    num_cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_across_cores(
            spark.range(0, 100, numPartitions=1)
        ).rdd.getNumPartitions()
        == num_cores
    )
    well_partitioned_df = spark.range(0, 100, numPartitions=num_cores + 1)
    assert repartition_across_cores(well_partitioned_df) is well_partitioned_df
