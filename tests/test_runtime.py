"""Test the checkpoint directory, DataFrame size checks and scoped session settings."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from starloom.runtime import (
    ScratchSpace,
    is_broadcastable,
    map_concurrently,
    materialize,
    session_settings,
    get_checkpoint_dir,
    repartition_if_small,
)
from starloom.sources.raw import RawTables
from starloom.warehouse.checkins import explode_checkins
from tests.support import assert_same_rows, run_sql


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="set spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_exploded_dataframe_is_never_broadcastable(spark, large_scale_spark):
    assert is_broadcastable(spark.range(3))
    assert not is_broadcastable(
        spark.range(3).select(F.explode(F.sequence("id", F.lit(10**9))))
    )
    assert not is_broadcastable(large_scale_spark.range(3))


def test_single_file_is_repartitioned_across_all_cores_without_losing_rows(
    spark, data_root
):
    input_dir = str(data_root / "sf0.1")
    raw = RawTables(spark, input_dir)
    parallelism = spark.sparkContext.defaultParallelism
    exploded_df = explode_checkins(raw.checkins)
    for df in (repartition_if_small(raw.reviews, "review_id"), exploded_df):
        assert df.select(F.spark_partition_id()).distinct().count() == parallelism
    expected_sql = (
        "SELECT business_id, unnest(string_split(date, ',')) FROM raw_checkins"
    )
    assert_same_rows(exploded_df, run_sql(input_dir, expected_sql))


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        map_concurrently(
            spark, lambda n: finished.append(spark.range(6 // n).count()), [0, 1, 2]
        )
    assert sorted(finished) == [3, 6]


def test_session_settings_are_restored_on_exit(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    ansi_key = "spark.sql.ansi.enabled"
    with session_settings(spark, {partitions_key: "3", ansi_key: "false"}):
        assert spark.conf.get(partitions_key) == "3"
    assert (spark.conf.get(partitions_key), spark.conf.get(ansi_key, None)) == (
        "8",
        None,
    )


def test_scratch_space_deletes_only_its_own_files(spark):
    external_df = materialize(spark.range(3))
    with ScratchSpace() as scratch:
        files = [
            Path(urlparse(file).path) for file in scratch.keep(external_df).inputFiles()
        ]
        scratch.release(external_df)
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and external_df.count() == 3
