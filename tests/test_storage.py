"""Tests that scratch space and versioned tables use shared storage and delete only their own files."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from cardsift.definitions import get_sql_definition
from cardsift.jobs import JOBS
from cardsift.session import run_concurrently, local_frame
from cardsift.sources import versioned
from cardsift.sources.scratch import materialize, scratch_scope, shared_folder
from cardsift.sources.versioned import VersionedTable
from tests.support import assert_matches_sql, assert_same_rows

SCHEMA = StructType().add("value", "string").add("part", "integer")


def get_local_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def mock_cluster_session(checkpoint_dir):
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    assert shared_folder(mock_cluster_session("hdfs:///scratch/")) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session(None))


def test_scratch_scope_deletes_only_files_written_by_its_threads(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        assert scoped_df.count() == 3
    assert get_local_input_files(scoped_df) and not any(
        path.exists() for path in get_local_input_files(scoped_df)
    )
    assert all(
        path.is_relative_to(shared_folder(spark).removeprefix("file:"))
        for path in get_local_input_files(unscoped_df)
    )
    assert unscoped_df.count() == 3


@pytest.mark.parametrize(
    "name", ["time_ordered_export", "score_auc_exact", "fraud_linked_cards"]
)
def test_result_is_correct_after_executor_shuffle_output_is_lost(
    spark, small_dir, name
):
    result_df = JOBS[name](spark, small_dir)
    result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_matches_sql(result_df, get_sql_definition(JOBS[name]), small_dir)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(spark, str(tmp_path), SCHEMA, "part")


def test_writer_deletes_only_its_own_expired_files(
    spark, open_table, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "KEPT_VERSIONS", 2)
    previous_writer = open_table()
    previous_writer.replace(local_frame(spark, [("first", 1)], SCHEMA))
    table = open_table()
    for value, partition in [("steady", None), ("a", 1), ("b", 1), ("c", 1), ("d", 1)]:
        table.replace(local_frame(spark, [(value, partition)], SCHEMA), [partition])

    assert open_table().version == 6
    assert_same_rows(open_table().read(), [("steady", None), ("d", 1)])
    on_disk_df = spark.read.parquet(str(tmp_path / "data")).select("value")
    assert_same_rows(on_disk_df, zip(["first", "steady", "c", "d"]))


def test_replace_clears_partition_on_empty_input_and_rejects_rows_from_other_partitions(
    spark, open_table
):
    table = open_table()
    table.replace(local_frame(spark, [("a", 1), ("b", 2)], SCHEMA))
    table.replace(local_frame(spark, [], SCHEMA), [1])
    with pytest.raises(ValueError, match="outside the replaced partitions"):
        table.replace(local_frame(spark, [("c", 2)], SCHEMA), [1])
    assert_same_rows(open_table().read(), [("b", 2)])
