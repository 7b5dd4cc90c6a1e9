"""Tests that the data skew utilities return exact results on every code path."""

import random

import pytest
from pyspark.sql import functions as F

from cardsift.operators import skew
from cardsift.operators.ordering import sort_with_salt, with_row_number, with_band
from cardsift.operators.skew import broadcast_if_small, find_hot_keys, skew_join
from cardsift.session import local_frame
from tests.support import assert_same_rows, get_physical_plan, settings

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame: 1/3 of rows share a hot key, 1/6 have a null key and the rest have unique keys."""
    key = F.when(F.col("id") % 3 == 0, "busy").when(
        F.col("id") % 6 != 1, F.col("id").cast("string")
    )
    return spark.range(30_000).withColumn("key", key)


def test_find_hot_keys_estimates_row_counts_from_sample(lopsided):
    assert find_hot_keys(lopsided, "key", busy_rows=2_000) == pytest.approx(
        {"busy": 10_000, None: 5_000}, rel=0.25
    )
    assert find_hot_keys(lopsided, "key", busy_rows=20_000) == {}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "busy", [[], ["busy"], [None], ["busy", "2", "unknown", None]], ids=str
)
def test_skew_join_matches_regular_join(spark, lopsided, how, busy):
    left_df = lopsided.filter("id < 60")
    lookup_df = local_frame(
        spark,
        [("busy", 1), ("2", 2), ("4", None), ("unused", 4), (None, 5)],
        "key string, value int",
    )
    assert_same_rows(
        skew_join(left_df, lookup_df, "key", how, busy),
        left_df.join(lookup_df, "key", how),
    )


def test_skew_join_does_not_shuffle_hot_keys(spark, lopsided):
    lookup_df = lopsided.select("key").distinct()
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        joined_rows = (
            skew_join(lopsided, lookup_df, "key", busy=["busy"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert (
        len({row.task for row in joined_rows if row.key == "busy"})
        == lopsided.rdd.getNumPartitions()
    )


def test_repartition_with_salt_splits_only_hot_keys(lopsided):
    key_partitions_df = skew.repartition_with_salt(
        lopsided.repartition(8), "key", 16, busy_rows=2_000
    ).select("key", F.spark_partition_id())
    split_keys_df = (
        key_partitions_df.distinct().groupBy("key").count().filter("count > 1")
    )
    assert_same_rows(split_keys_df.select("key"), [("busy",), (None,)])


@pytest.mark.parametrize(
    ("limits", "broadcast"),
    [({}, True), ({"max_rows": 9}, False), ({"max_bytes": 50}, False)],
)
def test_broadcast_if_small_respects_row_and_byte_limits(
    spark, lopsided, limits, broadcast
):
    with settings(spark, NO_AUTO_BROADCAST_CONF):
        joined_df = lopsided.join(broadcast_if_small(spark.range(10), **limits), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
        assert joined_df.count() == 10


def test_coalesce_for_sketch_limits_partitions_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SKETCHES_PER_GROUP", 3)
    df = skew.coalesce_for_sketch(spark.range(100, numPartitions=20))
    assert (df.rdd.getNumPartitions(), df.count()) == (
        3,
        100,
    ) and "Exchange" not in get_physical_plan(df)


def test_sort_with_salt_distributes_identical_keys_across_partitions(spark):
    df = spark.range(8_000, numPartitions=8).select(F.lit("same").alias("key"))
    partition_sizes = (
        sort_with_salt(df, ["key"], slices=4)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_sizes) <= 3_000


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaab"), rng.choice([None, 7, rng.randrange(500)]))
        for _ in range(2_000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = with_row_number(
            local_frame(spark, rows, "g string, v int"),
            [F.asc_nulls_last("v")],
            "place",
            by=["g"],
        )
    values_by_group = {
        group: sorted((v for g, v in rows if g == group), key=lambda v: (v is None, v))
        for group in "ab"
    }
    assert_same_rows(
        result_df,
        [
            (g, v, row_number)
            for g, values in values_by_group.items()
            for row_number, v in enumerate(values, 1)
        ],
    )


@pytest.mark.parametrize("edges", [[], [0.0], [2, -0.0, 2.0, 0.5]], ids=str)
def test_band_index_counts_distinct_edges_at_or_below_value(spark, edges):
    values = [-1.0, -0.0, 0.0, 0.5, 1.0, 2.0, 3.0]
    banded_df = with_band(
        local_frame(spark, zip(values), "v double"), F.col("v"), edges, "band"
    )
    assert_same_rows(
        banded_df,
        [(value, sum(edge <= value for edge in set(edges))) for value in values],
    )
