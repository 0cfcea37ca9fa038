"""Tests for joins against materialized tables."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, physical_plan
from tillroll.operators import joins
from tillroll.storage.scratch import materialize


def test_broadcast_size_estimate_includes_string_length(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    for length, strategy in {10: "BroadcastHashJoin", 10_000: "SortMergeJoin"}.items():
        lookup_df = materialize(spark.range(5).withColumn("name", F.lit("x" * length)))
        joined_df = spark.range(9).join(joins.broadcast_if_small(lookup_df), "id")
        assert strategy in physical_plan(joined_df)


@pytest.mark.parametrize(
    "keys", [[], [None], [7, 7], [-(2**63), -3, 0, 98, 99, 2**63 - 1]]
)
def test_filter_by_keys_returns_matching_rows(spark, keys):
    keys_df = spark.createDataFrame([(key,) for key in keys], "id long")
    matched_df = joins.filter_by_keys(spark.range(-100, 100), keys_df, "id")
    assert_rows_equal(matched_df, [(key,) for key in range(-100, 100) if key in keys])


def test_filter_by_keys_does_not_read_keys_for_empty_input(spark):
    failing_keys_df = spark.range(1).select(
        F.raise_error(F.lit("read")).cast("long").alias("id")
    )
    assert_rows_equal(
        joins.filter_by_keys(materialize(spark.range(0)), failing_keys_df, "id"), []
    )


def test_filter_by_keys_pushes_down_separate_range_for_outlier_key(spark, setting):
    setting("spark.sql.maxMetadataStringLength", 1000)
    keys_df = spark.createDataFrame([(3,), (980,), (990,)], "id long")
    plan = physical_plan(
        joins.filter_by_keys(materialize(spark.range(1000)), keys_df, "id")
    )
    assert "LessThanOrEqual(id,3)" in plan and "GreaterThanOrEqual(id,980)" in plan


def test_group_aggregates_avoid_partition_skew_on_hot_key(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") > 1, "hot").otherwise("cold")
    )
    result_df = joins.with_group_aggregates(
        skewed_df, ["key"], F.count("*").alias("size"), spread_by="id"
    )
    assert_rows_equal(
        result_df, [("hot", n, 2998) if n > 1 else ("cold", n, 2) for n in range(3000)]
    )
    assert (
        max(
            count
            for _, count in result_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 600
    )
