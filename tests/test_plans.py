"""Tests that scratch tables, salting and ordering match standard Spark results while avoiding partition skew."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, row_number, spark_partition_id

from edgewise.operators.paths import two_paths
from edgewise.plans import frontier
from edgewise.plans.expansion import repeat_rows
from edgewise.plans.ordering import with_row_number, top_n_per_group, with_lag
from edgewise.plans.routes import Routes
from edgewise.plans.scratch import scratch_scope, shared_folder, store
from edgewise.plans.skew import (
    DEFAULT_SHARD_ROWS,
    SHARD_ROWS_SETTING,
    HotKeys,
    salted_join,
    skew_lookup_join,
)
from edgewise.plans.strategies import BROADCAST_LIMIT_SETTING, hint_build_side
from tests.support import get_physical_plan, rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark, configure):
    """Return a scratch table in which half of the rows have key 0."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    columns = "IF(id % 2 = 0, 0, id % 1000) AS key", "id", "nullif(id % 7, 0) AS value"
    return store(spark.range(6000).selectExpr(*columns))


def largest_partition_share(df):
    partition_sizes = [
        size for _, size in rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def local_path(uri):
    return Path(urlparse(str(uri)).path)


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    outer = store(spark.range(3), highest=F.max("id"))
    with scratch_scope():
        inner = store(spark.range(3))
        assert local_path(inner.folder).is_relative_to(local_path(shared_folder(spark)))
    assert not local_path(inner.folder).exists()
    assert (outer.count, outer.metrics, outer.rows.count()) == (3, {"highest": 2}, 3)


def test_cluster_requires_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///checkpoints"
    assert shared_folder(mock_spark) == "hdfs:///checkpoints"


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(0, 1000, 3).selectExpr("id AS key", "string(id) AS name")
    assert rows(skew_lookup_join(skewed, lookup_df, "key", how)) == rows(
        skewed.rows.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    keys_df = spark.range(1000).toDF("key")
    assert largest_partition_share(skewed.rows.join(keys_df, "key")) > 0.5
    assert largest_partition_share(skew_lookup_join(skewed, keys_df, "key")) < 0.25


def test_shuffle_hash_join_is_used_only_within_size_limit(spark, configure):
    configure(BROADCAST_LIMIT_SETTING, 100)
    for size, strategy in ((800, "ShuffledHashJoin"), (801, "SortMergeJoin")):
        assert strategy in get_physical_plan(
            spark.range(9).join(
                hint_build_side(spark.range(9), "shuffle_hash", size), "id"
            )
        )


def test_hub_stays_sharded_with_broadcast_and_coalescing_enabled(spark, configure):
    configure(SHARD_ROWS_SETTING, DEFAULT_SHARD_ROWS)
    configure("spark.sql.autoBroadcastJoinThreshold", "10m")
    star_df = spark.range(1, 2001).selectExpr("stack(2, id, 0L, 0L, -id) AS (src, dst)")
    assert largest_partition_share(two_paths(star_df)) < 0.25


def test_append_only_state_compacts_parts_without_losing_rows(spark, monkeypatch):
    monkeypatch.setattr(frontier, "MAX_PARTS", 3)
    state = frontier.AppendOnlyState(base_part := store(spark.range(100)))
    for row_id in range(100, 105):
        state.append(store(spark.range(row_id, row_id + 1)))
    assert len(state.parts) <= 3 and state.parts[0] is base_part
    assert rows(
        frontier.filter_by_keys(state.rows, store(spark.range(99, 200, 2)), ["id"])
    ) == [(99,), (101,), (103,)]


def test_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="hash alike"):
        skew_lookup_join(skewed, spark.range(3).selectExpr("int(id) AS key"), "key")


def test_many_to_many_join_handles_skew_on_either_side(skewed):
    left_df = skewed.rows.selectExpr("key", "id AS left_id")
    right_df = skewed.rows.selectExpr(
        "CASE key WHEN 0 THEN 1 WHEN 1 THEN 0 ELSE key END AS key", "id AS right_id"
    )
    joined_df = salted_join(left_df, right_df, "key")
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("keys", [["key"], []])
def test_row_number_matches_window_without_partition_skew(skewed, keys):
    order_by = [desc("value"), "id"]
    numbered_df = with_row_number(skewed, keys, order_by, "position")
    expected_df = skewed.rows.withColumn(
        "position", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    assert rows(numbered_df.select(*expected_df.columns)) == rows(expected_df)
    assert largest_partition_share(numbered_df.filter("position > 0")) < 0.3


def test_lag_matches_window_across_partition_boundaries(skewed):
    lagged_df = with_lag(skewed, ["key"], ["id"], "value", "before")
    expected_df = skewed.rows.withColumn(
        "before", lag("value").over(Window.partitionBy("key").orderBy("id"))
    )
    assert rows(lagged_df.select(*expected_df.columns)) == rows(expected_df)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_physical_plan(
        top_n_per_group(skewed.rows, ["key"], ["id"], 3)
    )


def test_repeat_rows_distributes_large_count_across_partitions(spark):
    repeated_df = repeat_rows(
        spark.sql("VALUES (0), (1), (2001)").toDF("times"), col("times"), "copy"
    )
    assert rows(repeated_df) == [(1, 1), *((2001, copy) for copy in range(1, 2002))]
    assert largest_partition_share(repeated_df) < 0.25


def test_routes_distribute_hot_source_key_and_shuffle_only_state(spark, skewed):
    edges_df = skewed.rows.selectExpr("key AS src", "id AS dst")
    state_df = spark.range(1000).toDF("user_id")
    with Routes(edges_df, skewed.count, HotKeys.of(skewed, "key")) as routes:
        assert largest_partition_share(routes.send(state_df)) < 0.25
        assert (
            get_physical_plan(routes.send(state_df)).count("ENSURE_REQUIREMENTS") == 1
        )
        assert rows(routes.send(state_df).select("src", "user_id")) == rows(edges_df)
