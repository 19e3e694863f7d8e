"""Aggregation helpers for combining counts from several tables without joins and counting high-cardinality keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.numbers import total
from edgewise.plans.scratch import store
from edgewise.plans.skew import (
    HotKeys,
    choose_partition_count,
    min_partitions_without_spill,
)


def sum_by_key(key: str, *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every other column by ``key``, returning 0 where a key has no values.

    A single aggregation with map-side partial sums replaces one aggregation per input and the outer joins between them.
    """
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return union_df.groupBy(key).agg(
        *(total(name).alias(name) for name in union_df.columns if name != key)
    )


def repartition_with_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` into bounded-size partitions, adding a ``copies`` column that sums to the row count.

    When nearly all keys are distinct, map-side aggregation saves nothing and holds a whole input split in memory,
    so only rows with hot keys are pre-aggregated.
    """
    table = store(df)
    hot_keys = HotKeys.of(table, keys)
    counted_df = table.rows.filter(~hot_keys.contains(keys)).selectExpr(
        "*", "1L AS copies"
    )
    if hot_keys.shards:
        counted_df = counted_df.union(
            table.rows.filter(hot_keys.contains(keys)).groupBy(*df.columns).count()
        )
    return counted_df.repartition(
        max(
            choose_partition_count(df, table.count),
            min_partitions_without_spill(table.count),
        ),
        *keys
    )
