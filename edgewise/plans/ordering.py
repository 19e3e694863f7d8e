"""Ordered window operations that scale to skewed groups without sorting a whole group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from edgewise.plans.scratch import Stored, store
from edgewise.plans.skew import HotKeys, choose_partition_count

Order = Sequence[Column | str]

RANGE_PARTITION_COLUMN = "_slice"


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every map task before the shuffle, so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def with_row_number(
    table: Stored, keys: Sequence[str], order_by: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. Without keys, the whole table is one group."""

    def apply_window(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*order_by))
            .cast("long"),
        )

    def apply_across_ranges(ranged_df: DataFrame) -> DataFrame:
        preceding_ranges = (
            Window.partitionBy(*keys)
            .orderBy(RANGE_PARTITION_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        range_counts = ranged_df.groupBy(RANGE_PARTITION_COLUMN, *keys).count()
        df = _join_partition_carryover(
            apply_window(
                _repartition_by_range_id(ranged_df, table),
                [RANGE_PARTITION_COLUMN, *keys],
            ),
            range_counts,
            keys,
            F.sum("count").over(preceding_ranges),
        )
        return df.withColumn(output_col, col(output_col) + coalesce("_carry", lit(0)))

    return _apply_skew_aware_window(
        table, keys, order_by, apply_window, apply_across_ranges
    ).select(*table.rows.columns, output_col)


def with_lag(
    table: Stored,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the previous row's ``value_col``, sorting ascending by ``order_by``; null for a group's first row."""
    value_struct = struct(col(value_col).alias("value"))

    def apply_window(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        return df.withColumn(
            output_col,
            lag(value_struct).over(
                Window.partitionBy(*partition_cols).orderBy(*order_by)
            ),
        )

    def apply_across_ranges(ranged_df: DataFrame) -> DataFrame:
        last_values = ranged_df.groupBy(RANGE_PARTITION_COLUMN, *keys).agg(
            max_by(value_struct, struct(*order_by)).alias("ending")
        )
        previous_last_value = lag("ending").over(
            Window.partitionBy(*keys).orderBy(RANGE_PARTITION_COLUMN)
        )
        df = _join_partition_carryover(
            apply_window(
                _repartition_by_range_id(ranged_df, table),
                [RANGE_PARTITION_COLUMN, *keys],
            ),
            last_values,
            keys,
            previous_last_value,
        )
        return df.withColumn(output_col, coalesce(output_col, "_carry"))

    return _apply_skew_aware_window(
        table, keys, order_by, apply_window, apply_across_ranges
    ).select(*table.rows.columns, col(output_col)["value"].alias(output_col))


def _apply_skew_aware_window(
    table: Stored,
    keys: Sequence[str],
    order_by: Order,
    apply_window: Callable[[DataFrame, Sequence[str]], DataFrame],
    apply_across_ranges: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a window per group, first splitting skewed groups into evenly sized range partitions.

    Range boundaries come from a sample, so the partitioned rows are materialized to keep their partition IDs stable.
    """

    def apply_with_range_partitioning(df: DataFrame) -> DataFrame:
        ranged_df = df.repartitionByRange(
            choose_partition_count(df, table.count), *keys, *order_by
        )
        return apply_across_ranges(
            store(
                ranged_df.withColumn(RANGE_PARTITION_COLUMN, spark_partition_id())
            ).rows
        ).drop(RANGE_PARTITION_COLUMN, "_carry")

    if not keys:
        return apply_with_range_partitioning(table.rows)
    hot_keys = HotKeys.of(table, keys)
    unskewed_df = apply_window(table.rows.filter(~hot_keys.contains(keys)), keys)
    return (
        unskewed_df.unionByName(
            apply_with_range_partitioning(table.rows.filter(hot_keys.contains(keys)))
        )
        if hot_keys.shards
        else unskewed_df
    )


def _repartition_by_range_id(ranged_df: DataFrame, table: Stored) -> DataFrame:
    return ranged_df.repartitionById(
        choose_partition_count(ranged_df, table.count), RANGE_PARTITION_COLUMN
    )


def _join_partition_carryover(
    ranged_df: DataFrame, summary_df: DataFrame, keys: Sequence[str], carryover: Column
) -> DataFrame:
    """Add ``_carry``, the value each group carries over from preceding range partitions.

    Only one group can span each range boundary, so the broadcast table has fewer rows than there are partitions.
    """
    carryover_df = summary_df.select(
        RANGE_PARTITION_COLUMN, *keys, carryover.alias("_carry")
    ).filter("_carry IS NOT NULL")
    return ranged_df.join(
        broadcast(carryover_df), [RANGE_PARTITION_COLUMN, *keys], "left"
    )
