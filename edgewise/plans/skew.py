"""Salted joins that distribute hot keys across many tasks.

Adaptive query execution splits a skewed join only by input size, and only when the split needs no extra
shuffle. That is not enough for very high-degree accounts, so hot keys are detected first and then salted:
each row on the skewed side is assigned to one of the key's shards, and the other side is replicated to all
of them. Salting never changes the result, and without hot keys the plan is a plain join.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from edgewise.plans.scratch import Stored
from edgewise.plans.strategies import hint_build_side, should_broadcast

SHARD_ROWS_SETTING = "spark.edgewise.shardRows"
DEFAULT_SHARD_ROWS = 20_000
SHARDS_PER_PARTITION = 4
SAMPLED_ROWS_PER_PARTITION = 2_000
TASK_ROWS = 1_000_000
SHARD = "_shard"

Keys = str | Sequence[str]


def get_skew_threshold(df: DataFrame) -> int:
    """Return the row count up to which a group is not worth splitting."""
    return int(df.sparkSession.conf.get(SHARD_ROWS_SETTING, str(DEFAULT_SHARD_ROWS)))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(df: DataFrame, count: int) -> int:
    """Return the session's shuffle partition count, reduced if ``count`` rows would produce many tiny tasks."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(df),
        max(parallelism, count // (SHARDS_PER_PARTITION * get_skew_threshold(df))),
    )


def min_partitions_without_spill(count: int | float) -> int:
    """Return the minimum number of partitions needed to group ``count`` rows in memory without spilling."""
    return int(count // TASK_ROWS) + 1


def choose_bounded_partition_count(df: DataFrame, count: int | float) -> int:
    """Return ``min_partitions_without_spill``, raised if needed to keep the session's cores busy."""
    return max(
        choose_partition_count(df, int(count)), min_partitions_without_spill(count)
    )


def repartition_by_size(
    df: DataFrame, count: int | float, *keys: Column | str
) -> DataFrame:
    """Repartition about ``count`` rows by ``keys`` so that per-task memory stays bounded as the data grows."""
    return df.repartition(choose_bounded_partition_count(df, count), *keys)


def _normalize_keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def _collect_heaviest_keys(key_loads: DataFrame) -> list:
    """Collect the hottest keys, at most one per shuffle partition: any further key is below the mean partition size."""
    hot_keys_df = key_loads.filter(col("load") > get_skew_threshold(key_loads))
    return (
        hot_keys_df.orderBy(desc("load"))
        .limit(get_shuffle_partitions(key_loads))
        .collect()
    )


@dataclass(frozen=True)
class HotKeys:
    """The shard (salt bucket) count for each hot key. Keys are stored as 64-bit hashes, so any key type works."""

    shards: Mapping[int, int]

    @classmethod
    def of(cls, table: Stored, keys: Keys) -> "HotKeys":
        """Detect a table's hot keys from a small sample, which costs one scan and a negligible shuffle."""
        df = table.rows
        num_partitions = get_shuffle_partitions(table.rows)
        if table.count <= get_skew_threshold(df):
            return cls({})
        fraction = min(1.0, SAMPLED_ROWS_PER_PARTITION * num_partitions / table.count)
        load = col("count") / fraction
        counts = (
            df.select(*_normalize_keys(keys))
            .sample(fraction, seed=0)
            .groupBy(*_normalize_keys(keys))
            .count()
        )
        return cls.from_counts(
            counts.filter(load > table.count / (SHARDS_PER_PARTITION * num_partitions)),
            keys,
            load,
        )

    @classmethod
    def of_counts(cls, counts: Stored, keys: Keys, count_col: str) -> "HotKeys":
        """Like ``from_counts``, but use the recorded maximum of ``count_col`` to skip the scan if no key is hot."""
        if (counts.metrics[count_col] or 0) <= get_skew_threshold(counts.rows):
            return cls({})
        return cls.from_counts(counts.rows, keys, col(count_col))

    @classmethod
    def from_counts(cls, counts: DataFrame, keys: Keys, load: Column) -> "HotKeys":
        """Detect hot keys from a table with one row per key, such as a degree table."""
        hot_key_rows = _collect_heaviest_keys(
            counts.select(
                xxhash64(*_normalize_keys(keys)).alias("key"), load.alias("load")
            )
        )
        return cls._sized(hot_key_rows, counts)

    @classmethod
    def above(
        cls, counts: DataFrame, keys: Keys, load: Column, limit: int
    ) -> "HotKeys":
        """Split every key whose load exceeds ``limit`` into shards within it, for tasks that hold rows in memory."""
        hot_key_rows = (
            counts.filter(load > limit)
            .select(xxhash64(*_normalize_keys(keys)), load)
            .collect()
        )
        return cls(
            {key: 1 << int(size / limit).bit_length() for key, size in hot_key_rows}
        )

    @classmethod
    def _sized(cls, hot_key_rows: list, source: DataFrame) -> "HotKeys":
        target_shards = SHARDS_PER_PARTITION * get_shuffle_partitions(source)
        rows_per_shard = max(
            get_skew_threshold(source),
            sum(row.load for row in hot_key_rows) / target_shards,
        )
        # Power-of-two shard counts limit the lookup to a few IN predicates, regardless of the number of hot keys.
        return cls(
            {
                row.key: 1 << int(row.load / rows_per_shard).bit_length()
                for row in hot_key_rows
                if row.load > rows_per_shard
            }
        )

    def __or__(self, other: "HotKeys") -> "HotKeys":
        return HotKeys(Counter(self.shards) | Counter(other.shards))

    def shard_count(self, keys: Keys) -> Column:
        if not self.shards:
            return lit(1)
        hashes_by_shard_count = defaultdict(list)
        for key, num_shards in self.shards.items():
            hashes_by_shard_count[num_shards].append(f"{key}L")
        key_hash = "xxhash64({})".format(
            ", ".join(f"`{name}`" for name in _normalize_keys(keys))
        )
        cases = (
            f"WHEN {key_hash} IN ({', '.join(hashes)}) THEN {num_shards}"
            for num_shards, hashes in hashes_by_shard_count.items()
        )
        return expr(f"CASE {' '.join(cases)} ELSE 1 END")

    def contains(self, keys: Keys) -> Column:
        return self.shard_count(keys) > 1

    def with_shard(self, keys: Keys, salt_col: str = SHARD) -> list[str]:
        """Return the join keys, including the salt column if there are hot keys."""
        return (
            [*_normalize_keys(keys), salt_col] if self.shards else _normalize_keys(keys)
        )

    def scatter(self, df: DataFrame, keys: Keys, salt_col: str = SHARD) -> DataFrame:
        """Salt each row by hashing its content, so that its shard is deterministic across task retries."""
        if not self.shards:
            return df
        # Arrays are costly to hash, and a floating-point sum may differ in its last digit when retried.
        hash_cols = [
            name
            for name, dtype in df.dtypes
            if not dtype.startswith(("array", "double", "float"))
        ]
        return df.withColumn(salt_col, pmod(F.hash(*hash_cols), self.shard_count(keys)))

    def replicate(self, df: DataFrame, keys: Keys, salt_col: str = SHARD) -> DataFrame:
        """Replicate each row to every shard of its key."""
        if not self.shards:
            return df
        return df.withColumn(
            salt_col, explode(sequence(lit(0), self.shard_count(keys) - 1))
        )

    def join(
        self, skewed_df: DataFrame, lookup_df: DataFrame, on: Keys, how: str = "inner"
    ) -> DataFrame:
        """Run a salted join between a DataFrame skewed on these keys and one with few rows per key."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a salted join cannot be of type {how!r}")
        _validate_join_key_types(skewed_df, lookup_df, on)
        joined_df = self.scatter(skewed_df, on).join(
            self.replicate(lookup_df, on), self.with_shard(on), how
        )
        return joined_df.drop(SHARD)

    def bounded_join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        on: Keys,
        count: int,
        strategy: str | None = None,
        size: int = 0,
    ) -> DataFrame:
        """Run an inner ``join`` whose partition count scales with ``count``, the number of rows in ``skewed_df``.

        If ``strategy`` is given, ``lookup_df`` (``size`` bytes) is the build side; see ``hint_build_side``.
        """
        if strategy and should_broadcast(lookup_df, strategy, size):
            return self.join(skewed_df, hint_build_side(lookup_df, strategy, size), on)
        _validate_join_key_types(skewed_df, lookup_df, on)
        join_keys = self.with_shard(on)
        num_partitions = choose_bounded_partition_count(skewed_df, count)
        lookup_df = self.replicate(lookup_df, on).repartition(
            num_partitions, *join_keys
        )
        if strategy:
            lookup_df = hint_build_side(lookup_df, strategy, size, num_partitions)
        return (
            self.scatter(skewed_df, on)
            .repartition(num_partitions, *join_keys)
            .join(lookup_df, join_keys)
            .drop(SHARD)
        )


def _validate_join_key_types(left: DataFrame, right: DataFrame, on: Keys) -> None:
    for name in _normalize_keys(on):
        types = {side.schema[name].dataType.simpleString() for side in (left, right)}
        if len(types) > 1:
            raise TypeError(
                f"join key {name} must hash alike on both sides, but has types {sorted(types)}"
            )


def skew_lookup_join(
    skewed_table: Stored, lookup_df: DataFrame, on: Keys, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed table to a DataFrame with few rows per key, salting any hot keys."""
    return HotKeys.of(skewed_table, on).join(skewed_table.rows, lookup_df, on, how)


def salted_join(
    left: DataFrame, right: DataFrame, on: Keys, sizes: DataFrame | None = None
) -> DataFrame:
    """Run a many-to-many inner join, salting keys according to their output row count.

    For each hot key, the larger side is salted and the smaller side replicated. ``sizes`` holds the keys
    with their ``left_rows`` and ``right_rows`` counts; if omitted, computing it costs an extra scan of both sides.
    """
    keys = _normalize_keys(on)
    _validate_join_key_types(left, right, keys)
    if sizes is None:
        tagged_keys_df = left.select(*keys, lit(True).alias("is_left")).union(
            right.select(*keys, lit(False))
        )
        sizes = tagged_keys_df.groupBy(*keys).agg(
            count_if("is_left").alias("left_rows"),
            count_if(~col("is_left")).alias("right_rows"),
        )
    hot_key_rows = _collect_heaviest_keys(
        sizes.select(
            xxhash64(*keys).alias("key"),
            expr("greatest(left_rows, 1D) * greatest(right_rows, 1D) AS load"),
            expr("left_rows >= right_rows AS left_is_larger"),
        )
    )
    left_hot_keys = HotKeys._sized(
        [row for row in hot_key_rows if row.left_is_larger], sizes
    )
    right_hot_keys = HotKeys._sized(
        [row for row in hot_key_rows if not row.left_is_larger], sizes
    )
    left = right_hot_keys.replicate(
        left_hot_keys.scatter(left, keys, "_left_shard"), keys, "_right_shard"
    )
    right = left_hot_keys.replicate(
        right_hot_keys.scatter(right, keys, "_right_shard"), keys, "_left_shard"
    )
    join_keys = right_hot_keys.with_shard(
        left_hot_keys.with_shard(keys, "_left_shard"), "_right_shard"
    )
    if hot_key_rows:
        # Spark sizes tasks by input, so without an explicit partition count it would broadcast or coalesce the shards.
        left, right = (
            side.repartition(get_shuffle_partitions(side), *join_keys)
            for side in (left, right)
        )
    return left.join(right, join_keys).drop("_left_shard", "_right_shard")
