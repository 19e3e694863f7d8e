"""Exact radius search over 64-bit fingerprints with vantage-point trees (Yianilos, 1993).

Each node splits its fingerprints at their median Hamming distance from a vantage point. By the triangle inequality,
two fingerprints within ``radius`` of each other differ by at most ``radius`` in that distance, so only probes
near a split need to search both sides. Spark builds the upper levels until the nodes are bounded-size shards,
replicating fingerprints near a boundary to the adjacent shard as probe-only rows. Tasks build the lower levels.

Hamming distances concentrate around 32, so every level adds replicas and a tree's cost grows much faster than
its size. Tree size is therefore fixed, and a larger corpus uses more trees, which keeps the total cost linear.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from edgewise.plans.scratch import Stored, store
from edgewise.plans.shipping import ship_library
from edgewise.plans.skew import HotKeys, choose_partition_count
from edgewise.plans.strategies import hint_build_side

FINGERPRINT_BITS = 64
LEAF_SIZE = 32
SHARD_SIZE = 1 << 13
TREE_SIZE = 3 * SHARD_SIZE
SPLIT_BYTES = 64


def find_spanning_links(
    fingerprints: Stored,
    radius: int,
    shard_size: int = SHARD_SIZE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return edges (``src``, ``dst``) spanning the components of distinct ``fingerprint`` values within ``radius``.

    Every pair within ``radius`` is found, but each task returns only a spanning forest, so a cluster of
    near-duplicates yields about one edge per member. ``shard_size`` and ``tree_size`` affect the execution plan,
    never the connected components.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(
            f"the radius must be from 0 to {FINGERPRINT_BITS - 1} bits, not {radius}"
        )
    roots = _assign_trees(max(1, ceil(fingerprints.count / tree_size)), radius)
    df = fingerprints.rows.select(
        explode(roots).alias("node"), "fingerprint", lit(True).alias("member")
    )
    shards = (
        _split_into_shards(df, radius, shard_size)
        if fingerprints.count > shard_size
        else store(df)
    )

    def find_edges(members: pa.Table, probes: pa.Table) -> pa.Table:
        return _link_shard(
            members["fingerprint"].to_numpy(), probes["fingerprint"].to_numpy(), radius
        )

    hot_keys = HotKeys.of(shards, "node")
    group_keys = hot_keys.with_shard("node")
    num_partitions = choose_partition_count(df, shards.count)
    members = hot_keys.replicate(shards.rows.filter("member"), "node").repartition(
        num_partitions, *group_keys
    )
    probes = hot_keys.scatter(
        shards.in_session(df.sparkSession).rows, "node"
    ).repartition(num_partitions, *group_keys)
    ship_library(df.sparkSession)
    return (
        members.groupBy(*group_keys)
        .cogroup(probes.groupBy(*group_keys))
        .applyInArrow(find_edges, "src bigint, dst bigint")
    )


def _assign_trees(num_trees: int, radius: int) -> Column:
    """Return the array of tree ids for a fingerprint, hash-partitioning into ``num_trees`` trees per bit mask.

    With the bits split into ``radius + k`` blocks, a pair within ``radius`` matches on at least ``k`` of them.
    Hashing on every combination of ``k`` blocks therefore puts the pair in the same tree at least once. ``k`` is
    the smallest value that gives enough bits to distinguish ``num_trees`` trees: 0 for a single tree.
    """
    k = 0
    while (
        num_trees > 1 << (FINGERPRINT_BITS * k // max(radius + k, 1))
        and radius + k < FINGERPRINT_BITS
    ):
        k += 1
    blocks = [
        sum(1 << bit for bit in range(offset, FINGERPRINT_BITS, radius + k))
        for offset in range(radius + k)
    ]
    masks = (
        np.array([sum(subset) for subset in combinations(blocks, k)], np.uint64)
        .view(np.int64)
        .tolist()
    )
    buckets = (
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), lit(num_trees))
        for mask in masks
    )
    return array(
        *(mask_idx * num_trees + bucket for mask_idx, bucket in enumerate(buckets))
    )


def _split_into_shards(df: DataFrame, radius: int, shard_size: int) -> Stored:
    """Split nodes level by level until none has more than ``shard_size`` members.

    Each pair only needs to be compared once, so members are replicated only from the outer child to the inner one.
    Probe-only rows are routed to every child that could contain a match.
    """
    distance = expr("bit_count(fingerprint ^ vantage)")
    intermediates, finished_dfs = [], []
    for level in count():
        members = df.filter("member")
        vantage = min_by("fingerprint", xxhash64(lit(level), "fingerprint")).alias(
            "vantage"
        )
        oversized = store(
            members.groupBy("node")
            .agg(vantage, F.count("*").alias("size"))
            .filter(f"size > {shard_size}")
        )
        if not oversized.count:
            break
        size_bytes = oversized.count * SPLIT_BYTES
        members_to_split = members.join(
            hint_build_side(oversized.rows, "broadcast", size_bytes), "node"
        )
        histogram = members_to_split.groupBy(
            "node", "vantage", "size", distance.alias("cut")
        ).count()
        histogram = histogram.withColumn(
            "inner", F.sum("count").over(Window.partitionBy("node").orderBy("cut"))
        )
        median_distance = expr("min_by(cut, (abs(2 * inner - size), cut)) AS cut")
        splits = oversized.replace(
            histogram.groupBy("node", "vantage").agg(median_distance)
        )
        finished_dfs.append(
            df.join(
                hint_build_side(splits.rows, "broadcast", size_bytes), "node", "anti"
            )
        )

        margin = distance - col("cut")
        is_member = col("member")
        inner = (margin <= radius, is_member & (margin <= 0))
        outer = (margin > when(is_member, 0).otherwise(-radius), is_member)
        children = (
            struct(
                xxhash64("node", lit(side)).alias("node"),
                is_routed.alias("enters"),
                is_child_member.alias("member"),
            )
            for side, (is_routed, is_child_member) in enumerate((inner, outer))
        )
        routed_df = df.join(
            hint_build_side(splits.rows, "broadcast", size_bytes), "node"
        )
        routed_df = routed_df.select("fingerprint", inline(array(*children))).filter(
            "enters"
        )
        intermediates += [
            splits,
            store(routed_df.select("node", "fingerprint", "member")),
        ]
        df = intermediates[-1].rows
    shards = oversized.replace(reduce(DataFrame.union, finished_dfs, df))
    for table in intermediates:
        table.release()
    return shards


def _link_shard(members: np.ndarray, probes: np.ndarray, radius: int) -> pa.Table:
    points, point_idx = np.unique(
        np.concatenate([members, probes]), return_inverse=True
    )
    parents = np.arange(len(points))
    for left, right in find_pairs_within_radius(
        points.view(np.uint64),
        point_idx[: len(members)],
        point_idx[len(members) :],
        radius,
    ):
        while (roots_differ := parents[left] != parents[right]).any():
            left = parents[left[roots_differ]]
            right = parents[right[roots_differ]]
            np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parents, grandparents := parents[parents]):
                parents = grandparents
    non_root_idx = np.flatnonzero(parents != np.arange(len(points)))
    return pa.table({"src": points[parents[non_root_idx]], "dst": points[non_root_idx]})


def find_pairs_within_radius(
    points: np.ndarray, members: np.ndarray, probes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf's member-probe pairs within ``radius``. Members and probes index the distinct ``points``."""
    rng = np.random.default_rng(0)
    stack = [(members, probes)]
    while stack:
        members, probes = stack.pop()
        member_points = points.take(members)
        probe_points = points.take(probes)
        if len(members) <= LEAF_SIZE:
            matches = np.flatnonzero(
                np.bitwise_count(member_points[:, None] ^ probe_points) <= radius
            )
            yield members[matches // len(probes)], probes[matches % len(probes)]
        elif len(probes):
            vantage = member_points[rng.integers(len(member_points))]
            member_dists = np.bitwise_count(member_points ^ vantage)
            probe_dists = np.bitwise_count(probe_points ^ vantage)
            median = int(
                np.abs(
                    2 * np.cumsum(np.bincount(member_dists)) - len(member_points)
                ).argmin()
            )
            stack.append(
                (
                    members.compress(member_dists <= median),
                    probes.compress(probe_dists <= median + radius),
                )
            )
            stack.append(
                (
                    members.compress(member_dists > median),
                    probes.compress(probe_dists + radius > median),
                )
            )
