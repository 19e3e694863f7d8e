"""Adjacency tables that let a batch read only the edges incident to its users."""

from pyspark.sql import DataFrame

from edgewise.operators.edges import degrees
from edgewise.plans.frontier import KEY_BYTES
from edgewise.plans.scratch import Stored, store
from edgewise.plans.skew import get_skew_threshold
from edgewise.plans.strategies import hint_build_side
from edgewise.sources.versioned import Table, Version

LARGE_BATCH_SHARE = 0.1
PAIRS_SCHEMA = "src bigint, dst bigint, copies bigint"
BY_FOLLOWER = Table("by_follower", PAIRS_SCHEMA, order=("src", "dst"))
BY_FOLLOWED = Table("by_followed", PAIRS_SCHEMA, order=("dst", "src"))
DEGREES = Table(
    "degrees", "user_id bigint, followers bigint, followees bigint", key=("user_id",)
)


def append_pairs(txn: Version, pairs: DataFrame, bulk: bool = False) -> DataFrame:
    """Append ``pairs`` to both adjacency tables, then update and return the degrees of only the affected users."""
    written_pairs = txn.write(BY_FOLLOWER, pairs, bulk)
    txn.write(BY_FOLLOWED, written_pairs, bulk)
    return txn.add(DEGREES, degrees(written_pairs))


def read_adjacent_pairs(version: Version, probe_edges: Stored) -> DataFrame:
    """Read pairs that could close a cycle with a probe edge: out-edges of its ``dst`` and in-edges of its ``src``.

    For a large batch, return all pairs: most would match, so filtering would cost more than it saves.
    """
    if probe_edges.count > get_skew_threshold(probe_edges.rows):
        pairs = version.read(BY_FOLLOWER)
        if probe_edges.count >= LARGE_BATCH_SHARE * pairs.count():
            return pairs
    reversed_edges = probe_edges.viewed("dst AS src", "src AS dst")
    src_keys = hint_build_side(
        reversed_edges.rows.select("src"), "broadcast", probe_edges.count * KEY_BYTES
    )
    in_edges = version.find(BY_FOLLOWED, reversed_edges, ["dst"]).join(
        src_keys, "src", "anti"
    )
    return store(
        version.find(BY_FOLLOWER, reversed_edges, ["src"]).unionByName(in_edges)
    ).rows
