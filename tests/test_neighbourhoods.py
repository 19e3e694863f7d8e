"""Tests that two-hop analyses stay correct and efficient without enumerating paths through hubs."""

import numpy as np
import pytest

from edgewise.operators import lookalikes
from tests.support import create_edges_df, rows

HUB_FOLLOWER_COUNT = 30_000


@pytest.fixture
def three_stars(spark):
    """Return edges linking hubs -1, -2 and -3 to and from all other users, creating billions of two-hop paths."""
    hub_pairs_df = spark.range(HUB_FOLLOWER_COUNT).selectExpr(
        "id", "explode(array(-1L, -2L, -3L)) AS star"
    )
    return hub_pairs_df.selectExpr("stack(2, id, star, star, id) AS (src, dst)")


def test_lookalikes_exclude_pairs_sharing_only_hubs(spark):
    followees_expr = "transform(sequence(1, 10), n -> 100000 + (id div 2) * 10 + n)"
    edges_df = spark.range(HUB_FOLLOWER_COUNT).selectExpr(
        "id AS src", f"explode(concat(sequence(-10L, -1L), {followees_expr})) AS dst"
    )
    result_df = lookalikes.lookalike_followers(edges_df).selectExpr(
        "user_b - user_a AS apart", "similarity"
    )
    assert rows(result_df.groupBy("apart", "similarity").count()) == [
        (1, 1.0, HUB_FOLLOWER_COUNT // 2)
    ]


def test_lookalikes_avoid_all_pairs_comparison_when_users_follow_only_hubs(
    spark, scratch_sizes
):
    rng = np.random.default_rng(0)
    adjacency = rng.random((2000, 40)) < 0.5
    adjacency[:300] = adjacency[300:600] ^ (rng.random((300, 40)) < 0.08)
    overlap = adjacency.astype(float) @ adjacency.T
    degrees = adjacency.sum(axis=1)
    jaccard = overlap / (degrees[:, None] + degrees - overlap)
    similar_pairs = np.argwhere(
        np.triu((jaccard >= 0.8) & (np.minimum.outer(degrees, degrees) >= 15), 1)
    )
    expected = {(a, b, overlap[a, b], jaccard[a, b]) for a, b in similar_pairs}
    edges_df = create_edges_df(
        spark,
        [(user, -1 - account) for user, account in np.argwhere(adjacency).tolist()],
    )
    actual = rows(lookalikes.lookalike_followers(edges_df))
    assert (
        expected.issuperset(actual)
        and len(actual) == len(set(actual)) >= 0.97 * len(expected) > 200
    )
    assert scratch_sizes[-1] < 0.02 * 2000 * 1999 / 2


def test_lookalike_thresholds_are_inclusive(spark):
    followees = {
        -1: range(20),
        -2: range(4, 20),
        -3: range(5, 20),
        -4: range(100, 118),
        -5: range(102, 120),
    }
    edges_df = create_edges_df(
        spark, [(src, dst) for src, dst_ids in followees.items() for dst in dst_ids]
    )
    assert rows(lookalikes.lookalike_followers(edges_df)) == [
        (-5, -4, 16, 0.8),
        (-3, -2, 15, 15 / 16),
        (-2, -1, 16, 0.8),
    ]
