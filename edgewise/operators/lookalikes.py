"""Detect users with near-identical followee sets, a pattern typical of follow farms."""

from math import ceil, floor, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    least,
    lit,
    sequence,
    xxhash64,
)

from edgewise.operators.components import weak_components
from edgewise.operators.edges import to_edges
from edgewise.operators.graphs import DirectedGraph
from edgewise.plans.ordering import with_row_number
from edgewise.plans.scratch import Stored, store
from edgewise.plans.skew import (
    HotKeys,
    salted_join,
    skew_lookup_join,
    get_skew_threshold,
)

ROUNDING_TOLERANCE = 1e-9
HOT_KEY_THRESHOLD = 200
LSH_BANDS = 48
FALSE_NEGATIVE_RATE = 0.005


def lookalike_followers(
    edges: DataFrame,
    min_followees: int = 15,
    min_similarity: float = 0.8,
    hot_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Find pairs ``user_a < user_b`` whose followee sets have a Jaccard similarity of at least ``min_similarity``.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with followees sorted by ascending follower count, two
    similar users must share an account in their list prefixes. Popular accounts sort last, so they contribute to
    the similarity without generating candidates, and appear in a prefix only for users who follow little else.
    If an account is in more than ``hot_threshold`` prefixes, those users are paired by MinHash LSH instead, with a
    false negative rate of 0.5% at ``min_similarity`` and less above it. All reported values are exact.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must lie in (0, 1]")
    graph = DirectedGraph.simple(edges)
    users = graph.users.rows
    eligible_users = users.filter(col("followees") >= min_followees).select(
        "user_id", "followees"
    )
    follows = graph.attach(graph.edges, "src", eligible_users)
    follows = store(graph.attach(follows, "dst", users.select("user_id", "followers")))
    candidates = store(
        _generate_candidate_pairs(
            follows, min_similarity - ROUNDING_TOLERANCE, hot_threshold
        ),
        sizes=F.max("sizes"),
    )
    similarity = expr("shared_followees / (sizes - shared_followees)")
    scored_pairs = _with_shared_followees(candidates, follows.rows).withColumn(
        "similarity", similarity
    )
    return scored_pairs.filter(col("similarity") >= min_similarity).drop("sizes")


def _generate_candidate_pairs(
    follows: Stored, threshold: float, hot_threshold: int
) -> DataFrame:
    """Generate candidate pairs that pass the prefix and positional filters, or that collide in an LSH band."""
    ordered = with_row_number(
        follows, ["src"], ["followers", "dst"], "position"
    ).filter("followers > 1")
    entries = ordered.selectExpr(
        "dst", "src", "followees AS size", "followees - position + 1 AS `left`"
    )
    prefixes = store(entries.filter(col("left") >= threshold * col("size")))
    hot_keys = store(
        prefixes.rows.groupBy("dst")
        .count()
        .filter(col("count") > hot_threshold)
        .select("dst")
    )
    non_skewed = (
        store(skew_lookup_join(prefixes, hot_keys.rows, "dst", "anti")).rows
        if hot_keys.count
        else prefixes.rows
    )

    # The shorter list of a pair tolerates fewer mismatches, so a shorter prefix is sufficient.
    overlap_ratio = threshold / (1 + threshold)
    short_prefixes = non_skewed.filter(col("left") >= 2 * overlap_ratio * col("size"))
    pairs = salted_join(
        short_prefixes,
        non_skewed.toDF("dst", "other", "other_size", "other_left"),
        "dst",
    )
    pairs = pairs.filter(
        least("left", "other_left") >= overlap_ratio * (col("size") + col("other_size"))
    )
    if hot_keys.count:
        lsh_users = (
            skew_lookup_join(prefixes, hot_keys.rows, "dst", "semi")
            .select("src")
            .distinct()
        )
        bands = store(
            _compute_lsh_bands(
                skew_lookup_join(follows, lsh_users, "src", "semi"), threshold
            )
        ).rows
        collisions = salted_join(
            bands, bands.toDF("band", "other", "other_size"), "band"
        )
        pairs = pairs.unionByName(collisions, allowMissingColumns=True)
    return (
        pairs.filter("size < other_size OR (size = other_size AND src < other)")
        .filter(col("size") >= threshold * col("other_size"))
        .selectExpr(
            "least(src, other) AS user_a",
            "greatest(src, other) AS user_b",
            "size + other_size AS sizes",
        )
        .distinct()
    )


def _compute_lsh_bands(follows: DataFrame, threshold: float) -> DataFrame:
    """Compute MinHash LSH bands, returning ``band``, ``src`` and ``size``.

    Bands are as selective as possible without exceeding ``FALSE_NEGATIVE_RATE``.
    """
    band_width = max(
        1, min(16, floor(log(1 - FALSE_NEGATIVE_RATE ** (1 / LSH_BANDS), threshold)))
    )
    num_bands = ceil(log(FALSE_NEGATIVE_RATE, 1 - threshold**band_width))
    numbered = follows.withColumn("number", explode(sequence(lit(1), lit(num_bands))))
    min_hashes = (
        F.min(xxhash64("number", lit(hash_index), "dst"))
        for hash_index in range(band_width)
    )
    hashed = numbered.groupBy("src", "followees", "number").agg(
        xxhash64(*min_hashes).alias("band")
    )
    return hashed.selectExpr("band", "src", "followees AS size")


def _with_shared_followees(candidates: Stored, follows: DataFrame) -> DataFrame:
    """Add the ``shared_followees`` count using array intersection, or a row-level join for oversized lists."""
    is_long = col("sizes") > get_skew_threshold(follows)
    lists = (
        follows.filter(col("followees") <= get_skew_threshold(follows))
        .groupBy("src")
        .agg(collect_list("dst"))
    )
    hot_keys = HotKeys.of(candidates, "user_a") | HotKeys.of(candidates, "user_b")
    pairs = candidates.rows.filter(~is_long)
    for side in "ab":
        pairs = hot_keys.join(
            pairs, lists.toDF(f"user_{side}", f"list_{side}"), f"user_{side}"
        )
    columns = candidates.rows.columns
    overlaps = pairs.selectExpr(
        *columns, "bigint(size(array_intersect(list_a, list_b))) AS shared_followees"
    )
    if (candidates.metrics["sizes"] or 0) <= get_skew_threshold(follows):
        return overlaps
    edges = follows.select("src", "dst")
    followees_a = salted_join(
        candidates.rows.filter(is_long), edges.toDF("user_a", "dst"), "user_a"
    )
    return overlaps.union(
        followees_a.join(edges.toDF("user_b", "dst"), ["user_b", "dst"])
        .groupBy(*columns)
        .count()
    )


def follow_farms(edges: DataFrame, min_members: int = 3) -> DataFrame:
    """Find connected components of lookalike users: ``user_id``, ``farm_id`` (lowest member id) and ``farm_size``."""
    components = weak_components(
        to_edges(lookalike_followers(edges), "user_a", "user_b")
    )
    return components.toDF("user_id", "farm_id", "farm_size").filter(
        col("farm_size") >= min_members
    )
