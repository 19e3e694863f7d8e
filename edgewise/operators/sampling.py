"""User and edge sampling. Samples are based on id hashes, so they are deterministic across reruns and retries."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from edgewise.functions.numbers import deterministic_random, total
from edgewise.operators.edges import drop_null_edges
from edgewise.operators.graphs import ROW_OVERHEAD_BYTES
from edgewise.operators.walks import triangle_count
from edgewise.plans.scratch import Stored, store
from edgewise.plans.strategies import hint_build_side

MIN_HITS = 400
MAX_CHANCE = 0.25
SIGNS = 8
USUAL_COPIES = 4
PATH_BYTES = 160


def _is_sampled(user_col: str, fraction: float, seed: int) -> Column:
    return deterministic_random(seed, user_col) < fraction


def sample_edges(edges: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample users with probability ``fraction`` and return the edges between them, including duplicates."""
    return drop_null_edges(edges).filter(
        _is_sampled("src", fraction, seed) & _is_sampled("dst", fraction, seed)
    )


def sample_users(edges: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Return the users that ``sample_edges`` selects, with their follower counts in the full graph and the sample."""
    endpoints = drop_null_edges(edges).selectExpr(
        "posexplode(array(src, dst)) AS (is_followed, user_id)", "src"
    )
    sampled_follower = when(_is_sampled("src", fraction, seed), col("is_followed"))
    return (
        endpoints.filter(_is_sampled("user_id", fraction, seed))
        .groupBy("user_id")
        .agg(
            F.sum("is_followed").alias("followers"),
            total(sampled_follower).alias("sample_followers"),
        )
    )


def approx_triangle_count(
    edges: DataFrame, error: float = 0.025, probes: int = 20_000, seed: int = 0
) -> DataFrame:
    """Return the exact edge count and an estimated triangle count (closed three-hop walks divided by three).

    About ``probes`` pairs are hash-sampled during the scan, and later scans select only the edges that extend and
    close them, so the full graph is never shuffled or materialized. The sample grows fourfold until the estimated
    relative standard error is at most ``error``. Falls back to an exact count if that would take over a quarter of
    the pairs, as happens when the graph is small or has very few triangles.
    """
    edges = drop_null_edges(edges).select("src", "dst")
    profiles = _profile_users(edges)
    edge_count = profiles.metrics["edges"]
    fraction = probes / max(edge_count, 1)
    while fraction <= MAX_CHANCE:
        estimate, variance = _estimate_triangles(
            edges, _sample_pairs(edges, profiles, fraction, seed), profiles
        )
        if 3 * fraction * estimate >= MIN_HITS and variance <= (error * estimate) ** 2:
            break
        fraction *= 4
    else:
        estimate = sum(row.closed_walks for row in triangle_count(edges).collect()) / 3
    return edges.sparkSession.range(1).select(
        lit(edge_count).cast("long").alias("edges"),
        lit(float(f"{estimate:.10g}")).alias("triangles_estimate"),
    )


def _profile_users(edges: DataFrame) -> Stored:
    """Compute each user's total degree (``ends``), ``followers`` and a flag for heavy duplication (``repeated``).

    Duplicates of a pair hash to the same random signs, so summing the signs detects them without grouping by pair
    (the AMS sketch of Alon, Matias and Szegedy, 1996).
    """
    endpoints = edges.selectExpr(
        "posexplode(array(src, dst)) AS (is_followed, user_id)",
        "hash(src, dst) AS signs",
    )
    sum_of_squares = " + ".join(
        f"power(2 * sum(getbit(signs, {bit})) - count(*), 2)" for bit in range(SIGNS)
    )
    has_heavy_hitter = expr(
        f"({sum_of_squares}) / {SIGNS} > {USUAL_COPIES} * count(*) AS repeated"
    )
    profiles = endpoints.groupBy("user_id").agg(
        count("*").alias("ends"),
        F.sum("is_followed").alias("followers"),
        has_heavy_hitter,
    )
    return store(profiles, edges=total("followers"), repeated=count_if("repeated"))


def _alias_profiles(vertex_col: str, profiles: DataFrame) -> DataFrame:
    return profiles.toDF(
        vertex_col, *(f"{vertex_col}_{name}" for name in profiles.columns[1:])
    )


def _sample_pairs(
    edges: DataFrame, profiles: Stored, fraction: float, seed: int
) -> Stored:
    """Sample pairs and mark the cheaper way to extend each: forward from ``dst`` (``onwards``) or back from ``src``.

    Pairs that share an endpoint with a heavily duplicated pair are always included. They may account for most
    triangles, and a sample that missed them would give no sign of it.
    """
    heavy_hitters = profiles.rows.filter("repeated").select("user_id", "repeated")
    heavy_hitters = hint_build_side(
        heavy_hitters, "broadcast", profiles.metrics["repeated"] * ROW_OVERHEAD_BYTES
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(_alias_profiles(endpoint, heavy_hitters), endpoint, "left")
    sampled = edges.withColumn(
        "chance", when(expr("src_repeated OR dst_repeated"), 1.0).otherwise(fraction)
    )
    sampled = sampled.filter(deterministic_random(seed, "src", "dst") < col("chance"))
    pairs = sampled.groupBy("src", "dst", "chance").agg(
        count("*").cast("double").alias("copies")
    )
    pairs = pairs.join(_alias_profiles("src", profiles.rows), "src").join(
        _alias_profiles("dst", profiles.rows), "dst"
    )
    return store(
        pairs.selectExpr("*", "dst_ends - dst_followers < src_followers AS onwards")
    )


def _extend_paths(
    paths: DataFrame, steps: DataFrame, join_keys: list[str], size: int
) -> DataFrame:
    """Join ``paths`` (at most ``size`` rows) to ``steps``. Duplicate steps multiply ``copies`` rather than add rows."""
    paths = hint_build_side(paths, "broadcast", size * PATH_BYTES)
    matched_steps = steps.join(paths, join_keys, "semi").groupBy(*steps.columns).count()
    return (
        matched_steps.join(paths, join_keys)
        .withColumn("copies", expr("copies * count"))
        .drop("count")
    )


def _estimate_triangles(edges: DataFrame, pairs: Stored, profiles: Stored) -> Row:
    """Return the Horvitz-Thompson estimate of the triangle count and its variance.

    Each triangle's contribution is split among its three pairs, weighted by the inverse of the pair's lower degree,
    so a pair of hubs never contributes much. If any of the three are always sampled, the others get zero weight.
    """
    steps = edges.selectExpr(
        "stack(2, src, true, dst, dst, false, src) AS (corner, onwards, third)"
    )
    probes = pairs.rows.selectExpr("*", "IF(onwards, dst, src) AS corner")
    paths = _extend_paths(probes, steps, ["corner", "onwards"], pairs.count)
    paths = store(
        paths.selectExpr(
            "*",
            "IF(onwards, third, dst) AS gap_src",
            "IF(onwards, src, third) AS gap_dst",
        )
    )
    walks = _extend_paths(
        paths.rows,
        edges.toDF("gap_src", "gap_dst"),
        ["gap_src", "gap_dst"],
        paths.count,
    )
    walks = walks.join(_alias_profiles("third", profiles.rows), "third")

    def pair_weight(src: str, dst: str, opposite: str) -> Column:
        is_eligible = f"{src}_repeated OR {dst}_repeated OR NOT {opposite}_repeated"
        return expr(f"int({is_eligible}) / least({src}_ends, {dst}_ends)")

    weight = pair_weight("src", "dst", "third")
    share = (
        col("copies")
        * weight
        / (
            weight
            + pair_weight("dst", "third", "src")
            + pair_weight("third", "src", "dst")
        )
    )
    per_pair = walks.groupBy("src", "dst", "chance").agg(
        F.sum(share / col("chance")).alias("term")
    )
    return per_pair.agg(
        total("term"), total(expr("(1 - chance) * term * term"))
    ).first()
