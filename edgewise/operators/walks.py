"""Closed three-hop walks, and the triangle count defined as their number divided by three.

A closed walk is a sequence of three edges ``a -> b``, ``b -> c``, ``c -> a``. Duplicate rows count as
separate edges, users need not be distinct, and a self-follow may be used more than once. ``strategy`` selects
the physical join (see ``edgewise.plans.strategies``) and never changes a result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, greatest, lit, struct, when

from edgewise.functions.numbers import total
from edgewise.operators.edges import (
    cap_edges,
    directed_links,
    symmetrize_links,
    explode_copies,
)
from edgewise.operators.graphs import ROW_OVERHEAD_BYTES, LinkGraph
from edgewise.operators.triangle_search import directed_cycles
from edgewise.plans.expansion import repeat_rows
from edgewise.plans.skew import get_skew_threshold
from edgewise.plans.strategies import hint_build_side
from edgewise.plans.totals import repartition_with_counts, sum_by_key

CAP_LADDER = tuple(10**power for power in range(3, 11))
SIDES = ("incoming", "outgoing")


def walk_classes(graph: LinkGraph, strategy: str = "auto") -> DataFrame:
    """Return closed walks up to rotation. Each row represents ``copies`` walks in each of its ``rotations``.

    Edge multiplicities ``ab``, ``bc`` and ``ca`` are multiplied to avoid joining duplicates. A walk that revisits a
    user needs a self-follow, so it is either a self-follow plus a mutual follow, or a self-follow taken three times.
    """
    cycles = directed_cycles(graph, strategy).selectExpr(
        "a", "b", "c", "ab", "bc", "ca", "3 AS rotations"
    )
    self_loops = graph.self_links.selectExpr("user_a AS a", "forward AS aa")
    mutual_links = symmetrize_links(graph.links.dropna()).toDF("a", "b", "ab", "ba")
    self_loop_bytes = graph.table.metrics["self_links"] * (
        graph.id_bytes + ROW_OVERHEAD_BYTES
    )
    mutual_with_loop = graph.hot.join(
        mutual_links, hint_build_side(self_loops, strategy, self_loop_bytes), "a"
    )
    classes = cycles.union(
        mutual_with_loop.selectExpr("a", "a", "b", "aa", "ab", "ba", "3")
    ).union(self_loops.selectExpr("a", "a", "a", "aa", "aa", "aa", "1"))
    return classes.withColumn("copies", expr("ab * bc * ca"))


def _distinct_walks(graph: LinkGraph, strategy: str) -> DataFrame:
    rotations = walk_classes(graph, strategy).selectExpr(
        "stack(3, 1, a, b, c, 2, b, c, a, 3, c, a, b) AS (turn, a, b, c)",
        "copies",
        "rotations",
    )
    return rotations.filter("turn <= rotations").select("a", "b", "c", "copies")


def closed_walks(edges: DataFrame, strategy: str = "auto") -> DataFrame:
    """Return one row ``a``, ``b``, ``c`` per closed walk, reshuffling only if duplicates could cause skew."""
    graph = LinkGraph(
        directed_links(edges), copies=F.max(greatest("forward", "backward"))
    )
    walks = _distinct_walks(graph, strategy)
    if (graph.table.metrics["copies"] or 0) ** 3 <= get_skew_threshold(edges):
        return explode_copies(walks)
    return repeat_rows(walks, col("copies"), "copy").select("a", "b", "c")


def edge_closing_counts(edges: DataFrame, strategy: str = "auto") -> DataFrame:
    """Count the closed ``walks`` that start with each pair, omitting pairs that have none."""
    walks = _distinct_walks(LinkGraph(directed_links(edges)), strategy)
    return walks.groupBy(col("a").alias("src"), col("b").alias("dst")).agg(
        F.sum("copies").alias("walks")
    )


def _repartitioned_links(edges: DataFrame) -> DataFrame:
    """Compute ``directed_links`` for non-null edges with bounded task sizes, at the cost of a scratch copy."""
    pairs = edges.selectExpr(
        "least(src, dst) AS user_a",
        "greatest(src, dst) AS user_b",
        "src <= dst AS ascends",
    )
    return (
        repartition_with_counts(pairs, ["user_a", "user_b"])
        .groupBy("user_a", "user_b")
        .agg(
            expr("sum(copies) FILTER (WHERE ascends) AS forward"),
            expr(
                "sum(copies) FILTER (WHERE NOT ascends OR user_a = user_b) AS backward"
            ),
        )
    )


def triangle_count(
    edges: DataFrame, cap: int | None = None, strategy: str = "auto"
) -> DataFrame:
    """Count ``closed_walks`` among user ids below ``cap``. ``triangles`` is a third of that count, rounded down.

    Returns an empty DataFrame if the graph has no closed walks.
    """
    classes = walk_classes(
        LinkGraph(_repartitioned_links(cap_edges(edges, cap))), strategy
    )
    totals = classes.agg(expr("sum(copies * rotations) AS closed_walks")).filter(
        "closed_walks > 0"
    )
    return totals.selectExpr("closed_walks", "closed_walks div 3 AS triangles")


def cap_sweep(edges: DataFrame, caps: Sequence[int] = CAP_LADDER) -> DataFrame:
    """Count the edges, users, two-hop paths, closed walks and triangles below each user id limit in ``caps``.

    Triangles are enumerated once; an edge or a walk then counts towards every cap above its highest id.
    """
    graph = LinkGraph(directed_links(cap_edges(edges, max(caps))))
    cap_col = explode(lit(sorted(set(caps))).cast("array<bigint>")).alias("cap")

    adjacency = symmetrize_links(graph.links).union(graph.self_links)

    def count_below(cap: int) -> Column:
        followers, followees = (
            total(when(greatest("user_id", "other") < cap, adjacency[side]))
            for side in SIDES
        )
        path_count = followers * followees
        return struct(
            lit(cap).cast("long").alias("cap"),
            followers.alias("edges"),
            path_count.alias("two_paths"),
        )

    per_user_counts = (
        adjacency.groupBy("user_id")
        .agg(
            array(*map(count_below, sorted(set(caps)))).alias("per_cap"),
            expr("min(greatest(user_id, other)) AS least"),
        )
        .selectExpr("inline(per_cap)", "1 AS users", "least")
        .filter("least < cap")
        .select("cap", "edges", "users", "two_paths")
    )
    walk_counts = (
        walk_classes(graph)
        .select("*", cap_col)
        .filter("greatest(a, b, c) < cap")
        .selectExpr("cap", "copies * rotations AS closed_walks")
    )
    totals = sum_by_key(
        "cap", edges.sparkSession.range(1).select(cap_col), per_user_counts, walk_counts
    )
    return totals.selectExpr("*", "closed_walks div 3 AS triangles")
