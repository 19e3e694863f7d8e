"""Shortest-path distances in the follow graph."""

from collections.abc import Iterable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from edgewise.operators.graphs import DirectedGraph
from edgewise.plans.routes import Routes
from edgewise.plans.scratch import Stored, store
from edgewise.plans.skew import skew_lookup_join

MAX_STEPS_BEFORE_SHORTCUTS = 24


def nearest_source(
    edges: DataFrame, sources: DataFrame, plain_steps: int = MAX_STEPS_BEFORE_SHORTCUTS
) -> DataFrame:
    """Return each user's minimum ``hops`` from ``sources`` and the nearest ``source_id``, breaking ties by lowest ID.

    Both are null for unreachable users. A breadth-first search covers a social graph in about a dozen steps.
    If it has not converged after ``plain_steps``, it is assumed to be traversing long chains, and continues
    with shortcut edges added along them.
    """
    graph = DirectedGraph.simple(edges)
    source_ids = sources.select("user_id").distinct()
    state = store(
        source_ids.selectExpr(
            "user_id", "0 AS hops", "user_id AS source_id", "true AS changed"
        ),
        changed=F.count("*"),
    )
    with Routes(
        graph.edges.withColumn("length", lit(1)), graph.table.count, graph.hot["src"]
    ) as routes:
        state = _relax(routes, state, range(plain_steps))
    if state.metrics["changed"]:
        unvisited = DirectedGraph(
            graph.attach(graph.edges, "dst", state.rows, "anti").select("src", "dst")
        )
        with DirectedGraph(with_chain_shortcuts(unvisited)).forward() as routes:
            state = _relax(routes, state, count())
    return graph.users.rows.select("user_id").join(
        state.rows.drop("changed"), "user_id", "full"
    )


def _relax(routes: Routes, state: Stored, steps: Iterable[int]) -> Stored:
    """Relax edges until the distances converge or ``steps`` is exhausted."""
    for _ in steps:
        if not state.metrics["changed"]:
            break
        messages = routes.send(state.rows.filter("changed")).selectExpr(
            "user_id", "hops + length", "source_id", "true"
        )
        current = state.rows.withColumn("changed", lit(False))
        best = (
            current.union(messages)
            .groupBy("user_id")
            .agg(expr("min(struct(hops, source_id, changed)) AS best"))
        )
        state = state.replace(
            best.select("user_id", "best.*"), changed=count_if("changed")
        )
    return state


def with_chain_shortcuts(graph: DirectedGraph) -> DataFrame:
    """Return the edges with ``length`` 1, plus shortcuts of 2, 4, 8, ... hops built by pointer jumping.

    An edge is extended only if it has exactly one successor, not counting the edge back to its source.
    Every shortcut corresponds to a real path, so distances stay exact.
    """
    low_degree_users = graph.users.rows.filter(
        "followers <= 2 AND followees <= 2"
    ).select("user_id")
    successors = graph.attach(graph.edges, "src", low_degree_users, "semi").selectExpr(
        "src AS dst", "dst AS next"
    )
    jumps = store(
        graph.hot["dst"]
        .join(graph.edges, successors, "dst")
        .filter("next <> src")
        .groupBy("src", "dst")
        .agg(F.min("next").alias("last_dst"), F.count("*").alias("ways"))
        .filter("ways = 1")
        .selectExpr("src", "dst", "dst AS last_src", "last_dst")
    )
    shortcuts = graph.edges.withColumn("length", lit(1))
    max_chain_length, skipped_hops = jumps.count, 1
    while jumps.count and skipped_hops <= max_chain_length:
        shortcuts = shortcuts.union(
            jumps.rows.select("src", "last_dst", lit(skipped_hops + 1))
        )
        next_jumps = jumps.rows.toDF("last_src", "last_dst", "next_src", "next_dst")
        doubled = skew_lookup_join(jumps, next_jumps, ["last_src", "last_dst"])
        jumps = store(
            doubled.selectExpr(
                "src", "dst", "next_src AS last_src", "next_dst AS last_dst"
            )
        )
        skipped_hops *= 2
    return shortcuts
