"""Triangle enumeration shared by all triangle counts and reports.

Joining edges into two-hop paths produces followers x followees rows for each user, which explodes at hubs.
Instead, each link is stored in the adjacency list of its lower-ranked endpoint. With m links, no list exceeds a few
dozen or sqrt(2m) entries, and a hub's list is almost empty. Each triangle appears exactly once, in the intersection
of the lists of a link's endpoints, so open paths are never emitted (Chiba and Nishizeki, 1985). Lists are sorted in
the same rank order, so each exploded entry only needs the suffix of the list that follows it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit, sort_array, struct

from edgewise.operators.graphs import ROW_OVERHEAD_BYTES, LinkGraph
from edgewise.plans.scratch import store
from edgewise.plans.skew import repartition_by_size


def triangles(graph: LinkGraph, strategy: str = "auto") -> DataFrame:
    """Return each undirected triangle once, with vertices ``a``, ``b`` and ``c`` ordered by rank and id.

    If the links have ``forward`` and ``backward`` values, these are returned as ``ab``, ``ba``, ``bc``,
    ``cb``, ``ac`` and ``ca``, named for the direction they describe.
    """
    is_directed = "forward" in graph.links.columns
    fields = {"ids": "IF(a_keeps, user_b, user_a)"}
    if is_directed:
        fields |= {
            "there": "IF(a_keeps, forward, backward)",
            "back": "IF(a_keeps, backward, forward)",
        }
    oriented_links = (
        graph.with_ranks(strategy)
        .withColumn("a_keeps", F.expr("rank_a <= rank_b"))
        .selectExpr(
            "IF(a_keeps, user_a, user_b) AS keeper",
            "greatest(rank_a, rank_b) AS rank",
            *(f"{expr} AS {name}" for name, expr in fields.items()),
        )
    )
    adjacency = store(
        repartition_by_size(oriented_links, graph.table.count, "keeper")
        .groupBy("keeper")
        .agg(sort_array(collect_list(struct("rank", *fields))).alias("kept"))
        .select("keeper", *(f"kept.{name}" for name in fields)),
        values=F.sum(_value_word_count(graph)),
    )
    size_bytes = (
        (graph.table.count + adjacency.count) * graph.id_bytes
        + (adjacency.metrics["values"] or 0) * 8
        + adjacency.count * len(fields) * ROW_OVERHEAD_BYTES
    )

    def alias_adjacency(vertex_col: str) -> DataFrame:
        return adjacency.rows.toDF(
            vertex_col, *(f"{vertex_col}_{name}" for name in fields)
        )

    pairs = alias_adjacency("a").selectExpr(
        "*", "posexplode(slice(a_ids, 1, size(a_ids) - 1)) AS (b_in_a, b)"
    )
    pairs = pairs.selectExpr(
        "a",
        "b",
        *(["a_there[b_in_a] AS ab", "a_back[b_in_a] AS ba"] if is_directed else []),
        *(f"slice(a_{name}, b_in_a + 2, size(a_ids)) AS a_{name}" for name in fields),
    )
    triangles_df = graph.hot.bounded_join(
        pairs, alias_adjacency("b"), "b", graph.table.count, strategy, size_bytes
    ).selectExpr("*", "explode(array_intersect(a_ids, b_ids)) AS c")
    if not is_directed:
        return triangles_df.select("a", "b", "c")
    return triangles_df.selectExpr(
        "*",
        "int(array_position(a_ids, c)) - 1 AS c_in_a",
        "int(array_position(b_ids, c)) - 1 AS c_in_b",
    ).selectExpr(
        "a",
        "b",
        "c",
        "ab",
        "ba",
        "b_there[c_in_b] AS bc",
        "b_back[c_in_b] AS cb",
        "a_there[c_in_a] AS ac",
        "a_back[c_in_a] AS ca",
    )


def _value_word_count(graph: LinkGraph) -> Column:
    """Return the size in 8-byte words of the link values in one adjacency list. Values may be arrays."""
    value_type = dict(graph.links.dtypes).get("forward")
    if value_type is None:
        return lit(0)
    if value_type.startswith("array"):
        return F.expr("6 * size(ids) + size(flatten(there)) + size(flatten(back))")
    return F.expr("2 * size(ids)")


def directed_cycles(graph: LinkGraph, strategy: str = "auto") -> DataFrame:
    """Return each cycle ``a -> b -> c -> a`` of three distinct users once, in an arbitrary rotation.

    An edge exists where its link value is not null. ``ab``, ``bc`` and ``ca`` hold these values, and
    ``both_ways`` indicates whether the reverse cycle also exists.
    """
    is_bidirectional = " AND ".join(
        f"{edge} IS NOT NULL" for edge in ("ab", "bc", "ca", "ac", "cb", "ba")
    )
    cycles = triangles(graph, strategy).selectExpr(
        "a",
        "stack(2, b, c, ab, bc, ca, c, b, ac, cb, ba) AS (b, c, ab, bc, ca)",
        f"{is_bidirectional} AS both_ways",
    )
    return cycles.filter("ab IS NOT NULL AND bc IS NOT NULL AND ca IS NOT NULL")
