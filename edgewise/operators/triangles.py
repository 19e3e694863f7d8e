"""Triangle reports over distinct users. Duplicate edges, self-follows and rows with null ids are ignored.

Triangle rows are combined with per-user or per-link totals by union and aggregation rather than by a join,
so a user in a billion triangles is pre-aggregated on the map side.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from edgewise.functions.numbers import pair_count, safe_divide
from edgewise.operators.edges import directed_links, follow_counts, links
from edgewise.operators.graphs import LinkGraph
from edgewise.operators.triangle_search import directed_cycles, triangles
from edgewise.plans.totals import sum_by_key


def triangle_list(edges: DataFrame) -> DataFrame:
    """List each directed cycle ``a -> b -> c -> a``, lowest id first. ``both_ways`` flags bidirectional cycles."""
    cycles = directed_cycles(LinkGraph(directed_links(edges)))
    rotations = cycles.selectExpr(
        "stack(3, a, b, c, b, c, a, c, a, b) AS (a, b, c)", "both_ways"
    )
    return rotations.filter("a < b AND a < c")


def _with_triangle_counts(users: DataFrame, triangles_df: DataFrame) -> DataFrame:
    return sum_by_key(
        "user_id",
        users,
        triangles_df.selectExpr("explode(array(a, b, c)) AS user_id", "1 AS triangles"),
    )


def user_triangle_report(edges: DataFrame) -> DataFrame:
    """Report each user's followers, two-hop paths through them between distinct users, triangles and closure rate."""
    graph = LinkGraph(directed_links(edges))
    users = follow_counts(graph.links).selectExpr(
        "user_id", "followers", "followers * followees - friends AS two_paths"
    )
    report = _with_triangle_counts(users, directed_cycles(graph))
    return report.withColumn("closure_rate", try_divide("triangles", "two_paths"))


def clustering_coefficients(edges: DataFrame) -> DataFrame:
    """Compute each user's local clustering coefficient: the share of neighbour pairs linked in either direction."""
    graph = LinkGraph(links(edges))
    counts = _with_triangle_counts(graph.users.rows, triangles(graph))
    return counts.withColumn(
        "clustering",
        safe_divide(col("triangles"), expr("neighbours * (neighbours - 1D) / 2")),
    )


def triangle_sides(triangles_df: DataFrame) -> DataFrame:
    """Explode each triangle into its three links, each with its ``opposite`` vertex."""
    sides = triangles_df.selectExpr(
        "stack(3, a, b, c, b, c, a, c, a, b) AS (one, other, opposite)"
    )
    return sides.selectExpr(
        "least(one, other) AS user_a", "greatest(one, other) AS user_b", "opposite"
    )


def tie_strength(edges: DataFrame) -> DataFrame:
    """Compute each link's common neighbour count and neighbourhood overlap (Jaccard, excluding its endpoints)."""
    graph = LinkGraph(links(edges))
    ties = graph.with_degrees().selectExpr(
        "user_a", "user_b", "neighbours_a + neighbours_b - 2 AS contacts"
    )
    common = count("opposite")
    return (
        ties.unionByName(triangle_sides(triangles(graph)), allowMissingColumns=True)
        .groupBy("user_a", "user_b")
        .agg(
            common.alias("common_neighbours"),
            safe_divide(common, F.max("contacts") - common).alias("overlap_share"),
        )
    )


def graph_transitivity(edges: DataFrame) -> DataFrame:
    """Compute link, wedge and triangle counts and transitivity, for all links (``any``) and for ``mutual`` ones."""
    graph = LinkGraph(directed_links(edges))
    wedge_counts = (
        follow_counts(graph.links)
        .selectExpr(
            "stack(2, 'any', followers + followees - friends, 'mutual', friends) AS (link_kind, ends)"
        )
        .withColumn("wedges", pair_count(col("ends")))
    )
    triangle_counts = triangles(graph).selectExpr(
        "stack(2, 'any', 1, 'mutual', nvl2(ab + ba + bc + cb + ac + ca, 1, 0)) AS (link_kind, triangles)"
    )
    link_kinds = edges.sparkSession.range(1).selectExpr(
        "explode(array('any', 'mutual')) AS link_kind"
    )
    return sum_by_key(
        "link_kind", link_kinds, wedge_counts, triangle_counts
    ).selectExpr(
        "link_kind",
        "ends div 2 AS links",
        "wedges",
        "triangles",
        "try_divide(3 * triangles, wedges) AS transitivity",
    )
