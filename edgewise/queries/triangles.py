"""Queries on triangles and other motifs in the whole graph."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators import motifs, triangles, walks
from edgewise.queries.sql_views import (
    CYCLES,
    EDGES,
    LINKS,
    SIMPLE_DEGREES,
    SIMPLE_EDGES,
    WALKS,
)
from edgewise.sources.tables import read_edges


def triangle_count_whole_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directed triangles in the whole graph, choosing the join strategy by graph size."""
    return walks.triangle_count(read_edges(spark, data_dir))


def triangles_shuffle_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directed triangles in the whole graph with shuffle hash joins."""
    return walks.triangle_count(read_edges(spark, data_dir), strategy="shuffle_hash")


def triangles_sort_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directed triangles in the whole graph with sort-merge joins."""
    return walks.triangle_count(read_edges(spark, data_dir), strategy="sort_merge")


def triangles_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directed triangles in the whole graph, broadcasting the adjacency lists if they are small enough."""
    return walks.triangle_count(read_edges(spark, data_dir), strategy="broadcast")


TRIANGLE_COUNT_WHOLE_GRAPH_SQL = f"""WITH {EDGES}, {WALKS}
SELECT count(*) AS closed_walks, count(*) // 3 AS triangles FROM walks HAVING count(*) > 0"""
TRIANGLES_SHUFFLE_HASH_SQL = TRIANGLES_SORT_MERGE_SQL = TRIANGLES_BROADCAST_SQL = (
    TRIANGLE_COUNT_WHOLE_GRAPH_SQL
)


def closed_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the closed walks of length 3 from which the triangle count is derived."""
    return walks.closed_walks(read_edges(spark, data_dir))


def closed_walks_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the closed walks of length 3, broadcasting the adjacency lists if they are small enough."""
    return walks.closed_walks(read_edges(spark, data_dir), strategy="broadcast")


CLOSED_WALKS_SQL = CLOSED_WALKS_BROADCAST_SQL = (
    f"WITH {EDGES}, {WALKS} SELECT a, b, c FROM walks"
)


def edge_closing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the closed walks of length 3 that start with each edge."""
    return walks.edge_closing_counts(read_edges(spark, data_dir))


EDGE_CLOSING_COUNTS_SQL = f"WITH {EDGES}, {WALKS} SELECT a AS src, b AS dst, count(*) AS walks FROM walks GROUP BY ALL"


def cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the subgraph size and triangle count for a series of increasing id caps."""
    return walks.cap_sweep(read_edges(spark, data_dir))


CAP_SWEEP_SQL = f"""WITH {EDGES}, {WALKS}
SELECT *, closed_walks // 3 AS triangles
FROM (
    SELECT cap,
        (SELECT count(*) FROM edges WHERE greatest(src, dst) < cap) AS edges,
        (SELECT count(DISTINCT id) FROM (SELECT unnest([src, dst]) AS id, * FROM edges)
            WHERE greatest(src, dst) < cap) AS users,
        (SELECT count(*) FROM edges x JOIN edges y ON y.src = x.dst
            WHERE greatest(x.src, x.dst, y.dst) < cap) AS two_paths,
        (SELECT count(*) FROM walks WHERE greatest(a, b, c) < cap) AS closed_walks
    FROM (SELECT pow(10, range)::BIGINT AS cap FROM range(3, 11)))"""


def triangle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each directed triangle of three distinct users once."""
    return triangles.triangle_list(read_edges(spark, data_dir))


TRIANGLE_LIST_SQL = f"""WITH {SIMPLE_EDGES}, {CYCLES}
SELECT x.*, y.a IS NOT NULL AS both_ways
FROM cycles x LEFT JOIN cycles y ON y.a = x.a AND y.b = x.c AND y.c = x.b WHERE x.a < least(x.b, x.c)"""


def user_triangle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's follower count, directed triangle count and two-hop path closure rate."""
    return triangles.user_triangle_report(read_edges(spark, data_dir))


USER_TRIANGLE_REPORT_SQL = f"""WITH {SIMPLE_DEGREES},
paths AS (
    SELECT x.dst AS user_id, x.src AS start, z.src AS closer
    FROM follows x JOIN follows y ON y.src = x.dst AND y.dst <> x.src
    LEFT JOIN follows z ON z.src = y.dst AND z.dst = x.src)
SELECT user_id, followers, count(start) AS two_paths, count(closer) AS triangles,
    count(closer) / nullif(count(start), 0) AS closure_rate
FROM degrees LEFT JOIN paths USING (user_id) GROUP BY user_id, followers"""


def clustering_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's local clustering coefficient in the undirected graph."""
    return triangles.clustering_coefficients(read_edges(spark, data_dir))


CLUSTERING_COEFFICIENTS_SQL = f"""WITH {LINKS}
SELECT user_id, neighbours, count(a) AS triangles,
    coalesce(count(a) / nullif(neighbours * (neighbours - 1) / 2, 0), 0) AS clustering
FROM neighbours LEFT JOIN (SELECT unnest([a, b, c]) AS user_id, a FROM corners) USING (user_id)
GROUP BY user_id, neighbours"""


def graph_transitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the undirected triangle count and transitivity, for all links and for mutual links only."""
    return triangles.graph_transitivity(read_edges(spark, data_dir))


GRAPH_TRANSITIVITY_SQL = f"""WITH {SIMPLE_EDGES}, {LINKS},
ties AS (SELECT least(src, dst) AS low, greatest(src, dst) AS high, count(*) AS ways FROM follows GROUP BY ALL),
closed AS (
    SELECT least(x.ways, y.ways, z.ways) AS ways FROM corners
    JOIN ties x ON x.low = a AND x.high = b JOIN ties y ON y.low = b AND y.high = c
    JOIN ties z ON z.low = a AND z.high = c)
SELECT *, 3 * triangles / nullif(wedges, 0) AS transitivity
FROM (
    SELECT link_kind,
        (SELECT count(*) FROM ties WHERE ways >= needed) AS links,
        (SELECT coalesce(sum(d * (d - 1) // 2), 0)::BIGINT FROM (
            SELECT count(*) AS d FROM (SELECT unnest([low, high]) AS id, ways FROM ties)
            WHERE ways >= needed GROUP BY id)) AS wedges,
        (SELECT count(*) FROM closed WHERE ways >= needed) AS triangles
    FROM (VALUES ('any', 1), ('mutual', 2)) kinds(link_kind, needed))"""


def tie_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each link's neighbourhood overlap to distinguish strong ties from local bridges."""
    return triangles.tie_strength(read_edges(spark, data_dir))


TIE_STRENGTH_SQL = f"""WITH {LINKS},
sides AS (SELECT unnest([a, a, b]) AS user_a, unnest([b, c, c]) AS user_b, a FROM corners)
SELECT user_a, user_b, count(a) AS common_neighbours,
    coalesce(count(a) / nullif(x.neighbours + y.neighbours - 2 - count(a), 0), 0) AS overlap_share
FROM links LEFT JOIN sides USING (user_a, user_b)
JOIN neighbours x ON x.user_id = user_a JOIN neighbours y ON y.user_id = user_b
GROUP BY user_a, user_b, x.neighbours, y.neighbours"""


def triad_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of the thirteen connected triad types."""
    return motifs.triad_census(read_edges(spark, data_dir))


def four_cycle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count directed cycles of four distinct users."""
    return motifs.four_cycle_count(read_edges(spark, data_dir))


FOUR_CYCLE_COUNT_SQL = f"""WITH {SIMPLE_EDGES},
paths AS (SELECT x.src AS a, x.dst AS b, y.dst AS c FROM follows x JOIN follows y ON y.src = x.dst WHERE x.src <> y.dst)
SELECT count(*) // 4 AS cycles FROM paths p JOIN paths q ON q.a = p.c AND q.c = p.a AND q.b <> p.b"""
