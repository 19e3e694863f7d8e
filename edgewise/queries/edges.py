"""Queries that reshape or summarize the edge table ``follow_edges``."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs.derived import write_renumbered_graph, write_simple_graph
from edgewise.operators import edges, lists, profiles
from edgewise.plans.scratch import allocate_scratch_folder
from edgewise.queries.sql_views import (
    DEGREES,
    EDGES,
    LINKS,
    SIMPLE_DEGREES,
    SIMPLE_EDGES,
)
from edgewise.sources.tables import read_edges, read_table


def reversed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse every edge, so that any job can run on the transposed (is-followed-by) graph."""
    return edges.reverse_edges(read_edges(spark, data_dir))


REVERSED_EDGES_SQL = (
    f"WITH {EDGES} SELECT edges.dst AS src, edges.src AS dst FROM edges"
)


def filter_max_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the typed edges to those with both IDs below the ID cap of 10000."""
    return edges.cap_edges(read_edges(spark, data_dir))


FILTER_MAX_ID_SQL = (
    "SELECT src, dst FROM follow_edges WHERE src < 10000 AND dst < 10000"
)


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each follower's full sorted list of followees."""
    return lists.adjacency_lists(read_edges(spark, data_dir))


ADJACENCY_LISTS_SQL = f"""WITH {EDGES}
SELECT src, count(*) AS followees, string_agg(dst::VARCHAR, ',' ORDER BY dst) AS nbrs FROM edges GROUP BY src"""


def follower_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's full sorted list of followers, in pages of 500."""
    return lists.follower_list_pages(read_edges(spark, data_dir))


FOLLOWER_LIST_PAGES_SQL = f"""WITH {SIMPLE_EDGES}
SELECT dst AS user_id, page_no, count(*) AS followers, string_agg(src::VARCHAR, ',' ORDER BY src) AS follower_ids
FROM (SELECT *, (row_number() OVER (PARTITION BY dst ORDER BY src) - 1) // 500 + 1 AS page_no FROM follows)
GROUP BY dst, page_no"""


def simple_graph_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated edge table without self-follows or null IDs."""
    output_path = f"{allocate_scratch_folder(spark, 'job')}/output"
    write_simple_graph(read_edges(spark, data_dir), output_path)
    return spark.read.parquet(output_path)


SIMPLE_GRAPH_TABLE_SQL = "SELECT src, dst, count(*) AS copies FROM follow_edges WHERE src <> dst GROUP BY ALL"


def user_renumbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Renumber users and edges by descending follower count, so that an ID cap keeps the most followed users."""
    folder = allocate_scratch_folder(spark, "job")
    write_renumbered_graph(
        read_edges(spark, data_dir), f"{folder}/mapping", f"{folder}/edges"
    )
    return spark.read.parquet(f"{folder}/mapping").select(
        "user_id", "followers", "new_id"
    )


USER_RENUMBERING_SQL = f"""WITH {DEGREES}
SELECT user_id, followers, row_number() OVER (ORDER BY followers DESC, user_id) - 1 AS new_id FROM degrees"""


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of users who follow each other."""
    return edges.mutual_follows(read_edges(spark, data_dir))


MUTUAL_FOLLOWS_SQL = """SELECT src AS user_a, dst AS user_b FROM follow_edges WHERE src < dst
INTERSECT SELECT dst, src FROM follow_edges"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the edge table's size, data quality and reciprocity before running expensive jobs on it."""
    return profiles.graph_profile(read_edges(spark, data_dir))


GRAPH_PROFILE_SQL = f"""WITH {SIMPLE_DEGREES}
SELECT total_rows, null_rows, self_follow_rows, edges, other_rows - edges AS repeated_rows, users, returned_edges,
    returned_edges / nullif(edges, 0) AS reciprocity
FROM (
    SELECT count(*) AS total_rows,
        count(*) FILTER (src IS NULL OR dst IS NULL) AS null_rows,
        count(*) FILTER (src = dst) AS self_follow_rows,
        count(*) FILTER (src <> dst) AS other_rows,
        (SELECT count(*) FROM follows) AS edges,
        (SELECT count(*) FROM degrees) AS users,
        (SELECT count(*) FROM follows x JOIN follows y ON y.src = x.dst AND y.dst = x.src) AS returned_edges
    FROM follow_edges)"""


def degree_assortativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether high-degree users tend to follow other high-degree users."""
    return profiles.degree_assortativity(read_edges(spark, data_dir))


DEGREE_ASSORTATIVITY_SQL = f"""WITH {SIMPLE_DEGREES},
named AS (SELECT user_id, unnest(['in', 'out']) AS kind, unnest([followers, followees]) AS degree FROM degrees),
pairs AS (
    SELECT s.kind AS src_degree, d.kind AS dst_degree, s.degree AS x, d.degree AS y
    FROM follows JOIN named s ON s.user_id = src JOIN named d ON d.user_id = dst)
SELECT src_degree, dst_degree, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM (VALUES ('in', 'in'), ('in', 'out'), ('out', 'in'), ('out', 'out')) kinds(src_degree, dst_degree)
LEFT JOIN pairs USING (src_degree, dst_degree)
GROUP BY src_degree, dst_degree"""


def rich_club(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rich-club coefficient: the edge density among users at or above each degree threshold."""
    return profiles.rich_club(read_edges(spark, data_dir))


RICH_CLUB_SQL = f"""WITH {LINKS},
members AS (SELECT 1::BIGINT << range AS k, user_id FROM range(62) JOIN neighbours ON neighbours >= 1::BIGINT << range),
inside AS (
    SELECT x.k, count(*) AS n
    FROM links JOIN members x ON x.user_id = user_a JOIN members y ON y.user_id = user_b AND y.k = x.k GROUP BY x.k)
SELECT k AS min_neighbours, count(*) AS users, coalesce(max(n), 0) AS links,
    coalesce(max(n), 0) / nullif(count(*) * (count(*) - 1) / 2, 0) AS density
FROM members LEFT JOIN inside USING (k) GROUP BY k"""


def country_follow_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and reciprocated follows by source and destination country."""
    return profiles.country_follow_flows(
        read_edges(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


COUNTRY_FOLLOW_FLOWS_SQL = f"""WITH {SIMPLE_EDGES}
SELECT *, edges / sum(edges) OVER (PARTITION BY src_country) AS src_share
FROM (
    SELECT coalesce(nullif(s.country, ''), 'unknown') AS src_country,
        coalesce(nullif(d.country, ''), 'unknown') AS dst_country,
        count(*) AS edges, count(back.src) AS returned_edges
    FROM follows f
    LEFT JOIN follows back ON back.src = f.dst AND back.dst = f.src
    LEFT JOIN accounts s ON s.user_id = f.src
    LEFT JOIN accounts d ON d.user_id = f.dst
    GROUP BY ALL)"""
