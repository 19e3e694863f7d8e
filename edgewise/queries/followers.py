"""Queries on follower counts."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators import followers, profiles
from edgewise.queries.sql_views import DEGREES, EDGES, SIMPLE_DEGREES
from edgewise.sources.tables import read_edges, read_table


def follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's followers in the typed edge table."""
    return followers.follower_counts(read_edges(spark, data_dir))


FOLLOWER_COUNTS_SQL = (
    f"WITH {EDGES} SELECT dst AS user_id, count(*) AS followers FROM edges GROUP BY dst"
)


def follower_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the follower counts of the whole graph: the first 20 rows by user ID."""
    return followers.preview(followers.follower_counts(read_edges(spark, data_dir)))


FOLLOWER_PREVIEW_SQL = f"{FOLLOWER_COUNTS_SQL} ORDER BY user_id LIMIT 20"


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and distinct follower and followee counts for every user with an account or an edge."""
    return followers.user_degrees(
        read_edges(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


USER_DEGREES_SQL = f"""WITH {EDGES},
incoming AS (
    SELECT dst AS user_id, count(*) AS n, count(DISTINCT src) FILTER (src <> dst) AS others FROM edges GROUP BY dst),
outgoing AS (
    SELECT src AS user_id, count(*) AS n, count(DISTINCT dst) FILTER (src <> dst) AS others FROM edges GROUP BY src)
SELECT user_id, coalesce(incoming.n, 0) AS followers, coalesce(outgoing.n, 0) AS followees,
    coalesce(incoming.others, 0) AS distinct_followers, coalesce(outgoing.others, 0) AS distinct_followees,
    accounts.user_id IS NOT NULL AS has_account
FROM incoming FULL JOIN outgoing USING (user_id) FULL JOIN accounts USING (user_id)"""


def top_followed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 most followed users with their handles and their share of all follows."""
    return followers.top_followed_users(
        read_edges(spark, data_dir), read_table(spark, data_dir, "accounts")
    )


TOP_FOLLOWED_USERS_SQL = f"""WITH {DEGREES}
SELECT row_number() OVER (ORDER BY followers DESC, user_id)::INTEGER AS place, user_id, handle, followers,
    followers / sum(followers) OVER () AS follow_share
FROM degrees LEFT JOIN accounts USING (user_id) WHERE followers > 0 QUALIFY place <= 100"""


def follower_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of users per follower count, with cumulative shares of users and edges."""
    return followers.follower_distribution(read_edges(spark, data_dir))


FOLLOWER_DISTRIBUTION_SQL = f"""WITH {DEGREES}
SELECT DISTINCT followers, count(*) OVER (PARTITION BY followers) AS users,
    count(*) OVER downwards / count(*) OVER () AS user_share_at_least,
    sum(followers) OVER downwards / sum(followers) OVER () AS edge_share_at_least
FROM degrees WINDOW downwards AS (ORDER BY followers DESC)"""


def follower_power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the tail of the follower count distribution to estimate how skewed the graph is."""
    return profiles.follower_power_law_fit(read_edges(spark, data_dir))


FOLLOWER_POWER_LAW_FIT_SQL = f"""WITH {SIMPLE_DEGREES},
tails AS (
    SELECT m, followers AS d,
        1 + count(*) OVER tail / sum(ln(followers / (m - 0.5))) OVER tail AS alpha,
        cume_dist() OVER (PARTITION BY m ORDER BY followers DESC) AS observed
    FROM degrees JOIN (VALUES (2), (5), (10), (20), (50)) starts(m) ON followers >= m
    WINDOW tail AS (PARTITION BY m))
SELECT m AS min_followers, count(*) AS tail_users, max(alpha) AS alpha,
    max(abs(observed - pow((d - 0.5) / (m - 0.5), 1 - tails.alpha))) AS misfit
FROM tails GROUP BY m"""
