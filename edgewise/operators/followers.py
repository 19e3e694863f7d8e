"""Follower counts and the reports built on them.

Unless stated otherwise, all edges with non-null ids are counted, including duplicates and self-follows.
All counts use map-side aggregation, so a hot key shuffles only one row per task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, desc, expr, lit, row_number

from edgewise.operators.edges import drop_null_edges, degrees
from edgewise.plans.ordering import with_row_number
from edgewise.plans.scratch import store
from edgewise.plans.totals import repartition_with_counts

PREVIEW_ROWS = 20


def follower_counts(
    edges: DataFrame, start_value: int = 0, split: str | None = None
) -> DataFrame:
    """Return the ``user_id`` and ``followers`` count of every followed user.

    ``start_value`` is added once per user or, given a ``split`` column such as the file name, once per
    distinct combination of followed user and split value. The result is independent of partitioning.
    """
    group_cols = ["dst", split] if split else ["dst"]
    counts = (
        edges.filter("src IS NOT NULL AND dst IS NOT NULL")
        .groupBy(*group_cols)
        .agg(count("*").alias("copies"))
    )
    return fold_partial_counts(counts, start_value)


def fold_partial_counts(partial_counts: DataFrame, start_value: int) -> DataFrame:
    """Sum the partial ``copies`` counts per ``dst``, adding ``start_value`` to each partial count."""
    per_user = partial_counts.groupBy(F.col("dst").alias("user_id"))
    return per_user.agg(F.sum(F.col("copies") + start_value).alias("followers"))


def preview(counts: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows ordered by ``user_id``, so that previews are comparable across runs."""
    return counts.orderBy("user_id").limit(num_rows)


def user_degrees(edges: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute raw and distinct follower and followee counts for every user with an edge or an account."""
    count_cols = ["followers", "followees", "distinct_followers", "distinct_followees"]
    pairs = repartition_with_counts(drop_null_edges(edges), ["src", "dst"]).groupBy(
        "src", "dst"
    )
    pairs = pairs.agg(
        F.sum("copies").alias("copies"), expr("IF(src <> dst, 1, 0) AS other")
    )
    endpoints = pairs.selectExpr(
        "stack(2, dst, copies, 0L, other, 0, src, 0L, copies, 0, other)", "false"
    )
    account_rows = accounts.selectExpr("user_id", "0L", "0L", "0", "0", "true")
    return (
        endpoints.union(account_rows)
        .toDF("user_id", *count_cols, "has_account")
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("has_account").alias("has_account")
        )
    )


def top_followed_users(
    edges: DataFrame, accounts: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the most followed users with their handles and share of all follows, breaking ties by lowest id."""
    counts = store(follower_counts(edges), edges=F.sum("followers"))
    sort_cols = [desc("followers"), "user_id"]
    top_users = store(counts.rows.orderBy(*sort_cols).limit(top_n)).rows
    handles = accounts.select("user_id", "handle").join(
        broadcast(top_users), "user_id", "semi"
    )
    return top_users.join(broadcast(handles), "user_id", "left").select(
        row_number().over(Window.orderBy(*sort_cols)).alias("place"),
        "user_id",
        "handle",
        "followers",
        (F.col("followers") / lit(counts.metrics["edges"]).cast("long")).alias(
            "follow_share"
        ),
    )


def follower_distribution(edges: DataFrame) -> DataFrame:
    """Count users per follower count, with the shares of users and of follows at or above that count.

    The unpartitioned windows scan only the histogram: n edges yield fewer than sqrt(2n) + 1 distinct counts.
    """
    histogram = degrees(edges).groupBy("followers").agg(count("*").alias("users"))
    running_window = Window.orderBy(desc("followers"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    measures = {
        "user_share_at_least": F.col("users"),
        "edge_share_at_least": expr("users * followers"),
    }
    return histogram.withColumns(
        {
            name: F.sum(col).over(running_window) / F.sum(col).over(total_window)
            for name, col in measures.items()
        }
    )


def renumber_users(edges: DataFrame) -> DataFrame:
    """Return each user's degrees and a contiguous zero-based ``new_id``, ordered by followers descending, then id."""
    numbered = with_row_number(
        store(degrees(edges)), [], [desc("followers"), "user_id"], "new_id"
    )
    return numbered.withColumn("new_id", F.col("new_id") - 1)
