"""Spam account scoring based on follow graph features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from edgewise.learning.logistic import fit_logistic_probability
from edgewise.operators.edges import directed_links, follow_counts, symmetrize_links
from edgewise.operators.graphs import LinkGraph
from edgewise.plans.scratch import store

TEST_MODULUS = 5

FEATURES = (
    "log1p(followers)",
    "log1p(followees)",
    "log1p(friends)",
    "log1p(followees - friends)",
    "log1p(followers - friends)",
    "friends / (followees + 1)",
    "friends / (followers + 1)",
    "followee_fame",
    "follower_eagerness",
    "int(coalesce(country, '') = '')",
    "int(created_at IS NULL)",
    "coalesce(unix_seconds(created_at) / 31557600 - 50, 0)",
)


def account_features(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each account's follow counts, mean log in-degree of its followees and mean log out-degree of its followers."""
    graph = LinkGraph(directed_links(edges))
    counts = store(follow_counts(graph.links)).rows
    symmetric_links = symmetrize_links(graph.with_values(counts.drop("friends")))
    neighbour_stats = symmetric_links.groupBy("user_id").agg(
        expr(
            "avg(log1p(other_followers)) FILTER (WHERE outgoing > 0) AS followee_fame"
        ),
        expr(
            "avg(log1p(other_followees)) FILTER (WHERE incoming > 0) AS follower_eagerness"
        ),
    )
    graph_features = counts.join(neighbour_stats, "user_id")
    return accounts.join(graph_features, "user_id", "left").fillna(
        0, graph_features.columns[1:]
    )


def spam_account_scores(
    accounts: DataFrame, edges: DataFrame, labels: DataFrame
) -> DataFrame:
    """Train a spam classifier and return the ``spam_score`` and ``data_split`` of every account.

    An account is spam if any of its labels marks it as spam. Labelled accounts whose id is a multiple of five
    are held out for testing and do not affect the model.
    """
    account_labels = labels.groupBy("user_id").agg(F.max("is_spam").alias("is_spam"))
    data_split = (
        when(col("is_spam").isNull(), "unlabelled")
        .when(col("user_id") % TEST_MODULUS == 0, "test")
        .otherwise("train")
    )
    dataset = account_features(accounts.drop("handle"), edges).join(
        account_labels, "user_id", "left"
    )
    dataset = store(dataset.withColumn("data_split", data_split)).rows
    score = fit_logistic_probability(
        dataset.filter("data_split = 'train'"),
        [expr(feature) for feature in FEATURES],
        col("is_spam"),
    )
    return dataset.select("user_id", "data_split", score.alias("spam_score"))
