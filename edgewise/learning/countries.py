"""Infer the countries of accounts from those of their neighbours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, min_by, struct

from edgewise.operators.edges import symmetrize_links, links
from edgewise.operators.graphs import LinkGraph
from edgewise.plans.scratch import store

HOLDOUT_MODULUS = 5
DISCOUNTS = (0.0, 0.25, 0.5, 1.0)
VOTE_SCALE = 1 << 30


def infer_countries(accounts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``user_id``, ``data_split`` and ``predicted_country`` for accounts with an unknown or held-out country.

    Neighbours in the training set vote for their own country with weight ``degree ** -discount``, since
    high-degree accounts are less informative. The discount is chosen to maximize accuracy on the training
    accounts, whose own labels are excluded from their predictions. Accounts with no votes fall back to the
    most common country, and ties are broken by country in ascending order.
    """
    split_expr = f"IF(coalesce(country, '') = '', 'unknown', IF(user_id % {HOLDOUT_MODULUS} = 0, 'test', 'train'))"
    accounts = accounts.selectExpr("user_id", "country", f"{split_expr} AS data_split")
    train_df = accounts.filter("data_split = 'train'").drop("data_split")
    graph = LinkGraph(links(edges))
    votes = graph.hot.join(
        symmetrize_links(graph.links),
        train_df.join(graph.users.rows, "user_id"),
        "user_id",
    )

    # Integer weights make the sums independent of aggregation order, so ties are deterministic.
    pred_cols = [f"guess_{index}" for index in range(len(DISCOUNTS))]
    weight_sums = (
        F.sum(ceil(VOTE_SCALE * F.pow("neighbours", -discount)))
        for discount in DISCOUNTS
    )
    vote_totals = (
        votes.groupBy("other", "country")
        .agg(*weight_sums)
        .toDF("user_id", "country", *pred_cols)
    )
    top_countries = (
        min_by("country", struct(-col(c), "country")).alias(c) for c in pred_cols
    )
    preds = store(vote_totals.groupBy("user_id").agg(*top_countries)).rows

    num_correct = (
        preds.join(train_df, "user_id")
        .agg(*(expr(f"count_if({c} = country)") for c in pred_cols))
        .first()
    )
    fallback_country = (
        train_df.groupBy("country")
        .count()
        .agg(expr("min_by(country, (-count, country))"))
        .scalar()
    )
    prediction = coalesce(
        pred_cols[num_correct.index(max(num_correct))], fallback_country
    ).alias("predicted_country")
    scoring_df = accounts.filter("data_split <> 'train'")
    return scoring_df.join(preds, "user_id", "left").select(
        "user_id", "data_split", prediction
    )
