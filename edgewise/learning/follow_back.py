"""Predict which new follows will be reciprocated within a day."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from edgewise.functions.times import DAY
from edgewise.learning.logistic import fit_logistic_probability
from edgewise.operators.edges import directed_links, follow_counts, symmetrize_links
from edgewise.operators.history import PAIR, follows, with_follow_back_flag
from edgewise.plans.scratch import store
from edgewise.plans.skew import HotKeys

FOLLOW_BACK_RATE = "dst_friends / (dst_followers + 1)"

FEATURES = (
    FOLLOW_BACK_RATE,
    "ln((dst_friends + 0.5D) / (dst_followers - dst_friends + 1))",
    "log1p(dst_followers)",
    "log1p(dst_followees)",
    "src_friends / (src_followees + 1)",
    "log1p(src_followees)",
    "int(outgoing > 0)",
    "int(incoming > 0)",
)


def follow_back_prediction(
    events: DataFrame, edges: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the ``returned`` label and predicted probability (``chance``) for each follow at or after ``cutoff``.

    Features come only from the ``edges`` snapshot. To prevent data leakage, the model is trained only on
    follows whose one-day label window closed before ``cutoff``.
    """
    if cutoff.tzinfo is None:
        raise ValueError("scoring_from needs a time zone")
    pairs = store(directed_links(edges)).rows
    counts = store(follow_counts(pairs)).rows
    labelled_follows = store(with_follow_back_flag(follows(events)))

    features_df = labelled_follows.rows
    for endpoint in PAIR:
        endpoint_counts = counts.toDF(
            endpoint, *(f"{endpoint}_{name}" for name in counts.columns[1:])
        )
        features_df = HotKeys.of(labelled_follows, endpoint).join(
            features_df, endpoint_counts, endpoint, "left"
        )
    existing_links = symmetrize_links(pairs.filter("user_a < user_b")).toDF(
        *PAIR, "outgoing", "incoming"
    )
    features_df = HotKeys.of(labelled_follows, PAIR).join(
        features_df, existing_links, PAIR, "left"
    )
    features_df = store(features_df.fillna(0)).rows

    train_df = features_df.filter(col("event_time") < cutoff.astimezone(UTC) - DAY)
    probability = fit_logistic_probability(
        train_df,
        [expr(sql) for sql in FEATURES],
        col("returned"),
        expr(FOLLOW_BACK_RATE),
    )
    return features_df.filter(col("event_time") >= cutoff).select(
        "event_id", "returned", probability.alias("chance")
    )
