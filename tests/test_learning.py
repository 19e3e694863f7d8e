"""Tests that compare models with simple baselines on held-out data and check for data leakage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from edgewise.learning import logistic, roles, spam, suggestions
from edgewise.sources.tables import read_edges, read_table
from tests.brute_force import Graph
from tests.support import create_edges_df, rows, read_stored_rows


def compute_auc(scores, labels):
    """Return the ROC AUC: the probability that a positive scores above a negative, counting ties as half."""
    scores, labels = np.array(scores), np.array(labels)
    negative_scores = np.sort(scores[~labels])
    doubled_ranks = sum(
        np.searchsorted(negative_scores, scores[labels], side)
        for side in ("left", "right")
    )
    return doubled_ranks.mean() / 2 / len(negative_scores)


@pytest.fixture(scope="module")
def graph(medium_dir):
    return Graph(read_stored_rows(medium_dir, "follow_edges"))


def read_spam_labels(data_dir):
    labels = {}
    for user, is_spam in read_stored_rows(data_dir, "spam_labels"):
        if is_spam is not None:
            labels[user] = labels.get(user, False) or is_spam
    return labels


def test_spam_scores_are_zero_without_positive_labels(spark, odd_dir):
    labels_df = read_table(spark, odd_dir, "spam_labels").withColumn(
        "is_spam", lit(False)
    )
    scores_df = spam.spam_account_scores(
        read_table(spark, odd_dir, "accounts"), read_edges(spark, odd_dir), labels_df
    )
    assert rows(scores_df.select("spam_score").distinct()) == [(0.0,)]


def test_logistic_regression_fits_with_one_positive_and_warns_with_none(spark, caplog):
    train_df = spark.range(10)
    probability_col = logistic.fit_logistic_probability(
        train_df, [col("id")], col("id") == 9
    )
    probabilities = [value for _, value in rows(train_df.select("id", probability_col))]
    assert probabilities == sorted(set(probabilities)) and not caplog.records
    logistic.fit_logistic_probability(train_df, [col("id")], lit(False))
    assert "no model was fitted" in caplog.text


def assert_valid_suggestions(actual, graph):
    entries_by_user = defaultdict(list)
    for user, rank, suggested, score in actual:
        entries_by_user[user].append((rank, suggested, score))
    assert entries_by_user.keys() == {
        user
        for user in graph.users
        if 0 < len(graph.followees[user]) < len(graph.users) - 1
    }
    for user, entries in entries_by_user.items():
        ranks, suggested, scores = zip(*entries)
        assert ranks == tuple(range(1, len(set(suggested)) + 1)) and len(ranks) <= 10
        assert graph.users.issuperset(suggested) and not (
            graph.followees[user] | {user}
        ).intersection(suggested)
        assert np.isfinite(scores).all() and list(scores) == sorted(
            scores, reverse=True
        )


def test_suggestions_for_users_following_almost_all_accounts(spark, odd_dir):
    edges = read_stored_rows(odd_dir, "follow_edges")
    users = Graph(edges).users
    edges += [
        (-8, -9),
        *((-9, user) for user in users),
        *((-8, user) for user in users),
    ]
    assert_valid_suggestions(
        rows(suggestions.learned_follow_suggestions(create_edges_df(spark, edges))),
        Graph(edges),
    )
    train_edges = rows(suggestions.training_edges(create_edges_df(spark, edges)))
    assert Counter(train_edges) == Counter(
        edge for edge in edges if None not in edge and sum(edge) % 10
    )


def test_role_clustering_with_fewer_points_than_clusters(spark):
    result_df = roles.user_role_clusters(
        create_edges_df(spark, [(1, 2), (1, 2), (3, 2), (4, 4), (None, 5)])
    )
    assert rows(result_df) == [(1, 0, 1, 0, 0), (2, 2, 0, 0, 1), (3, 0, 1, 0, 0)]


def assert_unit_vectors(embeddings, graph):
    assert [row[:2] for row in embeddings] == [
        (user, len(graph.neighbours[user])) for user in sorted(graph.users)
    ]
    vectors = np.array([row[2] for row in embeddings])
    assert vectors.shape[1] == 16 and np.linalg.norm(vectors, axis=1) == pytest.approx(
        1
    )


def compute_embedding_auc(embeddings, graph):
    assert_unit_vectors(embeddings, graph)
    vectors = {user: np.array(vector) for user, _, vector in embeddings}
    users, rng = sorted(graph.users), random.Random(0)
    pairs = [
        *{tuple(sorted(edge)) for edge in graph.edges},
        *(rng.sample(users, 2) for _ in range(20_000)),
    ]
    similarities = [vectors[a] @ vectors[b] for a, b in pairs]
    return compute_auc(similarities, [b in graph.neighbours[a] for a, b in pairs])
