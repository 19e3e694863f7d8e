"""Tests that estimates are close to exact results and independent of row order."""

import pytest
from edgewise.operators import brokers, sampling, walks
from edgewise.queries import named_queries
from edgewise.sources.tables import read_edges
from tests.brute_force import Graph
from tests.made_up import make_path_edges
from tests.support import create_edges_df, rows, read_stored_rows


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def edges(data_dir):
    return [
        edge for edge in read_stored_rows(data_dir, "follow_edges") if None not in edge
    ]


@pytest.fixture
def run(spark, data_dir):
    return lambda name: rows(named_queries()[name](spark, data_dir))


@pytest.fixture
def repeated(spark, data_dir):
    return read_edges(spark, data_dir).union(read_edges(spark, data_dir)).repartition(5)


def test_triangle_estimate_uses_sampling_instead_of_exact_count(
    spark, medium_dir, monkeypatch
):
    edges_df = read_edges(spark, medium_dir)
    exact = walks.triangle_count(edges_df).first().closed_walks / 3
    monkeypatch.delattr(sampling, "triangle_count")
    estimate = (
        sampling.approx_triangle_count(edges_df, error=0.05, probes=10_000)
        .first()
        .triangles_estimate
    )
    assert estimate == pytest.approx(exact, rel=0.1)


def test_triangle_estimate_when_most_triangles_share_few_edges(spark):
    wedges_df = spark.range(20_000).selectExpr(
        "stack(2, -2L, id, id, -1L) AS (src, dst)"
    )
    edges_df = wedges_df.union(
        create_edges_df(spark, [(-1, -2), (-5, -6), (-6, -7), *[(-7, -5)] * 10_000])
    )
    actual = rows(sampling.approx_triangle_count(edges_df, probes=1000))
    assert actual == [(50_003, pytest.approx(30_000, rel=0.1))]
    assert (
        rows(sampling.approx_triangle_count(edges_df.repartition(3), probes=1000))
        == actual
    )


def test_triangle_estimate_is_exact_when_all_pairs_are_sampled(
    spark, odd_dir, monkeypatch, as_if_large
):
    monkeypatch.setattr(sampling, "MAX_CHANCE", 1)
    monkeypatch.setattr(sampling, "MIN_HITS", 0)
    edges_df = read_edges(spark, odd_dir).union(
        create_edges_df(spark, [(-5, -6), (-6, -7), (-6, -6), *[(-7, -5)] * 100])
    )
    edge_count = edges_df.dropna().count()
    exact = walks.triangle_count(edges_df).first().closed_walks / 3
    assert rows(sampling.approx_triangle_count(edges_df, probes=edge_count)) == [
        (edge_count, pytest.approx(exact))
    ]


def test_triangle_estimate_detects_single_triangle(spark):
    edges_df = (
        spark.range(5_000)
        .selectExpr("id AS src", "id + 1 AS dst")
        .union(create_edges_df(spark, [(2, 0)]))
    )
    assert rows(sampling.approx_triangle_count(edges_df, probes=500)) == [(5_001, 1.0)]


def assert_close_to_betweenness(actual, edges):
    exact = Graph(edges).betweenness()
    assert dict(actual) == pytest.approx(exact, abs=0.03)
    assert all(score == 0 for user, score in actual if exact[user] == 0)
    assert sum(dict(actual).values()) == pytest.approx(sum(exact.values()), rel=0.1)


def test_broker_scores_are_deterministic_on_edge_case_data(spark, odd_dir):
    actual = rows(brokers.approx_broker_scores(read_edges(spark, odd_dir)))
    assert_close_to_betweenness(actual, read_stored_rows(odd_dir, "follow_edges"))
    assert (
        rows(brokers.approx_broker_scores(read_edges(spark, odd_dir).repartition(3)))
        == actual
    )


BETWEENNESS_GRAPHS = {
    "uneven forks": [
        (0, 1),
        (0, 2),
        (0, 3),
        (1, 4),
        (2, 4),
        (3, 5),
        (4, 6),
        (5, 6),
        (6, 0),
    ],
    "islands": [
        edge
        for start in range(0, 9000, 3)
        for edge in make_path_edges(range(start, start + 3))
    ],
    "one broker": [*((user, -user) for user in range(1, 3000)), (-1, 0)],
}


@pytest.mark.parametrize("edges", BETWEENNESS_GRAPHS.values(), ids=BETWEENNESS_GRAPHS)
def test_broker_scores_on_unusual_topologies(spark, edges):
    assert_close_to_betweenness(
        rows(brokers.approx_broker_scores(create_edges_df(spark, edges))), edges
    )
