"""Tests that per-iteration writes in long traversals scale with the frontier size, not the graph size."""

from edgewise.operators import brokers, components
from edgewise.plans.skew import SHARD_ROWS_SETTING
from tests.brute_force import Graph
from tests.made_up import make_path_edges, random_edges
from tests.support import create_edges_df, rows
from tests.test_estimates import assert_close_to_betweenness


def test_searches_on_long_path_do_not_rewrite_visited_state(
    spark, configure, scratch_sizes
):
    configure(SHARD_ROWS_SETTING, 1000)
    edges = [
        *((user, -user) for user in range(100, 1000)),
        *make_path_edges(range(9)),
        (8, 0),
        (8, 100),
    ]
    scratch_sizes.clear()
    actual = rows(brokers.approx_broker_scores(create_edges_df(spark, edges)))
    assert_close_to_betweenness(actual, edges)
    assert max(scratch_sizes) > 2000 and max(scratch_sizes[-12:]) < 200


def test_finds_largest_strong_component_without_relabelling_its_users(
    spark, scratch_sizes
):
    edges = [*random_edges(1, 300, 3000), (0, -1), (-1, -2), (-2, -1), (-3, 0)]
    graph = Graph(edges)
    assert (
        rows(components.strong_components(create_edges_df(spark, edges)))
        == graph.strong_components()
    )
    _edge_count, *step_sizes = scratch_sizes
    assert sum(step_sizes) < 6 * len(graph.users)
