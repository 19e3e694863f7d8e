"""Tests that expensive analyses stay correct while avoiding unnecessary graph copies and per-edge shuffles."""

import pytest

from edgewise.learning import suggestions
from edgewise.operators import brokers, history
from edgewise.plans.scratch import store
from edgewise.sources.tables import read_edges, read_events
from edgewise.sources.versioned import VersionedTables
from edgewise.streaming import adjacency
from tests.made_up import make_path_edges, random_edges
from tests.support import (
    assert_matches_sql,
    create_edges_df,
    get_physical_plan,
    rows,
    get_reference_sql,
)
from tests.test_estimates import assert_close_to_betweenness

RING_EDGES = [
    (user, (user + step) % 300) for user in range(300) for step in range(1, 8)
]
RING_WITH_HUB = [
    *RING_EDGES,
    *((user, -1) for user in range(0, 300, 15)),
    *((-1, user) for user in range(0, 300, 10)),
]
EDGES_WITH_STAR = [
    *random_edges(3, 300, 900),
    *((user, -1) for user in range(300)),
    (-1, 5),
    *make_path_edges(range(299, 320)),
]


def test_searches_between_disconnected_components_terminate_early(
    spark, monkeypatch, scratch_sizes
):
    monkeypatch.setattr(brokers, "COSTLY_STEP_EDGES", 0, raising=False)
    edges = [
        (src + 1000 * seed, dst + 1000 * seed)
        for seed in range(4)
        for src, dst in random_edges(seed, 200, 800)
    ]
    assert_close_to_betweenness(
        rows(brokers.approx_broker_scores(create_edges_df(spark, edges))), edges
    )
    assert max(scratch_sizes) < 2000 * 200 / 2


def test_candidates_are_shuffled_by_user_once(spark, as_if_large):
    result_df = suggestions.learned_follow_suggestions(
        create_edges_df(spark, RING_EDGES)
    )
    assert get_physical_plan(result_df).count("Exchange hashpartitioning(user_id") == 1
    suggested_edges = {
        (user, suggested_user) for user, _, suggested_user, _ in rows(result_df)
    }
    assert len(suggested_edges) == 300 * 10 and suggested_edges.isdisjoint(RING_EDGES)


def test_daily_triangle_search_excludes_edge_lifetimes(spark, odd_dir, monkeypatch):
    captured_graphs = []
    find_cycles = history.directed_cycles
    monkeypatch.setattr(
        history,
        "directed_cycles",
        lambda graph: captured_graphs.append(graph) or find_cycles(graph),
    )
    result_df = history.daily_triangle_count(
        read_edges(spark, odd_dir), read_events(spark, odd_dir)
    )
    assert_matches_sql(result_df, odd_dir, get_reference_sql("daily_triangle_count"))
    assert [dict(graph.links.dtypes)["forward"] for graph in captured_graphs] == [
        "boolean"
    ]


def test_large_batch_lookup_does_not_copy_stored_pairs(
    spark, tmp_path, as_if_large, scratch_sizes
):
    tables = VersionedTables(spark, str(tmp_path))
    with tables.commit() as txn:
        adjacency.append_pairs(
            txn, create_edges_df(spark, RING_EDGES).selectExpr("*", "1L AS copies")
        )
    probes = store(create_edges_df(spark, make_path_edges(range(300), mutual=True)))
    scratch_sizes.clear()
    assert rows(
        adjacency.read_adjacent_pairs(tables.latest(), probes).drop("copies")
    ) == sorted(RING_EDGES)
    assert not scratch_sizes
