"""Compare the iterative graph algorithms with brute-force reference implementations."""

import random

import pytest

from edgewise.operators import components, distances
from edgewise.queries import named_queries
from tests.brute_force import Graph
from tests.made_up import make_path_edges, random_edges
from tests.support import create_edges_df, rows, read_stored_rows, create_table_df


@pytest.fixture(params=["typical", "odd"])
def data_dir(request):
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue("odd_dir" if request.param == "odd" else "small_dir")


@pytest.fixture
def graph(data_dir):
    return Graph(read_stored_rows(data_dir, "follow_edges"))


@pytest.fixture
def run(spark, data_dir):
    return lambda query_name: rows(named_queries()[query_name](spark, data_dir))


def test_triad_census(run, graph):
    assert run("triad_census") == graph.triad_census()


def permute_ids(edges):
    users = sorted({user for edge in edges for user in edge})
    id_mapping = dict(zip(users, random.Random(0).sample(users, len(users))))
    return [(id_mapping[src], id_mapping[dst]) for src, dst in edges]


LONG_CHAINS = [
    *random_edges(5, 20, 60),
    *[(0, 1000), *make_path_edges(range(1000, 1400))],
    *[(1, 2000), *make_path_edges(range(2000, 2400)), (2399, 2)],
    *[(2, 3000), *make_path_edges(range(3000, 3400), mutual=True)],
    *[*make_path_edges(range(4000, 4400)), (4399, 4000)],
]


def test_weak_components_of_long_chains(spark):
    edges = permute_ids(LONG_CHAINS)
    assert (
        rows(components.weak_components(create_edges_df(spark, edges)))
        == Graph(edges).weak_components()
    )


def test_strong_components_of_long_chains(spark):
    result_df = components.strong_components(
        create_edges_df(spark, LONG_CHAINS), plain_steps=6
    )
    assert rows(result_df) == Graph(LONG_CHAINS).strong_components()


def test_distances_along_long_chains(spark):
    sources_df = create_table_df(
        spark, "featured_accounts", [(0, "news"), (3250, "news")]
    )
    result_df = distances.nearest_source(
        create_edges_df(spark, LONG_CHAINS), sources_df, plain_steps=3
    )
    assert rows(result_df) == Graph(LONG_CHAINS).nearest_sources([0, 3250])
