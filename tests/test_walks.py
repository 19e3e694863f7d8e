"""Test triangle counting semantics across all join strategies."""

from collections import Counter
from itertools import product

import pytest

from edgewise.operators import walks
from edgewise.operators.edges import cap_edges, to_edges, reverse_edges
from edgewise.plans.strategies import BROADCAST_LIMIT_SETTING, JOIN_STRATEGIES
from edgewise.sources.tables import read_edges
from tests.made_up import random_edges
from tests.support import create_edges_df, get_physical_plan, rows

SMALL_GRAPHS = {
    "cycle": ("1,2 2,3 3,1", None, [(3, 1)]),
    "transitive": ("1,2 2,3 1,3", None, []),
    "both ways": ("1,2 2,3 3,1 2,1 3,2 1,3", None, [(6, 2)]),
    "shared edge": ("1,2 2,3 3,1 2,4 4,1", None, [(6, 2)]),
    "mutual pair": ("1,2 2,1", None, []),
    "repeated edge": ("1,2 1,2 2,3 3,1", None, [(6, 2)]),
    "one loop": ("1,1", None, [(1, 0)]),
    "two loops": ("1,1 2,2", None, [(2, 0)]),
    "three loops": ("1,1 2,2 3,3", None, [(3, 1)]),
    "loop and pair": ("1,1 1,2 2,1", None, [(4, 1)]),
    "at the cap": ("1,2 2,10 10,1", 10, []),
    "under the cap": ("1,2 2,10 10,1", 11, [(3, 1)]),
    "negative id": ("-1,2 2,3 3,-1", 10, [(3, 1)]),
}


@pytest.mark.parametrize(
    ("edges", "cap", "expected"), SMALL_GRAPHS.values(), ids=SMALL_GRAPHS
)
def test_small_graphs(spark, edges, cap, expected):
    assert rows(walks.triangle_count(create_edges_df(spark, edges), cap)) == expected


def count_walks(edges):
    edge_counts = Counter(edges)
    users = {user for edge in edges for user in edge}
    return sum(
        edge_counts[a, b] * edge_counts[b, c] * edge_counts[c, a]
        for a, b, c in product(users, repeat=3)
    )


@pytest.mark.parametrize(("seed", "strategy"), list(enumerate(JOIN_STRATEGIES)))
def test_random_multigraphs_reversed_and_repartitioned(spark, seed, strategy):
    edges = random_edges(seed, 25, 300)
    reversed_df = reverse_edges(create_edges_df(spark, edges)).repartition(seed + 2)
    assert walks.triangle_count(
        reversed_df, strategy=strategy
    ).first().closed_walks == count_walks(edges)


def test_supports_arbitrary_edge_columns(spark):
    mentions_df = spark.sql(
        "VALUES ('ann', 'bo'), ('bo', 'cy'), ('cy', 'ann'), ('cy', 'Ann'), (NULL, 'bo')"
    )
    assert rows(walks.triangle_count(to_edges(mentions_df, "col1", "col2"))) == [(3, 1)]


def test_counts_do_not_overflow_32_bits(spark):
    edges_df = spark.range(6000).selectExpr("id % 3 AS src", "(id + 1) % 3 AS dst")
    assert rows(walks.triangle_count(edges_df)) == [(3 * 2000**3, 2000**3)]


def test_scales_to_hub_with_ten_billion_open_paths(spark):
    followers_df = spark.range(1, 100_001)
    edges_df = followers_df.selectExpr("stack(2, id, 0L, 0L, id) AS (src, dst)").union(
        create_edges_df(spark, "1,2")
    )
    assert rows(walks.triangle_count(edges_df)) == [(3, 1)]


JOIN_OPERATORS = {
    "shuffle_hash": "ShuffledHashJoin",
    "sort_merge": "SortMergeJoin",
    "broadcast": "BroadcastHashJoin",
}


def get_join_operators(df):
    return {
        operator
        for operator in JOIN_OPERATORS.values()
        if operator in get_physical_plan(df)
    }


@pytest.mark.parametrize("strategy", JOIN_OPERATORS)
def test_strategy_uses_expected_join_operator(spark, strategy):
    assert get_join_operators(
        walks.triangle_count(create_edges_df(spark, "1,2 2,3 3,1"), strategy=strategy)
    ) == {JOIN_OPERATORS[strategy]}


@pytest.mark.parametrize("strategy", ["auto", "broadcast"])
def test_falls_back_to_sort_merge_join_above_broadcast_limit(
    spark, configure, strategy
):
    configure(BROADCAST_LIMIT_SETTING, 10)
    result_df = walks.triangle_count(
        create_edges_df(spark, "1,2 2,3 3,1 4,4"), strategy=strategy
    )
    assert get_join_operators(result_df) == {"SortMergeJoin"}
    assert rows(result_df) == [(4, 1)]


def test_rejects_unknown_strategy(spark):
    with pytest.raises(ValueError, match="unknown join strategy"):
        walks.triangle_count(create_edges_df(spark, "1,2"), strategy="nested_loop")


def test_id_cap_is_pushed_down_to_parquet_scan(spark, small_dir, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(cap_edges(read_edges(spark, small_dir), 500))
    assert "LessThan(src,500)" in plan and "LessThan(dst,500)" in plan
