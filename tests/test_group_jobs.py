"""Tests for audience cover, cliques, sharding, user purges and crawl merges. The malformed tokens are synthetic."""

import random
from collections import Counter
from itertools import permutations
from math import ceil

import pytest

from edgewise.cli import main
from edgewise.jobs.purging import EDGES, UserRecords
from edgewise.operators import cliques, cover
from edgewise.operators.edges import links
from edgewise.sources.tables import read_table
from tests.brute_force import Graph
from tests.made_up import make_event
from tests.support import (
    Interrupted,
    create_edges_df,
    interrupted_commit,
    rows,
    read_stored_rows,
    create_table_df,
    write_files,
    read_output_lines,
)


def greedy_cover(graph: Graph, max_size: int) -> list[tuple]:
    selected, covered, audience = [], set(), {src for src, _ in graph.edges}
    while len(selected) < max_size and covered != audience:
        user = min(
            graph.users, key=lambda user: (-len(graph.followers[user] - covered), user)
        )
        gain = len(graph.followers[user] - covered)
        covered |= graph.followers[user]
        coverage = len(covered) / len(audience)
        selected.append(
            (
                len(selected) + 1,
                user,
                len(graph.followers[user]),
                gain,
                len(covered),
                coverage,
            )
        )
    return selected


def test_audience_cover_continues_past_shortlist_to_full_coverage(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(cover, "SHORTLIST", 2)
    edges = [(src, dst) for src in range(10, 20) for dst in (1, 2, 3)] + [
        (30, 5),
        (31, -(2**63)),
        (7, 7),
        (None, 1),
    ]
    assert rows(
        cover.audience_cover(create_edges_df(spark, edges * 2))
    ) == greedy_cover(Graph(edges), 20)


def test_friend_cliques(spark, odd_dir, as_if_large):
    rng = random.Random(0)
    edges = read_stored_rows(odd_dir, "follow_edges")
    edges += [pair for pair in permutations(range(25), 2) if rng.random() < 0.7]
    graph = Graph(edges)
    friends = {
        user: graph.followers[user] & graph.followees[user] for user in graph.users
    }
    all_cliques, maximal_cliques = [(user,) for user in graph.users], [
        list(range(1000, 1060))
    ]
    for clique in all_cliques:
        common_friends = set.intersection(*(friends[user] for user in clique))
        all_cliques += [(*clique, user) for user in common_friends if user > clique[-1]]
        maximal_cliques += [list(clique)] * (len(clique) > 2 and not common_friends)
    result_df = cliques.friend_cliques(
        create_edges_df(spark, [*edges, *permutations(maximal_cliques[0], 2)])
    )
    assert rows(result_df) == sorted(
        (clique, len(clique)) for clique in maximal_cliques
    )


def greedy_shards(graph: Graph, num_shards: int) -> dict[int, int]:
    """Assign each user, in ID order, to the non-full shard that already holds the most of their neighbours."""
    assignment, shard_sizes = {}, Counter()
    for user in sorted(graph.users):
        neighbour_counts = Counter(
            assignment[other] for other in graph.neighbours[user] if other in assignment
        )
        available_shards = (
            shard
            for shard in range(num_shards)
            if shard_sizes[shard] < len(graph.users) / num_shards
        )
        assignment[user] = min(
            available_shards,
            key=lambda shard: (-neighbour_counts[shard], shard_sizes[shard]),
        )
        shard_sizes[assignment[user]] += 1
    return assignment


def assert_balanced_and_better_than_greedy(
    actual: list[tuple], graph: Graph, num_shards: int
) -> None:
    assignment = {user: shard for user, _, shard, _ in actual}
    baseline = greedy_shards(graph, num_shards)

    def count_cut_edges(shard_by_user, user):
        return sum(
            shard_by_user[other] != shard_by_user[user]
            for other in graph.neighbours[user]
        )

    assert actual == [
        (
            user,
            len(graph.neighbours[user]),
            assignment[user],
            count_cut_edges(assignment, user),
        )
        for user in baseline
    ]
    assert set(assignment.values()) == set(range(num_shards))
    assert max(Counter(assignment.values()).values()) <= ceil(
        1.1 * len(graph.users) / num_shards
    )
    assert sum(row[3] for row in actual) < sum(
        count_cut_edges(baseline, user) for user in baseline
    )


def test_shards_are_balanced_beat_greedy_baseline_and_are_independently_readable(
    spark, small_dir, tmp_path
):
    assert main(["shard", f"{small_dir}/follow_edges.parquet", str(tmp_path), "4"]) == 0
    graph = Graph(read_stored_rows(small_dir, "follow_edges"))
    actual = rows(spark.read.parquet(f"{tmp_path}/users"))
    assert_balanced_and_better_than_greedy(actual, graph, 4)
    expected = sorted(
        (user, other)
        for user, _, shard, _ in actual
        if shard == 2
        for other in graph.neighbours[user]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/neighbours/shard=2")) == expected


def test_purge_is_atomic_and_idempotent(spark, tmp_path):
    records = UserRecords(spark, str(tmp_path))
    edges = [(1, 1), (1, 2), (1, 2), (2, 3), (None, 1), (None, None)]
    accounts_df = create_table_df(spark, "accounts", [(1,), (2,)])
    records.load(
        accounts_df,
        create_edges_df(spark, edges),
        create_table_df(spark, "follow_events", [make_event(1, 2, 3, "mute")]),
    )
    purge_ids_df = create_table_df(spark, "spam_labels", [(1,), (1,), (9,)])
    with interrupted_commit(), pytest.raises(Interrupted):
        records.purge(purge_ids_df)
    assert rows(records.tables.read(EDGES)) == edges
    original_parts = records.tables.latest().parts["follow_events"]
    records.purge(purge_ids_df)
    records.purge(purge_ids_df)
    assert (
        records.tables.latest().number,
        records.tables.latest().parts["follow_events"],
    ) == (2, original_parts)
    assert rows(records.tables.read(EDGES)) == [(2, 3), (None, None)]
    expected = [
        (1, True, 4, 0, 0, 0, False),
        (2, False, 2, 0, 1, 1, True),
        (9, True, 0, 0, 0, 0, False),
    ]
    assert rows(records.report()) == expected


def test_merges_crawls_with_identical_file_names(spark, tmp_path):
    first_dir = write_files(tmp_path / "first", {"a": ["1,2 01,+2,x", "oops -0,3"]})
    second_dir = write_files(tmp_path / "second", {"a": ["1,2"]})
    assert (
        main(["merge-crawls", f"{first_dir},{second_dir}", f"{tmp_path}/merged"]) == 0
    )
    assert read_output_lines(tmp_path / "merged") == ["0,3,1,1", "1,2,3,2"]
    assert rows(spark.read.parquet(f"{tmp_path}/merged-rejected")) == [
        (1, "a", "oops", "missing_field", 1)
    ]
