"""Partition counts for large aggregations scale with input size, regardless of the session's shuffle partitions."""

import pytest

from edgewise.plans import skew
from edgewise.queries import named_queries
from tests.made_up import write_tables
from tests.support import assert_matches_sql, get_reference_sql

RING_EDGES = [(user, (user + step) % 40) for user in range(40) for step in range(1, 8)]
TWO_HOP_PATH_COUNT = 40 * 7 * 7
PAIRS = [*((user, user // 3) for user in range(1000)), *[(5, 6)] * 500]
LINES = [
    (line_number, "a.txt", f"{src},{dst}")
    for line_number, (src, dst) in enumerate(PAIRS)
]


@pytest.fixture
def most_tasks(spark, monkeypatch, tmp_path):
    """Provide a function that checks a query against its reference SQL and returns its largest repartition count.

    The target partition size is set to 100 rows.
    """
    df_class = type(spark.range(0))
    partition_counts = [0]
    original_repartition = df_class.repartition

    def spy_repartition(df, num_partitions, *cols):
        partition_counts.append(
            num_partitions if isinstance(num_partitions, int) else 0
        )
        return original_repartition(df, num_partitions, *cols)

    def run_query(query_name: str, **tables: list[tuple]) -> int:
        data_dir = write_tables(tmp_path, tables)
        assert_matches_sql(
            named_queries()[query_name](spark, data_dir),
            data_dir,
            get_reference_sql(query_name),
        )
        return max(partition_counts)

    monkeypatch.setattr(df_class, "repartition", spy_repartition)
    monkeypatch.setattr(skew, "TASK_ROWS", 100, raising=False)
    return run_query


def test_degree_partitions_scale_with_edge_count(most_tasks, as_if_large):
    assert (
        most_tasks("user_degrees", follow_edges=[*PAIRS, (None, 1)]) >= len(PAIRS) / 100
    )


def test_crawl_merge_partitions_scale_with_token_count(most_tasks, as_if_large):
    max_partitions = most_tasks(
        "crawl_merge_job",
        edge_lines=LINES,
        follower_lines=[(0, "a.txt", "5,6 05,6 7,7 3,1")],
    )
    assert max_partitions >= len(LINES) / 100


def test_reconciliation_partitions_scale_with_combined_edge_count(
    most_tasks, as_if_large
):
    max_partitions = most_tasks(
        "crawl_reconciliation",
        edge_lines=LINES,
        follow_edges=[*PAIRS[200:1300], *RING_EDGES],
    )
    assert max_partitions >= (len(LINES) + 1100) / 100


def test_four_cycle_partitions_scale_with_path_count(most_tasks, as_if_large):
    dense_edges = [
        (src, dst) for src in range(40) for dst in range(40) if (src + 2 * dst) % 7
    ]
    assert (
        most_tasks("four_cycle_count", follow_edges=[*dense_edges, *PAIRS])
        >= 40**3 / 6 / 100
    )


def test_triangle_shuffle_hash_join_partitions_scale_with_edge_count(
    most_tasks, as_if_large
):
    ring_edges = [
        (user, (user + step) % 500) for user in range(500) for step in (1, 2, -3, 0)
    ]
    assert (
        most_tasks("triangles_shuffle_hash", follow_edges=[*ring_edges, *PAIRS])
        >= len(ring_edges) / 100
    )
