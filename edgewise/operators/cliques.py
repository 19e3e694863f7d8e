"""Maximal clique enumeration on the mutual-follow graph."""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, size, sort_array

from edgewise.operators.edges import mutual_follows
from edgewise.operators.graphs import LinkGraph
from edgewise.operators.triangle_search import triangles
from edgewise.plans.shipping import ship_library
from edgewise.plans.skew import get_shuffle_partitions

CLIQUES_PER_BATCH = 10_000


def friend_cliques(edges: DataFrame) -> DataFrame:
    """Return the sorted ``member_ids`` and size (``members``) of every maximal clique of three or more friends.

    Each clique is enumerated from its lowest-degree member, the root (Eppstein, Loeffler and Strash, 2010). Triangles
    give the edges among a root's higher-ranked neighbors (at most sqrt(2m) neighbors for m edges), and the edges from
    its other neighbors to them. A task needs only these rows, so it never loads a hub's entire neighborhood.
    """
    rooted_triangles = triangles(LinkGraph(mutual_follows(edges))).selectExpr(
        "stack(2, a, b, true, b, a, false) AS (root, friend, is_above)", "c"
    )
    adj = rooted_triangles.groupBy("root", "friend", "is_above").agg(
        sort_array(collect_list("c")).alias("known")
    )
    adj = adj.filter("is_above OR size(known) > 1")
    adj = adj.selectExpr("root", "IF(is_above, friend, NULL) AS friend", "known")
    grouped = (
        adj.distinct()
        .repartition(get_shuffle_partitions(edges), "root")
        .sortWithinPartitions("root")
    )
    ship_library(edges.sparkSession)
    return grouped.mapInArrow(_search_cliques, "member_ids array<bigint>").withColumn(
        "members", size("member_ids")
    )


def _search_cliques(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    results = (
        clique
        for root, group in groupby(rows, itemgetter(0))
        for clique in _enumerate_root_cliques(root, group)
    )
    while cliques := list(islice(results, CLIQUES_PER_BATCH)):
        yield pa.record_batch({"member_ids": cliques})


def _enumerate_root_cliques(root: int, rows: Iterator[tuple]) -> Iterator[list[int]]:
    """Yield the maximal cliques rooted at ``root`` using Bron-Kerbosch with pivoting.

    Lower-ranked neighbors have a null ID, as they are only used to exclude non-maximal cliques.
    """
    neighbors: dict[int, set[int]] = defaultdict(set)
    lower_ranked_sets = []
    for _, neighbor, adjacent_ids in rows:
        if neighbor is None:
            lower_ranked_sets.append(set(adjacent_ids))
        else:
            neighbors[neighbor].update(adjacent_ids)
            for other in adjacent_ids:
                neighbors[other].add(neighbor)
    stack = [([root], set(neighbors), lower_ranked_sets)]
    while stack:
        clique, candidates, excluded = stack.pop()
        if not candidates and not excluded:
            yield sorted(clique)
        neighbor_sets = [*excluded, *(neighbors[user] for user in candidates)]
        for user in candidates - max(
            neighbor_sets, key=lambda adj: len(adj & candidates), default=set()
        ):
            stack.append(
                (
                    [*clique, user],
                    candidates & neighbors[user],
                    [adj for adj in excluded if user in adj],
                )
            )
            candidates, excluded = candidates - {user}, [*excluded, neighbors[user]]
