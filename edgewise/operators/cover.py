"""Greedy maximum coverage: select a few accounts that together reach the most distinct followers."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    desc,
    explode,
    expr,
    getbit,
    lit,
)

from edgewise.operators.graphs import DirectedGraph
from edgewise.plans.scratch import store

SHORTLIST = 63
PICKS = "array<struct<user_id: bigint, newly_covered: bigint, covered: bigint>>"


def audience_cover(edges: DataFrame, size: int = 20) -> DataFrame:
    """Greedily select up to ``size`` accounts by most uncovered followers, breaking ties by lowest ID.

    ``place`` is the selection order. Marginal gains never increase, so one pass over the edges can select many
    accounts: it shortlists the top candidates and groups their followers by which candidates they follow. Accounts
    are then selected using those groups while their gain beats that of the best account outside the shortlist.
    The result is identical to the standard greedy algorithm.
    """
    graph = DirectedGraph.simple(edges)
    uncovered = graph.edges
    gains = graph.users.rows.filter("followers > 0").selectExpr(
        "user_id", "followers AS gain"
    )
    selected: list[tuple[int, int]] = []
    while len(selected) < size and (
        top_k := gains.orderBy(desc("gain"), "user_id").limit(SHORTLIST + 1).collect()
    ):
        selected += _select_greedy_batch(uncovered, top_k, size - len(selected))
        covered = graph.edges.filter(
            col("dst").isin([user for user, _ in selected])
        ).selectExpr("src AS user_id")
        uncovered = graph.attach(graph.edges, "src", covered, "anti")
        gains = uncovered.groupBy("dst").count().toDF("user_id", "gain")

    totals = accumulate(gain for _, gain in selected)
    values_sql = ", ".join(
        f"({user}L, {gain}L, {covered}L)"
        for (user, gain), covered in zip(selected, totals)
    )
    selected_df = edges.sparkSession.range(1).selectExpr(
        f"posexplode(CAST(array({values_sql}) AS {PICKS}))"
    )
    share = col("covered") / graph.users.rows.filter("followees > 0").count()
    enriched = graph.users.rows.join(
        broadcast(selected_df.selectExpr("pos + 1 AS place", "col.*")), "user_id"
    )
    return enriched.select(
        "place",
        "user_id",
        "followers",
        "newly_covered",
        "covered",
        share.alias("covered_share"),
    )


def _select_greedy_batch(
    uncovered: DataFrame, candidates: list[tuple[int, int]], limit: int
) -> list[tuple[int, int]]:
    """Select up to ``limit`` users and return them with their marginal gains. The top candidate is always selected."""
    shortlist = [user for user, _ in candidates[:SHORTLIST]]
    cutoff_id, cutoff_gain = (
        candidates[SHORTLIST] if len(candidates) > SHORTLIST else (0, 0)
    )
    ids = array(*(lit(user).cast("long") for user in shortlist))
    follows = uncovered.filter(col("dst").isin(shortlist)).withColumn(
        "place", array_position(ids, col("dst"))
    )
    masks = follows.groupBy("src").agg(
        expr("bit_or(shiftleft(1L, int(place) - 1)) AS mask")
    )
    groups = store(masks.groupBy("mask").count())
    followed = explode(
        F.filter(ids, lambda _, index: getbit("mask", index) == 1)
    ).alias("user_id")
    selected, selected_mask = [], 0
    while len(selected) < limit:
        gains = (
            groups.rows.filter(f"(mask & {selected_mask}L) = 0")
            .select(followed, "count")
            .groupBy("user_id")
            .sum("count")
        )
        user, gain = max(
            gains.collect(), key=lambda row: (row[1], -row[0]), default=(cutoff_id, 0)
        )
        if (gain, -user) <= (cutoff_gain, -cutoff_id):
            break
        selected.append((user, gain))
        selected_mask |= 1 << shortlist.index(user)
    groups.release()
    return selected
