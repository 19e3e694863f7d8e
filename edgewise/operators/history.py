"""Temporal graph analyses based on a snapshot and subsequent follow events.

Events are applied in ``event_time`` order, with ties broken by ``event_id``, regardless of arrival order.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    struct,
)

from edgewise.functions.times import (
    DAY,
    epoch_day,
    elapsed_micros,
    to_micros,
    period_index,
    is_within_after,
)
from edgewise.operators.edges import group_by_link, drop_null_edges
from edgewise.operators.graphs import LinkGraph
from edgewise.operators.triangle_search import directed_cycles
from edgewise.plans.ordering import with_row_number, with_lag
from edgewise.plans.scratch import store
from edgewise.plans.skew import salted_join, skew_lookup_join
from edgewise.plans.totals import sum_by_key

PAIR = ["src", "dst"]
EVENT_ORDER = ["event_time", "event_id"]
RETENTION_DAYS = (1, 7, 14)
FIRST_DAY, LAST_DAY = -(2**31), 2**31 - 1


def filter_valid_changes(events: DataFrame) -> DataFrame:
    """Keep follows and unfollows with non-null endpoints and time, adding ``is_follow``. Does not deduplicate."""
    valid_events = events.filter("kind IN ('follow', 'unfollow')").dropna(
        subset=["src", "dst", "event_time"]
    )
    return valid_events.withColumn("is_follow", col("kind") == "follow")


def changes(events: DataFrame) -> DataFrame:
    """Return deduplicated valid follows and unfollows. Redelivered events are identical in all columns."""
    return (
        filter_valid_changes(events)
        .select("event_id", *PAIR, "is_follow", "event_time")
        .distinct()
    )


def follows(events: DataFrame) -> DataFrame:
    """Return deduplicated valid follow events, excluding self-follows."""
    return changes(events).filter("is_follow AND src <> dst").drop("is_follow")


def latest_changes(changed: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each pair's latest change (``event_time``, ``event_id``, ``is_follow``) and any extra ``aggregates``."""
    latest = F.max(struct(*EVENT_ORDER, "is_follow")).alias("latest")
    return (
        changed.groupBy(*PAIR)
        .agg(latest, *aggregates)
        .select("*", "latest.*")
        .drop("latest")
    )


def _transitions(snapshot: DataFrame, changed: DataFrame) -> DataFrame:
    """Return the changes that toggle a pair's follow state.

    Snapshot pairs that have changes are seeded with a follow whose ``event_time`` is null.
    """
    initial_follows = snapshot.join(
        changed.select(*PAIR).distinct(), PAIR, "semi"
    ).withColumn("is_follow", lit(True))
    timeline = store(changed.unionByName(initial_follows, allowMissingColumns=True))
    lagged = with_lag(timeline, PAIR, EVENT_ORDER, "is_follow", "was_following")
    return lagged.filter("is_follow <> coalesce(was_following, false)").drop(
        "was_following"
    )


def follow_periods(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return each pair's validity intervals. A null start predates the snapshot; a null end means still active."""
    snapshot = drop_null_edges(edges).distinct()
    changed = store(changes(events)).rows
    numbered = with_row_number(
        store(_transitions(snapshot, changed)), PAIR, EVENT_ORDER, "step"
    )
    periods = numbered.groupBy(*PAIR, expr("int((step + 1) div 2) AS period_no")).agg(
        expr("max(event_time) FILTER (WHERE is_follow) AS started_at"),
        expr("max(event_time) FILTER (WHERE NOT is_follow) AS ended_at"),
    )
    unchanged = snapshot.join(
        changed.select(*PAIR).distinct(), PAIR, "anti"
    ).withColumn("period_no", lit(1))
    return periods.unionByName(unchanged, allowMissingColumns=True)


def edges_as_of(periods: DataFrame, timestamp: Column | datetime) -> DataFrame:
    """Return the edges that are active after applying all changes up to and including ``timestamp``."""
    has_started = col("started_at").isNull() | (col("started_at") <= timestamp)
    has_not_ended = col("ended_at").isNull() | (col("ended_at") > timestamp)
    return periods.filter(has_started & has_not_ended).select(*PAIR)


def follow_retention(
    edges: DataFrame, events: DataFrame, horizons: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Compute retention per UTC start date and horizon in ``days``: new ``follows`` and how many ``lasted`` longer.

    A follow counts towards a horizon only if the event log extends that far past its start, so that
    right-censored recent follows do not inflate retention.
    """
    max_time = filter_valid_changes(events).agg(F.max("event_time")).scalar()
    new_follows = (
        follow_periods(edges, events)
        .filter("started_at IS NOT NULL")
        .withColumn("known_until", max_time)
    )
    horizon = col("days") * to_micros(DAY)
    is_retained = col("ended_at").isNull() | (
        elapsed_micros("started_at", "ended_at") > horizon
    )
    return (
        new_follows.withColumn("days", explode(lit(list(horizons))))
        .filter(elapsed_micros("started_at", "known_until") >= horizon)
        .groupBy(
            date_from_unix_date(epoch_day("started_at")).alias("start_date"), "days"
        )
        .agg(count("*").alias("follows"), count_if(is_retained).alias("lasted"))
        .withColumn("retention", col("lasted") / col("follows"))
    )


def daily_follower_growth(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return followers ``gained``, ``lost`` and the end-of-day total for each user and UTC day with a change."""
    snapshot = drop_null_edges(edges).distinct()
    transitions = _transitions(snapshot, store(changes(events)).rows).filter(
        "event_time IS NOT NULL"
    )
    dated_transitions = transitions.select(
        "dst", "is_follow", epoch_day("event_time").alias("day")
    )
    daily_counts = (
        dated_transitions.unionByName(
            snapshot.select("dst", lit(True).alias("is_follow")),
            allowMissingColumns=True,
        )
        .groupBy(col("dst").alias("user_id"), "day")
        .agg(
            count_if("is_follow").alias("gained"),
            expr("count_if(NOT is_follow) AS lost"),
        )
    )
    running_total = expr("sum(gained - lost)").over(
        Window.partitionBy("user_id").orderBy("day")
    )
    return (
        daily_counts.withColumn("followers", running_total)
        .filter("day IS NOT NULL")
        .select(
            "user_id",
            date_from_unix_date("day").alias("event_date"),
            "gained",
            "lost",
            "followers",
        )
    )


def _daily_states(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Collect each link's states, at most one per day, into a sorted array per direction: ``there`` and ``back``.

    A state is encoded as ``2 * day``, plus one if the edge is active at the end of that day. ``forward`` and
    ``backward`` flag whether a direction has changes, and are null if it is also absent from the snapshot.
    """
    snapshot_state = 2 * FIRST_DAY + 1
    per_day = filter_valid_changes(events).groupBy(
        *PAIR, epoch_day("event_time").alias("day")
    )
    latest = per_day.agg(F.max(struct(*EVENT_ORDER, "is_follow")).alias("latest"))
    states = latest.selectExpr(*PAIR, "2L * day + int(latest.is_follow) AS state")
    states = states.union(edges.select(*PAIR, lit(snapshot_state))).filter("src <> dst")
    return (
        group_by_link(states)
        .agg(
            expr("sort_array(collect_set(state) FILTER (WHERE src < dst)) AS there"),
            expr("sort_array(collect_set(state) FILTER (WHERE src > dst)) AS back"),
        )
        .withColumns(
            {
                "forward": array_max("there") > snapshot_state,
                "backward": array_max("back") > snapshot_state,
            }
        )
    )


def daily_triangle_count(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Count the active edges and directed triangles at the end of each UTC day with a change.

    Triangles are enumerated once over all edges that are ever active. Each contributes +1 on the day the
    validity intervals of its three edges start to overlap, and -1 on the day the overlap ends. Enumeration
    carries only a flag for whether an edge has changes; intervals are joined afterwards for flagged edges only.
    """
    graph = LinkGraph(_daily_states(edges, events))
    pairs = graph.links.selectExpr(
        "stack(2, user_a, user_b, forward, there, user_b, user_a, backward, back) AS (src, dst, has_changes, states)"
    )
    intervals = (
        pairs.filter("has_changes")
        .selectExpr("*", "posexplode(states) AS (step, state)")
        .filter("state & 1 = 1")
        .selectExpr(
            *PAIR,
            "int(state >> 1) AS began",
            f"int(nvl(get(states, step + 1) >> 1, {LAST_DAY})) AS ended",
        )
    )
    full_range = {"first": lit(FIRST_DAY), "until": lit(LAST_DAY)}
    sides = ", ".join(
        f"IF({src}{dst}, struct({src} AS src, {dst} AS dst), NULL)"
        for src, dst in ("ab", "bc", "ca")
    )
    cycles = (
        directed_cycles(graph)
        .groupBy(expr(f"array_compact(array({sides})) AS sides"))
        .count()
    )
    cycles = cycles.withColumns(full_range)
    interval_cols = ["first", "until", "count"]
    overlaps = []
    for _ in range(3):
        edge_cols = [get("sides", 0)[endpoint].alias(endpoint) for endpoint in PAIR]
        table = store(
            cycles.select(
                *interval_cols, *edge_cols, F.slice("sides", 2, 2).alias("sides")
            )
        )
        overlaps.append(table.rows.filter("src IS NULL").select(*interval_cols))
        intersection = {
            "first": greatest("first", "began"),
            "until": least("until", "ended"),
        }
        cycles = (
            skew_lookup_join(table, intervals, PAIR)
            .withColumns(intersection)
            .filter("first < until")
        )
    overlaps = reduce(DataFrame.union, overlaps, cycles.select(*interval_cols))

    def to_deltas(df: DataFrame, output_col: str) -> DataFrame:
        return df.selectExpr(
            f"stack(2, first, count, until, -count) AS (day, {output_col})"
        )

    event_days = filter_valid_changes(events).select(
        epoch_day("event_time").alias("day"), lit(1).alias("events")
    )
    unchanged = (
        pairs.filter("NOT has_changes").groupBy().count().withColumns(full_range)
    )
    edge_intervals = unchanged.select(*interval_cols).union(
        intervals.selectExpr("began", "ended", "1L")
    )
    deltas = sum_by_key(
        "day",
        event_days,
        to_deltas(edge_intervals, "edges"),
        to_deltas(overlaps, "triangles"),
    )
    totals = deltas.withColumns(
        {
            name: F.sum(name).over(Window.orderBy("day"))
            for name in ("edges", "triangles")
        }
    )
    return totals.filter("events > 0").select(
        date_from_unix_date("day").alias("event_date"), "edges", "triangles"
    )


def timed_triangles(events: DataFrame, limit: timedelta = DAY) -> DataFrame:
    """Find follows ``a -> b``, ``b -> c``, ``c -> a`` with strictly increasing event times, all within ``limit``.

    Events are bucketed into time slots of length ``limit``. Cycles are first enumerated over pairs and their active
    slots, which avoids a join explosion at hubs; events are joined only for cycles that fit into two adjacent slots.
    """
    follow_events = store(
        follows(events).withColumn("slot", period_index("event_time", limit))
    ).rows
    graph = LinkGraph(
        group_by_link(follow_events).agg(
            expr("collect_set(slot) FILTER (WHERE src < dst) AS forward"),
            expr("collect_set(slot) FILTER (WHERE src > dst) AS backward"),
        )
    )
    cycles = (
        directed_cycles(graph)
        .selectExpr(
            "stack(3, a, b, c, ab, bc, ca, b, c, a, bc, ca, ab, c, a, b, ca, ab, bc) AS (a, b, c, ab, bc, ca)"
        )
        .withColumn("slot", explode("ab"))
        .filter(
            "arrays_overlap(bc, array(slot, slot + 1)) AND arrays_overlap(ca, array(slot, slot + 1))"
        )
        .select("a", "b", "c", "slot")
    )
    same_or_next = follow_events.withColumn(
        "slot", expr("explode(array(slot, slot - 1))")
    )

    def join_events(
        matches: DataFrame, candidates: DataFrame, prefix: str, endpoints: str
    ) -> DataFrame:
        edge_events = candidates.select("event_id", "event_time", *PAIR, "slot")
        edge_events = edge_events.toDF(
            f"{prefix}_event_id", f"{prefix}_at", *endpoints, "slot"
        )
        return salted_join(store(matches).rows, edge_events, [*endpoints, "slot"])

    one_hop = join_events(cycles, follow_events, "first", "ab")
    two_hop = join_events(one_hop, same_or_next, "second", "bc").filter(
        is_within_after("first_at", "second_at", limit)
    )
    three_hop = join_events(two_hop, same_or_next, "third", "ca").filter(
        is_within_after("first_at", "third_at", limit)
    )
    return three_hop.filter("second_at < third_at").selectExpr(
        "first_event_id",
        "second_event_id",
        "third_event_id",
        "a",
        "b",
        "c",
        "third_at AS closed_at",
    )


def follow_backs(
    first: DataFrame, second: DataFrame, limit: timedelta = DAY
) -> DataFrame:
    """Match follows in ``first`` with reciprocal follows in ``second`` that occur strictly later, within ``limit``.

    The join key includes the time slot, so a high-volume pair's follows are joined only to those close in time.
    """
    slot = period_index("event_time", limit)
    initial = first.select(
        "event_id", *PAIR, col("event_time").alias("followed_at"), slot.alias("slot")
    )
    reverse = second.select(
        "event_id", "dst", "src", "event_time", explode(array(slot, slot - 1))
    )
    reverse = reverse.toDF("back_event_id", *PAIR, "returned_at", "slot")
    matches = salted_join(initial, reverse, [*PAIR, "slot"]).filter(
        is_within_after("followed_at", "returned_at", limit)
    )
    return matches.select(
        "event_id", "back_event_id", *PAIR, "followed_at", "returned_at"
    )


def with_follow_back_flag(
    follow_events: DataFrame, limit: timedelta = DAY
) -> DataFrame:
    """Add a ``returned`` flag for follows reciprocated within ``limit``, without joining every reverse follow.

    Any later reverse follow in the same time slot is within the limit, so only the latest needs checking. All
    reverse follows in the next slot are later, so only the earliest needs checking.
    """
    follow_events = store(
        follow_events.withColumn("slot", period_index("event_time", limit))
    )
    reverse = follow_events.rows.selectExpr(
        "dst AS src",
        "src AS dst",
        "stack(2, slot, event_time, NULL, slot - 1, NULL, event_time) AS (slot, same, next)",
    )
    bounds = reverse.groupBy(*PAIR, "slot").agg(
        F.max("same").alias("same"), F.min("next").alias("next")
    )
    is_mutual = is_within_after("event_time", "same", limit) | is_within_after(
        "event_time", "next", limit
    )
    flagged = skew_lookup_join(
        follow_events, bounds, [*PAIR, "slot"], "left"
    ).withColumn("returned", coalesce(is_mutual, lit(False)))
    return flagged.drop("slot", "same", "next")
