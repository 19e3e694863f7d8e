"""Streaming jobs over follow events; see ``edgewise.sources.tables.stream_events``.

No job drops late or out-of-order events. The state needed to process late events is therefore kept in
Parquet tables rather than in the state store, and each batch reads only the keys or time range it affects.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    every,
    explode,
    lit,
    sequence,
    when,
)

from edgewise.functions.times import (
    DAY,
    HOUR,
    elapsed_micros,
    to_micros,
    period_index,
    period_start,
)
from edgewise.operators.edges import simple_edges, users
from edgewise.operators.history import (
    PAIR,
    filter_valid_changes,
    follow_backs,
    latest_changes,
)
from edgewise.operators.paths import find_closing_paths
from edgewise.plans.ordering import top_n_per_group
from edgewise.plans.scratch import Stored, store
from edgewise.plans.skew import HotKeys, skew_lookup_join
from edgewise.sources.tables import EVENTS_SCHEMA
from edgewise.sources.versioned import Table, Version
from edgewise.streaming.adjacency import DEGREES, append_pairs, read_adjacent_pairs
from edgewise.streaming.job import StreamJob

NON_SELF_FOLLOW_FILTER = "is_follow AND src <> dst"
FOLLOWS = Table(
    "follows",
    "event_id bigint, src bigint, dst bigint, event_time timestamp, hour bigint",
)


class EventJob(StreamJob):
    """Base job that processes each valid follow or unfollow once, despite duplicate or out-of-order delivery.

    Processed event IDs are stored in the same commit as the results. Duplicates of an event have the same
    ``received_at``, so a batch is deduplicated only against the IDs received within its own time range.
    """

    SEEN = Table("seen", "event_id bigint, receipt_hour bigint", order=("event_id",))
    relevant = "true"

    def transform(self, stream: DataFrame) -> DataFrame:
        """Filter to valid, relevant events and add the epoch-hour columns used for file skipping."""
        hour_columns = {
            "hour": period_index("event_time", HOUR),
            "receipt_hour": period_index("received_at", HOUR),
        }
        return (
            filter_valid_changes(stream).filter(self.relevant).withColumns(hour_columns)
        )

    def unseen(self, batch: Stored, draft: Version) -> Stored:
        receipt_filter = col("receipt_hour").between(
            batch.metrics["first_receipt"], batch.metrics["last_receipt"]
        )
        seen_ids = draft.find(self.SEEN, batch, ["event_id"], receipt_filter)
        new_events = store(
            batch.rows.distinct().join(seen_ids, "event_id", "anti"),
            **self.batch_metrics()
        )
        if new_events.count:
            draft.write(self.SEEN, new_events.rows)
        return new_events

    def batch_metrics(self) -> dict[str, Column]:
        return {
            "first_hour": F.min("hour"),
            "last_hour": F.max("hour"),
            "first_receipt": F.min("receipt_hour"),
            "last_receipt": F.max("receipt_hour"),
        }


def _build_hour_range_filter(batch: Stored, margin: timedelta) -> Column:
    hours = -(-margin // HOUR)
    return col("hour").between(
        batch.metrics["first_hour"] - hours, batch.metrics["last_hour"] + hours
    )


class FollowState(EventJob):
    """Track each pair's current follow status, last change time and number of changes."""

    STATUS = Table(
        "status",
        "src bigint, dst bigint, event_time timestamp, event_id bigint, is_follow boolean, changes bigint",
        key=("src", "dst"),
    )

    def absorb(self, batch: Stored, draft: Version) -> None:
        existing = draft.find(self.STATUS, batch, PAIR)
        updates = batch.rows.withColumn("changes", lit(1)).select(*existing.columns)
        draft.write(
            self.STATUS,
            latest_changes(existing.union(updates), F.sum("changes").alias("changes")),
        )

    def result(self) -> DataFrame:
        status = self.tables.read(self.STATUS)
        return status.selectExpr(
            *PAIR, "is_follow AS is_following", "event_time AS changed_at", "changes"
        )


class HourlyFollows(EventJob):
    """Count incoming follows and unfollows per user and UTC hour, routing late events to a separate table."""

    COUNTS = Table(
        "counts",
        "user_id bigint, hour bigint, follow_count bigint, unfollow_count bigint",
        key=("user_id", "hour"),
    )
    LATE = Table("late", EVENTS_SCHEMA)
    allowed_delay = 2 * HOUR

    def absorb(self, batch: Stored, draft: Version) -> None:
        is_late = elapsed_micros("event_time", "received_at") > to_micros(
            self.allowed_delay
        )
        draft.write(self.LATE, batch.rows.filter(is_late))
        increments = batch.rows.filter(~is_late).selectExpr(
            "dst AS user_id",
            "hour",
            "int(is_follow) AS follow_count",
            "int(NOT is_follow) AS unfollow_count",
        )
        draft.add(
            self.COUNTS, increments, within=_build_hour_range_filter(batch, timedelta())
        )

    def result(self) -> DataFrame:
        hour_start = period_start(col("hour"), HOUR).alias("hour_start")
        return self.tables.read(self.COUNTS).select(
            "user_id", hour_start, "follow_count", "unfollow_count"
        )

    def late_changes(self) -> DataFrame:
        return self.tables.read(self.LATE)


class TrendingAccounts(EventJob):
    """Rank the top accounts by distinct new followers in sliding windows that start every hour.

    Counts never decrease, so a window's ranking can be updated from its previous ranking and the changed counts.
    """

    PAIR_HOURS = Table("pair_hours", "src bigint, dst bigint, hour bigint")
    COUNTS = Table(
        "counts",
        "hour bigint, user_id bigint, new_followers bigint",
        key=("hour", "user_id"),
    )
    RANKING = Table(
        "ranking",
        "hour bigint, place int, user_id bigint, new_followers bigint",
        key=("hour", "place"),
    )
    window_hours = 6
    places = 10
    relevant = NON_SELF_FOLLOW_FILTER

    def unseen(self, batch: Stored, draft: Version) -> Stored:
        """Skip deduplication, since redelivered events do not affect distinct follower counts."""
        return batch

    def absorb(self, batch: Stored, draft: Version) -> None:
        hour_filter = _build_hour_range_filter(batch, self.window_hours * HOUR)
        existing_pairs = draft.read(self.PAIR_HOURS).filter(hour_filter)
        batch_pairs = draft.write(
            self.PAIR_HOURS, batch.rows.select(*PAIR, "hour").distinct()
        )
        window_starts = explode(sequence(col("hour") - (self.window_hours - 1), "hour"))
        increments = (
            batch_pairs.withColumn("is_new", lit(True))
            .union(
                existing_pairs.join(batch_pairs, PAIR, "semi").withColumn(
                    "is_new", lit(False)
                )
            )
            .withColumn("hour", window_starts)
            .groupBy("hour", *PAIR)
            .agg(every("is_new").alias("is_new"))
            .filter("is_new")
            .selectExpr("hour", "dst AS user_id", "1 AS new_followers")
        )
        updated_counts = draft.add(self.COUNTS, increments, hour_filter)
        previous_top = draft.find(
            self.RANKING,
            store(updated_counts.select("hour").distinct()),
            ["hour"],
            hour_filter,
        ).drop("place")
        candidates = (
            previous_top.unionByName(updated_counts)
            .groupBy("hour", "user_id")
            .agg(F.max("new_followers").alias("new_followers"))
        )
        draft.write(
            self.RANKING,
            top_n_per_group(
                candidates, ["hour"], [desc("new_followers"), "user_id"], self.places
            ),
        )

    def result(self) -> DataFrame:
        window_start = period_start(col("hour"), HOUR).alias("window_start")
        return self.tables.read(self.RANKING).select(
            window_start, "place", "user_id", "new_followers"
        )


class FollowSprees(EventJob):
    """Sessionize each user's follows by inactivity gap and report sessions with at least ``min_follows`` follows.

    Smaller sessions are stored too, since a late follow can extend one or merge two. A session that has been
    merged into an earlier one is kept as a tombstone with a ``follow_count`` of 0.
    """

    SESSIONS = Table(
        "sessions",
        "user_id bigint, started_at timestamp, ended_at timestamp, follow_count bigint, targets bigint, hour bigint",
        key=("user_id", "started_at"),
    )
    longest_pause = timedelta(minutes=10)
    min_follows = 10
    relevant = "is_follow"

    def absorb(self, batch: Stored, draft: Version) -> None:
        draft.write(FOLLOWS, batch.rows)
        segments = store(self._chained(batch, draft)).rows
        merged_sessions = segments.groupBy(
            "user_id", col("session").alias("started_at")
        ).agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("follow_count").alias("follow_count"),
            F.max("is_new").alias("is_new"),
        )
        is_spree = col("follow_count") >= self.min_follows
        changed_sessions = store(
            merged_sessions.filter("is_new").drop("is_new"),
            first_hour=F.min(when(is_spree, period_index("started_at", HOUR))),
            last_hour=F.max(when(is_spree, period_index("ended_at", HOUR))),
        )
        updates = changed_sessions.rows
        if changed_sessions.metrics["first_hour"] is not None:
            follows = draft.read(FOLLOWS).filter(
                _build_hour_range_filter(changed_sessions, timedelta())
            )
            updates = updates.join(
                self._targets(updates.filter(is_spree), follows),
                ["user_id", "started_at"],
                "left",
            )
        tombstones = segments.filter("NOT is_new AND started_at > session")
        tombstones = tombstones.selectExpr(
            "user_id", "started_at", "ended_at", "0L AS follow_count"
        )
        updates = updates.unionByName(tombstones, allowMissingColumns=True)
        draft.write(
            self.SESSIONS, updates.withColumn("hour", period_index("ended_at", HOUR))
        )

    def _slot(self, timestamp_col: str) -> Column:
        return period_index(timestamp_col, self.longest_pause)

    def _chained(self, batch: Stored, draft: Version) -> DataFrame:
        """Return new segments and recent stored sessions, with their merged session's start time in ``session``.

        Follows in the same time bucket of width ``longest_pause`` always share a session. They are pre-aggregated
        so that the window sorts one row per bucket, regardless of how many follows a user makes.
        """
        new_segments = batch.rows.groupBy(
            col("src").alias("user_id"), self._slot("event_time")
        ).agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("follow_count"),
        )
        # A session's end hour never decreases, so a lower bound on it cannot select a stale version over the latest.
        is_recent = (
            col("hour") >= batch.metrics["first_hour"] + -self.longest_pause // HOUR
        )
        batch_users = batch.viewed("src AS user_id")
        existing = draft.find(
            self.SESSIONS, batch_users, ["user_id"], is_recent
        ).filter("follow_count > 0")
        columns = ["user_id", "started_at", "ended_at", "follow_count"]
        segments = new_segments.selectExpr(*columns, "true AS is_new").union(
            existing.selectExpr(*columns, "false")
        )
        user_window = Window.partitionBy("user_id").orderBy("started_at", "is_new")
        previous_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = coalesce(
            elapsed_micros(previous_end, "started_at") <= to_micros(self.longest_pause),
            lit(False),
        )
        with_starts = segments.withColumn(
            "session", when(~within_gap, col("started_at"))
        )
        return with_starts.withColumn("session", F.max("session").over(user_window))

    def _targets(self, sprees: DataFrame, follows: DataFrame) -> DataFrame:
        """Count the distinct users followed in each spree. Each of a user's time buckets belongs to one session."""
        slot = explode(sequence(self._slot("started_at"), self._slot("ended_at")))
        slots = store(
            sprees.select("user_id", "started_at", "follow_count", slot.alias("slot"))
        ).rows
        slot_follows = follows.select(
            col("src").alias("user_id"), self._slot("event_time").alias("slot"), "dst"
        )
        join_keys = ["user_id", "slot"]
        spree_follows = HotKeys.from_counts(slots, join_keys, col("follow_count")).join(
            slot_follows, slots, join_keys
        )
        return spree_follows.groupBy("user_id", "started_at").agg(
            count_distinct("dst").alias("targets")
        )

    def result(self) -> DataFrame:
        return (
            self.tables.read(self.SESSIONS)
            .filter(col("follow_count") >= self.min_follows)
            .drop("hour")
        )


class FollowBacks(EventJob):
    """Match follows with later reciprocal follows within the time limit, regardless of arrival order."""

    MATCHES = Table(
        "matches",
        "event_id bigint, back_event_id bigint, src bigint, dst bigint, followed_at timestamp, returned_at timestamp",
    )
    limit = DAY
    relevant = NON_SELF_FOLLOW_FILTER

    def absorb(self, batch: Stored, draft: Version) -> None:
        reversed_pairs = batch.rows.selectExpr("dst AS src", "src AS dst").distinct()
        existing = (
            draft.read(FOLLOWS)
            .filter(_build_hour_range_filter(batch, self.limit))
            .join(reversed_pairs, PAIR, "semi")
        )
        incoming = draft.write(FOLLOWS, batch.rows)
        matches = follow_backs(
            incoming, incoming.unionByName(existing), self.limit
        ).union(follow_backs(existing, incoming, self.limit))
        draft.write(self.MATCHES, matches)

    def result(self) -> DataFrame:
        return self.tables.read(self.MATCHES)


class TriangleClosures(EventJob):
    """Find follows that close directed triangles with two edges of a static snapshot."""

    CLOSURES = Table(
        "closures", "event_id bigint, src bigint, dst bigint, triangles bigint"
    )
    relevant = NON_SELF_FOLLOW_FILTER

    def load_snapshot(self, edges: DataFrame) -> None:
        """Store the snapshot and its degrees, unless they are stored already."""
        if not self.tables.latest().number:
            with self.tables.commit() as draft:
                append_pairs(draft, simple_edges(edges), bulk=True)

    def transform(self, stream: DataFrame) -> DataFrame:
        if not self.tables.latest().number:
            raise RuntimeError("load the snapshot before starting the stream")
        return super().transform(stream)

    def absorb(self, batch: Stored, draft: Version) -> None:
        pairs = store(batch.rows.select(*PAIR).distinct())
        degrees = draft.find(DEGREES, store(users(pairs.rows)), ["user_id"])
        closing_paths = find_closing_paths(
            pairs, read_adjacent_pairs(draft, pairs).select(*PAIR), store(degrees).rows
        )
        draft.write(
            self.CLOSURES,
            skew_lookup_join(
                batch,
                closing_paths.groupBy(*PAIR).agg(count("*").alias("triangles")),
                PAIR,
            ),
        )

    def result(self) -> DataFrame:
        return self.tables.read(self.CLOSURES)
