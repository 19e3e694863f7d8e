"""Tables initialized from a snapshot and updated incrementally by merging batches of follow events."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from edgewise.operators.edges import drop_null_edges
from edgewise.operators.followers import follower_counts
from edgewise.operators.history import PAIR, filter_valid_changes, latest_changes
from edgewise.plans.scratch import scratch_scope, store
from edgewise.sources.versioned import Table, Version, VersionedTables

PAIRS = Table(
    "pairs",
    "src bigint, dst bigint, present boolean, in_snapshot boolean, event_time timestamp, event_id bigint",
    key=("src", "dst"),
)
COUNTS = Table(
    "counts",
    "user_id bigint, followers bigint, gained bigint, lost bigint",
    key=("user_id",),
)


@dataclass(frozen=True)
class MergeReport:
    inserted: int = 0
    updated: int = 0
    deleted: int = 0


class CurrentEdges:
    """The current follow edges, maintained with last-write-wins upserts.

    Each pair stores the time and id of its latest event, and an unfollow leaves a tombstone. Stale or
    replayed events are therefore ignored, and batches can be merged in any order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = VersionedTables(spark, folder)

    def load_snapshot(self, edges: DataFrame) -> None:
        """Load the initial snapshot, unless one is already loaded."""
        if self.tables.latest().number:
            return
        with self.tables.commit() as txn:
            pairs = (
                drop_null_edges(edges)
                .distinct()
                .selectExpr("*", "true AS present", "true AS in_snapshot")
            )
            self._on_snapshot(txn.write(PAIRS, pairs, bulk=True), txn)

    def merge(self, events: DataFrame) -> MergeReport:
        """Merge one batch of events atomically. No version is created if there are no changes to apply."""
        with scratch_scope(), self.tables.commit() as txn:
            if not txn.number:
                raise RuntimeError("load the snapshot before merging events")
            incoming = store(latest_changes(filter_valid_changes(events)))
            existing = txn.find(PAIRS, incoming, PAIR)
            existing = existing.toDF(
                *PAIR, "was_present", "in_snapshot", "decided_at", "decided_by"
            )
            newer_changes = (
                incoming.rows.withColumnRenamed("is_follow", "present")
                .join(existing, PAIR, "left")
                .filter(
                    "decided_at IS NULL OR (event_time, event_id) > (decided_at, decided_by)"
                )
                .fillna(False, ["was_present", "in_snapshot"])
            )
            upserts = store(
                newer_changes,
                inserted=expr("count_if(present AND NOT was_present)"),
                updated=expr("count_if(present AND was_present)"),
                deleted=expr("count_if(was_present AND NOT present)"),
            )
            if upserts.count:
                txn.write(PAIRS, upserts.rows)
                self._on_changes(upserts.rows, txn)
        return MergeReport(**upserts.metrics)

    def edges(self) -> DataFrame:
        """Return ``src``, ``dst`` and ``followed_at`` (null if unchanged since the snapshot) for current edges."""
        return (
            self.tables.read(PAIRS)
            .filter("present")
            .selectExpr(*PAIR, "event_time AS followed_at")
        )

    def _on_snapshot(self, pairs: DataFrame, txn: Version) -> None:
        """Hook for subclasses to initialize their own tables in the same commit."""

    def _on_changes(self, changes: DataFrame, txn: Version) -> None:
        """Hook for subclasses to handle transitions from ``was_present`` to ``present`` in the same commit."""


class CurrentFollowerCounts(CurrentEdges):
    """The current edges and follower counts. Each batch rewrites only the counts that changed."""

    def counts(self) -> DataFrame:
        """Return current ``followers``, and those ``gained`` and ``lost`` since the snapshot, for users with any."""
        return self.tables.read(COUNTS).filter("followers > 0 OR lost > 0")

    def _on_snapshot(self, pairs: DataFrame, txn: Version) -> None:
        txn.write(
            COUNTS,
            follower_counts(pairs).selectExpr("*", "0L AS gained", "0L AS lost"),
            bulk=True,
        )

    def _on_changes(self, changes: DataFrame, txn: Version) -> None:
        deltas = changes.filter("present <> was_present").withColumn(
            "step", expr("IF(present, 1, -1)")
        )
        txn.add(
            COUNTS,
            deltas.selectExpr(
                "dst AS user_id",
                "step AS followers",
                "IF(in_snapshot, 0, step) AS gained",
                "IF(in_snapshot, -step, 0) AS lost",
            ),
        )
