"""Purge users from the stored account, edge and event tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    explode,
    lit,
)

from edgewise.functions.numbers import total
from edgewise.plans.frontier import KEY_BYTES, filter_by_keys
from edgewise.plans.scratch import Stored, scratch_scope, store
from edgewise.plans.strategies import hint_build_side
from edgewise.plans.totals import sum_by_key
from edgewise.sources.tables import SCHEMAS
from edgewise.sources.versioned import Table, VersionedTables

ACCOUNTS, EDGES, EVENTS = (
    Table(name, SCHEMAS[name]) for name in ("accounts", "follow_edges", "follow_events")
)
PURGE_COUNTS = Table(
    "losses",
    "user_id bigint, purged bigint, accounts bigint, follow_edges bigint, follow_events bigint",
    ("user_id",),
)
USER_COLUMNS = {ACCOUNTS: ("user_id",), EDGES: ("src", "dst"), EVENTS: ("src", "dst")}


class UserRecords:
    """The account, edge and event tables and per-user deleted row counts, which a purge updates atomically.

    Purged rows are removed from the current version immediately. Their files remain in ``tables.unused_parts()``
    until they are garbage-collected under the retention policy.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.tables = VersionedTables(spark, folder)

    def load(self, accounts: DataFrame, edges: DataFrame, events: DataFrame) -> None:
        """Load the tables unchanged, unless they are already loaded."""
        if not self.tables.latest().number:
            with self.tables.commit() as txn:
                for table, df in zip(USER_COLUMNS, (accounts, edges, events)):
                    txn.write(table, df)

    def purge(self, users: DataFrame) -> None:
        """Delete every row that references a ``user_id`` in ``users``. Tables with no matches are not rewritten."""
        with scratch_scope(), self.tables.commit() as txn:
            if not txn.number:
                raise RuntimeError("load the tables before purging users")
            already_purged = txn.read(PURGE_COUNTS).filter("purged > 0")
            users_to_purge = store(
                users.select("user_id")
                .dropna()
                .distinct()
                .join(already_purged, "user_id", "anti")
            )
            if not users_to_purge.count:
                return
            flagged = {
                table: _flag_user_rows(txn.read(table), table, users_to_purge)
                for table in USER_COLUMNS
            }
            deleted_refs = (
                _explode_user_references(df.filter("doomed"), table)
                for table, df in flagged.items()
            )
            purge_counts = store(
                sum_by_key(
                    "user_id",
                    users_to_purge.rows.withColumn("purged", lit(1)),
                    *deleted_refs,
                ),
                **{table.name: total(table.name) for table in flagged},
            )
            txn.add(PURGE_COUNTS, purge_counts.rows)
            for table, df in flagged.items():
                if purge_counts.metrics[table.name]:
                    txn.overwrite(table, df.filter("NOT doomed"))

    def report(self) -> DataFrame:
        """Return deleted and remaining row counts for each user who was purged or referenced by a deleted row."""
        version = self.tables.latest()
        removed_cols = (
            "follow_edges AS edges_removed",
            "follow_events AS events_removed",
        )
        purge_counts = store(
            version.read(PURGE_COUNTS).selectExpr("user_id", "purged", *removed_cols)
        )
        remaining_refs = (
            filter_by_keys(
                _explode_user_references(version.read(table), table),
                purge_counts,
                ["user_id"],
            )
            for table in USER_COLUMNS
        )
        return sum_by_key("user_id", purge_counts.rows, *remaining_refs).selectExpr(
            "user_id",
            "purged > 0 AS purged",
            "edges_removed",
            "events_removed",
            "follow_edges AS edges_left",
            "follow_events AS events_left",
            "accounts > 0 AS account_left",
        )


def _flag_user_rows(df: DataFrame, table: Table, users: Stored) -> DataFrame:
    """Flag rows that reference any of ``users``. The table is shuffled only if ``users`` is too large to broadcast."""
    columns = df.columns
    for name in USER_COLUMNS[table]:
        flags = users.rows.selectExpr(f"user_id AS {name}", f"true AS {name}_doomed")
        df = df.join(
            hint_build_side(flags, "broadcast", users.count * KEY_BYTES), name, "left"
        )
    should_purge = coalesce(
        *(f"{name}_doomed" for name in USER_COLUMNS[table]), lit(False)
    )
    return df.select(*columns, should_purge.alias("doomed"))


def _explode_user_references(df: DataFrame, table: Table) -> DataFrame:
    """Explode each row into its distinct ``user_id`` values, with a count of 1 in a column named after the table."""
    user_ids = array_distinct(array_compact(array(*USER_COLUMNS[table])))
    return df.select(explode(user_ids).alias("user_id"), lit(1).alias(table.name))
