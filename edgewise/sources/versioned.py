"""Versioned Parquet tables with exactly-once batch commits.

A batch writes new part folders and then commits one small manifest that lists the active parts of
every table. Readers see the previous version until the manifest is committed, so a batch that fails
midway has no effect and can be retried safely. Data files are immutable, and a batch writes only
the rows it changes. Parts are sorted by key so that a small batch reads only a few Parquet pages.
Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from edgewise.plans.frontier import filter_by_keys, select_parts_to_compact
from edgewise.plans.scratch import Stored, store
from edgewise.sources.paths import StoragePath

MAX_PARTS = 16
PAGE_ROWS = 2_000


@dataclass(frozen=True)
class Table:
    """A table definition. Writes are upserts if ``key`` is set, and appends otherwise.

    Rows are sorted by the columns in ``order``, falling back to ``key``.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()


class VersionedTables:
    """A set of tables in one folder whose changes are committed together atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._manifests = StoragePath(spark, f"{folder}/versions")

    def latest(self) -> "Version":
        """Find the latest version by exponential search, relying on consecutive version numbers starting at 1."""
        upper_bound = 1
        while self._manifest(upper_bound).exists():
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound), True, key=lambda n: not self._manifest(n).exists()
        )
        manifest = (
            json.loads(self._manifest(number).read_text()) if number else {"parts": {}}
        )
        return Version(self._spark, self._folder, number, **manifest)

    def read(self, table: Table) -> DataFrame:
        return self.latest().read(table)

    @contextmanager
    def commit(self) -> Iterator["Version"]:
        """Yield a read-write transaction, and commit it if the block succeeds and wrote anything."""
        txn = self.latest()
        original_parts = deepcopy(txn.parts)
        yield txn
        if txn.parts == original_parts:
            return
        pending_manifest = self._manifests / f"_pending-{uuid4().hex}"
        pending_manifest.write_text(
            json.dumps({"parts": txn.parts, "stream_batch": txn.stream_batch}, indent=1)
        )
        try:
            pending_manifest.move_to(self._manifest(txn.number + 1))
        except FileExistsError as error:
            raise RuntimeError(
                f"another writer changed {self._folder}; run the batch again"
            ) from error

    def _manifest(self, number: int) -> StoragePath:
        return self._manifests / f"{number:012d}.json"

    def unused_parts(self) -> list[str]:
        """List part folders not referenced by the latest version, for cleanup by a retention policy."""
        active_parts = {
            part for parts in self.latest().parts.values() for part in parts
        }
        all_parts = StoragePath(self._spark, f"{self._folder}/parts").names()
        return [
            f"{self._folder}/parts/{part}"
            for part in all_parts
            if part not in active_parts
        ]


@dataclass
class Version:
    """A snapshot of the tables, with the last applied ``stream_batch``. A transaction reads its own writes."""

    spark: SparkSession
    folder: str
    number: int
    parts: dict[str, list[str]]
    stream_batch: int = -1

    def read(self, table: Table) -> DataFrame:
        parts = self.parts.get(table.name, [])
        if not table.key or len(parts) < 2:
            return self._scan(table, parts).drop("_version")
        # The oldest part holds most of the table, so filter it with an anti join instead of aggregating it.
        changes = _get_latest_records(self._scan(table, parts[1:]), table)
        unchanged = self._scan(table, parts[:1]).join(changes, list(table.key), "anti")
        return changes.unionByName(unchanged).drop("_version")

    def find(
        self,
        table: Table,
        lookup_keys: Stored,
        on: Sequence[str],
        within: Column | None = None,
    ) -> DataFrame:
        """Return the current rows matching ``lookup_keys`` by ``on``, a prefix of the table's key or sort order.

        ``within`` is a predicate for file skipping. If it holds for a row, it must hold for all later rows of that key.
        """
        df = self._scan(table, self.parts.get(table.name, []))
        if within is not None:
            df = df.filter(within)
        df = filter_by_keys(df, lookup_keys, on)
        return (_get_latest_records(df, table) if table.key else df).drop("_version")

    def write(self, table: Table, df: DataFrame, bulk: bool = False) -> DataFrame:
        """Append or upsert ``df`` and return the written rows. Call at most once per table per batch.

        Each file is sorted. ``bulk`` loads, like compactions, justify a shuffle to also sort across files.
        """
        parts = self.parts.setdefault(table.name, [])
        if len(parts) >= MAX_PARTS:
            self._merge_small_parts(table)
        typed_df = df.to(StructType.fromDDL(table.schema))
        parts.append(
            self._save(
                table,
                typed_df.withColumn("_version", lit(self.number + 1).cast("long")),
                bulk,
            )
        )
        return self._scan(table, parts[-1:]).drop("_version")

    def overwrite(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from the same table."""
        self.parts[table.name] = []
        self.write(table, df, bulk=True)

    def add(
        self, table: Table, deltas: DataFrame, within: Column | None = None
    ) -> DataFrame:
        """Increment the counters in a keyed table by ``deltas`` and return the upserted rows."""
        sum_exprs = [
            F.sum(name).alias(name) for name in deltas.columns if name not in table.key
        ]
        deltas_by_key = store(deltas.groupBy(*table.key).agg(*sum_exprs))
        existing = self.find(table, deltas_by_key, table.key, within)
        upserted = self.write(
            table,
            existing.unionByName(deltas_by_key.rows)
            .groupBy(*table.key)
            .agg(*sum_exprs),
        )
        deltas_by_key.release()
        return upserted

    def _merge_small_parts(self, table: Table) -> None:
        parts = self.parts[table.name]
        to_compact = select_parts_to_compact(
            [
                StoragePath(self.spark, f"{self.folder}/parts/{part}").size()
                for part in parts
            ]
        )
        df = self._scan(table, parts[to_compact])
        parts[to_compact] = [
            self._save(
                table, _get_latest_records(df, table) if table.key else df, bulk=True
            )
        ]

    def _save(self, table: Table, df: DataFrame, bulk: bool) -> str:
        options = {}
        if sort_cols := table.order or table.key:
            df = df.orderBy(*sort_cols) if bulk else df.sortWithinPartitions(*sort_cols)
            # Lookups read one page per key, so keep pages small. Disable dictionaries, which must be read in full.
            options = {
                "parquet.page.row.count.limit": PAGE_ROWS,
                "parquet.enable.dictionary": False,
            }
        part = f"{table.name}-{uuid4().hex}"
        df.write.options(**options).parquet(f"{self.folder}/parts/{part}")
        return part

    def _scan(self, table: Table, parts: list[str]) -> DataFrame:
        schema = f"{table.schema}, _version bigint"
        if not parts:
            return self.spark.range(0).to(StructType.fromDDL(schema)).limit(0)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.folder}/parts/{part}" for part in parts)
        )


def _get_latest_records(df: DataFrame, table: Table) -> DataFrame:
    latest_values = [
        max_by(name, "_version").alias(name)
        for name in df.columns
        if name not in table.key
    ]
    return df.groupBy(*table.key).agg(*latest_values).select(*df.columns)
