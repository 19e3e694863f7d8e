"""Tests for incremental table writes: reruns, replays and recovery from interrupted runs."""

from datetime import timedelta

import pytest
from edgewise.jobs.loading import EdgeTable
from edgewise.jobs.merging import CurrentEdges, CurrentFollowerCounts, MergeReport
from edgewise.sources import versioned
from edgewise.sources.versioned import Table, VersionedTables
from tests.made_up import make_event
from tests.support import (
    Interrupted,
    create_edges_df,
    interrupted_commit,
    rows,
    create_table_df,
    write_files,
)

HOUR = timedelta(hours=1)
APPEND_TABLE = Table("log", "id bigint")
UPSERT_TABLE = Table("latest", "id bigint, value bigint", key=("id",))


def test_compaction_limits_part_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PARTS", 3)
    tables = VersionedTables(spark, str(tmp_path))
    for batch_id in range(7):
        with tables.commit() as txn:
            txn.write(APPEND_TABLE, spark.range(batch_id, batch_id + 1))
            txn.write(
                UPSERT_TABLE,
                spark.range(batch_id, batch_id + 2).selectExpr(
                    "id", f"{batch_id} AS value"
                ),
            )
    assert rows(tables.read(APPEND_TABLE)) == [(batch_id,) for batch_id in range(7)]
    assert rows(tables.read(UPSERT_TABLE)) == [(key, min(key, 6)) for key in range(8)]
    assert all(len(parts) <= 3 for parts in tables.latest().parts.values())
    assert tables.latest().number == 7
    assert tables.unused_parts()


def test_detects_concurrent_write_conflict(spark, tmp_path):
    tables = VersionedTables(spark, str(tmp_path))
    with pytest.raises(
        RuntimeError, match="another writer"
    ), tables.commit() as stale_txn:
        stale_txn.write(APPEND_TABLE, spark.range(5))
        with tables.commit() as concurrent_txn:
            concurrent_txn.write(APPEND_TABLE, spark.range(1))
    assert rows(tables.read(APPEND_TABLE)) == [(0,)]


def test_load_resumes_and_ingests_each_file_exactly_once(spark, tmp_path):
    # The malformed line is synthetic test data.
    input_dir = write_files(
        tmp_path / "inbox",
        {"a": ["1,2", "1,2", "oops"], "b[*]": ["02,+3,x"], "c": [], "d": ["4,5"]},
    )
    table = EdgeTable(spark, str(tmp_path / "table"))
    with interrupted_commit(number=2), pytest.raises(Interrupted):
        table.load(input_dir, files_per_commit=1)
    assert rows(table.edges()) == [("a", 1, 2)] * 2

    assert table.load(input_dir, files_per_commit=2) == ["b[*]", "c", "d"]
    assert table.load(
        write_files(tmp_path / "later", {"a": ["1,2"], "e": ["6,7"]})
    ) == ["e"]
    assert table.load(input_dir) == []
    assert rows(table.edges()) == [
        ("a", 1, 2),
        ("a", 1, 2),
        ("b[*]", 2, 3),
        ("d", 4, 5),
        ("e", 6, 7),
    ]
    assert rows(table.quarantine()) == [("a", "oops", "missing_field")]


def test_merge_handles_interruptions_replays_and_late_events(spark, tmp_path):
    target = CurrentFollowerCounts(spark, str(tmp_path))
    batch1_df = create_table_df(
        spark,
        "follow_events",
        [
            make_event(1, 1, 9, "unfollow", HOUR),
            make_event(2, 2, 9),
            make_event(3, 3, 8),
        ],
    )
    batch2_df = create_table_df(
        spark,
        "follow_events",
        [make_event(4, 1, 9, "follow"), make_event(5, 3, 8, "unfollow")],
    )
    with pytest.raises(RuntimeError, match="snapshot"):
        target.merge(batch1_df)
    target.load_snapshot(create_edges_df(spark, "1,9 2,9 2,9"))

    assert target.merge(batch1_df) == MergeReport(inserted=1, updated=1, deleted=1)
    with interrupted_commit(), pytest.raises(Interrupted):
        target.merge(batch2_df)
    assert rows(target.edges().drop("followed_at")) == [(2, 9), (3, 8)]
    assert rows(target.counts()) == [(8, 1, 1, 0), (9, 1, 0, 1)]

    assert target.merge(batch2_df) == MergeReport(deleted=1)
    assert target.merge(batch1_df) == target.merge(batch2_df) == MergeReport()
    target.load_snapshot(create_edges_df(spark, "1,9"))
    assert target.tables.latest().number == 3
    assert rows(target.edges().drop("followed_at")) == [(2, 9)]
    assert rows(target.counts()) == [(9, 1, 0, 1)]


def test_small_batch_merge_avoids_full_table_scan(spark, tmp_path):
    def get_bytes_read() -> int:
        statistics = getattr(
            spark._jvm, "org.apache.hadoop.fs.FileSystem"
        ).getAllStatistics()
        return sum(entry.getBytesRead() for entry in statistics)

    # Disable vectored reads because they bypass the Hadoop FileSystem counters.
    session = spark.newSession()
    session.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    target = CurrentEdges(session, str(tmp_path))
    target.load_snapshot(
        session.range(2_000_000).selectExpr(
            "id * 7919 % 500000 AS src", "xxhash64(id) AS dst"
        )
    )
    batch_df = create_table_df(
        session, "follow_events", [make_event(i, 50_000 * i, 1) for i in range(10)]
    )
    bytes_before_merge = get_bytes_read()
    assert target.merge(batch_df) == MergeReport(inserted=10)
    bytes_after_merge = get_bytes_read()
    assert target.edges().count() == 2_000_010
    assert bytes_after_merge - bytes_before_merge < 0.25 * (
        get_bytes_read() - bytes_after_merge
    )
