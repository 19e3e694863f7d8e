"""Streaming results match batch results despite out-of-order input, redelivery and failures around commits."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from edgewise.sources.tables import read_edges, stream_events
from edgewise.sources.text import stream_lines
from edgewise.streaming import events, files
from edgewise.streaming.job import STREAM_DEFAULTS
from tests.made_up import to_arrow_table, make_event, make_unusual_tables
from tests.support import (
    assert_matches_sql,
    interrupted_commit,
    rows,
    run_sql,
    get_reference_sql,
    write_files,
)

FILE_JOBS = {
    "stream_follower_counts": (files.FollowerCounts, "follower_lines"),
    "stream_edge_ingest": (files.EdgeIngest, "edge_lines"),
    "stream_triangle_count": (files.TriangleCount, "edge_lines"),
}
EVENT_JOBS = {
    "stream_triangle_closures": events.TriangleClosures,
    "stream_follow_state": events.FollowState,
    "stream_hourly_follows": events.HourlyFollows,
    "stream_trending_accounts": events.TrendingAccounts,
    "stream_follow_sprees": events.FollowSprees,
    "stream_follow_backs": events.FollowBacks,
}


def run_with_failures(make_job, make_stream, write_batch, records):
    """Process records in three random batches, creating a new job instance for each run.

    Inject one failure before a commit and one after a commit.
    """
    shuffled = random.Random(0).sample(records, len(records))
    for batch_index, published in enumerate((False, True, None)):
        write_batch(f"delivery-{batch_index}", shuffled[batch_index::3])
        if published is not None:
            with interrupted_commit(published=published), pytest.raises(
                StreamingQueryException, match="Interrupted"
            ):
                make_job().catch_up(make_stream())
        make_job().catch_up(make_stream())
    return make_job()


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.mark.parametrize("name", FILE_JOBS)
def test_file_streams(spark, tmp_path, inbox, odd_dir, name):
    job_class, source_table = FILE_JOBS[name]

    def write_batch(file_name, records):
        # Sort so that a line starting with a byte order mark is not first, where it would be read as the file's BOM.
        write_files(inbox, {file_name: sorted(line for _, _, line in records)})

    job = run_with_failures(
        lambda: job_class(spark, str(tmp_path / "job")),
        lambda: stream_lines(spark, str(inbox)),
        write_batch,
        make_unusual_tables()[source_table],
    )
    assert_matches_sql(job.result(), odd_dir, get_reference_sql(name))
    if job_class is files.EdgeIngest:
        expected_rejects = run_sql(
            odd_dir, get_reference_sql("edge_line_rejects")
        ).select(["line", "reason"])
        assert rows(job.quarantine().drop("file_name")) == rows(expected_rejects)
        assert len(rows(job.quarantine().select("file_name").distinct())) == 3


def make_event_writer(inbox):
    return lambda file_name, records: pq.write_table(
        to_arrow_table("follow_events", records), inbox / file_name
    )


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_event_streams(spark, tmp_path, inbox, odd_dir, name):
    def make_job():
        return EVENT_JOBS[name](spark, str(tmp_path / "job"))

    if EVENT_JOBS[name] is events.TriangleClosures:
        make_job().load_snapshot(read_edges(spark, odd_dir))
    records = make_unusual_tables()["follow_events"]
    job = run_with_failures(
        make_job,
        lambda: stream_events(spark, str(inbox)),
        make_event_writer(inbox),
        records,
    )
    assert_matches_sql(job.result(), odd_dir, get_reference_sql(name))


def test_running_job_deduplicates_redeliveries_and_keeps_late_events(
    spark, tmp_path, inbox
):
    day = timedelta(days=1)
    write_batch = make_event_writer(inbox)
    job = events.HourlyFollows(spark, str(tmp_path / "job"))
    initial_events = [make_event(i, i, 9) for i in range(20)]
    batches = [
        initial_events,
        [make_event(20, 1, 8, at=3 * day)],
        [*initial_events, make_event(21, 1, 7, delay=3 * day)],
    ]
    query = job.start(stream_events(spark, str(inbox)), interval="50 milliseconds")
    try:
        for i, records in enumerate(batches):
            write_batch("_arriving", records)
            (inbox / "_arriving").rename(inbox / str(i))
            query.processAllAvailable()
        assert not any(progress.stateOperators for progress in query.recentProgress)
    finally:
        query.stop()
    assert rows(job.result().select("user_id", "follow_count")) == [(8, 1), (9, 20)]
    assert rows(job.late_changes().select("event_id")) == [(21,)]
    assert all(spark.conf.get(key, None) is None for key in STREAM_DEFAULTS)


def test_out_of_order_event_is_not_dropped(spark, tmp_path, inbox):
    job = events.FollowState(spark, str(tmp_path / "job"))
    for minute in (10, 11, 9):
        make_event_writer(inbox)(
            str(minute), [make_event(minute, minute, 1, at=timedelta(minutes=minute))]
        )
        job.catch_up(stream_events(spark, str(inbox)))
    assert rows(job.result().select("src", "changes")) == [(9, 1), (10, 1), (11, 1)]


def test_edge_batch_writes_only_affected_neighbourhoods(
    spark, tmp_path, inbox, scratch_sizes
):
    job = files.TriangleCount(spark, str(tmp_path / "job"))
    for file_name, lines in (
        ("chain", [f"{user},{user + 1}" for user in range(5000)]),
        ("closing", ["12,10"]),
    ):
        scratch_sizes.clear()
        job.catch_up(stream_lines(spark, write_files(inbox, {file_name: lines})))
    latest_degrees_part = job.tables.latest().parts["degrees"][-1]
    assert (
        spark.read.parquet(f"{tmp_path}/job/tables/parts/{latest_degrees_part}").count()
        == 2
    )
    assert max(scratch_sizes) < 10
    assert rows(job.result()) == [(5001, 3, 1)]
