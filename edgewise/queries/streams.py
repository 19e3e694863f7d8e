"""Streaming job backfills: each replays an archive over several batches and returns the final table."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.plans.scratch import allocate_scratch_folder
from edgewise.plans.skew import choose_partition_count
from edgewise.queries.sql_views import (
    CHANGES,
    NEW_FOLLOWS,
    PARSED_LINES,
    SIMPLE_EDGES,
    TOKENS,
    WALKS,
)
from edgewise.sources.replay import replay_events, replay_files
from edgewise.sources.tables import read_edges, read_events, read_table
from edgewise.streaming import events, files
from edgewise.streaming.job import StreamJob


def _run_file_backfill(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str, archive: str
) -> DataFrame:
    job = job_class(spark, str(allocate_scratch_folder(spark, "stream")))
    lines = read_table(spark, data_dir, archive)
    job.catch_up(replay_files(lines), choose_partition_count(lines, lines.count()))
    return job.result()


def _create_event_job(
    job_class: type[events.EventJob], spark: SparkSession
) -> events.EventJob:
    return job_class(spark, str(allocate_scratch_folder(spark, "stream")))


def _run_event_backfill(job: events.EventJob, data_dir: str) -> DataFrame:
    """Replay archived events, restarting from the checkpoint between batches as a scheduled run would."""
    for stream in replay_events(read_events(job.spark, data_dir)):
        job.catch_up(stream)
    return job.result()


def stream_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update follower counts as text files arrive."""
    return _run_file_backfill(files.FollowerCounts, spark, data_dir, "follower_lines")


STREAM_FOLLOWER_COUNTS_SQL = f"WITH {TOKENS} SELECT dst AS user_id, count(*) AS followers FROM valid GROUP BY dst"


def stream_edge_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate incoming edge files and store their edges, deduplicated across batches."""
    return _run_file_backfill(files.EdgeIngest, spark, data_dir, "edge_lines")


STREAM_EDGE_INGEST_SQL = f"WITH {PARSED_LINES} SELECT DISTINCT src, dst FROM valid"


def stream_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the uncapped triangle count as edge files arrive."""
    return _run_file_backfill(files.TriangleCount, spark, data_dir, "edge_lines")


STREAM_TRIANGLE_COUNT_SQL = f"""WITH {PARSED_LINES}, edges AS (SELECT src, dst FROM valid), {WALKS}
SELECT (SELECT count(*) FROM edges) AS edges, count(*) AS closed_walks, count(*) // 3 AS triangles
FROM walks HAVING count(*) > 0"""


def stream_triangle_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each follow event that closes directed triangles with edges in the snapshot."""
    job = events.TriangleClosures(spark, str(allocate_scratch_folder(spark, "stream")))
    job.load_snapshot(read_edges(spark, data_dir))
    return _run_event_backfill(job, data_dir)


STREAM_TRIANGLE_CLOSURES_SQL = f"""WITH {SIMPLE_EDGES}, {NEW_FOLLOWS}
SELECT event_id, made.src, made.dst, count(*) AS triangles
FROM made JOIN follows x ON x.src = made.dst JOIN follows y ON y.src = x.dst AND y.dst = made.src GROUP BY ALL"""


def stream_follow_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest follow state of each user pair from out-of-order events."""
    return _run_event_backfill(_create_event_job(events.FollowState, spark), data_dir)


STREAM_FOLLOW_STATE_SQL = f"""WITH {CHANGES}
SELECT src, dst, last(is_follow ORDER BY event_time, event_id) AS is_following, max(event_time) AS changed_at,
    count(*) AS changes
FROM changes GROUP BY src, dst"""


def stream_hourly_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming follows and unfollows per user and hour, excluding events over two hours late."""
    return _run_event_backfill(_create_event_job(events.HourlyFollows, spark), data_dir)


STREAM_HOURLY_FOLLOWS_SQL = f"""WITH {CHANGES}
SELECT dst AS user_id, date_trunc('hour', event_time) AS hour_start,
    count(*) FILTER (is_follow) AS follow_count, count(*) FILTER (NOT is_follow) AS unfollow_count
FROM changes WHERE received_at <= event_time + INTERVAL 2 HOURS GROUP BY ALL"""


def stream_trending_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten accounts by distinct new followers in six-hour windows that slide hourly."""
    return _run_event_backfill(
        _create_event_job(events.TrendingAccounts, spark), data_dir
    )


STREAM_TRENDING_ACCOUNTS_SQL = f"""WITH {NEW_FOLLOWS}
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT src) DESC, dst)::INTEGER AS place,
    dst AS user_id, count(DISTINCT src) AS new_followers
FROM (SELECT *, date_trunc('hour', event_time) - to_hours(unnest(range(6))) AS window_start FROM made)
GROUP BY window_start, dst QUALIFY place <= 10"""


def stream_follow_sprees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions of ten or more follows by one user, with gaps of at most ten minutes."""
    return _run_event_backfill(_create_event_job(events.FollowSprees, spark), data_dir)


STREAM_FOLLOW_SPREES_SQL = f"""WITH {CHANGES},
gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY src ORDER BY event_time) + INTERVAL 10 MINUTES AS opens
    FROM changes WHERE is_follow)
SELECT src AS user_id, min(event_time) AS started_at, max(event_time) AS ended_at,
    count(*) AS follow_count, count(DISTINCT dst) AS targets
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY src ORDER BY event_time) AS session_no FROM gaps)
GROUP BY src, session_no HAVING count(*) >= 10"""


def stream_follow_backs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join follow events to reciprocal follows that occur within the next 24 hours."""
    return _run_event_backfill(_create_event_job(events.FollowBacks, spark), data_dir)


STREAM_FOLLOW_BACKS_SQL = f"""WITH {NEW_FOLLOWS}
SELECT x.event_id, y.event_id AS back_event_id, x.src, x.dst, x.event_time AS followed_at, y.event_time AS returned_at
FROM made x JOIN made y ON y.src = x.dst AND y.dst = x.src
WHERE y.event_time > x.event_time AND y.event_time <= x.event_time + INTERVAL 24 HOURS"""
