"""Queries that combine the ``follow_edges`` snapshot with subsequent ``follow_events``."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs.derived import write_follow_periods
from edgewise.jobs.merging import CurrentEdges, CurrentFollowerCounts
from edgewise.jobs.purging import UserRecords
from edgewise.operators import history
from edgewise.plans.scratch import allocate_scratch_folder
from edgewise.queries.sql_views import CHANGES, EDGES, NEW_FOLLOWS
from edgewise.sources.replay import split_by_receipt_time
from edgewise.sources.tables import read_edges, read_events, read_table


def _merge_archive(target: CurrentEdges, spark: SparkSession, data_dir: str) -> None:
    target.load_snapshot(read_edges(spark, data_dir))
    for batch in split_by_receipt_time(read_events(spark, data_dir)):
        target.merge(batch)


_FINAL_PAIRS = f"""{EDGES}, {CHANGES},
deciding AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) = 1),
pairs AS (
    SELECT src, dst, event_time, coalesce(listed, false) AS at_start, coalesce(is_follow, true) AS at_end
    FROM (SELECT DISTINCT *, true AS listed FROM edges) FULL JOIN deciding USING (src, dst))"""


def follow_events_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge batches of follow and unfollow events into a stored edge table."""
    target = CurrentEdges(spark, str(allocate_scratch_folder(spark, "job")))
    _merge_archive(target, spark, data_dir)
    return target.edges()


FOLLOW_EVENTS_MERGE_SQL = f"WITH {_FINAL_PAIRS} SELECT src, dst, event_time AS followed_at FROM pairs WHERE at_end"


def follower_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stored distinct follower counts from the events, updating only the affected users."""
    target = CurrentFollowerCounts(spark, str(allocate_scratch_folder(spark, "job")))
    _merge_archive(target, spark, data_dir)
    return target.counts()


FOLLOWER_COUNTS_UPSERT_SQL = f"""WITH {_FINAL_PAIRS}
SELECT dst AS user_id, count(*) FILTER (at_end) AS followers,
    count(*) FILTER (NOT at_start) AS gained, count(*) FILTER (NOT at_end) AS lost
FROM pairs WHERE at_start OR at_end GROUP BY dst"""

_SWITCHES = f"""{EDGES}, {CHANGES},
timeline AS (SELECT * FROM changes UNION ALL BY NAME SELECT DISTINCT src, dst, true AS is_follow FROM edges),
switches AS (
    SELECT * FROM timeline
    WINDOW pair AS (PARTITION BY src, dst ORDER BY event_time NULLS FIRST, event_id)
    QUALIFY is_follow <> lag(is_follow, 1, false) OVER pair)"""


def follow_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of every follow as validity intervals (SCD Type 2)."""
    output_path = str(allocate_scratch_folder(spark, "job"))
    write_follow_periods(
        read_edges(spark, data_dir), read_events(spark, data_dir), output_path
    )
    return spark.read.parquet(output_path)


FOLLOW_PERIODS_SQL = f"""WITH {_SWITCHES}
SELECT src, dst, sum(is_follow::INTEGER) OVER pair::INTEGER AS period_no,
    event_time AS started_at, lead(event_time) OVER pair AS ended_at
FROM switches WINDOW pair AS (PARTITION BY src, dst ORDER BY event_time NULLS FIRST, event_id) QUALIFY is_follow"""


def follow_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 1-, 7- and 14-day retention for each daily cohort of new follows, to separate growth from churn."""
    return history.follow_retention(
        read_edges(spark, data_dir), read_events(spark, data_dir)
    )


FOLLOW_RETENTION_SQL = f"""WITH {CHANGES}
SELECT started_at::DATE AS start_date, days, count(*) AS follows,
    count(*) FILTER (ended_at IS NULL OR ended_at > started_at + to_days(days)) AS lasted, lasted / follows AS retention
FROM ({FOLLOW_PERIODS_SQL})
JOIN (VALUES (1), (7), (14)) horizons(days) ON started_at + to_days(days) <= (SELECT max(event_time) FROM changes)
GROUP BY start_date, days"""


def daily_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's follower gains, losses and running total for every day their followers changed."""
    return history.daily_follower_growth(
        read_edges(spark, data_dir), read_events(spark, data_dir)
    )


DAILY_FOLLOWER_GROWTH_SQL = f"""WITH {_SWITCHES}
SELECT *, sum(gained - lost) OVER (PARTITION BY user_id ORDER BY event_date NULLS FIRST)::BIGINT AS followers
FROM (
    SELECT dst AS user_id, event_time::DATE AS event_date,
        count(*) FILTER (is_follow) AS gained, count(*) FILTER (NOT is_follow) AS lost
    FROM switches GROUP BY ALL)
QUALIFY event_date IS NOT NULL"""


def daily_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of edges and directed triangles."""
    return history.daily_triangle_count(
        read_edges(spark, data_dir), read_events(spark, data_dir)
    )


DAILY_TRIANGLE_COUNT_SQL = f"""WITH {_SWITCHES},
days AS (SELECT DISTINCT event_time::DATE AS event_date FROM changes),
present AS (
    SELECT event_date AS day, src, dst
    FROM days JOIN switches ON coalesce(event_time::DATE, '-infinity') <= event_date WHERE src <> dst
    QUALIFY is_follow AND row_number() OVER (
        PARTITION BY event_date, src, dst ORDER BY event_time DESC NULLS LAST, event_id DESC) = 1),
walks AS (
    SELECT x.day FROM present x JOIN present y ON y.day = x.day AND y.src = x.dst
    SEMI JOIN present z ON z.day = x.day AND z.src = y.dst AND z.dst = x.src)
SELECT event_date, (SELECT count(*) FROM present WHERE day = event_date) AS edges,
    (SELECT count(*) // 3 FROM walks WHERE day = event_date) AS triangles
FROM days"""


def timed_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find triangles whose edges formed in sequence within 24 hours, a sign of introductions or follow rings."""
    return history.timed_triangles(read_events(spark, data_dir))


TIMED_TRIANGLES_SQL = f"""WITH {NEW_FOLLOWS}
SELECT x.event_id AS first_event_id, y.event_id AS second_event_id, z.event_id AS third_event_id,
    x.src AS a, y.src AS b, z.src AS c, z.event_time AS closed_at
FROM made x
JOIN made y ON y.src = x.dst AND y.event_time > x.event_time
JOIN made z ON z.src = y.dst AND z.dst = x.src AND z.event_time > y.event_time
WHERE z.event_time <= x.event_time + INTERVAL 24 HOURS"""


def account_purge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge users labeled as spam from the stored accounts, edges and events, and report deletions per user."""
    records = UserRecords(spark, str(allocate_scratch_folder(spark, "job")))
    records.load(
        read_table(spark, data_dir, "accounts"),
        read_edges(spark, data_dir),
        read_events(spark, data_dir),
    )
    records.purge(read_table(spark, data_dir, "spam_labels").filter("is_spam"))
    return records.report()


ACCOUNT_PURGE_JOB_SQL = """WITH spam AS (SELECT DISTINCT user_id FROM spam_labels WHERE is_spam),
mentions AS (
    SELECT unnest(list_distinct([src, dst])) AS user_id, is_edge,
        coalesce(src IN (FROM spam) OR dst IN (FROM spam), false) AS removed
    FROM (SELECT src, dst, true AS is_edge FROM follow_edges UNION ALL SELECT src, dst, false FROM follow_events)
    UNION ALL SELECT user_id, NULL, true FROM spam)
SELECT user_id, user_id IN (FROM spam) AS purged,
    count(*) FILTER (removed AND is_edge) AS edges_removed, count(*) FILTER (removed AND NOT is_edge) AS events_removed,
    count(*) FILTER (NOT removed AND is_edge) AS edges_left,
    count(*) FILTER (NOT removed AND NOT is_edge) AS events_left,
    user_id IN (SELECT user_id FROM accounts EXCEPT FROM spam) AS account_left
FROM mentions GROUP BY user_id HAVING bool_or(removed)"""
