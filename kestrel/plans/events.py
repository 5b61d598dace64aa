"""Jobs over user events (event_id, ts, user_id, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import sessions as ops
from kestrel.sources.tables import read_table


def timed_events(events: DataFrame) -> DataFrame:
    """The events with a user and a time, without what sessions do not need."""
    return events.where("user_id is not null and ts is not null").select("user_id", "ts", "event_id")


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's events in sessions that end after half an hour without one."""
    return ops.sessions(timed_events(read_table(spark, tables_dir, "events")))


DUCK_SESSIONS = """
timed AS (SELECT DISTINCT user_id, ts, event_id FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS previous FROM timed),
numbered AS (
  SELECT *, sum((previous IS NULL OR ts > previous + INTERVAL 30 MINUTE)::INT) OVER (PARTITION BY user_id ORDER BY ts) AS n FROM marked),
sessions AS (
  SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events
  FROM numbered GROUP BY user_id, n)
"""
SESSIONS_SQL = f"WITH {DUCK_SESSIONS} SELECT * FROM sessions"


def active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users are active from one moment to another; an event keeps its user active for half an hour.

    A user's overlapping events form one session, so each user counts once.
    """
    found = sessions(spark, tables_dir)
    return ops.active_counts(found.select(F.col("session_start").alias("start"), (F.col("session_end") + ops.minutes(ops.GAP_MINUTES)).alias("stop")))


ACTIVE_USERS_SQL = f"""
WITH {DUCK_SESSIONS},
changes AS (
  SELECT moment, sum(d) AS d FROM (
    SELECT session_start AS moment, 1 AS d FROM sessions UNION ALL SELECT session_end + INTERVAL 30 MINUTE, -1 FROM sessions)
  GROUP BY moment HAVING sum(d) <> 0)
SELECT moment AS from_ts, lead(moment) OVER (ORDER BY moment) AS to_ts, sum(d) OVER (ORDER BY moment)::BIGINT AS active_users
FROM changes QUALIFY to_ts IS NOT NULL
"""
