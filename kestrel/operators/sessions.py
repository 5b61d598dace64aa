"""Sessions of events: runs of one user's events without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.windows import running_max, running_totals

GAP_MINUTES = 30


def minutes(count: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(count))


def with_session_start(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Add ``session_start`` to events (user_id, ts): the time of the first event of their session.

    An event belongs to the session of the one before if it comes at most the gap later. Only distinct times are
    put in order, day by day, so a very busy user is not one task. No join is a broadcast: a stream repeats them in
    every batch, and all its events would pass through the driver.
    """
    times = events.select("user_id", "ts").distinct()
    paused = running_max(times, ["user_id"], "ts", F.col("ts"), "previous", current=False)
    opens = F.when(F.col("previous").isNull() | (F.col("ts") > F.col("previous") + minutes(gap_minutes)), F.col("ts"))
    started = running_max(paused, ["user_id"], "ts", opens, "session_start").drop("previous")
    return events.join(started.hint("merge"), ["user_id", "ts"])


def sessions(events: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """``(user_id, session_start, session_end, events)`` of events (user_id, ts, event_id); each event id counts once."""
    return with_session_start(events, gap_minutes).groupBy("user_id", "session_start").agg(
        F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("events")
    )


def active_counts(spans: DataFrame) -> DataFrame:
    """``(from_ts, to_ts, active_users)``: how many of the spans (start, stop) hold each moment.

    One row per longest stretch with a constant number. A sweep adds up the starts and stops of each moment, then
    sums them in the order of time: within days first, with the totals of earlier days added.
    """
    changes = spans.select(F.inline(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("by")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("by")))))
    moments = changes.groupBy("at").agg(F.sum("by").alias("by")).where("by <> 0")
    dated = moments.withColumn("all", F.lit(0)).withColumn("day", F.to_date("at"))
    counted = running_totals(dated, ["all"], "day", [F.col("day"), F.col("at")], "by", sum_col="active_users")
    # The next change lies on the same day, or it is the first one of the next day that has any.
    days = dated.groupBy("day").agg(F.min("at").alias("first"))
    following = days.select("day", F.lead("first").over(Window.orderBy("day")).alias("following"))
    ended = counted.join(F.broadcast(following), "day").withColumn(
        "to_ts", F.coalesce(F.lead("at").over(Window.partitionBy("day").orderBy("at")), "following")
    )
    return ended.where("to_ts is not null").select(F.col("at").alias("from_ts"), "to_ts", "active_users")
