"""Sessions of events that arrive as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.sessions import GAP_MINUTES, minutes, with_session_start
from kestrel.plans.events import timed_events
from kestrel.sinks.versions import current, publish
from kestrel.streaming import FILES_PER_BATCH, run_to_end

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
_OPEN = "user_id bigint, ts timestamp_ntz, event_id bigint"
_SESSION = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint"


def _summed(started: DataFrame) -> DataFrame:
    return started.groupBy("user_id", "session_start").agg(F.max("ts").alias("session_end"), F.count_distinct("event_id").alias("events"))


def sessions_stream(spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Sessions of the events that land in ``source`` in the order of time; returns all found so far.

    A micro-batch takes up the events of the sessions that were open before it. A session is closed once the
    batch holds an event more than the gap after its end; only events of open sessions are kept for the next batch.
    Each batch publishes its closed sessions and its open events as one load of ``table``. A batch that is run again
    starts from the load before it and takes the place of its first attempt, so a stop neither loses nor repeats a session.
    """
    # An empty load makes the table readable before the first batch; publishing it again changes nothing.
    publish(spark, table, "-1", {"open": spark.createDataFrame([], _OPEN), "closed": spark.createDataFrame([], _SESSION)})

    def advance(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = current(session, table, "open", _OPEN).where(F.col("load_id") == str(batch_id - 1)).drop("load_id")
        started = with_session_start(before.unionByName(timed_events(batch)).distinct()).persist()
        try:
            latest = started.agg(F.max("ts").alias("latest"))
            found = _summed(started).crossJoin(F.broadcast(latest))
            over = found.where(F.col("latest") > F.col("session_end") + minutes(GAP_MINUTES)).drop("latest")
            still = started.join(over.hint("merge"), ["user_id", "session_start"], "left_anti").select("user_id", "ts", "event_id")
            publish(session, table, str(batch_id), {"open": still, "closed": over})
        finally:
            started.unpersist()

    events = spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = events.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)
    loads = current(spark, table, "open", _OPEN)
    last = str(spark.read.parquet(f"{table}/published").agg(F.max(F.col("load_id").cast("bigint"))).first()[0])
    unfinished = _summed(with_session_start(loads.where(F.col("load_id") == last).drop("load_id")))
    return current(spark, table, "closed", _SESSION).drop("load_id").unionByName(unfinished)
