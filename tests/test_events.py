"""Sessions as a batch and as a stream, and the sweep over active users, on events that the tests make up."""

from __future__ import annotations

import datetime as dt
import random
import shutil

import pytest

from kestrel.operators.sessions import active_counts, sessions, with_session_start
from kestrel.streaming.events import EVENT_SCHEMA, sessions_stream


def _at(minute: float) -> dt.datetime:
    return dt.datetime(2026, 3, 1, 23) + dt.timedelta(minutes=minute)


def test_a_pause_of_exactly_the_gap_keeps_the_session(spark):
    times = [(1, 0), (1, 30), (1, 60.5), (2, 5), (1, 30)]
    rows = [(user, _at(m), 100 * user + int(m)) for user, m in times] + [(1, _at(61), 160)]
    got = {tuple(r) for r in sessions(spark.createDataFrame(rows, "user_id int, ts timestamp_ntz, event_id int")).collect()}
    assert got == {(1, _at(0), _at(30), 2), (1, _at(60.5), _at(61), 1), (2, _at(5), _at(5), 1)}


def test_events_never_pass_through_the_driver(spark):
    events = spark.createDataFrame([(1, _at(0), 1), (1, _at(50), 2)], "user_id int, ts timestamp_ntz, event_id int")
    assert "Broadcast" not in with_session_start(events)._jdf.queryExecution().executedPlan().toString()


def test_active_counts_cover_all_time_once(spark):
    rnd = random.Random(2)
    spans = [(a := rnd.randint(0, 5000), a + rnd.randint(1, 400)) for _ in range(40)] + [(100, 200), (200, 300)]
    found = active_counts(spark.createDataFrame([(_at(a), _at(b)) for a, b in spans], "start timestamp_ntz, stop timestamp_ntz"))
    rows = sorted(tuple(r) for r in found.collect())
    assert rows[0][0] == _at(min(a for a, _ in spans)) and rows[-1][1] == _at(max(b for _, b in spans))
    for (start, stop, active), after in zip(rows, [*rows[1:], None], strict=True):
        assert active == sum(_at(a) <= start < _at(b) for a, b in spans) == sum(_at(a) < stop <= _at(b) for a, b in spans)
        assert after is None or (after[0] == stop and after[2] != active)


@pytest.mark.parametrize("files_per_batch", [1, 3])
def test_stream_with_a_stop_gives_the_batch_result(spark, tmp_path, files_per_batch):
    rnd = random.Random(files_per_batch)
    rows = sorted((_at(rnd.randint(0, 3000)), rnd.randint(1, 4), i) for i in range(200))
    rows += [(rows[-1][0] + dt.timedelta(minutes=10 * i), 9, 1000 + i) for i in range(80)]
    rows.insert(120, rows[119])
    frames = [spark.createDataFrame([(i, t, u, "x", 1.0, None) for t, u, i in rows[at : at + 70]], EVENT_SCHEMA).coalesce(1) for at in range(0, 281, 70)]
    places = [str(tmp_path / name) for name in ("in", "out", "progress")]
    for half in (frames[:2], frames[2:]):
        for frame in half:
            frame.write.mode("append").parquet(places[0])
        found = sessions_stream(spark, *places, files_per_batch=files_per_batch)
    want = sessions(spark.createDataFrame([(u, t, i) for t, u, i in rows], "user_id bigint, ts timestamp_ntz, event_id bigint"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
    # The last batch is run again, as after a stop between its output and its commit.
    newest = max((tmp_path / "progress" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    for name in (newest.name, f".{newest.name}.crc"):
        shutil.move(newest.with_name(name), tmp_path / name)
    assert sorted(map(tuple, sessions_stream(spark, *places, files_per_batch=files_per_batch).collect())) == sorted(map(tuple, want.collect()))
