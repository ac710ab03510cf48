"""Which views arrive before the stream clock reaches their deadline."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from viewstream.functions.columns import micros
from viewstream.operators import windows

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("spans", [2, 7, 1 << 14])
@pytest.mark.parametrize("clock", [None, 150])
def test_views_that_arrived_in_time(spark, monkeypatch, spans, clock):
    monkeypatch.setattr(windows, "CLOCK_SPANS", spans)
    rnd = random.Random(spans)
    # Seconds of arrival, many of them equal, and of the event up to 200 seconds earlier.
    rows = [(k % 3, k, at, max(0, at - rnd.choice([0, 1, 5, 90, 110, 200]))) for k, at in enumerate(sorted(rnd.choices(range(400), k=300)))]
    views = spark.createDataFrame([(p, o, START + dt.timedelta(seconds=a), START + dt.timedelta(seconds=e)) for p, o, a, e in rows],
                                  "partition_no int, log_offset long, logged_at timestamp, event_time timestamp")
    top, expected = clock, []
    for _, offset, _, event in sorted(rows, key=lambda r: (r[2], r[0], r[1])):
        if top is None or event + 100 > top:
            expected.append(offset)
        top = event if top is None else max(top, event)
    start = int(START.timestamp() * 1_000_000)
    got = windows.arrived_before(views, micros("event_time") + F.lit(100_000_000), None if clock is None else start + clock * 1_000_000)
    assert sorted(r["log_offset"] for r in got.collect()) == sorted(expected)
    assert 0 < len(expected) < len(rows)


def test_views_in_time_are_not_shuffled(spark):
    rows = [(0, k, START + dt.timedelta(seconds=k), START + dt.timedelta(seconds=k)) for k in range(100)]
    views = spark.createDataFrame(rows, "partition_no int, log_offset long, logged_at timestamp, event_time timestamp")
    got = windows.arrived_before(views, micros("event_time") + F.lit(100_000_000))
    assert got.count() == 100
    plan = got._jdf.queryExecution().toString()
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan
