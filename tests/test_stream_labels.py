"""The stateful streaming labeller emits the batch labels, once each, across micro-batches and a restart."""

from __future__ import annotations

import datetime as dt
import os
from ripplerank.plans import streams
from ripplerank.schemas import BEHAVIOR_EVENTS

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def _rows(spec):
    return [(eid, u, i, b, stay, "c", T0 + dt.timedelta(seconds=t), T0 + dt.timedelta(seconds=t))
            for eid, u, i, b, t, stay in spec]


def test_hours_are_handed_over_from_their_own_folders(spark, scratch_dir):
    log = _rows([(1, "u1", "a", "expose", 0, 1), (2, "u1", "a", "click", 30, 12), (3, "u2", "a", "expose", 7200, 1)])
    spark.createDataFrame(log, BEHAVIOR_EVENTS).write.parquet(os.path.join(scratch_dir, "behavior_events.parquet"))
    got = streams.stream_label_join_restart(spark, scratch_dir, os.path.join(scratch_dir, "work")).collect()
    assert [(r.exposure_event_id, r.label, r.emit_batch) for r in got] == [(1, 1, 2)]
    assert len([f for f in os.listdir(os.path.join(scratch_dir, "work", "hours")) if f.startswith("hour=")]) == 2
