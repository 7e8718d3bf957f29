"""Nothing is lost or repeated over several micro-batches, restarts, batches of one date or small inputs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ripplerank import config
from ripplerank.functions import jsonfields
from ripplerank.operators import metrics
from ripplerank.plans import batch, streams
from ripplerank.schemas import BEHAVIOR_EVENTS
from tests.conftest import data_dir


def events(spark, rows):
    """Made-up events from (event_id, type, event time, ingest time)."""
    cols = ", ".join(f"{f.name} string" for f in BEHAVIOR_EVENTS.fields)
    data = [tuple({"event_id": str(i), "behavior_type": kind, "event_time": at, "ingest_time": seen, "user_id": "u", "item_id": "i",
                   "stay_time": "1"}.get(f.name) for f in BEHAVIOR_EVENTS.fields) for i, kind, at, seen in rows]
    df = spark.createDataFrame(data, cols)
    return df.select([F.col(f.name).cast(f.dataType) for f in BEHAVIOR_EVENTS.fields]).coalesce(1)


def test_window_counts_go_on_after_a_restart(spark, scratch_dir):
    root = scratch_dir + "/data"
    for hour, ended in ((1, False), (2, True)):
        events(spark, [(hour, "click", f"2026-05-04 0{hour}:00:00", f"2026-05-04 0{hour}:00:01")]).write.mode("append").parquet(
            root + "/behavior_events.parquet")
        counts = streams.stream_sliding_counts(spark, root, work=scratch_dir + "/work", ended=ended)
    assert counts.where("feature_type = 'user_click_count_1m'").count() == 12


def test_only_strict_json_objects_are_parsed(spark):
    good = ['{"a": 1}', '{}', ' {"a": [1, {"b": null}]} ', '{"a": "]"}', '{"a": NaN}']
    bad = ["{'a': 1}", '{"a": NaN x}', '{"a": 1} x', '{"a": 1}, {"a": 2}', '{"a": 1}, null', '[{"a": 1}]', '{"a": 1', "1", "null", "", None]
    texts = spark.createDataFrame([(t,) for t in good + bad], "t string")
    kept = texts.where(jsonfields.is_object(jsonfields.parse_object(F.col("t"), ["a"])))
    assert sorted(r.t for r in kept.collect()) == sorted(good)


def test_last_batch_is_trained_on(spark):
    samples = spark.range(7).select(F.col("id").alias("msg_offset"))
    assert metrics.assign_minibatches(samples, 5).count() == 5
    assert {(r.batch_id, r["count"]) for r in metrics.assign_minibatches(samples, 5, keep_tail=True).groupBy("batch_id").count().collect()} == {(0, 5), (1, 2)}


def test_a_given_work_folder_is_kept(spark):
    assert config.work_dir(spark, "/shared/job/") == "/shared/job"
    assert config.work_dir(spark) != config.work_dir(spark)


@pytest.mark.parametrize("job", [batch.features_as_of, batch.user_click_sequence])
def test_time_filter_reaches_the_scan(spark, job, capsys):
    job(spark, data_dir("sf0.01"), as_of="2026-05-04 12:00:00").explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert pushed and all("GreaterThan(event_time" in line for line in pushed)
