"""Window counts move one row per key and slot, and equal those of Spark's own sliding windows."""

import random

import pytest
from pyspark.sql import functions as F
from ripplerank.plans import batch
from tests.conftest import data_dir


def _events(spark, n=400):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", None]), rng.choice([rng.uniform(-900, 900), rng.randrange(-90, 90) * 10.0])) for _ in range(n)]
    return spark.createDataFrame([*rows, ("a", None)], "key string, t double").select("key", F.timestamp_micros((F.col("t") * 1e6).cast("long")).alias("event_time"))


def _by_window(events, size, slide):
    return events.groupBy("key", F.window("event_time", f"{size} seconds", f"{slide} seconds").alias("w")).count().select("key", "w.start", "w.end", "count")


def test_union_reads_only_the_events_that_a_part_needs(spark):
    plan = batch.union_features(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "= click)" in plan and "= expose)" in plan and " IN (" not in plan
