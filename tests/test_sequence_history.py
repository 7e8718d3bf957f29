"""The history of click lists goes on where it stopped, and feeds the feature store."""

import os

from pyspark.sql import functions as F

from ripplerank.plans import reference_sql, streams
from ripplerank.sources.tables import read_table
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_dir


def test_lists_continue_after_a_restart(spark, scratch_dir):
    root = data_dir("sf0.001")
    messages = read_table(spark, root, "behavior_messages")
    times = sorted(r.broker_time for r in messages.select("broker_time").collect())
    early, late = times[len(times) // 3], times[2 * len(times) // 3]
    arrived = [F.col("broker_time") < early, (F.col("broker_time") >= early) & (F.col("broker_time") < late), F.col("broker_time") >= late]
    for part in arrived:
        messages.where(part).coalesce(1).write.mode("append").parquet(scratch_dir + "/behavior_messages.parquet")
        got = streams.stream_sequence_history(spark, scratch_dir, work=scratch_dir + "/work")
    expected = duckdb_result(root, reference_sql.load("stream_sequence_history"))
    assert assert_same(got, expected) > 50


def test_feature_job_writes_counts_and_lists(spark, scratch_dir):
    rows = streams.stream_feature_store_job(spark, data_dir("sf0.001"), work=scratch_dir)
    kinds = {r.feature_type: (r.n, r.lists) for r in rows.groupBy("feature_type").agg(F.count("*").alias("n"), F.count("item_ids").alias("lists")).collect()}
    assert set(kinds) == {"user_click_count_1m", "item_expose_count_5m", "click_sequence"}
    assert kinds["click_sequence"][0] == kinds["click_sequence"][1] > 0 == kinds["user_click_count_1m"][1]
    assert os.path.isdir(scratch_dir + "/history/click_sequence")
