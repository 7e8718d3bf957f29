"""Live click sequences: current lists by event time, and the history of every list by arrival.

Current lists are per-user state of the newest clicks with an idle expiry.

Each user's state holds at most ``length`` clicks (time, event id, item),
ordered newest first. A click an hour or more after the previous one starts
a new list; the older clicks stay in the state, as a click that arrives later
can still close the gap. The state times out ``ttl_s`` after the last click in event
time, and the list is dropped. Every micro-batch emits the current list of
each user it touched, so the sink holds the newest list per user.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ripplerank import config as C
from ripplerank.sources.behavior import usable_messages
from ripplerank.sources.tables import read_if_written

HISTORY = "msg_offset long, user_id string, item_ids array<string>, feature_ts timestamp, expires_at timestamp"
OUTPUT = "user_id string, item_ids array<string>, last_click_time timestamp, expires_at timestamp, active boolean"
STATE = "clicks string"


def newest_clicks(clicks: list, new: list, length: int) -> list:
    """The newest ``length`` clicks (time, id, item), newest first."""
    return sorted(clicks + new, key=lambda c: (c[0], c[1]), reverse=True)[:length]


def current_list(clicks: list, ttl_us: int) -> list:
    """The clicks, newest first, up to the first gap of ``ttl_us``."""
    for i in range(1, len(clicks)):
        if clicks[i - 1][0] - clicks[i][0] >= ttl_us:
            return clicks[:i]
    return clicks


def sequences(ttl_s: int = C.CLICK_SEQUENCE_TTL_S, length: int = C.CLICK_SEQUENCE_LENGTH):
    ttl_us = ttl_s * 1_000_000

    def run(key, pdfs, state):
        (user_id,) = key
        if state.hasTimedOut:
            last = json.loads(state.get[0])
            state.remove()
            yield pd.DataFrame({"user_id": [user_id], "item_ids": [[]],
                                "last_click_time": pd.to_datetime([last[0][0]], unit="us"),
                                "expires_at": pd.to_datetime([last[0][0] + ttl_us], unit="us"), "active": [False]})
            return
        clicks = json.loads(state.get[0]) if state.exists else []
        wm_us = state.getCurrentWatermarkMs() * 1000
        new = []
        for pdf in pdfs:
            t = pdf["event_time"].astype("datetime64[us]").astype(np.int64)
            new += [[int(a), int(b), c] for a, b, c in zip(t, pdf["event_id"], pdf["item_id"]) if int(a) >= wm_us]
        if not new and not clicks:
            return
        kept = newest_clicks(clicks, new, length)
        seq = current_list(kept, ttl_us)
        state.update((json.dumps(kept),))
        state.setTimeoutTimestamp(max((seq[0][0] + ttl_us) // 1000, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"user_id": [user_id], "item_ids": [[c[2] for c in seq]],
                            "last_click_time": pd.to_datetime([seq[0][0]], unit="us"),
                            "expires_at": pd.to_datetime([seq[0][0] + ttl_us], unit="us"), "active": [True]})

    return run


def sequence_stream(events: DataFrame, delay_s: int = C.WATERMARK_DELAY_S) -> DataFrame:
    """Updates of each user's current click list; ``active`` false marks an expired list."""
    clicks = events.where(F.col("behavior_type") == C.CLICK).select("event_id", "user_id", "item_id", "event_time")
    return (clicks.withWatermark("event_time", f"{delay_s} seconds").groupBy("user_id")
            .applyInPandasWithState(sequences(), OUTPUT, STATE, "update", GroupStateTimeout.EventTimeTimeout))


def write_current_lists(updates: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Keep a table of current lists: each micro-batch rewrites the users it touched.

    Updates land in per-batch folders; ``current_lists`` reads the newest per user.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    q = updates.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", checkpoint)
    q.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()


def current_lists(spark, table: str, as_of=None) -> DataFrame:
    """The newest update per user, live lists only (expired at ``as_of`` when given)."""
    u = spark.read.parquet(table)
    latest = u.groupBy("user_id").agg(F.max_by(F.struct(*[c for c in u.columns if c != "user_id"]),
                                               F.col("batch_id")).alias("s")).select("user_id", "s.*")
    live = latest.where(F.col("active"))
    if as_of is not None:
        live = live.where(F.col("expires_at") > as_of)
    return live.select("user_id", "item_ids", "last_click_time", "expires_at")


def lists_after_clicks(clicks: DataFrame, earlier: DataFrame | None = None, ttl_s: int = C.CLICK_SEQUENCE_TTL_S,
                       length: int = C.CLICK_SEQUENCE_LENGTH) -> DataFrame:
    """The list of the user's newest clicks right after each click, as rows of ``HISTORY``.

    ``clicks`` has ``msg_offset``, ``user_id``, ``item_id`` and ``feature_ts``, the time of arrival. A click ``ttl_s`` or
    more after the user's previous one starts a new list. ``earlier`` holds lists
    of clicks that arrived before these; each user's newest one is continued.
    """
    rows = clicks.select("msg_offset", "user_id", "feature_ts", F.array("item_id").alias("items"))
    if earlier is not None:
        newest = earlier.join(clicks.select("user_id").distinct(), "user_id", "left_semi").groupBy("user_id").agg(
            F.max(F.struct("feature_ts", "msg_offset", "item_ids")).alias("last"))
        # An earlier list is one row that comes first, whatever its offset.
        rows = rows.unionByName(newest.select(F.lit(None).cast("long").alias("msg_offset"), "user_id", "last.feature_ts", F.col("last.item_ids").alias("items")))
    in_order = Window.partitionBy("user_id").orderBy(F.col("msg_offset").isNotNull(), "feature_ts", "msg_offset")
    gap = F.unix_micros("feature_ts") - F.unix_micros(F.lag("feature_ts").over(in_order))
    runs = rows.withColumn("run", F.count_if(gap >= ttl_s * 1_000_000).over(in_order))
    recent = Window.partitionBy("user_id", "run").orderBy(F.col("msg_offset").isNotNull(), "feature_ts", "msg_offset").rowsBetween(1 - length, 0)
    newest_first = F.slice(F.flatten(F.reverse(F.collect_list("items").over(recent))), 1, length)
    return runs.withColumn("item_ids", newest_first).where("msg_offset is not null").select(
        "msg_offset", "user_id", "item_ids", "feature_ts", (F.col("feature_ts") + F.expr(f"INTERVAL {ttl_s} SECONDS")).alias("expires_at"))


def write_list_history(messages: DataFrame, history: str, checkpoint: str, trigger: dict | None = None) -> None:
    """Append the list after every click of the raw behaviour topic to the table ``history``.

    The history is the stream's state: a micro-batch reads the lists that its
    first click can still continue, and overwrites its own rows if it runs again.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clicks = usable_messages(batch).where(F.col("behavior_type") == C.CLICK).select(
            F.col("event_id").alias("msg_offset"), "user_id", "item_id", F.col("ingest_time").alias("feature_ts")).persist()
        earlier = read_if_written(spark, history, f"{HISTORY}, batch_id long")
        if earlier is not None:
            first = F.timestamp_micros(F.lit(clicks.agg(F.min(F.unix_micros("feature_ts"))).first()[0]).cast("bigint"))
            earlier = earlier.where((F.col("batch_id") < batch_id) & (F.col("expires_at") > first))
        lists_after_clicks(clicks, earlier).write.mode("overwrite").parquet(f"{history}/batch_id={batch_id}")
        clicks.unpersist()

    q = messages.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    q.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()
