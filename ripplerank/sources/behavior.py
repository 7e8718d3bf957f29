"""Behaviour log sources: the bounded typed log and the raw JSON topic.

``read_behavior_table`` removes redelivered copies. ``decode_behavior_messages``
turns raw topic messages into typed events and a quarantine of rejects;
``ingest_behavior_log`` writes both tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplerank.functions import jsonfields as J
from ripplerank.functions.timeparse import parse_event_time
from ripplerank.schemas import BEHAVIOR_EVENTS
from ripplerank.sources.tables import read_table

EVENT_COLUMNS = [f.name for f in BEHAVIOR_EVENTS.fields]
TYPED_EVENT_COLUMNS = [
    "event_id", "user_id", "item_id", "behavior_type", "stay_time",
    "item_category", "event_time", "time_from_payload",
]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per ``event_id``. Copies of an event are identical, so any one is kept.

    Callers filter and project first; the shuffle on ``event_id`` then moves
    only the rows and columns the job needs.
    """
    return events.dropDuplicates(["event_id"])


def read_behavior_table(spark: SparkSession, root: str) -> DataFrame:
    """The bounded behaviour log, one row per event id, all columns unchanged."""
    return distinct_events(read_table(spark, root, "behavior_events"))


def behavior_events(spark: SparkSession, root: str, *columns: str, types: tuple[str, ...] | None = None,
                    dedupe: bool = True, after: Column | None = None, until: Column | None = None) -> DataFrame:
    """Distinct events restricted to ``types`` (exact match), ``columns`` and ``after < event_time <= until``.

    The filter and projection come before the de-duplication so the parquet
    scan prunes columns, pushes the type filter down, and the shuffle is small.
    With ``dedupe=False`` the caller removes copies inside its own partitioning.
    """
    df = read_table(spark, root, "behavior_events")
    if types is not None:
        df = df.where(F.col("behavior_type").isin(*types))
    if after is not None:
        df = df.where(F.col("event_time") > after)
    if until is not None:
        df = df.where(F.col("event_time") <= until)
    cols = list(dict.fromkeys(("event_id",) + columns)) if columns else EVENT_COLUMNS
    return distinct_events(df.select(*cols)) if dedupe else df.select(*cols)


_MESSAGE_FIELDS = ["user_id", "item_id", "behavior_type", "stay_time", "item_category", "timestamp"]


def _reject_reason(obj: Column, user_id: Column, item_id: Column) -> Column:
    return (
        F.when(~J.is_object(obj), F.lit("not a JSON object"))
        .when(user_id.isNull(), F.lit("user_id missing or not a string"))
        .when(item_id.isNull(), F.lit("item_id missing or not a string"))
    )


def _decoded(messages: DataFrame) -> DataFrame:
    obj = J.parse_object(J.clean_text(F.col("value")), _MESSAGE_FIELDS)
    parsed = messages.select("msg_offset", "broker_time", "value", obj.alias("j"))
    ts = parse_event_time(J.as_string(F.col("j.timestamp")))
    return parsed.select(
        "msg_offset", "broker_time", "value",
        F.col("msg_offset").alias("event_id"),
        J.as_string(F.col("j.user_id")).alias("user_id"),
        J.as_string(F.col("j.item_id")).alias("item_id"),
        J.as_string(F.col("j.behavior_type")).alias("behavior_type"),
        J.as_int(F.col("j.stay_time"), "int").alias("stay_time"),
        J.as_string(F.col("j.item_category")).alias("item_category"),
        F.coalesce(ts, F.col("broker_time")).alias("event_time"),
        ts.isNotNull().alias("time_from_payload"),
        _reject_reason(F.col("j"), J.as_string(F.col("j.user_id")), J.as_string(F.col("j.item_id"))).alias("reject_reason"),
    )


def decode_behavior_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw behaviour messages into (typed events, rejects).

    A message is usable when its payload, without one leading byte-order mark
    and surrounding white space, is a JSON object whose ``user_id`` and
    ``item_id`` are JSON strings. ``stay_time`` must be a JSON integer; the
    payload timestamp is used when it is well-formed text, else the broker
    time, flagged by ``time_from_payload``.
    """
    decoded = _decoded(messages)
    events = decoded.where(F.col("reject_reason").isNull()).select(*TYPED_EVENT_COLUMNS)
    rejects = decoded.where(F.col("reject_reason").isNotNull()).select(
        "msg_offset", "broker_time", F.col("reject_reason").alias("reason"), "value"
    )
    return events, rejects


def usable_messages(messages: DataFrame) -> DataFrame:
    """The usable messages as events with the columns of the behaviour log; the broker time is the ingest time."""
    usable = _decoded(messages).where(F.col("reject_reason").isNull())
    return usable.withColumn("ingest_time", F.col("broker_time")).select(EVENT_COLUMNS)


def ingest_behavior_log(messages: DataFrame, events_path: str, quarantine_path: str) -> DataFrame:
    """Decode and write the typed events table and the quarantine; returns the written events.

    The events table is partitioned by event date so downstream jobs prune
    by day. Both writes overwrite, so a retried run replaces its own output.
    """
    events, rejects = decode_behavior_messages(messages)
    (events.withColumn("event_date", F.to_date("event_time"))
        .write.mode("overwrite").partitionBy("event_date").parquet(events_path))
    rejects.write.mode("overwrite").parquet(quarantine_path)
    spark = messages.sparkSession
    return spark.read.parquet(events_path).select(*TYPED_EVENT_COLUMNS)
