"""What a continuously running job holds once it has consumed a bounded log in arrival order.

These are the batch equivalents of the streaming jobs: they replay the log
with per-event watermarks (see ``operators.arrival``) and return the final
state the stream emits, so a backfill or an audit gives exactly the rows a
live run writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplerank import config as C
from ripplerank.operators import arrival, features, labels


def event_time_marks(events: DataFrame, delay_s: int = C.WATERMARK_DELAY_S) -> DataFrame:
    """event_id, event_time, the watermark it met (null for the first arrival), is_late."""
    return arrival.with_arrival_watermark(events, delay_s).select("event_id", "event_time", "watermark", "is_late")


def sliding_counts(events: DataFrame, delay_s: int = C.WATERMARK_DELAY_S) -> DataFrame:
    """Final user-click and item-exposure window counts, each window counted as a stream would."""
    marked = arrival.with_arrival_watermark(events, delay_s)
    clicks = arrival.windows_open_at_arrival(
        marked.where(F.col("behavior_type") == C.CLICK), "user_id",
        C.USER_CLICK_WINDOW_S, C.USER_CLICK_SLIDE_S, "feature_value")
    exposes = arrival.windows_open_at_arrival(
        marked.where(F.col("behavior_type") == C.EXPOSE), "item_id",
        C.ITEM_EXPOSE_WINDOW_S, C.ITEM_EXPOSE_SLIDE_S, "feature_value")
    return clicks.select(
        F.lit(features.USER_CLICK_COUNT).alias("feature_type"), F.col("user_id").alias("entity_id"),
        "window_start", "window_end", "feature_value",
    ).unionByName(exposes.select(
        F.lit(features.ITEM_EXPOSE_COUNT).alias("feature_type"), F.col("item_id").alias("entity_id"),
        "window_start", "window_end", "feature_value",
    ))


def _final_instant(marked: DataFrame, minus_s: int = 0):
    """Largest event time seen (minus ``minus_s``) as a timestamp literal; one scalar aggregate."""
    us = marked.agg(F.max(F.unix_micros("event_time"))).first()[0]
    if us is None:
        return None
    return F.timestamp_micros(F.lit(int(us) - minus_s * 1_000_000))


def click_sequences(events: DataFrame, delay_s: int = C.WATERMARK_DELAY_S) -> DataFrame:
    """Current click lists after the log ends: late clicks ignored, as_of = largest event time seen."""
    marked = arrival.with_arrival_watermark(events, delay_s)
    as_of = _final_instant(marked)
    on_time = marked.where(~F.col("is_late"))
    return features.user_click_sequence(on_time, as_of if as_of is not None else C.DEFAULT_AS_OF)


def label_join(events: DataFrame, delay_s: int = C.WATERMARK_DELAY_S,
               horizon_s: int = C.LABEL_HORIZON_S) -> DataFrame:
    """Samples a streaming labeller has emitted when the log ends; as_of is the final watermark."""
    marked = arrival.with_arrival_watermark(events, delay_s)
    as_of = _final_instant(marked, delay_s)
    on_time = marked.where(~F.col("is_late"))
    return labels.training_samples(labels.label_exposures(on_time, as_of if as_of is not None else C.DEFAULT_AS_OF,
                                                          horizon_s))
