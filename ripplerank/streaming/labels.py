"""Live exposure labelling: the batch labeller over each micro-batch and what earlier ones left open.

The watermark is the largest event time seen, of any event, minus the allowed
disorder. An exposure whose outcome lies at or behind it is settled and
emitted. What can still matter afterwards, the open exposures and the
engagements from the watermark on, is written to a table under the micro-batch's
number and joins the next one. A micro-batch that runs again after a failure
starts from the same table and overwrites its own output, so each sample is
emitted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplerank import config as C
from ripplerank.operators import labels
from ripplerank.sources.tables import read_if_written

EVENT = "event_id long, user_id string, item_id string, behavior_type string, stay_time int, item_category string, event_time timestamp"
EVENT_COLUMNS = [c.split()[0] for c in EVENT.split(", ")]


def _without_settled(events: DataFrame, samples: str, batch_id: int) -> DataFrame:
    """Leave out exposures that share user, item and time with one whose sample is out already.

    That needs an event at exactly the watermark; the first outcome stands.
    """
    emitted = read_if_written(events.sparkSession, samples)
    if emitted is None:
        return events
    first = F.timestamp_micros(F.lit(events.agg(F.min(F.unix_micros("event_time"))).first()[0]).cast("bigint"))
    settled = emitted.where((F.col("batch_id") < batch_id) & (F.col("exposure_time") >= first)).select(
        "user_id", "item_id", F.col("exposure_time").alias("event_time"), F.lit(C.EXPOSE).alias("behavior_type"))
    return events.join(settled, ["user_id", "item_id", "event_time", "behavior_type"], "left_anti").select(events.columns)


def settle_samples(batch: DataFrame, batch_id: int, folder: str, delay_s: int = C.WATERMARK_DELAY_S,
                   horizon_s: int = C.LABEL_HORIZON_S) -> DataFrame:
    """Write the samples that a micro-batch settles to the table ``folder/samples`` and return them.

    ``batch`` holds events as ``arrival.annotate_stream`` hands them on. Late events are
    ignored, but every event moves the watermark. Open rows go to ``folder/pending``.
    """
    top = batch.agg(F.max(F.unix_micros(F.greatest("event_time", "max_before")))).first()[0]
    watermark = F.timestamp_micros(F.lit(None if top is None else top - delay_s * 1_000_000).cast("bigint"))
    on_time = batch.where(~F.col("is_late") & F.col("behavior_type").isin(C.EXPOSE, *C.ENGAGEMENT_TYPES)).select(EVENT_COLUMNS)
    return _settle(_without_settled(on_time, f"{folder}/samples", batch_id), batch_id, folder, watermark, horizon_s)


def settle_before_batch(batch: DataFrame, batch_id: int, folder: str, delay_s: int = C.WATERMARK_DELAY_S,
                        horizon_s: int = C.LABEL_HORIZON_S) -> DataFrame:
    """Like ``settle_samples``, with one watermark for the whole micro-batch: that of the events in earlier ones.

    ``batch`` holds events of the behaviour log; copies may be among them. Events behind the watermark are ignored,
    and samples come out in the first micro-batch whose watermark has passed their time. So nothing that
    arrives later can change them, and how events are cut into micro-batches is the only thing that the
    result depends on. The largest event time so far is kept in ``folder/clock``.
    """
    clock = F.unix_micros("event_time").alias("top")
    earlier = read_if_written(batch.sparkSession, f"{folder}/clock/batch_id={batch_id - 1}", "top long")
    top = earlier and earlier.first().top
    tops = batch.select(clock) if earlier is None else batch.select(clock).union(earlier)
    tops.agg(F.max("top").alias("top")).write.mode("overwrite").parquet(f"{folder}/clock/batch_id={batch_id}")
    micros = None if top is None else top - delay_s * 1_000_000
    watermark = F.timestamp_micros(F.lit(micros).cast("bigint"))
    on_time = F.coalesce(F.col("event_time") >= watermark, F.lit(micros is None))
    events = batch.where(on_time & F.col("behavior_type").isin(C.EXPOSE, *C.ENGAGEMENT_TYPES)).select(EVENT_COLUMNS)
    just_before = F.timestamp_micros(F.lit(None if micros is None else micros - 1).cast("bigint"))
    return _settle(events, batch_id, folder, just_before, horizon_s)


def _settle(events: DataFrame, batch_id: int, folder: str, until: Column, horizon_s: int) -> DataFrame:
    """Write the samples with an outcome up to ``until``, from new events and open rows, and what stays open."""
    spark, samples, pending = events.sparkSession, f"{folder}/samples", f"{folder}/pending"
    engaged = F.col("behavior_type").isin(*C.ENGAGEMENT_TYPES)
    if batch_id:
        events = events.unionByName(spark.read.schema(EVENT).parquet(f"{pending}/batch_id={batch_id - 1}"))
    outcomes = labels.with_outcome(labels.matched_exposures(events, horizon_s), until, horizon_s).persist()
    settled = labels.training_samples(outcomes.where("label IS NOT NULL"))
    settled.write.mode("overwrite").parquet(f"{samples}/batch_id={batch_id}")
    still_open = outcomes.where("label IS NULL").select(
        F.col("exposure_event_id").alias("event_id"), "user_id", "item_id", F.lit(C.EXPOSE).alias("behavior_type"),
        F.lit(None).cast("int").alias("stay_time"), "item_category", F.col("exposure_time").alias("event_time"))
    ahead = events.where(engaged & F.coalesce(F.col("event_time") >= until, F.lit(True)))
    still_open.unionByName(ahead).write.mode("overwrite").parquet(f"{pending}/batch_id={batch_id}")
    outcomes.unpersist()
    return spark.read.schema(settled.schema).parquet(f"{samples}/batch_id={batch_id}")
