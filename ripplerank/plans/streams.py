"""Jobs that write tables or run checkpointed streams, each returning what it wrote, read back.

State, checkpoints and outputs go to a fresh folder under the session's
shared work folder (``spark.checkpoint.dir``), see ``config.work_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ripplerank import config as C
from ripplerank.plans.batch import counters
from ripplerank.sources import behavior
from ripplerank.sources.behavior import TYPED_EVENT_COLUMNS
from ripplerank.sources.sinks import write_feature_history
from ripplerank.sources.tables import read_table, table_path
from ripplerank.streaming import jobs


def ingest_behavior_log(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Decode the raw topic table into the typed events table plus a quarantine of rejects."""
    w = C.work_dir(spark, work)
    return behavior.ingest_behavior_log(read_table(spark, root, "behavior_messages"), f"{w}/events", f"{w}/quarantine")


def write_feature_store(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Windowed counters with expiry written to the date-partitioned history, read back."""
    w = C.work_dir(spark, work)
    hist = write_feature_history(counters(spark, root), f"{w}/feature_history")
    return hist.select("feature_type", "entity_id", "feature_ts", "feature_value", "expires_at")


def read_behavior_stream(spark: SparkSession, root: str, start: str = "earliest", work: str | None = None) -> DataFrame:
    """Raw messages delivered by a checkpointed stream from ``start`` (earliest or latest)."""
    w = C.work_dir(spark, work)
    stream = jobs.read_behavior_stream(spark, table_path(root, "behavior_messages"))
    if start == "latest":
        jobs.skip_to_latest(stream, f"{w}/checkpoint")
    jobs.capture_stream(stream, f"{w}/messages", f"{w}/checkpoint")
    return spark.read.schema(stream.schema).parquet(f"{w}/messages")


def stream_ingest_behavior(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Continuous ingestion of the raw topic into typed events, exactly once across restarts."""
    w = C.work_dir(spark, work)
    stream = jobs.read_behavior_stream(spark, table_path(root, "behavior_messages"))
    jobs.ingest_stream(stream, f"{w}/events", f"{w}/quarantine", f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/events").select(*TYPED_EVENT_COLUMNS)


def write_json_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Typed events published as JSON messages to a folder, read back from the sink."""
    w = C.work_dir(spark, work)
    events = jobs.read_events_stream(spark, table_path(root, "behavior_events"))
    jobs.publish_events_json(events, f"{w}/topic", f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/topic").select("event_id", "value")


def stream_sequence_history(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every state of each user's click list, written as clicks arrive on the raw topic."""
    from ripplerank.streaming import sequences

    w = C.work_dir(spark, work)
    stream = jobs.read_behavior_stream(spark, table_path(root, "behavior_messages"))
    sequences.write_list_history(stream, f"{w}/history/click_sequence", f"{w}/checkpoint/click_sequence")
    return spark.read.parquet(f"{w}/history/click_sequence").drop("batch_id")


def stream_feature_store_job(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The real-time feature job over the raw topic: both window counts and the click lists.

    Returns the history rows it has written. Counts have a ``feature_value``, click lists have ``item_ids``.
    """
    w = C.work_dir(spark, work)
    lists = stream_sequence_history(spark, root, w).select(
        F.lit("click_sequence").alias("feature_type"), F.col("user_id").alias("entity_id"), "feature_ts", "item_ids", "expires_at")
    stream = jobs.read_behavior_stream(spark, table_path(root, "behavior_messages"))
    jobs.feature_store_stream(stream, f"{w}/history", f"{w}/checkpoint")
    cols = ["feature_type", "entity_id", "feature_ts", "feature_value", "expires_at"]
    parts = [spark.read.parquet(f"{w}/history/{name}").select(*cols)
             for name in ("user_click_count_1m", "item_expose_count_5m")]
    return parts[0].unionByName(parts[1]).unionByName(lists, allowMissingColumns=True)


def stream_online_training(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Incremental training on the sample topic in batches of 50; returns the per-batch metrics."""
    from ripplerank.schemas import SAMPLE_MESSAGES
    from ripplerank.sources.sinks import stream_path
    from ripplerank.streaming import training

    w = C.work_dir(spark, work)
    stream = spark.readStream.schema(SAMPLE_MESSAGES).parquet(stream_path(table_path(root, "sample_messages")))
    training.train_stream(stream, f"{w}/model", f"{w}/trainer", f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/trainer/metrics").drop("micro_batch")


def stream_score_latest_model(spark: SparkSession, root: str, work: str | None = None, seed: int = 0) -> DataFrame:
    """Score streamed CF candidates of users with vectors using the newest published model version."""
    from ripplerank.operators import mmoe, ranking
    from ripplerank.operators.recall import cf_candidates
    from ripplerank.schemas import CF_LISTS
    from ripplerank.sources import samples as S
    from ripplerank.sources.sinks import stream_path
    from ripplerank.streaming import training

    w = C.work_dir(spark, work)
    ranking.publish_model(spark, f"{w}/model", mmoe.init_weights(seed))
    lists = spark.readStream.schema(CF_LISTS).parquet(stream_path(table_path(root, "cf_lists")))
    users = read_table(spark, root, "user_vectors").select("user_id")
    cands = cf_candidates(lists).join(users, "user_id", "left_semi")
    feats = cands.select(
        "user_id", "item_id", "cf_rank",
        F.lit(C.DEFAULT_USER_AGE).alias("user_age"), F.lit(C.DEFAULT_USER_GENDER).alias("user_gender"),
        F.lit(C.DEFAULT_USER_REGION).alias("user_region"), F.lit(0).alias("click_count_1m"),
        F.lit(0).alias("expose_count_5m"), F.lit(0.0).alias("avg_stay_time"),
        F.lit(None).cast("int").alias("item_category_id"))
    training.score_stream(S.model_inputs(feats), f"{w}/model", f"{w}/scores", f"{w}/checkpoint",
                          ["user_id", "item_id", "cf_rank"])
    return spark.read.parquet(f"{w}/scores").select(
        "user_id", "item_id", "cf_rank", "ctr", "watch_time", "cvr", "score", "model_version")


def read_sample_stream(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """The sample topic decoded by a checkpointed stream into typed samples, rejects quarantined."""
    from ripplerank.schemas import SAMPLE_MESSAGES
    from ripplerank.sources.samples import SAMPLE_COLUMNS
    from ripplerank.sources.sinks import stream_path

    w = C.work_dir(spark, work)
    stream = spark.readStream.schema(SAMPLE_MESSAGES).parquet(stream_path(table_path(root, "sample_messages")))
    jobs.decode_samples_stream(stream, f"{w}/samples", f"{w}/quarantine", f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/samples").select(*SAMPLE_COLUMNS)


def _annotated(spark: SparkSession, root: str, w: str, then=None) -> None:
    from ripplerank.streaming import arrival as live

    events = jobs.read_events_stream(spark, table_path(root, "behavior_events"))
    live.annotate_stream(events, f"{w}/arrivals", f"{w}/checkpoint/arrivals", then=then)


def stream_event_time(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each arriving event with the watermark it met and whether it was late, as a checkpointed stream."""
    w = C.work_dir(spark, work)
    _annotated(spark, root, w)
    return spark.read.parquet(f"{w}/arrivals/events").select("event_id", "event_time", "watermark", "is_late")


def stream_sliding_counts(spark: SparkSession, root: str, work: str | None = None, ended: bool = True) -> DataFrame:
    """Streaming click and exposure window counts, each window emitted once in append mode when closed.

    ``ended`` says that no more events will come, which closes the last windows
    for good. With False they stay open, and a later call with the same ``work``
    goes on counting.
    """
    from ripplerank.streaming import arrival as live

    w = C.work_dir(spark, work)
    _annotated(spark, root, w)
    if ended:
        top = spark.read.parquet(f"{w}/arrivals/events").agg(F.max(F.unix_micros("event_time"))).first()[0]
        live.append_closing_marker(spark, f"{w}/arrivals", top or 0)
    specs = [("user_click_count_1m", "user_id", C.CLICK, C.USER_CLICK_WINDOW_S, C.USER_CLICK_SLIDE_S),
             ("item_expose_count_5m", "item_id", C.EXPOSE, C.ITEM_EXPOSE_WINDOW_S, C.ITEM_EXPOSE_SLIDE_S)]
    parts = []
    for name, key, kind, size, slide in specs:
        counts = live.open_window_counts(live.read_annotated(spark, f"{w}/arrivals"), key, kind, size, slide)
        jobs.capture_stream(counts, f"{w}/windows/{name}", f"{w}/checkpoint/{name}")
        parts.append(spark.read.parquet(f"{w}/windows/{name}").where(F.col("entity_id") != live.CLOSING_ID)
                     .select(F.lit(name).alias("feature_type"), "entity_id", "window_start", "window_end",
                             "feature_value"))
    return parts[0].unionByName(parts[1])


def stream_label_join(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Exposure labels from the live labeller over the on-time events."""
    from ripplerank.streaming.labels import settle_samples

    w = C.work_dir(spark, work)
    _annotated(spark, root, w, then=lambda batch, batch_id: settle_samples(batch, batch_id, w))
    return spark.read.parquet(f"{w}/samples").drop("batch_id")


def stream_label_join_restart(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Exposure labels with the micro-batch that emits each, from a labeller that stops after every hour of arrivals.

    Each hour of the log is handed to the topic and labelled by a stream that starts from
    its checkpoint and stops again. An empty hand-over at the end emits what the last hour made final.
    """
    from ripplerank.streaming.labels import settle_before_batch

    w = C.work_dir(spark, work)
    log = read_table(spark, root, "behavior_events")
    # Cut into hours once; a hand-over then reads its own hour only.
    hour = F.floor(F.unix_seconds("ingest_time") / 3600)
    log.withColumn("hour", hour).write.mode("overwrite").partitionBy("hour").parquet(f"{w}/hours")
    hours = spark.read.schema(T.StructType([*log.schema, T.StructField("hour", T.LongType())])).parquet(f"{w}/hours")
    arrived = [r.hour for r in hours.select("hour").distinct().orderBy("hour").collect()]
    for h in [*arrived, None]:
        part = hours.where(F.col("hour") == F.lit(h).cast("bigint")).drop("hour")
        part.write.mode("append").parquet(f"{w}/topic")
        topic = spark.readStream.schema(log.schema).parquet(f"{w}/topic")
        jobs.run_batches(topic, lambda batch, batch_id: settle_before_batch(batch, batch_id, w), f"{w}/checkpoint")
    return spark.read.parquet(f"{w}/samples").withColumnRenamed("batch_id", "emit_batch")


def stream_click_sequence(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Current click lists kept by per-user streaming state over the on-time clicks."""
    from ripplerank.streaming import arrival as live
    from ripplerank.streaming import sequences

    w = C.work_dir(spark, work)
    _annotated(spark, root, w)
    on_time = live.read_annotated(spark, f"{w}/arrivals").where(~F.col("is_late"))
    sequences.write_current_lists(sequences.sequence_stream(on_time), f"{w}/lists", f"{w}/checkpoint/lists")
    top = spark.read.parquet(f"{w}/arrivals/events").agg(F.max(F.unix_micros("event_time"))).first()[0]
    return sequences.current_lists(spark, f"{w}/lists", F.timestamp_micros(F.lit(int(top or 0))))
