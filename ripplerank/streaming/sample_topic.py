"""Live labelling in the order of arrival: engagements settle the exposures that wait, and the broker's clock expires them.

Waiting exposures are a table written under each micro-batch's number; the next
one reads it. A micro-batch that runs again starts from the same
table and overwrites its own samples, so each sample is sent once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripplerank import config as C
from ripplerank.functions import jsonfields as J
from ripplerank.functions.hashing import bucket
from ripplerank.functions.timeparse import format_micros_utc
from ripplerank.operators.asof import asof_lookup
from ripplerank.operators.features import item_expose_count_5m, user_click_count_1m
from ripplerank.sources.tables import read_if_written

ARRIVAL = ("msg_offset long, arrived timestamp, user_id string, item_id string, behavior_type string, stay_time int, "
           "item_category string, shown string")
FEATURES = ["user_age", "user_gender", "user_region", "click_count_1m", "expose_count_5m", "avg_stay_time", "item_category_id"]
MESSAGE = ("exposure_offset long, user_id string, item_id string, label int, behavior_type string, stay_time int, timestamp string, "
           "features struct<user_age:int, user_gender:int, user_region:int, click_count_1m:long, expose_count_5m:long, avg_stay_time:double, item_category_id:int>")


def arrivals(messages: DataFrame) -> DataFrame:
    """Exposures with a timestamp, and engagements, as rows of ``ARRIVAL``; ``shown`` is the payload's timestamp as it stands."""
    fields = ["user_id", "item_id", "behavior_type", "stay_time", "item_category", "timestamp"]
    j = messages.select("msg_offset", F.col("broker_time").alias("arrived"), J.parse_object(J.clean_text(F.col("value")), fields).alias("j"))
    text = lambda name: J.as_string(F.col(f"j.{name}")).alias(name)
    shown = F.when(J.kind(F.col("j.timestamp")) != "VOID", F.to_json(F.struct("j.timestamp")))
    rows = j.select("msg_offset", "arrived", text("user_id"), text("item_id"), text("behavior_type"), J.as_int(F.col("j.stay_time"), "int").alias("stay_time"),
                    text("item_category"), shown.alias("shown")).where("user_id is not null and item_id is not null")
    return rows.where(((F.col("behavior_type") == C.EXPOSE) & F.col("shown").isNotNull()) | F.col("behavior_type").isin(*C.ENGAGEMENT_TYPES))


def settle(rows: DataFrame, horizon_s: int = C.LABEL_HORIZON_S) -> DataFrame:
    """Every exposure with what happens to it first: ``label`` 1, 0 (at ``sample_time``), or null if an equal one replaces it.

    What happens is the next engagement with the item, or the next exposure that is equal in user, item
    and timestamp, less than ``horizon_s`` after it arrived; otherwise it expires.
    """
    exposed = F.col("behavior_type") == C.EXPOSE
    event = F.struct("arrived", "msg_offset", "behavior_type", "stay_time")
    newest_first = [F.desc("arrived"), F.desc("msg_offset")]
    later = Window.partitionBy("user_id", "item_id").orderBy(*newest_first).rowsBetween(Window.unboundedPreceding, -1)
    equal = Window.partitionBy("user_id", "item_id", "behavior_type", "shown").orderBy(*newest_first)
    first = F.least(F.last(F.when(~exposed, event), ignorenulls=True).over(later), F.when(exposed, F.lag(event).over(equal)))
    deadline = F.col("arrived") + F.expr(f"INTERVAL {horizon_s} SECONDS")
    in_time = F.coalesce(F.col("first.arrived") < deadline, F.lit(False))
    return rows.withColumn("first", first).where(exposed).select(
        "*", deadline.alias("deadline"), F.when(~in_time, 0).when(F.col("first.behavior_type") != C.EXPOSE, 1).alias("label"),
        F.when(in_time, F.col("first.arrived")).otherwise(deadline).alias("sample_time"))


def with_features(samples: DataFrame, seen: DataFrame, user_profiles: DataFrame, item_catalog: DataFrame) -> DataFrame:
    """Samples with the features at the exposure's arrival; the counters are those of windows that had ended by then."""
    events = seen.select("user_id", "item_id", "behavior_type", F.col("arrived").alias("event_time"), F.col("msg_offset").alias("event_id"))
    clicks = asof_lookup(samples, user_click_count_1m(events), "user_id", "arrived", "window_end", ["click_count"], C.USER_CLICK_TTL_S, out="uc")
    both = asof_lookup(clicks, item_expose_count_5m(events), "item_id", "arrived", "window_end", ["expose_count"], C.ITEM_EXPOSE_TTL_S, out="ie")
    users = user_profiles.select("user_id", "user_age", "user_gender", "user_region")
    items = item_catalog.select("item_id", "avg_stay_time")
    defaults = {"user_age": C.DEFAULT_USER_AGE, "user_gender": C.DEFAULT_USER_GENDER, "user_region": C.DEFAULT_USER_REGION, "avg_stay_time": 0.0}
    return both.join(users, "user_id", "left").join(items, "item_id", "left").fillna(defaults).withColumns({
        "click_count_1m": F.coalesce("uc.click_count", F.lit(0)).cast("long"), "expose_count_5m": F.coalesce("ie.expose_count", F.lit(0)).cast("long"),
        "item_category_id": bucket(F.coalesce("item_category", F.lit(C.UNKNOWN_CATEGORY)), C.SNAPSHOT_CATEGORY_BUCKETS).cast("int")})


def publish_samples(messages: DataFrame, folder: str, user_profiles: DataFrame, item_catalog: DataFrame, trigger: dict | None = None) -> None:
    """Label the raw behaviour topic as it arrives and append each sample as JSON to ``folder/sample_topic``."""
    reach = F.expr(f"INTERVAL {C.ITEM_EXPOSE_WINDOW_S + C.ITEM_EXPOSE_TTL_S} SECONDS")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, f"batch_id={batch_id}"
        arrivals(batch).write.mode("overwrite").parquet(f"{folder}/arrivals/{own}")
        batch.agg(F.max("broker_time").alias("clock")).write.mode("overwrite").parquet(f"{folder}/clock/{own}")
        clock = spark.read.parquet(f"{folder}/clock").where(F.col("batch_id") <= batch_id).agg(F.max(F.unix_micros("clock"))).first()[0]
        now = F.timestamp_micros(F.lit(clock).cast("long"))
        rows = spark.read.schema(ARRIVAL).parquet(f"{folder}/arrivals/{own}")
        waiting = read_if_written(spark, f"{folder}/waiting/batch_id={batch_id - 1}", ARRIVAL)
        settled = settle(rows if waiting is None else rows.unionByName(waiting)).persist()
        undecided = (F.col("label") == 0) & (F.col("deadline") > now)
        settled.where(undecided).select(rows.columns).write.mode("overwrite").parquet(f"{folder}/waiting/{own}")
        samples = settled.where(F.col("label").isNotNull() & ~undecided)
        first = F.timestamp_micros(F.lit(samples.agg(F.min(F.unix_micros("arrived"))).first()[0]).cast("long"))
        seen = spark.read.schema(f"{ARRIVAL}, batch_id long").parquet(f"{folder}/arrivals").where(
            (F.col("batch_id") <= batch_id) & (F.col("arrived") >= first - reach))
        engaged = F.col("label") == 1
        body = F.struct(
            F.col("msg_offset").alias("exposure_offset"), "user_id", "item_id", "label",
            F.when(engaged, F.col("first.behavior_type")).otherwise(C.EXPOSE).alias("behavior_type"),
            F.when(engaged, F.coalesce("first.stay_time", F.lit(0))).otherwise(0).alias("stay_time"),
            format_micros_utc(F.col("sample_time")).alias("timestamp"), F.struct(*FEATURES).alias("features"))
        with_features(samples, seen, user_profiles, item_catalog).select(F.to_json(body).alias("value")).write.mode("overwrite").parquet(
            f"{folder}/sample_topic/{own}")
        settled.unpersist()

    q = messages.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
    q.trigger(**(trigger or {"availableNow": True})).start().awaitTermination()


def read_samples(topic: DataFrame) -> DataFrame:
    """The messages of the sample topic as columns."""
    m = topic.select(F.from_json("value", MESSAGE).alias("m")).select("m.*")
    return m.select("exposure_offset", "user_id", "item_id", "label", "behavior_type", "stay_time",
                    F.to_timestamp(F.concat("timestamp", F.lit("Z"))).alias("sample_time"), "features.*")
