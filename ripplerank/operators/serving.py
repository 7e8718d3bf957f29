"""The records that serving looks up: building them, and finding out who would get defaults instead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplerank import config as C
from ripplerank.functions import jsonfields as J
from ripplerank.operators.features import sliding_counts
from ripplerank.operators.lookups import with_item_features, with_user_features
from ripplerank.sources.store import ITEM_PREFIX, USER_PREFIX

USER_RECORD = "user_age int, user_gender int, user_region int, click_count_1m long"
ITEM_RECORD = "click_count_1m long, expose_count_5m long, avg_stay_time double"


def _served_count(events: DataFrame, key: str, kind: str, window: tuple[int, int, int], as_of: Column, name: str) -> DataFrame:
    """Each key's count in the newest window that had ended by ``as_of``, while its time to live lasts."""
    size_s, slide_s, ttl_s = window
    counts = sliding_counts(events.where(F.col("behavior_type") == kind), key, size_s, slide_s, "n")
    live = (F.col("window_end") <= as_of) & (F.col("window_end") + F.expr(f"INTERVAL {ttl_s} SECONDS") > as_of)
    return counts.where(live).groupBy(key).agg(F.max_by("n", "window_end").alias(name))


def user_records(users: DataFrame, user_profiles: DataFrame, recent: DataFrame, as_of: Column) -> DataFrame:
    """What serving knows about each of the ``users``: attributes with defaults, and recent clicks."""
    clicks = _served_count(recent, "user_id", C.CLICK, (C.USER_CLICK_WINDOW_S, C.USER_CLICK_SLIDE_S, C.USER_CLICK_TTL_S), as_of, "click_count_1m")
    return with_user_features(users, user_profiles).join(clicks, "user_id", "left").fillna({"click_count_1m": 0})


def item_records(items: DataFrame, item_catalog: DataFrame, recent: DataFrame, as_of: Column) -> DataFrame:
    """What serving knows about each of the ``items``: recent clicks and exposures, and how long users stay."""
    clicks = _served_count(recent, "item_id", C.CLICK, (C.USER_CLICK_WINDOW_S, C.USER_CLICK_SLIDE_S, C.USER_CLICK_TTL_S), as_of, "click_count_1m")
    exposes = _served_count(recent, "item_id", C.EXPOSE, (C.ITEM_EXPOSE_WINDOW_S, C.ITEM_EXPOSE_SLIDE_S, C.ITEM_EXPOSE_TTL_S), as_of, "expose_count_5m")
    stored = item_catalog.select("item_id", "avg_stay_time").join(clicks, "item_id", "full").join(exposes, "item_id", "full")
    return with_item_features(items, stored)


def write_records(records: DataFrame, key: str, prefix: str, schema: str, path: str) -> DataFrame:
    """Write each record as JSON under its store key; returns them read back, one row for each feature."""
    names = [c.split()[0] for c in schema.split(", ")]
    records.select(F.concat(F.lit(prefix), key).alias("store_key"), F.to_json(F.struct(*names)).alias("store_value")).write.mode("overwrite").parquet(path)
    written = records.sparkSession.read.parquet(path).select(
        F.substring("store_key", len(prefix) + 1, 1 << 30).alias("entity_id"), F.from_json("store_value", schema).alias("r"))
    features = [F.struct(F.lit(n).alias("feature"), F.col(f"r.{n}").cast("double").alias("value")) for n in names]
    return written.select(F.lit(key.removesuffix("_id")).alias("side"), "entity_id", F.inline(F.array(*features)))


def _states(events: DataFrame, dump: DataFrame, side: str, prefix: str, integers: list[str], numbers: list[str]) -> DataFrame:
    active = events.groupBy(F.concat(F.lit(prefix), f"{side}_id").alias("store_key")).agg(F.count("*").alias("n"))
    record = J.parse_object(F.col("store_value"), integers + numbers)
    usable = [J.as_int(F.col(f"r.{f}")) for f in integers] + [J.as_number(F.col(f"r.{f}")) for f in numbers]
    whole = F.lit(True)
    for value in usable:
        whole = whole & value.isNotNull()
    stored = dump.where(F.col("store_key").startswith(prefix)).select("store_key", record.alias("r")).select(
        "store_key", F.when(~J.is_object(F.col("r")), "unreadable").when(whole, "complete").otherwise("incomplete").alias("state"))
    return active.join(stored, "store_key", "left").groupBy(F.lit(side).alias("side"), F.coalesce("state", F.lit("missing")).alias("state")).agg(
        F.count("*").alias("entities"), F.sum("n").alias("events"))


def default_report(events: DataFrame, dump: DataFrame) -> DataFrame:
    """Active users and items, and their events, by the state of their stored record.

    ``missing``, ``unreadable`` (no JSON object) and ``incomplete`` (a field is absent or of another type) ones
    are served defaults. ``events`` has one row for each event.
    """
    users = _states(events, dump, "user", USER_PREFIX, ["user_age", "user_gender", "user_region"], [])
    return users.unionByName(_states(events, dump, "item", ITEM_PREFIX, ["click_count_1m", "expose_count_5m"], ["avg_stay_time"]))
