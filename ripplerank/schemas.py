"""Declared schemas of the input tables and the typed records the jobs emit.

Nothing is inferred: every read applies one of these.
"""

from pyspark.sql import types as T

BEHAVIOR_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("user_id", T.StringType(), False),
    T.StructField("item_id", T.StringType(), False),
    T.StructField("behavior_type", T.StringType()),
    T.StructField("stay_time", T.IntegerType()),
    T.StructField("item_category", T.StringType()),
    T.StructField("event_time", T.TimestampType(), False),
    T.StructField("ingest_time", T.TimestampType(), False),
])

BEHAVIOR_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("topic_partition", T.IntegerType(), False),
    T.StructField("broker_time", T.TimestampType(), False),
    T.StructField("value", T.StringType(), False),
])

SAMPLE_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("broker_time", T.TimestampType(), False),
    T.StructField("value", T.StringType(), False),
])

USER_PROFILES = T.StructType([
    T.StructField("user_id", T.StringType(), False),
    T.StructField("user_age", T.IntegerType()),
    T.StructField("user_gender", T.IntegerType()),
    T.StructField("user_region", T.IntegerType()),
    T.StructField("dense_features", T.ArrayType(T.FloatType())),
    T.StructField("updated_at", T.TimestampType(), False),
])

USER_VECTORS = T.StructType([
    T.StructField("user_id", T.StringType(), False),
    T.StructField("embedding", T.ArrayType(T.FloatType()), False),
    T.StructField("computed_at", T.TimestampType(), False),
])

CF_LISTS = T.StructType([
    T.StructField("user_id", T.StringType(), False),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("computed_at", T.TimestampType(), False),
])

STORE_DUMP = T.StructType([
    T.StructField("store_key", T.StringType(), False),
    T.StructField("store_value", T.StringType(), False),
])

ITEM_CATALOG = T.StructType([
    T.StructField("item_id", T.StringType(), False),
    T.StructField("category", T.StringType()),
    T.StructField("attributes", T.ArrayType(T.FloatType())),
    T.StructField("avg_stay_time", T.DoubleType()),
    T.StructField("created_at", T.TimestampType(), False),
])

ITEM_VECTORS = T.StructType([
    T.StructField("item_id", T.LongType(), False),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("upsert_batch", T.IntegerType(), False),
    T.StructField("written_at", T.TimestampType(), False),
])

TABLES = {
    "behavior_events": BEHAVIOR_EVENTS,
    "previous_day_events": BEHAVIOR_EVENTS,
    "next_day_events": BEHAVIOR_EVENTS,
    "behavior_messages": BEHAVIOR_MESSAGES,
    "sample_messages": SAMPLE_MESSAGES,
    "user_profiles": USER_PROFILES,
    "user_vectors": USER_VECTORS,
    "cf_lists": CF_LISTS,
    "store_dump": STORE_DUMP,
    "item_catalog": ITEM_CATALOG,
    "item_vectors": ITEM_VECTORS,
}

FEATURE_RECORD = T.StructType([
    T.StructField("feature_type", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("feature_value", T.LongType()),
    T.StructField("feature_ts", T.TimestampType()),
])
