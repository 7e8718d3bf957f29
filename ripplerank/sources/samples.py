"""The labelled training-sample topic: decoding, validation and the model-input view.

A message is a valid sample when its payload is a JSON object with string
``user_id`` and ``item_id`` and a ``label`` that is the JSON integer 0 or 1.
Retried payloads under new offsets stay separate samples, as the trainer
sees them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplerank import config as C
from ripplerank.functions import jsonfields as J
from ripplerank.functions.timeparse import parse_iso_utc

_FIELDS = ["user_id", "item_id", "label", "features", "timestamp", "behavior_type", "stay_time"]
INT_FEATURES = {
    "user_age": "int", "user_gender": "int", "user_region": "int",
    "click_count_1m": "bigint", "expose_count_5m": "bigint", "item_category_id": "int",
}
FEATURE_DEFAULTS = {
    "user_age": C.DEFAULT_USER_AGE, "user_gender": C.DEFAULT_USER_GENDER, "user_region": C.DEFAULT_USER_REGION,
    "click_count_1m": 0, "expose_count_5m": 0, "avg_stay_time": 0.0,
}
CONTINUOUS = ["user_age", "user_gender", "user_region", "click_count_1m", "expose_count_5m", "avg_stay_time"]

SAMPLE_COLUMNS = [
    "msg_offset", "user_id", "item_id", "label", "user_age", "user_gender", "user_region",
    "click_count_1m", "expose_count_5m", "avg_stay_time", "item_category_id",
    "behavior_type", "stay_time", "sample_time",
]


def _decoded(messages: DataFrame, finite: bool = False) -> DataFrame:
    j = J.parse_object(F.col("value"), _FIELDS, finite)
    parsed = messages.select("msg_offset", "broker_time", "value", j.alias("j"))
    feats = F.col("j.features")
    label = J.as_int(F.col("j.label"))
    user_id = J.as_string(F.col("j.user_id"))
    item_id = J.as_string(F.col("j.item_id"))
    reason = (
        F.when(~J.is_object(F.col("j")), F.lit("not a JSON object"))
        .when(user_id.isNull(), F.lit("user_id missing or not a string"))
        .when(item_id.isNull(), F.lit("item_id missing or not a string"))
        .when(label.isNull() | ~label.isin(0, 1), F.lit("label is not the integer 0 or 1"))
    )
    cols = [
        F.col("msg_offset"), F.col("broker_time"), F.col("value"),
        user_id.alias("user_id"), item_id.alias("item_id"), label.cast("int").alias("label"),
    ]
    for name, typ in INT_FEATURES.items():
        cols.append(J.as_int(J.field(feats, name), typ).alias(name))
    cols.append(J.as_finite_number(J.field(feats, "avg_stay_time")).alias("avg_stay_time"))
    cols += [
        J.as_string(F.col("j.behavior_type")).alias("behavior_type"),
        J.as_int(F.col("j.stay_time"), "int").alias("stay_time"),
        parse_iso_utc(J.as_string(F.col("j.timestamp"))).alias("sample_time"),
        reason.alias("reject_reason"),
    ]
    return parsed.select(*cols)


def decode_sample_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sample messages into (typed samples, rejects). Features are null when not typed right."""
    d = _decoded(messages)
    samples = d.where(F.col("reject_reason").isNull()).select(*SAMPLE_COLUMNS)
    rejects = d.where(F.col("reject_reason").isNotNull()).select(
        "msg_offset", "broker_time", F.col("reject_reason").alias("reason"), "value"
    )
    return samples, rejects


def distinct_samples(messages: DataFrame) -> DataFrame:
    """Typed samples of strict JSON messages with a sample time; of those sent again, the first."""
    d = _decoded(messages, finite=True).where("reject_reason is null and sample_time is not null").select(*SAMPLE_COLUMNS)
    key = ["user_id", "item_id", "label", "sample_time"]
    return d.groupBy(*key).agg(F.min_by(F.struct(*[c for c in SAMPLE_COLUMNS if c not in key]), "msg_offset").alias("s")).select(*key, "s.*")


def valid_samples(messages: DataFrame) -> DataFrame:
    """Typed samples with the serving defaults filled in, in the trainer's column set."""
    samples, _ = decode_sample_messages(messages)
    filled = [F.coalesce(F.col(k), F.lit(v)).alias(k) for k, v in FEATURE_DEFAULTS.items()]
    return samples.select(
        "msg_offset", "user_id", "item_id", "label", *filled, "item_category_id",
        "behavior_type", "stay_time", "sample_time",
    )


def model_inputs(samples: DataFrame) -> DataFrame:
    """The ranker's three discrete and six continuous inputs, shared by training and scoring.

    discrete = [bucket(user_id, 1000), bucket(item_id, 5000), category], where
    category is ``item_category_id mod 8`` when present, else the bucket of
    ``unknown``. continuous = age, gender, region, clicks, exposures, stay.
    """
    from ripplerank.functions.hashing import bucket

    category = F.coalesce(
        F.pmod(F.col("item_category_id").cast("bigint"), F.lit(C.CATEGORY_BUCKETS)),
        bucket(F.lit(C.UNKNOWN_CATEGORY), C.CATEGORY_BUCKETS),
    )
    return samples.withColumns({
        "discrete": F.array(
            bucket("user_id", C.USER_BUCKETS), bucket("item_id", C.ITEM_BUCKETS), category,
        ).cast("array<bigint>"),
        "continuous": F.array(*[F.col(c).cast("double") for c in CONTINUOUS]),
    })


def stay_or_zero(col: str = "stay_time") -> Column:
    return F.coalesce(F.col(col), F.lit(0))
