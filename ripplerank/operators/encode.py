"""Categorical vocabularies: dense sorted codes and stable hash buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplerank import config as C
from ripplerank.functions.hashing import bucket
from ripplerank.functions.numbering import number_sorted


def _vocabularies(events: DataFrame) -> DataFrame:
    """Distinct (kind, value) pairs: users, items and non-null categories."""
    kinds = F.array(
        F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("value")),
        F.struct(F.lit("item").alias("kind"), F.col("item_id").alias("value")),
        F.struct(F.lit("category").alias("kind"), F.col("item_category").alias("value")),
    )
    return events.select(F.inline(kinds)).where(F.col("value").isNotNull()).distinct()


def encode_categories(events: DataFrame) -> DataFrame:
    """Codes 0, 1, 2, ... per vocabulary in UTF-8 byte order of the value.

    All three are numbered in one sorted order, over ranges of equal size, so no single
    task orders a whole vocabulary; each kind's start is then taken off.
    """
    numbered = number_sorted(_vocabularies(events), ["kind", "value"])
    starts = numbered.groupBy("kind").agg(F.min("position").alias("start"))
    return numbered.join(starts, "kind").select("kind", "value", (F.col("position") - F.col("start")).cast("int").alias("code"))


def hash_features(events: DataFrame) -> DataFrame:
    """Hash bucket of every distinct user (1000), item (5000) and category (1000) value."""
    sizes = {"user": C.USER_BUCKETS, "item": C.ITEM_BUCKETS, "category": C.SNAPSHOT_CATEGORY_BUCKETS}
    n = F.when(F.col("kind") == "user", sizes["user"]).when(F.col("kind") == "item", sizes["item"]).otherwise(sizes["category"])
    return _vocabularies(events).select(
        "kind", "value", n.cast("int").alias("buckets"), bucket(F.col("value"), n).cast("int").alias("bucket")
    )
