"""Defaults shared by the jobs, and the shared work folder for state."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Time horizons, in seconds.
USER_CLICK_WINDOW_S = 60
USER_CLICK_SLIDE_S = 10
USER_CLICK_TTL_S = 120
ITEM_EXPOSE_WINDOW_S = 300
ITEM_EXPOSE_SLIDE_S = 30
ITEM_EXPOSE_TTL_S = 600
CLICK_SEQUENCE_TTL_S = 3600
CLICK_SEQUENCE_LENGTH = 10
LABEL_HORIZON_S = 300
WATERMARK_DELAY_S = 5

# Point in time the batch jobs evaluate "now" at, unless told otherwise.
DEFAULT_AS_OF = "2026-05-05 00:00:00"

# Behaviour types that route to each stream.
CLICK = "click"
EXPOSE = "expose"
ENGAGEMENT_TYPES = ("click", "like", "finish")

# Serving defaults for unknown users and items.
DEFAULT_USER_AGE = 25
DEFAULT_USER_GENDER = 0
DEFAULT_USER_REGION = 1

# Hash bucket counts of the ranker's id inputs.
USER_BUCKETS = 1000
ITEM_BUCKETS = 5000
CATEGORY_BUCKETS = 8
SNAPSHOT_CATEGORY_BUCKETS = 1000
UNKNOWN_CATEGORY = "unknown"

# Online training.
BATCH_SIZE = 50
PUBLISH_EVERY_BATCHES = 10
METRIC_WINDOW_BATCHES = 100
BUFFER_SIZE = 1000

# Vector search.
EMBEDDING_DIM = 128
VECTOR_TOP_K = 500
HYBRID_TOP_K = 100
RANK_TOP_K = 50
CF_NEIGHBOURS = 100
CF_LIST_LENGTH = 200
SCORE_WEIGHT_CTR = 0.7


def shared_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``, a folder that all executors share.

    A local session without the setting gets a temporary folder; a cluster
    without it is an error, because executors do not share local disks.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="ripplerank-")
        spark.conf.set("spark.checkpoint.dir", base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Folder for a job's checkpoints and tables.

    ``explicit`` is used as it is, so a job called again with it continues from
    its last state; otherwise each call gets a new folder in the shared one.
    """
    return explicit.rstrip("/") if explicit else f"{shared_dir(spark)}/ripplerank-{uuid.uuid4().hex[:12]}"
