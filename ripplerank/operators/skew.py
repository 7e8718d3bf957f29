"""Training-serving skew: do the counters logged in samples agree with those that the behaviour log gives?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplerank import config as C
from ripplerank.operators.asof import asof_lookup
from ripplerank.operators.features import item_expose_count_5m, user_click_count_1m


def sampled_exposures(samples: DataFrame, exposures: DataFrame, horizon_s: int = C.LABEL_HORIZON_S) -> DataFrame:
    """Samples with ``shown_at``, the time of the exposure they come from; samples without one are left out.

    A negative sample is dated at the end of the horizon, so its exposure is exactly ``horizon_s`` earlier. A positive
    one is dated at the engagement; its exposure is the latest within the horizon before it.
    """
    pair = F.struct("user_id", "item_id")
    times = exposures.select("user_id", "item_id", F.col("event_time").alias("shown_at")).distinct()
    earlier = F.col("sample_time") - F.expr(f"INTERVAL {horizon_s} SECONDS")
    negative = samples.where("label = 0").withColumn("shown_at", earlier).join(times, ["user_id", "item_id", "shown_at"], "left_semi")
    positive = asof_lookup(samples.where("label = 1").withColumn("pair", pair), times.select(pair.alias("pair"), "shown_at"),
                           "pair", "sample_time", "shown_at", [], horizon_s)
    found = positive.where(F.col("match").isNotNull()).withColumn("shown_at", F.col("match.time")).drop("pair", "match")
    return negative.unionByName(found)


def counter_skew(samples: DataFrame, events: DataFrame) -> DataFrame:
    """Per counter and hour of exposure: samples, how many agree with the log, and the mean difference (logged less recomputed).

    ``samples`` has ``user_id``, ``item_id``, ``label``, ``sample_time`` and the logged counters (null ones are not compared);
    ``events`` is the behaviour log of their day without copies.
    """
    shown = sampled_exposures(samples, events.where(F.col("behavior_type") == C.EXPOSE))
    clicks = asof_lookup(shown, user_click_count_1m(events), "user_id", "shown_at", "window_end", ["click_count"], C.USER_CLICK_TTL_S, out="uc")
    both = asof_lookup(clicks, item_expose_count_5m(events), "item_id", "shown_at", "window_end", ["expose_count"], C.ITEM_EXPOSE_TTL_S, out="ie")
    counter = lambda name, served: F.struct(F.lit(name).alias("feature"), F.col(name).alias("logged"), F.coalesce(served, F.lit(0)).alias("recomputed"))
    each = both.select(F.date_trunc("hour", "shown_at").alias("hour_start"), F.inline(F.array(
        counter("click_count_1m", "uc.click_count"), counter("expose_count_5m", "ie.expose_count"))))
    return each.where("logged is not null").groupBy("feature", "hour_start").agg(
        F.count("*").alias("samples"), F.count_if(F.col("logged") == F.col("recomputed")).alias("equal_samples"),
        F.avg(F.col("logged") - F.col("recomputed")).alias("mean_difference"))
