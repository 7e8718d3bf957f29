"""Hand-worked cases for windows, expiry, sequences, labels, hashing, codes, losses, AUC and merging."""

from __future__ import annotations

import datetime as dt

import pytest
from ripplerank.operators import encode, metrics

T0 = dt.datetime(2026, 5, 4, 0, 0, 0, tzinfo=dt.timezone.utc)
EVENT_SCHEMA = ("event_id long, user_id string, item_id string, behavior_type string, stay_time int, "
                "item_category string, event_time timestamp")


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def naive(seconds: float) -> dt.datetime:
    """Collected timestamps come back as naive datetimes in the session zone (UTC in tests)."""
    return at(seconds).replace(tzinfo=None)


def events(spark, rows):
    return spark.createDataFrame([(i, u, it, b, st, "c", at(t)) for i, u, it, b, t, st in rows], EVENT_SCHEMA)


def test_codes_in_byte_order(spark):
    ev = spark.createDataFrame([("user_2", "i", None), ("user_10", "i", None), ("user_1", "i", None)],
                               "user_id string, item_id string, item_category string")
    got = {r["value"]: r["code"] for r in encode.encode_categories(ev).where("kind = 'user'").collect()}
    assert got == {"user_1": 0, "user_10": 1, "user_2": 2}


def test_bpr_and_multitask_loss_examples(spark):
    import math

    assert round(sum(math.log1p(math.exp(n - p)) for p, n in [(2, 0), (0, 0)]) / 2, 6) == 0.410038
    df = spark.createDataFrame([(0, 0.0, 10.0, 2.0, 1, 12), (0, 0.0, 0.0, 5.0, 0, 0)],
                               "batch_id long, ctr_logit double, watch_pred double, cvr_logit double, label int, stay_time int")
    r = metrics.multitask_loss(df).first()
    assert (round(r["ctr_loss"], 6), round(r["watch_loss"], 6), round(r["cvr_loss"], 6), round(r["total_loss"], 6)) == \
        (0.693147, 2.0, 0.410038, 1.898166)


@pytest.mark.parametrize("labels_, expected", [([0, 0, 1, 1], 0.875), ([1, 1, 1, 1], 0.5)])
def test_auc_with_ties(spark, labels_, expected):
    df = spark.createDataFrame([(0, s, y) for s, y in zip([0.1, 0.4, 0.4, 0.8], labels_)],
                               "batch_id long, ctr_logit double, label int")
    assert metrics.batch_auc(df).first()["auc"] == expected


def test_fused_ranking_flips_with_weights(spark):
    import math

    def logit(p):
        return math.log(p / (1 - p))

    df = spark.createDataFrame([("x", logit(0.8), 0.0, logit(0.1)), ("y", logit(0.5), 0.0, logit(0.7))],
                               "item_id string, ctr_logit double, watch_pred double, cvr_logit double")
    s7 = {r["item_id"]: round(r["score"], 6) for r in metrics.fuse_scores(df, 0.7).collect()}
    s6 = {r["item_id"]: round(r["score"], 6) for r in metrics.fuse_scores(df, 0.6).collect()}
    assert s7 == {"x": 0.59, "y": 0.56} and s6 == {"x": 0.52, "y": 0.58}
