"""Training-loop bookkeeping as table jobs: labels, batches, losses, AUC and rolling means.

The losses and AUC are computed from model outputs held in columns
(``ctr_logit``, ``watch_pred``, ``cvr_logit``), so they apply to any scorer;
``stand_in_outputs`` gives a fixed linear scorer for monitoring the sample
stream itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplerank import config as C
from ripplerank.functions.numbering import number_rows, numeric_bucket


def multitask_labels(samples: DataFrame) -> DataFrame:
    """Click, watch-time and conversion labels; the ESMM click label equals the click label."""
    stay = F.coalesce(F.col("stay_time"), F.lit(0))
    pos = F.col("label") == 1
    return samples.select(
        "msg_offset", "user_id", "item_id",
        F.col("label").cast("int").alias("ctr_label"),
        F.when(pos, stay).otherwise(0).cast("double").alias("watch_label"),
        F.when(pos & (stay > 10), 1).otherwise(0).cast("int").alias("cvr_label"),
        F.col("label").cast("int").alias("click_label"),
    )


def assign_minibatches(samples: DataFrame, size: int = C.BATCH_SIZE, order_col: str = "msg_offset",
                       bucket_width: int = 1_000_000, keep_tail: bool = False) -> DataFrame:
    """0-based ``position`` in ``order_col`` order and ``batch_id = position div size``.

    Rows of an incomplete last batch are held back until more samples arrive,
    unless ``keep_tail`` says that there are no more.
    """
    numbered = number_rows(samples, [F.col(order_col)], numeric_bucket(F.col(order_col), bucket_width),
                           total="_total")
    full = (F.col("_total") / F.lit(size)).cast("bigint") * F.lit(size)
    return numbered.where(F.lit(keep_tail) | (F.col("position") < full)).withColumn(
        "batch_id", (F.col("position") / F.lit(size)).cast("bigint")).drop("_total")


def stand_in_outputs(samples: DataFrame) -> DataFrame:
    """A fixed linear scorer: ctr 0.5 clicks - 0.2 exposures, watch = average stay, cvr 0.05 (age - 40)."""
    return samples.withColumns({
        "ctr_logit": 0.5 * F.col("click_count_1m").cast("double") - 0.2 * F.col("expose_count_5m").cast("double"),
        "watch_pred": F.col("avg_stay_time").cast("double"),
        "cvr_logit": 0.05 * (F.col("user_age").cast("double") - 40.0),
    })


def softplus(t: Column) -> Column:
    return F.greatest(t, F.lit(0.0)) + F.log1p(F.exp(-F.abs(t)))


def bce_with_logits(t: Column, y: Column) -> Column:
    return softplus(t) - t * y


def loss_terms(scored: DataFrame) -> DataFrame:
    """Per-row loss terms of the three heads (conversion only counts engaged rows)."""
    y = F.col("label").cast("double")
    stay = F.coalesce(F.col("stay_time"), F.lit(0)).cast("double")
    cvr_y = F.when(stay > 10, 1.0).otherwise(0.0) * y
    return scored.withColumns({
        "ctr_term": bce_with_logits(F.col("ctr_logit"), y),
        "watch_term": F.pow(F.col("watch_pred") - stay, 2),
        "cvr_term": bce_with_logits(F.col("cvr_logit") * y, cvr_y),
    })


def multitask_loss(batched: DataFrame) -> DataFrame:
    """Per batch: mean click BCE, mean squared watch error, mean conversion BCE and the weighted total."""
    agg = loss_terms(batched).groupBy("batch_id").agg(
        F.avg("ctr_term").alias("ctr_loss"), F.avg("watch_term").alias("watch_loss"), F.avg("cvr_term").alias("cvr_loss"))
    return agg.withColumn("total_loss", F.col("ctr_loss") + 0.5 * F.col("watch_loss") + 0.5 * F.col("cvr_loss"))


def batch_auc(batched: DataFrame, score: str = "ctr_logit", label: str = "label") -> DataFrame:
    """ROC AUC per batch: share of (positive, negative) pairs ranked right, ties count one half.

    Rows are first counted per (batch, score); a running sum of negatives
    over scores then credits every positive, so no pairs are formed. A batch
    with one class gets 0.5.
    """
    per_score = batched.groupBy("batch_id", F.col(score).alias("s")).agg(
        F.sum(F.col(label)).cast("double").alias("pos"),
        F.sum(1 - F.col(label)).cast("double").alias("neg"),
    )
    w = Window.partitionBy("batch_id").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    credited = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0.0)))
    agg = credited.groupBy("batch_id").agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("hits"),
        F.sum("pos").alias("p"), F.sum("neg").alias("n"),
    )
    return agg.select("batch_id", F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("hits") / (F.col("p") * F.col("n")))
                      .otherwise(0.5).alias("auc"))


def rolling_mean(df: DataFrame, order_col: str, cols: dict[str, str], width: int, count_name: str | None = None) -> DataFrame:
    """Mean of each column over the rows with ``order_col`` in ``[x - width + 1, x]``.

    ``order_col`` is a dense integer sequence (such as a batch id). Rows are
    grouped into chunks of ``width``; each row is also copied into the next
    chunk, the only other chunk whose windows it falls in, so no task orders
    the whole series.
    """
    chunk = F.floor(F.col(order_col) / F.lit(width)).cast("bigint")
    rows = df.select(order_col, *cols.keys(), F.explode(F.array(chunk, chunk + 1)).alias("_chunk"),
                     chunk.alias("_home"))
    w = Window.partitionBy("_chunk").orderBy(order_col).rangeBetween(-(width - 1), 0)
    out = rows.select(
        order_col, "_chunk", "_home",
        *[F.avg(src).over(w).alias(dst) for src, dst in cols.items()],
        *([F.count(F.lit(1)).over(w).cast("int").alias(count_name)] if count_name else []),
    )
    return out.where(F.col("_chunk") == F.col("_home")).drop("_chunk", "_home")


def rolling_metrics(batch_loss: DataFrame, batch_aucs: DataFrame, width: int = C.METRIC_WINDOW_BATCHES) -> DataFrame:
    """Running mean of total loss and AUC over the last ``width`` batches."""
    per_batch = batch_loss.select("batch_id", F.col("total_loss").alias("loss")).join(batch_aucs, "batch_id")
    return rolling_mean(per_batch, "batch_id", {"loss": "mean_loss", "auc": "mean_auc"}, width, "window_batches")


def retain_recent(samples: DataFrame, n: int = C.BUFFER_SIZE, order_col: str = "msg_offset") -> DataFrame:
    """The ``n`` newest samples (a bounded buffer): a top-n, taken per partition then merged."""
    return samples.orderBy(F.col(order_col).desc()).limit(n)


def fuse_scores(scored: DataFrame, w_ctr: float = C.SCORE_WEIGHT_CTR) -> DataFrame:
    """Probabilities from the click and conversion logits and their blend ``w ctr + (1 - w) cvr``."""
    ctr = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("ctr_logit")))
    cvr = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("cvr_logit")))
    return scored.withColumns({"ctr": ctr, "cvr": cvr, "watch_time": F.col("watch_pred").cast("double")}).withColumn(
        "score", F.lit(w_ctr) * F.col("ctr") + F.lit(1.0 - w_ctr) * F.col("cvr"))


def esmm_ctcvr(scored: DataFrame) -> DataFrame:
    """Click-and-convert probability ``ctr * cvr`` next to both probabilities."""
    ctr = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("ctr_logit")))
    cvr = F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("cvr_logit")))
    return scored.withColumns({"ctr": ctr, "cvr": cvr}).withColumn("ctcvr", F.col("ctr") * F.col("cvr"))
