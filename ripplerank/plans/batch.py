"""Batch jobs over a dataset folder: each reads its input tables and returns the result.

Every function takes ``(spark, root)``, where ``root`` holds the input
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplerank import config as C
from ripplerank.functions.lineage import materialize
from ripplerank.operators import cf, encode, features, graph, labels, lookups, metrics, recall, serving, skew
from ripplerank.sources import behavior, collection, samples, store
from ripplerank.sources.tables import read_table

_LABEL_COLS = ("user_id", "item_id", "behavior_type", "stay_time", "item_category", "event_time")


def _events(spark: SparkSession, root: str, *cols: str, types=None, **times) -> DataFrame:
    return behavior.behavior_events(spark, root, *cols, types=types, **times)


def _last(as_of: str, seconds: int) -> dict:
    """The span of event time that ends at ``as_of``, as filters that reach the scan."""
    until = F.to_timestamp(F.lit(as_of))
    return {"after": until - F.expr(f"INTERVAL {seconds} SECONDS"), "until": until}


# Behaviour log and routing -------------------------------------------------

def read_behavior_table(spark: SparkSession, root: str) -> DataFrame:
    return behavior.read_behavior_table(spark, root)


def route_behaviors(spark: SparkSession, root: str) -> DataFrame:
    ev = _events(spark, root, "user_id", "item_id", "behavior_type", "event_time",
                 types=(C.CLICK, C.EXPOSE, *C.ENGAGEMENT_TYPES))
    return features.route_behaviors(ev)


def event_feature_records(spark: SparkSession, root: str) -> DataFrame:
    ev = _events(spark, root, "user_id", "item_id", "behavior_type", "event_time", types=(C.CLICK, C.EXPOSE))
    return features.event_feature_records(ev)


def click_sequence_records(spark: SparkSession, root: str) -> DataFrame:
    ev = _events(spark, root, "user_id", "item_id", "behavior_type", "event_time", types=(C.CLICK,))
    return features.click_sequence_records(ev)


# Sliding-window counters -----------------------------------------------------

def user_click_count_1m(spark: SparkSession, root: str) -> DataFrame:
    ev = _events(spark, root, "user_id", "behavior_type", "event_time", types=(C.CLICK,))
    return features.user_click_count_1m(ev)


def item_expose_count_5m(spark: SparkSession, root: str) -> DataFrame:
    ev = _events(spark, root, "item_id", "behavior_type", "event_time", types=(C.EXPOSE,))
    return features.item_expose_count_5m(ev)


def union_features(spark: SparkSession, root: str) -> DataFrame:
    # Read apart, so that copies are looked for among the events that each part needs.
    clicks, exposures = (_events(spark, root, "user_id", "item_id", "behavior_type", "event_time", types=(kind,)) for kind in (C.CLICK, C.EXPOSE))
    return features.union_features(clicks, exposures)


def counters(spark: SparkSession, root: str, **times) -> DataFrame:
    ev = _events(spark, root, "user_id", "item_id", "behavior_type", "event_time", types=(C.CLICK, C.EXPOSE), **times)
    return features.counter_rows(ev)


def features_as_of(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    # A window that is still served ended within its time to live, and its events lie within its length before that.
    oldest = max(C.USER_CLICK_WINDOW_S + C.USER_CLICK_TTL_S, C.ITEM_EXPOSE_WINDOW_S + C.ITEM_EXPOSE_TTL_S) + 1
    return features.features_as_of(counters(spark, root, **_last(as_of, oldest)), as_of)


def user_click_sequence(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    # A live list's clicks, and the one before them, are less than the time to live apart.
    oldest = (C.CLICK_SEQUENCE_LENGTH + 1) * C.CLICK_SEQUENCE_TTL_S
    ev = _events(spark, root, "user_id", "item_id", "behavior_type", "event_time", types=(C.CLICK,), **_last(as_of, oldest))
    return features.user_click_sequence(ev, as_of)


# Labels and samples ------------------------------------------------------------

def _labelled(spark: SparkSession, root: str, as_of: str) -> DataFrame:
    ev = behavior.behavior_events(spark, root, *_LABEL_COLS, types=(C.EXPOSE, *C.ENGAGEMENT_TYPES), dedupe=False)
    return labels.label_exposures(ev, as_of)


def attribute_engagements(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return labels.attribute_engagements(_labelled(spark, root, as_of))


def expired_exposures(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return labels.expired_exposures(_labelled(spark, root, as_of))


def training_samples(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return labels.training_samples(_labelled(spark, root, as_of))


def sample_label_summary(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    return labels.sample_label_summary(_labelled(spark, root, as_of))


def exposure_snapshot(spark: SparkSession, root: str) -> DataFrame:
    ev = behavior.behavior_events(spark, root, *_LABEL_COLS, types=(C.CLICK, C.EXPOSE), dedupe=False)
    return labels.exposure_snapshot(ev, read_table(spark, root, "user_profiles"), read_table(spark, root, "item_catalog"))


# Vocabularies and lookups ------------------------------------------------------

def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    return encode.encode_categories(_events(spark, root, "user_id", "item_id", "item_category"))


def hash_features(spark: SparkSession, root: str) -> DataFrame:
    ev = read_table(spark, root, "behavior_events").select("user_id", "item_id", "item_category")
    return encode.hash_features(ev)


def lookup_user_features(spark: SparkSession, root: str) -> DataFrame:
    users = read_table(spark, root, "behavior_events").select("user_id").distinct()
    return lookups.lookup_user_features(users, read_table(spark, root, "user_profiles"))


def lookup_item_features(spark: SparkSession, root: str) -> DataFrame:
    items = read_table(spark, root, "behavior_events").select("item_id").distinct()
    feats = store.item_features_from_dump(read_table(spark, root, "store_dump"))
    return lookups.lookup_item_features(items, feats)


# Key-value store export -------------------------------------------------------

def ingest_user_features_dump(spark: SparkSession, root: str) -> DataFrame:
    return store.user_features_from_dump(read_table(spark, root, "store_dump"))


def ingest_item_features_dump(spark: SparkSession, root: str) -> DataFrame:
    return store.item_features_from_dump(read_table(spark, root, "store_dump"))


def ingest_cf_dump(spark: SparkSession, root: str) -> DataFrame:
    return store.cf_lists_from_dump(read_table(spark, root, "store_dump"))


def serving_default_report(spark: SparkSession, root: str) -> DataFrame:
    return serving.default_report(_events(spark, root, "user_id", "item_id"), read_table(spark, root, "store_dump"))


def publish_serving_features(spark: SparkSession, root: str, as_of: str = C.DEFAULT_AS_OF, work: str | None = None) -> DataFrame:
    """Write the JSON record of every known or active user and item as of ``as_of``, in the form of the store's export."""
    out = C.work_dir(spark, work)
    profiles, catalog = read_table(spark, root, "user_profiles"), read_table(spark, root, "item_catalog")
    log = read_table(spark, root, "behavior_events")
    known = lambda table, key: table.select(key).union(log.select(key)).distinct()
    oldest = C.ITEM_EXPOSE_WINDOW_S + C.ITEM_EXPOSE_TTL_S + 1
    recent = _events(spark, root, "user_id", "item_id", "behavior_type", "event_time", types=(C.CLICK, C.EXPOSE), **_last(as_of, oldest))
    now = F.to_timestamp(F.lit(as_of))
    users = serving.user_records(known(profiles, "user_id"), profiles, recent, now)
    items = serving.item_records(known(catalog, "item_id"), catalog, recent, now)
    return serving.write_records(users, "user_id", store.USER_PREFIX, serving.USER_RECORD, f"{out}/user_features").unionByName(
        serving.write_records(items, "item_id", store.ITEM_PREFIX, serving.ITEM_RECORD, f"{out}/item_features"))


# Sample topic -------------------------------------------------------------------

def _valid_samples(spark: SparkSession, root: str) -> DataFrame:
    return samples.valid_samples(read_table(spark, root, "sample_messages"))


def read_sample_stream(spark: SparkSession, root: str) -> DataFrame:
    decoded, _ = samples.decode_sample_messages(read_table(spark, root, "sample_messages"))
    return decoded


def assemble_model_inputs(spark: SparkSession, root: str) -> DataFrame:
    return samples.model_inputs(_valid_samples(spark, root)).select("msg_offset", "discrete", "continuous")


def multitask_labels(spark: SparkSession, root: str) -> DataFrame:
    return metrics.multitask_labels(_valid_samples(spark, root))


def training_serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """Where the counters logged in the previous day's samples differ from those that its behaviour log gives."""
    columns = ("event_id", "user_id", "item_id", "behavior_type", "event_time")
    log = read_table(spark, root, "previous_day_events").where(F.col("behavior_type").isin(C.CLICK, C.EXPOSE)).select(*columns)
    return skew.counter_skew(samples.distinct_samples(read_table(spark, root, "sample_messages")), behavior.distinct_events(log))


# Vector collection and recall ---------------------------------------------------

def _collection(spark: SparkSession, root: str) -> DataFrame:
    return collection.apply_upserts(read_table(spark, root, "item_vectors"))


def upsert_item_embeddings(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Apply the upsert batches with width checks; write the snapshot and the rejected rows."""
    out = C.work_dir(spark, work)
    return collection.write_collection_snapshot(read_table(spark, root, "item_vectors"), f"{out}/collection",
                                                f"{out}/rejected").select("item_id", "embedding", "upsert_batch")


def prepare_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return recall.unit_collection(_collection(spark, root))


def cf_candidates(spark: SparkSession, root: str, k: int = C.HYBRID_TOP_K) -> DataFrame:
    return recall.cf_candidates(read_table(spark, root, "cf_lists"), k)


def build_cf_lists(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each user's best unclicked items from two days of clicks.

    Writes the item neighbours and the lists, in the form that ``cf_candidates`` reads.
    """
    out = C.work_dir(spark, work)
    days = [read_table(spark, root, name).where(F.col("behavior_type") == C.CLICK).select("user_id", "item_id")
            for name in ("previous_day_events", "behavior_events")]
    pairs = materialize(days[0].unionByName(days[1]).distinct(), f"{out}/clicked")
    cf.item_neighbours(pairs).write.mode("overwrite").parquet(f"{out}/item_neighbours")
    suggested = materialize(cf.suggested_items(pairs, spark.read.parquet(f"{out}/item_neighbours")), f"{out}/suggested")
    cf.as_lists(suggested).write.mode("overwrite").parquet(f"{out}/cf_lists")
    return suggested


def vector_recall(spark: SparkSession, root: str, k: int = C.VECTOR_TOP_K) -> DataFrame:
    uv = read_table(spark, root, "user_vectors").select("user_id", "embedding")
    return recall.vector_recall(uv, _collection(spark, root), k)


def build_vector_cells(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """k-means cells of the unit collection vectors; stores the centroid and assignment tables."""
    out = C.work_dir(spark, work)
    assigned, centroids = recall.build_vector_cells(_collection(spark, root))
    centroids.write.mode("overwrite").parquet(f"{out}/centroids")
    assigned.write.mode("overwrite").parquet(f"{out}/cells")
    return spark.read.parquet(f"{out}/cells")


def vector_recall_approx(spark: SparkSession, root: str, k: int = C.VECTOR_TOP_K) -> DataFrame:
    coll = _collection(spark, root)
    assigned, centroids = recall.build_vector_cells(coll)
    uv = read_table(spark, root, "user_vectors").select("user_id", "embedding")
    return recall.vector_recall_approx(uv, coll, assigned, centroids, k)


def _hybrid(spark: SparkSession, root: str, k: int, cf_nulls_first_dropped: bool) -> DataFrame:
    uv = read_table(spark, root, "user_vectors").select("user_id", "embedding")
    cf = read_table(spark, root, "cf_lists").select("user_id", "items")
    top = recall.vector_recall(uv, _collection(spark, root), k)
    return recall.hybrid_recall(top, cf, k, cf_nulls_first_dropped=cf_nulls_first_dropped)


def hybrid_recall(spark: SparkSession, root: str, k: int = C.HYBRID_TOP_K) -> DataFrame:
    return _hybrid(spark, root, k, cf_nulls_first_dropped=False)


def rank_top_k(spark: SparkSession, root: str, k: int = C.RANK_TOP_K) -> DataFrame:
    """Hybrid candidates ranked by the cosine of user and item vectors, as a stand-in score."""
    from ripplerank.functions.vectors import cosine
    from ripplerank.sources.collection import item_number

    cands = _hybrid(spark, root, C.HYBRID_TOP_K, cf_nulls_first_dropped=True).withColumnRenamed("rank", "candidate_rank")
    uv = read_table(spark, root, "user_vectors").select("user_id", F.col("embedding").alias("u"))
    coll = _collection(spark, root).select(F.col("item_id").alias("item_n"), F.col("embedding").alias("v"))
    scored = (cands.withColumn("item_n", item_number(F.col("item_id")))
              .join(uv, "user_id", "left").join(coll, "item_n", "left")
              .withColumn("score", F.when(F.col("u").isNotNull() & F.col("v").isNotNull(), cosine(F.col("u"), F.col("v"))).otherwise(0.0)))
    ranked = recall.rank_top_k(scored, "score", k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "item_id", "score")


# Training-loop metrics ------------------------------------------------------------

def _batched(spark: SparkSession, root: str) -> DataFrame:
    return metrics.stand_in_outputs(metrics.assign_minibatches(_valid_samples(spark, root)))


def assign_minibatches(spark: SparkSession, root: str, size: int = C.BATCH_SIZE) -> DataFrame:
    return metrics.assign_minibatches(_valid_samples(spark, root), size).select("msg_offset", "position", "batch_id")


def multitask_loss(spark: SparkSession, root: str) -> DataFrame:
    return metrics.multitask_loss(_batched(spark, root))


def batch_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.batch_auc(_batched(spark, root))


def rolling_metrics(spark: SparkSession, root: str) -> DataFrame:
    b = _batched(spark, root)
    return metrics.rolling_metrics(metrics.multitask_loss(b), metrics.batch_auc(b))


def retain_recent(spark: SparkSession, root: str, n: int = C.BUFFER_SIZE) -> DataFrame:
    return metrics.retain_recent(_valid_samples(spark, root), n).select("msg_offset", "user_id", "item_id", "label")


def fuse_scores(spark: SparkSession, root: str, w_ctr: float = C.SCORE_WEIGHT_CTR) -> DataFrame:
    scored = metrics.fuse_scores(metrics.stand_in_outputs(_valid_samples(spark, root)), w_ctr)
    return scored.select("msg_offset", "ctr", "watch_time", "cvr", "score")


def esmm_ctcvr(spark: SparkSession, root: str) -> DataFrame:
    return metrics.esmm_ctcvr(metrics.stand_in_outputs(_valid_samples(spark, root))).select("msg_offset", "ctr", "cvr", "ctcvr")


# Arrival order and stream replays ------------------------------------------------

def _arrivals(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return _events(spark, root, "event_time", "ingest_time", *cols)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    from ripplerank.operators import arrival

    return arrival.late_arrival_report(arrival.with_arrival_watermark(_arrivals(spark, root)))


def stream_event_time(spark: SparkSession, root: str) -> DataFrame:
    from ripplerank.streaming import replay

    return replay.event_time_marks(_arrivals(spark, root))


def stream_sliding_counts_replay(spark: SparkSession, root: str) -> DataFrame:
    from ripplerank.streaming import replay

    return replay.sliding_counts(_arrivals(spark, root, "user_id", "item_id", "behavior_type"))


def stream_click_sequence_replay(spark: SparkSession, root: str) -> DataFrame:
    from ripplerank.streaming import replay

    return replay.click_sequences(_arrivals(spark, root, "user_id", "item_id", "behavior_type"))


def stream_label_join_replay(spark: SparkSession, root: str) -> DataFrame:
    from ripplerank.streaming import replay

    return replay.label_join(_arrivals(spark, root, "user_id", "item_id", "behavior_type", "stay_time", "item_category"))


# Click graph and encoder ---------------------------------------------------------------

def _click_edges(spark: SparkSession, root: str) -> DataFrame:
    return graph.click_edges(_events(spark, root, "user_id", "item_id", "behavior_type", types=(C.CLICK,)))


def build_interaction_graph(spark: SparkSession, root: str) -> DataFrame:
    return graph.build_interaction_graph(_click_edges(spark, root))


def graph_node_tables(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Write the click graph's user nodes and item nodes with their stored features, a table each."""
    out = C.work_dir(spark, work)
    tables = graph.node_tables(_click_edges(spark, root), read_table(spark, root, "user_profiles"), read_table(spark, root, "item_catalog"))
    for kind, nodes in zip(("user", "item"), tables):
        nodes.select(F.col(f"{kind}_id").alias("node_id"), "features").write.mode("overwrite").parquet(f"{out}/nodes/node_type={kind}")
    return spark.read.parquet(f"{out}/nodes").select("node_type", "node_id", "features")


def neighbor_mean(spark: SparkSession, root: str) -> DataFrame:
    edges = _click_edges(spark, root)
    users, items = graph.node_tables(edges, read_table(spark, root, "user_profiles"), read_table(spark, root, "item_catalog"))
    return graph.neighbor_mean(edges, users, items)


def score_edges(spark: SparkSession, root: str) -> DataFrame:
    uv = read_table(spark, root, "user_vectors")
    return graph.score_edges(_click_edges(spark, root), uv, _collection(spark, root))


def sample_negative_edges(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    return graph.sample_negative_edges(_click_edges(spark, root), read_table(spark, root, "item_catalog"), seed)


def bpr_loss(spark: SparkSession, root: str) -> DataFrame:
    uv = read_table(spark, root, "user_vectors")
    return graph.bpr_loss(_click_edges(spark, root), uv, _collection(spark, root))


def graphsage_embed(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    edges = _click_edges(spark, root)
    users, items = graph.node_tables(edges, read_table(spark, root, "user_profiles"), read_table(spark, root, "item_catalog"))
    return graph.graphsage_embed(edges, users, items, graph.init_encoder(seed))


def cold_start_embeddings(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    return graph.cold_start_embeddings(read_table(spark, root, "item_catalog"), _collection(spark, root),
                                       graph.init_encoder(seed))
