"""Ranked search of documents by the words of queries, one term after another with a limited set of candidates."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripplerank.llm.shared import settle

TOP_K = 10
BLOCK_BYTES = 16_000_000
CHUNK_BYTES = 16_000_000
SLICE_DOCS = 1024
POSTINGS = "doc_id long, n_terms long, terms binary, counts binary"

# Terms are runs of ASCII letters, digits and characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a whole text, with repeats; null has none."""
    return (text or "").encode().translate(_TERM_BYTES).split()


@dataclass
class Query:
    """A query's terms by number, and how often it repeats each."""

    item_id: int | None
    terms: np.ndarray
    repeats: np.ndarray


def number_terms(items: list[tuple[int | None, str | None]]) -> tuple[dict[bytes, int], list[Query]]:
    """Number the terms of all queries; the vocabulary and the queries."""
    vocabulary: dict[bytes, int] = {}
    queries = []
    for item_id, text in items:
        counts = Counter(text_terms(text))
        numbers = [vocabulary.setdefault(t, len(vocabulary)) for t in counts]
        queries.append(Query(item_id, np.array(numbers, np.int64), np.array(list(counts.values()), np.int64)))
    return vocabulary, queries


def _find_terms(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    other = len(vocabulary)
    for batch in batches:
        lengths, terms, counts = [], [], []
        for text in batch.column("text"):
            words = text_terms(text.as_py())
            numbers = np.fromiter((vocabulary.get(w, other) for w in words), np.int32, len(words))
            found, often = np.unique(numbers[numbers < other], return_counts=True)
            lengths.append(len(words))
            terms.append(found.tobytes())
            counts.append(often.astype(np.int32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
            names=["doc_id", "n_terms", "terms", "counts"])


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    frequency = np.zeros(0, np.int64)
    for batch in batches:
        found = np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32)
        counted = np.bincount(found, minlength=len(frequency))
        counted[: len(frequency)] += frequency
        frequency = counted
    held = np.flatnonzero(frequency)
    yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(frequency[held])], names=["term", "documents"])


@dataclass
class Weights:
    """What scores depend on beside a document: the corpus' size and length, and every term's weight and frequency."""

    documents: int
    length: int
    weight: np.ndarray
    frequency: np.ndarray

    def scores(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What single occurrences of ``terms`` in a query add to documents that hold them ``counts`` times."""
        slowdown = 25 + 75 * lengths * self.documents // self.length
        return self.weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * slowdown))


def best_documents(query: Query, starts: np.ndarray, docs: np.ndarray, scores: np.ndarray, bounds: np.ndarray,
                   frequency: np.ndarray, n_docs: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a chunk that can be among the ``k`` best, and their scores.

    ``docs[starts[t]:starts[t + 1]]`` are the documents with term t, and ``scores`` what
    it adds to them, ``bounds[t]`` at most. Terms are taken from the rarest on. A document gets a
    score at its first term, but no longer once all terms left could not bring
    a new one to the k-th highest score so far; the others go on to their exact scores.
    """
    order = np.lexsort((query.terms, frequency[query.terms]))
    terms, repeats = query.terms[order], query.repeats[order]
    left = np.cumsum((bounds[terms] * repeats)[::-1])[::-1]
    total, candidates, open_ = np.zeros(n_docs, np.int64), np.zeros(0, np.int64), True
    for term, often, bound in zip(terms, repeats, left):
        if open_ and len(candidates) >= k:
            open_ = bound >= np.partition(total[candidates], -k)[-k]
        span = slice(starts[term], starts[term + 1])
        holders, added = docs[span], scores[span] * often
        if open_:
            candidates = np.concatenate([candidates, holders[(total[holders] == 0) & (added > 0)]])
        else:
            known = total[holders] > 0
            holders, added = holders[known], added[known]
        total[holders] += added
    return candidates, total[candidates]


def _search(batches: Iterator[pa.RecordBatch], queries: list[Query], weights: Weights, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best documents of each chunk for each query."""

    def search(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = pa.Table.from_batches(rows)
        # In the order of identifiers, the earlier of two equal scores is the one to keep.
        chunk = chunk.sort_by("doc_id")
        join = lambda name: np.frombuffer(b"".join(chunk[name].to_pylist()), np.int32).astype(np.int64)
        terms, counts, ids = join("terms"), join("counts"), chunk["doc_id"].to_pylist()
        docs = np.repeat(np.arange(len(ids)), [len(t) // 4 for t in chunk["terms"].to_pylist()])
        scores = weights.scores(terms, counts, chunk["n_terms"].to_numpy()[docs])
        order = np.argsort(terms, kind="stable")
        terms, docs, scores = terms[order], docs[order], scores[order]
        starts = np.searchsorted(terms, np.arange(len(weights.weight) + 1))
        bounds = np.zeros(len(weights.weight), np.int64)
        np.maximum.at(bounds, terms, scores)
        out = []
        for query in queries:
            found, totals = best_documents(query, starts, docs, scores, bounds, weights.frequency, len(ids), k)
            best = np.lexsort((found, -totals))[:k]
            out += [(query.item_id, ids[d], s) for d, s in zip(found[best], totals[best].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else ([], [], []))], names=["item_id", "doc_id", "score"])

    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_DOCS):
            held.append(batch.slice(start, SLICE_DOCS))
            size += pc.sum(pc.binary_length(held[-1]["terms"])).as_py()
            if size >= CHUNK_BYTES:
                yield from search(held)
                held, size = [], 0
    if held:
        yield from search(held)


def _search_block(docs: DataFrame, items: list[tuple[int | None, str | None]], k: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    vocabulary, queries = number_terms(items)
    sent = context.broadcast(vocabulary)
    postings = settle(docs.select("doc_id", "text").mapInArrow(lambda batches: _find_terms(batches, sent.value), POSTINGS))
    documents, length = postings.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    holding = postings.select("terms").mapInArrow(_count_documents, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    for term, n in holding.collect():
        frequency[term] = n
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequency + 1))).astype(np.int64)
    weights = context.broadcast((queries, Weights(documents, length or 1, weight, frequency)))
    return postings.mapInArrow(lambda batches: _search(batches, *weights.value, k), "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP_K, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) that match each item (``item_id``, ``text``) best: ``item_id``, ``rank``, ``doc_id``, ``score``.

    A term counts by how rare it is among the documents, by how often the
    document holds it, with less and less gain, and by how often the item does. Long
    documents need more occurrences. Scores are whole numbers above 0; equal ones rank by ``doc_id``.

    Every document is read once and leaves only its numbers for the items' terms.
    Each task then searches its documents in chunks, term by term, and gives
    its ``k`` best for each item, so the last step ranks a few rows per item and
    chunk. Items are sent to the tasks in blocks of about ``block_bytes``, each
    searched in all documents.

    A null text has no terms. Repeated rows of an item with one text count once; different texts under one
    ``item_id`` are one item with all their terms, and so are those without ``item_id``.
    Each row of ``docs`` is a document of its own. An empty table on either side gives no rows. Other columns are ignored.
    """
    whole = items.select("item_id", "text").distinct().groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    size = whole.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = None
    for block in range(blocks):
        rows = whole.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        part = _search_block(docs, [tuple(r) for r in rows], k)
        found = part if found is None else found.union(part)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
