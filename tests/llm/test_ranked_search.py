"""Ranked search against scoring every document for every item."""

import math
import re
from collections import Counter, defaultdict

import numpy as np

from ripplerank.llm import ranked_search
from ripplerank.llm.ranked_search import Query, best_documents, rank_documents
from tests.conftest import data_dir
from tests.llm.texts import corpora, no_documents, odd_documents, rows_of

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def score_all(docs, items, k=10):
    """{(item_id, rank): (doc_id, score)} from rows (identifier, text)."""
    docs = [(i, terms(t)) for i, t in docs]
    n, length = sum(bool(t) for _, t in docs), sum(t.total() for _, t in docs)
    frequency = Counter(w for _, t in docs for w in t)
    texts = defaultdict(set)
    for item, text in items:
        texts[item].add(text)
    out = {}
    for item, held in texts.items():
        wanted, scores = sum((terms(t) for t in held), Counter()), []
        for doc, found in docs:
            score = 0
            for word, often in wanted.items():
                if tf := found[word]:
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[word] + 1)))
                    m = 100 - 75 + 75 * found.total() * n // length
                    score += often * weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, doc))
        out |= {(item, rank): (doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return out


def found(df):
    rows = rows_of(df)
    out = {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in rows}
    assert len(out) == len(rows)
    return out


def items_of(spark):
    # Made up: rare and common terms, repeats, no terms, no match, a missing text, one identifier with two texts.
    rows = [(1, "word1 word2 word2 one"), (2, "One, TWO-three!"), (3, "漢字 Ünïcödé a a a"), (4, " .. "), (5, "absent"), (6, None),
            (7, "end"), (7, "changed"), (7, "end"), (8, " ".join(f"word{i}" for i in range(0, 40_000, 7)))]
    return spark.createDataFrame([(i, t, 3) for i, t in rows], "item_id long, text string, rank int")


def test_equals_scoring_every_document(spark):
    benchmark = spark.read.parquet(data_dir("sf0.01") + "/benchmark.parquet").select("item_id", "text")
    for docs, items in zip(corpora(spark), (items_of(spark), benchmark, benchmark)):
        plain = lambda df, *names: [tuple(r) for r in df.select(*names).collect()]
        expected = score_all(plain(docs, "doc_id", "text"), plain(items, "item_id", "text"))
        assert expected and found(rank_documents(docs, items)) == expected


def test_small_chunks_and_blocks_change_nothing(spark, monkeypatch):
    docs, items = odd_documents(spark), items_of(spark)
    whole = found(rank_documents(docs, items))
    monkeypatch.setattr(ranked_search, "CHUNK_BYTES", 8)
    monkeypatch.setattr(ranked_search, "SLICE_DOCS", 2)
    assert found(rank_documents(docs.coalesce(1), items, block_bytes=20_000)) == whole


def test_empty_tables(spark):
    assert rank_documents(no_documents(spark), items_of(spark)).count() == 0
    assert rank_documents(odd_documents(spark), items_of(spark).limit(0)).count() == 0


def test_late_terms_open_no_candidates_but_finish_the_others():
    # Term 0 is rare and heavy, term 1 common and light: documents with term 1 alone cannot reach the best two.
    docs, scores = np.array([0, 1, 0, 1, 2, 3]), np.array([50, 40, 3, 5, 4, 4])
    query = Query(1, np.array([1, 0]), np.array([2, 1]))
    found, totals = best_documents(query, np.array([0, 2, 6]), docs, scores, np.array([50, 5]), np.array([2, 4]), 4, 2)
    assert dict(zip(found.tolist(), totals.tolist())) == {0: 56, 1: 50}
