"""Removal of repeated passages against a plain table of all windows."""

import random

import numpy as np
import pytest

from ripplerank.llm import passages
from ripplerank.llm.fm_index import FMIndex
from tests.llm.texts import corpora, no_documents, numbered, rows_of, texts_of


def test_index_counts_patterns():
    rng = np.random.default_rng(3)
    for symbols in (2, 5, 300):
        text = np.r_[rng.integers(1, symbols + 1, 700), 0]
        index = FMIndex(text, 6)
        starts = np.arange(len(text) - 6)
        several, low, high = index.repeated(text, starts, 6)
        every = [tuple(text[i : i + 6]) for i in starts]
        expected = {i: every.count(p) for i, p in enumerate(every) if every.count(p) > 1}
        assert dict(zip(several.tolist(), (high - low).tolist())) == expected
        for i, a, b in zip(several, low, high):
            assert all(every[p] == every[i] for p in index.places[a:b])


def plain_removal(texts, size=50):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i in sorted(words):
        for p in range(len(words[i]) - size + 1):
            first.setdefault(tuple(words[i][p : p + size]), i)
    out = {}
    for i, w in words.items():
        covered = set()
        for p in range(len(w) - size + 1):
            if first[tuple(w[p : p + size])] < i:
                covered.update(range(p, p + size))
        out[i] = (len(w), len(covered), b" ".join(x for p, x in enumerate(w) if p not in covered).decode())
    return out


def compare(docs):
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in rows_of(passages.drop_repeated_passages(docs))}
    assert got == plain_removal(texts_of(docs))


def test_removal_matches_all_windows(spark):
    for docs in corpora(spark):
        compare(docs)


@pytest.mark.parametrize("hot", [4096, 3])
def test_passages_at_many_places(spark, monkeypatch, hot):
    # Made up: two passages between other words, cut short in some texts, and runs of one word.
    monkeypatch.setattr(passages, "HOT_PIECES", hot)
    rng = random.Random(5)
    shared = [numbered(55).split(), numbered(120, 1000).split(), ["a"] * 90]
    texts = []
    for i in range(60):
        parts = []
        for _ in range(3):
            passage = rng.choice(shared)
            cut = rng.choice([0, 0, 3, 10])
            parts += [f"own{i}_{rng.random()}" for _ in range(rng.randrange(40))] + passage[cut:]
        texts.append((i, " ".join(parts)))
    compare(spark.createDataFrame(texts, "doc_id long, text string"))


def test_rows_without_identifier_keep_their_words(spark):
    docs = spark.createDataFrame([(None, numbered(80)), (None, numbered(80)), (2, numbered(70)), (5, numbered(60) + " end"), (None, None)], "doc_id long, text string")
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in rows_of(passages.drop_repeated_passages(docs)))
    assert got == [(0, 0, 0), (0, 80, 0), (0, 80, 0), (2, 70, 0), (5, 61, 60)]


def test_empty_table(spark):
    assert passages.drop_repeated_passages(no_documents(spark)).count() == 0
