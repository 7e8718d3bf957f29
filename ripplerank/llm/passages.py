"""Removal of long passages that earlier documents hold already."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplerank.llm.fm_index import FMIndex
from ripplerank.llm.shared import settle
from ripplerank.llm.words import mix, sequence_hashes, word_hashes

WINDOW = 50
ANCHOR = 16
SHARD_PIECES = 8192
HOT_PIECES = 4096

PIECE = "anchor long, content long, doc_id long, first long, windows long"
OPEN = "shard int, content long, doc_id long, first long, windows long, words binary"
REPEATED = "doc_id long, first long, windows long"

_FACTOR = 0x9E3779B97F4A7C15
_powers: list[np.ndarray] = [np.ones(1, np.uint64)] * 2


def _range_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hash of each range of words, the same wherever it stands."""
    if len(_powers[0]) <= len(words):
        for i, factor in enumerate((_FACTOR, pow(_FACTOR, -1, 2**64))):
            _powers[i] = np.cumprod(np.r_[np.uint64(1), np.full(2 * len(words), factor, np.uint64)], dtype=np.uint64)
    running = np.r_[np.uint64(0), np.cumsum(words * _powers[0][: len(words)], dtype=np.uint64)]
    return mix((running[end] - running[start]) * _powers[1][start] + mix((end - start).astype(np.uint64)))


def cut_pieces(words: np.ndarray, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """Cut a text's windows into pieces of neighbours with the same anchor.

    A window's anchor is the lowest hash of the runs of ``anchor`` words in it, so
    equal windows have equal anchors wherever they stand. Returns per piece the
    anchor, a hash of all words that its windows cover, its first window and
    the number of windows.
    """
    if len(words) < window:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    lowest = np.lib.stride_tricks.sliding_window_view(sequence_hashes(words, anchor), window - anchor + 1).min(1)
    first = np.flatnonzero(np.r_[True, lowest[1:] != lowest[:-1]])
    windows = np.diff(np.r_[first, len(lowest)])
    return lowest[first], _range_hashes(words, first, first + windows + window - 1), first, windows


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [cut_pieces(word_hashes((t.as_py() or "").encode().split()), window) for t in batch.column("text")]
        if found:
            docs = np.repeat(batch.column("doc_id").to_numpy(), [len(f[0]) for f in found])
            anchor, content, first, windows = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor.view(np.int64), content.view(np.int64), docs, first, windows)], names=_names(PIECE))


def _open_words(batches: Iterator[pa.RecordBatch], window: int, shards: int) -> Iterator[pa.RecordBatch]:
    """The words of open pieces for the shard of their anchor; those of a hot anchor as single windows, by hash."""
    for batch in batches:
        rows = []
        for doc, text, pieces in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "pieces"))):
            words = word_hashes(text.encode().split())
            for piece in pieces:
                first, windows = piece["first"], piece["windows"]
                if piece["hot"]:
                    starts = np.arange(first, first + windows)
                    rows += [(None, h, doc, s, 1, None) for h, s in zip(_range_hashes(words, starts, starts + window).view(np.int64).tolist(), starts.tolist())]
                else:
                    rows.append((piece["anchor"] % shards, None, doc, first, windows, words[first : first + windows + window - 1].tobytes()))
        if rows:
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=_names(OPEN))


def find_repeated(shard: pa.Table, window: int = WINDOW) -> pa.Table:
    """Index the pieces of a shard and stream them through it: runs of windows that a smaller ``doc_id`` has too."""
    docs, first, windows = (shard[c].to_numpy() for c in ("doc_id", "first", "windows"))
    words = np.frombuffer(b"".join(shard["words"].to_pylist()), np.uint64)
    lengths = windows + window - 1
    # Symbol 0 closes each piece.
    at = np.arange(len(words)) + np.repeat(np.arange(len(docs)), lengths)
    text = np.zeros(len(words) + len(docs), np.int64)
    text[at] = np.unique(words, return_inverse=True)[1] + 1
    piece = np.repeat(np.arange(len(docs)), windows)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    starts = (np.cumsum(lengths + 1) - lengths - 1)[piece] + place
    index = FMIndex(text, window)
    several, low, high = index.repeated(text, starts, window)
    holder = np.r_[np.repeat(docs, lengths + 1)[index.places], 0]
    # Equal windows share an interval, and the intervals of different windows do not overlap.
    low, which, same = np.unique(low, return_index=True, return_inverse=True)
    smallest = np.minimum.reduceat(holder, np.c_[low, high[which]].ravel())[::2] if len(low) else low
    found = several[smallest[same] < docs[piece[several]]]
    begin = np.r_[True, (np.diff(found) != 1) | (np.diff(piece[found]) != 0)][: len(found)]
    run = found[begin]
    return pa.table({"doc_id": docs[piece[run]], "first": (first[piece] + place)[run], "windows": np.diff(np.r_[np.flatnonzero(begin), len(found)])})


def repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Runs of windows (``doc_id``, ``first``, ``windows``) whose words a document with a smaller ``doc_id`` holds too.

    Windows are dealt out by their anchors, so that equal ones meet, in pieces of
    neighbours. A piece that an earlier document has in full needs no search. Of
    the others, those that share an anchor with a different piece are open: their
    words go to a shard, which searches them in its index. An anchor with more
    than ``HOT_PIECES`` different pieces is no shard's load: its windows are grouped
    one by one, by hash. Rows without ``doc_id`` have no place in the order and take no part.
    """
    docs = docs.where("doc_id is not null")
    pieces = settle(docs.select("doc_id", "text").mapInArrow(lambda batches: _pieces(batches, window), PIECE))
    contents = settle(pieces.groupBy("anchor", "content").agg(F.min("doc_id").alias("origin"), F.max("doc_id").alias("last")))
    copies = pieces.join(contents.where("origin < last"), ["anchor", "content"]).where("doc_id > origin").select(*_names(REPEATED))
    contested = contents.groupBy("anchor").agg(F.count("*").alias("n"), F.min("origin").alias("earliest"), F.max("last").alias("latest"))
    contested = contested.where("n > 1 and earliest < latest").select("anchor", (F.col("n") > HOT_PIECES).alias("hot"))
    open_pieces = settle(contents.join(contested, "anchor").join(pieces, ["anchor", "content"]).where("doc_id = origin").select(
        "doc_id", F.struct("anchor", "first", "windows", "hot").alias("piece")))
    shards = 1 + open_pieces.count() // SHARD_PIECES
    by_doc = open_pieces.groupBy("doc_id").agg(F.collect_list("piece").alias("pieces"))
    words = settle(docs.select("doc_id", "text").join(by_doc, "doc_id").mapInArrow(lambda batches: _open_words(batches, window, shards), OPEN))
    searched = words.where("shard is not null").groupBy("shard").applyInArrow(lambda shard: find_repeated(shard, window), REPEATED)
    single = words.where("shard is null").select("content", *_names(REPEATED))
    origin = single.groupBy("content").agg(F.min("doc_id").alias("origin"))
    return copies.union(searched).union(single.join(origin, "content").where("doc_id > origin").select(*_names(REPEATED)))


def _without(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
            words = (text or "").encode().split()
            kept = words
            if runs:
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, [r["first"] for r in runs], 1)
                np.add.at(change, [r["first"] + r["windows"] + window - 1 for r in runs], -1)
                kept = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
            rows.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=["doc_id", "n_words", "n_removed", "text"])


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove from each text the words of every passage of ``window`` or more words that an earlier document holds.

    Words stand between ASCII white space and are compared as they are. All
    windows are judged on the given texts, not on what is left of them. Returns
    one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the other
    words joined by single spaces. Null texts have no words. Passages repeated
    within one document stay. Rows without ``doc_id`` keep all their words, and no other text loses words to them.
    Rows that repeat a ``doc_id`` must have equal texts.
    """
    runs = repeated_passages(docs, window).groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("runs"))
    return docs.select("doc_id", "text").join(runs, "doc_id", "left").mapInArrow(
        lambda batches: _without(batches, window), "doc_id long, n_words long, n_removed long, text string")
