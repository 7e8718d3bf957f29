"""The trie of conversations that begin with the same turns, found by peeling off last turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplerank.llm.mixing import word_count
from ripplerank.llm.shared import settle

CHUNK_TURNS = 100_000
LEAST_ROWS = 16
TALLIES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PATH = "array<struct<digest:string,words:int>>"
PEELED = "node string, parent string, depth int, conv_id long, " + "".join(f"{t} long, " for t in TALLIES) + f"path {PATH}, tallies array<array<long>>"
PEELED_ARROW = pa.schema(
    [("node", pa.string()), ("parent", pa.string()), ("depth", pa.int32()), ("conv_id", pa.int64())] + [(t, pa.int64()) for t in TALLIES]
    + [("path", pa.list_(pa.struct([("digest", pa.string()), ("words", pa.int32())]))), ("tallies", pa.list_(pa.list_(pa.int64())))])
ROOT = hashlib.sha256().hexdigest()


def node_name(path: Column) -> Column:
    """The name of the node that a path of turns leads to: a digest of its parent's name and the last turn."""
    return F.aggregate(path, F.lit(ROOT), lambda parent, turn: F.sha2(F.concat(parent, turn["digest"]), 256))


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and its ``path``: a digest and the number of words of every turn, in order.

    The texts themselves are not gathered. ``members`` names conversations that may have no turns.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    turn = F.struct("turn", digest.alias("digest"), word_count(text).cast("int").alias("words"))
    rows = turns.where("conv_id is not null").select("conv_id", turn.alias("turn"))
    if members is not None:
        rows = rows.unionByName(members.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    # Sorting puts turns without a number first; equal numbers are told apart by the digest.
    in_order = F.sort_array(F.collect_list("turn"))
    return rows.groupBy("conv_id").agg(F.transform(in_order, lambda t: F.struct(t["digest"], t["words"])).cast(PATH).alias("path"))


def _merge(level: dict, name: str, row: int, tally: list) -> None:
    """Add a tally (smallest conversation, then sums) to a node of a level; ``row`` is a path that leads there."""
    if (held := level.get(name)) is None:
        level[name] = (row, list(tally))
    else:
        known = held[1]
        known[0] = min((c for c in (known[0], tally[0]) if c is not None), default=None)
        known[1:] = map(add, known[1:], tally[1:])


def peel(rows: list[dict], whole: bool) -> tuple[list[tuple], list[tuple]]:
    """Peel the conversations of a sorted range, from the longest one's depth up to the root.

    A row has a ``path`` and ``tallies``, which belong to the path's last nodes. At each
    depth, the rows that end there merge with the nodes that lost their
    last turn one depth further down. A finished node goes out and, without its last
    turn, joins its parent.

    Unless ``whole``, conversations before and after the range may share
    openings with its first and its last one. Nodes on these two paths are left, as one row for each.
    """
    names = [list(accumulate((t["digest"] for t in r["path"]), lambda parent, turn: hashlib.sha256((parent + turn).encode()).hexdigest(), initial=ROOT))
             for r in rows]
    levels: list[dict] = [{} for _ in range(max(map(len, names)))]
    for i, row in enumerate(rows):
        for depth, tally in enumerate(row["tallies"], len(names[i]) - len(row["tallies"])):
            _merge(levels[depth], names[i][depth], i, tally)
    open_ = set() if whole else {*names[0], *names[-1]}
    nodes = []
    for depth in range(len(levels) - 1, -1, -1):
        for name, (i, (conv_id, convs, children, leaves, saved)) in levels[depth].items():
            if name in open_:
                continue
            leaves = leaves or 1
            saved += (convs - 1) * rows[i]["path"][depth - 1]["words"] if depth else 0
            parent = names[i][depth - 1] if depth else None
            nodes.append((name, parent, depth, conv_id, convs, children, leaves, saved))
            if depth:
                _merge(levels[depth - 1], parent, i, [conv_id, convs, 1, leaves, saved])
    left, told = [], 0
    for i in () if whole else (0, -1):
        tallies = [levels[depth].get(name, (i, [None, 0, 0, 0, 0]))[1] for depth, name in enumerate(names[i])][told:]
        if tallies:
            left.append((rows[i]["path"], tallies))
        told = sum(a == b for a, b in zip(names[0], names[-1]))
    return nodes, left


def _peel_sorted(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    def flush(rows: list[dict]) -> pa.RecordBatch:
        nodes, left = peel(rows, whole)
        rows = [node + (None, None) for node in nodes] + [(None,) * 8 + row for row in left]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), PEELED_ARROW)], schema=PEELED_ARROW)

    rows, turns = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            turns += len(row["path"])
            if not whole and turns >= CHUNK_TURNS and len(rows) >= LEAST_ROWS:
                yield flush(rows)
                rows, turns = [], 0
    if rows:
        yield flush(rows)


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """All openings that conversations share or have alone, as a table of nodes, and where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A node stands for the first
    ``depth`` turns of the conversations that begin with them, its members; the
    root, depth 0, has all conversations. The nodes: ``node`` (a name), ``depth``,
    ``conv_id`` (the smallest member), ``parent_conv_id`` (the parent's), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children from this one down) and
    ``saved_tokens`` (words that need no second computation from this node down, if
    each opening is computed once). The ends: ``node`` and ``conv_id``.

    Equal conversations are counted first. Tasks then peel sorted ranges of
    different ones (see ``peel``), so nodes are found and summed up together. What reaches
    over a range's borders, two rows for each, is peeled in the same way until
    one range holds the rest.

    A null role or text counts as empty. Turns follow their number, null first, and
    repeated rows are repeated turns. Rows without ``conv_id`` belong to no
    conversation; an empty table has no nodes. Other columns are ignored.
    """
    paths = settle(conversation_paths(turns, members))
    none = F.lit(0).cast("bigint")
    tally = F.array(F.min("conv_id"), F.count("*"), none, none, none)
    rest, whole, nodes = paths.groupBy("path").agg(F.array(tally).alias("tallies")), False, None
    while True:
        ranges = rest.coalesce(1) if whole else rest.repartitionByRange("path")
        in_order = ranges.sortWithinPartitions("path").select("path", "tallies")
        peeled = settle(in_order.mapInArrow(lambda batches, whole=whole: _peel_sorted(batches, whole), PEELED))
        found = peeled.where("node is not null").drop("path", "tallies")
        nodes = found if nodes is None else nodes.union(found)
        if whole:
            break
        rest = peeled.where("node is null").select("path", "tallies")
        rows, turns_left = rest.agg(F.count("*"), F.sum(F.size("path"))).first()
        whole = rows < LEAST_ROWS or turns_left < CHUNK_TURNS
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").select("node", "depth", "conv_id", "parent_conv_id", *TALLIES),
            paths.select(node_name(F.col("path")).alias("node"), "conv_id"))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str, list]]:
    for node, run in groupby(zip(*(c.to_pylist() for c in batch.columns)), itemgetter(0)):
        yield node, list(run)


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [(node, run[0][1], ",".join(str(i) for _, i in run)) for node, run in _runs(batch)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["node", "first_id", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest = None, None
    result = lambda: pa.RecordBatch.from_pydict({"node": [current], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for node, run in _runs(batch):
            if node == current:
                digest.update(b",")
            else:
                if current is not None:
                    yield result()
                current, digest = node, hashlib.sha256()
            digest.update(",".join(ids for _, ids in run).encode())
    if current is not None:
        yield result()


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the SHA-256 of the ascending ``conv_id`` of the conversations that end there, with commas between.

    Identifiers are sorted and joined in ranges, so that however many
    conversations are equal, the task that takes their digest reads a few long rows, one after another.
    """
    ranges = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ranges.select("node", "conv_id").mapInArrow(_join_ids, "node string, first_id long, ids string")
    in_order = joined.repartition("node").sortWithinPartitions("node", "first_id").select("node", "ids")
    return in_order.mapInArrow(_digest_ids, "node string, ends_sha256 string")
