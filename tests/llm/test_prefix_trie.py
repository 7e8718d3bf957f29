"""The trie of conversations against a plain one in memory."""

import hashlib
from collections import defaultdict

from ripplerank.llm import prefix_trie
from ripplerank.llm.prefix_trie import conversation_trie, ends_digests
from tests.conftest import data_dir
from tests.llm.texts import rows_of

SCHEMA = "conv_id long, turn long, role string, text string, path string, depth int"


def plain_trie(conversations):
    """Nodes of {conv_id: [(role, text), ...]} as {opening: values}."""
    members, ends = defaultdict(set), defaultdict(list)
    for c, turns in conversations.items():
        ends[tuple(turns)].append(c)
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
    children = defaultdict(list)
    for opening in members:
        if opening:
            children[opening[:-1]].append(opening)
    out = {}
    for opening in sorted(members, key=len, reverse=True):
        below = [out[o] for o in children[opening]]
        own = (len(members[opening]) - 1) * len(opening[-1][1].encode().split()) if opening else 0
        out[opening] = (
            min(members[opening]), len(opening), min(members[opening[:-1]]) if opening else None, len(members[opening]), len(below),
            sum(b[5] for b in below) or 1, own + sum(b[6] for b in below),
            hashlib.sha256(",".join(map(str, sorted(ends[opening]))).encode()).hexdigest())
    return sorted(out.values(), key=str)


def trie_rows(turns, members=None):
    nodes, ends = conversation_trie(turns, members)
    found = nodes.join(ends_digests(ends), "node", "left")
    none = hashlib.sha256().hexdigest()
    return sorted(((r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"],
                    r["ends_sha256"] or none) for r in rows_of(found)), key=str)


def by_conversation(rows):
    turns = defaultdict(list)
    for r in rows:
        if r["conv_id"] is not None:
            turns[r["conv_id"]].append(r)
    number = lambda r: (r["turn"] is not None, r["turn"] or 0)
    return {c: [(r["role"] or "", r["text"] or "") for r in sorted(rs, key=number)] for c, rs in turns.items()}


def test_matches_plain_trie_on_made_up_turns(spark):
    # Made up: shared openings, equal conversations, nulls, repeated rows, a long text, clashing extra columns.
    hello, reply = ("user", "hello  there"), ("assistant", "hi\nyou")
    chats = {3: [hello, reply, ("user", "bye")], 12: [hello, reply], 5: [hello], 7: [hello, reply, ("user", "word " * 50_000)],
             8: [hello, reply], 9: [("user", None), (None, "x")], 10: [("user", ""), ("", "x")], 40: [("us", "erhello  there")],
             11: [hello] * 300, 13: [hello] * 299}
    rows = [(c, i, role, text, "clash", 1) for c, turns in chats.items() for i, (role, text) in enumerate(turns)]
    rows += [(14, None, *reply, None, None), (14, 0, *hello, None, None), (15, 1, *hello, None, None), (15, 1, *hello, None, None),
             (None, 0, *hello, None, None)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    expected = by_conversation(rows_of(turns))
    assert trie_rows(turns) == plain_trie(expected)
    turnless = spark.createDataFrame([(1,), (5,), (None,)], "conv_id long")
    assert trie_rows(turns, turnless) == plain_trie(expected | {1: []})


def test_ranges_of_any_size_give_the_same_trie():
    # Made up: conversations that branch again and again, cut into ranges of three.
    rows = [{"path": [{"digest": d, "words": len(d)} for d in p], "tallies": [[i, 1, 0, 0, 0]]}
            for i, p in enumerate(sorted([list(f"{n:b}") for n in range(1, 200)] + [[]]))]
    expected, _ = prefix_trie.peel(rows, whole=True)
    nodes = []
    while len(rows) > 3:
        parts = [prefix_trie.peel(rows[i : i + 3], whole=False) for i in range(0, len(rows), 3)]
        nodes += [n for found, _ in parts for n in found]
        rows = [{"path": path, "tallies": tallies} for _, left in parts for path, tallies in left]
    assert sorted(nodes + prefix_trie.peel(rows, whole=True)[0], key=str) == sorted(expected, key=str)


def test_many_equal_conversations(spark):
    turns = spark.range(40_000).selectExpr("id div 2 as conv_id", "id % 2 as turn", "'user' as role", "'same ' || id % 2 as text")
    assert trie_rows(turns) == plain_trie({c: [("user", "same 0"), ("user", "same 1")] for c in range(20_000)})


def test_given_conversations(spark):
    turns = spark.read.parquet(data_dir("sf0.01") + "/conversations.parquet")
    assert trie_rows(turns) == plain_trie(by_conversation(rows_of(turns)))


def test_no_conversations_have_no_nodes(spark):
    assert trie_rows(spark.createDataFrame([], SCHEMA)) == []
