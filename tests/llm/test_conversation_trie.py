"""The conversation trie against nested lists; all turns are made up."""

import random
from collections import defaultdict

from blotter.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node int"


def expected_nodes(conversations):
    """``conv_id, depth: parent, n_convs, n_children, n_leaves, saved`` by walking every beginning."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for beginning in members:
        if beginning:
            children[beginning[:-1]].append(beginning)
    totals = {}
    for b in sorted(members, key=len, reverse=True):
        saved = (len(members[b]) - 1) * len(b[-1][1].split()) if b else 0
        below = [totals[c] for c in children[b]]
        totals[b] = (sum(t[0] for t in below) or 1, saved + sum(t[1] for t in below))
    return {(min(m), len(b)): (min(members[b[:-1]]) if b else None, len(m), len(children[b]), *totals[b]) for b, m in members.items()}


def nodes(trie):
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in trie.nodes.collect()}


def test_totals_match_a_walk_over_all_beginnings(spark):
    draw = random.Random(3)
    trunk = [("user", f"w{i} and more") for i in range(40)]
    conversations = {c: trunk[:draw.randint(0, 40)] + [("user", f"x{draw.randint(0, 2)}") for _ in range(draw.randint(0, 4))] for c in range(60)}
    conversations |= {c: trunk for c in range(60, 90)}  # copies, a third of all
    rows = [(c, i, *t, 0, 0) for c, turns in conversations.items() for i, t in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    # Bands of three depths: several rounds of completed totals.
    trie = conversation_trie.build_trie(spark.createDataFrame(rows, SCHEMA), ids, band=3)
    assert nodes(trie) == expected_nodes(conversations)
    same = defaultdict(list)
    for c, turns in conversations.items():
        same[tuple(turns)].append(c)
    first = {beginning: min(c for c, t in conversations.items() if tuple(t[:len(beginning)]) == beginning) for beginning in same}
    assert {r.conv_id: (r.node_conv_id, r.depth) for r in trie.ends.collect()} == {
        c: (first[tuple(t)], len(t)) for c, t in conversations.items()}


def test_odd_turns(spark):
    rows = [(1, None, "user", "first", 0, 0), (1, 0, None, None, 0, 0), (1, 0, None, None, 0, 0), (None, 5, "user", "first", 0, 0), (None, 7, "", "", 0, 0)]
    got = nodes(conversation_trie.build_trie(spark.createDataFrame(rows, SCHEMA)))
    # The conversation without an id begins like the other and sorts first.
    assert got == {(None, 0): (None, 2, 1, 1, 1), (None, 1): (None, 2, 1, 1, 1), (None, 2): (None, 2, 1, 1, 0), (1, 3): (None, 1, 0, 1, 0)}
    assert conversation_trie.build_trie(spark.createDataFrame([], SCHEMA)).nodes.count() == 0


def test_a_long_conversation_is_cut_into_stretches(spark):
    rows = [(1, i, "user", f"turn {i}", 0, 0) for i in range(3000)] + [(2, i, "user", f"turn {i}", 0, 0) for i in range(2000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = conversation_trie.number_turns(frame, ["text"]).where("conv = 1").collect()
        trie = conversation_trie.build_trie(frame)
        got = nodes(trie)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len({r.stretch for r in numbered}) > 1 and all(r.text == f"turn {r.place}" for r in numbered)
    assert len(got) == 3001 and got[1, 0] == (None, 2, 1, 1, 4000) and got[1, 2000] == (1, 2, 1, 1, 2) and got[1, 2001] == (1, 1, 1, 1, 0)
