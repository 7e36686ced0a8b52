"""The trie of shared turns against plain dictionaries."""

import hashlib
import random

from fraudscope.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_trie(conversations):
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv_id)
    rows = set()
    for node, found in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node))
        rows.add((
            min(found), len(node), min(members[node[:-1]]) if node else None, len(found),
            sum(len(n) == len(node) + 1 for n in below), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


def result(df):
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return [tuple(r) for r in df.select(names).collect()]


def test_trie_equals_plain_dictionaries(spark):
    # Made-up turns: few texts, so that many conversations begin alike.
    rng = random.Random(3)
    conversations = {}
    for conv_id in rng.sample(range(-300, 20_000), 400):
        turns = [(rng.choice(["user", "assistant"]), rng.choice(["", "a", "é b", "ccc"])) for _ in range(rng.randint(1, 5))]
        conversations[conv_id] = tuple(turns)
    conversations |= {i: (("user", "same"),) * 3 for i in range(50_000, 50_300)}
    rows = [(c, i - 1 or None, *t, "clash") for c, turns in conversations.items() for i, t in enumerate(turns, 1)]
    rng.shuffle(rows)
    gathered = trie.gather_turns(spark.createDataFrame(rows, SCHEMA).repartition(5))
    empty = gathered.selectExpr("-conv_id - 1000000 conv_id", "slice(turns, 1, 0) turns").where("conv_id % 50 = 0")
    expected = plain_trie(conversations | {r.conv_id: () for r in empty.collect()})
    for chunk in (trie.CHUNK_TURNS, 40):
        found = result(trie.conversation_trie(gathered.union(empty), chunk))
        assert len(found) == len(set(found)) == len(expected) and set(found) == expected


def test_all_sizes_of_tree_nodes():
    rng = random.Random(1)
    for spread in (3, 20, 60, 300, 70_000):
        root, keys = trie.Branch(), {}
        for value in range(800):
            turns = tuple(rng.randrange(spread) for _ in range(rng.randint(0, 4)))
            keys.setdefault(turns, []).append(value)
            trie.insert(root, b"".join(t.to_bytes(trie.TURN_BYTES, "big") for t in turns), value)
        found, paths = {}, []
        for up, depth, turn, ends in trie.whole_turns(root):
            paths.append(paths[up] + (turn,) if up >= 0 else ())
            assert len(paths[-1]) == depth and paths[-1] not in found
            found[paths[-1]] = ends
        assert {k: v for k, v in found.items() if v} == keys
        assert set(found) == {k[:i] for k in keys for i in range(len(k) + 1)} | {()}


def test_odd_rows(spark):
    rows = [
        (1, None, None, None, "x"), (1, 0, "user", "hello", None), (None, 0, "user", "lost", None),
        (2, 5, "", "", None), (2, 5, "user", "hello", None), (3, 0, "user", "hello", None), (3, 0, "user", "hello", None),
    ]
    rows += [(4, i, "user", str(i), None) for i in range(30_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {(r[0], r[1]): r for r in result(trie.conversation_trie(trie.gather_turns(table)))}
    assert len(found) == 1 + 2 + 2 + 30_000
    assert found[1, 0][2:6] == (None, 4, 3, 3) and found[1, 2][2:6] == (1, 2, 0, 1) and found[1, 0][6] == len("hello")
    assert found[1, 2][7] == hashlib.sha256(b"1,2").hexdigest() and found[4, 30_000][2] == 4
    assert trie.conversation_trie(trie.gather_turns(table.limit(0))).count() == 0
