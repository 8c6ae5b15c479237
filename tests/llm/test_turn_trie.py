"""The conversation trie against a dictionary of prefixes, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from bridgeledger.llm import turn_trie

SCHEMA = "conv_id long, turn long, role string, text string, key long, depth string"


def brute_force(rows, ids):
    """Nodes as {prefix: row} for rows of (conv_id, turn, role, text)."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns.get(c, []))) for c in {*turns, *ids}}
    members = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def totals(node):
        below = [totals(c) for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        return sum(b[0] for b in below) or not below, saved + sum(b[1] for b in below)

    def digest(node):
        return hashlib.sha256(",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node)).encode()).hexdigest()

    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *map(int, totals(n)), digest(n))
            for n, m in members.items()}


def invented(rng, conversations, longest):
    words = ["yes", "no", "Größe?", "", None, "tell me more"]
    rows = []
    for c in range(conversations):
        for t in range(rng.randint(1, longest)):
            rows.append((c * 3, rng.choice([t, t, None]), rng.choice(["user", None]), words[min(rng.randrange(9), 5)]))
    return rows + rows[:5] + [(None, 1, "user", "no id")]


@pytest.mark.parametrize("block", [2, 64])
def test_nodes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(turn_trie, "BLOCK", block)
    monkeypatch.setattr(turn_trie, "STRETCH", 3)
    monkeypatch.setattr(turn_trie, "IDS", 7)
    rows = invented(random.Random(4), 120, 9)
    rows += [(1000 + c, t, "user", f"turn {t}") for c in range(12) for t in range(c + 1)]  # each hangs below the one before
    ids = [5000, 0]
    found = turn_trie.build(spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA),
                            spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute_force(rows, ids)


def test_no_conversations_have_no_nodes(spark):
    assert turn_trie.build(spark.createDataFrame([], SCHEMA)).count() == 0


def test_children_share_no_slot():
    rng = np.random.default_rng(1)
    trie, state = turn_trie.DoubleArray(4), np.zeros(1, np.int64)
    expected = {}
    for _ in range(6):
        pairs = np.unique(np.stack([rng.choice(state, 300), rng.integers(0, 90, 300)], 1), axis=0)
        trie.add(*pairs.T)
        state = trie.step(*pairs.T)
        expected |= dict(zip(map(tuple, pairs.tolist()), state.tolist(), strict=True))
    assert len(set(expected.values())) == len(expected)
    assert all(trie.check[trie.base[s] + c] == s and trie.base[s] + c == slot for (s, c), slot in expected.items())
