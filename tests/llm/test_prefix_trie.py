"""The trie of conversations against one built turn by turn in a dictionary. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from churnlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def built_by_hand(turns, ids=()):
    """All trie rows, from (conv_id, turn, role, text) rows; the quadratic version."""
    talks = {i: [] for i in ids}
    for c, turn, role, text in turns:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in talks.items()}
    nodes = {t[:d] for t in talks.values() for d in range(len(t) + 1)}
    members = {n: [c for c, t in talks.items() if t[: len(n)] == n] for n in nodes}
    found = set()
    for n in nodes:
        below = [m for m in nodes if m[: len(n)] == n]
        ends = ",".join(map(str, sorted(c for c, t in talks.items() if t == n)))
        found.add((min(members[n]), len(n), min(members[n[:-1]]) if n else None, len(members[n]),
                   sum(len(m) == len(n) + 1 for m in below),
                   sum(not any(len(o) == len(m) + 1 and o[:-1] == m for o in below) for m in below),
                   sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m), hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.fixture
def turns():
    rng = random.Random(8)
    rows = []
    for c in range(120):  # few different turns, so that openings are shared at all depths
        for turn in range(rng.randint(0, 6)):
            rows.append((c, turn, rng.choice(["user", "assistant"]) if turn > 2 else "user", rng.choice(["hi", "où?", ""])))
    rows += [(c, turn, "user", "same again") for c in range(5000, 5040) for turn in range(3)]
    rows += [(200, None, None, None), (200, 0, "user", "hi"), (201, 0, "", ""), (201, 1, "user", "hi"), (None, 0, "user", "lost")]
    return rows + [(202, 1, "user", "b"), (202, 1, "user", "a"), (203, 1, "user", "a"), (203, 1, "user", "b"), (203, 1, "user", "b")]


def test_every_node_equals_the_slow_version(spark, turns, monkeypatch):
    monkeypatch.setattr(prefix_trie, "BLOCK", 2)
    monkeypatch.setattr(prefix_trie, "PIECE", 7)
    rows = spark.createDataFrame([(*t, "other") for t in turns], SCHEMA).repartition(3)
    silent = spark.createDataFrame([(300,), (0,), (301,), (301,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(rows, silent).collect()
    expected = built_by_hand(turns, [0, 300, 301])
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_a_long_conversation_and_its_beginning(spark):
    rows = [(k, turn, "user", f"turn {turn}") for k, n in ((1, 2500), (2, 1200)) for turn in range(n)]
    found = {r.depth: r for r in prefix_trie.prefix_trie(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()}
    shared = [len(f"turn {turn}") for turn in range(1200)]
    assert len(found) == 2501 and all(r.n_leaves == 1 and r.n_convs == (2 if d <= 1200 else 1) for d, r in found.items())
    assert all(found[d].saved_tokens == sum(shared[max(d - 1, 0) :]) for d in (0, 1, 700, 1000, 1001, 1200, 1201, 2500))


def test_no_conversations_give_no_rows_and_silent_ones_a_root(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.prefix_trie(none).count() == 0
    silent = prefix_trie.prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()
    assert set(map(tuple, silent)) == built_by_hand([], [3, 4])
