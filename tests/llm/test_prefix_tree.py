"""The tree of conversation beginnings against a plain version, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest

from tripscope.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def expected(rows: list[tuple]) -> set[tuple]:
    """Every node, found by listing the beginnings of all branched conversations."""
    own: dict[int, list] = {}
    for conv, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own.setdefault(conv, []).append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    whole = {}
    for conv, turns in own.items():
        taken = zlib.crc32(str(conv).encode()) % 9
        whole[conv] = tuple(own.get(conv - conv % 5, [])[:taken] + turns[taken:])
        for d in range(len(whole[conv]) + 1):
            members.setdefault(whole[conv][:d], []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in members)]
        spared = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(whole[c]) == len(node))
        out.add(
            (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
             sum(len(n) == len(node) + 1 for n in below), len(childless), spared, hashlib.sha256(ends.encode()).hexdigest())
        )
    return out


def made_up_rows() -> list[tuple]:
    r = random.Random(7)
    rows = []
    for conv in [*range(0, 60), 4100, 4101, 9000]:
        if conv in (15, 20):
            continue  # absent: others branch off nothing
        turns = [("user", "hello"), ("assistant", "yes?")] if conv % 3 else []
        turns += [(r.choice(["user", None]), r.choice(["one", "zwei ä", "", None])) for _ in range(r.randrange(0 if turns else 1, 9))]
        rows += [(conv, i if i or conv % 2 else None, role, text, "clash", 1) for i, (role, text) in enumerate(turns)]
    return rows


@pytest.mark.parametrize("ids", [2, 12])
def test_tree_matches_plain_version(spark, monkeypatch, ids):
    monkeypatch.setattr(prefix_tree, "LIST_IDS", ids)
    rows = made_up_rows()
    found = [tuple(r) for r in prefix_tree.conversation_tree(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()]
    assert set(found) == expected(rows) and len(found) == len(set(found))


def test_copies_null_ids_and_empty_table(spark):
    assert prefix_tree.conversation_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    copies = [(c * 5, t, "user", "same", None, None) for c in range(400) for t in range(2)] + [(None, 0, "user", "x", None, None)]
    found = [tuple(r) for r in prefix_tree.conversation_tree(spark.createDataFrame(copies, SCHEMA)).collect()]
    assert set(found) == expected(copies[:-1]) and len(found) == 3


def test_slot_table_is_gapless_and_checked():
    digests = prefix_tree.distinct(np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), dtype=np.uint64))
    table = prefix_tree.SlotTable(digests)
    assert sorted(table.slots(digests)) == list(range(len(digests)))
    others = digests.copy()
    others[:, 1] += np.uint64(1)  # the same first half
    assert (table.slots(others) == -1).all() and len(prefix_tree.SlotTable(digests[:0]).slots(digests)) == 5000
