"""The prefix trie and the role repair against plain versions; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest

from marketlens.llm import prefix_trie, role_repair, tree_sums

TURNS = "conv_id long, turn long, role string, text string, depth string"


@pytest.fixture(scope="module")
def turns(spark):
    """Shared beginnings, nulls, repeated turns, copies, one long conversation and a clashing column."""
    rng = random.Random(3)
    rows = []
    for conv_id in range(40):
        for turn in range(rng.choice([1, 2, 3, 5, 6])):
            role = rng.choice(["user", "assistant", "user", "system", None]) if rng.random() < .3 else ["user", "assistant"][turn % 2]
            rows.append((conv_id, turn, role, rng.choice(["Yes.", "No, never.", "maybe", " ", None]), "x"))
    rows += [(50, i, ["user", "assistant"][i % 2], f"Turn {i // 3}.", None) for i in range(90)]
    rows += [(51, *row[1:]) for row in rows if row[0] == 50]
    rows += [(52, None, "user", "First.", None), (52, 3, "user", "w " * 50_000 + "!", None), (None, 1, "user", "Whose?", None), rows[7]]
    return rows


def _by_conversation(rows):
    found = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            found[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv_id: [t[2:] for t in sorted(rows)] for conv_id, rows in found.items()}


def test_trie_equals_one_built_from_whole_prefixes(spark, turns):
    members, children = defaultdict(list), defaultdict(list)
    conversations = _by_conversation(turns) | {60: []}
    for conv_id, said in conversations.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    total = {}
    for prefix in sorted(members, key=len, reverse=True):
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].split()) if prefix else 0
        below = [total[c] for c in children[prefix]]
        total[prefix] = (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))
    ends = lambda prefix: ",".join(str(c) for c in sorted(members[prefix]) if len(conversations[c]) == len(prefix))
    want = {(min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), len(children[p]), *total[p],
             hashlib.sha256(ends(p).encode()).hexdigest()) for p, ids in members.items()}

    silent = spark.createDataFrame([(60,), (3,), (None,)], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(turns, TURNS).repartition(3), silent).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_empty_conversations(spark):
    nothing = spark.createDataFrame([], TURNS)
    assert prefix_trie.prefix_trie(nothing).count() == 0
    assert [df.count() for df in role_repair.repair_roles(nothing)] == [0, 0]


def test_subtree_sums_of_a_long_chain_with_branches(spark):
    parents = {0: None} | {i: i - 1 for i in range(1, 60)} | {100 + i: i for i in range(0, 60, 7)}
    want = {node: 0 for node in parents}
    for node in parents:
        above = node
        while above is not None:
            want[above] += node + 1
            above = parents[above]
    tree = spark.createDataFrame([(n, p, n + 1) for n, p in parents.items()], "node long, parent long, size long")
    assert dict(map(tuple, tree_sums.subtree_sums(tree, ["size"]).collect())) == want


def _cheapest_repair(rows):
    """Search over how many turns were read and what was last said, without a stack."""
    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, i, last, said = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(rows) and last in ("", "a"):
            return cost, audit, said
        steps = [(5, "I", i, r, ((name, ""),)) for r, name in (("u", "user"), ("a", "assistant"))]
        if i < len(rows):
            role, text, fault = rows[i]
            steps.append((2, "D", i + 1, last, ()))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault == "truncated" else 0
                steps.append((more, "K", i + 1, role[:1], ((role, text),)))
                steps += [(more + 1, "R", i + 1, r, ((name, text),)) for r, name in (("u", "user"), ("a", "assistant"))]
        for price, edit, at, role, new in steps:
            if edit == "D" or (last, role) in follows:
                heapq.heappush(heap, (cost + price, audit + edit, at, role, said + new))


@pytest.mark.parametrize("block_bytes", [role_repair.BLOCK_BYTES, 700])
def test_repair_is_the_cheapest(spark, turns, monkeypatch, block_bytes):
    monkeypatch.setattr(role_repair, "BLOCK_BYTES", block_bytes)
    report, repaired = role_repair.repair_roles(spark.createDataFrame(turns, TURNS))
    said = defaultdict(list)
    for row in sorted(repaired.where("edit != 'Delete'").collect(), key=lambda r: (r.conv_id, r.place)):
        said[row.conv_id].append((row.role, row.text))
    report = {row.conv_id: row for row in report.collect()}
    conversations = _by_conversation(turns)
    assert report.keys() == conversations.keys()
    for conv_id, rows in conversations.items():
        faults = []
        for i, (role, text) in enumerate(rows):
            end = text.strip()[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in rows[:i] else "truncated" if end not in ".!?" else None)
        cost, audit, want = _cheapest_repair([(*row, fault) for row, fault in zip(rows, faults)])
        row = report[conv_id]
        assert (row.cost, row.audit, said[conv_id]) == (cost, audit, list(want))
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    assert (report[52].gaps, report[50].gaps) == (0, 0)
