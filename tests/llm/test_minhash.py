"""Near-duplicates by MinHash against a comparison of all pairs of sets."""

from __future__ import annotations

import random

import numpy as np

from marketlens.llm import minhash


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def _components(rows):
    sets = [_shingles(text) for _, text in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and 100 * len(a & b) >= 85 * len(a | b) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {r: min((rows[i][0] for i in range(len(rows)) if root[i] == r and rows[i][0] is not None), default=None) for r in set(root)}
    return sorted(((i, len(s), least[r]) for (i, _), s, r in zip(rows, sets, root)), key=str)


def test_groups_equal_all_pairs(spark, corpus, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_SETS", 8)
    rng = random.Random(4)
    rows = [(row[0], row[1]) for row in corpus]
    base = [f"word{i}" for i in range(120)]
    for i in range(70):  # copies with up to 9 changed words, at and around the threshold
        copy = list(base)
        for _ in range(i % 10):
            copy[rng.randrange(120)] = f"other{i}"
        rows.append((5000 - i, " ".join(copy)))
    rows += [(None, rows[3][1]), (None, "only once, and without an id"), rows[5]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    found = minhash.near_duplicates(docs.repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == _components(rows)


def test_empty_table(spark, no_docs):
    assert minhash.near_duplicates(no_docs).count() == 0


def test_coordinates_estimate_similarity():
    rng = np.random.default_rng(1)
    shared, own = rng.integers(1 << 63, size=900, dtype=np.uint64), rng.integers(1 << 63, size=(2, 50), dtype=np.uint64)
    a, b = (minhash.signature(np.unique(np.concatenate([shared, o]))) for o in own)
    assert abs((a == b).mean() - 0.9) < 0.08
