"""Near-duplicates by SimHash, with links found by the pigeonring principle.

A document's fingerprint has a bit set if more than half of its shingles' hashes have it. Two
documents are linked when their fingerprints differ in at most ``max_bits`` bits.

Cut the 64 bits into a ring of seven segments. If two fingerprints differ in at most three
bits, then from some segment on, every chain of l segments holds at most 3 * l / 7 of them: the
first two segments agree, and of the next two one does. Fingerprints that agree so share one of
14 keys of 27 or 28 bits. Within a key, pairs must keep the budget of every chain length before
their whole distance is checked.

Near copies of one text may crowd a key. Fingerprints in a crowded key are compared through
finer keys instead, which leave only 12 bits open: such a key can't hold more than 4096.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.staging import prepare_python, stage

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
CROWDED = 4096

_WIDTHS = (10, 9, 9, 9, 9, 9, 9)
_ALL = (1 << 64) - 1


def _segments() -> list[int]:
    masks, low = [], 0
    for width in _WIDTHS:
        masks.append(((1 << width) - 1) << low)
        low += width
    return masks


def _ring_keys(max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """For each kind of key: the bits that must agree, and the chain's masks with their budgets."""
    masks, n = _segments(), len(_WIDTHS)
    budget = [max_bits * length // n for length in range(n + 1)]
    keys = []
    for start in range(n):
        ring = [masks[(start + i) % n] for i in range(n)]
        chain = [(sum(ring[:length]), budget[length]) for length in range(1, n + 1)]
        fixed = ring[0] | ring[1]
        keys += [(fixed | ring[2], chain), (fixed | ring[3], chain)]
    return keys


def _fine_keys(max_bits: int) -> list[int]:
    """Masks that leave out any ``max_bits`` of 16 groups of 4 bits."""
    return [_ALL - sum(0xF << 4 * g for g in groups) for groups in combinations(range(16), max_bits)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one UTF-8 text; a text without words has zero."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(len(words) - shingle_words + 1, 1)
    starts = np.concatenate([[0], ends[:n - 1]]).tolist()
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        counts += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a signed integer) of each whole text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").cast(pa.binary())
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    prepare_python(docs.sparkSession)
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, fingerprint long")


def _forest(members: np.ndarray, chain: list[tuple[int, int]]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect the members of one key as all pairs within the budgets would."""
    roots, leaves = [], []
    rest = members
    while len(rest) > 1:
        root, rest, front = rest[:1], rest[1:], rest[:1]
        while len(front) and len(rest):
            part, front = front[:64], front[64:]
            differs = part[:, None] ^ rest[None, :]
            near = np.ones(differs.shape, bool)
            for mask, budget in chain:
                near &= np.bitwise_count(differs & np.uint64(mask)) <= budget
            near = near.any(axis=0)
            if near.any():
                reached = rest[near]
                roots.append(np.repeat(root, len(reached)))
                leaves.append(reached)
                front, rest = np.concatenate([front, reached]), rest[~near]
    return roots, leaves


def _links(keyed: DataFrame, chains: list[list[tuple[int, int]]]) -> DataFrame:
    """Links within each key of ``keyed`` (``kind``, ``shared``, ``fingerprint``)."""
    masks, budgets = (np.array([[link[i] for link in chain] for chain in chains], np.uint64) for i in (0, 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in _with_end(batches):
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])], axis=1)
            if not held.shape[1]:
                continue
            new = np.flatnonzero((np.diff(held[0]) != 0) | (np.diff(held[1]) != 0)) + 1
            cuts = np.concatenate([[0], new, [held.shape[1]] if batch is None else []]).astype(np.int64)
            # Most keys hold two fingerprints; these are checked together.
            first = cuts[:-1][np.diff(cuts) == 2]
            kind, a, b = held[0, first], held[2, first].view(np.uint64), held[2, first + 1].view(np.uint64)
            near = (np.bitwise_count((a ^ b)[:, None] & masks[kind]) <= budgets[kind]).all(axis=1)
            roots, leaves = [a[near]], [b[near]]
            for i in np.flatnonzero(np.diff(cuts) > 2).tolist():
                low, high = cuts[i], cuts[i + 1]
                a, b = _forest(held[2, low:high].view(np.uint64), chains[held[0, low]])
                roots += a
                leaves += b
            held = held[:, cuts[-1]:]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (roots, leaves)],
                                             names=["a", "b"])

    return (keyed.repartition("kind", "shared").sortWithinPartitions("kind", "shared")
            .mapInArrow(run, "a long, b long"))


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    mask = F.explode(F.array(*(F.struct(F.lit(i).alias("kind"), F.lit(_signed(m)).alias("mask"))
                               for i, m in enumerate(masks)))).alias("key")
    return prints.select("fingerprint", mask).select(
        "key.kind", F.col("fingerprint").bitwiseAND(F.col("key.mask")).alias("shared"), "fingerprint")


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct ``fingerprint`` values of ``prints`` as all
    pairs within ``max_bits`` (at most 3) would. Their number is linear in that of the prints."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the segments are laid out for at most 3 differing bits")
    ring = _ring_keys(max_bits)
    keyed = _keyed(prints, [mask for mask, _ in ring])
    crowded = keyed.groupBy("kind", "shared").count().where(F.col("count") > CROWDED).select("kind", "shared")
    sparse = _links(keyed.join(crowded, ["kind", "shared"], "left_anti"), [chain for _, chain in ring])
    dense = keyed.join(crowded, ["kind", "shared"], "left_semi").select("fingerprint").distinct()
    fine = _fine_keys(max_bits)
    return sparse.union(_links(_keyed(dense, fine), [[(_ALL, max_bits)]] * len(fine)))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed integer) and ``component_id`` of each document.

    ``component_id`` is the smallest id among the documents that a chain of links reaches.
    Null and wordless texts have the fingerprint zero and link like any other. Rows with a
    null id take part; a component of such rows alone has a null ``component_id``.
    """
    found = stage(fingerprints(docs, shingle_words, text, key), "fingerprints")
    prints = stage(found.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")), "distinct-prints")
    roots = connected_components(link_fingerprints(prints, max_bits))
    grouped = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(least, "root").select(F.col("fingerprint").alias("_print"), "component_id")
    return found.join(named, found["fingerprint"] == named["_print"]).drop("_print")


def hex_digits(fingerprint: str | Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
