"""Near-duplicates by circulant MinHash, confirmed on the full sets of shingles.

A document is the set of its word shingles, each falling into one of ``UNIVERSE`` places. A
first permutation moves the places; a second one, shifted by one place for each coordinate,
gives the values whose least is the coordinate. Two permutations thus stand in for hundreds.

Bands of coordinates find candidates: two sets with a similarity of 0.85 agree in no band with
a chance of one in a million. Equal sets count as one from the start. One bit of each
coordinate is kept as a sketch; pairs whose sketches differ too much for the threshold, or
whose sizes do, are not looked at further.

Only connections matter, so the members of a band key need not all be compared. Each key has a
pivot, the member that shares most keys with others, and every member is held against the
likeliest of its pivots. All members that came under one pivot then form a group. Those outside
the group's largest component visit the others, which are dealt to blocks of bounded size, and
a visitor is compared with a whole block at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.staging import prepare_python, stage

SHINGLE_WORDS = 3
THRESHOLD = 85  # per cent
BANDS, BAND_ROWS = 36, 7
UNIVERSE = 1 << 20
# Of the sketch's 252 bits, 19 differ on average at the threshold; more than 48 do once in 10^8 pairs.
SKETCH_BITS = 48
BLOCK_SETS = 512

_SEED = 42
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SKETCH = [f"sketch_{i}" for i in range(4)]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _MIX
    return x ^ x >> np.uint64(29)


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first permutation, all windows of the second, and multipliers for bands and shingles."""
    rng = np.random.default_rng(_SEED)
    first, second = (rng.permutation(UNIVERSE).astype(np.uint32) for _ in range(2))
    around = np.concatenate([second, second[:BANDS * BAND_ROWS - 1]])
    factors = rng.integers(1 << 63, size=64, dtype=np.uint64) | np.uint64(1)
    return first, np.lib.stride_tricks.sliding_window_view(around, BANDS * BAND_ROWS), factors


def shingles(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The different 64-bit shingle hashes of one UTF-8 text, in ascending order."""
    words = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return np.zeros(0, np.uint64)
    factors = _permutations()[2]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    total = np.full(n, width, np.uint64)
    for i in range(width):
        total += hashes[i:i + n] * factors[i]
    return np.unique(_mixed(total))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The coordinates of a set of shingles that isn't empty."""
    first, windows, _ = _permutations()
    places = first[(hashes >> np.uint64(44)).astype(np.int64)]
    least = windows[places[0]]
    for start in range(0, len(places), 2048):
        least = np.minimum(least, windows[places[start:start + 2048]].min(axis=0))
    return least


def _signed_docs(docs: DataFrame, shingle_words: int, text: str, key: str) -> DataFrame:
    """Each document with its number of shingles, a checksum of the set, band keys and sketch."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _permutations()[2]
        for batch in batches:
            n = batch.num_rows
            sizes, prints, signs = np.zeros(n, np.int64), np.zeros((n, 2), "<i8"), np.zeros((n, BANDS * BAND_ROWS), np.uint64)
            for i, value in enumerate(pc.fill_null(batch.column(2), "").cast(pa.binary())):
                found = shingles(value.as_py(), shingle_words)
                sizes[i], prints[i] = len(found), np.frombuffer(xxhash.xxh3_128_digest(found), "<i8")
                if len(found):
                    signs[i] = signature(found)
            bands = (signs.reshape(n, BANDS, BAND_ROWS) * factors[:BAND_ROWS]).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)
            bits = np.packbits(np.pad(signs & np.uint64(1), ((0, 0), (0, 4))).astype(np.uint8), axis=1).view("<i8")
            keys = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, _mixed(bands).view(np.int64).ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes), *(pa.array(p) for p in prints.T.copy()), keys,
                 *(pa.array(b) for b in bits.T.copy())],
                names=["doc_id", "text_hash", "n_shingles", "print_a", "print_b", "keys", *_SKETCH])

    prepare_python(docs.sparkSession)
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, text_hash long, n_shingles long, print_a long, print_b long, keys array<long>, "
             + ", ".join(f"{s} long" for s in _SKETCH))


def _full_sets(docs: DataFrame, wanted: DataFrame, shingle_words: int, text: str, key: str) -> DataFrame:
    """``node`` and all ``shingles`` of the documents that stand for the ``wanted`` sets."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), shingle_words).view(np.int64) for t in batch.column(1).cast(pa.binary())]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, np.concatenate(sets))],
                                             names=["node", "shingles"])

    texts = docs.select(F.col(key).cast("long").alias("_id"), F.col(text).alias("_text"))
    found = texts.join(wanted, texts["_id"].eqNullSafe(wanted["doc_id"]) & (F.xxhash64("_text") == wanted["text_hash"]))
    return found.select("node", "_text").mapInArrow(run, "node long, shingles array<long>").dropDuplicates(["node"])


def _may_link(threshold: int) -> Column:
    """Whether the sizes and sketches of ``a`` and ``b`` allow the threshold."""
    sizes = [F.col(f"{side}.n_shingles") for side in "ab"]
    return (100 * F.least(*sizes) >= threshold * F.greatest(*sizes)) & (_distance() <= SKETCH_BITS)


def _distance() -> Column:
    return sum((F.bit_count(F.col(f"a.{s}").bitwiseXOR(F.col(f"b.{s}"))) for s in _SKETCH), F.lit(0))


def _likeliest(members: DataFrame, pivots: DataFrame, threshold: int) -> DataFrame:
    """For each member, the nearest of its keys' pivots."""
    return (members.alias("a").join(pivots.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.node") != F.col("b.node"))
                                    & _may_link(threshold))
            .groupBy(F.col("a.node").alias("a")).agg(F.min(F.struct(_distance().alias("apart"), F.col("b.node").alias("b"))).alias("best"))
            .select("a", "best.b"))


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    a, b = (sets.select(F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")) for side in "ab")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(a, "a").join(b, "b").where(
        100 * common >= threshold * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _block_links(groups: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Links between the components within each group (``pivot``, ``node``, ``root``)."""
    sizes = (groups.groupBy("pivot", "root").agg(F.count("*").alias("n"))
             .groupBy("pivot").agg(F.max(F.struct("n", "root")).alias("main"), F.count("*").alias("n_roots"), F.sum("n").alias("n"))
             .where("n_roots > 1").select("pivot", F.col("main.root").alias("main_root"),
                                          F.ceil(F.col("n") / BLOCK_SETS).alias("n_blocks")))
    placed = groups.join(sizes, "pivot")
    residents = placed.select("pivot", F.pmod(F.xxhash64("node"), "n_blocks").alias("block"), F.lit(False).alias("visits"), "node", "root")
    visitors = placed.where(F.col("root") != F.col("main_root")).select(
        "pivot", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("block"), F.lit(True).alias("visits"), "node", "root")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, index = None, [], None
        for batch in batches:
            a, b = [], []
            pivots, blocks, visits, nodes, roots = (c.to_pylist() for c in batch.columns[:5])
            sets_of, ends = batch.column(5).flatten().to_numpy(), batch.column(5).value_lengths().to_numpy().cumsum()
            for *at, visit, node, root, own in zip(pivots, blocks, visits, nodes, roots, np.split(sets_of, ends[:-1])):
                if at != block:
                    block, rows, index = at, [], None
                if not visit:
                    rows.append((node, root, own.copy()))
                    continue
                index = index or _Block(rows)
                found = index.similar(own, root, threshold)
                a += [node] * len(found)
                b += found
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    rows = stage(residents.union(visitors), "visits").join(sets, "node")
    return (rows.select("pivot", "block", "visits", "node", "root", "shingles").repartition("pivot", "block")
            .sortWithinPartitions("pivot", "block", "visits").mapInArrow(run, "a long, b long"))


class _Block:
    """The full sets of a block, searched by shingle."""

    def __init__(self, rows: list[tuple[int, int, np.ndarray]]):
        self.nodes, self.roots = (np.array([r[i] for r in rows], np.int64) for i in (0, 1))
        self.sizes = np.array([len(r[2]) for r in rows], np.int64)
        shingle = np.concatenate([r[2] for r in rows]) if rows else np.zeros(0, np.int64)
        order = np.argsort(shingle, kind="stable")
        self.shingle, self.owner = shingle[order], np.repeat(np.arange(len(rows)), self.sizes)[order]

    def similar(self, own: np.ndarray, root: int, threshold: int) -> list[int]:
        """One linked member of each component other than ``root``."""
        low, high = (np.searchsorted(self.shingle, own, side) for side in ("left", "right"))
        count = high - low
        at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        common = np.bincount(self.owner[at], minlength=len(self.nodes))
        linked = (100 * common >= threshold * (self.sizes + len(own) - common)) & (self.roots != root)
        return self.nodes[linked][np.unique(self.roots[linked], return_index=True)[1]].tolist()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: int = THRESHOLD,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_shingles`` (different ones) and ``component_id`` of each document.

    Documents are linked if their common shingles are at least ``threshold`` per cent of all
    shingles of both. ``component_id`` is the smallest id that a chain of links reaches. A text
    with fewer than ``shingle_words`` words has one shingle, its words; a null text or one
    without words has none and is linked with nothing. Rows with a null id take part; a
    component of such rows alone has a null ``component_id``. Rows that repeat an id count one
    by one. All other columns are ignored.
    """
    signed = stage(_signed_docs(docs, shingle_words, text, key), "signed-documents")
    sets = stage(signed.where("n_shingles > 0").groupBy("print_a", "print_b").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("least"),
        F.any_value(F.struct("n_shingles", "keys", *_SKETCH)).alias("sign")).select(
            "print_a", "print_b", "least.doc_id", "least.text_hash", "sign.*")
        .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")

    keyed = sets.select("node", "n_shingles", *_SKETCH, F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n_sets")).where("n_sets > 1")
    members = stage(keyed.join(shared, "key"), "shared-keys")
    weights = stage(members.groupBy("node").agg(F.sum("n_sets").alias("weight")), "weights")
    wanted = sets.select("node", "doc_id", "text_hash").join(weights, "node", "left_semi")
    full = stage(_full_sets(docs, wanted, shingle_words, text, key), "full-sets")

    pivots = stage(members.join(weights, "node").groupBy("key").agg(
        F.max(F.struct("weight", "node", "n_shingles", *_SKETCH)).alias("top")).select("key", "top.*"), "pivots")
    pairs = stage(_likeliest(members, pivots, threshold), "candidates")
    links = stage(_confirmed(pairs, full, threshold), "links")
    groups = (members.join(pivots.select("key", F.col("node").alias("pivot")), "key").select("pivot", "node").distinct()
              .join(connected_components(links), "node", "left").withColumn("root", F.coalesce("root", "node")))
    more = stage(_block_links(stage(groups, "pivot-groups"), full, threshold), "more-links")
    roots = connected_components(links.union(more))

    grouped = sets.select("print_a", "print_b", "doc_id", "node").join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(least, "root").select("print_a", "print_b", "component_id")
    return signed.select("doc_id", "n_shingles", "print_a", "print_b").join(named, ["print_a", "print_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
