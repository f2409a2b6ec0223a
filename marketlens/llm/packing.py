"""Packing documents into as few fixed-length token sequences as possible.

Documents are dealt to partitions, and each packs its own by best fit, longest first. A lower
bound from dual feasible functions certifies partitions that need no fewer sequences. Others
have a gap: they put the documents of all sequences with room back; certified ones put back
only their emptiest. These documents are dealt anew and packed again, until one partition has packed them all, the
total meets the bound of the whole corpus, or a round no longer saves a sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import prepare_python, stage
from marketlens.llm.tokens import Vocabulary

CAPACITY = 2048
PARTITION_PIECES = 100_000
_PACKED = "item long, length long, sequence_id long, offset long, reopened boolean"


def token_pieces(docs: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY, end_id: int = 0,
                 text: str = "text", key: str = "doc_id") -> DataFrame:
    """The pieces to pack: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.

    Only documents of more than ``capacity`` ids (with the closing ``end_id``) are cut; all
    their pieces but the first are full. A null text is empty. Repeated rows are each packed.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.append(ids, np.array(end_id, encoder.dtype)).astype("<u4")
                stop, piece, start = (len(ids) - 1) % capacity + 1, 0, 0
                while start < len(ids):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    prepare_python(docs.sparkSession)
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sequences_needed(counts: np.ndarray) -> int:
    """A lower bound on the sequences for ``counts[x]`` pieces of each length x up to capacity.

    A dual feasible function maps lengths so that what fits in a sequence still does; the
    mapped total over the capacity is then a bound. Two families are tried: one rounds long
    pieces up to a whole sequence and ignores short ones, the other rounds to fractions.
    """
    capacity = len(counts) - 1
    x = np.arange(capacity + 1)
    tokens, number = np.cumsum(counts * x), np.cumsum(counts)
    short = np.arange(capacity // 2 + 1)  # below this length, pieces are ignored
    middle = tokens[capacity - short] - np.where(short > 0, tokens[short - 1], 0)
    best = int((middle + capacity * (number[-1] - number[capacity - short])).max())
    bound = -(-best // capacity)
    for k in range(1, 33):
        scaled = (k + 1) * x
        # In units of 1 / (k * capacity): exact in integers.
        mapped = np.where(scaled % capacity == 0, k * x, scaled // capacity * capacity)
        bound = max(bound, -(-int((mapped * counts).sum()) // (k * capacity)))
    return bound


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, int]:
    """Best fit for ``lengths``, longest first: each piece's sequence and offset, and how many
    sequences there are. Open sequences are found by a bit mask of the free lengths in use."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask, opened = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = mask >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            chosen = with_room[free].pop()
            if not with_room[free]:
                mask ^= 1 << free
        else:
            free, chosen, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = chosen, capacity - free
        if free > length:
            with_room[free - length].append(chosen)
            mask |= 1 << (free - length)
    return sequence, offset, opened


def _pack_partitions(items: DataFrame, partitions: int, round_: int, capacity: int) -> DataFrame:
    def run(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        lengths = rows["length"].to_numpy()
        sequence, offset, opened = best_fit(lengths, capacity)
        fill = np.bincount(sequence, lengths, opened)
        certified = opened == sequences_needed(np.bincount(lengths, minlength=capacity + 1))
        again = np.arange(opened) == fill.argmin() if certified else fill < capacity
        return pd.DataFrame({"item": rows["item"], "length": lengths, "offset": offset, "reopened": again[sequence],
                             "sequence_id": sequence + (int(group[0]) << 24) + (round_ << 56)})[
                                 ["item", "length", "sequence_id", "offset", "reopened"]]

    dealt = F.pmod(F.xxhash64(F.lit(round_), F.col("item")), F.lit(partitions))
    return items.select("item", "length", dealt.alias("partition")).groupBy("partition").applyInPandas(run, _PACKED)


def pack(pieces: DataFrame, capacity: int = CAPACITY, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Every piece gets its place; the pieces of a sequence follow each other without gaps.
    """
    pieces = stage(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    by_length = pieces.groupBy("length").count().collect()  # at most ``capacity`` rows
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_length:
        counts[row["length"]] = row["count"]
    needed = sequences_needed(counts)

    waiting, left, settled, used = pieces, int(counts.sum()), [], 0
    best, round_, before = None, 0, None
    while True:
        partitions = -(-left // partition_pieces) or 1
        packed = stage(_pack_partitions(waiting, partitions, round_, capacity), "packed")
        facts = packed.agg(F.count("*").alias("pieces"), F.count_distinct("sequence_id").alias("sequences"),
                           F.count_if("reopened").alias("reopened")).first()
        if facts.pieces != left:
            raise RuntimeError(f"{left} pieces were to be packed, but {facts.pieces} were")
        total = used + facts.sequences
        if best is not None and total >= best:  # these pieces keep their places of the round before
            settled.append(before)
            break
        if partitions == 1 or total <= needed or not facts.reopened:
            settled.append(packed)
            break
        settled.append(packed.where("not reopened"))
        used += packed.where("not reopened").agg(F.count_distinct("sequence_id")).first()[0]
        waiting = before = packed.where("reopened")
        best, left, round_ = total, facts.reopened, round_ + 1
    places = settled[0]
    for more in settled[1:]:
        places = places.union(more)
    return pieces.join(places.select("item", "sequence_id", "offset"), "item").drop("item")
