"""Documents as raw token ids in binary shards, with constant-time access by key.

A store is a folder. ``shards/NAME.ids`` holds the ids of consecutive documents as
little-endian unsigned integers, nothing else. ``shards/NAME.idx`` is that shard's index: a
minimal perfect hash over the document keys and, at each key's number, a fingerprint of the
key and where its ids start and end. ``catalog`` is a Parquet table that says which shard has
which document; it only names shards of tasks that succeeded, so files that a lost or repeated
task leaves behind are never read.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.perfect_hash import PerfectHash, scramble
from marketlens.llm.staging import prepare_python
from marketlens.llm.tokens import Vocabulary

_CATALOG = "doc_id long, copy long, shard int, file string, n_tokens long"
_NO_KEY = 1 << 40
_FINGERPRINT_SALT = 1 << 20


def _hashed(keys: np.ndarray, copies: np.ndarray, seed: int) -> np.ndarray:
    """64 bits for each document. Without repeated ids this is a permutation of the ids."""
    return scramble(scramble(keys, seed) + copies.astype(np.uint64))


class ShardIndex:
    """Where the documents of one shard lie, by key."""

    def __init__(self, seed: int, table: PerfectHash, fingerprints: np.ndarray, starts: np.ndarray,
                 ends: np.ndarray):
        self.seed, self.table, self.fingerprints = seed, table, fingerprints
        self.starts, self.ends = starts, ends

    @classmethod
    def build(cls, keys: np.ndarray, copies: np.ndarray, ends: np.ndarray) -> "ShardIndex":
        seed = 0
        while len(np.unique(hashed := _hashed(keys, copies, seed))) < len(keys):
            seed += 1
        table = PerfectHash.build(hashed)
        order = np.argsort(table.numbers(hashed))
        starts = np.concatenate([np.zeros(1, np.int64), ends])[:-1]
        return cls(seed, table, cls._fingerprint(hashed)[order], starts[order], ends[order])

    @staticmethod
    def _fingerprint(hashed: np.ndarray) -> np.ndarray:
        return (scramble(hashed, _FINGERPRINT_SALT) >> np.uint64(32)).astype(np.uint32)

    def find(self, keys: np.ndarray, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each document's ids in the shard; -1 for keys it doesn't hold."""
        hashed = _hashed(keys, copies, self.seed)
        number = self.table.numbers(hashed)
        known = number >= 0
        known[known] = self.fingerprints[number[known]] == self._fingerprint(hashed[known])
        pick = lambda values: np.where(known, values[np.where(known, number, 0)] if len(values) else -1, -1)
        return pick(self.starts), pick(self.ends)

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, seed=self.seed, sizes=self.table.sizes, n_bits=len(self.table.bits),
                 bits=np.packbits(self.table.bits), fingerprints=self.fingerprints, starts=self.starts, ends=self.ends)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "ShardIndex":
        x = np.load(io.BytesIO(data))
        bits = np.unpackbits(x["bits"], count=int(x["n_bits"])).astype(bool)
        return cls(int(x["seed"]), PerfectHash(x["sizes"], bits), x["fingerprints"], x["starts"], x["ends"])


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def write_store(docs: DataFrame, path: str, vocabulary: Vocabulary, end_id: int = 0, text: str = "text",
                key: str = "doc_id") -> None:
    """Encode all ``docs`` and write them to the new folder ``path`` in ascending key order.

    ``end_id`` closes each document. A null text is empty; documents with a null key come
    first; rows that repeat a key are all kept, numbered by ``copy``. The folder must lie on
    storage that pyarrow can reach from all executors.
    """
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.encoder()
        where, root = _folder(path)
        shard, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        where.create_dir(f"{root}/shards", recursive=True)
        keys, copies, sizes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        last, seen = object(), 0
        with where.open_output_stream(f"{root}/shards/{name}.ids") as out:
            for batch in batches:
                size, copy = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
                ids = batch.column(0).to_pylist()
                for i, tokens in enumerate(encoder.encode(batch.column(1))):
                    out.write(np.append(tokens, np.array(end_id, encoder.dtype)).tobytes())
                    size[i] = len(tokens) + 1
                    seen = seen + 1 if ids[i] == last else 0
                    last = ids[i]
                    copy[i] = seen + (_NO_KEY if last is None else 0)
                keys.append(batch.column(0).fill_null(0).to_numpy())
                copies.append(copy)
                sizes.append(size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(copy), pa.array(np.full(len(ids), shard, np.int32)),
                     pa.array([name] * len(ids), pa.string()), pa.array(size)],
                    names=["doc_id", "copy", "shard", "file", "n_tokens"])
        index = ShardIndex.build(np.concatenate(keys), np.concatenate(copies), np.cumsum(np.concatenate(sizes)))
        with where.open_output_stream(f"{root}/shards/{name}.idx") as out:
            out.write(index.to_bytes())

    prepare_python(docs.sparkSession)
    ordered = (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange(F.col("doc_id").asc_nulls_first())
               .sortWithinPartitions(F.col("doc_id").asc_nulls_first()))
    ordered.mapInArrow(write, _CATALOG).write.parquet(f"{path}/catalog")


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    Each document is looked up by its key in its shard's index and its ids are read from the
    shard. ``start`` counts the ids of all documents before it in the whole store;
    ``ids_crc32`` is the checksum of its ids as little-endian unsigned 32-bit integers.
    """
    dtype_of = {2: "<u2", 4: "<u4"}

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, root = _folder(path)
        name, index, ids = None, None, None
        for batch in batches:
            files = np.array(batch.column(3).to_pylist(), dtype=object)
            cuts = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1).tolist(), len(files)]
            for low, high in zip(cuts, cuts[1:]):
                if low == high:
                    continue
                if files[low] != name:
                    name = files[low]
                    with where.open_input_file(f"{root}/shards/{name}.idx") as f:
                        index = ShardIndex.from_bytes(f.read())
                    ids = where.open_input_file(f"{root}/shards/{name}.ids")
                part = batch.slice(low, high - low)
                starts, ends = index.find(part.column(0).fill_null(0).to_numpy(), part.column(1).to_numpy())
                if (starts < 0).any():
                    raise ValueError(f"shard {name} lacks a document that the catalog names")
                width = ids.size() // max(int(index.ends.max()), 1)
                ids.seek(int(starts.min()) * width)
                read_from = int(starts.min())
                span = np.frombuffer(ids.read((int(ends.max()) - read_from) * width), dtype_of[width]).astype("<u4")
                sums = [zlib.crc32(span[a - read_from:b - read_from]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["doc_id", "shard", "start", "n_tokens", "ids_crc32"])

    catalog = spark.read.schema(_CATALOG).parquet(f"{path}/catalog")
    # One row per shard: the ids in all shards before it.
    before = (catalog.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
              .select(F.col("shard").alias("_shard"), F.coalesce(F.sum("tokens").over(
                  Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")))
    found = catalog.mapInArrow(read, "doc_id long, shard int, start long, n_tokens long, ids_crc32 long")
    return (found.join(before, found["shard"] == before["_shard"])
            .select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", "ids_crc32"))
