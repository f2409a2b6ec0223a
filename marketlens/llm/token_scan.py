"""Token counts of the documents in flat token files that have no index.

Such a file is one run of ids in which an end-of-document id closes each document. Files are
read in blocks, in parallel and whatever their sizes. A block only knows where documents end
inside it; a prefix scan over the blocks' summaries then tells how many documents came before
and where the one that a block continues began.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import stage

BLOCK_BYTES = 16 << 20


def count_tokens(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2,
                 block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document in the ``*.ids`` files below ``path``.

    ``file`` is the file's name, ``position`` the document's place in it from 0, ``start`` the
    ids before it and ``n_tokens`` its own ids without the closing ``end_id``. Ids are
    little-endian unsigned integers of ``id_bytes`` bytes. Ids after the last end count as a
    document too (``closed`` is false). An empty file has no documents.
    """
    per_block = block_bytes // id_bytes
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(path)
             .select("path", (F.col("length") / id_bytes).cast("long").alias("n_ids")).where("n_ids > 0"))
    blocks = files.select("path", "n_ids", F.explode(F.sequence(F.lit(0), F.col("n_ids") - 1, F.lit(per_block)))
                          .alias("block_start"))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                where, name = fs.FileSystem.from_uri(row["path"])
                with where.open_input_file(name) as f:
                    f.seek(row["block_start"] * id_bytes)
                    ids = np.frombuffer(f.read(per_block * id_bytes), f"<u{id_bytes}")
                ends = np.flatnonzero(ids == end_id) + row["block_start"] + 1
                if row["block_start"] + len(ids) == row["n_ids"] and ids[-1] != end_id:
                    ends = np.append(ends, row["n_ids"] + 1)  # as if closed, one id beyond the file
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]]), pa.array([row["n_ids"]]), pa.array([row["block_start"]]), pa.array([ends])],
                    names=["path", "n_ids", "block_start", "ends"])

    # Stored, since it is read twice: for the scan over the blocks' summaries, and for the ends.
    found = stage(blocks.repartition("path", "block_start").mapInArrow(
        scan, "path string, n_ids long, block_start long, ends array<long>"), "document-ends")
    earlier = Window.partitionBy("path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    # One small row per block, however many documents end in it.
    before = (found.select("path", "block_start", F.size("ends").alias("n_ends"),
                           F.try_element_at("ends", F.lit(-1)).alias("last_end"))
              .select("path", "block_start", F.coalesce(F.sum("n_ends").over(earlier), F.lit(0)).alias("documents_before"),
                      F.coalesce(F.max("last_end").over(earlier), F.lit(0)).alias("open_since")))
    # The summaries grow with the files, so they aren't left to a broadcast.
    stitched = found.hint("merge").join(before, ["path", "block_start"])
    return (stitched.select("*", F.posexplode("ends").alias("i", "end"))
            .withColumn("start", F.when(F.col("i") == 0, F.col("open_since")).otherwise(F.get("ends", F.col("i") - 1)))
            .select(F.element_at(F.split("path", "/"), -1).alias("file"),
                    (F.col("documents_before") + F.col("i")).alias("position"), "start",
                    (F.col("end") - F.col("start") - 1).alias("n_tokens"), (F.col("end") <= F.col("n_ids")).alias("closed")))
