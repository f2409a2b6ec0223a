"""SHA-256 over the rows of a group, read one after another."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.staging import prepare_python


def digest_in_order(pieces: DataFrame, keys: list[str], order: str, text: str, separator: str) -> DataFrame:
    """``keys`` and ``sha256`` of each group's texts, in ``order`` and joined by ``separator``.

    A group is never held whole: its pieces go through the digest as they are read.
    """
    n, joint = len(keys), separator.encode()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for *key, value in zip(*(column.to_pylist() for column in batch.columns)):
                if key == current:
                    digest.update(joint)
                else:
                    if current:
                        done.append((*current, digest.hexdigest()))
                    current, digest = key, hashlib.sha256()
                digest.update(value.encode())
            if done:
                yield rows(done)
        if current:
            yield rows([(*current, digest.hexdigest())])

    def rows(done: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, pa.int64()) for c in list(zip(*done))[:n]]
        return pa.RecordBatch.from_arrays([*columns, pa.array([r[n] for r in done])], names=[*keys, "sha256"])

    prepare_python(pieces.sparkSession)
    return (pieces.repartition(*keys).sortWithinPartitions(*keys, order).select(*keys, text)
            .mapInArrow(run, ", ".join(f"{k} long" for k in keys) + ", sha256 string"))
