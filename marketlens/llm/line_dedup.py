"""Removal of lines that many documents share, over levelled sorted runs of line hashes.

A run is a Parquet table sorted by line hash that says, for each line key, in how many
documents it was found and which of them has the largest id. New documents arrive in
batches. A batch's keys merge-anti-join the runs: keys whose fate the runs have already
settled add nothing, and the others form a run of their own. When a level holds ``FANOUT``
runs, they are merged into one run of the next level, so there are never more than a few
runs a level and each key is rewritten a logarithmic number of times.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.staging import stage
from marketlens.llm.text import SPACES, ascii_lower, bind, whole
from marketlens.session import new_work_dir

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
FANOUT = 3
# 64 and 32 bits of two hash functions: among 10^12 different lines, the chance that any
# two agree is below 1 in 10,000.
HASH = ["line_hash", "line_check"]


def line_key(line: Column) -> Column:
    """The line in A-Z lower case, without ASCII white space at its ends."""
    return F.btrim(ascii_lower(line), F.lit(SPACES))


def document_lines(docs: DataFrame, min_chars: int, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """Each document's different line keys of at least ``min_chars`` code points, as hashes."""
    keys = F.array_distinct(F.filter(
        F.transform(F.split(whole(text), "\n"), line_key), lambda k: F.char_length(k) >= min_chars))
    return (docs.where(F.col(key).isNotNull())
            .select(F.col(key).alias("doc_id"), F.explode(keys).alias("line"))
            .select("doc_id", F.xxhash64("line").alias("line_hash"), F.hash("line").alias("line_check")))


class LineRuns:
    """The runs of line hashes stored under ``path``.

    Runs that an earlier job left there are taken up, so today's documents join those of all days
    before; such jobs must agree on ``min_docs``. A run's folder names its first and last batch.
    Runs that were merged into a longer one stay on storage but are no longer read.
    """

    def __init__(self, spark: SparkSession, path: str, min_docs: int = MIN_DOCS):
        self.spark, self.path, self.min_docs = spark, path, min_docs
        self.levels: list[list[DataFrame]] = [[]]
        self._batches = 0
        for first, last, name in self._stored():
            if last > self._batches:  # else part of the run before
                self._at(round(math.log(last - first + 1, FANOUT))).append(spark.read.parquet(f"{path}/{name}"))
                self._batches = last
        self._compact()  # in case the earlier job died before it could

    def _stored(self) -> list[tuple[int, int, str]]:
        """First and last batch and folder of every complete run, longer runs before their parts."""
        complete = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/batches-*/_SUCCESS")
        found = complete.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(complete)
        names = [status.getPath().getParent().getName() for status in found or []]
        spans = [(*map(int, name.split("-")[1:3]), name) for name in names]
        return sorted(spans, key=lambda span: (span[0], -span[1]))

    def _at(self, level: int) -> list[DataFrame]:
        while len(self.levels) <= level:
            self.levels.append([])
        return self.levels[level]

    def _write(self, keys: DataFrame, level: int) -> None:
        """Store a run of the newest batches, as many as a run of ``level`` has."""
        first = self._batches - FANOUT ** level + 1
        # A job that died may have left an incomplete folder for the same batches.
        path = f"{self.path}/batches-{first:06d}-{self._batches:06d}-{uuid.uuid4().hex[:8]}"
        keys.sortWithinPartitions(*HASH).write.parquet(path)
        self._at(level).append(self.spark.read.schema(keys.schema).parquet(path))

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.unionByName(run)
        if len(runs) == 1:
            return rows
        return rows.groupBy(*HASH).agg(F.sum("n_docs").alias("n_docs"), F.max("keep_id").alias("keep_id"))

    def keys(self) -> DataFrame:
        """All keys of all runs: hash, number of documents, largest document id."""
        return self._merged([run for level in self.levels for run in level])

    def add(self, lines: DataFrame) -> None:
        """Add one batch of ``document_lines``."""
        found = lines.groupBy(*HASH).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keep_id"))
        for run in (run for level in self.levels for run in level):
            settled = run.where(F.col("n_docs") >= self.min_docs)
            same_key = [found[c] == settled[c] for c in HASH]
            found = found.join(settled, [*same_key, settled["keep_id"] >= found["keep_id"]], "left_anti")
        self._batches += 1
        self._write(found, 0)
        self._compact()

    def _compact(self) -> None:
        for n, level in enumerate(self.levels):
            if len(level) >= FANOUT:
                self._write(self._merged(level), n + 1)
                self.levels[n] = []


def index_lines(docs: DataFrame, path: str, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                batches: int = BATCHES, text: str = "text", key: str = "doc_id") -> LineRuns:
    """Runs over all of ``docs``, added in ``batches`` ranges of ids, newest ids first.

    Newest first, a frequent key is settled after the first batches that hold it, and the
    later ones store nothing for it.
    """
    runs = LineRuns(docs.sparkSession, path, min_docs)
    cuts = [n / batches for n in range(1, batches)]
    bounds = docs.agg(F.percentile_approx(key, cuts).alias("cuts")).first().cuts or []
    lines = document_lines(docs, min_chars, text, key)
    above = None
    for low in [*sorted(set(bounds), reverse=True), None]:
        batch = lines if low is None else lines.where(F.col("doc_id") > low)
        runs.add(batch if above is None else batch.where(F.col("doc_id") <= above))
        above = low
    return runs


def drop_shared_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                      batches: int = BATCHES, text: str = "text", key: str = "doc_id",
                      runs_path: str | None = None) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    The document with the largest id keeps its copies of such a line. Lines whose key has
    fewer than ``min_chars`` code points always stay. All columns are returned; ``text``
    holds the remaining lines, and ``n_lines`` (before) and ``n_dropped`` are added, in
    place of columns of these names. A null text counts as one empty line. Documents with a
    null id are neither counted nor changed; rows that repeat an id count one by one and
    keep or lose the same lines.

    With ``runs_path``, a folder for runs that outlive this job, the lines of all documents
    that earlier jobs added there count too. Each document must be added only once.
    """
    runs = index_lines(docs, runs_path or new_work_dir(docs.sparkSession, "line-runs"), min_docs, min_chars,
                       batches, text, key)
    # Stored, so that both sides of the next join are plain shuffles: Spark can then split the
    # rows of a very common line over several tasks.
    shared = stage(runs.keys().where(F.col("n_docs") >= min_docs), "shared-lines")
    dropped = (document_lines(docs, min_chars, text, key).join(shared, HASH)
               .where(F.col("doc_id") != F.col("keep_id"))
               .groupBy(F.col("doc_id").alias("_dropped_id"))
               .agg(F.collect_set("line_hash").alias("_dropped")))
    lines = F.split(whole(text), "\n")
    kept = F.when(F.col("_dropped").isNull(), lines).otherwise(bind(F.col("_dropped"), lambda gone: F.filter(
        lines, lambda line: ~F.array_contains(gone, F.xxhash64(line_key(line))))))
    return (docs.join(dropped, docs[key] == dropped["_dropped_id"], "left")
            .withColumn("_kept", kept)
            .withColumns({"n_lines": F.size(lines).cast("long"),
                          "n_dropped": (F.size(lines) - F.size("_kept")).cast("long")})
            .withColumn(text, F.array_join("_kept", "\n"))
            .drop("_dropped_id", "_dropped", "_kept"))
