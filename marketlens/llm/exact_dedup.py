"""Exact deduplication that treats frequent texts apart from the rest.

A text's digest is the SHA-256 of its UTF-8 form without ASCII white space. A Misra-Gries
summary of all digests names those that may be frequent. Their groups are counted exactly
with partial aggregation, and the one winner of each is broadcast, so that copies of a very
common text are resolved where they are read. All other digests have small groups and meet
through an ordinary shuffle of thin rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import stage
from marketlens.llm.text import SPACE_CLASS, whole

# At most this many digests are resolved by broadcast: about 100 bytes each.
FREQUENT_DIGESTS = 1000
# Items the summary tracks. A digest is missed only if it makes up less than about
# 3.5 / TRACKED_ITEMS of the rows, which an ordinary shuffle handles well.
TRACKED_ITEMS = 16384


def text_digests(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One thin row per document: its key, digest and length in code points."""
    bare = F.regexp_replace(whole(text), SPACE_CLASS + "+", "")
    return docs.select(F.col(key).alias("doc_id"), F.unhex(F.sha2(bare, 256)).alias("digest"),
                       F.char_length(whole(text)).cast("long").alias("n_chars"))


def resolve_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Each document with the one that stays for its text.

    Of documents with equal digests, the longest original text stays, then the smallest key.
    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. A null text counts as empty. A null key sorts after all others. If a
    row is repeated with its key, exactly one of the repeats is ``kept``.
    """
    digests = stage(text_digests(docs, text, key)
                    .withColumn("row_id", F.monotonically_increasing_id()), "digests")
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("keyless"),
                    "doc_id", "row_id")

    summary = digests.agg(F.expr(
        f"approx_top_k(hex(digest), {FREQUENT_DIGESTS}, {TRACKED_ITEMS})").alias("top"))
    frequent = summary.select(F.explode("top").alias("top")).select(
        F.unhex("top.item").alias("digest"))
    winners = stage(digests.join(F.broadcast(frequent), "digest")
                    .groupBy("digest").agg(F.min(best).alias("best"), F.count("*").alias("group_size")),
                    "frequent-digests")

    common = digests.join(F.broadcast(winners), "digest")
    same_text = Window.partitionBy("digest")
    rare = (digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
            .withColumn("best", F.min(best).over(same_text))
            .withColumn("group_size", F.count("*").over(same_text)))
    return common.unionByName(rare).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
