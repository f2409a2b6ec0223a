"""The trie of conversations that begin alike, with what sharing their beginnings saves.

A node stands for one sequence of first turns. It is known by its depth and two 64-bit
checksums over those turns, each hashed with its place, so that a node is found by grouping
turns and no sequence is ever spelled out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.digests import digest_in_order
from marketlens.llm.staging import stage
from marketlens.llm.text import whole
from marketlens.llm.tree_sums import subtree_sums
from marketlens.llm.turns import in_slices, running

_PREFIX = ["depth", "sum_a", "sum_b"]
# Ids are joined to pieces of at most this many before one task digests all pieces of a node.
_IDS_TOGETHER = 4096


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn with the prefix that it ends and the one before it."""
    order = ["turn", "role", "text_a", "text_b"]
    hashed = turns.select(
        "conv_id", "turn", whole("role").alias("role"), F.xxhash64(whole("text")).alias("text_a"),
        F.xxhash64(F.lit(1), whole("text")).alias("text_b"),
        F.regexp_count(whole("text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    placed = running(in_slices(hashed, "conv_id", order), "conv_id", order, {"depth": F.lit(1).cast("long")})
    own = {"a": F.xxhash64("depth", "role", "text_a"), "b": F.xxhash64("text_b", "role", "depth")}
    summed = running(stage(placed, "placed-turns"), "conv_id", ["depth"], {f"sum_{k}": v for k, v in own.items()},
                     F.bit_xor, Column.bitwiseXOR)
    return summed.select("conv_id", "words", *_PREFIX, *(
        F.col(f"sum_{k}").bitwiseXOR(v).alias(f"before_{k}") for k, v in own.items()))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ids (in ascending order, joined by commas) of each prefix in ``ends``."""
    pieces = ends.groupBy(*_PREFIX, F.floor(F.col("conv_id") / _IDS_TOGETHER).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    return digest_in_order(pieces, _PREFIX, "piece", "ids", ",").withColumnRenamed("sha256", "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over the conversations of ``turns``.

    ``turns`` has ``conv_id`` (a whole number), ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are taken by ``turn``, null first, then by role and text; a null role or
    text is empty. ``conversations`` may list further ids, of conversations without turns. Rows
    without an id belong to no conversation, and an empty table has no nodes.

    A node is named by ``conv_id``, the smallest id that begins with its turns, and its
    ``depth``. The root, at depth 0, stands for no turns and has no ``parent_conv_id``.
    ``n_convs`` conversations begin with its turns; those that end there are in ``ends_sha256``.
    ``n_leaves`` and ``saved_tokens`` are totals over its subtree: nodes without children, and
    words that need not be read again when equal beginnings are read once.
    """
    prefixes = stage(_prefixes(turns.where("conv_id is not null")), "prefixes")
    last = prefixes.groupBy("conv_id").agg(F.max(F.struct(*_PREFIX)).alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(
            last, "conv_id", "left_anti")
        last = last.unionByName(silent.select("conv_id", *(F.lit(0).cast("long").alias(c) for c in _PREFIX)))
    last = stage(last, "last-turns")
    root = last.groupBy().agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    zero = lambda *names: [F.lit(0).cast("long").alias(n) for n in names]
    found = prefixes.groupBy(*_PREFIX, "before_a", "before_b").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"))
    nodes = stage(found.unionByName(root.select("n_convs", "conv_id", *zero(*_PREFIX, "before_a", "before_b", "words")))
                  .withColumn("node", F.monotonically_increasing_id()), "trie-nodes")

    # Both sides are stored, so Spark can split the many children of one node over tasks.
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("sum_a").alias("before_a"),
                           F.col("sum_b").alias("before_b"), F.col("node").alias("parent"),
                           F.col("conv_id").alias("parent_conv_id"))
    linked = stage(nodes.join(parents, ["depth", "before_a", "before_b"], "left"), "linked-nodes")
    children = linked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    counted = stage(linked.join(children, "node", "left").fillna(0, ["n_children"]), "counted-nodes")
    totals = subtree_sums(counted.select("node", "parent", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
                                         ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")),
                          ["n_leaves", "saved_tokens"])
    return (counted.join(totals, "node").join(_digests(last), _PREFIX, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
