"""Totals over all subtrees of a large tree, by parallel tree contraction.

Each round rakes and compresses. Raking takes away all leaves: their totals are final and go
to their parents. Compressing takes nodes out of chains, where each has a single child left:
the child then hangs from the node above and carries what the lost node had gathered. No two neighbours go at once, since a node only goes
if its random rank is below those of both. Even one long chain is gone after a number of
rounds that grows with the logarithm of its length.

Nodes that were compressed come back in reverse order: each one's total is what it had
gathered when it went, plus that of the child it had then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import stage


def subtree_sums(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and the totals of ``values`` over each node's subtree, itself included.

    ``tree`` has a row per node: ``node`` and ``parent`` (numbers; the root's parent is null)
    and the whole-number columns ``values``.
    """
    nothing = [F.lit(0).cast("long").alias(f"{v}_between") for v in values]
    live, rounds, left = tree.select("node", "parent", *values, *nothing), [], True
    while left:
        step = stage(_contract(live, values, len(rounds)), "contracted-nodes")
        fates = {row.fate for row in step.select("fate").distinct().collect()}  # at most three
        gone = step.where("fate = 'compressed'") if "compressed" in fates else None
        rounds.append((step.where("fate = 'raked'").select("node", *values), gone))
        live, left = step.where("fate = 'stays'").select(live.columns), "stays" in fates
        if gone is not None:
            live = _spliced(live, gone, values)

    known = None
    for raked, gone in reversed(rounds):
        if gone is not None:
            below = known.select(F.col("node").alias("only_child"), *(F.col(v).alias(f"_{v}") for v in values))
            known = known.union(stage(gone.join(below, "only_child").select(
                "node", *((F.col(v) + F.col(f"_{v}")).alias(v) for v in values)), "expanded-nodes"))
        known = raked if known is None else known.union(raked)
    return known


def _spliced(live: DataFrame, gone: DataFrame, values: list[str]) -> DataFrame:
    """``live`` with each child of a compressed node hung from the node above, keeping what lies between."""
    passed = gone.select(F.col("node").alias("parent"), F.col("parent").alias("_above"), *(
        (F.col(v) + F.col(f"{v}_between")).alias(f"_{v}") for v in values))
    return live.join(passed, "parent", "left").select(
        "node", F.coalesce("_above", "parent").alias("parent"), *values,
        *(F.coalesce(f"_{v}", f"{v}_between").alias(f"{v}_between") for v in values))


def _contract(live: DataFrame, values: list[str], round_: int) -> DataFrame:
    """The nodes of one round with what they gathered, and whether each is raked, compressed or stays."""
    parents = live.select(F.col("parent").alias("node"), F.lit(True).alias("inner")).where("node is not null").distinct()
    marked = live.join(parents, "node", "left").withColumn("leaf", F.col("inner").isNull())
    below = marked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count_if(~F.col("leaf")).alias("n_left"), F.min(F.when(~F.col("leaf"), F.col("node"))).alias("only_child"),
        *(F.sum(F.when(F.col("leaf"), F.col(v) + F.col(f"{v}_between")).otherwise(0)).alias(f"_{v}") for v in values),
        *(F.sum(F.when(~F.col("leaf"), F.col(f"{v}_between"))).alias(f"_{v}_below") for v in values))

    def rank(node: str) -> Column:
        return F.struct(F.xxhash64(F.lit(round_), F.col(node)), F.col(node))

    in_chain = (F.col("n_left") == 1) & F.col("parent").isNotNull()
    goes = in_chain & (rank("node") < rank("only_child")) & (rank("node") < rank("parent"))
    fate = F.when(F.col("leaf"), "raked").when(goes, "compressed").otherwise("stays")
    # A compressed node also takes what lies between it and its child.
    return marked.join(below, "node", "left").withColumn("fate", fate).select(
        "node", "parent", "only_child", "fate", *(f"{v}_between" for v in values),
        *((F.col(v) + F.coalesce(f"_{v}", F.lit(0)) + F.when(F.col("fate") == "compressed", F.col(f"_{v}_below"))
           .otherwise(0)).alias(v) for v in values))
