"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike) and
1 (as found) and normalised. The exponent is found by bisection: the largest one whose
mixture reaches a target entropy, raised if needed until no source repeats more often than
allowed. The weights are then realised: a source's documents lie in blocks, an epoch visits
the blocks in a keyed permutation, and the last epoch stops when the source's token budget
is spent. Budgets are set so that the largest source is read once, so every document is used
at least once.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.staging import stage
from marketlens.llm.text import whole

TARGET_ENTROPY = 0.95
MAX_EPOCHS = 2.0
BLOCKS = 1024
SEED = 17
# Exponents tried in one pass over the source table, and the number of passes.
_TRIES, _PASSES = 32, 5


def byte_count(text: str = "text") -> Column:
    """The UTF-8 bytes of a document: its length in tokens unless another measure is given.

    Unlike words, they also measure languages that put no spaces between words.
    """
    return F.octet_length(whole(text)).cast("long")


def find_exponent(sources: DataFrame, target_entropy: float = TARGET_ENTROPY,
                  max_epochs: float = MAX_EPOCHS) -> float:
    """The exponent for ``sources``, a table of one row per source with its ``tokens``.

    ``target_entropy`` is relative to that of equal weights. While the largest source is
    read once, another repeats ``(largest / tokens) ** (1 - exponent)`` times; the limit on
    repeats wins over the entropy. The table stays distributed: a pass brings back only the
    sums for the exponents it tries, which narrow the range 33 times.
    """
    sources = sources.where("tokens > 0")
    facts = sources.agg(F.count("*").alias("n"), F.sum("tokens").alias("total"),
                        F.max("tokens").alias("most"), F.min("tokens").alias("least")).first()
    if facts.n < 2 or facts.most == facts.least:
        return 1.0
    share = F.col("tokens") / float(facts.total)
    low, high = 0.0, 1.0
    for _ in range(_PASSES):
        tries = [low + (high - low) * i / _TRIES for i in range(1, _TRIES + 1)]
        sums = sources.agg(
            F.array(*(F.sum(F.pow(share, F.lit(t))) for t in tries)).alias("norm"),
            F.array(*(F.sum(F.pow(share, F.lit(t)) * F.ln(share)) for t in tries)).alias("logs")).first()
        # Weights p^t / z have the entropy ln z - t * sum(p^t ln p) / z.
        met = [t for t, z, u in zip(tries, sums.norm, sums.logs)
               if log(z) - t * u / z >= target_entropy * log(facts.n)]
        low = max(met, default=low)
        high = min((t for t in tries if t > low), default=high)
    return min(1.0, max(low, 1 - log(max_epochs) / log(facts.most / facts.least)))


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), F.col(key)), F.lit(BLOCKS))


def _rank(block: Column, epoch: Column) -> Column:
    """The block's place in an epoch: odd factors permute the numbers below a power of two."""
    draw = lambda use: F.pmod(F.xxhash64(F.lit(SEED), F.lit(use), epoch.cast("int")), F.lit(BLOCKS))
    return F.pmod(block * (2 * draw("factor") + 1) + draw("shift"), F.lit(BLOCKS))


def source_plan(docs: DataFrame, target_entropy: float = TARGET_ENTROPY, max_epochs: float = MAX_EPOCHS,
                tokens: Column | None = None, source: str = "source", key: str = "doc_id") -> DataFrame:
    """One row per source: ``tokens``, ``weight``, ``epochs`` and the blocks of the last epoch."""
    count = byte_count() if tokens is None else tokens
    blocks = stage(docs.groupBy(F.col(source).alias("source"), _block(key).alias("block"))
                   .agg(F.sum(count).alias("tokens")), "source-blocks")
    sources = blocks.groupBy("source").agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens"))
    exponent = find_exponent(sources, target_entropy, max_epochs)
    most = sources.agg(F.max("tokens").alias("most"))
    plan = sources.crossJoin(F.broadcast(most)).select(
        "source", "tokens", F.when(F.col("tokens") > 0, F.pow(F.col("most") / F.col("tokens"), F.lit(1 - exponent)))
        .otherwise(1.0).alias("epochs"))
    total = plan.agg(F.sum(F.col("epochs") * F.col("tokens")).alias("mixed"))

    # Blocks of the last, partial epoch: in its order, while they fit in what is left to spend.
    named = plan.select(F.col("source").alias("_source"), "epochs", F.col("tokens").alias("in_source"))
    in_order = Window.partitionBy("source").orderBy("rank")
    last = (blocks.join(named, blocks["source"].eqNullSafe(named["_source"]))
            .withColumn("rank", _rank(F.col("block"), F.floor("epochs")))
            .withColumn("spent", F.sum("tokens").over(in_order))
            .groupBy("source").agg(F.coalesce(F.max(F.when(
                F.col("spent") <= (F.col("epochs") - F.floor("epochs")) * F.col("in_source"),
                F.col("rank") + 1)), F.lit(0)).alias("last_blocks"))
            .withColumnRenamed("source", "_source"))
    return (plan.join(last, plan["source"].eqNullSafe(last["_source"])).crossJoin(F.broadcast(total))
            .select("source", "tokens", F.try_divide(F.col("epochs") * F.col("tokens"), "mixed").alias("weight"),
                    "epochs", "last_blocks"))


def mix_sources(docs: DataFrame, target_entropy: float = TARGET_ENTROPY, max_epochs: float = MAX_EPOCHS,
                tokens: Column | None = None, source: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs``, each repeated as often as its source's weight asks.

    Added columns (in place of any of the same names): ``epoch`` from 0, ``source_weight``,
    and ``mix_position`` from 0 to 1. Rows ordered by ``mix_position`` hold every source in
    its target share throughout. Documents with a null source form a source of their own; a
    source without any token is used once. Rows that repeat an id are used alike.
    """
    plan = stage(source_plan(docs, target_entropy, max_epochs, tokens, source, key)
                 .select(F.col("source").alias("_source"), F.col("weight").alias("_weight"),
                         F.col("epochs").alias("_epochs"), F.col("last_blocks").alias("_last_blocks")), "source-plan")
    joined = docs.join(plan, docs[source].eqNullSafe(plan["_source"]))
    partial = _rank(_block(key), F.floor("_epochs")) < F.col("_last_blocks")
    uses = F.floor("_epochs").cast("int") + partial.cast("int")
    within = F.pmod(F.xxhash64(F.lit(SEED), F.lit("place"), F.col(key)), F.lit(1 << 20)) / float(1 << 20)
    return (joined.withColumn("_epoch", F.explode(F.sequence(F.lit(0), uses - 1)))
            .withColumns({"epoch": F.col("_epoch"), "source_weight": F.col("_weight"), "mix_position": F.least(
                F.lit(1.0), (F.col("_epoch") + (_rank(_block(key), F.col("_epoch")) + within) / BLOCKS) / F.col("_epochs"))})
            .drop("_source", "_weight", "_epochs", "_last_blocks", "_epoch"))
