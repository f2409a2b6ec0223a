"""Quality rules whose cutoffs carry a guarantee on how many good documents they reject.

Each document gets a few counts over its whole text. A rule rejects a document when one
score exceeds a cutoff. The cutoffs of all rules form one chain of settings, fixed beforehand
from lax to strict. Labelled documents choose a setting per language: it is admissible if an
exact binomial test shows that its rules together reject at most ``MAX_FALSE_REJECTION`` of the
good documents of that language. The error probability is divided among the languages. The
settings need no further division: they count as tested from the laxest on, up to the first
failure. Of the admissible settings the strictest is used. Where the labels can't prove any
safe, the rules stay off; with four languages that takes fewer than 217 good documents in one.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import stage
from marketlens.llm.text import bind, whole, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# At most this share of the good documents of a language may be rejected by all rules
# together, with this probability of being wrong about any of them.
MAX_FALSE_REJECTION = 0.02
ERROR_PROBABILITY = 0.05

# Scores and their candidate cutoffs, strictest first.
RULES = {
    "symbols_per_word": [0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0],
    "bangs_per_word": [0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 1.0],
    "duplicate_line_share": [0.05, 0.1, 0.2, 0.3, 0.5],
    "repeated_word_share": [0.05, 0.1, 0.15, 0.2, 0.3, 0.4],
    "chars_per_word": [8.0, 9.0, 10.0, 12.0, 15.0, 20.0],
}


def _chain() -> list[dict[str, float]]:
    """Cutoffs for all rules from lax to strict. Each setting tightens one rule by one step, and
    all rules get from their laxest to their strictest cutoff at the same pace."""
    steps = sorted((i / (len(cutoffs) - 1), name, cutoff)
                   for name, cutoffs in RULES.items() for i, cutoff in enumerate(reversed(cutoffs)))
    settings, current = [], {}
    for _, name, cutoff in steps:
        current = current | {name: cutoff}
        if len(current) == len(RULES):
            settings.append(current)
    return settings


SETTINGS = _chain()


def _repeated_words(text_words: Column) -> Column:
    """How many words lie in a 3-word window that the text holds twice or more."""

    def windows(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - 3)
        return F.transform(starts, lambda i: F.struct(
            F.xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]).alias("hash"), i.alias("start")))

    def repeated_starts(ordered: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(ordered, i)["hash"] == F.get(ordered, j)["hash"], F.lit(False))
        flagged = F.filter(ordered, lambda w, i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(flagged, lambda w: w["start"]))

    def covered(starts: Column) -> Column:
        # A window covers three words, less what the next repeated window covers too.
        own = F.transform(starts, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - s, F.lit(3))))
        return F.aggregate(own, F.lit(0), lambda total, n: total + n)

    def count(found: Column) -> Column:
        distinct = F.size(F.array_distinct(F.transform(found, lambda w: w["hash"])))
        return F.when(distinct == F.size(found), 0).otherwise(
            bind(F.sort_array(found), lambda ordered: bind(repeated_starts(ordered), covered)))

    hashes = F.transform(text_words, lambda w: F.xxhash64(w))
    return F.when(F.size(text_words) < 3, 0).otherwise(
        bind(hashes, lambda h: bind(windows(h), count))).cast("long")


def text_counts(docs: DataFrame, text: str = "text", key: str = "doc_id",
                stratum: str = "lang") -> DataFrame:
    """One thin row per document with the counts that the rules use."""
    content = whole(text)
    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    only = lambda chars: F.char_length(F.regexp_replace(content, f"[^{chars}]+", "")).cast("long")
    return docs.select(
        F.col(key).alias("doc_id"), F.col(stratum).alias("stratum"),
        bind(words(content), lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"))).alias("counts"),
        only("#*$%&|<>").alias("n_symbols"), only("!").alias("n_bangs"),
        bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        F.size(lines).cast("long").alias("n_lines"),
    ).select("doc_id", "stratum", "counts.*", "n_symbols", "n_bangs", "n_dup_lines", "n_lines")


def scores() -> dict[str, Column]:
    """The rules' scores from the counts; zero for a text without words or lines."""
    share = lambda part, total: F.coalesce(F.try_divide(F.col(part), F.col(total)), F.lit(0.0))
    return {
        "symbols_per_word": share("n_symbols", "n_words"),
        "bangs_per_word": share("n_bangs", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "repeated_word_share": share("n_repeat_words", "n_words"),
        "chars_per_word": share("word_chars", "n_words"),
    }


def base_failed() -> Column:
    """Too short, or more than half of it repeats itself."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series from n + 10 down; its error is below 1e-12."""
    x = n + 11.0
    series = ((x - 0.5) * F.ln(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)
              - 1 / (360 * F.pow(x, F.lit(3.0))) + 1 / (1260 * F.pow(x, F.lit(5.0))))
    steps = F.ln(n + 1.0)
    for k in range(2, 11):
        steps = steps + F.ln(n + float(k))
    return series - steps


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """P(X <= hits) for X binomial with ``trials`` and ``rate``; 1 where hits exceed the mean.

    The terms are summed from ``hits`` downwards, where they shrink; those beyond 40
    standard deviations can't change a double.
    """
    k, n = hits.cast("double"), trials.cast("double")
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                  + k * math.log(rate) + (n - k) * math.log1p(-rate))
    reach = F.least(hits, F.ceil(40 * F.sqrt(n * rate) + 40)).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(sums: Column, i: Column) -> Column:
        term = sums["term"] * (k - i + 1) / (n - k + i) * ((1 - rate) / rate)
        return F.struct(term.alias("term"), (sums["total"] + term).alias("total"))

    terms = F.when(reach >= 1, F.sequence(F.lit(1), reach)).otherwise(F.array().cast("array<int>"))
    return F.when(k > n * rate, 1.0).otherwise(
        first * F.aggregate(terms, start, add, lambda sums: sums["total"]))


def certified_cutoffs(counts: DataFrame, labels: DataFrame, max_rejection: float = MAX_FALSE_REJECTION,
                      error: float = ERROR_PROBABILITY) -> DataFrame:
    """``stratum`` and ``cutoffs`` (by rule): the strictest setting proven safe on the labels.

    ``labels`` has ``doc_id`` and ``quality`` (1: good). Strata share ``error`` equally. A
    stricter setting never rejects fewer, so if it passes its test, all laxer ones have passed
    before it. Strata without a safe setting have no row.
    """
    good = (counts.where(~base_failed())
            .join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
            .select("stratum", *(score.alias(name) for name, score in scores().items())))
    rejected = lambda setting: reduce(or_, (F.col(name) > cutoff for name, cutoff in setting.items()))
    held = good.groupBy("stratum").agg(
        F.count("*").alias("trials"), F.array(*(F.count_if(rejected(x)) for x in SETTINGS)).alias("hits"))
    strata = held.agg(F.count("*").alias("strata"))
    tests = held.crossJoin(F.broadcast(strata)).select(
        "stratum", "trials", "strata", F.posexplode("hits").alias("setting", "hits"))
    chance = binomial_tail(F.col("hits"), F.col("trials"), max_rejection)
    cutoffs = F.array(*(F.create_map(*(F.lit(x) for pair in setting.items() for x in pair)) for setting in SETTINGS))
    return (tests.where(chance <= error / F.col("strata")).groupBy("stratum").agg(F.max("setting").alias("setting"))
            .select("stratum", F.get(cutoffs, F.col("setting")).alias("cutoffs")))


def judge_quality(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                  stratum: str = "lang") -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``kept`` and the rules it broke.

    A null text has no words. Documents with a null ``stratum`` form one of their own.
    Labels without a document, or with a null id or quality, are ignored.
    """
    counts = stage(text_counts(docs, text, key, stratum), "text-counts")
    cutoffs = certified_cutoffs(counts, labels).withColumnRenamed("stratum", "_stratum")
    broken = F.array_compact(F.array(*(
        F.when(score > F.try_element_at("cutoffs", F.lit(name)), F.lit(name)) for name, score in scores().items())))
    return (counts.join(cutoffs, counts["stratum"].eqNullSafe(cutoffs["_stratum"]), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("broken_rules", F.coalesce(broken, F.array().cast("array<string>")))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept", "broken_rules"))
