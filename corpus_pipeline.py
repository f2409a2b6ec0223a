"""From raw documents to packed training sequences.

Each stage is a function of the session, the documents that the stage before it kept, and the
folder of the corpus. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import language, line_dedup, mixing, packing, simhash
from marketlens.llm.staging import stage
from marketlens.llm.tokens import Vocabulary


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str,
                    model: language.LanguageModel | None = None) -> DataFrame:
    """Documents whose language the classifier names with enough confidence.

    Null texts and those without a letter go. Without a trained ``model``, one is learned from the
    documents that have a ``lang``. If there are none, no language can be told and all documents stay.
    """
    model = model or language.train(docs)
    if not model.languages:
        return docs
    return language.identify(docs, model).where("not lang_rejected").select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that three or more documents share stay in one of them only."""
    kept = line_dedup.drop_shared_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: one with the smallest id.

    Rows are told apart by a number of their own, so those that repeat an id are copies like
    any other. A row without an id stays if no other row of its group has one.
    """
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    groups = simhash.near_duplicates(rows, key="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = (rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources repeated up to their weight."""
    return mixing.mix_sources(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048 tokens."""
    vocabulary = Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(packing.token_pieces(docs, vocabulary))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_shared_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("source mixing", mixed_sources),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
