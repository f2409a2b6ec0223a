"""The operators of this package applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (exact_dedup, language, line_dedup, minhash, mixing, packing, pseudonyms, quality,
                            simhash, token_store)
from marketlens.llm.tokens import Vocabulary
from marketlens.session import new_work_dir

# Only for runs on public data; production passes a secret of its own to ``pseudonymise``.
DEMONSTRATION_KEY = "demonstration"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training order of all documents after mixing their sources to target weights."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix_sources(docs).select("doc_id", "source", "epoch", "source_weight", "mix_position")


def shared_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the lines that many documents share."""
    kept = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality counts and verdict, with cutoffs proven on the labels."""
    return quality.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays for its text."""
    return exact_dedup.resolve_copies(_table(spark, data_dir, "documents"))


def documents_pseudonymised(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for the personal data in their texts."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, DEMONSTRATION_KEY)


def _vocabulary() -> Vocabulary:
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read each back by its key."""
    path = new_work_dir(spark, "token-store")
    token_store.write_store(_table(spark, data_dir, "documents"), path, _vocabulary())
    return token_store.read_store(spark, path)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", simhash.hex_digits("fingerprint").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of shingles and the group of similar documents it belongs to."""
    found = minhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that saw none of a held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    model = language.train(docs.where(~language.held_out()))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", language.held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_rejected").alias("rejected"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(_table(spark, data_dir, "documents"), _vocabulary()))
