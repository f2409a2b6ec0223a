"""Search jobs: corpus refresh, embeddings, index sync and the news-search tool."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketlens.context import RunContext
from marketlens.operators import search, versions
from marketlens.plans.layers import Layers
from marketlens.session import new_work_dir
from marketlens.sources.tables import TableStore

# The corpus the index was last synced to: as of this batch version.
SYNCED_VERSION = 60


def _corpus(layers: Layers) -> DataFrame:
    return search.search_corpus(layers.silver_news, layers.silver_companies, layers.ctx)


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search corpus (cleaned news plus company profiles), stored by overwrite."""
    store = TableStore(spark, new_work_dir(spark, "corpus"))
    store.overwrite("search_corpus", _corpus(Layers(spark, data_dir)))
    return store.read("search_corpus")


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One embedding per corpus document (default encoder: hashed token counts)."""
    return search.embed_documents(_corpus(Layers(spark, data_dir)))


def corpus_as_of(spark: SparkSession, data_dir: str, version: int) -> DataFrame:
    """The corpus as it stood after batch ``version``, with that batch's run date."""
    land = Layers(spark, data_dir).landing
    batches = versions.batch_order(land.profile_responses, land.bar_responses,
                                   land.news_deliveries)
    upto = batches.filter(F.col("version") <= version)
    run_date = upto.filter(F.col("version") == version).first()["run_date"]
    keep = upto.select("batch_id")
    layers = Layers(spark, data_dir, RunContext(run_date=run_date),
                    feed_filter=lambda df: df.join(keep, "batch_id", "left_semi"))
    return _corpus(layers)


def sync_index(spark: SparkSession, data_dir: str, synced_version: int = SYNCED_VERSION) -> DataFrame:
    """Per document id, what the index must do to follow the corpus: insert, update, delete or keep.

    The index built from the corpus of batch ``synced_version`` is stored, then
    synced: only inserted and updated documents are embedded again, kept ones get
    fresh metadata, deleted ones leave.
    """
    old = corpus_as_of(spark, data_dir, synced_version)
    new = _corpus(Layers(spark, data_dir))
    store = TableStore(spark, new_work_dir(spark, "index"))
    store.overwrite("vector_index", search.embed_documents(old).join(old.drop("processed_at"),
                                                                     "article_id"))
    actions = search.sync_actions(old, new)
    store.overwrite("sync_actions", actions)
    actions = store.read("sync_actions")
    store.overwrite("vector_index", search.apply_sync(store.read("vector_index"), new, actions))
    return actions


def _vector_inputs(layers: Layers):
    corpus = _corpus(layers)
    vecs = search.latest_vectors(layers.landing.text_vectors)
    docs = (vecs.filter(F.col("kind").isin("news", "profile"))
            .select(F.col("text_id").alias("article_id"), F.col("vector").alias("vector"))
            .join(corpus.select("article_id"), "article_id", "left_semi"))
    calls = search.search_calls(layers.landing.tool_calls)
    qvec = vecs.select(F.col("text_id").alias("_qid"), F.col("vector").alias("vector"))
    queries = (calls.withColumn("_qid", F.concat(F.lit("query_"), F.col("call_id").cast("string")))
               .join(qvec, "_qid").drop("_qid"))
    return corpus, docs, calls, queries


def _with_meta(hits: DataFrame, corpus: DataFrame) -> DataFrame:
    meta = corpus.select("article_id", "ticker", "title", "sentiment", "published_utc")
    return (hits.join(meta, "article_id")
            .select("call_id", "article_id", F.col("hit_rank").cast("int"), "score", "ticker",
                    "title", "sentiment", "published_utc"))


def similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest corpus documents per news-search call by exact cosine of stored vectors."""
    corpus, docs, _, queries = _vector_inputs(Layers(spark, data_dir))
    return _with_meta(search.similarity_search(docs, queries), corpus)


def approx_similarity_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest documents per news-search call, searching only the nearest k-means cells."""
    corpus, docs, _, queries = _vector_inputs(Layers(spark, data_dir))
    return _with_meta(search.approx_similarity_search(docs, queries), corpus)


def keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword fallback: articles whose title or description contains the query."""
    layers = Layers(spark, data_dir, store=TableStore(spark, new_work_dir(spark, "news")))
    news = layers.silver_news
    hits = search.keyword_search(news, search.search_calls(layers.landing.tool_calls))
    return (hits.join(news.select("article_id", "ticker", "title", "description", "sentiment",
                                  "published_utc"), "article_id")
            .select("call_id", "article_id", "ticker", "title", "description", "sentiment",
                    "published_utc"))


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title pattern search where % and _ in the query are wildcards."""
    layers = Layers(spark, data_dir, store=TableStore(spark, new_work_dir(spark, "news")))
    news = layers.silver_news
    hits = search.title_search(news, search.search_calls(layers.landing.tool_calls))
    return (hits.join(news.select("article_id", "ticker", "title", "sentiment"), "article_id")
            .select("call_id", "article_id", "ticker", "title", "sentiment"))


def search_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each news-search call by vector search when its query has a usable vector, else by title."""
    return news_answers(Layers(spark, data_dir, store=TableStore(spark, new_work_dir(spark, "news"))))


def news_answers(layers: Layers) -> DataFrame:
    """The hits of every news-search call over the news and companies of ``layers``."""
    corpus, docs, calls, queries = _vector_inputs(layers)
    vector = _with_meta(search.similarity_search(docs, queries), corpus).select(
        "call_id", "article_id", F.lit("vector").alias("method"), "hit_rank", "ticker", "title",
        "sentiment")
    fallback_calls = calls.join(queries.select("call_id"), "call_id", "left_anti")
    news = layers.silver_news
    keyword = (search.title_search(news, fallback_calls)
               .join(news.select("article_id", "ticker", "title", "sentiment"), "article_id")
               .select("call_id", "article_id", F.lit("keyword").alias("method"),
                       F.lit(None).cast("int").alias("hit_rank"), "ticker", "title", "sentiment"))
    return vector.unionByName(keyword)


def news_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the assistant reads for each news-search call: its hits in order, with their texts.

    Calls whose query has no usable vector are answered by keyword.
    """
    layers = Layers(spark, data_dir, store=TableStore(spark, new_work_dir(spark, "news")))
    corpus, docs, calls, queries = _vector_inputs(layers)
    by_vector = queries.select("call_id", F.lit("vector").alias("method"))
    by_keyword = (calls.join(queries, "call_id", "left_anti")
                  .select("call_id", F.lit("keyword").alias("method")))
    near = search.similarity_search(docs, queries).select("call_id", "article_id", "hit_rank")
    matching = search.keyword_search(layers.silver_news, calls.join(queries, "call_id", "left_anti")).select(
        "call_id", "article_id", F.lit(0).alias("hit_rank"))
    texts = corpus.select("article_id", F.struct(
        "ticker", "title", "description", "sentiment", "published_utc").alias("hit"))
    # A call has at most as many hits as its limit allows.
    lists = (near.unionByName(matching).join(texts, "article_id").groupBy("call_id")
             .agg(F.sort_array(F.collect_list(F.struct("hit_rank", "article_id", "hit"))).alias("found")))
    hits = F.coalesce(F.transform("found", lambda f: f["hit"]), F.array().cast(
        "array<struct<ticker:string,title:string,description:string,sentiment:string,published_utc:string>>"))
    return (by_vector.unionByName(by_keyword).join(lists, "call_id", "left")
            .select("call_id", "method", hits.alias("hits"))
            .select("call_id", "method", F.size("hits").alias("hit_count"), "hits"))


def news_topics(spark: SparkSession, data_dir: str, topics: int = 40) -> DataFrame:
    """All news articles with a usable vector, grouped by what they are about."""
    layers = Layers(spark, data_dir)
    vectors = search.latest_vectors(layers.landing.text_vectors).where("kind = 'news'").select(
        F.col("text_id").alias("article_id"), "vector")
    store = TableStore(spark, new_work_dir(spark, "topics"))
    store.overwrite("news_vectors", vectors.join(layers.silver_news, "article_id", "left_semi"))
    return search.group_by_topic(store.read("news_vectors", schema=vectors.schema), topics)
