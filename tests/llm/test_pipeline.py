"""The pipeline's stages on a small made-up corpus."""

from __future__ import annotations

import random

from pyspark.sql import functions as F


def test_stages_keep_columns_and_one_copy(spark, corpus, docs, no_docs, tmp_path):
    import corpus_pipeline

    rows = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, rows, str(tmp_path))
        assert result.dtypes == docs.dtypes, name
        assert stage(spark, no_docs, str(tmp_path)).count() == 0, name
        rows = spark.createDataFrame(result.collect(), docs.schema)
    assert {r.doc_id for r in rows.collect()} < {r[0] for r in corpus}


def test_stages_with_null_and_repeated_ids(spark, odd_docs, tmp_path):
    import corpus_pipeline

    one = corpus_pipeline.one_of_each_group(spark, odd_docs, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.text) for r in one) == [
        (7, "one two three four five six seven"), (7, "something else entirely is written here"), (8, "")]
    unique = odd_docs.where("doc_id is null and text is not null")
    assert corpus_pipeline.one_of_each_group(spark, unique, str(tmp_path)).count() == 1
    rows = odd_docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, rows, str(tmp_path))
        assert result.columns == odd_docs.columns, name
        rows = spark.createDataFrame(result.collect(), result.schema)
    texts = [r.text for r in rows.where("epoch = 0").collect()]
    assert texts and len(texts) == len(set(texts))
    packed = corpus_pipeline.packed(spark, rows, str(tmp_path))
    assert packed.where("piece = 0").count() == rows.count()


def test_corpus_without_language_labels(spark, docs, tmp_path):
    import corpus_pipeline
    from marketlens.llm import language

    unlabelled = docs.drop("lang").withColumn("lang", F.lit(None).cast("string")).select(docs.columns)
    rows = unlabelled
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, rows, str(tmp_path))
        rows = spark.createDataFrame(result.collect(), docs.schema)
        if name == "language ID":
            assert rows.count() == docs.count()
    assert corpus_pipeline.packed(spark, rows, str(tmp_path)).where("piece = 0").count() == rows.count()
    model = language.train(docs)
    assert 0 < corpus_pipeline.known_languages(spark, unlabelled, str(tmp_path), model).count() < docs.count()


def test_run_packs_what_the_stages_keep(spark, tmp_path):
    import corpus_pipeline

    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 9)))
    texts = [" ".join(word() for _ in range(120)) for _ in range(150)]
    texts += [texts[0], texts[1] + " more", None, "123"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert kept - {151} == set(range(150))  # one word more may change over 3 bits
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0
