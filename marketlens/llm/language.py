"""Language identification from averaged subword embeddings.

A text is the bag of its character 2-, 3- and 4-grams, hashed into buckets. Each bucket has a
small vector; their average goes through one linear layer and a softmax. Vectors and layer are
trained together by stochastic gradient descent. Once trained, the two are multiplied out, so
that a task only needs a table of one score per bucket and language.

Scores are calibrated on documents kept from the training: a temperature makes them
probabilities, and the rejection threshold is set so that hardly any rightly named document
falls below it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import prepare_python, stage

BUCKETS = 1 << 16
# About this many documents of each language are learned from, and fewer if all languages
# together would exceed the whole sample, which is bounded whatever the size of the corpus.
DOCUMENTS_PER_LANGUAGE = 500
SAMPLED_DOCUMENTS = 8000
DIMENSIONS, EPOCHS, RATE = 16, 8, 0.5
# Share of rightly named documents that the threshold may reject.
MAX_REJECTED = 0.002
UNKNOWN = "und"
_SEED = 7


def subwords(text: str) -> np.ndarray:
    """The buckets of all character 2-, 3- and 4-grams of the whole text in lower case."""
    c = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    two = c[:-1] * np.uint32(0x9E3779B1) ^ c[1:] * np.uint32(0x85EBCA77)
    three = two[:-1] * np.uint32(0xC2B2AE3D) ^ c[2:] * np.uint32(0x27D4EB2F)
    four = three[:-1] * np.uint32(0x165667B1) ^ c[3:] * np.uint32(0x9E3779B1)
    return np.concatenate([two, three, four]) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


def has_letters(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    table: np.ndarray  # bucket x language
    temperature: float
    threshold: float

    def probabilities(self, text: str) -> np.ndarray:
        found = subwords(text)
        total = np.zeros(len(self.languages))
        for part in np.array_split(found, len(found) // 262144 + 1):
            total += self.table[part].sum(axis=0, dtype=np.float64)
        return _softmax(total / len(found) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _examples(docs: DataFrame, per_language: int, text: str, lang: str, key: str) -> list:
    """Bags of the whole texts of sampled documents, and of a short passage from each."""
    # Stored, so that Spark knows how small the table is and leaves the documents where they are.
    sizes = stage(docs.where(F.col(lang).isNotNull()).groupBy(F.col(lang).alias("_lang")).count(), "language-sizes")
    per_language = min(per_language, SAMPLED_DOCUMENTS / max(sizes.count(), 1))
    draw = F.pmod(F.xxhash64(F.lit(_SEED), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    sample = (docs.join(sizes, docs[lang] == sizes["_lang"])
              .where(draw < per_language / F.col("count"))
              .select(F.col("_lang").alias("lang"), F.col(text).alias("text"), F.xxhash64(F.lit("part"), F.col(key)).alias("seed")))

    def bags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if not has_letters(row["text"]):
                    continue
                words = row["text"].split()
                rng = np.random.default_rng(abs(row["seed"]))
                start, n = rng.integers(len(words)), rng.integers(3, 30)
                for content in (row["text"], " ".join(words[start:start + n])):
                    bucket, count = np.unique(subwords(content), return_counts=True)
                    out.append((row["lang"], row["seed"], bucket.astype("<u4").tobytes(),
                                (count / count.sum()).astype("<f4").tobytes()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*out)], names=["lang", "seed", "bucket", "share"])

    prepare_python(docs.sparkSession)
    rows = sample.mapInArrow(bags, "lang string, seed long, bucket binary, share binary").collect()
    return sorted(((r.lang, r.seed, np.frombuffer(r.bucket, "<u4"), np.frombuffer(r.share, "<f4")) for r in rows),
                  key=lambda r: (r[1], r[0], len(r[2])))


def train(docs: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE, text: str = "text",
          lang: str = "lang", key: str = "doc_id") -> LanguageModel:
    """Learn from the documents with a label. A corpus without any gives a model that names none."""
    examples = _examples(docs, per_language, text, lang, key)
    languages = tuple(sorted({r[0] for r in examples}))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), 1.0, 0.0)
    number = {x: i for i, x in enumerate(languages)}
    held = [r for r in examples if r[1] % 5 == 0] or examples
    learned = [r for r in examples if r[1] % 5] or examples

    rng = np.random.default_rng(_SEED)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    weight = len(learned) / len(languages) / np.bincount([number[r[0]] for r in learned], minlength=len(languages)).clip(1)
    steps, done = EPOCHS * len(learned), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(learned)):
            name, _, bucket, share = learned[i]
            mean = share @ vectors[bucket]
            error = _softmax(mean @ layer)
            error[number[name]] -= 1
            rate = np.float32(RATE * (1 - done / steps) * min(weight[number[name]], 5))
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            # A bucket's gradient is its share of the text; scaled up, rare subwords learn too.
            vectors[bucket] -= rate * np.outer(np.minimum(share * 100, 1), back)
            done += 1

    table = vectors @ layer
    logits = np.array([share @ table[bucket] for _, _, bucket, share in held])
    truth = np.array([number[r[0]] for r in held])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    temperature = float(min(np.geomspace(0.02, 20, 60), key=loss))
    best = _softmax(logits / temperature)
    right = np.sort(best.max(axis=1)[best.argmax(axis=1) == truth])
    threshold = float(min(right[int(MAX_REJECTED * len(right))], 0.5)) if len(right) else 0.0
    return LanguageModel(languages, table, temperature, threshold)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected`` added, in place
    of columns of these names.

    The whole text counts. Null texts and texts without a letter are ``und`` with score 0 and
    rejected, as are all if the model knows no language.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score", "lang_rejected")]
    at = kept.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for value in batch.column(at):
                content = value.as_py()
                if not model.languages or not has_letters(content):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                else:
                    chances = model.probabilities(content)
                    names.append(model.languages[int(chances.argmax())])
                    scores.append(float(chances.max()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([n == UNKNOWN or s < model.threshold for n, s in zip(names, scores)], pa.bool_())],
                names=[*kept, "lang_pred", "lang_score", "lang_rejected"])

    prepare_python(docs.sparkSession)
    schema = docs.select(*(docs[c] for c in kept)).schema
    for name, kind in (("lang_pred", "string"), ("lang_score", "double"), ("lang_rejected", "boolean")):
        schema = schema.add(name, kind)
    return docs.select(*(docs[c] for c in kept)).mapInArrow(run, schema)


def held_out(key: str | Column = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of their id, that no model learns from."""
    text = (F.col(key) if isinstance(key, str) else key).cast("string")
    return F.coalesce(F.crc32(text.cast("binary")) % 5 == 0, F.lit(False))
