"""Small corpora with odd rows, made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def vocabulary():
    from marketlens.llm.tokens import Vocabulary

    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def corpus(spark):
    """Texts with shared lines, copies, nulls, empties, odd white space and one very long text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioubcdfgklmnprst") for _ in range(rng.randint(2, 8)))
    line = lambda n=9: " ".join(word() for _ in range(n))
    shared = [line() for _ in range(6)]
    texts = []
    for i in range(60):
        own = [line(rng.randint(1, 14)) for _ in range(rng.randint(1, 9))]
        own += [rng.choice([s, "  " + s.upper() + "\t"]) for s in rng.sample(shared, rng.randint(0, 3))]
        rng.shuffle(own)
        texts.append("\n".join(own))
    texts += [texts[3], texts[3], texts[4].replace(" ", "  "), texts[5] + " " + word(), None, None, "", " ", "\n\n", "a",
              "ÄÖÜ É", "12 34", "the cat sat on the cat sat on the mat", "x y  z", "# $ | <>",
              "\n".join(line() for _ in range(3000)), "w" * 70000]
    rows = [(i * 3, t, [None, "en", "fr"][i % 3], None if i % 7 == 0 else f"s{i % 4 * i % 3}", None) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and repeated ids, repeated rows, and extra columns named like results."""
    rows = [(None, "one two three four five six seven", "en", "s", 1, 5), (None, None, None, None, 2, 5),
            (7, "one two three four five six seven", "en", "s", 3, 5), (7, "one two three four five six seven", "en", "s", 3, 5),
            (7, "something else entirely is written here", None, None, 4, None), (8, "", "en", "t", None, None)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_lines long, epoch long")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
