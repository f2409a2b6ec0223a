"""Line and exact deduplication, quality counts, mixing and pseudonyms against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from marketlens.llm import exact_dedup, line_dedup, mixing, pseudonyms, quality

SPACE = " \t\n\x0b\f\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_shared_lines_against_plain_python(docs, corpus, batches):
    holders = defaultdict(set)
    for doc_id, text, *_ in corpus:
        for line in (text or "").split("\n"):
            if len(key := lower(line.strip(SPACE))) >= 20:
                holders[key].add(doc_id)
    found = {r.doc_id: r for r in line_dedup.drop_shared_lines(docs, batches=batches).collect()}
    assert len(found) == len(corpus)
    dropped = 0
    for doc_id, text, *_ in corpus:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(h := holders.get(lower(x.strip(SPACE)), ())) < 3 or max(h) == doc_id]
        assert (found[doc_id].text, found[doc_id].n_lines, found[doc_id].n_dropped) == (
            "\n".join(kept), len(lines), len(lines) - len(kept))
        dropped += len(lines) - len(kept)
    assert dropped > 50


def test_runs_are_compacted_and_settled_keys_add_nothing(spark, docs, tmp_path):
    runs = line_dedup.index_lines(docs, str(tmp_path / "runs"), batches=7)
    assert all(len(level) < line_dedup.FANOUT for level in runs.levels)
    assert len(runs.levels) > 1
    before = sum(run.count() for level in runs.levels for run in level)
    line = docs.where("doc_id = 0").select(F.lit(-1).cast("long").alias("doc_id"), "text")
    frequent = runs.keys().where("n_docs >= 3")
    runs.add(line_dedup.document_lines(line, 20).join(frequent.select(*line_dedup.HASH), line_dedup.HASH))
    settled_before = frequent.count()
    assert runs.keys().where("n_docs >= 3").count() == settled_before
    assert sum(run.count() for level in runs.levels for run in level) <= before + 3


def test_later_jobs_join_the_runs_of_earlier_ones(docs, corpus, tmp_path):
    cuts = [-1, 60, 120, 10 ** 6]
    whole = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(docs).collect()}
    path = str(tmp_path / "runs")
    for low, high in zip(cuts, cuts[1:]):
        day = docs.where((F.col("doc_id") > low) & (F.col("doc_id") <= high))
        newest = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(day, batches=2, runs_path=path).collect()}
        # A folder that a job left incomplete is no run.
        (tmp_path / "runs" / "batches-000001-000099-dead").mkdir(exist_ok=True)
    assert newest == {doc_id: text for doc_id, text in whole.items() if doc_id > 120}
    reopened = line_dedup.LineRuns(docs.sparkSession, path)
    assert [len(level) for level in reopened.levels] == [0, 2]
    once = line_dedup.index_lines(docs, str(tmp_path / "once"), batches=1)
    frequent = lambda runs: {(r.line_hash, r.keep_id) for r in runs.keys().where("n_docs >= 3").collect()}
    assert frequent(reopened) == frequent(once)


def test_exact_copies_against_plain_python(docs, corpus):
    groups = defaultdict(list)
    for doc_id, text, *_ in corpus:
        bare = "".join(c for c in text or "" if c not in SPACE)
        groups[hashlib.sha256(bare.encode()).hexdigest()].append((-len(text or ""), doc_id))
    found = {r.doc_id: r for r in exact_dedup.resolve_copies(docs).collect()}
    for digest, members in groups.items():
        keep = min(members)[1]
        for _, doc_id in members:
            r = found.pop(doc_id)
            assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(members), doc_id == keep, digest)
    assert not found


def repeated_words(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    return len({j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 3)})


def test_quality_counts_against_plain_python(docs, corpus, spark):
    labels = spark.createDataFrame([(3, 1), (None, 1), (6, None), (999, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    assert len(found) == len(corpus)
    for doc_id, text, *_ in corpus:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(SPACE)]
        repeats, r = repeated_words(words), found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeats)
        assert r.base_failed == (len(words) < 50 or 100 * repeats > 50 * len(words))
        assert r.kept == (not r.base_failed)  # so few labels prove no cutoff safe


def test_binomial_tail_is_exact(spark):
    cases = [(0, 50), (1, 200), (3, 2000), (17, 2500), (0, 1), (90, 10000), (200, 10000)]
    rate = 0.01
    rows = spark.createDataFrame(cases, "k long, n long").select(
        "k", "n", quality.binomial_tail(F.col("k"), F.col("n"), rate).alias("p")).collect()
    for r in rows:
        exact = float(sum(math.comb(r.n, i) * 99 ** (r.n - i) for i in range(r.k + 1)) / Fraction(100) ** r.n)
        assert r.p == pytest.approx(1.0 if r.k > r.n * rate else exact, rel=1e-9)


def test_cutoffs_reject_junk_and_spare_good_documents(spark):
    plain, junk = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}$$$" for i in range(60))
    rows = [(i, junk if i % 5 == 0 else plain.replace("w1 ", f"v{i} "), "en", 0 if i % 5 == 0 else 1) for i in range(20000)]
    rows.append((20000, junk, "xx", 1))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    found = quality.judge_quality(table, table.select("doc_id", "quality"))
    assert {(r.lang, r.quality, r.kept): r["count"] for r in found.join(table, "doc_id").groupBy(
        "lang", "quality", "kept").count().collect()} == {
            ("en", 0, False): 4000, ("en", 1, True): 16000, ("xx", 1, True): 1}


def test_few_hundred_labels_suffice_for_cutoffs(spark):
    plain, junk = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}$$$" for i in range(60))
    good = {"en": 900, "de": 300, "fr": 217, "es": 216}
    rows = [(plain, lang, 1) for lang, n in good.items() for _ in range(n)] + [(junk, lang, 0) for lang in good]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, lang string, quality int")
    found = quality.judge_quality(table, table.select("doc_id", "quality")).join(table, "doc_id")
    assert found.where("quality = 1 and not kept").count() == 0
    assert {r.lang for r in found.where("quality = 0 and kept").collect()} == {"es"}


def test_mixture_meets_its_targets(spark):
    sizes = {"big": 4000, "middle": 900, "small": 400, None: 300}
    rows = [(i, "a b c d e", s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, target_entropy=0.8, max_epochs=50.0)
    uses = {r.source: r for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.count_distinct("doc_id").alias("docs"), F.max("source_weight").alias("weight")).collect()}
    assert {s: r.docs for s, r in uses.items()} == sizes and uses["big"].n == 4000
    total = sum(r.n for r in uses.values())
    entropy = -sum(r.weight * math.log(r.weight) for r in uses.values()) / math.log(4)
    assert entropy == pytest.approx(0.8, abs=1e-5)
    for r in uses.values():
        assert r.n / total == pytest.approx(r.weight, abs=0.004)
    early = mixed.where("mix_position < 0.25").groupBy("source").count().collect()
    for r in early:
        assert r["count"] / (total / 4) == pytest.approx(uses[r.source].weight, abs=0.05)
    limited = mixing.mix_sources(docs, target_entropy=1.0, max_epochs=2.0).groupBy("doc_id").count()
    assert limited.agg(F.max("count")).first()[0] == 2


def test_texts_without_spaces_are_not_small(spark):
    rows = [(i, "word " * 20, "en") for i in range(300)] + [(300 + i, "漢字" * 17, "ja") for i in range(300)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert mixed.where("source = 'ja'").count() == 300


def test_block_ranks_are_permutations(spark):
    ranks = spark.range(mixing.BLOCKS).select(*(mixing._rank(F.col("id"), F.lit(e)).alias(f"e{e}") for e in range(4)))
    rows = ranks.collect()
    for e in range(4):
        assert sorted(r[f"e{e}"] for r in rows) == list(range(mixing.BLOCKS))
    assert len({tuple(r[f"e{e}"] for r in rows) for e in range(4)}) == 4


# Personal data made up for this test.
CARD, PHONE, IP = "4539 5787 6362 1486", "+1 (784) 555-8120", "12.197.240.125"


def test_pseudonyms_keep_format_and_link_values(spark):
    texts = [f"pay {CARD}, call {PHONE} from {IP}.", f"{CARD} again; 4539578763621487 isn't valid, 1.2.3.4.5 and 300.1.1.1 neither",
             "born 1984-02-29, 31.12.1999, 12/31/1999 or 29/02/2001; not 2001-02-30", "mail a.b@c.example.org.", None, "", "no digits"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = pseudonyms.pseudonymise(docs, "s1")
    found = {r.doc_id: r for r in out.collect()}
    assert [found[i].n_pseudonyms for i in range(7)] == [3, 1, 3, 1, 0, 0, 0]
    assert found[4].text is None and found[5].text == "" and found[6].text == "no digits"
    card = re.search(r"pay (\d{4} \d{4} \d{4} \d{4}), call \+1 \(\d{3}\) \d{3}-\d{4} from [\d.]+\.$", found[0].text).group(1)
    assert card != CARD and found[1].text == texts[1].replace(CARD, card)
    digits = [int(c) for c in card if c.isdigit()][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, \d\d\.\d\d\.\d{4}, \d\d/(1[3-9]|2\d|3[01])/\d{4} or 29/02/2001; not 2001-02-30",
                        found[2].text)
    assert "c.example.org" not in found[3].text
    back = {r.doc_id: r.text for r in pseudonyms.pseudonymise(out, "s1", inverse=True).collect()}
    assert back[0] == texts[0] and back[1] == texts[1]
    other = pseudonyms.pseudonymise(docs, "s2").where("doc_id = 0").first().text
    assert other != found[0].text


def test_phone_numbers_in_usual_forms(spark):
    # Phone numbers made up for this test; what stays of each is given beside it.
    phones = {"+33 1 23 45 67 89": "33", "+49 30 12345678": "49", "+34 612 345 678": "34", "+44 7911 123456": "44",
              "+44 (0)20 7946 0958": "44", "+352 27 12 34": "352", "+33123456789": "33", "(743) 555-3824": "7",
              "743-555-3824": "7", "1-743-555-3824": "17", "01 23 45 67 89": "01", "06.12.34.56.78": "06",
              "0612345678": "06", "030 12345678": "03", "030/12345678": "03", "(030) 12345678": "03",
              "07911 123456": "07", "020 7946 0958": "02", "612 345 678": "6", "91 234 56 78": "9",
              "0033 1 23 45 67 89": "00"}
    others = ["3.14159265358", "0.123456789", "1700000000", "10 000 000", "+12345", "2001-02-30", "4539578763621487", "0123456789",
              "750 000 000 euros", "0612345678", "91 234 56 78", "143-555-3824", "743-155-3824", "order 030 12345678"]
    texts = [f"call {p} 2020 or tel.: {p}, now." for p in phones] + [f"about {x}." for x in others]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = pseudonyms.pseudonymise(docs, "s1")
    found = [r.text for r in out.orderBy("doc_id").collect()]
    shape = lambda text: re.sub(r"\d", "9", text)
    for (phone, kept), text in zip(phones.items(), found):
        fresh = text.split(" or tel.: ")[1].removesuffix(", now.")
        assert fresh != phone and shape(fresh) == shape(phone) and re.sub(r"\D", "", fresh).startswith(kept)
        assert phone not in text
    assert found[len(phones):] == texts[len(phones):]
    assert [r.text for r in pseudonyms.pseudonymise(out, "s1", inverse=True).orderBy("doc_id").collect()] == texts


def test_ibans_stay_valid(spark):
    # Published example numbers; the last has a wrong check number.
    ibans = ["GB29 NWBK 6016 1331 9268 19", "DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606", "DE88370400440532013000"]
    docs = spark.createDataFrame([(i, f"to {x} today") for i, x in enumerate(ibans)], "doc_id long, text string")
    out = pseudonyms.pseudonymise(docs, "s1")
    found = [r.text for r in out.orderBy("doc_id").collect()]
    for iban, text in zip(ibans[:3], found):
        fresh = text[3:-6]
        plain = fresh.replace(" ", "")
        assert fresh != iban and re.sub(r"\d", "9", fresh) == re.sub(r"\d", "9", iban)
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert found[3] == f"to {ibans[3]} today"
    assert [r.text[3:-6] for r in pseudonyms.pseudonymise(out, "s1", inverse=True).orderBy("doc_id").collect()] == ibans


def test_feistel_is_a_permutation(spark):
    pair = lambda inverse, a, b: pseudonyms.feistel(a, b, F.lit(13), F.lit(7), "k", inverse)
    rows = (spark.range(91).select("id", pair(False, F.floor(F.col("id") / 7), F.col("id") % 7).alias("p"))
            .select("id", "p", pair(True, F.col("p.a"), F.col("p.b")).alias("q")).collect())
    assert len({(r.p.a, r.p.b) for r in rows}) == 91 and all(r.p.a < 13 and r.p.b < 7 for r in rows)
    assert all(r.q.a * 7 + r.q.b == r.id for r in rows)


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = line_dedup.drop_shared_lines(odd_docs, min_docs=2)
    # The repeated row counts twice, so its line is frequent, but its own id is the largest.
    assert kept.count() == 6 and kept.columns.count("n_lines") == 1 and kept.where("n_dropped > 0").count() == 0
    copies = exact_dedup.resolve_copies(odd_docs)
    assert copies.count() == 6 and copies.where("kept").count() == 3
    assert {r.keep_id for r in copies.where("group_size = 3").collect()} == {7}
    assert quality.judge_quality(odd_docs, labels).count() == 6
    mixed = mixing.mix_sources(odd_docs)
    assert mixed.where("epoch = 0").count() == 6 and set(odd_docs.columns) < set(mixed.columns)
    assert pseudonyms.pseudonymise(odd_docs, "s").count() == 6
    for result in (line_dedup.drop_shared_lines(no_docs), exact_dedup.resolve_copies(no_docs),
                   quality.judge_quality(no_docs, labels), mixing.mix_sources(no_docs), pseudonyms.pseudonymise(no_docs, "s")):
        assert result.count() == 0
