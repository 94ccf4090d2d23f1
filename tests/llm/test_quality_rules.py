"""Text measures and proven cutoffs against plain Python."""

from collections import Counter
from math import comb
import re

from pyspark.sql import functions as F

from tallyspark.llm import quality_rules
from tests.llm import rows


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + i for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    n = len(words)
    failed = n < 50 or 100 * len(repeated) > 50 * n
    return n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def labels(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id long, quality int")


def test_measures_of_odd_texts(spark):
    same, line = "a b c a b c a", "one two three\n"
    texts = [*rows.odd_texts(), same, "a a a a", "a a", line * 40, "x # & 🌧| <y>\r\n\n \nx", "\x0b\x0cw w  w", rows.prose(4, 400) + " the end " + rows.prose(4, 300)]
    docs = rows.with_clashing_columns(rows.documents(spark, texts), "n_words", "stratum", "levels", "m", "kept", "quality")
    docs = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    found = quality_rules.judged_quality(docs, labels(spark, []))
    expected = Counter((i, *measured(t)) for i, t in enumerate(texts)) + Counter((None, *measured(t)) for t in texts)
    got = found.collect()
    assert Counter(tuple(r)[:7] for r in got) == expected
    assert all(r.kept == (not r.base_failed) and r.broken_rules == [] for r in got)


def test_binomial_sum_is_exact(spark):
    cases = [(0, 1), (0, 40), (3, 40), (40, 40), (7, 1000), (12, 5000)]
    table = spark.createDataFrame(cases, "k long, n long")
    for share in (0.01, 0.3):
        for row in table.select("k", "n", quality_rules.at_most(F.col("k"), F.col("n"), share).alias("p")).collect():
            exact = sum(comb(row.n, i) * share**i * (1 - share) ** (row.n - i) for i in range(row.k + 1))
            assert abs(row.p - exact) <= 1e-9 * max(exact, 1e-300) + 1e-12


def test_cutoffs_reject_junk_where_labels_prove_them(spark):
    """English has enough labels; French has the same junk but too few of them."""
    clean, junk = [rows.prose(s, 60) for s in range(20)], [" ".join(w + "&&&" for w in rows.prose(s, 60).split()) for s in range(5)]
    texts = [clean[i % 20] for i in range(800)] + [junk[i % 5] for i in range(40)] + [clean[0]] * 10 + [junk[0]] * 4 + [junk[1], None]
    langs = ["en"] * 840 + ["fr"] * 14 + [None, "en"]
    known = [(i, 1) for i in range(800)] + [(i, 0) for i in range(800, 830)] + [(i, 1) for i in range(840, 850)] + [(i, 0) for i in range(850, 854)]
    known += [(5, 1), (None, 0), (7, None), (10**9, 0), (801, 1)]
    found = quality_rules.judged_quality(rows.documents(spark, texts, langs), labels(spark, known)).collect()
    verdicts = {r.doc_id: r for r in found}
    assert len(verdicts) == len(texts)
    assert all(verdicts[i].kept for i in range(800))
    assert not any(verdicts[i].kept or verdicts[i].base_failed for i in range(800, 840))
    assert all(verdicts[i].kept for i in range(840, 855))


def test_good_documents_that_look_like_junk_keep_a_cutoff_from_use(spark):
    """A tenth of the good texts carry symbols, more than the bound allows."""
    texts = [rows.prose(i % 20, 60) if i % 10 else rows.prose(i % 20, 60).replace(" ", "& ") for i in range(900)]
    known = [(i, 1) for i in range(800)] + [(i, 0) for i in range(800, 900) if i % 10 == 0]
    found = quality_rules.judged_quality(rows.documents(spark, texts, ["en"] * 900), labels(spark, known))
    assert found.filter("NOT kept").count() == 0


def test_empty_tables(spark):
    assert quality_rules.judged_quality(rows.documents(spark, []), labels(spark, [(1, 1)])).collect() == []
