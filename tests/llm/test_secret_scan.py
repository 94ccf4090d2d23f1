"""Secret scans against Python's matcher. All secrets here are made up for the tests."""

import re

from tallyspark.llm import secret_scan
from tests.llm import rows

WORDS = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in w) for w in ["password", "passwd", "secret", "token", "api_?key"])
PATTERNS = {
    "assign": (rf"""({WORDS})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def expected(text):
    found = []
    for n, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), n, kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def result(docs, ledger, **how):
    return sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in secret_scan.secret_spans(docs, ledger, **how).collect()), key=repr)


TEXTS = [
    *rows.odd_texts(),
    "password=hunter22 🌧 Token : 'abc' secret=token:abcdefgh api_key==x PASSWD=\"" + "0a" * 20 + '"',
    "🌧é AKIA" + "Z" * 15 + " AKIA" + "Z9" * 8 + "AKIA",
    "f" * 23 + " " + "f" * 24 + "g" + "0" * 99 + "\n" + "apikey=" + "ab" * 12,
    "ſecret=abcdefgh toKen=abcdefgh \x00secret=abcdefgh",
    " ".join(["token=" + "b" * 30] * 300),
]


def test_spans_match_plain_matching(spark, scratch):
    docs = rows.with_clashing_columns(rows.documents(spark, TEXTS), "content", "spans", "found", "missing")
    assert result(docs, scratch + "/ledger") == sorted(((i, expected(t)) for i, t in enumerate(TEXTS)), key=repr)


def test_only_unseen_contents_and_rules_are_scanned(spark, scratch):
    ledger = scratch + "/ledger"
    docs = spark.createDataFrame([(1, "token=abcdefgh"), (2, "token=abcdefgh"), (2, "token=abcdefgh"), (None, "x"), (3, None)], "doc_id long, text string")
    scans = lambda: sorted((len(r.found), r.content[:4]) for r in spark.read.parquet(ledger).collect())
    first = result(docs, ledger)
    assert first == [(1, [("assign", 0, 14)]), (2, [("assign", 0, 14)]), (2, [("assign", 0, 14)]), (3, []), (None, [])]
    once = scans()
    assert {n for n, _ in once} == {3} and len({c for _, c in once}) == 3
    assert result(docs, ledger) == first and scans() == once
    # A new rule version scans all contents again, but for that rule only.
    newer = [secret_scan.Rule("assign", 2, "token=[a-e]+"), *secret_scan.RULES[1:]]
    assert result(docs, ledger, rules=newer)[0] == (1, [("assign", 0, 11)])
    assert sorted({n for n, _ in scans()}) == [1, 3]


def test_empty_table(spark, scratch):
    assert result(rows.documents(spark, []), scratch + "/ledger") == []


def test_a_text_of_very_many_secrets(spark, scratch):
    # More matches than are placed at a time.
    text = " ".join(f"{i:032x}" for i in range(20_000))
    assert result(rows.documents(spark, [text]), scratch + "/ledger") == [(0, [("hex", 33 * i, 33 * i + 32) for i in range(20_000)])]
