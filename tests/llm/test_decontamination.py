"""Benchmark search against a comparison of every word window."""

import random
import re

import pytest

from tallyspark.llm import decontamination
from tests.llm import rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items, size=10):
    """(number of words, positions hit, items) by comparing every window."""
    found, hit, ids = words(text), set(), set()
    for item, item_text in items:
        item_words = words(item_text)
        n = min(size, len(item_words))
        for i in range(len(item_words) - n + 1 if n else 0):
            for at in range(len(found) - n + 1):
                if found[at : at + n] == item_words[i : i + n]:
                    hit |= set(range(at, at + n))
                    ids |= {str(item)} - {"None"}
    return len(found), hit, sorted(ids)


def result(docs, benchmark):
    found = {}
    for r in decontamination.benchmark_hits(docs, benchmark).collect():
        found[r.doc_id] = (r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, list(r.items))
    return found


@pytest.mark.parametrize("block_bytes", [2_000_000, 300])
def test_hits_match_every_window(spark, monkeypatch, block_bytes):
    """Also when the benchmark is taken in several blocks."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    pick = random.Random(5)
    items = [(i, rows.prose(500 + i, n)) for i, n in enumerate([25, 40, 10, 11, 9, 3, 14])]
    items += [(7, None), (8, ""), (None, "Rain, rain; RAIN-rain!"), (9, "ü"), (1, items[0][1]), (10, items[0][1])]
    texts = [t if t is None or len(t) < 9_000 else t[:9_000] for t in rows.odd_texts()]
    for i in range(40):
        item = words(pick.choice(items)[1])
        cut = item[pick.randrange(3) :] if len(item) > 3 else item
        texts.append(rows.prose(i, 20) + " - " + "; ".join(cut).upper() + "\n" + rows.prose(i + 50, pick.randrange(30)))
    docs = rows.with_clashing_columns(rows.documents(spark, texts), "spans", "items", "n_words", "row")
    benchmark = rows.with_clashing_columns(spark.createDataFrame(items, "item_id long, text string"), "spans", "doc_id")
    assert result(docs, benchmark) == {i: plain_hits(t, items) for i, t in enumerate(texts)}


def test_empty_tables(spark):
    docs, items = rows.documents(spark, ["a b"]), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert result(docs.limit(0), items) == {}
    assert result(docs, items.limit(0)) == {0: (2, set(), [])}
    assert result(docs, items) == {0: (2, {0, 1}, ["1"])}


def test_documents_with_a_benchmark_passage_go(spark):
    item = rows.prose(7, 30)
    docs = rows.documents(spark, [rows.prose(1, 50), f"{rows.prose(2, 50)} {item}", None])
    kept = decontamination.without_benchmark(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]
