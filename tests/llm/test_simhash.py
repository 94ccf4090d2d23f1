"""SimHash fingerprints and links against a comparison of all pairs."""

import random

import pytest
import xxhash

from tallyspark.llm import simhash
from tests.llm import rows


def plain_fingerprint(text, size=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """Smallest reachable position per fingerprint, by repeated relaxation over all pairs."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints_and_components_match_all_pairs(spark):
    pick = random.Random(4)
    texts = rows.odd_texts()
    for i in range(12):
        words = rows.prose(100 + i, 300).split(" ")
        for _ in range(5):
            texts.append(" ".join(words))
            words[pick.randrange(300)] = "changed"
    docs = rows.with_clashing_columns(rows.documents(spark, texts), "fingerprint", "component_id", "value")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == plain_components(prints, 4)
    assert len(set(plain_components(prints, 4))) < len(texts) - 20


@pytest.mark.parametrize("crowd", [20_000, 8])
def test_links_join_all_close_fingerprints(spark, monkeypatch, crowd):
    """Chains and dense groups of fingerprints, also where block values are cut again."""
    monkeypatch.setattr(simhash, "MOST_PER_BLOCK", crowd)
    pick = random.Random(9)
    prints = [pick.getrandbits(64) for _ in range(40)]
    for start in prints[:4]:
        for _ in range(25):
            for bit in pick.sample(range(64), 4):
                start ^= 1 << bit
            prints.append(start)
    prints += [prints[0] ^ 1 << a ^ 1 << b for a in range(8) for b in range(a)]
    prints = sorted(set(prints), key=lambda p: p - (p >> 63 << 64))
    signed = [(p - (p >> 63 << 64),) for p in prints]
    links = simhash.close_links(spark.createDataFrame(signed, "fingerprint long"), 4)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert [found.get(s, s) for (s,) in signed] == [signed[i][0] for i in plain_components(prints, 4)]


def test_empty_table_and_rows_without_an_id(spark):
    assert simhash.near_duplicates(rows.documents(spark, [])).collect() == []
    docs = spark.createDataFrame([(None, "a b"), (5, "a b"), (4, "A  b"), (4, "other words")], "doc_id long, text string")
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(None, 4), (5, 4), (4, 4)}


def test_one_document_of_each_component_stays(spark):
    text = rows.prose(3, 200)
    docs = rows.documents(spark, [text, rows.prose(4, 200), text.upper(), text + " "])
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
