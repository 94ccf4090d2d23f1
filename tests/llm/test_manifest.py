"""Roots, proofs and checks of received rows against a plain tree."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import manifest
from tests.llm import rows

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves, fanout):
    """The root of ``leaves`` and each one's list of (before, after)."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), fanout):
            run = nodes[start : start + fanout]
            for place, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(h for h, _ in run[:place]), "".join(h for h, _ in run[place + 1 :])))
            above.append((digest(*[h for h, _ in run]), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], paths


def plain(table, fanout):
    parts = defaultdict(list)
    for row in table:
        parts[row[2]].append((row[0], digest(*map(field, row))))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    for name in names:
        parts[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    trees = [tree([leaf for _, leaf in parts[name]], fanout) for name in names]
    root, above = tree([subroot for subroot, _ in trees], fanout)
    return Counter(
        (i, leaf, subroot, root, tuple(path + top))
        for name, (subroot, paths), top in zip(names, trees, above)
        for (i, leaf), path in zip(parts[name], paths)
    )


def found(docs, fanout, **options):
    result = manifest.manifest(docs, COLUMNS, fanout=fanout, **options)
    return result.withColumn("intact", manifest.folded(F.col("received_leaf"), F.col("path")) == F.col("root"))


@pytest.mark.parametrize("fanout", [2, 8])
def test_paths_match_a_plain_tree(spark, fanout):
    """One part holds most rows, one a single row, and there are more parts than a run takes."""
    langs = ["en"] * 70 + [None] * 9 + ["de"] * 8 + [""] + [f"l{i}" for i in range(12)] + ["é"]
    table = [(i if i % 10 else None, f"s{i % 3}" if i % 7 else None, g, i, rows.prose(i % 5, 5)) for i, g in enumerate(langs)]
    table += table[20:24] + [(3, None, "en", None, None), (3, None, "en", None, "")]
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    docs = rows.with_clashing_columns(spark.createDataFrame(table, schema).repartition(5), "part", "hash", "at", "path", "root")
    got = found(docs, fanout).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got) == plain(table, fanout)
    assert all(r.intact for r in got)


def test_changed_rows_do_not_lead_to_the_root(spark):
    docs = rows.documents(spark, [*rows.odd_texts(), "Same", "same"], ["en"] * 15)
    got = {r.doc_id: r for r in found(docs, 8, received={"text": F.lower("text")}).collect()}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {i for i, r in got.items() if r.intact} == {i for i, t in texts.items() if t is None or t == t.lower()}


def test_fields_cannot_imitate_their_neighbours(spark):
    row = spark.createDataFrame([("a", "b1:c", None, "-", "")], "a string, b string, c string, d string, e string")
    assert row.select(F.concat(*map(manifest.field, map(F.col, "abcde")))).first()[0] == "1:a4:b1:c-1:-0:"


def test_single_row_and_empty_table(spark):
    row = found(rows.documents(spark, ["x"], ["en"]), 8).first()
    assert row.leaf == row.subroot == row.root and row.path == [] and row.intact
    assert found(rows.documents(spark, []), 8).collect() == []
