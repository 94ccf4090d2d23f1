"""Licence notices and texts as they stand in real files, against plain Dice coefficients."""

import random
import re
import textwrap

from tallyspark.llm import license_scan
from tests.llm import rows

TEMPLATES = license_scan.TEMPLATES


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def pairs(listed):
    return set(zip(listed, listed[1:]))


def dice(a, b):
    a, b = pairs(words(a)), pairs(words(b))
    return 2 * len(a & b) / (len(a) + len(b))


def edited(text, seed):
    """``text`` with one word in forty replaced."""
    pick = random.Random(seed)
    return " ".join("other" if pick.random() < 1 / 40 else w for w in text.split())


def scan(spark, texts):
    docs = rows.with_clashing_columns(rows.documents(spark, texts), "row", "words", "pair", "license", "at", "start", "notice")
    found = license_scan.license_notices(docs).collect()
    for r in found:
        own = words(texts[r.doc_id])[r.start : r.end]
        assert r.notice.split() == own
        assert r.dice >= 0.8 and any(abs(r.dice - dice(r.notice, t)) < 1e-12 for name, t in TEMPLATES if name == r.license)
    return found


def test_every_template_is_found_wrapped_commented_and_inside_prose(spark):
    texts, names = [], []
    for i, (name, text) in enumerate(TEMPLATES):
        wrapped = "\n".join(" * " + line for line in textwrap.wrap(text, 50))
        texts += [text, wrapped, f"{rows.prose(i, 40)} {text.upper()} {rows.prose(i + 1, 40)}", edited(text, i) if len(text) > 300 else text]
        names += [name] * 4
    found = {}
    for r in scan(spark, texts):
        found.setdefault(r.doc_id, []).append(r.license)
    assert [found.get(i) for i in range(len(texts))] == [[name] for name in names]


def test_notices_that_are_no_templates(spark):
    """A header with a name filled in, a licence file with its heading, a notice in a paragraph, and text about licences."""
    mit = next(t for name, t in TEMPLATES if name == "MIT" and "NONINFRINGEMENT" in t)
    apache = next(t for name, t in TEMPLATES if name == "Apache-2.0" and "governing" in t)
    texts = [
        "The code in this article is my own work. Released under the MIT License.",
        "MIT License\n\nCopyright (c) 2020 A Name\n\n" + "\n".join(textwrap.wrap(mit.replace("AUTHORS OR COPYRIGHT HOLDERS", "A NAME"), 70)),
        "/*\n * Copyright 2019 A Name\n *\n" + "\n".join(" * " + x for x in textwrap.wrap(apache, 70)) + "\n */\nint main() {}",
        "He read the terms of the license with care and asked for permission to copy the software.",
        f"{mit}\n\n{apache}\n\n{mit}",
    ]
    found = {}
    for r in sorted(scan(spark, texts), key=lambda r: (r.doc_id, r.start)):
        found.setdefault(r.doc_id, []).append(r.license)
    assert found == {0: ["MIT"], 1: ["MIT"], 2: ["Apache-2.0"], 4: ["MIT", "Apache-2.0", "MIT"]}


def test_odd_and_repeated_rows(spark):
    notice = "Released under the MIT License."
    assert scan(spark, rows.odd_texts()) == []
    docs = spark.createDataFrame([(None, notice), (None, notice), (1, notice), (1, notice), (2, f"{notice} {notice}")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.start, r.end) for r in license_scan.license_notices(docs).collect()) == [("1", 0, 5)] * 2 + [("2", 0, 5), ("2", 5, 10)] + [("None", 0, 5)] * 2


def test_empty_tables(spark):
    docs = rows.documents(spark, ["Released under the MIT License."])
    assert license_scan.license_notices(docs.limit(0)).collect() == []
    assert license_scan.license_notices(docs, [("none", "word")]).collect() == []
