"""Repeated lines against a comparison of all pairs of lines."""

import random

from tallyspark.llm import line_dedup
from tests.llm import rows


def distance(a, b):
    """Word edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def expected(texts):
    first, places = {}, []
    for doc, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            words = tuple(line.split())
            if words:
                first.setdefault(words, (doc, n))
                places.append(((doc, n), words))
    found, stays, gone = set(), {}, {}
    for place, words in places:
        if place == first[words]:
            near = [p for w, p in stays.items() if min(len(w), len(words)) >= 8 and abs(len(w) - len(words)) < 2 and distance(w, words) == 1]
            (gone if near else stays)[words] = min(near, default=place)
        keep = gone.get(words, first[words])
        if keep != place:
            found.add((*place, *keep, int(words in gone)))
    return found


def result(docs):
    found = [tuple(r) for r in line_dedup.repeated_lines(docs).collect()]
    assert len(found) == len(set(found))
    return set(found)


def changed(pick, words):
    """``words`` with a few put in, left out, replaced or swapped."""
    words = list(words)
    for _ in range(pick.choice([0, 1, 1, 1, 2])):
        at = pick.randrange(len(words))
        kind = pick.randrange(4)
        words[at : at + (kind > 0)] = [] if kind == 1 else [pick.choice("abc")] if kind < 3 else words[at : at + 1] * 2
    return words


def test_lines_match_all_pairs(spark):
    pick = random.Random(2)
    bases = [[pick.choice("abcdefgh") for _ in range(n)] for n in (3, 7, 8, 9, 9, 10, 15, 16, 31)]
    lines = [" ".join(changed(pick, pick.choice(bases))) for _ in range(260)]
    texts = ["\n".join(lines[i : i + 5]) for i in range(0, 260, 5)]
    texts += [None, "", " \n\n", lines[0] + "  ", "\t" + lines[1], rows.prose(2, 3_000).replace("\n", " ")]
    docs = rows.with_clashing_columns(rows.documents(spark, texts), "line", "place", "a", "keep")
    found = result(docs)
    assert found == expected(texts)
    assert {f[-1] for f in found} == {0, 1}


def test_lines_are_taken_out_of_their_texts(spark):
    line = "one two three four five six seven eight"
    docs = rows.documents(spark, [f"{line}\nshort", f"new\n{line} nine\n\nshort", None, "new text"])
    cleaned = line_dedup.without_repeated_lines(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: r.text for r in cleaned.collect()} == {0: f"{line}\nshort", 1: "new\n", 2: None, 3: "new text"}


def test_odd_tables(spark):
    assert result(rows.documents(spark, [])) == set()
    docs = spark.createDataFrame([(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b")], "doc_id long, text string")
    assert result(docs) == {(2, 0, 1, 0, 0)}


def test_very_long_lines_one_word_apart(spark):
    words = rows.prose(5, 20_000).split()
    docs = rows.documents(spark, [" ".join(words), " ".join(words[:9_000] + words[9_001:]), " ".join(words[:9_000] + words[9_002:])])
    found = line_dedup.repeated_lines(docs).collect()
    assert sorted(map(tuple, found)) == [(1, 0, 0, 0, 1)]


def test_a_line_goes_only_for_one_that_stays(spark):
    words = "a b c d e f g h i j".split()
    chain = [" ".join(["x"] * n + words[n:]) for n in range(6)]
    assert result(rows.documents(spark, chain)) == {(1, 0, 0, 0, 1), (3, 0, 2, 0, 1), (5, 0, 4, 0, 1)}
