"""Removal of repeated and nearly repeated lines across documents.

Of equal lines the earliest stays, unless an earlier line that itself stays
differs from it by one word put in, left out or replaced. Lines a word apart are found by their deletion
neighbourhood: each line gives the hashes of itself and of every form with one
word left out. Lines equal but for the word at one place share a form, and a
line with a word more has the other line as a form; the distance of what the
join finds is then verified.

Two such lines also agree on their first or their last half, so only lines
that share a half with another are given a neighbourhood at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shared import collected, written

#: Shorter lines, in words, only count as repeated if they are equal.
LEAST_WORDS = 8
#: Places of lines that are sent to every executor, at most (some 150 bytes each).
MOST_BROADCAST = 500_000
LINE = ["a", "b"]


def normalised(line: Column) -> Column:
    """``line`` with single spaces between words and none around them."""
    return F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, line, keep_doc_id, keep_line, changed_words``: a row per line to drop.

    ``line`` counts from 0 and blank lines are never dropped. The line that
    stays is the earliest by document id, then line, of those that stay and are
    equal or one word apart (``changed_words`` 0 or 1). A line that is only a
    word away from dropped ones stays. NULL and empty texts have no lines. Rows without an id
    are left out; rows that repeat an id and text are one document. Other
    columns are not read. An empty table gives an empty result.
    """
    texts = _lines(docs, id_col, text_col)
    lines = written(texts.select("place", *LINE, _halves(F.col("text")).alias("halves")), "line-hashes")
    first = lines.groupBy(*LINE).agg(F.min("place").alias("first"), F.count("*").alias("n"), F.first("halves").alias("halves"))
    first = written(first, "distinct-lines")

    halves = first.select(*LINE, "first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("a").alias("low"), F.max("a").alias("high")).filter("low != high").select("half")
    candidates = written(halves.join(shared, "half", "left_semi").select("first").distinct(), "line-candidates")
    if candidates.count() <= MOST_BROADCAST:
        # A short list goes to every executor, so that the texts of all lines need not move.
        candidates = F.broadcast(candidates)
    texts = texts.select("place", "text").join(candidates, texts["place"] == candidates["first"], "left_semi")
    texts = written(texts.distinct(), "candidate-lines")
    near = written(_one_word_apart(texts), "near-lines")

    verdicts = first.join(near, first["first"] == near["place"], "left").filter("n > 1 OR keep IS NOT NULL")
    verdicts = verdicts.select(F.col("a").alias("line_a"), F.col("b").alias("line_b"), "first", "keep")
    verdicts = written(verdicts, "line-verdicts")
    found = lines.join(verdicts, (F.col("a") == F.col("line_a")) & (F.col("b") == F.col("line_b")))
    found = found.select("place", F.coalesce("keep", "first").alias("to"), F.col("keep").isNotNull().cast("int").alias("changed_words"))
    return found.filter("place != to").distinct().select(
        "place.doc_id", "place.line", F.col("to.doc_id").alias("keep_doc_id"), F.col("to.line").alias("keep_line"), "changed_words"
    )


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``place, text, a, b``: all lines that are not blank, with two independent hashes."""
    split = docs.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.posexplode(F.split(F.col(text_col), "\n", -1)).alias("line", "raw")
    )
    split = split.filter(F.col("raw").rlike(r"[^\x20\x09-\x0D]"))
    lines = split.select(F.struct("doc_id", "line").alias("place"), normalised(F.col("raw")).alias("text"))
    return lines.select("place", "text", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))


def _halves(text: Column) -> Column:
    """Hashes of the first and the last half of a line's words.

    Of two lines one word apart, the longer has ``n`` words and both agree on
    the first or the last ``(n - 1) / 2``, so a line also gives the half it
    would have as the shorter one.
    """
    words = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    part = lambda size, side: F.xxhash64(side * size, F.call_function("substring_index", text, F.lit(" "), side * size))
    sizes = F.array_distinct(F.array(F.floor((words - 1) / 2).cast("int"), F.floor(words / 2).cast("int")))
    both = F.flatten(F.transform(sizes, lambda size: F.array(part(size, F.lit(1)), part(size, F.lit(-1)))))
    return F.when(words >= LEAST_WORDS, both).otherwise(F.array().cast("array<bigint>"))


def _forms(text: Column) -> Column:
    """(hash, left out): the line itself (-1) and its forms without the word at each place.

    A form's hash is the XOR of the hashes of its words with their places, so
    leaving out a word moves the later ones up by one.
    """
    at = lambda word, place: F.xxhash64(place, word)
    words = F.split(text, " ", -1)
    moved = F.aggregate(F.transform(words, lambda w, i: at(w, i - 1)), F.lit(0).cast("long"), lambda x, h: x.bitwiseXOR(h))
    start = F.struct(F.lit(0).cast("long").alias("before"), moved.alias("after"), F.lit(0).alias("i"))

    def step(done: Column, word: Column) -> tuple[Column, Column]:
        after = done["after"].bitwiseXOR(at(word, done["i"] - 1))
        form = F.struct(done["before"].bitwiseXOR(after).alias("form"), done["i"].alias("out"))
        before = done["before"].bitwiseXOR(at(word, done["i"]))
        return F.struct(before.alias("before"), after.alias("after"), (done["i"] + 1).alias("i")), F.array(form)

    whole = lambda done: F.array(F.struct(done["before"].alias("form"), F.lit(-1).alias("out")))
    return collected(words, start, step, "array<struct<form:bigint,out:int>>", lambda done, forms: F.concat(whole(done), forms))


def _one_word_apart(texts: DataFrame) -> DataFrame:
    """``place, keep``: each of ``texts`` that goes, with the earliest line one word apart that stays."""
    forms = written(texts.select("place", F.inline(_forms(F.col("text")))), "line-forms")
    group = lambda longer: F.struct("form", "out", longer.alias("longer")).alias("group")
    # Lines of one form and place left out differ in that word only: all are one word apart from each other.
    replaced = forms.filter("out >= 0").groupBy("form", "out").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    replaced = forms.join(replaced.filter("n > 1").drop("n"), ["form", "out"])
    replaced = replaced.select(group(F.lit(None).cast(texts.schema["place"].dataType)), "place", "first").filter("place != first")
    # A line that is itself a form of longer ones is one word apart from each of these, but they may not be from each other.
    whole = forms.filter("out < 0").select("form", F.col("place").alias("first"))
    longer = forms.filter("out >= 0").join(whole, "form").select(group(F.col("place")), "place", "first")
    other = texts.select(F.col("place").alias("first"), F.col("text").alias("first_text"))
    pairs = replaced.unionByName(longer).join(texts, "place").join(other, "first").filter(_is_one_apart(F.col("text"), F.col("first_text")))
    members = written(pairs.select("group", F.explode(F.array("place", "first")).alias("place")).distinct(), "line-groups")
    kept = members.join(_staying(members), "place", "left_semi").groupBy("group").agg(F.min("place").alias("keep"))
    return members.join(kept, "group").filter("place != keep").groupBy("place").agg(F.min("keep").alias("keep"))


def _staying(members: DataFrame) -> DataFrame:
    """The places that stay if, in order, each goes that shares a ``group`` with an earlier one that stays.

    In each round the places that are first among the undecided of all their
    groups stay, and the others of these groups go.
    """
    stay = members.select("place").limit(0)
    undecided = members
    while not undecided.isEmpty():
        first = undecided.groupBy("group").agg(F.min("place").alias("first"))
        ranked = written(undecided.join(first, "group"), "line-rounds")
        now = ranked.groupBy("place").agg(F.bool_and(F.col("place") == F.col("first")).alias("stays")).filter("stays").select("place")
        now = written(now, "staying-lines")
        decided = ranked.join(now.toDF("kept"), F.col("first") == F.col("kept"), "left_semi").select("place").distinct()
        undecided = written(ranked.drop("first").join(decided, "place", "left_anti"), "undecided-lines")
        stay = stay.unionByName(now)
    return stay


def _is_one_apart(one: Column, other: Column) -> Column:
    """Whether the word edit distance of two different lines is 1."""
    a, b = F.split(one, " ", -1), F.split(other, " ", -1)
    short, long = F.when(F.size(a) <= F.size(b), a).otherwise(b), F.when(F.size(a) <= F.size(b), b).otherwise(a)
    # Without the word at the first difference, the longer line must be the shorter, also without it if equally long.
    differs = F.array_position(F.zip_with(short, long, lambda x, y: ~x.eqNullSafe(y)), True).cast("int")
    without = lambda words: F.concat(F.slice(words, F.lit(1), differs - 1), F.slice(words, differs + 1, F.size(words)))
    same = F.when(F.size(short) == F.size(long), without(short) == without(long)).otherwise(without(long) == short)
    return (F.size(long) - F.size(short) <= 1) & same


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines of :func:`repeated_lines` taken out of their texts."""
    dropped = repeated_lines(docs, id_col, text_col).groupBy("doc_id").agg(F.collect_set("line").alias("dropped_lines"))
    dropped = dropped.withColumnRenamed("doc_id", "cleaned_id")
    left = F.filter(F.split(docs[text_col], "\n", -1), lambda _, i: ~F.array_contains(dropped["dropped_lines"], i))
    text = F.when(dropped["cleaned_id"].isNull(), docs[text_col]).otherwise(F.array_join(left, "\n")).alias(text_col)
    joined = docs.join(dropped, docs[id_col] == dropped["cleaned_id"], "left")
    return joined.select(*[text if c == text_col else docs[c] for c in docs.columns])
