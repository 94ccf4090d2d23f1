"""Quality rules whose cutoffs are proven on labelled documents.

Fixed checks drop texts that are too short or mostly repetition. Beyond them,
each rule compares one measure of a text (symbols per character, say) with a
cutoff. Cutoffs are not set by hand: labelled documents show how many good ones
a cutoff would reject, and an exact binomial test decides whether that proves
the share among all good documents to be small enough. Each stratum, such as a
language, is tested by itself.

A stricter cutoff rejects whatever a milder one does, so along one rule the
first false acceptance is the only one that counts, and trying many cutoffs
needs no correction. The risk of error is split over strata and rules, and the
permitted share of false rejections over the rules, so both bounds hold for all
of them together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shared import once, written

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Neighbouring words that make a window.
WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose ``measure`` exceeds a cutoff, one of ``cutoffs`` (ascending)."""

    measure: Column
    cutoffs: tuple[float, ...]


def rules() -> list[Rule]:
    """The rules over the columns of :func:`measures`."""
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    shares = (0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.75)
    return [
        Rule(per("n_symbols", "word_chars"), shares),
        Rule(per("n_dup_lines", "n_lines"), shares),
        Rule(per("n_repeat_words", "n_words"), shares),
        Rule(per("word_chars", "n_words"), (6.0, 7.0, 8.0, 10.0, 12.0, 15.0, 20.0, 30.0)),
    ]


def measures(text: Column) -> Column:
    """A struct of counts over the whole ``text``; NULL has no words.

    ``n_words`` (runs without ASCII white space), ``word_chars`` (characters in
    them), ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines``
    (those equal to an earlier line) and ``n_repeat_words`` (words in windows
    of three that occur more than once in the text).
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    trimmed = F.trim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+", -1))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.trim(line, F.lit(SPACES)) != "")
    size = lambda column: F.size(column).cast("long")
    length = lambda column: F.char_length(column).cast("long")
    repeats = once(lines, lambda found: F.struct(size(found).alias("n_lines"), (size(found) - size(F.array_distinct(found))).alias("n_dup_lines")))
    counts = once(words, lambda found: F.struct(size(found).alias("n_words"), _repeated(found).alias("n_repeat_words")))
    characters = F.struct(
        length(F.translate(text, SPACES, "")).alias("word_chars"),
        (length(text) - length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
    )
    return F.struct(characters.alias("characters"), repeats.alias("lines"), counts.alias("words"))


def _repeated(words: Column) -> Column:
    """How many of ``words`` lie in windows that occur twice or more.

    Windows are compared by a 64-bit hash. Where some repeat, they are sorted by
    it, which makes equal ones neighbours, so the work grows little faster than
    the text.
    """
    hashed = lambda word, i: F.xxhash64(word, *[F.get(words, i + k) for k in range(1, WINDOW)])
    windows = F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(0))), hashed)
    placed = lambda found: F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    hash_at = lambda found, i: F.get(found, i)["hash"]
    twice = lambda found: F.filter(found, lambda w, i: (w["hash"] == hash_at(found, i - 1)) | (w["hash"] == hash_at(found, i + 1)))
    starts = lambda found: once(placed(found), lambda found: F.sort_array(F.transform(twice(found), lambda w: w["at"])))
    # Each window adds the words up to the next one, three at most.
    added = lambda found: F.transform(found, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(found, i + 1) - at, F.lit(WINDOW))))
    total = lambda found: F.aggregate(added(found), F.lit(0).cast("long"), lambda total, n: total + n)
    repeats = lambda found: F.size(F.array_distinct(found)) < F.size(found)
    return once(windows, lambda found: F.when(repeats(found), once(starts(found), total)).otherwise(F.lit(0).cast("long")))


def at_most(rejected: Column, tried: Column, share: float) -> Column:
    """The chance of at most ``rejected`` among ``tried`` if each is rejected with chance ``share``; exact, summed in logarithms."""
    odds = F.lit(share / (1 - share))
    none = tried * F.log(F.lit(1.0 - share))
    pair = lambda term, total: F.struct(term.alias("term"), total.alias("total"))

    def add(done: Column, i: Column) -> Column:
        term = done["term"] + F.log((tried - i + 1) / i * odds)
        larger = F.greatest(term, done["total"])
        return pair(term, larger + F.log1p(F.exp(F.least(term, done["total"]) - larger)))

    counted = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(counted, pair(none, none), add, lambda done: F.exp(done["total"]))


def proven_cutoffs(measured: DataFrame, labels: DataFrame, max_false: float, risk: float, id_col: str = "doc_id", label_col: str = "quality") -> DataFrame:
    """``stratum, rule, level``: the cutoffs to use, as the number of a rule's cutoffs that a text must exceed.

    Of the cutoffs proven to reject few enough good documents, the one that
    rejects most bad ones, less the good ones, is used, and the mildest of
    several. A rule that gains nothing, or a stratum with too few labels to
    prove anything, has no row. Documents whose labels contradict each other
    are not used.
    """
    n_rules = len(rules())
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("good")).filter("doc_id IS NOT NULL AND good IS NOT NULL")
    known = known.groupBy("doc_id").agg(F.min("good").alias("good"), F.max("good").alias("most")).filter("good = most").drop("most")
    judged = measured.filter("NOT base_failed").join(known, "doc_id")
    levels = judged.select("stratum", "good", F.posexplode("levels").alias("rule", "level"))
    count = lambda good: F.count_if(F.col("good") == good)
    table = written(levels.groupBy("stratum", "rule", "level").agg(count(1).alias("good"), count(0).alias("bad")), "labelled-levels")
    tests = n_rules * max(table.select("stratum").distinct().count(), 1)

    # A few rows per stratum and rule, however many documents are labelled.
    reached = F.sort_array(F.collect_list(F.struct("level", "good", "bad")), asc=False)
    total = lambda rows, name, least: F.aggregate(rows, F.lit(0).cast("long"), lambda n, r: n + F.when(r["level"] >= least, r[name]).otherwise(0))
    found = table.groupBy("stratum", "rule").agg(reached.alias("rows")).filter("size(rows) > 0")
    found = found.select("stratum", "rule", total(F.col("rows"), "good", F.lit(0)).alias("tried"), "rows", F.explode("rows.level").alias("level"))
    found = found.filter("level > 0").withColumns({n: total(F.col("rows"), n, F.col("level")) for n in ("good", "bad")})
    share = max_false / n_rules
    # From the expected number on, nothing can be proven.
    small = (F.col("good") < F.col("tried") * share) & (F.col("bad") > F.col("good"))
    proven = found.filter(small).filter(at_most(F.col("good"), F.col("tried"), share) <= risk / tests)
    return proven.groupBy("stratum", "rule").agg(F.max_by("level", F.struct(F.col("bad") - F.col("good"), "level")).alias("level"))


def judged_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false: float = 0.05,
    risk: float = 0.05,
    least_words: int = 50,
    most_repeated: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The :func:`measures` of every row, with ``base_failed``, ``broken_rules`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``least_words`` words or with more
    than ``most_repeated`` percent of them in repeated windows. With a chance of
    ``1 - risk``, the learnt cutoffs reject at most ``max_false`` of the good
    documents of every stratum that pass these checks. ``broken_rules`` lists
    the rules whose cutoff a text exceeds, by their place in :func:`rules`.

    ``labels`` holds ids and ``quality`` (1 good, 0 bad); without usable labels
    only the fixed checks apply. NULL and empty texts have no words and fail.
    Rows without a stratum are one of their own. Repeated rows and rows without
    an id are judged like any other; other columns are not read. An empty table
    gives an empty result.
    """
    stratum = F.coalesce(F.concat(F.lit("="), F.col(stratum_col).cast("string")), F.lit("-"))
    counts = docs.select(F.col(id_col).alias("doc_id"), stratum.alias("stratum"), F.explode(F.array(measures(F.col(text_col)))).alias("m"))
    counts = counts.select("doc_id", "stratum", "m.words.n_words", "m.characters.*", "m.lines.*", "m.words.n_repeat_words")
    few = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    above = lambda rule: sum((F.when(rule.measure > c, 1).otherwise(0) for c in rule.cutoffs), F.lit(0))
    counts = counts.withColumns({"base_failed": few, "levels": F.array(*map(above, rules()))})
    measured = written(counts, "text-measures")

    cutoffs = proven_cutoffs(measured, labels, max_false, risk)
    limits = cutoffs.groupBy("stratum").agg(F.collect_list(F.struct("rule", "level")).alias("limits"))
    limits = written(limits.withColumnRenamed("stratum", "of"), "quality-cutoffs")
    broken = F.filter("limits", lambda limit: F.get("levels", limit["rule"]) >= limit["level"])
    broken = F.coalesce(F.transform(broken, lambda limit: limit["rule"]), F.array().cast("array<int>"))
    found = measured.join(limits, F.col("stratum") == F.col("of"), "left").withColumn("broken_rules", broken)
    counted = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select("doc_id", *counted, "base_failed", (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")
