"""Licence notices and texts, by likeness to licence templates.

A text is read as lower-case words without line breaks, so a wrapped header is
as good as one on a line. Stretches of it are compared to the templates by the
Dice coefficient of their sets of word bigrams: twice the number of shared
bigrams over the sum of both sizes.

A stretch that is alike enough can lack only so many bigrams of a template. One
more than that many are chosen as its anchors, so a likeness has at least one of
them. Anchors are looked up for every pair of neighbouring words, and only
stretches laid out around an anchor, as long as its template, are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.license_texts import TEMPLATES
from tallyspark.llm.shared import collected, once

LIKENESS = 0.8
STRETCHES = "array<struct<start:int,end:int,license:string,dice:double,notice:string,shared:int>>"


def words(text: Column) -> Column:
    """The lower-case words of ``text`` (runs of letters and digits); one empty word if it has none."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ", -1)


def bigrams(words: Column) -> Column:
    """A hash for each pair of neighbouring ``words``."""
    return F.transform(F.slice(words, F.lit(1), F.size(words) - 1), lambda word, i: F.xxhash64(word, F.get(words, i + 1)))


def license_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, likeness: float = LIKENESS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, start, end, license, dice, notice``: a row per licence notice or text.

    ``start`` and ``end`` count words (end exclusive), and ``notice`` holds
    them. ``license`` is that of the template most alike, with a coefficient
    of ``likeness`` or more. Of stretches that overlap, the one that shares
    most bigrams with its template stays, so a full header goes before the
    short notice in it; ties go to the higher coefficient, then the licence
    last in the alphabet. Texts that are NULL or have no notice give no rows.
    Repeated rows and rows without an id are scanned like any other; other
    columns are not read. An empty table gives an empty result.
    """
    anchors = _anchors(docs.sparkSession, templates or TEMPLATES, likeness)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), words(F.col(text_col)).alias("words"))
    pairs = texts.filter(F.size("words") > 1).select("doc_id", "row", "words", F.posexplode(bigrams(F.col("words"))).alias("at", "pair"))
    # A few rows per template.
    near = pairs.join(F.broadcast(anchors), "pair")
    first = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    length = F.col("length") + F.least(F.col("at") - F.col("offset"), F.lit(0))
    near = near.select("doc_id", "row", "license", "pairs", first.alias("start"), F.slice("words", first + 1, length).alias("notice"))

    def likeness_of(found: Column) -> Column:
        shared = F.size(F.array_intersect(found, F.col("pairs")))
        return F.struct(shared.alias("shared"), (2.0 * shared / (F.size(found) + F.size("pairs"))).alias("dice"))

    scored = near.select("*", F.explode(F.array(once(F.array_distinct(bigrams(F.col("notice"))), likeness_of))).alias("score"))
    stretch = F.struct("start", (F.col("start") + F.size("notice")).alias("end"), "license", "score.dice", F.array_join("notice", " ").alias("notice"), "score.shared")
    scored = scored.filter(F.col("score.dice") >= likeness).select("doc_id", "row", stretch.alias("stretch"))
    best = scored.groupBy("doc_id", "row").agg(F.sort_array(F.collect_set("stretch")).alias("stretches"))
    return best.select("doc_id", F.explode(_apart(F.col("stretches"))).alias("found")).select("doc_id", "found.*").drop("shared")


def _anchors(spark: SparkSession, templates: list[tuple[str, str]], likeness: float) -> DataFrame:
    """``pair, license, offset, length, pairs``: the anchors of every template, with their place in it."""
    listed = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in templates])
    known = spark.range(1).select(F.explode(listed).alias("t")).select("t.license", words(F.col("t.text")).alias("words"))
    known = known.filter("size(words) > 1").select("license", "words", bigrams(F.col("words")).alias("all"))
    known = known.select("license", "words", "all", F.array_distinct("all").alias("pairs"))
    # Sets of sizes a and b share at most a, so a coefficient of d needs b * d / (2 - d) shared bigrams.
    missing = F.size("pairs") - F.ceil(F.size("pairs") * (likeness / (2 - likeness)) - 1e-9)

    def placed(pair: Column) -> Column:
        offset = (F.array_position("all", pair) - 1).cast("int")
        # Long words are rare elsewhere, so they come first.
        letters = F.length(F.get("words", offset)) + F.length(F.get("words", offset + 1))
        return F.struct((-letters).alias("rarity"), offset.alias("offset"), pair.alias("pair"))

    rarest = F.slice(F.sort_array(F.transform("pairs", placed)), F.lit(1), (missing + 1).cast("int"))
    anchors = known.select("license", F.size("words").alias("length"), "pairs", F.explode(rarest).alias("anchor"))
    return anchors.select("anchor.pair", "license", "anchor.offset", "length", "pairs")


def _apart(stretches: Column) -> Column:
    """The best of ``stretches``, which are sorted by start, without those that overlap a better neighbour."""
    rank = lambda s: F.struct(s["shared"], s["dice"], s["license"])
    none = F.array().cast(STRETCHES)

    def step(held: Column, following: Column) -> tuple[Column, Column]:
        apart = following["start"] >= held["end"]
        better = F.when(apart | (rank(following) > rank(held)), following).otherwise(held)
        return better, F.when(apart, F.array(held)).otherwise(none)

    return collected(stretches, F.get(stretches, F.lit(0)), step, STRETCHES, lambda held, found: F.concat(found, F.array(held)))
