"""Small helpers that several corpus operators use."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.session import run_folder

#: Items that :func:`collected` handles before it adds their results to the rest.
PART = 256
#: The longest bitmap of row hashes that is sent to every executor, in bits (64 MB).
MOST_MARKS = 1 << 29


def written(frame: DataFrame, job: str) -> DataFrame:
    """Write ``frame`` as Parquet into a new shared folder and read it back.

    This cuts the lineage and computes ``frame`` once, and the files outlive
    any executor.
    """
    folder = run_folder(frame.sparkSession, job)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def text_digest(text: Column) -> Column:
    """SHA-256 of ``text``, which stands for the text where rows are told apart; NULL stays NULL."""
    return F.unhex(F.sha2(text, 256))


def only_kept(docs: DataFrame, id_col: str, text_col: str, digest: Column, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``found`` (``doc_id, digest, kept`` per row) keeps.

    An id alone does not settle a verdict, as rows may have none or share one,
    so rows are told apart by id and digest; NULLs are equal. Of rows to keep
    that share both, the one with the smallest text stays.

    Texts are long and verdicts short, so texts should not move. Every executor
    gets a bitmap of hashes, in which each listed row sets a bit. A row whose
    bit is not set is not listed and stays where it is; only the others are
    joined to the list by key.
    """
    listed = found.groupBy("doc_id", "digest").agg(F.count("*").alias("n"), F.max("kept").alias("kept")).filter("n > 1 OR NOT kept")
    listed = written(listed.select(F.col("doc_id").alias("listed_id"), F.col("digest").alias("listed_digest"), "n", "kept"), "row-verdicts")
    count = listed.count()
    if not count:
        return docs
    bits = min(MOST_MARKS, 1 << (16 * count).bit_length())
    place = lambda *keys: F.pmod(F.xxhash64(*keys), F.lit(bits)) + 1
    marks = listed.select(place("listed_id", "listed_digest").alias("place"))
    marks = marks.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("marks"))
    marks = F.broadcast(written(marks, "row-marks"))

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[id_col].alias("id"), digest.alias("digest"))
    rows = rows.withColumn("place", place("id", "digest")).join(marks, F.bitmap_bucket_number("place") == F.col("bucket"), "left")
    at = F.bitmap_bit_position("place")
    byte = F.conv(F.hex(F.substring("marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_marked = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))

    same = F.col("id").eqNullSafe(F.col("listed_id")) & F.col("digest").eqNullSafe(F.col("listed_digest"))
    # A fixed kind of join, so that the plan is the same at every size.
    judged = rows.filter(is_marked).select("row", "id", "digest").join(listed.hint("merge"), same, "left")
    left = rows.filter(~is_marked).select("row.*").unionByName(judged.filter("n IS NULL").select("row.*"))
    if listed.filter("kept").isEmpty():
        return left
    # A NULL to order by would lose the row.
    one = F.min_by("row", F.coalesce(F.col("row")[text_col], F.lit(""))).alias("row")
    return left.unionByName(judged.filter("kept").groupBy("id", "digest").agg(one).select("row.*"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def collected(
    items: Column, first: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str, finish: Callable[[Column, Column], Column]
) -> Column:
    """``finish(state, found)`` after ``step`` has gone over the array ``items``.

    From the state, ``first`` at the start, and an item, ``step`` makes the
    next state and an array (of type ``kind``) to add to ``found``. Adding
    copies what is there, so results are gathered in parts: the work of a very
    long array then does not grow with the square of its length.
    """
    none = F.array().cast(kind)
    state = lambda now, found: F.struct(now.alias("state"), found.alias("found"))

    def add(done: Column, item: Column) -> Column:
        now, new = step(done["state"], item)
        return state(now, F.concat(done["found"], new))

    def over(items: Column) -> Column:
        def part(done: Column, start: Column) -> Column:
            joined = lambda last: state(last["state"], F.concat(done["found"], last["found"]))
            return F.aggregate(F.slice(items, start + 1, F.lit(PART)), state(done["state"], none), add, joined)

        starts = F.sequence(F.lit(0), F.size(items), F.lit(PART))
        return F.aggregate(starts, state(first, none), part, lambda done: finish(done["state"], done["found"]))

    return once(items, over)


def text_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Row ranges (start, end) of ``batch`` whose texts hold about ``most_bytes`` at most.

    A longer text gets a range of its own, so the working memory of a caller
    that takes one range at a time follows the longest text, not the batch.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for row, size in enumerate(sizes):
        if row > start and total + size > most_bytes:
            yield start, row
            start, total = row, 0
        total += size
    if sizes:
        yield start, len(sizes)
