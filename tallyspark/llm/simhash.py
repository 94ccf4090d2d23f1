"""SimHash near-duplicate detection with pigeonhole blocks.

A document's fingerprint is the bitwise majority of the XXH64 hashes of its
word shingles. Two fingerprints at most ``max_bits`` bits apart differ in at
most that many of the blocks a fingerprint is cut into, so they agree on the
remaining ones: joining on every choice of that many blocks finds all close
pairs, and their Hamming distance is then verified.

Only distinct fingerprints are compared. Within one block value the verified
links are reduced to a spanning forest, so a large group of near copies gives
as many links as it has members, not one per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, repeat
from math import comb, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.shared import only_kept, text_digest, written

SEED = 42
#: A block value shared by more fingerprints than this is cut again into finer blocks.
MOST_PER_BLOCK = 20_000
SHINGLES_AT_ONCE = 65_536


def fingerprint(text: str | bytes | None, shingle: int = 4) -> int:
    """The 64-bit fingerprint of one text (unsigned); 0 if it has no words.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    words than ``shingle`` is one shingle.
    """
    words = (text.encode() if isinstance(text, str) else text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    spans = list(map(slice, starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        parts = map(joined.__getitem__, spans[at : at + SHINGLES_AT_ONCE])
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.dtype("<u8"))
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` per row, the fingerprint's 64 bits as a (signed) long."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            values = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(hashed, f"doc_id {kind}, fingerprint long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row; ids are integers.

    Documents whose fingerprints differ in ``max_bits`` bits or fewer are
    linked, and ``component_id`` is the smallest id reachable over links, the
    document itself included. NULL and word-less texts have fingerprint zero
    and are linked like any other. A row without an id is linked too, but
    gives no component its id. Rows that repeat an id are each judged by their
    own text. Other columns are not read. An empty table gives an empty result.
    """
    found = _components(docs, id_col, text_col, shingle, max_bits)
    return found.withColumn("component_id", F.col("component_id").cast("long"))


def _components(docs: DataFrame, id_col: str, text_col: str, shingle: int, max_bits: int) -> DataFrame:
    """:func:`near_duplicates` for ids of any type that has an order."""
    prints = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = written(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")),
        "distinct-fingerprints",
    )
    linked = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    members = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", "n", "component"
    )
    smallest = members.filter("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("component_id"))
    shared = written(
        members.filter("n > 1 OR component IS NOT NULL")
        .join(smallest, "component", "left")
        .select(F.col("fingerprint").alias("print"), F.coalesce("component_id", "first_id").alias("component_id")),
        "fingerprint-components",
    )
    return prints.join(shared, F.col("fingerprint") == F.col("print"), "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def close_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``a, b``: links that join all close ones of the distinct fingerprints.

    Blocks are as fine as the
    number of fingerprints asks for, so that a block value is rarely shared by
    chance. Values shared by more than ``MOST_PER_BLOCK`` fingerprints (dense
    groups of near copies) are left to the next finer cut, which finds the
    same pairs with fewer fingerprints a value; the last has 2^16 at most.
    """
    count = distinct.count()
    found = None
    remaining = distinct
    cuts = block_cuts(count, max_bits)
    for level, (blocks, agreeing) in enumerate(cuts):
        keyed = remaining.select("*", F.explode(_block_values(F.col("fingerprint"), blocks, agreeing)).alias("value"))
        crowded = None
        if level + 1 < len(cuts):
            sizes = keyed.groupBy("value").count().filter(F.col("count") > MOST_PER_BLOCK).select("value")
            crowded = written(sizes, "crowded-blocks")
            if crowded.isEmpty():
                crowded = None
        here = keyed if crowded is None else keyed.join(crowded, "value", "left_anti")
        links = (
            here.repartition("value")
            .sortWithinPartitions("value")
            .select("value", "fingerprint")
            .mapInArrow(_linked(max_bits), "a long, b long")
        )
        found = links if found is None else found.unionByName(links)
        if crowded is None:
            break
        remaining = written(
            keyed.join(crowded, "value", "left_semi").select("fingerprint").distinct(), "crowded-fingerprints"
        )
    return found


def block_cuts(count: int, max_bits: int) -> list[tuple[int, int]]:
    """(number of blocks, blocks that agree) from the first cut worth using to the finest.

    With ``max_bits + k`` blocks, close fingerprints agree on ``k`` of them.
    """
    cuts = [(max_bits + k, k) for k in (1, 2, 3, 4) if max_bits + k <= 64]
    wide = [c for c in cuts if 64 * c[1] / c[0] >= log2(max(count, 2)) + 2]
    start = cuts.index(wide[0]) if wide else len(cuts) - 1
    finest = next((b, b - max_bits) for b in range(max_bits + 1, 65) if 64 * max_bits / b <= 16 or b == 64)
    return [*cuts[start:], *([finest] if finest not in cuts and comb(*finest) <= 5_000 else [])]


def _block_values(bits: Column, blocks: int, agreeing: int) -> Column:
    """An array with one hash for each choice of ``agreeing`` blocks and the bits in them."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    chosen = [sum(c) for c in combinations(masks, agreeing)]
    signed = F.array(*[F.lit(m - (1 << 64) if m >= 1 << 63 else m).cast("long") for m in chosen])
    return F.transform(signed, lambda mask: F.xxhash64(mask, bits.bitwiseAND(mask)))


def _linked(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within each run of equal ``value`` in a partition sorted by it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 2
        for batch in batches:
            rows = [np.concatenate((h, c.to_numpy(zero_copy_only=False))) for h, c in zip(held, batch.columns)]
            # The last value may go on in the next batch.
            cut = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
            held = [r[cut:] for r in rows]
            yield _as_batch(_forest(*[r[:cut] for r in rows], max_bits))
        yield _as_batch(_forest(*held, max_bits))

    return run


def _as_batch(links: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.concatenate(links) if links else np.empty((0, 2), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _forest(value: np.ndarray, bits: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Links that connect all close fingerprints of equal ``value``, one less than members a group."""
    edges = np.flatnonzero(np.diff(value)) + 1
    starts, ends = np.concatenate(([0], edges)), np.concatenate((edges, [len(value)]))
    sizes = ends - starts
    pairs = starts[sizes == 2]
    pairs = pairs[np.bitwise_count((bits[pairs] ^ bits[pairs + 1]).view(np.uint64)) <= max_bits] if len(pairs) else pairs
    links = [np.stack((bits[pairs], bits[pairs + 1]), axis=1)] if len(pairs) else []
    for start, end in zip(starts[sizes > 2].tolist(), ends[sizes > 2].tolist()):
        links += _search(bits[start:end], max_bits)
    return links


def _search(bits: np.ndarray, max_bits: int) -> list[np.ndarray]:
    """Breadth-first search over close fingerprints; each leaves the list once it is reached."""
    links = []
    while len(bits) > 1:
        root, front = bits[0], [bits[0]]
        bits = bits[1:]
        while front and len(bits):
            near = np.bitwise_count((bits ^ front.pop()).view(np.uint64)) <= max_bits
            if near.any():
                reached = bits[near]
                links.append(np.stack((reached, np.full(len(reached), root)), axis=1))
                front.extend(reached)
                bits = bits[~near]
    return links


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each component: that with the smallest id, then text digest; rows without an id come last."""
    row = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    found = _components(docs.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text", shingle, max_bits)
    found = found.select("doc_id.id", "doc_id.digest", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    return only_kept(docs, id_col, text_col, text_digest(docs[text_col]), found.withColumnRenamed("id", "doc_id"))
