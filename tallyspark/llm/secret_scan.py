"""Incremental secret scans over every version of a text.

Versions are addressed by the SHA-256 of their content. A ledger, a Parquet
folder that outlives a run, holds for each content which rule versions have
scanned it and the spans they found. A run scans only contents and rule
versions that the ledger lacks, adds them to it, and joins the findings back
to every path that holds the content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shared import collected, written

SPANS = "array<struct<start:bigint,end:bigint>>"
LEDGER = {"content": "string", "found": f"map<string,{SPANS}>"}


@dataclass(frozen=True)
class Rule:
    """What one kind of secret looks like; a changed pattern needs a new version.

    Matches are leftmost and do not overlap. Those whose ``group`` is shorter
    than ``least`` are dropped after matching.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 0

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned passwords and tokens, access key ids, and long hexadecimal strings.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, "AKIA[A-Z0-9]{16,}+"),
    Rule("hex", 1, "(?<![0-9a-f])[0-9a-f]{24,}+"),
)


def secret_spans(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` per row of ``versions``; ``spans`` is sorted by start, then rule.

    A span is ``kind, start, end``: code points from 0, end exclusive.
    ``ledger`` names the ledger's folder, which is made if it does not exist;
    a scan that ends early leaves it as it was. NULL text counts as empty and
    has no secrets. Repeated rows and rows without an id each get their
    content's spans. Other columns are not read. An empty table gives an
    empty result.
    """
    spark = versions.sparkSession
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    text = F.coalesce(F.col(text_col), F.lit(""))
    versions = versions.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("content"), text.alias("text"))
    paths = written(versions.select("doc_id", "content"), "content-addresses")

    columns = [F.lit(None).cast(kind).alias(name) for name, kind in LEDGER.items()]
    spark.range(0).select(*columns).write.mode("ignore").parquet(ledger)
    known = spark.read.schema(", ".join(f"{n} {k}" for n, k in LEDGER.items())).parquet(ledger)

    scanned = known.select("content", F.explode(F.map_keys("found")).alias("key")).groupBy("content")
    scanned = scanned.agg(F.collect_set("key").alias("scanned"))
    # One path stands for each content, so a text with many copies is scanned once.
    unseen = paths.groupBy("content").agg(F.min("doc_id").alias("doc_id")).join(scanned, "content", "left")
    unseen = unseen.withColumn("missing", F.array_except(keys, F.coalesce("scanned", F.array().cast("array<string>"))))
    unseen = unseen.filter(F.size("missing") > 0).select(F.col("doc_id").alias("path"), F.col("content").alias("address"), "missing")
    texts = versions.join(unseen, versions["doc_id"].eqNullSafe(unseen["path"]) & (versions["content"] == unseen["address"]))
    _scan(texts, rules).write.mode("append").parquet(ledger)

    known = spark.read.schema(known.schema).parquet(ledger)
    found = known.select("content", F.explode("found").alias("key", "at")).filter(F.size("at") > 0)
    order = F.array_position(keys, F.col("key"))
    found = found.select("content", F.inline(F.transform("at", lambda s: F.struct(s["start"].alias("start"), order.alias("n"), s["end"].alias("end")))))
    # A set, since a repeated row may have been scanned twice.
    found = found.filter("n > 0").groupBy("content").agg(F.array_sort(F.collect_set(F.struct("start", "n", "end"))).alias("at"))
    found = written(found.withColumnRenamed("content", "address"), "secret-spans")
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    named = F.transform("at", lambda s: F.struct(F.get(kinds, s["n"] - 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    return paths.join(found, paths["content"] == found["address"], "left").select("doc_id", F.coalesce(named, none).alias("spans"))


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The ledger's rows for ``content, text, missing``."""
    wanted = lambda rule: F.array_contains("missing", rule.key)
    # Matches get columns of their own, so that each pattern runs over a text once, and again only to place matches.
    hits = [F.when(wanted(rule), F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))).alias(f"hits_{i}") for i, rule in enumerate(rules)]
    texts = texts.select("content", "text", "missing", *hits)
    entries = [F.struct(F.lit(r.key).alias("key"), _placed(r, F.col(f"hits_{i}")).alias("at")) for i, r in enumerate(rules)]
    asked = F.filter(F.array(*entries), lambda e: F.array_contains("missing", e["key"]))
    return texts.select("content", F.map_from_entries(asked).alias("found"))


def _placed(rule: Rule, hits: Column) -> Column:
    """The spans of ``hits``, whose places follow from the texts between them."""
    between = F.split("text", rule.pattern, -1)
    long_enough = lambda hit: F.length(F.regexp_extract(hit, rule.pattern, rule.group)) >= rule.least if rule.least else F.lit(True)

    none = F.array().cast(SPANS)

    def place(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return end, F.when(long_enough(pair["hit"]), span).otherwise(none)

    pairs = F.arrays_zip(F.slice(between, 1, F.size(hits)).alias("gap"), hits.alias("hit"))
    spans = collected(pairs, F.lit(0).cast("long"), place, SPANS, lambda at, spans: spans)
    return F.when(F.size(hits) > 0, spans).otherwise(none)
