"""URL block and allow lists, matched by hashed host-suffix and path-prefix expressions.

A rule covers a host with its subdomains and the paths that start with its
own. Each URL is expanded into the expressions a rule of the list could equal,
joined to the rules on a short prefix of their digests, and confirmed by the
full digest; of several rules that fit, the most specific decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.shared import written

PREFIX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` per row of ``pages``.

    ``rules`` holds ``host, path, verdict``. The longest rule (host and path)
    that fits decides; of equally long ones that with the longer host, then
    ``block``. Without one, ``rule`` is NULL and ``verdict`` is ``default``. A
    NULL URL or one without ``://`` has an empty host and path. Rules with a
    NULL are left out; repeated ones count once. Repeated pages are judged row
    by row; other columns are not read. An empty table gives an empty result.
    """
    rules = rules.select("host", "path", "verdict").dropna()
    parts = pages.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    labels = F.size(F.split("host", r"\.", -1))
    # The forms the rules take (labels, path length) are few, however many rules there are.
    forms = [tuple(r) for r in rules.select(labels, F.length("path")).distinct().collect()]
    if not forms:
        return parts.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    shapes = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(size).alias("size")) for n, size in forms])
    fitting = F.filter(shapes, lambda s: s["size"] <= F.length("path"))
    suffix = lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)
    digest = lambda s: F.sha2(F.concat(suffix(s["labels"]), F.substring(F.col("path"), F.lit(1), s["size"])), 256)
    digests = F.array_distinct(F.transform(fitting, digest))
    hashed = parts.distinct().select("page_id", "host", "path", F.explode(digests).alias("digest"))
    listed = rules.select(
        F.concat("host", "path").alias("rule"),
        F.length("host").alias("host_length"),
        "verdict",
        F.sha2(F.concat("host", "path"), 256).alias("full"),
    )
    short = lambda digest: F.substring(digest, 1, PREFIX_DIGITS)
    fits = hashed.join(listed, (short(F.col("digest")) == short(F.col("full"))) & (F.col("digest") == F.col("full")))
    rank = F.struct(F.length("rule").alias("length"), "host_length", (F.col("verdict") == "block").alias("blocks"), "rule", "verdict")
    best = written(fits.groupBy("page_id", "host", "path").agg(F.max(rank).alias("best")).toDF("id", "h", "p", "best"), "url-verdicts")
    same = F.col("page_id").eqNullSafe(F.col("id")) & (F.col("host") == F.col("h")) & (F.col("path") == F.col("p"))
    verdict = F.coalesce("best.verdict", F.lit(default))
    return parts.join(best, same, "left").select("page_id", "host", "path", F.col("best.rule").alias("rule"), verdict.alias("verdict"))
