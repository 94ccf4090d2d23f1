"""Resolution of "not modified" revisits in web archives.

A crawler that gets status 304 for a page stores a revisit record without the
page. It is resolved to the latest earlier full response of the same canonical
URL, if their validators agree: the stored payload is served with the stored
headers, updated by those headers of the revisit that may replace them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.shared import written

#: Headers that describe one message or the stored payload; a revisit does not replace them.
KEPT_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]


def canonical_url(url: Column) -> Column:
    """``url`` with scheme and host in lower case, no default port, no fragment and a path of at least ``/``."""
    whole = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?.*$"
    part = lambda n: F.regexp_extract(url, whole, n)
    scheme, host = F.lower(part(1)), F.lower(part(2))
    port = F.when(scheme == "http", F.regexp_replace(host, ":(80)?$", "")).when(scheme == "https", F.regexp_replace(host, ":(443)?$", ""))
    path = F.when(part(3) == "", F.lit("/")).otherwise(part(3))
    return F.when(url.rlike(whole), F.concat(scheme, F.lit("://"), F.coalesce(port, host), path, part(4))).otherwise(url)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit of ``records``: ``record_id, url, date, verdict, response_id, headers, payload``.

    ``records`` holds ``record_id`` (unique), ``type`` (``response`` or
    ``revisit``), ``url``, ``date`` (timestamp), ``status``, ``headers`` (map,
    names in any case) and ``payload``. Full responses are those of status
    200; of several at one time the one with the largest id counts. Entity tags are
    compared (weak ones like strong ones) if both records have one, else the
    times of last modification. ``verdict`` is

    * ``resolved``: the validators agree; headers are merged and the payload is the response's,
    * ``changed``: they differ, ``unchecked``: there is no validator that both have,
    * ``missing``: there is no earlier full response, or the revisit has no URL or date.

    Except for ``resolved``, ``headers`` are the revisit's own and ``payload``
    is NULL. Header names come out in lower case; of names that differ in case
    only, the last counts. Rows without an id resolve nothing. Repeated rows
    are resolved row by row. Other columns are not read. An empty table gives
    an empty result.
    """
    headers = F.coalesce(_lower_names(F.col("headers")), F.create_map().cast("map<string,string>"))
    records = records.select("record_id", "type", canonical_url(F.col("url")).alias("url"), "date", "status", headers.alias("headers"), "payload")
    full = (F.col("type") == "response") & (F.col("status") == 200) & F.col("record_id").isNotNull()
    revisits = records.filter("type = 'revisit'").drop("type", "status", "payload")
    timeline = records.filter(full | (F.col("type") == "revisit")).filter("url IS NOT NULL AND date IS NOT NULL")
    earlier = _latest_before(timeline.select("record_id", "url", "date", full.alias("full")))
    found = revisits.join(earlier.toDF("revisit_id", "revisit_url", "revisit_date", "response_id"), _same_record(), "left")

    responses = records.filter(full).select(F.col("record_id").alias("id"), F.col("headers").alias("stored"), F.col("payload").alias("body"))
    # A repeated row is one response.
    used = found.select(F.col("response_id").alias("id")).distinct()
    responses = responses.join(used, "id", "left_semi").dropDuplicates(["id"])
    joined = found.join(responses, found["response_id"] == responses["id"], "left")
    verdict = F.when(F.col("response_id").isNull(), "missing").otherwise(_agreement(F.col("headers"), F.col("stored")))
    resolved = F.col("verdict") == "resolved"
    return joined.withColumn("verdict", verdict).select(
        "record_id",
        "url",
        "date",
        "verdict",
        "response_id",
        F.when(resolved, _merged(F.col("stored"), F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("body")).alias("payload"),
    )


def _same_record() -> Column:
    return F.col("record_id").eqNullSafe(F.col("revisit_id")) & (F.col("url") == F.col("revisit_url")) & (F.col("date") == F.col("revisit_date"))


def _latest_before(timeline: DataFrame) -> DataFrame:
    """``record_id, url, date, response_id`` for each revisit with an earlier full response.

    The timeline is cut into ranges of URL and time, so that one URL with very
    many captures is dealt to many tasks. Each range is searched on its own,
    and what it lacks comes from the last response of the ranges before it.
    """
    ranges = timeline.repartitionByRange("url", "date").withColumn("range", F.spark_partition_id())
    ranges = written(ranges.withColumn("micros", F.unix_micros("date")), "capture-ranges")
    response = F.when(F.col("full"), F.struct("date", "record_id"))
    before = Window.partitionBy("range", "url").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    inside = ranges.withColumn("response", F.max(response).over(before)).filter(~F.col("full"))
    last = ranges.filter("full").groupBy("url", "range").agg(F.max(F.struct("date", "record_id")).alias("last"))
    some = ranges.select("url", "range").distinct().join(last, ["url", "range"], "left")
    ranges_before = Window.partitionBy("url").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = some.withColumn("carried", F.max("last").over(ranges_before)).select("url", "range", "carried").filter("carried IS NOT NULL")
    found = inside.join(carried, ["url", "range"], "left")
    found = found.select("record_id", "url", "date", F.coalesce("response", "carried")["record_id"].alias("response_id"))
    return found.filter("response_id IS NOT NULL").distinct()


def _lower_names(headers: Column) -> Column:
    names = F.map_keys(headers)
    lower = F.transform(names, F.lower)
    last = F.filter(F.arrays_zip(lower.alias("name"), F.map_values(headers).alias("value")), lambda h, i: ~F.array_contains(F.slice(lower, i + 2, F.size(lower)), h["name"]))
    return F.map_from_entries(last)


def _agreement(new: Column, stored: Column) -> Column:
    tag = lambda headers: F.regexp_replace(F.element_at(headers, "etag"), "^W/", "")
    time = lambda headers: F.element_at(headers, "last-modified")
    same = F.coalesce(tag(new) == tag(stored), time(new) == time(stored))
    return F.when(same, "resolved").when(~same, "changed").otherwise("unchecked")


def _merged(stored: Column, new: Column) -> Column:
    """``stored`` headers, replaced or joined by those of ``new`` that may be."""
    allowed = F.map_filter(new, lambda name, _: ~name.isin(KEPT_HEADERS))
    return F.map_concat(F.map_filter(stored, lambda name, _: ~F.map_contains_key(allowed, name)), allowed)
