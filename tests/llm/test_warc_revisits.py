"""Revisit resolution against a search through all earlier responses."""

import random
from datetime import datetime, timedelta

from tallyspark.llm import warc_revisits
from tests.llm import rows

SCHEMA = "record_id long, type string, url string, date timestamp, status int, headers map<string,string>, payload string"
START = datetime(2024, 1, 1)


def expected(records):
    out = []
    for i, kind, url, date, _, headers, _ in records:
        if kind != "revisit":
            continue
        own = {k.lower(): v for k, v in (headers or {}).items()}
        earlier = [r for r in records if r[1] == "response" and r[4] == 200 and None not in (r[0], url, date, r[3]) and r[2] == url and r[3] < date]
        if not earlier:
            out.append((i, "missing", None, own, None))
            continue
        best = max(earlier, key=lambda r: (r[3], r[0]))
        stored = {k.lower(): v for k, v in (best[5] or {}).items()}
        verdict = "unchecked"
        for name in ("last-modified", "etag"):
            if own.get(name) and stored.get(name):
                verdict = "resolved" if own[name].removeprefix("W/") == stored[name].removeprefix("W/") else "changed"
        merged = stored | {k: v for k, v in own.items() if k != "content-type"}
        out.append((i, verdict, best[0], merged if verdict == "resolved" else own, best[6] if verdict == "resolved" else None))
    return sorted(out, key=repr)


def result(spark, records, *clashing):
    table = rows.with_clashing_columns(spark.createDataFrame(records, SCHEMA), *clashing).repartition(7)
    found = warc_revisits.resolve_revisits(table).collect()
    return sorted(((r.record_id, r.verdict, r.response_id, dict(sorted(r.headers.items())), r.payload) for r in found), key=repr)


def ordered(found):
    return sorted(((i, v, r, dict(sorted(h.items())), p) for i, v, r, h, p in found), key=repr)


def test_revisits_match_a_search_through_all_responses(spark):
    pick = random.Random(1)
    records = []
    for i in range(600):
        kind = pick.choice(["response", "revisit", "revisit", "request"])
        headers = {k: v for k, v in {"ETag": pick.choice(['"a"', 'W/"a"', '"b"', None]), "Last-Modified": pick.choice(["x", None]), "Content-Type": kind, "Age": str(i)}.items() if v}
        date = pick.choice([None] + [START + timedelta(hours=pick.randrange(300))] * 30)
        url = pick.choice(["http://hot.test/"] * 6 + ["http://b.test/x?y", "http://c.test/", None])
        records.append((pick.choice([i] * 40 + [None]), kind, url, date, pick.choice([200, 200, 404]), pick.choice([headers] * 20 + [None]), f"page {i}"))
    found = result(spark, records, "full", "range", "response_id", "verdict", "id")
    assert found == ordered(expected(records))
    assert {v for _, v, *_ in found} == {"resolved", "changed", "unchecked", "missing"}


def test_canonical_urls(spark):
    urls = {"HTTP://A.test:80": "http://a.test/", "https://a.test:443/B?c#d": "https://a.test/B?c", "https://a.test:80/#x": "https://a.test:80/", "junk": "junk", None: None, "": ""}
    table = spark.createDataFrame([(u,) for u in urls], "url string")
    found = {r.url: r.c for r in table.select("url", warc_revisits.canonical_url(table.url).alias("c")).collect()}
    assert found == urls


def test_empty_table_and_repeated_rows(spark):
    assert result(spark, []) == []
    response = (1, "response", "http://a.test/", START, 200, {"etag": "a"}, "page")
    revisit = (2, "revisit", "http://a.test/", START + timedelta(days=1), 304, {"ETAG": "a"}, None)
    assert result(spark, [response, response, revisit, revisit]) == [(2, "resolved", 1, {"etag": "a"}, "page")] * 2
