"""URL verdicts against trying every rule on every URL."""

import random
import re

from tallyspark.llm import url_filter
from tests.llm import rows

RULES = [("net", "/", "block"), ("a.net", "/en", "allow"), ("a.net", "/en/x/", "block"), ("b.a.net", "", "block"), ("é.org", "/", "block"), ("", "/q", "block"), ("a.net", "/en", "allow"), (None, "/", "block")]


def expected(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = ("".join(c.lower() if c.isascii() else c for c in found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in RULES if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_verdicts_match_every_rule(spark):
    pick = random.Random(6)
    urls = [None, "", "no scheme/en", "http://", "x://A.NET", "http://.net/", "http://a.net./", "http://É.org/é", "a://b://c.net/", "http://a.net\n/en\n/x", "https://net/" + "x/" * 20_000, "https://" + "s." * 5_000 + "net/"]
    for _ in range(200):
        host = ".".join(pick.choice(["a", "b", "net", "org", "A", "anet"]) for _ in range(pick.randrange(1, 5)))
        urls.append(f"http://{host}{pick.choice(['', '/', '/en', '/en/x/', '/en/x?/', '/english', '#/en', '/q'])}")
    pages = spark.createDataFrame(list(enumerate(urls)) + [(None, "http://a.net/"), (3, "http://a.net/"), (3, "http://a.net/")], "page_id long, url string")
    pages = rows.with_clashing_columns(pages, "host", "path", "rule", "verdict", "digest")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = sorted((tuple(r) for r in url_filter.judge_urls(pages, rules).collect()), key=repr)
    assert found == sorted(((r.page_id, *expected(r.url)) for r in pages.select("page_id", "url").collect()), key=repr)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert url_filter.judge_urls(pages.limit(0), rules).collect() == []
    assert [tuple(r) for r in url_filter.judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.net", "/", None, "allow")]
