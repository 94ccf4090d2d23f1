"""The quarantine and the quality report agree row for row."""

from __future__ import annotations

from collections import Counter

from tallyspark import catalog

from .conftest import extract_folder


def test_quarantine_matches_report(spark):
    folder = extract_folder("odd")
    report = {(r.feed, r.rule): r.rows for r in catalog.feed_quality_report(spark, folder).collect()}
    flagged = Counter()
    for row in catalog.feed_quarantine(spark, folder).collect():
        assert row.broken_rules
        for rule in row.broken_rules:
            flagged[(row.feed, rule)] += 1
    assert {k: v for k, v in report.items() if v} == dict(flagged)
