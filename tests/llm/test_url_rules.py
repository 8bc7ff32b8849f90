from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from stratus.llm import url_rules

RULE = "host string, path string, verdict string"
RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/é", "block"),
    ("b.net", "/é", "allow"), ("org", "", "block"), ("b.org", "/x", "allow"), ("b.org", "/x", "block"), ("c.io", "/a", "block"), ("io", "/abc", "allow"),
]
ODD = [
    None, "", "no address", "https://", "http://COM", "http://Example.COM/en/a", "http://www.example.com/en/?q=1", "http://a.www.example.com/EN/",
    "http://notexample.com/en/", "ftp://a.b.net/éa#x", "http://net/è", "x://y://example.com/en/", "http://b.org/xy", "http://org", "http://c.io/abcd",
    "http://example.com\n/en/", "http://.com/", "http://com./", "http://" + "a." * 30_000 + "example.com/en/" + "p" * 50_000, "http://b.org?x", "file:///com/",
]


def judged(url, rules):
    """Host, path, rule and verdict of one address, rule by rule."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]+", lambda part: part[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len((r[0] + r[1]).encode()), len(r[0]), r[2]), default=None)
    return (host, path, best and best[0] + best[1], best[2] if best else "allow")


def test_verdicts_match_a_rule_by_rule_check(spark, sf001):
    urls = ODD + [r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()]
    pages = spark.createDataFrame([(url, 1, "old") for url in urls], "url string, n int, HOST string")
    rows = url_rules.judge_addresses(pages, spark.createDataFrame([*RULES, (None, "/", "block"), ("com", None, "block")], RULE)).collect()
    assert len(rows) == len(urls) and len(rows[0]) == 6
    assert {(r.url, r.host, r.path, r.rule, r.verdict) for r in rows} == {(url, *judged(url, RULES)) for url in urls}


def test_long_lists_are_exact_although_the_filter_is_not(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "MAX_FILTER_WORDS", 64)
    rules = spark.range(0, 3_000, 3).select(F.concat(F.lit("site"), "id", F.lit(".org")).alias("host"), F.lit("/").alias("path"), F.lit("block").alias("verdict"))
    pages = spark.range(3_000).withColumn("url", F.concat(F.lit("http://www.site"), "id", F.lit(".org/page")))
    rows = url_rules.judge_addresses(pages, rules).collect()
    assert len(rows) == 3_000 and all((r.verdict == "block") == (r.id % 3 == 0) for r in rows)


@pytest.mark.parametrize("urls", [[], ["http://a.com/", "http://a.com/"]])
def test_empty_tables(spark, urls):
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    rows = url_rules.judge_addresses(pages, spark.createDataFrame([], RULE)).collect()
    assert [(r.rule, r.verdict) for r in rows] == [(None, "allow")] * len(urls)
