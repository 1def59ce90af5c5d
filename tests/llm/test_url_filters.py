import re

from pyspark.sql import functions as F

from ridership.llm.url_filters import ALLOWED, BLOCKED, cascade, judge_urls, listed

URLS = [
    None, "", "no scheme", "http://", "http://Example.COM/en/1", "https://www.example.com/en/x?q=1", "http://a.www.example.com/en/",
    "http://example.com", "http://example.com/fr/#a/b", "http://x.net/es/2", "ftp://NET/fr/3", "http://net/en/", "http://badexample.com/en/",
    "http://a.b?x://c.com/en/", "http://é.com/ü/😀", "http://a..com/en/", "http://com/" + "p/" * 5000, "http://x.net/es/2",
]


def plain_verdict(url):
    m = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = []
    for rule in {*ALLOWED, *BLOCKED}:
        at = rule.index("/")
        if (host == rule[:at] or host.endswith("." + rule[:at])) and path.startswith(rule[at:]):
            fits.append(rule)
    rule = max(fits, key=len, default=None)
    return host, path, rule, "block" if rule in BLOCKED else "allow"


def test_verdicts_equal_the_plain_rules(spark):
    pages = spark.createDataFrame([(i, u, "h", "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string, rule string")
    rows = judge_urls(pages, ALLOWED, BLOCKED).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in rows} == {i: plain_verdict(u) for i, u in enumerate(URLS)}


def test_cascade_is_exact_on_its_universe(spark):
    keys = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed")).cache()
    levels = cascade(keys)
    assert len(levels) > 1
    assert keys.where(listed(levels, F.col("key")) != F.col("listed")).count() == 0


def test_no_pages_and_no_rules(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    assert judge_urls(pages, ALLOWED, BLOCKED).count() == 0
