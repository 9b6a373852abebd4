"""URL verdicts compared with a scan over all rules."""

from __future__ import annotations

from terrasol.llm.urls import Rule, judge_urls

RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
    Rule("allow", "example.com", "/de/open"),
    Rule("block", "com", ""),
    Rule("allow", "a.example.com", "/x"),
    Rule("block", "a.example.com", "/x"),
]
URLS = [
    None, "", "no scheme", "http://", "https://net", "https://NET/", "http://a.b.net/en/", "http://www.Example.net/en/1?x=/de/", "http://example.net/en",
    "http://myexample.net/en/", "ftp://example.com/de/x#top", "ftp://example.com/de/opening", "http://b.org/fr/", "http://b.org?u=/fr/", "x://a.example.com/xy", "x://a://b.net/",
]


def scan(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: (len(r.host), len(r.path), r.verdict == "block"), default=None)
    return host, path, best and best.name, best.verdict if best else "allow"


def test_matches_scan_over_rules(spark):
    pages = spark.createDataFrame([(i, url, "own") for i, url in enumerate(URLS)], "page_id long, url string, rule string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert found == {url: scan(url) for url in URLS}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "url string"), RULES).count() == 0
