"""URL rules against a scan of all rules for each address."""

from __future__ import annotations

import random
import re

from ledgerloom.llm import urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("example.com", "/en/a", "allow"),
    ("example.com", "/en/ab/", "block"), ("net", "/fr/", "block"), ("b.net", "/", "allow"), ("net", "", "block"),
]
URLS = [
    None, "", "no scheme/en/", "http://example.com", "http://example.com/", "https://EXAMPLE.com/en/abc", "http://x.example.com/en/ab/c?q#f",
    "http://www.example.com/en/ab", "http://notexample.com/en/", "ftp://b.net/fr/1", "http://c.net/fr/", "http://net", "http://a.b.net?x=/fr/",
    "http://c.net#frag", "http://example.org/en/", "x://y://example.com/en/", "http://.com/", "http://com./", "http://example.com:80/en/", "http://example.com/en/ab\nc",
]


def _verdict(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_urls(spark, monkeypatch):
    monkeypatch.setattr(urls, "SLICE", 3)
    rows = [(i, u, "old") for i, u in enumerate(URLS)] + [(3, URLS[3], "old")] * 3 + [(None, URLS[5], None)]
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame(rows, "page_id long, url string, rule string")
    found = urls.judge_urls(pages, rules)
    assert found.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(repr((i, u, *_verdict(u))) for i, u, _ in rows)
    assert urls.judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_hosts_are_intervals(spark, monkeypatch):
    """Random hosts and rules over few labels, so that many nest, share a beginning or end in a dot."""
    rnd = random.Random(5)
    monkeypatch.setattr(urls, "SLICE", 40)

    def host():
        return ".".join(rnd.choice(["a", "ab", "b", "a-b", "", "é"]) for _ in range(rnd.randrange(1, 5)))

    def path():
        return "".join(rnd.choice(["/", "a", "b"]) for _ in range(rnd.randrange(4)))

    rules = {(host(), path()): rnd.choice(["allow", "block"]) for _ in range(60)}
    monkeypatch.setitem(globals(), "RULES", [(h, p, v) for (h, p), v in rules.items()])
    pages = [(i, f"http://{host()}/{path()}") for i in range(600)]
    found = urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
    for r in found.collect():
        host_, path_, rule, verdict = _verdict(r.url)
        assert (r.host, r.path, len(r.rule or "")) == (host_, path_, len(rule or ""))
        assert (r.rule is None and verdict == r.verdict) or any(h + p == r.rule and v == r.verdict and (r.host == h or r.host.endswith("." + h)) and r.path.startswith(p) for h, p, v in RULES)
