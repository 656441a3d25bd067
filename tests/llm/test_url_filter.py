"""Address rules against a plain scan of the whole list."""

import random

from ledgerlens.llm import url_filter
from ledgerlens.llm.url_filter import ALLOW, BLOCK, CRAWL_RULES, Rule, RuleTrie, filter_urls, split_url


def plain_match(rules, host, path):
    """The longest rule, of equals the one with the longer host, and block before allow."""
    fits = [(len(r.host + r.path), len(r.host), r.host + r.path, r.verdict) for r in rules
            if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fits, default=None)


def test_split():
    assert split_url("HTTPS://WWW.Example.ORG:80/A/b?x=1/2#t") == ("www.example.org:80", "/A/b")
    assert split_url("http://a.org#x/y") == ("a.org", "")
    assert [split_url(x) for x in (None, "", "a.org/x", "://")] == [("", "")] * 4


def test_trie_equals_plain_scan():
    pick = random.Random(4)
    name = lambda k: ".".join(pick.choice(("a", "b", "org", "com", "")) for _ in range(pick.randint(1, k)))
    path = lambda k: "".join(pick.choice(("/", "a", "ab", "/b")) for _ in range(pick.randint(0, k)))
    rules = [Rule(pick.choice((ALLOW, BLOCK)), name(3), path(3)) for _ in range(150)]
    trie = RuleTrie(rules)
    for _ in range(3000):
        host, where = name(4), path(6)
        assert trie.match(host, where) == plain_match(rules, host, where)


def test_rows(spark, monkeypatch):
    """Every row is judged, with one trie or several; clashing columns are replaced."""
    rows = [(1, "http://x.example.org/en/12"), (2, "http://example.org/en/2"), (3, "http://a.com/de/"), (4, "http://a.com/fr/x"),
            (5, None), (6, "nothing"), (6, "nothing"), (7, "http://badorg/x"), (8, "http://org")]
    want = [(1, "example.org/en/1", BLOCK), (2, "org/", ALLOW), (3, "com/de/", BLOCK), (4, "com/fr/", ALLOW),
            (5, None, ALLOW), (6, None, ALLOW), (6, None, ALLOW), (7, None, ALLOW), (8, None, ALLOW)]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, rule string")
    for size in (100, 2):
        monkeypatch.setattr(url_filter, "RULES_PER_TRIE", size)
        got = filter_urls(spark, pages, CRAWL_RULES).collect()
        assert [(r["page_id"], r["rule"], r["verdict"]) for r in got] == want
    assert filter_urls(spark, pages.limit(0), CRAWL_RULES).count() == 0
