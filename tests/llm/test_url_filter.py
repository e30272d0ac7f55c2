"""Verdicts against a plain look-up of every url."""

from __future__ import annotations

import random

import pytest

from ledgerlens.llm.url_filter import Rule, judge_urls

RULES = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def plain(url: str | None, listed: set[str]) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fitting = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    if fitting:
        r = max(fitting, key=lambda r: len(r.host + r.path))
        return host, path, r.host + r.path, r.verdict
    parts = host.split(".")
    blocked = any(".".join(parts[i:]) in listed for i in range(len(parts)))
    return host, path, None, "block" if blocked else "allow"


def urls() -> list[str | None]:
    r = random.Random(3)
    odd = [None, "", "no scheme", "http://", "http://?x", "HTTP://WWW.Bad-7.NET", "http://bad-7.net#a/b", "x://É.bad-7.net/", "a://b://c/d",
           "http://example.org/es/1", "http://www.example.org/es", "http://org/", "http://org", "http://xorg/", "http://a.com/de/?", "http://com/fr/",
           "http://" + "a." * 5000 + "bad-7.net/x", "http://" + "a" * 100_000 + ".bad-7.net/", "http://x\n.bad-7.net/\n", "http://.bad-7.net/", "http://bad-7.net./"]
    return odd + [f"http://{r.choice(['', 'www.', 'a.b.'])}{r.choice(['bad', 'good'])}-{r.randrange(4000)}.net/{i}" for i in range(9000)] + ["http://bad-1.net/"] * 5000


@pytest.mark.parametrize("at_once", [10**6, 900])
def test_verdicts_equal_plain_look_up(spark, at_once):
    listed = [f"bad-{i}.net" for i in range(2500)] + ["Good-5.NET"]
    pages = spark.createDataFrame([(i, u, "x", True) for i, u in enumerate(urls())], "page_id long, url string, host string, _listed boolean")
    names = spark.createDataFrame([(n,) for n in [*listed, *listed, "", None]], "url string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages.repartition(4), names, RULES, at_once=at_once).collect()}
    assert got == {i: plain(u, {n.lower() for n in listed}) for i, u in enumerate(urls())}


def test_empty_list_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")
    none = spark.createDataFrame([], "domain string")
    assert [tuple(r) for r in judge_urls(pages, none, []).collect()] == [(1, "a.org", "/", None, "allow")]
    assert judge_urls(pages.limit(0), spark.createDataFrame([("a.org",)], "domain string"), RULES).count() == 0
