"""Verdicts on web addresses against a plain reading of the rules, and on addresses the model has not seen.

All addresses are made up.
"""

import pytest

from ledgerlens.llm import url_filter

RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit_url_filter(url_filter.example_urls(spark))


def plain(url):
    _, mark, rest = (url or "").partition("://")
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, rest = "".join(c.lower() if c < "\x80" else c for c in rest[:cut]), rest[cut:]
    path = rest[: min([rest.find(c) for c in "?#" if c in rest], default=len(rest))]
    fits = [r for r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_rules_hold_for_subdomains_and_the_longest_wins(spark, model):
    urls = [
        None, "", "no scheme", "http://", "http://ORG/x", "http://a.org", "http://a.org/?q", "HTTPS://Blog.Example.ORG/es/1?x#y", "http://example.org/ES/1",
        "http://example.org/en/1", "http://example.org/en/17", "http://example.org/en/2", "http://notexample.org/es/", "http://example.com/fr/", "ftp://x.com/de/9#a",
        "http://x.com?y=/de/", "http://x.com/en/#://b.org/", "http://ÄB.com/dé\nz", "http://x.net/" + "é" * 50_000, "http://forg/x", "http://a.org/b://c.com/de/",
    ]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)] + [(4, urls[4], "x", "y")], "page_id long, url string, host string, score string")
    got = url_filter.judge_urls(pages, RULES, model).collect()
    assert len(got) == len(urls) + 1
    for row in got:
        assert (row.host, row.path, row.rule) == plain(urls[row.page_id]), urls[row.page_id]
        assert row.verdict == (RULES[row.rule] if row.rule else "block" if row.score >= 0.5 else "allow")
    assert url_filter.judge_urls(pages.limit(0), RULES, model).count() == 0
    assert url_filter.judge_urls(pages, {}, model).where("rule IS NOT NULL").count() == 0


def test_model_judges_addresses_that_it_has_not_seen(spark, model):
    allowed = [
        "https://www.evening-news.example.com/world/2022/vote", "https://docs.parser.example.org/en/latest/", "https://blog.thamesley.example.net/es/915",
        "https://m.northern.example.com/en/28", "https://wiki.trains.example.com/History", "https://www.cathering.example.net/en/400?page=2",
        "https://university.example.com/chemistry/courses", "https://forum.cooking.example.org/thread/77", "https://stationery.example.com/fr/12",
        "https://museum.example.net/en/opening-hours",
    ]
    blocked = [
        "http://casino-fun.example.net/en/12", "http://www.mega-casino.example.com/slots", "http://free-bets.example.org/en/9", "http://cheap-pills.example.net/es/3",
        "http://spam-farm.example.com/en/1", "http://buy-viagra-pills.example.com/", "http://free-porn.example.net/videos", "http://payday-loans.example.org/apply",
        "http://poker-bonus.example.com/free", "http://cheap-replica-watches.example.net/",
    ]
    pages = spark.createDataFrame([(u,) for u in allowed + blocked], "url string")
    verdicts = {r.url: r.verdict for r in url_filter.judge_urls(pages, {}, model, "url").collect()}
    assert sum(verdicts[u] == "allow" for u in allowed) >= 9 and sum(verdicts[u] == "block" for u in blocked) >= 9
