"""Verdicts on addresses against plain rules and sites whose unwanted parts are known. All addresses are made up."""

import re
from collections import Counter

import pytest

from kiln.llm.url_filters import RULES, judged_urls, page_verdicts


def plain_parts(url):
    at = (url or "").find("://")
    if at < 0:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url[at + 3:]).groups()
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def plain_rule(url):
    host, path = plain_parts(url)
    fits = [(len(rule), rule, verdict) for verdict, rule in RULES for site, start in [rule.split("/", 1)]
            if ("." + host).endswith("." + site) and path.startswith("/" + start)]
    return max(fits)[1:] if fits else (None, None)


def check_rules(urls, found):
    assert len(found) == len(urls)
    for r in found:
        rule, verdict = plain_rule(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (*plain_parts(urls[r.page_id]), rule)
        assert r.verdict in ("allow", "block") and (verdict is None or r.verdict == verdict)


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_pages_follow_the_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    check_rules(urls, page_verdicts(spark, folder).collect())


def test_odd_addresses(spark):
    urls = [None, "", "no address", "http://", "https://ORG", "http://org/", "http://notorg/", "x://a.Example.ORG/es/",
            "http://example.org/en/12?x=/es/", "http://example.org/en/21", "http://fr.com/de/#a", "http://a.com?/de/",
            "http://a.com/fr/x://b.org/", "http://a.com//de/", "http://É.com/de/\nx", "http://a.net/" + "x/" * 3000]
    rows = [(i, u, "x", "y", None) for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string, template string")
    check_rules(dict(enumerate(urls)), judged_urls(pages).collect())
    assert judged_urls(pages.limit(0)).collect() == []


def test_known_pages_condemn_their_template(spark):
    """A shop's item pages are unwanted, and so are those of its new branch, of which nothing is known yet."""
    rows = [(f"http://s.net/shop/{i}/buy", True if i < 90 else None) for i in range(95)]
    rows += [(f"http://s.net/news/{i}", False if i < 50 else None) for i in range(100)]
    rows += [(f"http://s.net/about/{i}", None) for i in range(100)]
    rows += [(f"http://t.net/{part}/{i}", True) for part in ("a", "b", "c") for i in range(60)]
    rows += [(f"http://t.net/d/{i}", None) for i in range(12)]
    rows += [("http://u.net/x/1", True), ("http://u.net/x/2", None)]
    pages = spark.createDataFrame([(i, u, k) for i, (u, k) in enumerate(rows)], "page_id long, url string, known boolean")
    found = judged_urls(pages, unwanted="known").collect()
    verdicts = Counter((r.host, r.path.split("/")[1], r.template, r.verdict) for r in found)
    assert verdicts == {("s.net", "shop", "/shop/*/buy", "block"): 95, ("s.net", "news", "/news/*", "allow"): 100,
                        ("s.net", "about", "/about/*", "allow"): 100, ("u.net", "x", "/*/*", "allow"): 2,
                        **{("t.net", part, f"/{part}/*", "block"): 60 for part in "abc"},
                        ("t.net", "d", "/d/*", "block"): 12}
