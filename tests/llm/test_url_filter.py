"""URL rules, and verdicts that reach pages through redirects and canonical links."""

import pytest

from ledgerlens.llm import url_filter


def test_rules_links_and_odd_urls(spark):
    rows = [
        (1, "https://A.Example.org/es/x?q=/en/1", None), (2, "http://example.org/en/12#top", None),
        (3, "http://x.org", None), (4, "http://x.org/", None), (5, "ftp://com/de/a", None),
        (6, "http://notcom/de/a", None), (7, "http://a.net/en/1", '<a href="/b">'), (8, None, None),
        (9, "www.site.com/de/", None), (10, "http://old.net/p", '<link href="http://b.com/de/1" REL="canonical">'),
        (11, "http://alias.net/q", '<meta http-equiv="refresh" content="0; url=http://old.net/p">'),
        (12, "http://both.net/r", '<link rel=canonical href="http://alias2.net/z">'),
        (13, "http://alias2.net/z", '<meta http-equiv=refresh content="0;URL=http://c.com/de/9">'),
        (14, "http://c.com/de/9", '<link rel="canonical" href="/fr/9">'), (15, "http://c.com/fr/9", None),
        (11, "http://alias.net/q", None)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, rule string")
    links = url_filter.declared_links(pages)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, links).collect()}
    assert got == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("x.org", "", None, "allow"), 4: ("x.org", "/", "org/", "allow"), 5: ("com", "/de/a", "com/de/", "block"),
        6: ("notcom", "/de/a", None, "allow"), 7: ("a.net", "/en/1", None, "allow"), 8: ("", "", None, "allow"),
        9: ("", "", None, "allow"), 10: ("old.net", "/p", None, "block"), 11: ("alias.net", "/q", None, "block"),
        12: ("both.net", "/r", None, "allow"), 13: ("alias2.net", "/z", None, "allow"),
        14: ("c.com", "/de/9", "com/de/", "block"), 15: ("c.com", "/fr/9", "com/fr/", "allow")}
    assert url_filter.judge_urls(pages, links).count() == len(rows)
    assert url_filter.judge_urls(pages.limit(0), links.limit(0)).count() == 0


@pytest.mark.parametrize("url", ["http://www.s.net/a/b.html?x=1", "https://m.s.net/a/b/#top", "https://s.net/a/b"])
def test_variants_lead_to_the_plain_address(spark, url):
    pages = spark.createDataFrame([(url,)], "url string")
    assert url_filter.address_variants(pages).first().target == "https://s.net/a/b"


def test_a_column_of_the_caller_with_a_working_name_stays(spark):
    pages = spark.createDataFrame([("http://a.net/x", "mine")], "url string, _alias string")
    row = url_filter.judge_urls(pages, url_filter.address_variants(pages)).first()
    assert (row._alias, row.verdict) == ("mine", "allow")
