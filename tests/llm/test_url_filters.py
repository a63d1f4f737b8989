"""URL rules and what aliases share, on invented pages."""

import pytest

from tablesync.llm.url_filters import judge_urls, page_links

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def canonical(target):
    return f'<html><head><LINK href="{target}" rel="canonical"></head><p>text</p></html>'


def judged(spark, rows, rules=RULES, redirects=None):
    pages = spark.createDataFrame([(i, u, h, "clash", "clash") for i, (u, h) in enumerate(rows)], "page_id long, url string, html string, host string, rule string")
    return [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, redirects).orderBy("page_id").collect()]


def test_the_longest_fitting_rule_decides(spark):
    cases = {
        "https://Blog.Example.com/en/1?x=/fr/": ("blog.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://a.www.example.com/en/2#top": ("a.www.example.com", "/en/2", "www.example.com/en/", "allow"),
        "https://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "https://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "https://x.net/es/1": ("x.net", "/es/1", "net/es/", "block"),
        "https://x.net/es": ("x.net", "/es", None, "allow"),
        "https://example.com": ("example.com", "", None, "allow"),
        "https://example.com?a=b/c": ("example.com", "", None, "allow"),
        "x://y.org/p://z": ("y.org", "/p://z", None, "allow"),
        "no url": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert judged(spark, [(u, None) for u in cases]) == list(cases.values())


def test_aliases_share_a_block_unless_one_is_allowed(spark):
    rows = [
        # A chain: mirror.org/1 -> mirror.org/2 -> blocked, the middle page by a refresh.
        ("http://mirror.org/1", canonical("/2")),
        ("https://mirror.org/2#top", "<meta http-equiv='Refresh' content='0; URL=//x.net/es/9'>"),
        ("http://mirror.org/3", canonical("https://x.net/de/9")),
        # Joined to a blocked and to an allowed URL: the allowed one wins for pages without a rule.
        ("http://both.org/1", canonical("https://x.net/fr/1?a=1&amp;b=2") + canonical("https://shop.com/1")),
        ("https://x.net/fr/1?a=1&b=2", ""),
        # Tags inside comments and scripts are none; other links say nothing.
        ("http://quiet.org/1", f"<!-- {canonical('https://x.net/es/1')} --><script>'{canonical('https://x.net/es/1')}'</script><a href='https://x.net/es/1'>"),
        ("http://quiet.org/2", "<link rel=canonical href=#top><link rel=canonical><link "),
        # The same address twice.
        ("https://mirror.org/1", None),
    ]
    verdicts = [v for *_, v in judged(spark, rows)]
    assert verdicts == ["block", "block", "allow", "allow", "block", "allow", "allow", "block"]


def test_links_of_pages(spark):
    pages = spark.createDataFrame(
        [("http://a.org/x/y?q", canonical(t)) for t in ("z", "?r=1", "/w", "HTTPS://b.org/", "//c.org/1", "")] + [(None, canonical("http://d.org/"))], "url string, html string"
    )
    found = {(r.url, r.target) for r in page_links(pages).collect()}
    targets = {"http://a.org/x/z", "http://a.org/x/y?r=1", "http://a.org/w", "HTTPS://b.org/", "http://c.org/1"}
    assert found == {("http://a.org/x/y?q", t) for t in targets} | {(None, "http://d.org/")}


def test_a_log_of_redirects_and_many_aliases_of_one_page(spark):
    rows = [(f"http://m{i}.org/", None) for i in range(300)] + [("http://other.org/", None)]
    redirects = spark.createDataFrame([(f"http://m{i}.org/", "https://x.net/fr/1") for i in range(300)] + [(None, "https://x.net/fr/1")], "url string, target string")
    verdicts = [v for *_, v in judged(spark, rows, redirects=redirects)]
    assert verdicts == ["block"] * 300 + ["allow"]


@pytest.mark.parametrize("rows", [[], [("http://a.org/" + "<link " * 100_000, "<link " * 100_000 + "<!--" * 100_000)]])
def test_no_pages_and_huge_ones(spark, rows):
    assert [v for *_, v in judged(spark, rows)] == ["allow"] * len(rows)
    assert len(judged(spark, rows, rules=[])) == len(rows)
