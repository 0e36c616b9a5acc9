"""URL filtering on small made-up sites."""

from rowmill.llm import urls

RULES = [
    ("block", "bad.org", "/"), ("allow", "bad.org", "/help"), ("block", "org", "/ads/"), ("allow", "good.net", "/"),
    ("block", "tie.net", "/a"), ("allow", "tie.net", "/a"),
]
PAGES = [
    (1, "http://Shop.BAD.org/x?q=1#top", None, "bad.org/", "block"),
    (2, "https://bad.org/help/me", None, "bad.org/help", "allow"),
    (3, "https://notbad.org/help", None, None, "allow"),
    (4, "https://any.org/ads/1", None, "org/ads/", "block"),
    (5, "https://bad.org", None, None, "allow"),
    (6, "https://tie.net/ab", None, "tie.net/a", "allow"),
    (7, None, None, None, "allow"),
    (8, "no address", None, None, "allow"),
    # The mirror of a blocked page, reached over two links.
    (9, "https://mirror.io/x", None, None, "block"),
    # A group with a blocked and an allowed member.
    (10, "https://copy.io/y", None, None, "allow"),
    (11, "https://alias.io/old/z.html", '<HEAD><link href="/new" REL=canonical></HEAD>', None, "block"),
    (11, "https://alias.io/old/z.html", None, None, "block"),
]
LINKS = [
    ("http://mirror.io/x", "http://hop.io/"), ("http://hop.io/#a", "https://bad.org/1"),
    ("https://copy.io/y", "https://bad.org/2"), ("https://copy.io/y", "https://good.net/"),
    ("https://alias.io/new", "https://bad.org/3"), (None, "https://bad.org/3"), ("https://x.io/", None),
]


def test_rules_and_groups(spark):
    pages = spark.createDataFrame([(i, u, h, "clash") for i, u, h, *_ in PAGES], "page_id long, url string, html string, verdict string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    links = spark.createDataFrame(LINKS, "from_url string, to_url string").union(urls.declared_links(pages))
    found = [(r.page_id, r.rule, r.verdict) for r in urls.judge_urls(pages, rules, links).collect()]
    assert sorted(found, key=str) == sorted([(i, rule, verdict) for i, _, _, rule, verdict in PAGES], key=str)


def test_declared_links(spark):
    html = [
        '<link rel="canonical" href="https://a.io/1">', "<link href='//b.io/2' rel='canonical'>", '<link rel="icon" href="/i">',
        '<meta http-equiv="refresh" content="0; url=next.html">', None,
    ]
    pages = spark.createDataFrame([(f"http://s.io/d/{i}", h) for i, h in enumerate(html)], "url string, html string")
    found = {(r.from_url, r.to_url) for r in urls.declared_links(pages).collect()}
    assert found == {
        ("http://s.io/d/0", "https://a.io/1"), ("http://s.io/d/1", "http://b.io/2"), ("http://s.io/d/3", "http://s.io/d/next.html"),
    }


def test_empty_tables(spark):
    pages = spark.createDataFrame([], "page_id long, url string")
    rules = spark.createDataFrame([], "verdict string, host string, path string")
    assert urls.judge_urls(pages, rules, spark.createDataFrame([], "from_url string, to_url string")).count() == 0
