from frictionlens.llm import url_rules

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("", "/ads", "block"), ("b.net", "/x", "allow"), ("b.net", "/x", "block")]
URLS = [
    None, "", "no scheme", "http://", "://", "https://EXAMPLE.com/en/1?x=http://a.net/es/", "http://www.example.com/en/", "http://www.example.com/en", "http://notexample.com/en/1",
    "http://a.example.com/en/?q", "http://a.net/es/#x", "http://net/es/", "http://a.net/es", "http://a.net/ads2", "http://.net//es/", "http://b.net/x/y", "http://é.com/é", "http://a.com?/en/", "http://" + "a." * 3000 + "com/" + "x/" * 9000,
]


def judged(url):
    """Tries every rule."""
    after = (url or "").partition("://")[2]
    cut = min([after.find(c) for c in "/?#" if c in after], default=len(after))
    host, rest = after[:cut].lower() if after[:cut].isascii() else after[:cut], after[cut:]
    path = rest.partition("?")[0].partition("#")[0]
    fits = [(len(h.split(".")) if h else 0, len(p), v == "block", h + p) for h, p, v in RULES if (not h or f".{host}".endswith(f".{h}")) and path.startswith(p)]
    return (host, path, max(fits)[3], "block" if max(fits)[2] else "allow") if fits else (host, path, None, "allow")


def test_the_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS * 2)], "page_id long, url string, host string, fit string")
    found = {r.page_id: tuple(r)[1:] for r in url_rules.judge_urls(pages, RULES).collect()}
    assert found == {i: judged(u) for i, u in enumerate(URLS * 2)}


def test_rules_in_several_tries_decide_alike(spark, monkeypatch):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)], "page_id long, url string")
    once = sorted(url_rules.judge_urls(pages, RULES).collect())
    monkeypatch.setattr(url_rules, "RULES_PER_TRIE", 2)
    assert sorted(url_rules.judge_urls(pages, RULES).collect()) == once


def test_without_rules_or_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, [], default="block").collect()] == [(1, "a.com", "/", None, "block")]
    assert url_rules.judge_urls(pages.limit(0), RULES).collect() == []
