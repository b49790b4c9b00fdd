"""URL parts, rules and path templates on made-up addresses."""

from __future__ import annotations

from domus.llm.queries import url_verdicts
from domus.llm.url_filter import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _judge(spark, urls, labelled=()):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    known = spark.createDataFrame(list(labelled), "url string, bad int")
    return [tuple(r)[1:] for r in sorted(judge_urls(pages, RULES, known).collect())]


def test_parts_and_rules(spark):
    cases = {
        "http://WWW.Example.NET/en/5?x=http://a.org/": ("www.example.net", "/en/5", "example.net/en/", "allow"),
        "https://example.net/de/#top": ("example.net", "/de/", "net/", "block"),
        "https://a.net": ("a.net", "", None, "allow"),
        "x://myexample.com/de/": ("myexample.com", "/de/", None, "allow"),
        "x://a.example.com/de/1\n/2": ("a.example.com", "/de/1\n/2", "example.com/de/", "block"),
        "ftp://b.org/fr/x": ("b.org", "/fr/x", "org/fr/", "allow"),
        "ÄB://É.COM?q/": ("É.com", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
    }
    assert _judge(spark, cases) == list(cases.values())
    assert _judge(spark, [None]) == [("", "", None, "allow")]
    assert _judge(spark, []) == []


def test_bad_templates_are_rejected_and_others_stay(spark):
    labelled = [(f"http://shop.com/offers/{i}", 1) for i in range(40)] + [(f"http://shop.com/news/{i}", 0) for i in range(60)]
    labelled += [(f"http://farm.com/{'ab'[i % 2] * 3}{chr(97 + i // 26)}{chr(97 + i % 26)}/x", 1) for i in range(200)]
    labelled += [(f"http://good.com/a/{i}", int(i == 0)) for i in range(30)] + [("http://rare.com/a", 1), (None, 1), ("http://shop.com/news/7", None)]
    labelled += [(f"http://large.com/{i}", 0) for i in range(400)]
    urls = ["http://shop.com/offers/999?x", "http://shop.com/news/999", "http://good.com/a/0", "http://rare.com/a", "http://farm.com/never-seen/x", "http://new.com/a"]
    assert [r[3] for r in _judge(spark, urls, labelled)] == ["block", "allow", "allow", "allow", "block", "allow"]


def test_branches_stay_beside_many_others(spark):
    names = [chr(97 + i // 26) + chr(97 + i % 26) for i in range(80)]
    labelled = [(f"http://shop.com/offers/{i}", 1) for i in range(200)] + [(f"http://shop.com/{names[i % 80]}/{i}", 0) for i in range(800)]
    labelled += [(f"http://blogs.com/news/{i}", 0) for i in range(600)] + [(f"http://blogs.com/{names[i % 80]}/{('spam', 'home')[i % 2]}/x", i % 2 ^ 1) for i in range(80)]
    urls = ["http://shop.com/offers/x", "http://shop.com/aa/1", "http://shop.com/new/1", "http://blogs.com/news/1", "http://blogs.com/aa/spam/x", "http://blogs.com/aa/home/x", "http://blogs.com/new/spam/x"]
    assert [r[3] for r in _judge(spark, urls, labelled)] == ["block", "allow", "allow", "allow", "block", "allow", "block"]


def test_branches_at_any_depth(spark):
    labelled = [(f"http://deep.com/en/blog/posts/old/{('spam', 'news')[i % 4 > 0]}/{i}", int(i % 4 == 0)) for i in range(400)]
    urls = ["http://deep.com/en/blog/posts/old/spam/x", "http://deep.com/en/blog/posts/old/news/x", "http://deep.com/" + "a/" * 500]
    assert [r[3] for r in _judge(spark, urls, labelled)] == ["block", "allow", "allow"]


def test_titles_that_end_with_a_short_first_line_are_labelled(spark, tmp_path):
    spark.createDataFrame([(i, f"Buy <now>\nmade-up text {i}") for i in range(20)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    pages = [(i, f"http://shop.com/{i}", "<title>Buy &lt;now&gt;</title>") for i in range(20)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert {r.verdict for r in url_verdicts(spark, str(tmp_path)).collect()} == {"block"}
