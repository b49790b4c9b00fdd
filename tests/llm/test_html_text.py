"""Main text of made-up pages in several layouts."""

from __future__ import annotations

import random

from domus.llm.html_text import block_tree, extract_text, main_text

LONG = "words of a paragraph that goes on and on so that nobody takes it for a menu or a line of a footer"


def _text(html):
    return main_text(html, block_tree())


def test_article_among_page_furniture():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head><body>
    <nav><ul><li><a href="/a">a</a></li></ul></nav><!-- ad 0 --><div class="ad">{LONG}</div><article><h1>Short &amp title&am</h1><p><b>One
    two<br>three &copy;<br><p>Be.</p><p>{LONG}</p><p></p><p>#$% &lt;b&gt; &#233;</p></article><footer>{LONG}</footer></body>"""
    assert _text(page) == f"Short & title&am\nOne two three ©\nBe.\n{LONG}\n#$% <b> é"


def test_other_layouts():
    page = f"""<div class="header">{LONG}</div><div id="main-content"><h2>Head</h2><p>Text.</p><div class="share">Share this</div><ul><li>Point</li></ul></div>
    <div class="sidebar"><p>{LONG}</p></div><div id="comments"><article><p>{LONG}</p></article></div><form>{LONG}</form><div class="cookie-notice">{LONG}</div>"""
    assert _text(page) == "Head\nText.\nPoint"
    plain = f"<body><div><a>Home</a> <a>About</a></div><div><p>{LONG} 1</p><p>{LONG} 2</p><p>{LONG} 3</p></div><div><a>Next</a></div></body>"
    assert _text(plain) == f"{LONG} 1\n{LONG} 2\n{LONG} 3"


def test_layout_names_around_the_main_text():
    side = f"<div class='right-sidebar'>{LONG}</div><div id='comments'><article class='post'>{LONG}</article></div>"
    for start in ("<body class='right-sidebar'><article>", "<html class='no-js nav'><body class='page'><article class='post has-comments'>", "<body><article class='post comments'>", "<body><div class='has-sidebar'><article>"):
        assert _text(f"{start}<h1>Head</h1><p>Text.</p></article>{side}</body>") == "Head\nText."
    assert _text(f"<div class='sidebar layout'><p>{LONG}</p><main class='search'><p>Text.</p></main></div>") == "Text."


def test_elements_around_the_whole_page():
    article = f"<article><h1>Head</h1><p>{LONG}</p></article>"
    for page in (
        f"<html><head><title>T</title><body>{article}</body>",
        f"<head><meta charset=utf-8><p>stray</p>{article}",
        f"<body><form id='aspnetForm'>{article}<input></form>",
        f"<body><form id='aspnetForm'><div class='nav'>{LONG}</div><div id='content'><h1>Head</h1><p>{LONG}</p></div></form>",
        f"<div class='site sidebar-right'>{article}<div class='footer'>{LONG}</div></div>",
        f"<article><header class='entry-header'><h1>Head</h1></header><p>{LONG}</p></article>",
        f"<![foo[ x ]]><![ x><!x y><!-- c -->{article}<![endif]>",
        f"{article}<div class='sidebar'><article><p>{LONG} teaser</p></article></div>",
    ):
        assert _text(page).removeprefix("stray\n") == f"Head\n{LONG}", page


def test_short_blocks_between_long_ones():
    page = f"<div><a>Home</a></div><div><p>{LONG} 1</p><h2>Part</h2><p>Short.</p><p>{LONG} 2</p></div><div>Imprint</div><div><a>Next</a></div>"
    assert _text(page) == f"{LONG} 1\nPart\nShort.\n{LONG} 2"


def test_tag_soup_never_fails():
    chance = random.Random(3)
    parts = ["<", ">", "<!", "<![", "]]>", "<![CDATA[", "<!--", "-->", "&", "&#", "&#x110000;", "&#0;", "</", "/>", "'", '"', "=", "<p", "<head>", "<article>", "</form>", "<form>", "<script>", "text ", "<?", "<!DOCTYPE", "\x00", "é", "<a href=", "<svg>", "<title>", "<textarea>", "<plaintext>"]
    for _ in range(5000):
        assert isinstance(_text("".join(chance.choices(parts, k=chance.randrange(1, 25)))), str)


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (None, "u", "<article>a<p>b", None), (3, "u", "<article>" + "w <i>v</i> " * 100_000, "x"), (4, "u", "<article><p>x</article></p></div>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: (r.url, r.text, r.n_chars) for r in extract_text(pages).collect()}
    long = ("w v " * 100_000).strip()
    assert got == {1: (None, "", 0), 2: ("u", "", 0), None: ("u", "a\nb", 3), 3: ("u", long, len(long)), 4: ("u", "x", 1)}
    assert extract_text(pages.limit(0)).count() == 0
