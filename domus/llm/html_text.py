"""Main text of web pages: flat text blocks, classified by a decision tree.

A page becomes a flat list of text blocks. Each is described by its number of words, its share of
link text, the same of its neighbours, and whether the elements around it mark content or not. A small
tree, trained on the labelled ``EXAMPLES``, decides which blocks are main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

# Elements whose text is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "head", "svg", "iframe", "object", "select", "textarea", "button"}
# Elements that continue the block they stand in.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# What a head can hold; any other element ends it, closed or not.
HEAD_TAGS = set("base link meta noscript script style template title".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog"}
MAIN_TAGS = {"article", "main"}
ASIDE_NAMES = re.compile(
    r"(^|[\s_-])(ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|login|menu|modal|nav|navbar|navigation|newsletter|"
    r"notice|popup|promo|related|replies|reply|search|share|sharing|sidebar|social|sponsored|subscribe|widget)($|[\s_-])"
)
CLOSED_NAMES = re.compile(r"(^|[\s_-])(comments?|replies|reply|ads?|adverts?|advertisements?|promo|related|sponsored|widget)($|[\s_-])")
# Content inside page furniture, and what an element can hold of it.
ENCLOSED = 2
NOTHING, ARTICLES, ANY = range(3)
# Names that say which parts a page has, not what the element is.
LAYOUT_NAMES = re.compile(r"(^|\s)(has|with|without|no|hide|show)[_-]\S*")
# Elements around all or the main part of a page: names of furniture there are about its layout.
WHOLE_TAGS = {"html", "body", "main", "article"}
MAIN_NAMES = re.compile(r"(^|[\s_-])(article|body|content|entry|main|post|story|text)($|[\s_-])")

# Labelled examples: the element around a block, numbers of words, whether it is a link, and whether it is main text.
EXAMPLES = [
    ("<nav>{}</nav>", (1, 3, 30), True, False),
    ("<footer>{}</footer>", (2, 12, 45, 250), False, False),
    ("<aside>{}</aside>", (4, 25, 70, 400), False, False),
    ("<div class='ad'>{}</div>", (3, 15, 40), False, False),
    ("<div id='comments'>{}</div>", (1, 20, 90, 300), False, False),
    ("<form>{}</form>", (1, 8, 30), False, False),
    ("<article>{}</article>", (1, 2, 9, 40, 200), False, True),
    ("<article>{}</article>", (2, 12), True, True),
    ("<main>{}</main>", (1, 7, 25, 120), False, True),
    ("<div>{}</div>", (25, 60, 150), False, True),
    ("<div>{}</div>", (1, 3, 6), False, False),
    ("<div>{}</div>", (1, 5, 30), True, False),
]


class Block(NamedTuple):
    """Text between two block borders; ``mark`` is 1 in content, -1 in page furniture, else 0."""

    text: str
    words: int
    linked: float
    mark: int


class _Blocks(HTMLParser):
    """Collects the text blocks of a page. Unclosed and stray tags are taken as browsers mostly do."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Open elements: tag, mark, whether their text is hidden, and what can still be content inside
        # furniture: ``ANY`` in forms, ``ARTICLES`` in elements named like it, else nothing.
        self.open: list[tuple[str, int, bool, int]] = [("", 0, False, ANY)]
        self.parts: list[str] = []
        self.links = self.link_words = 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = text.count(" ") + 1
            self.blocks.append(Block(text, words, min(1.0, self.link_words / words), self.open[-1][1]))
        self.parts, self.link_words = [], 0

    def handle_starttag(self, tag, attrs):
        if self.open[-1][0] == "head" and tag not in HEAD_TAGS:
            self.flush()
            self.open.pop()
        if tag == "a":
            self.links += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE:
            return
        self.flush()
        if tag in VOID:
            return
        if tag in ("p", "li") and self.open[-1][0] == tag:
            self.open.pop()
        _, mark, hidden, free = self.open[-1]
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        names = LAYOUT_NAMES.sub(" ", names)
        named_aside = tag not in WHOLE_TAGS and ASIDE_NAMES.search(names)
        named_main = tag in MAIN_TAGS or (tag not in WHOLE_TAGS and MAIN_NAMES.search(names))
        if tag == "main":
            mark = 1
        elif tag == "header":
            # The header of an article holds its title.
            mark = mark or -1
        elif tag in ASIDE_TAGS or named_aside:
            enclosing = ANY if tag == "form" and not named_aside else ARTICLES if tag not in ASIDE_TAGS and not CLOSED_NAMES.search(names) else NOTHING
            free = min(free, enclosing if mark < 1 else NOTHING)
            mark = -1
        elif mark == 0 and named_main:
            mark = 1
        elif mark < 0 and named_main and free >= (ARTICLES if tag == "article" else ANY):
            mark = ENCLOSED
        self.open.append((tag, mark, hidden or tag in HIDDEN, free))

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def parse_html_declaration(self, i):
        """Declarations of unknown kinds are comments, as in browsers."""
        unknown = self.rawdata.startswith("<![", i) and not self.rawdata.startswith("<![CDATA[", i)
        return self.parse_bogus_comment(i) if unknown else super().parse_html_declaration(i)

    def handle_data(self, data):
        if not self.open[-1][2]:
            self.parts.append(data)
            if self.links:
                self.link_words += len(data.split())


def text_blocks(html: str) -> list[Block]:
    """The text blocks of a page in its order, with white space runs as one space."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    # An article inside furniture is a teaser, unless the page has no other content: then this encloses it all.
    mark = -1 if any(b.mark == 1 for b in parser.blocks) else 1
    return [b._replace(mark=mark) if b.mark == ENCLOSED else b for b in parser.blocks]


def _features(blocks: list[Block]) -> np.ndarray:
    own = np.array([(b.words, b.linked) for b in blocks], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    return np.column_stack([[b.mark for b in blocks], own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])])


def grow_tree(rows: np.ndarray, labels: np.ndarray, depth: int = 6) -> tuple | bool:
    """A decision tree by Gini impurity: (feature, threshold, below, from there on), or a label."""
    if depth == 0 or labels.all() or not labels.any():
        return bool(2 * labels.sum() >= len(labels))
    best = (np.inf, 0, 0.0)
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for cut in (values[1:] + values[:-1]) / 2:
            left = rows[:, f] < cut
            impurity = sum(len(p) * p.mean() * (1 - p.mean()) for p in (labels[left], labels[~left]))
            best = min(best, (impurity, f, cut))
    impurity, f, cut = best
    if impurity == np.inf:
        return bool(2 * labels.sum() >= len(labels))
    left = rows[:, f] < cut
    return f, float(cut), grow_tree(rows[left], labels[left], depth - 1), grow_tree(rows[~left], labels[~left], depth - 1)


@cache
def block_tree() -> tuple | bool:
    """The tree for text blocks, trained on pages that put ``EXAMPLES`` together in chance order."""
    random = np.random.default_rng(5)
    rows, labels = [], []
    for _ in range(40):
        page = []
        for i in random.permutation(len(EXAMPLES)):
            element, lengths, linked, main = EXAMPLES[i]
            text = "word " * random.choice(lengths)
            page.append(element.format(f"<a>{text}</a>" if linked else text))
            labels.append(main)
        rows.append(_features(text_blocks("".join(page))))
    return grow_tree(np.vstack(rows), np.array(labels))


def is_main(tree: tuple | bool, rows: np.ndarray) -> np.ndarray:
    """The tree's label for each feature row."""
    if isinstance(tree, bool):
        return np.full(len(rows), tree)
    f, cut, below, above = tree
    return np.where(rows[:, f] < cut, is_main(below, rows), is_main(above, rows))


def _between(main: np.ndarray, blocks: list[Block]) -> np.ndarray:
    """``main`` with the unmarked blocks, such as headings, that stand between two main ones."""
    plain = np.array([b.mark == 0 and b.linked < 0.5 for b in blocks])
    # Runs of unmarked blocks count as one.
    stops = np.where(main, 1, np.where(plain, 0, -1))
    before, after = np.zeros(len(stops), int), np.zeros(len(stops), int)
    for kept, order in ((before, range(len(stops))), (after, range(len(stops) - 1, -1, -1))):
        last = 0
        for i in order:
            last = stops[i] or last
            kept[i] = last
    return main | (plain & (before == 1) & (after == 1))


def main_text(html: str | None, tree: tuple | bool) -> str:
    """The main blocks of a page, one a line; empty for null and for pages without any."""
    blocks = text_blocks(html or "")
    return "\n".join(b.text for b, main in zip(blocks, _between(is_main(tree, _features(blocks)), blocks)) if main) if blocks else ""


def extract_text(pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Id, url, main text and its length in code points (n_chars) of each page.

    The whole page is read. Null and empty pages have an empty text. Rows are taken one by one,
    whatever their ids; other columns are ignored.
    """
    tree = block_tree()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), tree) for html in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), texts], names=["id", "url", "text"])

    source = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    found = source.mapInArrow(extract, "id long, url string, text string")
    return found.select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text", F.length("text").cast("long").alias("n_chars"))
