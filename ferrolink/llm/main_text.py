"""Main text of web pages by two passes over their blocks.

A page is cut into blocks (paragraphs, headings, list items and so on). Elements
that never hold an article's text, such as menus, are left out by their tag, or by
their name unless they hold most of the page. Adverts beside an article go however
short the article is. The first pass then looks at each remaining block: many links
make it boilerplate, unless it is a paragraph of an article; enough length and function
words make it text. Short blocks say too little by themselves; the second pass gives
them the label of the nearest decided block.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown or never part of an article.
LEFT_OUT = {"script", "style", "noscript", "template", "title", "svg", "math", "iframe", "object", "canvas", "nav", "footer", "aside", "button", "select", "textarea", "dialog", "menu"}
#: Words in an element's class, id or role that mark it as something beside the article.
SIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related", "respond", "responses", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Elements that hold the page or the article itself; only reader comments are articles beside it.
WHOLE = {"html", "body", "main", "article"}
COMMENT_NAMES = {"comment", "comments", "disqus", "respond", "responses"}
ADVERT_NAMES = {"ad", "ads", "advert", "adverts", "advertisement", "promo", "promotion", "sponsor", "sponsored"}
#: With one of these words beside it, "header" names the head of the site, not that of an article.
SITE_WORDS = {"global", "page", "site", "top"}
NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr",
    "li", "main", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Open elements that end where one of these starts, and the element beyond which none ends.
ENDED_BY = {
    "option": ({"option"}, "select"), "optgroup": ({"option", "optgroup"}, "select"), "dt": ({"dt", "dd"}, "dl"), "dd": ({"dt", "dd"}, "dl"),
    "td": ({"td", "th"}, "table"), "th": ({"td", "th"}, "table"), "tr": ({"td", "th", "tr"}, "table"),
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Frequent function words of English, German, Spanish and French.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has have in is it not of on or that the this to was were which with "
    "als auf aus bei das dem den der des die ein eine für im ist mit nicht sich sie und von werden zu "
    "al con de del el en es la las lo los no para por que se su un una y "
    "au aux avec ce dans des du elle est et il la le les ne par pas pour qui sont sur une".split()
)
MAX_LINK_SHARE = 0.5
SHORT_CHARS = 70
MIN_STOP_SHARE = 0.2
#: Share of a page's text from which comments are the page itself.
NEARLY_ALL = 0.9


class _Blocks(HTMLParser):
    """Collects blocks as (pieces of text, prose): prose are headings and an article's paragraphs.

    A piece is (text, in a link, in an article, side element). Side elements are forms and
    those with a name from ``SIDE_NAMES``, as (side element around, names, in an article);
    whether they stand beside the article shows only when the whole page is read.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[list[tuple[str, bool, bool, int]], bool]] = []
        self.open: list[tuple[str, bool, int]] = []
        self.counts: Counter[str] = Counter()
        self.sides: list[tuple[int, set[str], bool]] = [(0, set(), False)]
        self.side = self.outside = 0
        self.parts: list[tuple[str, bool, bool, int]] = []
        self.prose = False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A section that HTML does not know is a comment up to the next ``>``."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    def end_block(self) -> None:
        if self.parts:
            self.found.append((self.parts, self.prose))
        self.parts, self.prose = [], False

    def add(self, text: str) -> None:
        self.parts.append((text, self.counts["a"] > 0, self.in_article(), self.side))

    def in_article(self) -> bool:
        return self.counts["article"] + self.counts["main"] > 0

    def left_out(self, tag: str, values: dict[str, str | None]) -> bool:
        """Whether an element never holds a part of the article."""
        return tag in LEFT_OUT or tag == "header" and not self.in_article() or "hidden" in values or values.get("aria-hidden") == "true" or bool(NOT_SHOWN.search(values.get("style") or ""))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            self.prose = tag in HEADINGS or tag == "p" and self.in_article()
        elif tag in ("br", "td", "th"):
            self.add(" ")
        if tag in VOID:
            return
        if tag in ("p", "li", "a") and self.open and self.open[-1][0] == tag:
            self.close_last()  # these end where the next one starts
        if tag in ENDED_BY:
            self.end_before(*ENDED_BY[tag])
        values = dict(attrs)
        left_out = self.left_out(tag, values)
        self.open.append((tag, left_out, self.side))
        self.outside += left_out
        self.counts[tag] += 1
        names = set(re.split(r"[^a-z]+", " ".join(values.get(k) or "" for k in ("class", "id", "role")).lower()))
        beside = names & (COMMENT_NAMES if tag in WHOLE else SIDE_NAMES)
        if tag == "form":
            beside.add(tag)
        if tag not in WHOLE and "header" in names and names & SITE_WORDS and not self.in_article():
            beside.add("header")
        if beside:
            self.sides.append((self.side, beside, self.in_article()))
            self.side = len(self.sides) - 1

    def end_before(self, ended: set[str], scope: str) -> None:
        if not any(self.counts[tag] for tag in ended):
            return
        last = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == scope:
                break
            if self.open[i][0] in ended:
                last = i
        while last is not None and len(self.open) > last:
            self.close_last()

    def close_last(self) -> None:
        tag, left_out, self.side = self.open.pop()
        self.outside -= left_out
        self.counts[tag] -= 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if self.counts[tag]:
            while self.open[-1][0] != tag:
                self.close_last()
            self.close_last()

    def handle_data(self, data: str) -> None:
        if not self.outside:
            self.add(data)


def beside(page: _Blocks) -> list[bool]:
    """Which side elements stand beside the article.

    A name says nothing where the element, or all that share the name, hold most of
    the page's text or of its articles. Comments may be longer than the article, so
    they count as the page only if hardly anything else is there. An advert may be longer
    than the article as well: it goes wherever an article stands outside it.
    """
    if len(page.sides) == 1:
        return [False]
    # Characters outside links: in all, and in articles.
    held = [[0, 0] for _ in page.sides]
    for parts, _ in page.found:
        for text, link, in_article, side in parts:
            if not link:
                n = len(text.strip())
                held[side][0] += n
                held[side][1] += n * in_article
    for i in range(len(held) - 1, 0, -1):
        around = held[page.sides[i][0]]
        around[0] += held[i][0]
        around[1] += held[i][1]

    def most(part: list[int]) -> bool:
        return part[0] >= SHORT_CHARS and any(2 * x > whole for x, whole in zip(part, held[0], strict=True))

    out, by_name = [False] * len(held), {}
    for i, (around, names, within) in enumerate(page.sides[1:], 1):
        if names & COMMENT_NAMES:
            out[i] = held[i][0] < max(SHORT_CHARS, NEARLY_ALL * held[0][0])
        elif names & ADVERT_NAMES and held[0][1] > held[i][1] and (within or not held[i][1]):
            out[i] = True
            names.clear()
        elif not most(held[i]):
            out[i] = True
            for name in names - page.sides[around][1]:
                total = by_name.setdefault(name, [0, 0])
                total[0] += held[i][0]
                total[1] += held[i][1]
    vague = {name for name, total in by_name.items() if most(total)}
    for i, (around, names, _) in enumerate(page.sides[1:], 1):
        out[i] = out[around] or out[i] and not (names and names <= vague)
    return out


def first_pass(text: str, link_chars: int, prose: bool) -> tuple[bool | None, int, int]:
    """True for text, False for boilerplate, None if the block alone can't tell; function words and words if it is long.

    Long blocks with few function words stay open: they may be tables, code or
    another language.
    """
    if link_chars > MAX_LINK_SHARE * len(text) and not prose:
        return False, 0, 0
    if len(text) < SHORT_CHARS:
        return None, 0, 0
    tokens = re.findall(r"\w+", text.lower())
    stops = sum(t in STOP_WORDS for t in tokens)
    return stops >= MIN_STOP_SHARE * len(tokens) or None, stops, len(tokens)


def second_pass(labels: list[bool | None]) -> list[bool]:
    """Open blocks take the nearest decided label, text if two are equally near or none is there."""
    before: list[tuple[int, bool]] = []
    near, last = [], None
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        before.append(last)
    last = None
    for i in range(len(labels) - 1, -1, -1):
        last = (i, labels[i]) if labels[i] is not None else last
        sides = [(abs(i - place), not label) for place, label in filter(None, (before[i], last))]
        near.append(not min(sides)[1] if sides else True)
    return near[::-1]


def main_text(html: str | None) -> str:
    """The article of a page, one line for each block; empty if there is none."""
    page = _Blocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    out = beside(page)
    blocks, judged, inside = [], [], []
    for parts, prose in page.found:
        parts = [p for p in parts if not out[p[3]]]
        if text := " ".join("".join(p[0] for p in parts).split()):
            blocks.append(text)
            judged.append(first_pass(text, sum(len(p[0].strip()) for p in parts if p[1]), prose))
            inside.append(any(p[2] for p in parts))
    # Where even the long blocks have few function words, the list lacks the page's language.
    unknown = sum(j[1] for j in judged) < MIN_STOP_SHARE * sum(j[2] for j in judged)
    labels = [True if unknown and n else label for label, _, n in judged]
    kept = [False] * len(blocks)
    # Open blocks follow their own side: what stands around an article is no part of it by being near.
    for side in (True, False):
        places = [i for i, x in enumerate(inside) if x == side]
        if side or not any(inside) or any(labels[i] for i in places):
            for i, is_text in zip(places, second_pass([labels[i] for i in places]), strict=True):
                kept[i] = is_text
    return "\n".join(text for text, is_text in zip(blocks, kept, strict=True) if is_text)


def extracted_text(html: Column) -> Column:
    """The main text of a column of pages."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extracted(html)


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per page its id, URL, ``text`` and ``n_chars``.

    Every row stays, repeated rows and null ids too. Null, empty and damaged pages
    give the text that can be read, which may be empty. Other columns are left out.
    """
    texts = pages.select(id_col, url_col, extracted_text(F.col(html_col)).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
