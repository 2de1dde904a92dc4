"""Main text of web pages: paragraphs give points to the elements around them.

Every block of text passes points for its length and commas to its ancestors, less from
further away; a share of link text takes points off. The element with most points holds
the article; it is kept with those of its siblings that belong to it. What a page marks
as menu, header, footer, sidebar, notice, advert, form or comment is left out before.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.llm.columns import without_dots

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|[\"'][^>]*(?:>|\Z)|\Z)",
    re.S,
)
NAMES = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|style|itemprop)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
SPACE = re.compile(r"\s+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
RAW = set("script style textarea title noscript template iframe noembed noframes xmp select svg math object".split())
LEFT_OUT = RAW | set("head nav footer aside form button fieldset dialog menu label input canvas audio video".split())
PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th figcaption caption summary".split())
CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
# Names in class, id or role of what is no part of an article: one of these words, alone or behind others,
# with at most a word for its box after it. A header counts if it is the page's own, not an entry's.
CLUTTER = re.compile(
    r"(?:\w+[-_])*?(?:ads?|adverts?|advertis\w*|adsense|adslot|banner|sponsor\w*|promo\w*|cookies?|consent|gdpr|popup|"
    r"modal|overlay|newsletter|subscri\w*|sign-?up|login|paywall|share|sharing|social|related|recommend\w*|sidebar|side-bar|"
    r"aside|widget|comments?|commentlist|disqus|replies|respond|breadcrumbs?|nav|navbar|navigation|menu|toolbar|"
    r"masthead|footer|copyright|pagination|pager|skip-?link|search|tags|contentinfo|complementary|toc|notices?|alerts?)"
    r"(?:[-_](?:area|bar|block|box|buttons?|container|content|form|inner|item|links?|list|posts?|section|slot|unit|widgets?|wrap|wrapper|\d+))*"
    r"|(?:(?:site|page|top|main|global)[-_]?)?header",
    re.I,
)
NOTICE = re.compile(r"notice|alert", re.I)
ARTICLE = re.compile(r"(?<![a-z])(?:article|articlebody|content|entry|main|post|story|text|body)(?![a-z])", re.I)


def _clutter(tag: str, attributes: str, inside_article: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not inside_article:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    for name, value in NAMES.findall(attributes):
        name, value = name.lower(), re.sub(r"([a-z])([A-Z])", r"\1-\2", value.strip("\"'"))
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            return True
        if name in ("class", "id", "role") and tag not in ("article", "main"):
            named = [word for word in value.split() if CLUTTER.fullmatch(word)]
            if any(tag not in PARAGRAPHS or not NOTICE.search(word) for word in named):
                return True
    return False


class _Page:
    """Elements of a page and its text blocks outside clutter, in page order."""

    def __init__(self, html: str):
        self.tags, self.parents, self.good = ["html"], [-1], [False]
        self.blocks: list[tuple[int, str, int]] = []  # element, text, characters of links
        self._pieces: list[str] = []
        self._linked = 0
        self._read(html)

    def _end_block(self, element: int) -> None:
        if self._pieces:
            text = SPACE.sub(" ", unescape("".join(self._pieces))).strip()
            if text:
                self.blocks.append((element, text, min(self._linked, len(text))))
            self._pieces, self._linked = [], 0

    def _read(self, html: str) -> None:
        stack, names, opened = [0], ["html"], Counter()  # open block elements, and how many of each name

        def close(keep: int) -> None:
            opened.subtract(names[keep:])
            del stack[keep:], names[keep:]

        inline: list[str] = []
        hidden, at, links = None, 0, 0  # hidden: the open elements' number when clutter began
        while at < len(html):
            found = TAG.search(html, at)
            text = html[at: found.start() if found else len(html)]
            if text and hidden is None:
                self._pieces.append(text)
                if links:
                    self._linked += len(text)
            if not found:
                break
            at = found.end()
            closing, tag = found[1], (found[2] or "").lower()
            if not tag:
                continue
            if tag in RAW:
                if not closing and not found[3].endswith("/"):
                    end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
                    at = end.end() if end else len(html)
                continue
            if tag in INLINE:
                if tag == "br" or tag == "img":
                    if hidden is None:
                        self._pieces.append(" ")
                elif closing:
                    if tag in inline:
                        while inline.pop() != tag:
                            pass
                        links = inline.count("a")
                        if hidden is not None and hidden < 0 and len(inline) < -hidden:
                            hidden = None
                else:
                    inline.append(tag)
                    links = inline.count("a")
                    if hidden is None and found[3] and _clutter(tag, found[3], True):
                        hidden = -len(inline)
                continue
            if hidden is None:
                self._end_block(stack[-1])
            if tag in VOID:
                continue
            if closing:
                if opened[tag]:
                    close(next(i for i in range(len(names) - 1, 0, -1) if names[i] == tag))
            else:
                if tag in CLOSES:
                    ends, limits = CLOSES[tag]
                    if any(opened[end] for end in ends):
                        nearest = next(i for i in range(len(names) - 1, 0, -1) if names[i] in limits or names[i] in ends)
                        if names[nearest] in ends:
                            close(nearest)
                elif opened["p"]:
                    close(next(i for i in range(len(names) - 1, 0, -1) if names[i] == "p"))
            inline, links = [], 0
            if hidden is not None and (hidden < 0 or len(stack) < hidden):
                hidden = None
            if not closing and not found[3].endswith("/"):
                self.tags.append(tag)
                self.parents.append(stack[-1])
                self.good.append(bool(tag in ("article", "main") or found[3] and ARTICLE.search(found[3])))
                if hidden is None and _clutter(tag, found[3], opened["article"] or opened["main"]):
                    hidden = len(stack) + 1
                stack.append(len(self.tags) - 1)
                names.append(tag)
                opened[tag] += 1
        if hidden is None:
            self._end_block(stack[-1])


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, white space within a block made one space.

    Character references are decoded. Null, empty and text-free pages give an empty text.
    """
    page = _Page(html or "")
    if not page.blocks:
        return ""
    size = len(page.tags)
    points, letters, linked = [0.0] * size, [0] * size, [0] * size
    for element, text, links in page.blocks:
        worth = 1 + text.count(",") + min(len(text) / 100, 3)
        at = page.parents[element] if page.tags[element] in PARAGRAPHS and element else element
        letters[element] += len(text)
        linked[element] += links
        step = 1
        while at >= 0 and step < 1 << 40:
            points[at] += worth / step
            at, step = page.parents[at], step * 2 if page.tags[at] not in ("article", "main") else step * 8
    for element in range(size - 1, 0, -1):  # children come after their parents
        letters[page.parents[element]] += letters[element]
        linked[page.parents[element]] += linked[element]
    score = [p * (1 - linked[e] / letters[e]) * (1.25 if page.good[e] else 1) if p else 0.0 for e, p in enumerate(points)]
    below = [0.0] * size
    for element in range(1, size):
        below[page.parents[element]] += score[element]
    best = max((e for e in range(size) if points[e]), key=lambda e: (score[e], -e))
    # Sections of one article share a parent: go up while the parent holds more of the same kind.
    while (up := page.parents[best]) > 0 and page.tags[best] not in ("article", "main") and page.tags[up] != "body":
        if not (page.good[up] or page.tags[up] in ("article", "main") or below[up] - score[best] >= 0.2 * score[best]):
            break
        best = up
    kept, up = [False] * size, page.parents[best]
    for element in range(size):
        if element == best:
            kept[element] = True
        elif page.parents[element] == up >= 0 and letters[element]:
            plain = linked[element] / letters[element] < 0.25
            kept[element] = plain and (page.tags[element] in PARAGRAPHS or score[element] >= max(3, 0.2 * score[best]))
        elif element:
            kept[element] = kept[page.parents[element]]
    return "\n".join(text for element, text, _ in page.blocks if kept[element])


def extract_main_text(pages: DataFrame, html: str = "html", into: str = "text") -> DataFrame:
    """Add column ``into`` with every page's main text; all other columns stay.

    Repeated rows are read as often as they stand, and an empty table gives no row.
    """
    pages, dotted = without_dots(pages.drop(into) if into != html else pages)
    names = [c for c in pages.columns if c != into]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch[html]], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], texts], names=[*names, into])

    return pages.mapInArrow(run, pages.select(*[f"`{c}`" for c in names]).withColumn(into, F.lit(None).cast("string")).schema).withColumnsRenamed(dotted)
