"""Main text of web pages by tree scoring.

Every paragraph earns points for its length and commas and passes them to its
ancestors, less with every level. A container's points are discounted by the
share of its text that stands in links. The best container is kept
with those of its siblings that read like text too. Parts that announce themselves as menus,
notices, adverts, forms or comments are never part of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag, elements that hold no readable text, and page furniture.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_UNREAD = frozenset("script style noscript template iframe object svg math canvas audio video head title textarea".split())
_FURNITURE = frozenset("nav footer aside form button select dialog menu label fieldset".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar form".split())
# Elements that begin and end a block of text.
_BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
tfoot th thead tr ul""".split())
# An opening element ends an open one of these, up to the given container.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select"})}
# Words in class names and ids of parts that are not the article.
_OTHER = frozenset("""ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie
cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pagination popup promo
promotion related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
# Words that go with them and say nothing about the content: "related-posts" is furniture, "related-work" is not.
_LAYOUT = frozenset("""area article articles bar block body bottom box button buttons center column container content entries form group holder
icons inner item items left link links list main module outer overlay page panel post posts right row section site slot thread title top unit
wrap wrapper""".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_WHOLE = frozenset(("html", "body", "main", "article"))
# Elements that may stand in a head; any other one ends it, since a page may leave out its end tag.
_HEAD = frozenset("base head link meta noscript script style template title".split())


def _is_other(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element is furniture by its tag, role, class or id, or is hidden."""
    if tag in _FURNITURE:
        return True
    if tag in _WHOLE:
        return False
    for name, value in attrs:
        value = value or ""
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value.lower() in _ROLES):
            return True
        if name == "style" and "display:none" in value.replace(" ", "").lower():
            return True
        if name in ("class", "id"):
            for part in value.split():
                words = [w.lower() for w in _WORD.findall(part)]
                # "with-sidebar" and "has-ads" describe the surroundings of a text.
                if words and not _OTHER.isdisjoint(words) and all(w in _OTHER or w in _LAYOUT or w.isdigit() for w in words):
                    return True
    return False


class _Page(HTMLParser):
    """The elements of a page in order, and its text with element and block number."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped, self.linked, self.last = ["html"], [-1], [False], [False], [0]
        self.open, self.block, self.in_head = [0], 0, True
        self.texts: list[tuple[int, int, str]] = []

    def _close(self, depth: int) -> None:
        for node in self.open[depth:]:
            self.last[node] = len(self.tags)
            self.block += self.tags[node] in _BLOCKS
        del self.open[depth:]

    def _find(self, tags: set[str], until: set[str]) -> int | None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                return depth
            if tag in until:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.in_head and tag not in _HEAD and tag != "html":
            self.in_head = False
            depth = self._find({"head"}, set())
            if depth:
                self._close(depth)
        if tag in _BLOCKS:
            self.block += 1
            depth = self._find({"p"}, {"table", "td", "th", "button", "article", "section", "div"})
            if depth:
                self._close(depth)
        if tag in _ENDS:
            depth = self._find(*_ENDS[tag])
            if depth:
                self._close(depth)
        if tag in _VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        parent = self.open[-1]
        # A header inside the article holds its heading.
        header = tag == "header" and not any(self.tags[n] in ("article", "main") for n in self.open)
        self.tags.append(tag)
        self.parents.append(parent)
        self.dropped.append(self.dropped[parent] or tag in _UNREAD or header or _is_other(tag, attrs))
        self.linked.append(self.linked[parent] or tag == "a")
        self.last.append(0)
        self.open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        depth = self._find({tag}, set() if tag in _BLOCKS else _BLOCKS)
        if depth:
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if not self.dropped[self.open[-1]]:
            self.texts.append((self.open[-1], self.block, data))


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line; empty if there is none."""
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    page._close(0)
    n = len(page.tags)
    size, links, points = [0] * n, [0] * n, [0.0] * n
    paragraphs: dict[int, list] = {}
    for node, block, text in page.texts:
        count = len(text) - text.count(" ")
        size[node] += count
        links[node] += count if page.linked[node] else 0
        part = paragraphs.setdefault(block, [node, 0, 0])
        part[1] += count
        part[2] += text.count(",")
    for node, length, commas in paragraphs.values():
        if length:
            while page.tags[node] not in _BLOCKS and page.parents[node] >= 0:
                node = page.parents[node]
            worth, level = 1 + commas + min(length / 100, 3), 1
            while node >= 0 and level <= 4:
                points[node] += worth / level if page.tags[node] not in ("p", "li", "td", "h1", "h2", "h3") or page.parents[node] < 0 else 0
                level += page.tags[node] not in ("p", "li", "td", "h1", "h2", "h3")
                node = page.parents[node]
    for node in range(n - 1, 0, -1):
        size[page.parents[node]] += size[node]
        links[page.parents[node]] += links[node]

    def score(i: int) -> float:
        return (points[i] + 25 * (page.tags[i] in ("article", "main"))) * (1 - links[i] / size[i]) if size[i] else 0.0

    best = max(range(n), key=score)
    if not size[best]:
        return ""
    # Text inside an article element belongs to the whole of it.
    up = best
    while up >= 0:
        if page.tags[up] in ("article", "main"):
            best = up
        up = page.parents[up]
    least, kept = max(10.0, 0.2 * score(best)), [best]
    for i in range(1, n):
        if page.parents[i] == page.parents[best] and i != best and size[i] and not page.dropped[i]:
            prose = page.tags[i] in ("p", "h1", "h2", "blockquote", "pre", "ul", "ol", "table") and links[i] < 0.25 * size[i] \
                and page.tags[best] not in ("article", "main")
            if score(i) >= least or prose:
                kept.append(i)
    blocks: dict[int, list[str]] = {}
    inside = bytearray(n)
    for i in kept:
        inside[i:page.last[i]] = b"\1" * (page.last[i] - i)
    for node, block, text in page.texts:
        if inside[node]:
            blocks.setdefault(block, []).append(text)
    return "\n\n".join(t for t in (" ".join("".join(b).split()) for b in blocks.values()) if t)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points of text) of every row of ``pages`` (page_id, url, html).

    A page that is null, empty or has no article has an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")
