"""Main text of web pages by composite text density.

Every element has a density: characters for each tag below it, lowered where
much of the text stands in links. The element whose children have the greatest
sum of densities holds the main text. The lowest density on the way from it to
the body is a threshold; what hangs off that way and reaches it belongs to the
text too, and so does a main heading. Parts that say what they are (menus,
adverts, forms, comments) are left out before densities are taken.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody tfoot thead "
    "title tr ul".split())
# Elements that end an open one of the same kind, and the lists and tables around them that they stay in.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "option": ("option",)}
AROUND = frozenset("ul ol menu dl table select".split())
# Elements that never hold main text.
LEFT_OUT = frozenset(
    "aside audio button canvas dialog footer form iframe math menu nav noscript object script search select style svg template "
    "textarea title video".split())
# Words in class, id or role that mark a part as something else than the main text.
MARKS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer form menu modal nav navbar navigation newsletter notice popup promo related "
    "search share sharing sidebar social sponsored subscribe toolbar widget".split())
# These hold the title when they lie in an article, and the site's name elsewhere.
HEADERS = frozenset("header masthead".split())
WHOLE = frozenset("html body main article".split())
WORD = re.compile(r"[a-z]+")


class PageTree(HTMLParser):
    """The elements of a page in page order, so that those below one follow it directly."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hidden, self.in_link = ["html"], [0], [False], [False]
        self.chars, self.link_chars = [0], [0]
        self.pieces: list[tuple[int, int, str]] = []
        self.block = 0
        self.stack, self.open = [0], Counter()
        # A tag that the page ends in is no text.
        cut = html.rfind("<")
        self.feed(html[:cut] if cut >= 0 and ">" not in html[cut:] and html[cut + 1:cut + 2].strip(" =<0123456789") else html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.block += 1
            if self.open["p"]:
                self._end(("p",), AROUND)
        if tag in SIBLINGS:
            self._end(SIBLINGS[tag], AROUND)
        if tag in ("br", "td", "th"):
            self.handle_data(" ")
        above = self.stack[-1]
        self.tags.append(tag)
        self.parents.append(above)
        self.hidden.append(self.hidden[above] or self._is_left_out(tag, attrs))
        self.in_link.append(self.in_link[above] or tag == "a")
        self.chars.append(0)
        self.link_chars.append(0)
        if tag not in VOID:
            self.stack.append(len(self.tags) - 1)
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash at a tag's end means nothing in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.block += 1
        self._end((tag,), () if tag in BLOCKS else BLOCKS)

    def _end(self, tags: tuple[str, ...], stays_in) -> None:
        """End the innermost open element of ``tags`` and all in it, unless one of ``stays_in`` lies between."""
        if not any(self.open[t] for t in tags):
            return
        for depth in range(len(self.stack) - 1, 0, -1):
            tag = self.tags[self.stack[depth]]
            if tag in tags:
                for i in self.stack[depth:]:
                    self.open[self.tags[i]] -= 1
                del self.stack[depth:]
                return
            if tag in stays_in:
                return

    def _is_left_out(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in WHOLE:
            # Readers' comments are often articles of their own.
            return tag == "article" and any(n in ("class", "id") and "comment" in (v or "").lower().split() for n, v in attrs)
        found = {tag} if tag in HEADERS else set()
        for name, value in attrs:
            if name == "hidden" or name == "aria-hidden" and value == "true":
                return True
            if name == "style" and value and "display:none" in value.replace(" ", "").lower():
                return True
            if name in ("class", "id", "role") and value:
                found.update(WORD.findall(value.lower()))
        return tag in LEFT_OUT or not MARKS.isdisjoint(found) or not self.open["article"] and not HEADERS.isdisjoint(found)

    def handle_data(self, data: str) -> None:
        at = self.stack[-1]
        if self.hidden[at]:
            return
        self.pieces.append((at, self.block, data))
        size = len(data) if data.isalnum() else sum(map(len, data.split()))
        self.chars[at] += size
        if self.in_link[at]:
            self.link_chars[at] += size

    def main_text(self) -> str:
        """Blocks of the main text, each with single spaces, joined by empty lines."""
        first = self._main_elements()
        inside = [False] * len(self.tags)
        for i, above in enumerate(self.parents):
            inside[i] = i in first or inside[above]
        blocks: dict[int, list[str]] = {}
        for at, block, text in self.pieces:
            if inside[at]:
                blocks.setdefault(block, []).append(text)
        return "\n\n".join(filter(None, (" ".join("".join(b).split()) for b in blocks.values())))

    def _main_elements(self) -> set[int]:
        """The tops of the parts that hold the main text."""
        n = len(self.tags)
        chars, link_chars = self.chars[:], self.link_chars[:]
        below, links = [0] * n, [0] * n
        for i in range(n - 1, 0, -1):
            if not self.hidden[i]:
                above = self.parents[i]
                chars[above] += chars[i]
                link_chars[above] += link_chars[i]
                below[above] += below[i] + 1
                links[above] += links[i] + (self.tags[i] == "a")
        share = link_chars[0] / max(chars[0], 1)
        density, total = [0.0] * n, [0.0] * n
        for i in range(n - 1, -1, -1):
            density[i] = text_density(chars[i], below[i], link_chars[i], links[i], share)
            if i:
                total[self.parents[i]] += density[i]
        best = max(range(n), key=total.__getitem__)
        way = [best]
        while way[-1]:
            way.append(self.parents[way[-1]])
        threshold = min(density[i] for i in way)
        # An article around it is one text, whatever its densities.
        top = max((k for k, i in enumerate(way) if self.tags[i] == "article"), default=0)
        above = set(way[top + 1:])
        return {way[top]} | {i for i in range(1, n) if self.parents[i] in above and i not in above and chars[i]
                             and (density[i] >= threshold or self.tags[i] == "h1")}


def text_density(chars: int, tags: int, link_chars: int, link_tags: int, link_share: float) -> float:
    """Characters for each tag, lowered for text in links. ``link_share`` is the share of linked text in the page."""
    if not chars:
        return 0.0
    tags, plain = max(tags, 1), max(chars - link_chars, 1)
    base = log(log(chars / plain * link_chars + link_share * chars + e)) or 1.0
    return chars / tags * log(max(chars / max(link_chars, 1) * tags / max(link_tags, 1), 1.0) + e - 1) / base


def main_text(html: str | None) -> str:
    return PageTree(html).main_text() if html else ""


def extract_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) with the main text of every row of ``pages`` (page_id, url, html); no row is shuffled.

    Character references are decoded. Null and empty pages, and pages without
    main text, have an empty text. Broken markup is read as browsers do, as far
    as the text needs it. Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [main_text(html.as_py()) for html in b.column("html")]
            yield pa.record_batch([b.column("page_id"), b.column("url"), pa.array(texts, pa.string())],
                                  ["page_id", "url", "text"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
