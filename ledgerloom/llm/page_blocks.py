"""Leaf blocks of an HTML page: runs of text between block-level tags, with the elements they stand in."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

from ledgerloom.operators.shipping import ship_by_value

HIDDEN = frozenset("script style template noscript title svg iframe object".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code del dfn em font i img input ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr br".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
CLOSES = {  # a start tag ends these open elements, up to the nearest container
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
CONTAINERS = frozenset("ul ol dl table article section div nav aside main header footer form body blockquote select".split())


class Block(NamedTuple):
    text: str
    tag: str  # the innermost block element
    names: frozenset[str]  # tags, and words of classes, ids and roles, of all block elements around it
    linked: float  # share of the text inside links


class Element(NamedTuple):
    tag: str
    names: frozenset[str]  # of this element and all around it


class BlockParser(HTMLParser):
    """Collects the :class:`Block` rows of a page; white space inside a block becomes one space.

    Only block elements are kept open. Counts of them by tag tell whether a
    search for one can succeed, so the time a page takes follows its length
    however many of its elements are never closed.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[Element] = []
        self.count: Counter[str] = Counter()
        self.hidden = 0  # open elements whose text is not shown
        self.link: int | None = None  # how many elements were open where the present link began
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            tag, names = self.open[-1] if self.open else ("body", frozenset())
            self.blocks.append(Block(text, tag, names, min(self.linked / len(text), 1.0)))
        self.text, self.linked = [], 0

    def close_from(self, place: int) -> None:
        for tag, _ in self.open[place:]:
            self.count[tag] -= 1
            self.hidden -= tag in HIDDEN
        del self.open[place:]
        if self.link is not None and self.link > place:
            self.link = None

    def close_last(self, tags: set[str], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies further in."""
        if any(self.count[t] for t in tags):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i].tag in tags:
                    return self.close_from(i)
                if self.open[i].tag in within:
                    return None
        return None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "a":
            self.link = len(self.open)
        elif tag == "br":
            self.text.append(" ")
        if tag in INLINE:
            return
        self.end_block()
        self.close_last({"p"}, CONTAINERS)
        for ended in CLOSES.get(tag, ()):
            self.close_last({ended}, CONTAINERS)
        if tag not in EMPTY:
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            around = self.open[-1].names if self.open else frozenset()
            own = {f"<{tag}>", *re.findall(r"[a-z]+", named.lower())}
            self.open.append(Element(tag, around if own <= around else around | own))
            self.count[tag] += 1
            self.hidden += tag in HIDDEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        """``<svg/>`` and the like hold nothing; HTML takes ``<div/>`` for a start tag."""
        if tag in HIDDEN:
            self.end_block()
        else:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        if tag not in INLINE:
            self.end_block()
            self.close_last({tag})

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.link is not None:
                self.linked += len(data.strip())


def page_blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


ship_by_value(__name__)
