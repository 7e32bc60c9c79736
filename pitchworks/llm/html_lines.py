"""Parse the visible text of an HTML page into one line per block, tagged with region flags."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Bit flags for the page regions that can enclose a line. FURNITURE is boilerplate such as navigation.
FURNITURE, HEADER, FORM, MAIN, ARTICLE, PROSE, HEADLINE, _HIDDEN = (
    1 << bit for bit in range(8)
)

# HTML elements, grouped by how their text is handled.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q
    ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_PROSE_TAGS = frozenset(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
_REGION_FLAGS = {
    "article": ARTICLE,
    "aside": FURNITURE,
    "dialog": FURNITURE,
    "footer": FURNITURE,
    "form": FORM,
    "h1": HEADLINE,
    "header": HEADER,
    "main": MAIN,
    "menu": FURNITURE,
    "nav": FURNITURE,
}

# Keywords in a class, id or role attribute that identify boilerplate around an article.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe widget""".split()
)
# A class such as "has-sidebar" describes the layout, not the element itself.
_LAYOUT_KEYWORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """The text of one block, with a bitmask of its enclosing regions in `place`."""

    text: str
    place: int


def _region_from_attributes(attributes: str) -> int:
    """Infer region flags from an element's attributes."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return _HIDDEN
    flags = MAIN * (values.get("role") == "main") | ARTICLE * (
        values.get("itemprop") == "articlebody"
    )
    for name in " ".join(
        values.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = re.findall("[a-z]+", name)
        if _LAYOUT_KEYWORDS.isdisjoint(words):
            flags |= FURNITURE * (
                not _BOILERPLATE_KEYWORDS.isdisjoint(words)
            ) | HEADER * ("header" in words)
    return flags


def _resolve_region(parent_flags: int, tag: str, attributes: str) -> int:
    flags = (
        _REGION_FLAGS.get(tag, 0)
        | PROSE * (tag in _PROSE_TAGS)
        | _HIDDEN * (tag in _NON_TEXT_TAGS)
    )
    if attributes and tag not in ("html", "body", "main"):
        attribute_flags = _region_from_attributes(attributes)
        # On an inline element in prose, a class such as "comment" only styles part of the content.
        flags |= (
            attribute_flags & _HIDDEN
            if tag in _INLINE_TAGS and parent_flags & PROSE
            else attribute_flags
        )
    # A form or a mislabelled container may wrap the whole page.
    if flags & MAIN:
        parent_flags &= _HIDDEN | ARTICLE
    return flags | (parent_flags & ~FORM if flags & ARTICLE else parent_flags)


class _LineParser:
    """Tracks the stack of open elements, tolerating missing and unmatched end tags."""

    def __init__(self):
        self.lines: list[Line] = []
        self._open, self._counts = [("", 0)], Counter()
        self._parts: list[str] = []
        self._place = -1

    def add_text(self, text: str) -> None:
        flags = self._open[-1][1]
        if text and not flags & _HIDDEN:
            self._parts.append(
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if not text.isspace():
                self._place &= flags

    def end_line(self) -> None:
        if words := "".join(self._parts).split():
            self.lines.append(Line(" ".join(words), self._place))
        self._parts, self._place = [], -1

    def start(self, tag: str, attributes: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_TEXT_TAGS
            and not self._open[-1][1] & _HIDDEN
        ):
            self.end_line()
            self.end("p")
            if tag in _OPTIONAL_END_TAGS and self._open[-1][0] == tag:
                self.end(tag)
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and tag in _NON_TEXT_TAGS
        ):
            self._open.append(
                (tag, _resolve_region(self._open[-1][1], tag, attributes))
            )
            self._counts[tag] += 1

    def end(self, tag: str) -> None:
        if self._parts and tag not in _INLINE_TAGS and not self._open[-1][1] & _HIDDEN:
            self.end_line()
        while self._counts[tag]:
            closed_tag, _ = self._open.pop()
            self._counts[closed_tag] -= 1
            if closed_tag == tag:
                break


def extract_text_lines(markup: str) -> list[Line]:
    """Return text blocks in document order, with character references decoded and whitespace collapsed."""
    parser, pos = _LineParser(), 0
    while match := _MARKUP_PATTERN.search(markup, pos):
        parser.add_text(markup[pos : match.start()])
        pos, tag = match.end(), (match[2] or "").lower()
        if tag == "br":
            parser.add_text(" ")
        elif match[1]:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            pos = (
                re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
                .search(markup, pos)
                .end()
            )
        elif tag:
            parser.start(tag, match[3])
    parser.add_text(markup[pos:])
    parser.end_line()
    return parser.lines
