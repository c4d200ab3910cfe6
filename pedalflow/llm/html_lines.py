"""Parse HTML into lines of text with their tag counts, using the standard library's HTML parser.

A line ends where a browser would break it, so minified and indented pages give the same lines.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Tags grouped by how they render: inline, void (no content), or not displayed as text at all.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and keywords in class names or ids that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad adbox ads adslot advert advertisement advertising adverts banner breadcrumb breadcrumbs byline "
    "comment comments consent cookie cookies copyright disclaimer discussion foot footer gdpr header login "
    "masthead menu modal nav navbar navigation newsletter notice overlay pager pagination popup promo "
    "recommended related replies reply responses share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar".split()
)
# Class names such as "has-sidebar" or "tag-social" describe the content instead of marking boilerplate.
MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
FEED_CHUNK_CHARS = 256 * 1024

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """An HTML element and the range of line indices it spans. ``kind`` is its (tag, class) pair."""

    tag: str
    parent: "Element | None" = None
    kind: tuple = ()
    is_furniture: bool = False
    is_unseen: bool = False
    is_article: bool = False
    start: int = 0
    stop: int = 0
    children: list["Element"] = field(default_factory=list)

    @property
    def lines(self) -> range:
        return range(self.start, self.stop)


@dataclass
class Line:
    """A text block with its enclosing element, link character count and tag count since the previous line."""

    text: str
    element: Element
    link_chars: int
    tags: int


def parse_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return the non-empty lines and all block elements in document order. Never raises on malformed HTML."""
    # Python refuses to parse integers with thousands of digits; they are not valid code points anyway.
    html = _OVERLONG_CHARREF_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BYTE ORDER MARK}")
    )
    parser = _LineParser()
    for start in range(0, len(html), FEED_CHUNK_CHARS):
        parser.feed(html[start : start + FEED_CHUNK_CHARS])
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("")]
        self._current = self.elements[0]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0
        self._in_link = False
        # Tag and nesting depth of the hidden inline element whose text is being skipped.
        self._muted_tag, self._muted_depth = "", 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in attrs}
        if tag in INLINE_TAGS:
            self._start_inline(tag, attributes)
        elif tag in VOID_TAGS:
            self._end_line()
        else:
            self._start_element(tag, attributes)
        self._tags += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE_TAGS:
            self._in_link &= tag != "a"
            self._muted_depth -= self._muted_depth > 0 and tag == self._muted_tag
        elif self._open_tags[tag]:
            while self._close_element() != tag:
                pass
        else:
            self._pieces.append(" ")

    def handle_data(self, data: str) -> None:
        if not (self._current.is_unseen or self._muted_depth):
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        while self._current.parent:
            self._close_element()
        self._end_line()
        self._current.stop = len(self.lines)

    def _start_inline(self, tag: str, attributes: dict[str, str]) -> None:
        self._in_link |= tag == "a" and "href" in attributes
        if self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif tag not in VOID_TAGS and _is_hidden(attributes):
            self._muted_tag, self._muted_depth = tag, 1

    def _start_element(self, tag: str, attributes: dict[str, str]) -> None:
        if tag not in NON_CONTENT_TAGS:
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._close_element()
            self._end_line()
        self._current = Element(
            tag,
            parent=self._current,
            kind=(tag, attributes.get("class")),
            is_furniture=_is_boilerplate(tag, attributes),
            is_unseen=self._current.is_unseen
            or tag in NON_CONTENT_TAGS
            or _is_hidden(attributes),
            is_article=tag in ("article", "main")
            or attributes.get("role") in ("article", "main"),
            start=len(self.lines),
        )
        self._open_tags[tag] += 1
        self._current.parent.children.append(self._current)
        self.elements.append(self._current)

    def _close_element(self) -> str:
        self._end_line()
        closed, self._current = self._current, self._current.parent
        closed.stop = len(self.lines)
        self._open_tags[closed.tag] -= 1
        if not closed.is_unseen:
            # An unclosed inline element ends with its enclosing block.
            self._in_link, self._muted_depth = False, 0
        return closed.tag

    def _end_line(self) -> None:
        if self._current.is_unseen or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(Line(text, self._current, self._link_chars, self._tags))
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    filtered_names = " ".join(
        name for name in names if not name.startswith(MODIFIER_CLASS_PREFIXES)
    )
    return any(
        word.lower() in BOILERPLATE_KEYWORDS
        for word in _NAME_WORD_PATTERN.findall(filtered_names)
    )
