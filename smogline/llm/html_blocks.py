"""Parse possibly malformed HTML into text blocks attached to their block-level elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Standard HTML tags, grouped by how they affect text flow.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LAYOUT_TAGS = {
    "article",
    "aside",
    "center",
    "dialog",
    "div",
    "footer",
    "form",
    "header",
    "main",
    "menu",
    "nav",
    "td",
}
_TEXT_STRUCTURE_TAGS = {
    "address",
    "blockquote",
    "caption",
    "dd",
    "details",
    "dl",
    "dt",
    "fieldset",
    "figcaption",
    "figure",
    "hgroup",
    "legend",
    "li",
    "ol",
    "p",
    "pre",
    "section",
    "summary",
    "table",
    "th",
    "tr",
    "ul",
}
_BLOCK_LEVEL_TAGS = HEADING_TAGS | LAYOUT_TAGS | _TEXT_STRUCTURE_TAGS
_BREAK_TAGS = {"br", "hr"}
_RAW_TEXT_TAG_PATTERN = "script|style|title|textarea|noscript|iframe|noembed|noframes"
_NON_PROSE_TAGS = {
    "audio",
    "button",
    "canvas",
    "datalist",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
_VOID_TAGS = {
    "area",
    "base",
    "col",
    "embed",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}

# Maps a start tag to the open tags it implicitly closes and the ancestor tags that bound the search.
_IMPLICIT_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# As in browsers, elements that are nested deeper than this become siblings. Their text is kept.
_MAX_DEPTH = 256

_ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP_PATTERN = re.compile(
    rf"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | ({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTE_LIST_PATTERN})>?
        | [!?/][^>]*+>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


def unescape(text: str) -> str:
    """Decode HTML character references, including those that exceed Python's integer conversion digit limit."""
    return (
        html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )


def parse_attributes(source: str) -> dict[str, str]:
    """Parse a start tag's attributes into a dict keyed by lowercase name. Duplicate names keep their first value."""
    return {
        name.lower(): "".join(values)
        for name, *values in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


@dataclass(eq=False, slots=True)
class Element:
    """A block-level HTML element.

    `names` joins its class, id and role. `size` is its subtree's text length, and `holds` is its descendants' tags.
    """

    tag: str
    names: str = ""
    parent: "Element | None" = None
    has_class: bool = False
    closed: bool = False
    size: int = 0
    holds: set[str] = field(default_factory=set)


@dataclass(slots=True)
class Block:
    """A run of text between block-level tags or line breaks. `linked` is the number of characters inside links."""

    text: str
    linked: int
    element: Element


class Page:
    """A parsed page, with `elements` in pre-order and `blocks` in document order. Parsing takes linear time."""

    def __init__(self, source: str):
        self.elements = [Element("body")]
        self.blocks: list[Block] = []
        self._open = self.elements[:]
        self._pending: list[str] = []
        self._linked = 0
        self._in_link = False
        # The tag of the hidden element being skipped, if any, and counts of the tags open inside it.
        self._hidden, self._open_in_hidden = "", Counter()

        parts = _MARKUP_PATTERN.split(source)
        for text, slash, tag, raw_attrs in zip(
            parts[::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._add_text(text)
            if tag:
                (self._end if slash else self._start)(tag.lower(), raw_attrs)
        self._add_text(parts[-1])
        self._end_block()
        for element in reversed(self.elements[1:]):
            element.parent.size += element.size
            element.parent.holds.update(element.holds, [element.tag])

    def _add_text(self, text: str) -> None:
        if not self._hidden:
            self._pending.append(text := unescape(text))
            self._linked += self._in_link and len(text.strip())

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(
                    Block(text, min(self._linked, len(text)), self._open[-1])
                )
                self._open[-1].size += len(text)
            self._pending, self._linked = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag == self._hidden == "p":
            self._hidden = ""
        if self._hidden:
            self._open_in_hidden[tag] += 1
        elif tag in _BREAK_TAGS:
            self._end_block()
        elif tag == "a":
            self._in_link = "href" in raw_attrs.lower()
        elif tag not in _VOID_TAGS and tag not in ("html", "body"):
            attrs = parse_attributes(raw_attrs) if raw_attrs else {}
            if (
                tag in _NON_PROSE_TAGS
                or attrs
                and (
                    "hidden" in attrs
                    or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
                )
            ):
                self._hidden, self._open_in_hidden = (
                    "" if raw_attrs.endswith("/") else tag
                ), Counter([tag])
            elif tag in _BLOCK_LEVEL_TAGS:
                self._open_element(tag, attrs)

    def _open_element(self, tag: str, attrs: dict[str, str]) -> None:
        self._end_block()
        current_tag = self._open[-1].tag
        if (
            current_tag == "p"
            or current_tag in HEADING_TAGS
            and tag in HEADING_TAGS | {"p"}
            or len(self._open) > _MAX_DEPTH
        ):
            self._open.pop()
        if tag in _IMPLICIT_CLOSE_RULES:
            self._close(*_IMPLICIT_CLOSE_RULES[tag])
        names = " ".join(filter(None, map(attrs.get, ("class", "id", "role"))))
        self.elements.append(Element(tag, names, self._open[-1], "class" in attrs))
        self._open.append(self.elements[-1])

    def _end(self, tag: str, raw_attrs: str) -> None:
        if self._hidden and self._open_in_hidden[tag]:
            self._open_in_hidden[tag] -= 1
            if not self._open_in_hidden[self._hidden]:
                self._hidden = ""
        elif tag == "a":
            self._in_link = False
        elif tag in _BLOCK_LEVEL_TAGS or tag in _BREAK_TAGS:
            self._end_block()
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())

    def _close(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(self._open) - 1, 0, -1):
            element = self._open[depth]
            if element.tag in tags:
                element.closed, self._in_link, self._hidden = True, False, ""
                del self._open[depth:]
            if element.closed or element.tag in boundary_tags:
                return
