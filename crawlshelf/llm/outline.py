"""Parse a web page into an outline: text nodes in document order, subtree hashes and hints from HTML attributes.

Malformed HTML is handled roughly as in browsers. Unclosed elements are closed with their parent or implicitly by a
sibling, and unmatched end tags are ignored. There is no limit on nesting depth or page size.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

from crawlshelf.functions.entities import decode_text

# Tag names grouped by their role in the HTML standard.
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead
    tr ul""".split()
)
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr"},
}
# Block elements used for page layout rather than text structure.
LAYOUT_TAGS = set(
    "article aside body center dialog div footer form header html main menu nav section table".split()
)
CONTAINER_TAGS = {"dl", "menu", "ol", "table", "ul"}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
    | <(iframe|noscript|script|style|textarea|title)(?=[\s/>])(?!/>){_ATTRIBUTES}(?<![\s"']/)
      .*?(?:</\1\s*+>|\Z)
    | <(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    | (<?[^<]++|<)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HINT_ATTRIBUTE = re.compile("class|id|role|style", re.IGNORECASE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# CSS classes that describe an element's topic or state rather than its role.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![\w-])(?:(?:category|has|no|tag|with)-[\w-]++|\w++-(?:closed|enabled|open)\b)"
)


class Hints(NamedTuple):
    """An element's class and role tokens, its id tokens, and whether it is hidden."""

    classes: frozenset[str] = frozenset()
    id: frozenset[str] = frozenset()
    hidden: bool = False


_NO_HINTS = Hints()


@dataclass(slots=True, eq=False)
class Element:
    name: str
    hints: Hints
    parent: Element | None
    start: int
    """Start index of this element in `Outline.pieces`; `stop` is the exclusive end index."""
    stop: int = 0
    box: Element | None = None
    """The nearest enclosing layout element (see LAYOUT_TAGS), which may be this element itself."""
    slot: int = 0
    """For a layout element, a hash of its path in the page layout, independent of its content."""
    content: list[str] = field(default_factory=list)
    digest: int = 0
    """Content hash of the tag names and text in this subtree, ignoring attributes."""
    shapes: set[int] = field(default_factory=set)
    skeleton: int = 0
    """Structural hash of the tag name, classes and distinct structural hashes of nested blocks and links."""

    def holds(self, other: Element) -> bool:
        return self.start <= other.start and other.stop <= self.stop


class Outline:
    """A parsed HTML page.

    `pieces` lists the decoded text nodes, with None at block boundaries. `sizes` and `boxes` give each node's length
    and enclosing layout element. `elements` lists the elements that contain text, in post-order.
    """

    def __init__(self, markup: str):
        self.pieces: list[str | None] = []
        self.boxes: list[Element | None] = []
        self.elements: list[Element] = []
        self._open = [Element("", _NO_HINTS, None, 0)]
        self._open[0].box = self._open[0]
        self._depths: dict[str, list[int]] = {}
        for _, slash, name, attributes, text in _TOKEN.findall(markup):
            if text:
                self._add_text(decode_text(text))
            elif name:
                self._add_tag(name.lower(), attributes, bool(slash))
        self._close_from(1)
        self.digest = _digest(self._open[0].content)
        self.blocks = [
            element for element in self.elements if element.name in BLOCK_TAGS
        ]
        self.sizes = [len(piece.strip()) if piece else 0 for piece in self.pieces]

    def named(self, *names: str) -> list[Element]:
        return (
            [element for element in self.elements if element.name in names]
            if self._depths.keys() & names
            else []
        )

    def size_of(self, positions: Iterable[int]) -> int:
        return sum(map(self.sizes.__getitem__, positions))

    def _add_text(self, text: str) -> None:
        self.pieces.append(text)
        self.boxes.append(self._open[-1].box)
        if words := text.split():
            self._open[-1].content.append(" ".join(words))

    def _add_tag(self, name: str, attributes: str, is_end: bool) -> None:
        if is_end:
            self._close_from(self._depth_of(name))
        elif name in IMPLICITLY_CLOSED_BY and (
            sibling_depth := self._open_sibling(name)
        ):
            self._close_from(sibling_depth)
        elif name in BLOCK_TAGS and name != "br":
            self._close_from(self._depth_of("p"))
        elif name == "a":
            self._close_from(self._depth_of("a"))
        if name in BLOCK_TAGS:
            self.pieces.append(None)
            self.boxes.append(None)
        if (
            not is_end
            and name not in VOID_TAGS
            and (name in BLOCK_TAGS or name == "a" or not attributes.endswith("/"))
        ):
            self._begin(
                name,
                (
                    _parse_hints(attributes)
                    if _HINT_ATTRIBUTE.search(attributes)
                    else _NO_HINTS
                ),
            )

    def _begin(self, name: str, hints: Hints) -> None:
        parent = self._open[-1]
        element = Element(name, hints, parent, len(self.pieces), box=parent.box)
        if name in LAYOUT_TAGS:
            element.box, element.slot = element, _digest(
                [str(parent.box.slot), name, *sorted(hints.classes)]
            )
        self._depths.setdefault(name, []).append(len(self._open))
        self._open.append(element)

    def _depth_of(self, name: str) -> int:
        """Return the depth of the innermost open element with this tag name, or 0 if there is none."""
        return depths[-1] if (depths := self._depths.get(name)) else 0

    def _open_sibling(self, name: str) -> int:
        """Return the depth of the open list item, row or cell that this tag implicitly closes, or 0 if none."""
        depth = max(map(self._depth_of, IMPLICITLY_CLOSED_BY[name]))
        return (
            depth if depth and depth > max(map(self._depth_of, CONTAINER_TAGS)) else 0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            element = self._open.pop()
            self._depths[element.name].pop()
            if element.content:
                self._end(element)

    def _end(self, element: Element) -> None:
        element.stop, element.digest = len(self.pieces), _digest(
            [element.name, *element.content]
        )
        element.parent.content.append(f"<{element.digest}>")
        if element.name in BLOCK_TAGS or element.name == "a":
            element.skeleton = _digest(
                [element.name, *sorted(element.hints.classes), str(sum(element.shapes))]
            )
            element.parent.shapes.add(element.skeleton)
        else:
            element.parent.shapes |= element.shapes
        self.elements.append(element)


def get_text_positions(elements: list[Element]) -> set[int]:
    """Return the indices in `Outline.pieces` covered by any of `elements`, which must be in post-order."""
    positions, start = set(), None
    for element in reversed(elements):
        if start is None or element.stop <= start:
            positions.update(range(start := element.start, element.stop))
    return positions


def _parse_hints(attributes: str) -> Hints:
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    classes = _DESCRIPTIVE_CLASS.sub(
        "", f"{attrs.get('class', '')} {attrs.get('role', '')}"
    )
    token_sets = (
        frozenset(map(str.lower, _NAME_PART.findall(names)))
        for names in (classes, attrs.get("id", ""))
    )
    return Hints(
        *token_sets,
        "hidden" in attrs
        or "display:none" in attrs.get("style", "").lower().replace(" ", ""),
    )


def _digest(parts: list[str]) -> int:
    return xxhash.xxh3_64_intdigest("\n".join(parts).encode()) >> 1
