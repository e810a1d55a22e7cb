"""A simple, unoptimised DOM used as a reference for testing the HTML parsing functions."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

VOID_ELEMENTS = {"br", "img", "hr", "input", "meta", "link"}


@dataclass(eq=False)
class Node:
    """A DOM element, or a text node if `text` is set. `start` and `end` are offsets into the source HTML."""

    parent: "Node | None"
    start: int
    tag: str = ""
    attributes: dict[str, str] = field(default_factory=dict)
    text: str | None = None
    end: int | None = None

    def ancestors(self) -> Iterator["Node"]:
        node = self
        while node := node.parent:
            yield node

    def fits(self, selector: str) -> bool:
        tag, operator, name, value = re.fullmatch(
            r"(\w+)(?:([.#]|\[(\w+)\*=)([\w-]+)\]?)?", selector
        ).groups()
        if self.tag != tag or not operator:
            return self.tag == tag
        if operator == "#":
            return self.attributes.get("id") == value
        return value in (
            self.attributes.get("class", "").split()
            if operator == "."
            else self.attributes.get(name, "")
        )

    def matches(self, selector: str) -> bool:
        *outer, last = selector.split()
        ancestors = self.ancestors()
        return self.fits(last) and all(
            any(node.fits(step) for node in ancestors) for step in reversed(outer)
        )


class Document(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.html = html
        self.nodes = []
        self._open = [Node(None, 0)]
        self._line_starts = [0, *(match.end() for match in re.finditer("\n", html))]
        self.feed(re.sub(r"<[a-zA-Z/][^>]*\Z", "", html))
        self.close()

    def _add(self, **properties) -> Node:
        line, column = self.getpos()
        self.nodes.append(
            Node(
                self._open[-1],
                self._line_starts[line - 1] + column,
                end=len(self.html),
                **properties,
            )
        )
        return self.nodes[-1]

    def handle_startendtag(self, tag, attrs):
        self._add(
            tag=tag, attributes={name: value or "" for name, value in reversed(attrs)}
        )

    def handle_starttag(self, tag, attrs):
        self.handle_startendtag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self._open.append(self.nodes[-1])

    def handle_endtag(self, tag):
        offset = self._add().start
        if any(node.tag == tag for node in self._open):
            while (closed_node := self._open.pop()).tag != tag:
                closed_node.end = offset
            closed_node.end = self.html.index(">", offset) + 1

    def handle_data(self, data):
        self._add(text=data)

    def select(self, selector: str) -> list[Node]:
        return [node for node in self.nodes if node.matches(selector)]

    def attributes(self, selector: str, name: str) -> list[str]:
        return [
            node.attributes[name]
            for node in self.select(selector)
            if name in node.attributes
        ]

    def own_text(self, selector: str) -> str | None:
        return next(
            (
                node.text
                for node in self.nodes
                if node.text and node.parent.matches(selector)
            ),
            None,
        )

    def between(self, start: int, end: int) -> list[Node]:
        return [node for node in self.nodes if start <= node.start < end]

    def text_between(self, start: int, end: int) -> str:
        return "".join(
            node.text
            for node in self.between(start, end)
            if node.text and node.parent.tag not in ("script", "style")
        )

    def markup(self, node: Node) -> str:
        return self.html[node.start : node.end]
