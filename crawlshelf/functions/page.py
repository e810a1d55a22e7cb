"""Parse an HTML page into a flat list of tags, recording the index at which each element ends.

Markup inside comments, scripts and styles is not parsed. An unclosed element ends with its parent, and unmatched end
tags are ignored. There is no limit on nesting depth or page size, and parsing time is linear in both.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator

from crawlshelf.functions.entities import decode_attribute, decode_text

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
    "source",
    "track",
    "wbr",
}

_TAG = re.compile(
    r"""(<(?:
        (script|style)(?![^\s/>]) (?:[^<]++|<(?!/\2))*+ [^>]*+>?
      | (/?[a-z][^\s/>]*+) (?:[^>=/]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)|/(?!>))*+ (/?>)?
      | !--.*?(?:-->|\Z) | [!?][^>]*+>?
    ))""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME = re.compile(r"<[^\s/>]*+", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""[\s/=]*+([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?""",
    re.ASCII,
)


class Page:
    """A page with tags addressed by index. `texts[n]` precedes tag n; element n contains the tags up to `stop(n)`."""

    def __init__(self, html: str):
        parts = _TAG.split(html)
        self.texts, self.tags = parts[::5], parts[1::5]
        self.named: dict[str, list[int]] = defaultdict(list)
        self.stops: dict[int, int] = {}
        self.closed: set[int] = set()
        open_tags, open_counts = [], defaultdict(int)
        for index, (raw_text_tag, name, terminator) in enumerate(
            zip(parts[2::5], parts[3::5], parts[4::5])
        ):
            if not (raw_text_tag or terminator):
                continue
            name = (raw_text_tag or name).lower()
            if name[0] != "/":
                self.named[name].append(index)
                if terminator == ">" and name not in VOID_TAGS:
                    open_tags.append((name, index))
                    open_counts[name] += 1
            elif open_counts[name := name[1:]]:
                popped_name = None
                while popped_name != name:
                    popped_name, start = open_tags.pop()
                    open_counts[popped_name] -= 1
                    self.stops[start] = index
                self.closed.add(start)
        self.stops.update((start, len(self.tags)) for _, start in open_tags)

    def stop(self, element: int) -> int:
        """Return the index of the tag that ends an element, or its own index if it cannot have content."""
        return self.stops.get(element, element)

    def attribute(self, element: int, name: str) -> str | None:
        tag = self.tags[element]
        match = _NAME.match(tag)
        while match := _ATTRIBUTE.match(tag, match.end()):
            if match[1].lower() == name:
                return decode_attribute(match[2] or match[3] or match[4] or "")
        return None

    def between(self, name: str, start: int, stop: int) -> list[int]:
        """Return the elements with the given tag name that open strictly between `start` and `stop`."""
        elements = self.named[name]
        return elements[bisect_left(elements, start + 1) : bisect_left(elements, stop)]

    def outermost(self, elements: Iterable[int]) -> Iterator[int]:
        previous_end = 0
        for element in elements:
            if element >= previous_end:
                previous_end = self.stop(element)
                yield element

    def text_between(self, start: int, stop: int) -> str:
        return "".join(map(decode_text, self.texts[start + 1 : stop + 1]))

    def first_own_text(self, element: int) -> int | None:
        """Return the index of the element's first direct child text node, if any."""
        index = element + 1
        while index <= self.stop(element):
            if self.texts[index]:
                return index
            index = self.stop(index) + 1
        return None

    def markup(self, element: int) -> str:
        """Return the element's original outer HTML, including its end tag if present."""
        indices = range(element + 1, self.stop(element) + 1)
        end_tag = self.tags[self.stop(element)] if element in self.closed else ""
        return (
            "".join(self.tags[index - 1] + self.texts[index] for index in indices)
            + end_tag
            or self.tags[element]
        )
