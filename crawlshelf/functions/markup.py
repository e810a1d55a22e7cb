"""Extract data from HTML with CSS selectors. Each page is tokenized once, regardless of the number of selections.

A selector is a descendant chain of simple selectors like `a`, `div#info`, `span.next` or `a[href*=comments]`. The UDF
returns only the selected fragments; all further processing is done with column expressions.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column

from crawlshelf.functions.columns import apply_text_udf
from crawlshelf.functions.entities import decode_text
from crawlshelf.functions.page import Page

_SIMPLE_SELECTOR = re.compile(
    r"([a-z][a-z0-9]*)(?:(\.|#|\[([\w-]+)\*=)([\w/-]+)(?(3)\]))?"
)


class Selection(NamedTuple):
    result_type: str
    read: Callable[[Page], object]


class _SimpleSelector(NamedTuple):
    tag: str
    test: str | None
    attribute: str | None
    wanted: str | None

    def fits(self, page: Page, element: int) -> bool:
        if not self.test:
            return True
        if self.wanted not in page.tags[element] and "&" not in page.tags[element]:
            return False
        if self.test == "#":
            return page.attribute(element, "id") == self.wanted
        value = page.attribute(element, self.attribute or "class") or ""
        return self.wanted in (value if self.attribute else value.split())


def select(html: Column, **selections: Selection) -> Column:
    """Return a struct with one field per selection. Null HTML is treated as an empty page."""

    def extract(text: str | None) -> tuple:
        page = Page(text or "")
        return tuple(selection.read(page) for selection in selections.values())

    fields = ", ".join(
        f"{name}: {selection.result_type}" for name, selection in selections.items()
    )
    return apply_text_udf(extract, html, f"struct<{fields}>")


def elements(selector: str) -> Selection:
    """Select the outer HTML of the outermost matching elements."""
    steps = _parse_selector(selector)
    return Selection(
        "array<string>",
        lambda page: list(map(page.markup, page.outermost(_find_matches(page, steps)))),
    )


def attributes(selector: str, name: str) -> Selection:
    """Select the decoded value of an attribute from every matching element that has it."""
    steps = _parse_selector(selector)

    def extract(page: Page) -> list[str]:
        return [
            value
            for element in _find_matches(page, steps)
            if (value := page.attribute(element, name)) is not None
        ]

    return Selection("array<string>", extract)


def own_text(selector: str) -> Selection:
    """Select and decode the first text node that is a direct child of a matching element, or null if there is none."""
    steps = _parse_selector(selector)

    def extract(page: Page) -> str | None:
        text_index = min(
            filter(None, map(page.first_own_text, _find_matches(page, steps))),
            default=None,
        )
        return text_index and decode_text(page.texts[text_index])

    return Selection("string", extract)


def labelled_lines(block_selector: str, label_selector: str) -> Selection:
    """Select the text of each label in a block, plus the `text` and `links` up to the next `<br>` or label."""
    block_steps, (label_step,) = _parse_selector(block_selector), _parse_selector(
        label_selector
    )

    def extract(page: Page) -> list[tuple[str, str, list[str]]]:
        lines = []
        for block in page.outermost(_find_matches(page, block_steps)):
            labels = _find_in_range(page, label_step, block, page.stop(block))
            for label_start, limit in zip(labels, [*labels[1:], page.stop(block)]):
                label_end = min(page.stop(label_start), limit)
                line_end = min([*page.between("br", label_end, limit), limit])
                links = page.between("a", label_end, line_end)
                # As in browsers, a new link implicitly closes the previous one, so links never nest.
                link_ends = map(min, map(page.stop, links), [*links[1:], line_end])
                texts = page.text_between(label_start, label_end), page.text_between(
                    label_end, line_end
                )
                lines.append((*texts, list(map(page.text_between, links, link_ends))))
        return lines

    return Selection(
        "array<struct<label: string, text: string, links: array<string>>>", extract
    )


def ids_and_classes(tags: Iterable[str]) -> Selection:
    """Select the distinct ids and classes used on the given tags, formatted like 'div#info' and 'table.tagCol'."""

    def extract(page: Page) -> list[str]:
        return sorted(
            {
                f"{tag}{prefix}{value}"
                for tag in tags
                for element in page.named[tag]
                for prefix, attribute in (("#", "id"), (".", "class"))
                for value in (page.attribute(element, attribute) or "").split()
            }
        )

    return Selection("array<string>", extract)


def _parse_selector(selector: str) -> list[_SimpleSelector]:
    parsed = [_SIMPLE_SELECTOR.fullmatch(step) for step in selector.split()]
    if not parsed or not all(parsed):
        raise ValueError(
            f"unsupported selector {selector!r}: use tag, tag.class, tag#id or tag[attribute*=text]"
        )
    return [_SimpleSelector(*step.groups()) for step in parsed]


def _find_in_range(
    page: Page, step: _SimpleSelector, start: int, stop: int
) -> list[int]:
    return [
        element
        for element in page.between(step.tag, start, stop)
        if step.fits(page, element)
    ]


def _find_matches(page: Page, steps: Sequence[_SimpleSelector]) -> list[int]:
    matches = _find_in_range(page, steps[0], -1, len(page.tags))
    for step in steps[1:]:
        matches = [
            element
            for ancestor in page.outermost(matches)
            for element in _find_in_range(page, step, ancestor, page.stop(ancestor))
        ]
    return matches
