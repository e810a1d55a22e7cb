"""Locate a page's main article so that template removal preserves it, and detect boilerplate from the markup."""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate

from crawlshelf.llm.outline import HEADING_TAGS, Element, Outline, get_text_positions

# Tags, and keywords in class, id and role attributes, that indicate boilerplate.
BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "menu",
    "nav",
    "select",
    "svg",
    "template",
}
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar social sponsor sponsored subscribe widget""".split()
)
# IDs are often generated from headings, so an ID counts only if it consists entirely of boilerplate and filler words.
FILLER_WORDS = set(
    "area bar bottom box container left list main page right section site top wrapper".split()
)
ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Forms and elements with these keywords may wrap an entire page, so article detection only down-weights their text.
WRAPPER_WORDS = {"sidebar", "widget"}
WRAPPED_WEIGHT = 0.1


@dataclass(frozen=True)
class Article:
    span: range
    """The positions of the article's text fragments."""
    holders: set[Element]
    """The article's elements and their ancestors. These are never removed."""
    is_declared: bool
    headline: range = range(0)
    """The positions of the article's heading, if it is outside the article."""

    def is_beside(self, element: Element) -> bool:
        """Check whether an element overlaps neither the article nor its headline."""
        spans = filter(None, (self.span, self.headline))
        return all(
            element.stop <= span.start or span.stop <= element.start for span in spans
        )


def find_article(
    page: Outline, boilerplate: list[Element], recurring_positions: set[int]
) -> Article:
    """Locate the article: try <article>, then <main>, then the layout slot with the most non-recurring text."""
    landmark_ancestors = _with_ancestors(page.named("h1", "main"))
    penalized = [
        elem
        for elem in boilerplate
        if _is_never_content(elem) or elem not in landmark_ancestors
    ]
    weights = [float(size) for size in page.sizes]
    for pos in get_text_positions(penalized):
        weights[pos] *= WRAPPED_WEIGHT
    for pos in get_text_positions(
        [elem for elem in penalized if not _is_possible_wrapper(elem)]
    ) | get_text_positions(page.named("a")):
        weights[pos] = 0
    prefix_sums = [0, *accumulate(weights)]

    def sum_weights(elements: Iterable[Element]) -> float:
        return sum(
            prefix_sums[elem.stop] - prefix_sums[elem.start] for elem in elements
        )

    main = max(([elem] for elem in page.named("main")), key=sum_weights, default=[])
    headings = [elem for elem in page.named("h1") if not main or main[0].holds(elem)]
    articles_by_slot = defaultdict(list)
    for elem in page.named("article"):
        articles_by_slot[elem in landmark_ancestors, elem.slot].append(elem)
    articles = max(
        articles_by_slot.values(),
        key=lambda group: (group[0] in landmark_ancestors, sum_weights(group)),
        default=[],
    )
    if articles and (
        articles[0] in landmark_ancestors
        or not _is_teaser(page, articles, main or headings[:1], weights)
    ):
        external_headings = (
            [] if articles[0] in landmark_ancestors or not main else headings
        )
        return _build_declared_article(
            articles,
            (
                range(external_headings[0].start, external_headings[0].stop)
                if external_headings
                else range(0)
            ),
        )
    if sum_weights(main):
        return _build_declared_article(main, range(0))
    return _infer_article(
        page,
        boilerplate,
        [
            0 if pos in recurring_positions else weight
            for pos, weight in enumerate(weights)
        ],
    )


def find_marked_boilerplate(page: Outline) -> list[Element]:
    """Find elements marked as boilerplate by tag, class or ID, excluding article headers and syntax highlighting."""
    code_positions = get_text_positions(page.named("code", "pre"))
    content_positions = get_text_positions(page.named("article", "main"))

    def is_boilerplate(element: Element) -> bool:
        if _is_never_content(element) or element.name == "form":
            return True
        words = element.hints.classes | (
            {"header"} if element.name == "header" else set()
        )
        if (
            element.name not in HEADING_TAGS
            and element.hints.id <= BOILERPLATE_WORDS | FILLER_WORDS | {"header"}
        ):
            words = words | element.hints.id
        if element.name in ("html", "body", "main", "h1") or (
            element.name == "span" and element.start in code_positions
        ):
            return False
        is_site_header = (
            "header" in words
            and element.start not in content_positions
            and not words & ARTICLE_WORDS
        )
        return is_site_header or bool(words & BOILERPLATE_WORDS)

    candidate_tags = BOILERPLATE_TAGS | {"form", "header"}
    return [
        elem
        for elem in page.elements
        if (elem.name in candidate_tags or any(elem.hints)) and is_boilerplate(elem)
    ]


def find_menus(page: Outline) -> list[Element]:
    """Find blocks that contain multiple links and no words outside those links."""
    links = page.named("a")
    if len(links) < 2:
        return []
    link_positions = get_text_positions(links)
    link_starts = {link.start for link in links}
    non_link_texts = (
        "" if pos in link_positions else text or ""
        for pos, text in enumerate(page.pieces)
    )
    text_prefix_sums = [
        0,
        *accumulate(any(map(str.isalnum, text)) for text in non_link_texts),
    ]
    link_prefix_sums = [
        0,
        *accumulate(pos in link_starts for pos in range(len(page.pieces))),
    ]
    candidates = (
        block
        for block in page.blocks
        if block.name not in HEADING_TAGS
        and text_prefix_sums[block.stop] == text_prefix_sums[block.start]
    )
    return [
        block
        for block in candidates
        if link_prefix_sums[block.stop] - link_prefix_sums[block.start] > 1
    ]


def _is_teaser(
    page: Outline,
    articles: list[Element],
    landmarks: list[Element],
    weights: list[float],
) -> bool:
    """Check whether articles without a headline are teasers.

    Teasers have no text weight, or less than the rest of <main> or of the headline's container.
    """
    article_positions = get_text_positions(articles)
    if landmarks and landmarks[0].name == "h1":
        container_positions = {
            pos
            for pos, container in enumerate(page.boxes)
            if container is landmarks[0].box
        } - get_text_positions(landmarks)
    else:
        container_positions = get_text_positions(landmarks) - get_text_positions(
            page.named("h1")
        )
    article_weight = sum(weights[pos] for pos in article_positions)
    return article_weight < sum(
        weights[pos] for pos in container_positions - article_positions
    ) or (not article_weight and any(weights))


def _build_declared_article(elements: list[Element], headline: range) -> Article:
    return Article(
        range(elements[0].start, elements[-1].stop),
        _with_ancestors(elements),
        True,
        headline,
    )


def _infer_article(
    page: Outline, boilerplate: list[Element], weights: list[float]
) -> Article:
    positions_by_slot = defaultdict(list)
    for pos in filter(weights.__getitem__, range(len(weights))):
        positions_by_slot[page.boxes[pos].slot].append(pos)
    if not (
        positions := max(
            positions_by_slot.values(),
            key=lambda group: sum(map(weights.__getitem__, group)),
            default=[],
        )
    ):
        return Article(range(0), set(), False)
    containers = _with_ancestors(page.boxes[pos] for pos in positions)
    boilerplate_positions = get_text_positions(
        [elem for elem in boilerplate if elem not in containers]
    )
    heading_starts = [
        elem.start
        for elem in page.named("h1")
        if elem.start <= positions[0] and elem.start not in boilerplate_positions
    ]
    return Article(
        range(max(heading_starts, default=positions[0]), positions[-1] + 1),
        containers,
        False,
    )


def _is_never_content(element: Element) -> bool:
    return element.name in BOILERPLATE_TAGS or element.hints.hidden


def _is_possible_wrapper(element: Element) -> bool:
    words = (element.hints.classes | element.hints.id) & BOILERPLATE_WORDS
    return (
        not _is_never_content(element)
        and (element.name == "form" or bool(words))
        and words <= WRAPPER_WORDS
    )


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for elem in elements:
        while elem and elem not in visited:
            visited.add(elem)
            elem = elem.parent
    return visited
