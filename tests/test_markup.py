import html
import random
from html.entities import html5

import pytest

from crawlshelf.functions import markup
from crawlshelf.functions.entities import decode_attribute, decode_text
from tests.support.dom import Document
from tests.support.tables import evaluate


def hrefs(spark, selector, pages):
    return evaluate(
        spark,
        lambda page: markup.select(page, it=markup.attributes(selector, "href"))["it"],
        pages,
    )


def texts(spark, selector, pages):
    return evaluate(
        spark,
        lambda page: markup.select(page, it=markup.own_text(selector))["it"],
        pages,
    )


def random_malformed_page(rng: random.Random) -> str:
    """Generate a page with unclosed elements, stray end tags, deep nesting, misleading markup and mixed quoting."""
    children = {
        "ul": ["li"],
        "span": ["span", "a", "b"],
        "a": ["span", "b"],
        "b": ["span", "a"],
    }
    noise_fragments = [
        "<!-- <div class=x><a href=no>no -->",
        "<script>'</div><span class=x>no'</script>",
        "<br>",
        "<img src=/>",
        "<x/>",
        *(f"</{tag}>" for tag in ("li", "td", "b", "p", "span", "div", "h2")),
        f"{'<div>' * 120}<a href=deep>deep</a>{'</div>' * 120}",
    ]
    class_attrs = [
        "",
        "",
        ' class="x"',
        " class='w x'",
        " CLASS=x",
        ' class="xx" data-class="x"',
        ' title="class=x >" class="X"',
    ]

    def build_element(tag: str, depth: int, ancestors: tuple[str, ...]) -> str:
        # Leave an element unclosed only if no ancestor's end tag could be mistaken for its own.
        is_closed = tag in ancestors or rng.random() < 0.7
        parts = []
        for _ in range(rng.randrange(4) if depth else 1):
            if depth and rng.random() < 0.7:
                child = rng.choice(
                    children.get(tag, ["div", "div", "h2", "ul", "span", "a"])
                )
                parts.append(build_element(child, depth - 1, (*ancestors, tag)))
            else:
                parts.append(
                    rng.choice(
                        [f"t{rng.randrange(99)} &amp; u", rng.choice(noise_fragments)]
                    )
                )
        name = rng.choice([tag, tag, tag.upper()])
        end_tag = f"</{name} >" if is_closed else ""
        return f"<{name}{rng.choice(class_attrs)} href='{rng.randrange(999)}'>{''.join(parts)}{end_tag}"

    trailing_html = "<h2><span>outside</span><a href=outside>outside</a></h2>"
    return "".join(
        f"<section>{build_element('div', 4, ())}</section>{trailing_html}"
        for _ in range(2)
    )


@pytest.fixture(scope="module")
def sloppy_pages():
    rng = random.Random(0)
    return [random_malformed_page(rng) for _ in range(2000)]


@pytest.mark.parametrize(
    "selector",
    [
        "a",
        "div.x a",
        "div.x h2 a",
        "span.x a",
        "li.x a",
        "ul.x li a",
        "div.x div",
        "a[href*=7]",
    ],
)
def test_attributes_match_reference_dom(spark, sloppy_pages, selector):
    expected_hrefs = [
        Document(page).attributes(selector, "href") for page in sloppy_pages
    ]
    assert any(expected_hrefs)
    for page, actual, expected in zip(
        sloppy_pages, hrefs(spark, selector, sloppy_pages), expected_hrefs
    ):
        assert actual == expected, page


@pytest.mark.parametrize(
    "selector", ["span.x", "h2 span", "div.x span", "li.x a", "div.x"]
)
def test_own_text_matches_reference_dom(spark, sloppy_pages, selector):
    expected_texts = [Document(page).own_text(selector) for page in sloppy_pages]
    assert any(expected_texts)
    for page, actual, expected in zip(
        sloppy_pages, texts(spark, selector, sloppy_pages), expected_texts
    ):
        assert actual == expected, page


def test_many_unclosed_cells_and_paragraphs_do_not_extend_selector_scope(spark):
    page = f"<div class=x>{'<p>a' * 500}<table>{'<tr><td><a href=in>' * 500}</table></div><table><td><a href=out>"
    assert hrefs(spark, "div.x table td a", [page]) == [["in"] * 500]


def test_stray_inline_end_tags_do_not_close_block_element(spark):
    assert hrefs(
        spark, "div.x a", ["<div class=x></p></span></br><a href=in></div><a href=out>"]
    ) == [["in"]]


def test_deep_nesting_preserves_content(spark):
    page = f"<div class=x>{'<div>' * 5000}<a href=deep>{'</div>' * 5000}<a href=after></div><a href=outside>"
    assert hrefs(spark, "div.x a", [page]) == [["deep", "after"]]


def test_large_pathological_pages_are_fully_parsed(spark):
    # Deliberately malformed HTML, designed to trigger deep recursion or quadratic regex matching.
    fillers = [
        "<b>x</b>",
        "<",
        "<a ",
        "<!-- - -->",
        "<i a=b c='>'>",
        "</i>",
        "&",
        "<div class=xx>",
        "<div =/",
    ]
    pages = [
        f"{filler * 200_000}><div class=x>{filler * 200_000}><a href=last></div>"
        for filler in fillers
    ]
    assert hrefs(spark, "div.x a", pages) == [["last"]] * len(pages)


def test_truncated_page_returns_text_parsed_so_far(spark):
    pages = [
        "<h1><span>Tit",
        '<h1><span class="a',
        "<h1><span><!-- a",
        "<h1><span>a < b</sp",
        None,
        "",
    ]
    assert texts(spark, "h1 span", pages) == ["Tit", None, None, "a < b", None, None]


def test_entity_decoding_matches_standard_library():
    numeric_refs = [
        f"&#{code};"
        for code in (0, 39, 128, 150, 160, 0xD800, 0xFEFF, 0x1F600, 0x110000, 10**30)
    ]
    samples = [
        *(f"a&{name} b" for name in html5),
        *numeric_refs,
        "&#x4e66;&#X00000004E66 ",
        "&amp;lt;",
        "&zzz; & &#; &#x;",
        "",
    ]
    assert (
        list(map(decode_text, samples))
        == list(map(decode_attribute, samples))
        == list(map(html.unescape, samples))
    )


def test_decodes_numeric_references_of_any_length():
    assert (
        decode_text(f"&#{'9' * 5000};&#{'0' * 5000}65;") == "\N{REPLACEMENT CHARACTER}A"
    )


def test_preserves_query_parameters_that_look_like_entities(spark):
    assert hrefs(spark, "a", ["<a href='?a=1&copy=2&region=3&amp;x'>"]) == [
        ["?a=1&copy=2&region=3&x"]
    ]


def test_unsupported_selector_raises():
    with pytest.raises(ValueError, match="unsupported selector"):
        markup.elements("div > a")
