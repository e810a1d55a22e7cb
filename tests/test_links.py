"""Test link extraction against handwritten index and list pages and their expected links."""

from crawlshelf.operators import links, rules
from crawlshelf.schemas import SCHEMAS
from tests.support.tables import SITE, frame, page

DEEPLY_NESTED_HTML = "<div>" * 150 + "</div>" * 150
BOOK_LINK_HTML = '<h2><a href="/subject/1/">a</a></h2>'
ADVERT_HTML = '<div class="ad"><h2><a href="/ad">x</a></h2></div>'
CASES = [
    (
        "list",
        f'<div class="info">{BOOK_LINK_HTML}{DEEPLY_NESTED_HTML}</div>{ADVERT_HTML}',
        ["/subject/1/"],
    ),
    (
        "index",
        f'<table class="tagCol"><td>{DEEPLY_NESTED_HTML}</td></table><table><td><a href="/ad">',
        [],
    ),
    (
        "list",
        f'<div class="info"></li>{BOOK_LINK_HTML}</div><span class="next"><a href="?p=2">',
        ["/subject/1/", "/x?p=2"],
    ),
    (
        "list",
        f'<div class="info">{BOOK_LINK_HTML}</div><span class="next"></b><a href="?p=2">',
        ["/subject/1/", "/x?p=2"],
    ),
    (
        "list",
        f'<span><div class="info">{BOOK_LINK_HTML}</span>{ADVERT_HTML}',
        ["/subject/1/"],
    ),
    (
        "list",
        f'<div class="info"><h2><a href="HTTP://X.example/subject/2/"></a></h2>{BOOK_LINK_HTML}</div>',
        ["/subject/1/"],
    ),
]


def test_extracts_expected_links_from_index_and_list_pages(spark):
    pages = [
        page(capture_id, f"{SITE}/x", kind, body)
        for capture_id, (kind, body, _) in enumerate(CASES)
    ]
    rows = sorted(
        links.find_links(frame(spark, pages, SCHEMAS["crawl_pages"])).collect()
    )
    assert [[link.url.removeprefix(SITE) for link in row.links] for row in rows] == [
        case[2] for case in CASES
    ]


def test_rule_links_resolve_only_against_lowercase_scheme(spark):
    pages_df = frame(
        spark,
        [{"url": url, "html": "href=b"} for url in ("HTTP://a/", "http://a/")],
        SCHEMAS["pages"],
    )
    rules_df = frame(
        spark,
        [{"rule_id": 1, "field_name": "any", "tier": 1, "regex": "=(.)"}],
        SCHEMAS["extract_rules"],
    )
    edges_df = rules.extract_links(pages_df, rules_df).rows.orderBy("url")
    assert [row.target for row in edges_df.collect()] == [None, "http://a/b"]
