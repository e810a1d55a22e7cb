"""Test field extraction against handwritten detail pages and their expected values."""

from crawlshelf.operators import details
from crawlshelf.plans import extraction, records
from tests.support.tables import SITE, frame, page, rows_of, write_tables


def info(*entries):
    return f'<div id="info">{"".join(entries)}</div>'


def entry(label, value):
    return f'<span class="pl">{label}:</span> {value}'


DEEPLY_NESTED_HTML = "<div>" * 150 + "</div>" * 150
CASES = {
    info(DEEPLY_NESTED_HTML)
    + entry("出版社", "no<br>")
    + entry("作者", "no<br>"): {"author": "未知", "publisher": "未知"},
    f'<div id="mainpic">{DEEPLY_NESTED_HTML}</div><a class="nbg"><img src="no"></a>': {
        "cover_url": ""
    },
    f'<div class="rating_sum">{DEEPLY_NESTED_HTML}</div><span>77</span>': {
        "rating_people": 0
    },
    f'<div class="mod-hd">{DEEPLY_NESTED_HTML}</div><h2><a href="comments"><span>全部5条</span></a></h2>': {
        "comments_count": None
    },
    f'<div id="buyinfo-printed">{DEEPLY_NESTED_HTML}</div><li class="ebook"><span class="buy-info"><a href="no">¥1.00': {
        "ebook_price": None,
        "ebook_url": None,
    },
    "<h1><span></b>Title</span></h1>": {"title": "Title"},
    info("</td>", entry("出版社", "P<br>"), entry("ISBN", "1<br>")): {
        "publisher": "P",
        "isbn": "1",
    },
    "<p>nothing": {
        "title": "未知标题",
        "author": "未知",
        "translator": "",
        "publisher": "未知",
        "js_tags": [],
    },
    "<!-- <h1><span>old</span></h1> --><h1><span>\u3000A &amp; B\n</span></h1>": {
        "title": "A & B"
    },
    info(entry("作者", "<b>Ann Lee</b><br>")): {"author": "AnnLee"},
    info(entry("作者", "<a>Ann</a> / <a>Bo</a>"), entry("出版社", "<a>P</a><br>")): {
        "author": "Ann / Bo",
        "publisher": "P",
    },
    info(entry("丛书", "<span> S </span><br>"), entry("ISBN", "123")): {
        "series": "S",
        "isbn": "123",
    },
    info(entry("丛书", '<a href="s">S</a><br>'), entry("定价", "9"))
    + "<br>": {"series": "S", "price": ""},
    '<div class="rating_sum"><span>共 12 位</span></div>': {
        "rating_score": None,
        "rating_people": 12,
    },
    '<strong class="rating_num">9.1</strong><a class="rating_people"><span>1,234</span></a>': {
        "rating_score": None,
        "rating_people": 0,
    },
    "<script>criteria = '7:小说|8:set:文学|3:/subject/1/|x'</script>": {
        "js_tags": ["小说", "文学"]
    },
    '<div class="mod-hd"><h2><a href="comments/"><span>全部0条': {
        "comments_count": 0,
        "reviews_count": None,
    },
    '<div id="buyinfo-printed"><li class="ebook"><span class="buy-info"><a href="e">¥ 12': {
        "ebook_price": None,
        "ebook_url": "e",
    },
}


def test_extracts_expected_fields_from_detail_pages(spark):
    pages_df = frame(
        spark,
        [{"body": body, "html": body} for body in CASES],
        "body string, html string",
    )
    books = rows_of(details.extract(pages_df, details.ALL_FIELD_GROUPS))
    assert {
        book["body"]: {name: book[name] for name in CASES[book["body"]]}
        for book in books
    } == CASES


def test_optionally_preserves_spaces_in_names(spark, tmp_path):
    body = '<div id="info"><span class="pl">作者:</span> <a>\n Ann \n Lee </a></div>'
    input_dir = write_tables(tmp_path, crawl_pages=[page(1, SITE, "detail", body)])
    assert [
        extraction.extract_people(spark, input_dir, keep_spaces).first().author
        for keep_spaces in (False, True)
    ] == ["AnnLee", "Ann Lee"]


def test_unclosed_anchor_does_not_merge_authors(spark, tmp_path):
    body = '<div id="info"><span class="pl">作者:</span> <a href="1">Ann <a href="2">Bo</a> and others<br></div>'
    input_dir = write_tables(tmp_path, crawl_pages=[page(1, SITE, "detail", body)])
    assert extraction.extract_people(spark, input_dir).first().author == "Ann / Bo"


def test_pathological_pages_do_not_stall_extraction(spark, tmp_path):
    # Deliberately malformed HTML, designed to trigger quadratic regex matching.
    unterminated_entries = (
        '<span class="pl">出版社:</span> y <span class="pl">丛书:</span><a>' * 20_000
    )
    bodies = [
        f'<h1>{"<span>a&amp;" * 20_000}</h1><div id="info">{unterminated_entries}</div>',
        f'<div id="info">出版社:</span><b>{"<" * 200_000}<br></div><script>{"criteria " * 50_000}</script>',
    ]
    input_dir = write_tables(
        tmp_path,
        crawl_pages=[page(n, SITE, "detail", body) for n, body in enumerate(bodies)],
    )
    df = (
        records.detail_page_records(spark, input_dir)
        .orderBy("capture_id")
        .select("title", "publisher", "series")
    )
    assert [tuple(book) for book in df.collect()] == [
        ("a&", "未知", ""),
        ("未知标题", "<" * 200_000, ""),
    ]
