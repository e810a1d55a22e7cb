import html
import re
from collections import Counter

import pytest

from crawlshelf.llm.jobs import html_extraction
from crawlshelf.llm.templates import (
    RecurrenceThreshold,
    extract_main_texts,
    count_subtrees,
)
from tests.llm.corpus import with_conflicting_columns, frame, prose, stored, words

PAGES_SCHEMA = "page_id long, url string, html string"
LONG_TEXT = prose(0, 60)
SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    f"&#{'9' * 5000};": "\N{REPLACEMENT CHARACTER}",
    "plain &lt;text&gt; 1 < 2": "plain <text> 1 < 2",
    "<title>t</title><script>a='</p>'</script><STYLE>p{}</STYLE><!-- <p>c --><p>one\n  <b>t</b>wo": "one two",
    "<p title='a > b'>x&nbsp;&#233;&amp;amp;<br>y<p>z</b></i><ul><li>1<li>2</ul>": "x é&amp;\ny\nz\n1\n2",
    "<header>h</header><nav>n</nav><div class=cookieNotice>c</div><p>text</p><aside>s</aside><form>f</form>": "text",
    "<p>lead</p><article><header><h1>T</h1></header>a<span class='ad'>x</span>b</article>": "T\nab",
    "<main><p>text<div id='comments'><article>reply</article></div><p hidden>no</main>": "text",
    "<h1>Site</h1><main><h1>T</h1><article>text</article></main>": "T\ntext",
    "<div class=site-header>Site</div><div class=entry-header><h1>T</h1></div><p>text": "T\ntext",
    "<form><div class='has-sidebar'><h1>T</h1><p>the whole page</div></form>": "T\nthe whole page",
    "<div><a href=/>Home</a> | <a href=/a>About us</a></div><p>See <a href=/b>this</a> as well": "See this as well",
    "<article><pre>x = 1 <span class=hljs-comment># one</span></pre><p class=comment>no</article>": "x = 1 # one",
    "<article class='post comments-open'><h1>T</h1>text</article><div id=comments>a much longer reply</div>": "T\ntext",
    "<article class='post tag-social category-ads'>text</article><div id=comments>a much longer reply</div>": "text",
    f"<div class=has-sidebar><article>text</article></div><div id=comments>{LONG_TEXT}</div>": "text",
    f"<div class=content-sidebar><article>text</article></div><ol class=comments><article>{LONG_TEXT}</ol>": "text",
    f"<form><p>text</form><footer>{LONG_TEXT}</footer>": "text",
    f"<div class=ad-layout><h1>T</h1><p>text</div><div id=cookie-bar>{LONG_TEXT}</div>": "T\ntext",
    "<h1><a href=/>T</a></h1><p>See <a href=/r>the full report</a>.": "T\nSee the full report.",
    "<article>a<section id=related-work>b</section><section id=social-security>c</section></article>": "a\nb\nc",
    f"<main><h1>T</h1><p>{LONG_TEXT}</main><div><article>teaser</article></div>": f"T\n{LONG_TEXT}",
    f"<div><h1>T</h1><p>{LONG_TEXT}</div><div class=related><article>teaser</article></div>": f"T\n{LONG_TEXT}",
    "<article>a<svg><title/><style x='1' /></svg><p>b<h3 class=comments-title>3 comments</h3></article>": "a\nb",
    "<ul><li class=share>s<li>item</ul><p>cut off <a href='": "item\ncut off",
    "<div>" * 5000
    + "deep"
    + "</div>" * 5000
    + "<footer>f</footer>after": "deep\nafter",
    "<p>line</p>" * 30_000: "\n".join(["line"] * 30_000),
}


def extract_texts(spark, pages):
    pages_df = frame(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    rows = extract_main_texts(
        with_conflicting_columns(pages_df, "text host outside inside census cleaned")
    ).collect()
    return [row.text for row in sorted(rows)]


def test_extracts_main_text_from_single_pages(spark):
    assert extract_texts(
        spark, [(None, markup) for markup in SINGLE_PAGE_CASES]
    ) == list(SINGLE_PAGE_CASES.values())


def test_removes_unmarked_subtrees_only_on_hosts_where_they_recur(spark, as_if_large):
    def make_page(i):
        shared = "<p>a quotation</p>" if i < 4 else ""
        header = f"<div class='x{i}'><p>Welcome to <b>our</b> site</p></div>"
        return f"{header}<div><p>{prose(i, 9)} <b>our</b></p>{shared}<p>Printed on paper</p></div>"

    hosts = ["https://Site.example:443", "http://user@site.example"] * 10 + [
        "https://other.example",
        "no host",
    ]
    texts = extract_texts(
        spark, [(f"{host}/{i}", make_page(i)) for i, host in enumerate(hosts)]
    )
    assert texts[:20] == [
        f"{prose(i, 9)} our" + "\na quotation" * (i < 4) for i in range(20)
    ]
    assert texts[20:] == [
        f"Welcome to our site\n{prose(i, 9)} our\nPrinted on paper" for i in (20, 21)
    ]


def test_removes_rotating_ads_but_keeps_equally_frequent_paragraphs(spark):
    def make_page(i):
        return f"<div class=k7><p>Offer {i % 8}</div><div><p>{prose(i, 9)}<p>Saying {i % 8}</div>"

    texts = extract_texts(spark, [("//site.example/", make_page(i)) for i in range(32)])
    assert texts == [f"{prose(i, 9)}\nSaying {i % 8}" for i in range(32)]


def test_removes_recurring_article_notice_but_keeps_duplicate_pages_intact(spark):
    notice_pages = [
        ("//a.example/", f"<article><p>{prose(seed, 30)}<p>Support us</article>")
        for seed in range(10)
    ]
    duplicates = [("//b.example/", "<p>the same page</p>")] * 10
    near_duplicates = [
        ("//c.example/", f"<article><p>{prose(0, 30)}<p>{seed}</article>")
        for seed in range(10)
    ]
    assert extract_texts(spark, notice_pages + duplicates + near_duplicates) == [
        *(prose(seed, 30) for seed in range(10)),
        *["the same page"] * 10,
        *(f"{prose(0, 30)}\n{seed}" for seed in range(10)),
    ]


def test_removes_unmarked_boilerplate_with_varying_text_by_structure(spark):
    def make_page(i):
        menu = "".join(f"<li><a href=/>{word}</a>" for word in words(i, 2 + i))
        content = f"<h1>T{i}</h1><div class=lede>{prose(i, 5)}</div><div class=copy><p>{prose(i, 40)}"
        header = prose(100 + i, 4)
        footer = prose(200 + i, 9)
        return f"<ul>{menu}</ul><div class=k>{header}</div>{content}</div><div class=z><p>{footer}"

    texts = extract_texts(spark, [("//site.example/", make_page(i)) for i in range(5)])
    assert texts == [f"T{i}\n{prose(i, 5)}\n{prose(i, 40)}" for i in range(5)]


@pytest.mark.parametrize(
    ("sharing", "total", "goes"),
    [(4, 10, True), (4, 11, False), (3, 3, True), (2, 2, False)],
)
def test_template_threshold_is_inclusive(spark, sharing, total, goes):
    pages = [
        ("//site.example/", f"<p>{prose(seed, 9)}" + "<p>Shared" * (seed < sharing))
        for seed in range(total)
    ]
    assert ("Shared" not in extract_texts(spark, pages)[0]) == goes


def test_subtree_counts_match_reference(spark, as_if_large):
    def get_subtrees(items, footer):
        text_subtrees = {("li", item) for item in items} | {
            ("ul", *items),
            ("div", footer),
        }
        return text_subtrees | {"li", "ul", f"div.{footer[0]}"}

    specs = [
        (f"h{seed % 3}", tuple(words(seed % 7, 1 + seed % 4)), words(seed % 5, 1)[0])
        for seed in range(500)
    ]
    pages = [
        (host, f"<ul><li>{'<li>'.join(items)}</ul><div class={text[0]}>{text}")
        for host, items, text in specs
    ]
    totals = Counter(host for host, *_ in set(specs))
    counts = Counter(
        (host, subtree) for host, *page in set(specs) for subtree in get_subtrees(*page)
    )
    actual_df = count_subtrees(frame(spark, pages, "host string, html string")).select(
        "host", "count", "total"
    )
    assert sorted(actual_df.collect()) == sorted(
        (host, count, totals[host]) for (host, _), count in counts.items()
    )


def test_handles_null_ids_and_empty_input(spark):
    assert (
        extract_main_texts(
            frame(spark, [(None, None, "x")] * 2, PAGES_SCHEMA)
        ).collect()
        == [(None, None, "x", 0, 0)] * 2
    )
    assert extract_texts(spark, []) == []


def article(markup):
    blocks = re.split(
        r"</?(?:p|h1|br)>",
        re.search(r"(?s)<article>(.*)</article>", markup)[1].replace("<b>", ""),
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def test_html_extraction_returns_sample_articles(spark, sample_dir):
    pages = [
        (page["page_id"], page["url"], article(page["html"]))
        for page in stored(sample_dir, "pages")
    ]
    actual = sorted(row[:4] for row in html_extraction(spark, sample_dir).collect())
    assert actual == [(*page, len(page[2])) for page in pages]


def test_extracts_articles_without_fallback_when_hosts_have_enough_pages(
    spark, samples
):
    pages_df = spark.read.parquet(f"{samples}/sf0.1/pages.parquet")
    unreachable = RecurrenceThreshold(10**9, 100)
    articles = {
        (page["page_id"], article(page["html"]))
        for page in stored(samples / "sf0.1", "pages")
    }
    assert (
        set(
            extract_main_texts(pages_df, fallback=False)
            .select("page_id", "text")
            .collect()
        )
        == articles
    )
    assert (
        not set(
            extract_main_texts(pages_df, unreachable, unreachable, fallback=False)
            .select("page_id", "text")
            .collect()
        )
        & articles
    )
    assert extract_main_texts(pages_df).where("n_fallback_chars > 0").isEmpty()
