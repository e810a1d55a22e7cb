"""Test the crawl loop by simulating the external fetcher: read each fetch batch and write back the responses."""

from collections import Counter

from crawlshelf.sources.folders import Output
from crawlshelf.streaming.crawl import get_due_requests, live_crawl_loop
from crawlshelf.streaming.runner import TriggerConfig
from tests.support import naive
from tests.support.tables import (
    SITE,
    at,
    attempt,
    failing_write,
    page,
    published,
    write_tables,
)

SEED_TABLES = {
    "start_urls": [
        {"entry_id": n, "raw": url.encode()}
        for n, url in enumerate([f"{SITE}/tag/", f"{SITE}/tag/", "http://off.test/"])
    ],
    "allowed_domains": [{"domain_name": "a.example"}],
    "seen_fingerprints": [
        {"fingerprint": naive.fingerprint(SITE + path)}
        for path in ("/tag/x", "/subject/4/")
    ],
}


def test_crawl_follows_links_retries_awaits_responses_and_terminates(
    spark, few_partitions, tmp_path
):
    def run_cycle(trigger=TriggerConfig(), **responses):
        input_dir = write_tables(tmp_path / "in", **responses)
        live_crawl_loop(
            spark, input_dir, tmp_path, pace=trigger, budget=2, max_retries=1
        )
        batch = sorted(
            published(spark, tmp_path, "fetch_batch"), key=lambda row: row["slot"]
        )
        return [
            (row["canonical_url"].removeprefix(SITE), row["kind"], row["failures"])
            for row in batch
        ]

    hrefs = [*(f"/subject/{n}/" for n in range(1, 5)), "http://off.test/subject/5/"]
    links = "".join(f'<a href="{href}"></a>' for href in hrefs)
    index_page = page(
        1, f"{SITE}/tag/", "index", '<table class="tagCol"><td><a href="x">'
    )
    list_page = page(
        2,
        f"{SITE}/tag/x",
        "list",
        f'<div class="info"><h2>{links}</div><span class="next"><a href="#top">',
    )
    blocked_page = page(3, f"{SITE}/subject/1/", "detail", "验证码")
    errors = [
        attempt(n, f"{SITE}/subject/2/", n, None, error_kind="dns") for n in (1, 1, 2)
    ]
    detail_pages = [
        page(3 + n, f"{SITE}/subject/{n}/", "detail", f"<h1><span>Book {n}")
        for n in (1, 3)
    ]

    assert run_cycle(**SEED_TABLES) == [("/tag/", "index", 0)]
    assert run_cycle(crawl_pages=[index_page]) == [("/tag/x", "list", 0)]
    with failing_write("crawl_state", after_writing=True):
        run_cycle(crawl_pages=[list_page])
    pending_and_retried = [("/subject/3/", "detail", 0), ("/subject/1/", "detail", 1)]
    assert (
        run_cycle(crawl_pages=[blocked_page], fetch_log=errors) == pending_and_retried
    )
    batch_df = Output(spark, tmp_path).table("fetch_batch").read()
    assert [
        get_due_requests(batch_df, at(3 + elapsed)).count() for elapsed in (4.999, 15)
    ] == [1, 2]
    assert run_cycle(TriggerConfig(interval_seconds=1), crawl_pages=detail_pages) == []

    states = published(spark, tmp_path, "crawl_state")
    assert sorted(
        (row["canonical_url"].removeprefix(SITE), row["state"], row["failures"])
        for row in states
    ) == [
        ("/subject/1/", "fetched", 1),
        ("/subject/2/", "given_up", 2),
        ("/subject/3/", "fetched", 0),
        ("/tag/", "fetched", 0),
        ("/tag/x", "fetched", 0),
    ]
    titles = {
        row["book_id"]: row["title"]
        for row in published(spark, tmp_path, "book_catalogue")
    }
    assert titles == {"1": "Book 1", "2": "请求失败", "3": "Book 3"}
    fingerprint_counts = Counter(
        row["fingerprint"] for row in published(spark, tmp_path, "seen_fingerprints")
    )
    paths = ("/tag/", "/tag/x", "/subject/1/", "/subject/3/", "/subject/4/")
    assert fingerprint_counts == Counter(
        naive.fingerprint(SITE + path) for path in paths
    )
