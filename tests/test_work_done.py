"""Check that jobs avoid unnecessary I/O and shuffles, with broadcast joins disabled to simulate large inputs."""

import random

import pytest

from crawlshelf.jobs import get_all_jobs
from crawlshelf.operators import picking
from crawlshelf.plans import pages
from crawlshelf.streaming import serving
from tests.support.plans import watched
from tests.support.tables import (
    SITE,
    assert_same_rows,
    at,
    attempt,
    page,
    published,
    record,
    settings,
    stated_result,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("few_partitions")

STORED_ROW_COUNT = 6000


def make_history_tables():
    links = "".join(f'<a href="/subject/{n}/"></a>' for n in range(STORED_ROW_COUNT))
    return {
        "allowed_domains": [{"domain_name": "a.example"}],
        "seen_fingerprints": [{"fingerprint": str(n)} for n in range(STORED_ROW_COUNT)],
        "book_catalogue": [
            {"book_id": f"{n:05}", "title": "stored"} for n in range(STORED_ROW_COUNT)
        ],
        "crawl_pages": [
            page(1, f"{SITE}/tag/x", "list", f'<div class="info"><h2>{links}')
        ],
        "queued_requests": [request(n) for n in range(STORED_ROW_COUNT)],
        "fetch_log": [
            attempt(n, f"{SITE}/{n % 1500}", n * 400, 403, request_id=n)
            for n in range(STORED_ROW_COUNT)
        ],
    }


def request(index):
    return {
        "request_id": index,
        "url": f"{SITE}/{index}",
        "bypass_dedup": False,
        "queued_at": at(index * 400),
    }


@pytest.mark.parametrize(
    "name",
    [
        "stream_catalogue_upsert",
        "stream_frontier",
        "stream_frontier_serving",
        "stream_request_dedup",
        "stream_attempt_ledger",
        "stream_worker_activity",
        "stream_overdue_requests",
    ],
)
def test_small_batch_avoids_full_table_scan_shuffle_and_rewrite(
    spark, as_if_large, tmp_path, name
):
    # Use small Parquet pages to simulate the many row groups of a large table.
    with settings(spark, {"parquet.page.row.count.limit": "100"}):
        get_all_jobs()[name](
            spark, write_tables(tmp_path / "in", **make_history_tables()), tmp_path
        )
        input_dir = write_tables(
            tmp_path / "in",
            book_records=[record(1, "00007", title="new")],
            crawl_pages=[
                page(
                    2,
                    f"{SITE}/subject/0/",
                    "list",
                    '<div class="info"><h2><a href="/subject/7/">',
                )
            ],
            queued_requests=[request(-1)],
            fetch_log=[attempt(-1, f"{SITE}/7", 200, 403, request_id=0)],
        )
        with watched(spark) as metrics:
            get_all_jobs()[name](spark, input_dir, tmp_path)
    assert 0 < metrics.rows_written < STORED_ROW_COUNT / 5
    assert (
        metrics.rows_read < STORED_ROW_COUNT * 0.6
        and metrics.rows_shuffled < STORED_ROW_COUNT * 0.6
    )
    if name != "stream_frontier_serving":
        assert metrics.rows_read < STORED_ROW_COUNT / 5 and metrics.rows_shuffled < 200


def test_large_batch_reads_only_files_with_matching_keys(spark, as_if_large, tmp_path):
    stored_books = [{"book_id": f"{n:06}"} for n in range(60_000)]
    updates = [
        record(n, f"{n:06}", title="new")
        for n in (*range(2500), *range(40_000, 42_500))
    ]
    input_dir = write_tables(
        tmp_path / "in", book_catalogue=stored_books, book_records=updates
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "2000"}):
        assert (
            get_all_jobs()["stream_catalogue_upsert"](spark, input_dir, tmp_path)
            .where("title = 'new'")
            .count()
            == 5000
        )
    (report,) = published(spark, tmp_path, "batch_merge_counts")
    assert (
        report["files_opened"] <= 5
        and report["rows_read"] <= 10_000
        and report["rows_written"] == 5000
    )


def test_refilling_one_host_does_not_scan_other_host_queues(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(serving, "RESERVE_BUDGETS", 1)
    links = "".join(
        f'<a href="//h{n % 60:02}.a.example/{n // 60:03}"></a>'
        for n in range(STORED_ROW_COUNT)
    )
    list_page = page(1, f"{SITE}/tag/x", "list", f'<div class="info"><h2>{links}')
    input_dir = write_tables(
        tmp_path / "in",
        allowed_domains=[{"domain_name": "a.example"}],
        crawl_pages=[list_page],
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "300"}):
        get_all_jobs()["stream_frontier_serving"](spark, input_dir, tmp_path, budget=1)
        write_tables(
            tmp_path / "in", fetch_log=[attempt(1, "https://h07.a.example/000", 9)]
        )
        with watched(spark) as metrics:
            get_all_jobs()["stream_frontier_serving"](
                spark, input_dir, tmp_path, budget=1
            )
    assert metrics.rows_read < STORED_ROW_COUNT / 10 and metrics.rows_written < 20
    next_urls = {
        row["canonical_url"] for row in published(spark, tmp_path, "next_urls")
    }
    assert next_urls == {
        f"https://h{host:02}.a.example/00{int(host == 7)}" for host in range(60)
    }


def test_worker_state_changelog_does_not_grow_with_history(spark, tmp_path):
    for attempt_ids in (range(3000), [3000]):
        input_dir = write_tables(
            tmp_path / "in", fetch_log=[attempt(n, SITE, n * 400) for n in attempt_ids]
        )
        get_all_jobs()["stream_worker_activity"](spark, input_dir, tmp_path)
    first_size, second_size = (
        sum(file.stat().st_size for file in tmp_path.rglob(f"{batch}.changelog"))
        for batch in (1, 2)
    )
    assert 0 < second_size < first_size / 50


@pytest.mark.parametrize("groups", [1, 2])
@pytest.mark.parametrize("job", [pages.latest_pages, pages.page_intake])
def test_deduplication_avoids_shuffling_most_page_bodies(
    spark, as_if_large, tmp_path, monkeypatch, job, groups
):
    monkeypatch.setattr(picking, "MAX_WORDS", 3 - groups)
    captures = [
        page(n, f"{SITE}/{n % 4}", "index", random.Random(n).randbytes(10_000).hex())
        for n in range(-200, 0)
    ]
    write_tables(tmp_path / "in", crawl_pages=captures)
    input_dir = write_tables(
        tmp_path / "in", crawl_pages=[captures[-1] | {"capture_id": 200}]
    )
    with watched(spark) as metrics:
        assert_same_rows(
            job(spark, input_dir, tmp_path / "out"),
            stated_result(job.__name__, input_dir),
        )
    assert metrics.bytes_shuffled < sum(len(row["html"]) for row in captures) / 10
    assert groups > 1 or metrics.scans_of("in/crawl_pages.parquet", "html") == 2
    table_name, expected_count = (
        ("latest_pages", 4) if job is pages.latest_pages else ("crawl_pages", 200)
    )
    bodies = [row["html"] for row in published(spark, tmp_path / "out", table_name)]
    assert sorted(bodies) == sorted(row["html"] for row in captures[-expected_count:])


def test_published_seen_fingerprints_are_not_reshuffled(spark, as_if_large, tmp_path):
    def make_list_page(capture_id):
        return page(
            capture_id,
            f"{SITE}/tag/x",
            "list",
            f'<div class="info"><h2><a href="/subject/{capture_id}/">',
        )

    output_dir = tmp_path / "it's here"
    tables = make_history_tables() | {"crawl_pages": [make_list_page(0)]}
    get_all_jobs()["frontier_cycle"](
        spark, write_tables(tmp_path / "in", **tables), output_dir
    )
    for n in (1, 2):
        input_dir = write_tables(tmp_path / "in", crawl_pages=[make_list_page(n)])
        with watched(spark) as metrics:
            assert [
                row.capture_id
                for row in get_all_jobs()["frontier_cycle"](
                    spark, input_dir, output_dir
                ).collect()
            ] == [n]
        assert metrics.rows_shuffled < 50
    assert (
        len(published(spark, output_dir, "seen_fingerprints")) == STORED_ROW_COUNT + 3
        and not spark.catalog.listTables()
    )


def test_upsert_shuffles_and_writes_stored_books_once(spark, as_if_large, tmp_path):
    input_dir = write_tables(
        tmp_path,
        book_catalogue=make_history_tables()["book_catalogue"],
        book_records=[record(1, "00007")],
    )
    with watched(spark) as metrics:
        get_all_jobs()["catalogue_upsert"](spark, input_dir)
    # The key uniqueness check adds a second shuffle of the keys only.
    assert (
        metrics.rows_written == STORED_ROW_COUNT + 1
        and metrics.rows_shuffled < 2.1 * STORED_ROW_COUNT
    )
