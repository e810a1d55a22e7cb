"""Tests for batch job side outputs, idempotency and recovery from partial failures."""

import pyarrow.parquet as pq
import pytest

from crawlshelf.operators import keys
from crawlshelf.plans import (
    catalogue,
    fetches,
    frontier,
    links,
    pages,
    queue,
    records,
    upserts,
)
from crawlshelf.schemas import BOOK_FIELDS
from crawlshelf.sources.folders import Output, Source
from tests.support import naive
from tests.support.tables import (
    SITE,
    assert_same_rows,
    at,
    attempt,
    failing_write,
    page,
    published,
    read_table,
    record,
    rows_of,
    write_tables,
)


def column(rows, name):
    return sorted(row[name] for row in rows)


def test_page_intake_is_idempotent(spark, awkward_dir, tmp_path):
    outcomes = rows_of(pages.page_intake(spark, awkward_dir, tmp_path))
    assert_same_rows(pages.page_intake(spark, awkward_dir, tmp_path), outcomes)
    accepted = [row for row in outcomes if row["outcome"] == "accepted"]
    stored = published(spark, tmp_path, "crawl_pages")
    quarantined = published(spark, tmp_path, "page_quarantine")
    assert column(stored, "capture_id") == column(accepted, "capture_id")
    assert column(stored + quarantined, "capture_id") == column(outcomes, "capture_id")
    assert {path.name for path in tmp_path.glob("crawl_pages/*/fetch_day=*")} == {
        f"fetch_day={row['fetch_day']}" for row in accepted
    }


def test_page_intake_deduplicates_across_loads(spark, tmp_path):
    def ingest_page(capture_id):
        input_dir = write_tables(
            tmp_path / str(capture_id),
            crawl_pages=[page(capture_id, SITE, "index", "", fetched_at=at(0))],
        )
        return pages.page_intake(spark, input_dir, tmp_path / "out").first().outcome

    assert [ingest_page(2), ingest_page(1)] == ["accepted", "duplicate"]


def test_compaction_preserves_page_html(spark, awkward_dir, tmp_path):
    latest_ids = column(
        rows_of(pages.latest_pages(spark, awkward_dir, tmp_path)), "capture_id"
    )
    expected = {
        row["capture_id"]: row["html"]
        for row in read_table(awkward_dir, "crawl_pages")
        if row["capture_id"] in latest_ids
    }
    assert {
        row["capture_id"]: row["html"]
        for row in published(spark, tmp_path, "latest_pages")
    } == expected


def test_start_queue_load_overwrites_queue(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        start_urls=[
            {"entry_id": 1, "raw": b" http://a\n"},
            {"entry_id": 2, "raw": b"\xff"},
        ],
    )
    for _ in range(2):
        frontier.start_queue_load(spark, input_dir, tmp_path)
    assert published(spark, tmp_path, "start_queue") == [
        {"entry_id": 1, "url": "http://a", "queue_pos": 1}
    ]
    assert published(spark, tmp_path, "rejected_starts") == [
        {"entry_id": 2, "raw": b"\xff", "url": None, "outcome": "bad_utf8"}
    ]


def test_pages_without_links_are_reported(spark, tmp_path):
    template = '<div class="info"><h2><a href="{}"></a></h2></div><span class="next"><a href="?2"></a></span>'
    page_rows = [
        page(1, SITE, "list", template.format("/subject/1/")),
        page(2, SITE, "list", template.format("mailto:x")),
        page(3, SITE, "index", ""),
    ]
    input_dir = write_tables(tmp_path / "in", crawl_pages=page_rows)
    links.list_page_requests(spark, input_dir, tmp_path)
    links.index_page_requests(spark, input_dir, tmp_path)
    assert column(
        published(spark, tmp_path, "list_pages_without_links"), "capture_id"
    ) == [2]
    assert column(
        published(spark, tmp_path, "index_pages_without_links"), "capture_id"
    ) == [3]


def test_frontier_cycle_recovers_from_failure_and_rerun_admits_only_bypass_dedup_links(
    spark, awkward_dir, tmp_path
):
    with failing_write("seen_fingerprints"):
        frontier.frontier_cycle(spark, awkward_dir, tmp_path)
    first_run = rows_of(frontier.frontier_cycle(spark, awkward_dir, tmp_path))
    assert_same_rows(
        frontier.frontier_cycle(spark, awkward_dir, tmp_path),
        [row for row in first_run if row["bypass_dedup"]],
    )

    assert_same_rows(published(spark, tmp_path, "frontier"), first_run)
    seen = read_table(awkward_dir, "seen_fingerprints") + [
        row for row in first_run if not row["bypass_dedup"]
    ]
    assert column(
        published(spark, tmp_path, "seen_fingerprints"), "fingerprint"
    ) == column(seen, "fingerprint")
    assert "https://ads.test/subject/9/" in column(
        published(spark, tmp_path, "offsite_links"), "url"
    )


def test_seen_set_reconcile_preserves_fingerprints_from_earlier_runs(spark, tmp_path):
    for n in (1, 2):
        input_dir = write_tables(
            tmp_path / str(n), fetch_log=[attempt(n, f"{SITE}/{n}", 0)]
        )
        frontier.seen_set_reconcile(spark, input_dir, tmp_path)
    seen = column(published(spark, tmp_path, "seen_fingerprints"), "fingerprint")
    assert seen == sorted(naive.fingerprint(f"{SITE}/{n}") for n in (1, 2))


def test_job_reads_upstream_job_output(spark, tmp_path):
    page_rows = [page(1, SITE, "index", ""), page(2, "no url", "index", "")]
    input_dir = write_tables(tmp_path / "in", crawl_pages=page_rows)
    pages.page_intake(spark, input_dir, tmp_path / "out")
    assert column(
        rows_of(pages.page_verdict(spark, f"{tmp_path / 'out'},{input_dir}")),
        "capture_id",
    ) == [1]
    assert column(
        rows_of(pages.page_verdict(spark, f"{input_dir},{tmp_path / 'out'}")),
        "capture_id",
    ) == [1, 2]


def test_retries_preserve_request_kind_and_stop_at_retry_limit(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in",
        crawl_pages=[page(n, SITE, "detail", "", status=403) for n in range(5)],
    )
    fetches.blocked_page_retries(spark, input_dir, tmp_path)
    retries = published(spark, tmp_path, "retry_requests")
    assert [(row["kind"], row["bypass_dedup"]) for row in retries] == [
        ("detail", True)
    ] * 3
    assert all(
        5 <= (row["queued_at"] - at(row["capture_id"])).total_seconds() <= 15
        for row in retries
    )
    assert published(spark, tmp_path, "given_up_urls") == [
        {"url": SITE, "unusable_pages": 5, "gave_up_at": at(3)}
    ]


def test_pending_retries_are_scheduled_with_uniform_jitter(spark, tmp_path):
    blocked = [
        page(n * 10_001, f"{SITE}/{n}", "list", "", status=403, fetched_at=at(0))
        for n in range(1000)
    ]
    log = [attempt(1, f"{SITE}/0", 1, 503), attempt(2, f"{SITE}/1", 1)]
    fetches.retry_schedule(
        spark,
        write_tables(tmp_path / "in", crawl_pages=blocked, fetch_log=log),
        tmp_path,
    )
    fetch_retry, *page_retries = sorted(
        published(spark, tmp_path, "pending_retries"), key=lambda row: row["origin"]
    )
    assert (fetch_retry["url"], fetch_retry["kind"], fetch_retry["queued_at"]) == (
        f"{SITE}/0",
        "detail",
        at(11),
    )
    assert [(row["kind"], row["bypass_dedup"]) for row in page_retries] == [
        ("list", True)
    ] * 998
    assert all(
        150
        < sum(at(low) <= row["queued_at"] <= at(low + 2) for row in page_retries)
        < 250
        for low in range(5, 15, 2)
    )


def test_retry_payoff_reports_each_retry_number(spark, tmp_path):
    log = [attempt(n, SITE, n, 200 if n == 6 else 503, request_id=1) for n in range(7)]
    rows = rows_of(fetches.retry_payoff(spark, write_tables(tmp_path, fetch_log=log)))
    assert sorted((row["retry_no"], row["successes"]) for row in rows) == [
        (n, int(n == 6)) for n in range(1, 7)
    ]


def test_throttle_delays_scale_with_latency_within_bounds(spark, tmp_path):
    timings = [
        ("fast", 200, 100),
        ("slow", 200, 2000),
        ("slow", 403, 10),
        ("dead", 503, 10),
        ("stuck", 200, 60_000),
    ]
    log = [
        attempt(n, f"http://{host}/", n, status, elapsed_ms=ms)
        for n, (host, status, ms) in enumerate(timings)
    ]
    rows = rows_of(
        fetches.host_throttle_delays(spark, write_tables(tmp_path, fetch_log=log))
    )
    delays = {row["host"]: (row["delay_s"], row["fetches_per_hour"]) for row in rows}
    assert delays == {
        "fast": (5, 720),
        "slow": (10, 360),
        "dead": (30, 120),
        "stuck": (30, 120),
    }


def test_tag_list_coverage_counts_distinct_books(spark, tmp_path):
    tag_links = [("x", 1), ("x?start=20", 1), ("x?start=20", 2), ("x", 3), ("", 4)]
    requests = [
        {"parent_url": f"{SITE}/tag/{tag}", "url": f"{SITE}/subject/{book_id}/"}
        for tag, book_id in tag_links
    ]
    books = [{"book_id": "1", "title": "A"}, {"book_id": "2", "title": "请求失败"}]
    input_dir = write_tables(tmp_path, queued_requests=requests, book_catalogue=books)
    assert catalogue.tag_list_coverage(spark, input_dir).collect() == [
        (f"{SITE}/tag/x", 3, 1, 1, 1, 33.3)
    ]


def test_shared_queue_is_written_before_seen_set_with_deterministic_ids(
    spark, awkward_dir, tmp_path
):
    with failing_write("seen_fingerprints"):
        queue.shared_queue_load(spark, awkward_dir, tmp_path)
    first_run = published(spark, tmp_path, "queued_requests")
    result = rows_of(queue.shared_queue_load(spark, awkward_dir, tmp_path))
    assert_same_rows(published(spark, tmp_path, "queued_requests"), first_run)

    ids = {row["request_id"] for row in first_run}
    used_ids = {
        row["request_id"]
        for name in ("queued_requests", "fetch_log")
        for row in read_table(awkward_dir, name)
    }
    assert len(ids) == len(result) and ids & used_ids == {
        row["source_id"] for row in result if row["origin"] == "stored"
    }
    new_urls = [
        row["canonical_url"]
        for row in result
        if row["origin"] == "link" and not row["bypass_dedup"]
    ]
    seen = column(read_table(awkward_dir, "seen_fingerprints"), "fingerprint") + list(
        map(naive.sha256, new_urls)
    )
    assert new_urls and column(
        published(spark, tmp_path, "seen_fingerprints"), "fingerprint"
    ) == sorted(seen)


def test_requests_are_split_into_onsite_and_offsite_tables(spark, tmp_path):
    hosts = ["a.example", "x.A.example:80", "xa.example", "a.example.test"]
    requests = [
        {"request_id": n, "url": f"http://{host}/"} for n, host in enumerate(hosts)
    ]
    input_dir = write_tables(
        tmp_path / "in",
        queued_requests=requests,
        allowed_domains=[{"domain_name": "a.example"}],
    )
    frontier.offsite_split(spark, input_dir, tmp_path)
    assert column(published(spark, tmp_path, "onsite_requests"), "request_id") == [0, 1]
    assert column(published(spark, tmp_path, "offsite_requests"), "request_id") == [
        2,
        3,
    ]


def test_error_records_set_five_fields_and_unusable_pages_are_quarantined(
    spark, tmp_path
):
    page_rows = [
        page(1, SITE, "detail", "<p>"),
        page(2, SITE, "detail", "", html="x" * 1000),
        page(3, SITE, "list", "", status=403),
        page(4, SITE, "index", "", html="short"),
        page(5, SITE, "index", ""),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        crawl_pages=page_rows,
        fetch_log=[attempt(1, SITE, 0, None, error_kind="dns")],
    )
    for job in (
        records.fetch_failure_records,
        records.record_union,
        upserts.harvest_to_catalogue,
    ):
        job(spark, input_dir, tmp_path)
    error_fields = {"book_id", "url", "title", "error_info", "crawl_time"}
    success_fields = set(BOOK_FIELDS) - {
        "error_info",
        "comments_count",
        "reviews_count",
        "ebook_price",
        "ebook_url",
    }
    assert [
        set(row["present"]) for row in published(spark, tmp_path, "failure_records")
    ] == [error_fields]
    fields_by_origin = {
        row["origin"]: set(row["present"])
        for row in published(spark, tmp_path, "harvested_records")
    }
    assert fields_by_origin == {
        "success": success_fields,
        "parse_error": error_fields,
        "fetch_error": error_fields,
    }
    reasons = {
        row["capture_id"]: row["reason"]
        for row in published(spark, tmp_path, "pages_set_aside")
    }
    assert reasons == {2: "no markup", 3: "forbidden", 4: "short"}


def test_only_a_later_success_clears_the_published_error(spark, tmp_path):
    existing = [
        {"book_id": book_id, "error_info": "old", "price": "5"} for book_id in "123"
    ]
    incoming = [
        record(1, "1", title="A"),
        record(2, "2", title="B"),
        record(3, "2", error_info="new"),
    ]
    input_dir = write_tables(
        tmp_path / "in", book_catalogue=existing, book_records=incoming
    )
    upserts.catalogue_upsert_clear_errors(spark, input_dir, tmp_path)
    books = published(spark, tmp_path, "book_catalogue")
    assert {
        row["book_id"]: (row["title"], row["error_info"], row["price"]) for row in books
    } == {
        "1": ("A", None, "5"),
        "2": ("B", "new", "5"),
        "3": (None, "old", "5"),
    }


def test_detail_records_list_present_fields_and_unusable_pages_are_quarantined(
    spark, tmp_path
):
    body = "<script>criteria='7:a|7:b'</script><div class=mod-hd><h2><a href=reviews><span>全部0条"
    page_rows = [
        page(1, SITE, "detail", body),
        page(2, SITE, "detail", "验证码"),
        page(3, SITE, "detail", "", html="x" * 1000),
    ]
    records.detail_page_records(
        spark, write_tables(tmp_path / "in", crawl_pages=page_rows), tmp_path
    )
    (book,) = published(spark, tmp_path, "page_records")
    assert book["js_tags"] == ["a", "b"]
    assert set(BOOK_FIELDS) - set(book["present"]) == {
        "error_info",
        "comments_count",
        "ebook_price",
        "ebook_url",
    }
    assert column(published(spark, tmp_path, "pages_set_aside"), "reason") == [
        "challenge",
        "no markup",
    ]


def test_upsert_applies_explicit_nulls_and_preserves_omitted_fields(spark, tmp_path):
    existing = [
        {"book_id": "1", "title": "A", "rating_score": "9.1", "comments_count": 4},
        {"book_id": "2"},
    ]
    incoming = [
        record(1, "1", title="B", rating_score=None),
        record(2, "3", title="C"),
        record(3, "", title="D"),
    ]
    upserts.catalogue_upsert(
        spark,
        write_tables(tmp_path / "in", book_catalogue=existing, book_records=incoming),
        tmp_path,
    )
    book = min(
        published(spark, tmp_path, "book_catalogue"), key=lambda row: row["book_id"]
    )
    assert (book["title"], book["rating_score"], book["comments_count"]) == (
        "B",
        None,
        4,
    )
    assert published(spark, tmp_path, "merge_counts") == [
        {"inserted": 1, "modified": 1, "unchanged": 1}
    ]
    assert column(published(spark, tmp_path, "keyless_records"), "title") == ["D"]
    assert catalogue.title_search(spark, tmp_path, "c").first().book_id == "3"


@pytest.mark.parametrize(
    "job", [upserts.catalogue_upsert, upserts.harvest_to_catalogue]
)
def test_upsert_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_run = rows_of(job(spark, awkward_dir, tmp_path))
    assert_same_rows(job(spark, awkward_dir, tmp_path), first_run)
    assert published(spark, tmp_path, "merge_counts") == [
        {"inserted": 0, "modified": 0, "unchanged": len(first_run)}
    ]


@pytest.mark.parametrize(
    "job",
    [
        upserts.catalogue_upsert,
        upserts.catalogue_range_layout,
        upserts.clock_key_repair,
    ],
)
def test_catalogue_with_duplicate_keys_is_not_published(spark, tmp_path, job):
    with pytest.raises(keys.DuplicateKeyError, match="'1'"):
        job(
            spark,
            write_tables(tmp_path / "in", book_catalogue=[{"book_id": "1"}] * 2),
            tmp_path,
        )
    assert not list(tmp_path.glob("*catalogue*"))


def test_strict_uniqueness_check_raises_only_when_distinct_records_share_a_key(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path, book_records=[record(1, "1"), record(1, "1"), record(2, "2")]
    )
    assert records.key_uniqueness_check(spark, input_dir, strict=True).isEmpty()
    with pytest.raises(keys.DuplicateKeyError):
        records.key_uniqueness_check(
            spark, write_tables(tmp_path, book_records=[record(3, "2")]), strict=True
        )


def test_key_repair_deduplicates_by_url_and_is_idempotent(spark, tmp_path):
    existing = [
        {"book_id": "failed_1", "url": "a", "crawl_time": "2", "title": "newest"},
        {"book_id": "failed_2", "url": "a", "crawl_time": None},
        {"book_id": f"failed_{naive.sha256('a')}", "url": "a", "crawl_time": "1"},
        {"book_id": "failed_3", "title": "no url"},
        {"book_id": "7", "url": "a", "title": "numbered"},
    ]
    upserts.clock_key_repair(
        spark, write_tables(tmp_path / "in", book_catalogue=existing), tmp_path
    )
    titles = {
        row["book_id"]: row["title"]
        for row in published(spark, tmp_path, "book_catalogue")
    }
    assert titles == {
        f"failed_{naive.sha256('a')}": "newest",
        "failed_3": "no url",
        "7": "numbered",
    }
    assert upserts.clock_key_repair(spark, tmp_path).isEmpty()


def test_key_repair_keeps_row_with_target_key_on_tie(spark, tmp_path):
    target_key = f"error_{naive.sha256('b')}"
    existing = [
        {"book_id": key, "url": "b", "crawl_time": "1", "title": key}
        for key in ("error_9", target_key)
    ]
    key_changes = upserts.clock_key_repair(
        spark, write_tables(tmp_path / "in", book_catalogue=existing), tmp_path
    )
    assert [(row.old_id, row.kept) for row in key_changes.collect()] == [
        ("error_9", False)
    ]
    assert column(published(spark, tmp_path, "book_catalogue"), "title") == [target_key]


def test_range_partitions_are_balanced_and_sorted_on_disk(spark, sample_dir, tmp_path):
    rows = sorted(
        rows_of(upserts.catalogue_range_layout(spark, sample_dir, tmp_path)),
        key=lambda row: row["book_id"],
    )
    all_keys = column(read_table(sample_dir, "book_catalogue"), "book_id")
    assert [(row["key_pos"], row["book_id"]) for row in rows] == list(
        enumerate(all_keys, 1)
    )
    partitions = [
        pq.read_table(path)
        for n in range(1, 17)
        for path in tmp_path.glob(f"*/*/range_no={n}")
    ]
    assert [
        key for table in partitions for key in table["book_id"].to_pylist()
    ] == all_keys
    assert all(
        len(table) <= len(all_keys) / 8 and table.column_names == list(BOOK_FIELDS)
        for table in partitions
    )


def test_large_range_partition_is_written_as_multiple_files(
    spark, sample_dir, tmp_path
):
    books = keys.partition_by_key_range(
        Source(spark, sample_dir).read("book_catalogue"), ranges=4, books_per_file=40
    )
    published_df = Output(spark, tmp_path).publish(
        "ranges", books, partition_by=["range_no"]
    )
    rows = keys.with_key_positions(published_df).orderBy("book_id").collect()
    assert [row.key_pos for row in rows] == list(range(1, len(rows) + 1))
    assert {row.range_no for row in rows} == {1, 2, 3, 4}
    assert len(published_df.inputFiles()) > 8
