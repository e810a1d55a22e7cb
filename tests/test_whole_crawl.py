"""End-to-end tests that chain jobs through their output tables, from seed URLs to catalogue search."""

from crawlshelf.plans import catalogue, pages, queue, records, upserts
from crawlshelf.streaming.catalogue import stream_catalogue_upsert
from crawlshelf.streaming.pages import stream_page_intake
from tests.support.tables import (
    SITE,
    at,
    attempt,
    page,
    published,
    record,
    write_tables,
)


def test_pipeline_from_seed_urls_to_title_search(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "data",
        start_urls=[{"entry_id": 1, "raw": f"{SITE}/tag/".encode()}],
        allowed_domains=[{"domain_name": "a.example"}],
        crawl_pages=[
            page(
                1,
                f"{SITE}/tag/x",
                "list",
                '<div class="info"><h2><a href="/subject/1/"></a><a href="/subject/2/">',
            ),
            page(2, f"{SITE}/subject/3/", "detail", "验证码"),
        ],
    )
    output_dir = str(tmp_path / "shelf")
    source_dirs = f"{output_dir},{input_dir}"
    queue.shared_queue_load(spark, input_dir, output_dir)
    batch = queue.next_request_batch(spark, source_dirs).orderBy("place").collect()
    assert [row.url.removeprefix(SITE) for row in batch] == [
        "/subject/1/",
        "/subject/2/",
        "/subject/3/",
        "/tag/",
    ]
    assert batch[2].queued_at == at(12)
    assert {
        row.url for row in queue.host_budget(spark, source_dirs, budget=2).collect()
    } == {batch[0].url, batch[1].url}

    write_tables(
        tmp_path / "data",
        crawl_pages=[page(3, batch[0].url, "detail", "<h1><span>Fog Lamp")],
        fetch_log=[
            attempt(1, batch[0].url, 3, request_id=batch[0].request_id),
            attempt(
                2,
                batch[1].url,
                9,
                None,
                request_id=batch[1].request_id,
                error_kind="timeout",
            ),
        ],
    )
    resumed = queue.crawl_resume(spark, source_dirs).orderBy("queue_pos").collect()
    assert [row.request_id for row in resumed] == [row.request_id for row in batch[2:]]

    upserts.record_feed_upsert(spark, source_dirs, output_dir)
    assert [
        row.book_id
        for row in catalogue.title_search(spark, output_dir, "fog").collect()
    ] == ["1"]
    audit_rows = records.book_loss_audit(spark, source_dirs, output_dir).collect()
    assert {row.book_id: row.stage for row in audit_rows} == {
        "1": "recorded",
        "2": "failed",
        "3": "failed",
    }
    stage_counts = {
        row["stage"]: row["books"]
        for row in published(spark, output_dir, "books_per_stage")
    }
    assert stage_counts == {"recorded": 1, "failed": 2}


def test_record_feed_is_deduplicated_and_consumed_by_stream(spark, tmp_path):
    url = f"{SITE}/subject/1/"
    output_dir = tmp_path / "shelf"
    batches = [
        {
            "crawl_pages": [page(5, url, "detail", "<h1><span>Page", node="w9")],
            "book_records": [record(1, "2")] * 2,
        },
        {
            "fetch_log": [attempt(8, url, 5, None, error_kind="dns")],
            "book_records": [record(2, None), record(5, "1")],
        },
    ]
    for batch in batches:
        input_dir = write_tables(tmp_path / "data", **batch)
        upserts.record_feed_upsert(spark, input_dir, output_dir)
        result_df = stream_catalogue_upsert(
            spark,
            f"book_records={output_dir}/book_records,{input_dir}",
            tmp_path / "streamed",
        )
        assert {row.book_id: row.title for row in result_df.collect()} == {
            "1": "Page",
            "2": None,
        }
    feed = sorted(
        published(spark, output_dir, "book_records"), key=lambda row: row["event_id"]
    )
    assert [row["event_id"] for row in feed[:3]] == [1, 2, 5]
    assert [(row["title"], row["node"]) for row in feed[3:]] == [
        ("请求失败", "w1"),
        ("Page", "w9"),
    ]
    assert [
        row["event_id"] for row in published(spark, output_dir, "keyless_records")
    ] == [2]


def test_pipeline_from_batch_ingestion_through_stream_to_verdict_report(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "data",
        crawl_pages=[page(1, SITE, "index", ""), page(2, "no url", "index", "")],
    )
    pages.page_intake(spark, input_dir, tmp_path)
    stream_page_intake(spark, tmp_path, tmp_path)
    verdicts = pages.page_verdict(
        spark, f"crawl_pages={tmp_path}/classified_pages"
    ).collect()
    assert [(row.capture_id, row.verdict) for row in verdicts] == [(1, "ok")]
