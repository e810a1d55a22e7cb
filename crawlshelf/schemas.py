"""Explicit schemas for all input tables. Schema inference is never used.

Timestamps come from the crawler's clock and have no time zone. Book fields hold the raw text shown on the page.
"""

BOOK_FIELDS = {
    "book_id": "string",
    "title": "string",
    "subtitle": "string",
    "original_title": "string",
    "author": "string",
    "translator": "string",
    "publisher": "string",
    "series": "string",
    "publish_date": "string",
    "pages": "string",
    "price": "string",
    "binding": "string",
    "isbn": "string",
    "rating_score": "string",
    "rating_people": "int",
    "url": "string",
    "cover_url": "string",
    "crawl_time": "string",
    "js_tags": "array<string>",
    "error_info": "string",
    "comments_count": "int",
    "reviews_count": "int",
    "ebook_price": "string",
    "ebook_url": "string",
}
VALUE_FIELDS = [name for name in BOOK_FIELDS if name != "book_id"]
BOOK = ", ".join(f"{name} {data_type}" for name, data_type in BOOK_FIELDS.items())

SCHEMAS = {
    "crawl_pages": (
        "capture_id bigint, url string, final_url string, kind string, status int, html string, "
        "fetched_at timestamp_ntz, node string"
    ),
    "fetch_log": (
        "event_id bigint, request_id bigint, url string, kind string, node string, ts timestamp_ntz, "
        "status int, error_kind string, message string, elapsed_ms int"
    ),
    "queued_requests": (
        "request_id bigint, url string, kind string, priority int, bypass_dedup boolean, "
        "parent_url string, queued_at timestamp_ntz"
    ),
    "start_urls": "entry_id bigint, raw binary",
    "seen_fingerprints": "fingerprint string",
    "book_catalogue": BOOK,
    # `present` lists the fields a record sets: a listed null clears the stored value, an unlisted field is unchanged.
    "book_records": f"event_id bigint, node string, received_at timestamp_ntz, {BOOK}, present array<string>",
    "allowed_domains": "domain_name string",
    "extract_rules": (
        "rule_id bigint, rule_set string, field_name string, tier int, regex string, "
        "strip_tags boolean, default_value string"
    ),
    "search_terms": "term_id bigint, keyword string, is_literal boolean",
    "pages": "page_id bigint, url string, html string",
}

# Bucketed output tables, mapped to the join key they are bucketed by.
BUCKET_COLUMNS = {"seen_fingerprints": "fingerprint"}

# Primary keys of output tables with upsert semantics: a later row replaces an earlier one with the same key.
PRIMARY_KEYS = {
    "book_catalogue": ("book_id",),
    "keyless_records": ("event_id",),
    "frontier": ("capture_id", "pos"),
    "offsite_links": ("capture_id", "pos"),
    "url_frontier": ("fingerprint",),
    "url_ledger": ("url",),
    "host_hours": ("host", "hour_start"),
    "worker_runs": ("node", "started_at"),
    "url_queue": ("host", "fingerprint"),
    "url_queue_heads": ("host",),
    "next_urls": ("host", "slot"),
    "crawl_state": ("host", "fingerprint"),
    "crawl_state_heads": ("host",),
    "fetch_batch": ("host", "slot"),
}
