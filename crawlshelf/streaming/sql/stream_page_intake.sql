SELECT capture_id, url, kind, fetched_at, body_bytes, verdict FROM ${classified_pages}
