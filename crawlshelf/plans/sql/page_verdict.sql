SELECT capture_id, url, kind, body_bytes, verdict FROM ${classified_pages}
