"""Expected results for jobs with exact output, computed from the job's SQL or a row-by-row reference implementation."""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from crawlshelf.schemas import VALUE_FIELDS
from crawlshelf.statements import list_sql_jobs
from tests.support import naive
from tests.support.tables import read_table, stated_result


def _detail_fields(columns: list[str], folder: str) -> list[dict]:
    pages = filter(naive.is_full_detail, read_table(folder, "crawl_pages"))
    extracted = (
        (page["capture_id"], naive.extract_detail_fields(page["html"]))
        for page in pages
    )
    return [
        {"capture_id": capture_id} | {name: fields[name] for name in columns}
        for capture_id, fields in extracted
    ]


def _tags(folder: str) -> list[dict]:
    return [
        {"capture_id": page["capture_id"], "pos": pos, "tag": tag}
        for page in _detail_fields(["js_tags"], folder)
        for pos, tag in enumerate(page["js_tags"], 1)
    ]


def _requests(kinds: tuple[str, ...], folder: str) -> list[dict]:
    return naive.requests(read_table(folder, "crawl_pages"), kinds)


def _link_counts(folder: str) -> list[dict]:
    pages = [
        page
        for page in read_table(folder, "crawl_pages")
        if page["kind"] in ("index", "list") and naive.is_usable_page(page)
    ]
    return [
        {
            **{name: page[name] for name in ("capture_id", "url", "kind")},
            "links": len(links),
            "distinct_links": len({link["url"] for link in links}),
            "has_next": page["kind"] == "list"
            and any(link["kind"] == "list" for link in links),
            "dead_end": not links,
        }
        for page, links in ((page, naive.requests([page])) for page in pages)
    ]


def _rule_links(folder: str) -> list[dict]:
    def extract_hrefs(rule: dict, html: str | None) -> list[str]:
        try:
            return [match[1] or "" for match in re.finditer(rule["regex"], html or "")]
        except (re.error, IndexError):
            return []

    rules = sorted(
        read_table(folder, "extract_rules"),
        key=lambda rule: (rule["tier"], rule["rule_id"]),
    )
    edges = []
    for page in read_table(folder, "pages"):
        matching_rules = [
            rule
            for rule in rules
            if rule["rule_set"] == "links" and extract_hrefs(rule, page["html"])
        ]
        for field, rule in {
            rule["field_name"]: rule for rule in reversed(matching_rules)
        }.items():
            for pos, href in enumerate(extract_hrefs(rule, page["html"]), 1):
                target = (
                    naive.resolve(page["url"], href)
                    if naive.is_web_link(page["url"])
                    else None
                )
                edge = {
                    "field_name": field,
                    "pos": pos,
                    "tier": rule["tier"],
                    "href": href,
                    "target": target,
                }
                edges.append({"page_id": page["page_id"]} | edge)
    return edges


def _success_records(folder: str) -> list[tuple[str, int, dict]]:
    return [
        record
        for record in naive.page_records(read_table(folder, "crawl_pages"))
        if record[0] == "success"
    ]


def _harvested_records(folder: str) -> list[tuple[str, int, dict]]:
    failures = [
        ("fetch_error", row.pop("event_id"), row)
        for row in stated_result("fetch_failure_records", folder)
    ]
    return naive.page_records(read_table(folder, "crawl_pages")) + failures


def _page_records(folder: str) -> list[dict]:
    books = [
        {"capture_id": capture_id} | naive.flat_book(fields)
        for _, capture_id, fields in _success_records(folder)
    ]
    return [
        {name: value for name, value in book.items() if name != "error_info"}
        for book in books
    ]


def _record_union(folder: str) -> list[dict]:
    output_fields = ("book_id", "url", "title", "error_info", "crawl_time")
    return [
        {
            "origin": origin,
            "source_id": source_id,
            **{name: fields.get(name) for name in output_fields},
            "field_count": len(fields),
        }
        for origin, source_id, fields in _harvested_records(folder)
    ]


def _eligible_links(folder: str) -> list[dict]:
    """Return on-site links that are unseen or bypass deduplication, in discovery order."""
    pages = sorted(
        read_table(folder, "crawl_pages"),
        key=lambda page: (page["fetched_at"], page["capture_id"]),
    )
    seen = {row["fingerprint"] for row in read_table(folder, "seen_fingerprints")}
    domains = read_table(folder, "allowed_domains")
    links = []
    for link in naive.requests(pages):
        url = link.pop("url")
        if naive.is_onsite(url, domains) and (
            link["bypass_dedup"] or naive.fingerprint(url) not in seen
        ):
            links.append(
                link
                | {
                    "canonical_url": naive.canonical(url),
                    "fingerprint": naive.fingerprint(url),
                }
            )
    return links


def _admitted_links(folder: str) -> list[dict]:
    links = _eligible_links(folder)
    first_by_fingerprint = {
        link["fingerprint"]: link
        for link in reversed(links)
        if not link["bypass_dedup"]
    }
    return [
        *first_by_fingerprint.values(),
        *(link for link in links if link["bypass_dedup"]),
    ]


def _url_frontier(folder: str) -> list[dict]:
    fetched_at = {
        page["capture_id"]: page["fetched_at"]
        for page in read_table(folder, "crawl_pages")
    }
    links_by_url = defaultdict(list)
    for link in _eligible_links(folder):
        links_by_url[link["canonical_url"]].append(link)
    return [
        {
            "fingerprint": naive.sha256(url),
            "canonical_url": url,
            "priority": max(link["priority"] for link in links),
            "bypass_dedup": any(link["bypass_dedup"] for link in links),
            "first_found": min(fetched_at[link["capture_id"]] for link in links),
            "links": len(links),
        }
        for url, links in links_by_url.items()
    ]


def _waiting_urls(folder: str) -> list[dict]:
    pages = read_table(folder, "crawl_pages")
    found_at = {page["capture_id"]: page["fetched_at"] for page in pages}
    fetches = [(page["fetched_at"], page["url"]) for page in pages]
    fetches += [(row["ts"], row["url"]) for row in read_table(folder, "fetch_log")]
    last_fetched = {naive.canonical(url): ts for ts, url in sorted(fetches)}
    pending_by_url = defaultdict(list)
    for link in _eligible_links(folder):
        fetched_at = last_fetched.get(link["canonical_url"])
        if (
            fetched_at is None
            or link["bypass_dedup"]
            and found_at[link["capture_id"]] > fetched_at
        ):
            pending_by_url[link["canonical_url"]].append(link)
    rows = [
        {
            "fingerprint": naive.sha256(url),
            "canonical_url": url,
            "host": naive.host(url),
            "priority": max(link["priority"] for link in links),
            "last_found": max(found_at[link["capture_id"]] for link in links),
            "last_fetched": last_fetched.get(url),
        }
        for url, links in pending_by_url.items()
    ]
    host_counts = Counter()
    for row in sorted(rows, key=lambda row: (-row["priority"], row["canonical_url"])):
        host_counts[row["host"]] += 1
        row["slot"] = (
            host_counts[row["host"]] if host_counts[row["host"]] <= 12 else None
        )
    return rows


def _shared_queue(folder: str) -> list[dict]:
    requests = {row["request_id"]: row for row in read_table(folder, "queued_requests")}
    requested_urls = {
        naive.canonical(row["url"])
        for row in requests.values()
        if not row["bypass_dedup"]
    }
    found_at = {
        page["capture_id"]: page["fetched_at"]
        for page in read_table(folder, "crawl_pages")
    }
    bypass_fields = {"priority": 0, "bypass_dedup": True}
    pending_ids = [row["request_id"] for row in stated_result("crawl_resume", folder)]
    stored_requests = [
        ("stored", request_id, requests[request_id]) for request_id in pending_ids
    ]
    start_requests = [
        (
            "start",
            row["entry_id"],
            row | bypass_fields | {"kind": "index", "queued_at": datetime(2025, 3, 15)},
        )
        for row in stated_result("start_queue_load", folder)
        if row["outcome"] == "queued"
    ]
    link_requests = [
        (
            "link",
            link["capture_id"],
            link
            | {"url": link["canonical_url"], "queued_at": found_at[link["capture_id"]]},
        )
        for link in _admitted_links(folder)
        if link["bypass_dedup"] or link["canonical_url"] not in requested_urls
    ]
    retry_requests = [
        (
            row["origin"],
            row["source_id"],
            row
            | bypass_fields
            | {"queued_at": row["failed_at"] + timedelta(seconds=10)},
        )
        for row in stated_result("retry_schedule", folder)
        if row["retried_at"] is None
    ]
    domains = read_table(folder, "allowed_domains")
    rows = [
        {"origin": origin, "source_id": source_id, "pos": row.get("pos", 0)}
        | {"canonical_url": naive.canonical(row["url"])}
        | {
            name: row[name]
            for name in ("kind", "priority", "bypass_dedup", "queued_at")
        }
        for origin, source_id, row in stored_requests
        + start_requests
        + link_requests
        + retry_requests
        if naive.is_onsite(row["url"], domains)
    ]
    rows.sort(
        key=lambda row: (
            -row["priority"],
            row["queued_at"],
            row["origin"],
            row["source_id"],
            row["pos"],
        )
    )
    return [row | {"queue_pos": queue_pos} for queue_pos, row in enumerate(rows, 1)]


def _feed_outcomes(folder: str) -> list[dict]:
    feed_records = []
    for row in {
        row["event_id"]: row
        for row in read_table(folder, "book_records")
        if row["book_id"]
    }.values():
        crawl_time = (
            f"{row['received_at']:%Y-%m-%d %H:%M:%S}"
            if row["crawl_time"] is None
            else row["crawl_time"]
        )
        fields = {name: row[name] for name in VALUE_FIELDS if name in row["present"]}
        feed_records.append(
            (
                "given",
                row["event_id"],
                fields | {"book_id": row["book_id"], "crawl_time": crawl_time},
            )
        )
    origin_rank = {"given": 0, "fetch_error": 1}
    records_by_book = defaultdict(list)
    for record in sorted(
        feed_records + _harvested_records(folder),
        key=lambda r: (r[2]["crawl_time"], origin_rank.get(r[0], 2), r[1]),
    ):
        records_by_book[record[2]["book_id"]].append(record)
    catalogue = {book["book_id"]: book for book in read_table(folder, "book_catalogue")}
    rows = []
    for book_id, updates in records_by_book.items():
        before = catalogue.get(book_id, {})
        after = before | {
            name: value for _, _, fields in updates for name, value in fields.items()
        }
        changed_fields = ",".join(
            sorted(name for name in VALUE_FIELDS if after.get(name) != before.get(name))
        )
        origins = [origin for origin, _, _ in updates]
        rows.append(
            {
                name: after.get(name)
                for name in ("book_id", "title", "rating_score", "crawl_time")
            }
            | {
                "given_records": origins.count("given"),
                "harvested_records": len(origins) - origins.count("given"),
                "last_origin": origins[-1],
                "last_source_id": updates[-1][1],
                "changed_fields": changed_fields,
                "outcome": (
                    "inserted"
                    if not before
                    else "modified" if changed_fields else "unchanged"
                ),
            }
        )
    return rows


def _edges(requests: list[dict]) -> set[tuple[str, str]]:
    child_requests = (
        request for request in requests if request["parent_url"] is not None
    )
    edges = {
        (naive.canonical(request["parent_url"]), naive.canonical(request["url"]))
        for request in child_requests
    }
    return {(src, dst) for src, dst in edges if src != dst}


def _depths(folder: str) -> list[dict]:
    start_urls = {
        naive.canonical(row["url"])
        for row in stated_result("start_queue_load", folder)
        if row["outcome"] == "queued"
    }
    distances = naive.distances(
        _edges(_requests(("index", "list"), folder)), start_urls
    )
    return [
        {"canonical_url": url, "depth": depth, "reached_from": parent}
        for url, (depth, parent) in distances.items()
    ]


def _chains(folder: str) -> list[dict]:
    successors = {}
    for page in sorted(
        read_table(folder, "crawl_pages"),
        key=lambda page: (page["fetched_at"], page["capture_id"]),
    ):
        if page["kind"] == "list" and naive.is_usable_page(page):
            next_urls = (
                naive.canonical(link["url"])
                for link in naive.requests([page])
                if link["kind"] == "list"
            )
            successors[naive.canonical(page["url"])] = next(next_urls, None)
    columns = ("canonical_url", "last_url", "page_count", "ending")
    return [
        dict(zip(columns, (url, *naive.chain(successors, url)))) for url in successors
    ]


def _page_ranks(folder: str) -> list[dict]:
    requests = read_table(folder, "queued_requests")
    nodes = {
        naive.canonical(row[name])
        for row in requests
        for name in ("url", "parent_url")
        if row[name] is not None
    }
    edges = _edges(requests)
    out_degrees = Counter(src for src, _ in edges)
    in_degrees = Counter(dst for _, dst in edges)
    return [
        {
            "canonical_url": url,
            "score": score,
            "in_links": in_degrees[url],
            "out_links": out_degrees[url],
        }
        for url, score in naive.page_rank(nodes, edges).items()
    ]


EXPECTED_RESULT_BUILDERS: dict[str, Callable[[str], list[dict]]] = {
    **{job: partial(stated_result, job) for job in list_sql_jobs()},
    "extract_title_cover": partial(_detail_fields, ["title", "cover_url"]),
    "extract_people": partial(
        _detail_fields, ["author", "translator", "author_count", "translator_count"]
    ),
    "extract_info_fields": partial(
        _detail_fields, [*naive.LABELS, "publisher", "isbn", "series"]
    ),
    "extract_rating": partial(
        _detail_fields, ["rating_score", "rating_people", "people_source"]
    ),
    "extract_comment_counts": partial(
        _detail_fields, ["comments_count", "reviews_count"]
    ),
    "extract_ebook_offer": partial(_detail_fields, ["ebook_price", "ebook_url"]),
    "extract_tags": _tags,
    "index_page_requests": partial(_requests, ("index",)),
    "list_page_requests": partial(_requests, ("list",)),
    "link_counts": _link_counts,
    "rule_link_edges": _rule_links,
    "detail_page_records": _page_records,
    "record_union": _record_union,
    "harvest_to_catalogue": lambda folder: naive.upsert_records(
        read_table(folder, "book_catalogue"), _harvested_records(folder)
    ),
    "stream_harvest": lambda folder: naive.upsert_records(
        read_table(folder, "book_catalogue"), _success_records(folder)
    ),
    "frontier_cycle": _admitted_links,
    "stream_frontier": _url_frontier,
    "stream_frontier_serving": _waiting_urls,
    "shared_queue_load": _shared_queue,
    "record_feed_upsert": _feed_outcomes,
    "crawl_depth": _depths,
    "pagination_chains": _chains,
    "link_rank": _page_ranks,
}
