"""Row-by-row references for logic SQL cannot express: URL resolution, page parsing, upserts and graph traversal."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable

from crawlshelf.schemas import BOOK_FIELDS
from tests.support.dom import Document

LABELS = {
    "publish_date": "出版年",
    "pages": "页数",
    "price": "定价",
    "binding": "装帧",
    "subtitle": "副标题",
    "original_title": "原作名",
}
OPTIONAL_FIELDS = ("comments_count", "reviews_count", "ebook_price", "ebook_url")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def extract_last_group(pattern: str, text: str | None) -> str | None:
    match = re.search(pattern, text or "", re.DOTALL)
    return match and match[match.re.groups]


def canonical(url: str) -> str:
    base, _, query = url.partition("#")[0].partition("?")
    if "://" in base:
        scheme, _, rest = base.partition("://")
        authority, _, path = rest.partition("/")
        base = f"{scheme}://{authority}".lower() + f"/{path}"
    params = sorted(filter(None, query.split("&")))
    return f"{base}?{'&'.join(params)}" if params else base


def fingerprint(url: str) -> str:
    return sha256(canonical(url))


def host(url: str) -> str:
    return (extract_last_group("://([^/:?#]*)", url) or "").lower()


def is_web_url(url: str | None) -> bool:
    return is_web_link((url or "").lower())


def is_web_link(url: str | None) -> bool:
    return (url or "").startswith(("http://", "https://"))


def is_onsite(url: str, domains: Iterable[dict]) -> bool:
    return any(
        f".{host(url)}".endswith(f".{row['domain_name'].lower()}")
        for row in domains
        if row["domain_name"]
    )


def _remove_dot_segments(path: str) -> str:
    segments = []
    while path:
        if prefix := re.match(r"\.\.?(/|\Z)", path):
            path = path[prefix.end() :]
        elif prefix := re.match(r"/(\.\.?)(/|\Z)", path):
            path = "/" + path[prefix.end() :]
            segments = segments[:-1] if prefix[1] == ".." else segments
        else:
            segments.append(re.match("/?[^/]*", path)[0])
            path = path[len(segments[-1]) :]
    return "".join(segments)


def resolve(base: str, href: str) -> str:
    """Resolve `href` against `base` per RFC 3986, section 5.2.2. Parsed components include their delimiters."""
    uri_pattern = re.compile(
        r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?", re.DOTALL
    )
    scheme, authority, path, query, fragment = uri_pattern.fullmatch(href).groups("")
    base_scheme, base_authority, base_path, base_query, _ = uri_pattern.fullmatch(
        base
    ).groups("")
    if not scheme and not authority:
        authority = base_authority
        if not path:
            return (
                base_scheme + authority + base_path + (query or base_query) + fragment
            )
        if not path.startswith("/"):
            path = (
                base_path[: base_path.rfind("/") + 1]
                if base_path or not authority
                else "/"
            ) + path
    return (
        (scheme or base_scheme)
        + authority
        + _remove_dot_segments(path)
        + query
        + fragment
    )


def is_full_detail(page: dict) -> bool:
    return page["kind"] == "detail" and len((page["html"] or "").encode()) >= 1000


def is_usable_page(page: dict) -> bool:
    html = page["html"] or ""
    final_url = page["final_url"] or ""
    is_blocked = (
        "验证码" in html
        or "人机验证" in html
        or "login" in final_url
        or "://sec." in final_url
    )
    return (
        (page["status"] is None or 200 <= page["status"] <= 299)
        and len(html.encode()) >= 1000
        and not is_blocked
    )


def requests(
    pages: Iterable[dict], kinds: tuple[str, ...] = ("index", "list")
) -> list[dict]:
    rows = []
    for page in (
        page for page in pages if page["kind"] in kinds and is_usable_page(page)
    ):
        document = Document(page["html"])
        if page["kind"] == "index":
            hrefs = document.attributes(
                "table.tagCol td a", "href"
            ) or document.attributes("div.article table td a", "href")
            links = [(href, "list") for href in hrefs]
        else:
            links = [
                (href, "detail")
                for href in document.attributes("div.info h2 a", "href")
            ]
            links += [
                (href, "list")
                for href in document.attributes("span.next a", "href")[:1]
                if links and href
            ]
        for pos, (href, kind) in enumerate(links, 1):
            if is_web_link(url := resolve(page["url"], href.strip(" \t\n\r\f\v"))):
                request = {
                    "url": url,
                    "kind": kind,
                    "priority": int(kind == "detail"),
                    "bypass_dedup": page["kind"] == "index",
                }
                rows.append(
                    {
                        "capture_id": page["capture_id"],
                        "pos": pos,
                        "parent_url": page["url"],
                    }
                    | request
                )
    return rows


def _extract_names(document: Document, label: str) -> list[str]:
    for label_node in document.select("div#info span.pl"):
        if label in document.text_between(label_node.start, label_node.end):
            info_node = next(
                node for node in label_node.ancestors() if node.fits("div#info")
            )
            next_nodes = document.between(label_node.end, info_node.end)
            end = next(
                (
                    node.start
                    for node in next_nodes
                    if node.fits("br") or node.fits("span.pl")
                ),
                info_node.end,
            )
            spans = [
                (node.start, min(node.end, end))
                for node in next_nodes
                if node.tag == "a" and node.start < end
            ]
            texts = [
                document.text_between(*span)
                for span in spans or [(label_node.end, end)]
            ]
            return list(
                filter(
                    None,
                    (text.replace(" ", "").replace("\n", "").strip() for text in texts),
                )
            )
    return []


def _extract_rating(document: Document) -> dict:
    score = (document.own_text("strong.rating_num") or "").strip() or None
    link_text = document.own_text("a.rating_people span")
    summary_count = extract_last_group(
        "[0-9]{1,9}", document.own_text("div.rating_sum span")
    )
    if link_text is None:
        rating_count, source = (
            (int(summary_count), "summary") if summary_count else (0, "none")
        )
    elif re.fullmatch("[0-9]{1,9}", link_text.strip()):
        rating_count, source = int(link_text), "link"
    else:
        score, rating_count, source = None, 0, "failed"
    return {
        "rating_score": score,
        "rating_people": rating_count,
        "people_source": source,
    }


def _extract_publication_info(document: Document) -> dict:
    info_html = "".join(map(document.markup, document.select("div#info")))
    publisher = extract_last_group("出版社:</span>(.*?)<br", info_html)
    return {
        **{
            field: (
                extract_last_group(f"{label}:</span>(.*?)<br", info_html) or ""
            ).strip()
            for field, label in LABELS.items()
        },
        "publisher": (
            "未知" if publisher is None else re.sub("<[^>]+>", "", publisher).strip()
        ),
        "isbn": (
            extract_last_group("ISBN:</span>(.*?)(?:<br|</div>)", info_html) or ""
        ).strip(),
        "series": (
            extract_last_group(r"丛书:</span>\s*<(span|a)\b[^>]*>(.*?)</\1>", info_html)
            or ""
        ).strip(),
    }


def extract_detail_fields(html: str) -> dict:
    document = Document(html)
    authors = _extract_names(document, "作者")
    translators = _extract_names(document, "译者")
    script = next(
        (
            text
            for text in map(document.markup, document.select("script"))
            if "criteria" in text
        ),
        "",
    )
    criteria = (
        extract_last_group(r"""criteria\s*=\s*['"]([^'"]+)['"]""", script) or ""
    ).split("|")
    counts = {
        f"{name}_count": extract_last_group(
            "全部([0-9]{1,9})条",
            document.own_text(f"div.mod-hd h2 a[href*={name}] span"),
        )
        for name in ("comments", "reviews")
    }
    offer_selector = "div#buyinfo-printed li.ebook span.buy-info a"
    return {
        "title": (document.own_text("h1 span") or "").strip() or "未知标题",
        "cover_url": next(
            iter(document.attributes("div#mainpic a.nbg img", "src")), ""
        ),
        "author": " / ".join(authors) or "未知",
        "translator": " / ".join(translators),
        "author_count": len(authors),
        "translator_count": len(translators),
        **_extract_publication_info(document),
        **_extract_rating(document),
        "js_tags": [
            entry.rpartition(":")[2]
            for entry in criteria
            if re.match("(?!3:/).*:", entry, re.DOTALL)
        ],
        **{name: count and int(count) for name, count in counts.items()},
        "ebook_price": extract_last_group(
            r"¥\s*([0-9]+\.[0-9]+)", document.own_text(offer_selector)
        ),
        "ebook_url": next(iter(document.attributes(offer_selector, "href")), None)
        or None,
    }


def page_records(pages: Iterable[dict]) -> list[tuple[str, int, dict]]:
    """Return an (origin, capture_id, fields) tuple for each usable detail page."""
    records = []
    for page in (
        page for page in pages if page["kind"] == "detail" and is_usable_page(page)
    ):
        if "<" in page["html"]:
            extracted = extract_detail_fields(page["html"]).items()
            origin, prefix = "success", "unknown"
            fields = {
                name: value
                for name, value in extracted
                if name in BOOK_FIELDS
                and (value is not None or name not in OPTIONAL_FIELDS)
            }
        else:
            origin = "parse_error"
            prefix = "error"
            fields = {"title": "解析出错", "error_info": "no markup"}
        book_id = (
            extract_last_group("^https?://[^/]+/subject/([0-9]+)/", page["url"])
            or f"{prefix}_{sha256(page['url'])}"
        )
        metadata = {
            "book_id": book_id,
            "url": page["url"],
            "crawl_time": f"{page['fetched_at']:%Y-%m-%d %H:%M:%S}",
        }
        records.append((origin, page["capture_id"], fields | metadata))
    return records


def flat_book(fields: dict) -> dict:
    tags = fields.get("js_tags")
    joined_tags = (
        None if tags is None else "|".join(tag for tag in tags if tag is not None)
    )
    return {name: fields.get(name) for name in BOOK_FIELDS} | {"js_tags": joined_tags}


def upsert_records(
    catalogue: Iterable[dict], records: Iterable[tuple[str, int, dict]]
) -> list[dict]:
    books = defaultdict(dict, {book["book_id"]: dict(book) for book in catalogue})
    for _, _, fields in sorted(
        records,
        key=lambda record: (
            record[2]["crawl_time"],
            record[0] != "fetch_error",
            record[1],
        ),
    ):
        books[fields["book_id"]].update(fields)
    return list(map(flat_book, books.values()))


def distances(links: set[tuple], start_nodes: set) -> dict:
    """Map each reachable node to its (depth, parent) using breadth-first search."""
    visited, level, depth = dict.fromkeys(start_nodes, (0, None)), set(start_nodes), 0
    while level:
        depth += 1
        reached = {
            dst: (depth, src)
            for src, dst in sorted(links, reverse=True)
            if src in level and dst not in visited
        }
        visited |= reached
        level = set(reached)
    return visited


def chain(successors: dict, node) -> tuple:
    """Follow `successors` from `node` and return the last node, chain length and termination reason."""
    visited = [node]
    while (
        next_node := successors[visited[-1]]
    ) in successors and next_node not in visited:
        visited.append(next_node)
    return (
        visited[-1],
        len(visited),
        (
            "last_page"
            if next_node is None
            else "loop" if next_node in visited else "missing"
        ),
    )


def page_rank(nodes: set, links: set[tuple], iterations: int = 20) -> dict:
    adjacency = defaultdict(list)
    for src, dst in links:
        adjacency[src].append(dst)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] / len(nodes) for node in nodes if node not in adjacency),
        )
        for src, targets in adjacency.items():
            for dst in targets:
                contributions[dst] += scores[src] / len(targets)
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores
