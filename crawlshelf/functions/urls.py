"""Column functions for URLs: host extraction, canonicalization, fingerprinting, routing and link resolution.

Crawled links are often malformed, so these functions operate on the raw string and never reject or re-encode it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlshelf.functions.columns import apply_lambda
from crawlshelf.functions.text import first_match

# Matches the URL of a book detail page and captures the book ID.
DETAIL_URL = r"^https?://[^/]+/subject/([0-9]+)/"

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN = rf"\A(?:{_SCHEME})?(?://[^/?#]*)?"
_PATH_SQL = rf"regexp_extract(link, r'{_ORIGIN}(?:\.\.?(?:/|(?![^?#])))*+([^?#]*)')"

_REMOVE_DOT_SEGMENTS_SQL = rf"""link -> if(NOT (contains(link, '/.') OR contains(':' || link, ':.')), link, concat(
    regexp_extract(link, r'{_ORIGIN}', 0),
    aggregate(
        regexp_extract_all(regexp_replace({_PATH_SQL}, r'/\.\.?\z', '$0/'), '/[^/]*|[^/]+', 0),
        '',
        (done, segment) -> CASE segment
            WHEN '/..' THEN regexp_replace(done, r'(?:\A|/)[^/]*+\z', '')
            WHEN '/.' THEN done
            ELSE done || segment
        END
    ),
    regexp_extract(link, '(?s)[?#].*', 0)
))"""

_RESOLVE_URL_SQL = rf"""(base, href) -> CASE
    WHEN href = '' OR startswith(href, '#') THEN substring_index(base, '#', 1) || href
    WHEN startswith(href, '?') THEN regexp_extract(base, '[^?#]*', 0) || href
    ELSE transform(array(CASE
        WHEN href RLIKE r'\A{_SCHEME}' THEN ''
        WHEN startswith(href, '//') THEN regexp_extract(base, r'\A{_SCHEME}', 0)
        WHEN startswith(href, '/') THEN regexp_extract(base, r'{_ORIGIN}', 0)
        WHEN base RLIKE r'\A(?:{_SCHEME})?//[^/?#]*+(?!/)' THEN regexp_extract(base, r'{_ORIGIN}', 0) || '/'
        ELSE regexp_extract(base, r'{_ORIGIN}(?:[^?#]*/)?', 0)
    END || href), {_REMOVE_DOT_SEGMENTS_SQL})[0]
END"""


def is_web_url(url: Column) -> Column:
    """Check whether an input URL has an http or https scheme, ignoring case."""
    return F.rlike(url, F.lit(r"\A(?i)https?://"))


def is_web_link(url: Column) -> Column:
    """Check whether a link should be followed, which requires a lowercase http or https scheme."""
    return F.rlike(url, F.lit(r"\Ahttps?://"))


def host(url: Column) -> Column:
    """Extract the lowercase host without the port, or '' if the string has no '://'."""
    return F.lower(F.regexp_extract(url, "://([^/:?#]*)", 1))


def canonical(url: Column) -> Column:
    """Canonicalize a URL: drop the fragment, lowercase the scheme and host, and sort the query parameters."""
    origin = F.regexp_extract(url, r"\A[^?#]*?://[^/?#]*", 0)
    path = F.regexp_replace(
        F.regexp_extract(url, "[^?#]*", 0), r"(?s)\A.*?://[^/]*/?", "/"
    )
    query_params = F.sort_array(
        F.regexp_extract_all(F.regexp_extract(url, r"\?([^#]*)", 1), F.lit("([^&]+)"))
    )
    query = F.when(url.rlike(r"\A[^?#]*+\?&*+[^#]"), F.array_join(query_params, "&"))
    # Fast path: most URLs are already canonical, and one regex check is cheaper than parsing them.
    is_canonical = url.rlike(r"\Ahttps?://[a-z0-9.-]*/(?>[^?#]*)\z") | url.isNull()
    return F.when(is_canonical, url).otherwise(
        F.concat_ws("?", F.concat(F.lower(origin), path), query)
    )


def digest(text: Column) -> Column:
    """Return the SHA-256 digest as lowercase hex. The digest of a canonical URL is its fingerprint."""
    return F.sha2(text, 256)


def fingerprint(url: Column) -> Column:
    return digest(canonical(url))


def extract_book_id(url: Column) -> Column:
    return first_match(url, DETAIL_URL)


def record_key(url: Column, prefix: Column | str) -> Column:
    """Return the book ID, falling back to a surrogate key that is unique to the URL and stable across runs."""
    return F.coalesce(
        extract_book_id(url), F.concat(F.lit(prefix), F.lit("_"), digest(url))
    )


def route(url: Column) -> Column:
    """Classify the expected page type by URL pattern: 'detail', 'index', 'list' or 'other'."""
    path = F.substring_index(F.substring_index(url, "#", 1), "?", 1)
    return (
        F.when(url.rlike(DETAIL_URL), "detail")
        .when(path.endswith("/tag/"), "index")
        .when(path.contains("/tag/"), "list")
        .otherwise("other")
    )


def resolve(base: Column, href: Column) -> Column:
    """Resolve `href` against the `base` URL according to RFC 3986 section 5.2."""
    return apply_lambda(_RESOLVE_URL_SQL, base, href)
