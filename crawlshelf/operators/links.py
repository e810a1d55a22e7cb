"""Link discovery: index pages link to tag lists, and tag lists link to books and to their own next page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import markup, urls
from crawlshelf.functions.text import trim_ascii
from crawlshelf.operators.pages import fetch_order, is_ok

# CSS selectors for links on the book sites.
TAG_LINK_SELECTOR = "table.tagCol td a"
FALLBACK_TAG_LINK_SELECTOR = "div.article table td a"
BOOK_LINK_SELECTOR = "div.info h2 a"
NEXT_LINK_SELECTOR = "span.next a"

HREF_SELECTORS = {
    "tag_lists": markup.attributes(TAG_LINK_SELECTOR, "href"),
    "fallback": markup.attributes(FALLBACK_TAG_LINK_SELECTOR, "href"),
    "books": markup.attributes(BOOK_LINK_SELECTOR, "href"),
    "next_pages": markup.attributes(NEXT_LINK_SELECTOR, "href"),
}
REQUEST_COLUMNS = (
    "capture_id",
    "pos",
    "parent_url",
    "url",
    "kind",
    "priority",
    "bypass_dedup",
)


def _with_target_kind(kind: str, hrefs: Column) -> Column:
    return F.transform(
        hrefs, lambda href: F.struct(href.alias("href"), F.lit(kind).alias("kind"))
    )


def build_page_links(hrefs: Column) -> Column:
    """Build an array of (pos, url, kind) web links from an index or list page's HREF_SELECTORS matches."""
    tag_lists = F.when(F.size(hrefs["tag_lists"]) > 0, hrefs["tag_lists"]).otherwise(
        hrefs["fallback"]
    )
    # A page without books is past the end of its list, so its next link is not followed.
    next_page = F.array_remove(
        F.slice(hrefs["next_pages"], 1, F.least(F.size(hrefs["books"]), F.lit(1))), ""
    )
    list_page_links = F.concat(
        _with_target_kind("detail", hrefs["books"]),
        _with_target_kind("list", next_page),
    )
    raw_links = F.when(
        F.col("kind") == "index", _with_target_kind("list", tag_lists)
    ).when(F.col("kind") == "list", list_page_links)
    resolved_links = F.transform(
        raw_links,
        lambda link, index: F.struct(
            (index + 1).alias("pos"),
            urls.resolve(F.col("url"), trim_ascii(link["href"])).alias("url"),
            link["kind"].alias("kind"),
        ),
    )
    return F.filter(resolved_links, lambda link: urls.is_web_link(link["url"]))


def find_links(pages: DataFrame, kinds: Sequence[str] = ("index", "list")) -> DataFrame:
    """Extract `links` from each usable page of the given kinds and drop its body. Requires no shuffle."""
    usable_pages = pages.where(F.col("kind").isin(*kinds) & is_ok())
    with_hrefs = usable_pages.withColumn(
        "hrefs", markup.select(F.col("html"), **HREF_SELECTORS)
    )
    return with_hrefs.select(
        "capture_id",
        "url",
        "kind",
        "fetched_at",
        build_page_links(F.col("hrefs")).alias("links"),
    )


def links_to_requests(page_links: DataFrame) -> DataFrame:
    """Create one request per link. Books take priority; tag lists bypass deduplication as their content changes."""
    # A plain explode makes Spark add a size filter, which would evaluate the link extraction twice.
    links = page_links.withColumn("link", F.explode_outer("links")).where(
        F.isnotnull("link")
    )
    return links.select(
        "capture_id",
        "link.pos",
        F.col("url").alias("parent_url"),
        "link.url",
        "link.kind",
        (F.col("link.kind") == "detail").cast("int").alias("priority"),
        (F.col("kind") == "index").alias("bypass_dedup"),
        "fetched_at",
    )


def find_pages_without_links(page_links: DataFrame, kind: str) -> DataFrame:
    """Return pages with no link to a page of `kind`, which often indicates a layout change."""
    has_matching_link = F.exists("links", lambda link: link["kind"] == kind)
    return page_links.where(~has_matching_link).drop("links")


def count_links(page_links: DataFrame) -> DataFrame:
    has_list_link = F.array_contains("links.kind", "list")
    return page_links.select(
        "capture_id",
        "url",
        "kind",
        F.size("links").cast("bigint").alias("links"),
        F.size(F.array_distinct("links.url")).cast("bigint").alias("distinct_links"),
        ((F.col("kind") == "list") & has_list_link).alias("has_next"),
        (F.size("links") == 0).alias("dead_end"),
    )


def build_link_graph(requests: DataFrame) -> DataFrame:
    """Return the distinct (src, dst) edges between canonical URLs."""
    endpoints = urls.canonical(F.col("parent_url")).alias("src"), urls.canonical(
        F.col("url")
    ).alias("dst")
    return requests.where(F.isnotnull("parent_url")).select(*endpoints).distinct()


def next_pages(pages: DataFrame) -> DataFrame:
    """Map each stored list page (`node`) to the `next` page URL from its latest usable capture."""
    next_url = F.get(F.filter("links", lambda link: link["kind"] == "list"), 0)["url"]
    return (
        find_links(pages, ["list"])
        .select(
            urls.canonical(F.col("url")).alias("node"),
            next_url.alias("next"),
            fetch_order().alias("copy"),
        )
        .groupBy("node")
        .agg(F.max_by("next", "copy").alias("next"))
        .withColumn("next", urls.canonical(F.col("next")))
    )


def classify_link_targets(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Classify each link target as 'held' (has a usable capture), 'unusable' (only unusable ones) or 'missing'."""
    canonical_url = urls.canonical(F.col("url")).alias("canonical_url")
    targets = (
        requests.where(F.isnotnull("parent_url"))
        .groupBy(canonical_url)
        .agg(
            F.count("*").alias("links"), F.count_distinct("parent_url").alias("parents")
        )
    )
    capture_stats = pages.groupBy(canonical_url).agg(
        F.count("*").alias("copies"), F.bool_or(is_ok()).alias("usable")
    )
    return targets.join(capture_stats, "canonical_url", "left").select(
        *targets.columns,
        F.coalesce("copies", F.lit(0)).alias("copies"),
        F.when(F.col("usable"), "held")
        .when(~F.col("usable"), "unusable")
        .otherwise("missing")
        .alias("state"),
    )
