"""Jobs that extract individual field groups from detail pages, using built-in or user-defined rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.operators import details, rules
from crawlshelf.operators.pages import filter_full_detail_pages
from crawlshelf.sources.folders import Output, Source


def _extract(
    spark: SparkSession, input_dir: str, field_group: details.FieldGroup
) -> DataFrame:
    pages = filter_full_detail_pages(Source(spark, input_dir).read("crawl_pages"))
    return details.extract(pages.select("capture_id", "html"), [field_group])


def extract_title_cover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each detail page's title and cover URL."""
    return _extract(spark, input_dir, details.TITLE_AND_COVER)


def extract_people(
    spark: SparkSession, input_dir: str, keep_spaces: bool = False
) -> DataFrame:
    """Extract and clean each detail page's authors and translators."""
    return _extract(
        spark, input_dir, details.build_contributor_fields(keep_spaces)
    ).drop("authors", "translators")


def extract_info_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each detail page's labelled publication metadata, such as publisher and series."""
    return _extract(spark, input_dir, details.PUBLICATION_INFO)


def extract_rating(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each detail page's rating score, vote count and the source of that count."""
    return _extract(spark, input_dir, details.RATING)


def extract_tags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the tags from each detail page's script, one per row."""
    tags = _extract(spark, input_dir, details.TAGS).select(
        "capture_id", F.posexplode_outer("js_tags").alias("pos", "tag")
    )
    return tags.where(F.isnotnull("pos")).withColumn("pos", F.col("pos") + 1)


def extract_comment_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each detail page's comment and review counts. A count is null if the page does not show it."""
    return _extract(spark, input_dir, details.COUNTS)


def extract_ebook_offer(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each detail page's e-book price and link, if present."""
    return _extract(spark, input_dir, details.EBOOK_OFFER)


def _apply_book_rules(
    source: Source, *page_columns: str, match_seconds: float | None = None
) -> rules.ExtractionResult:
    pages = filter_full_detail_pages(source.read("crawl_pages")).select(
        "capture_id", *page_columns, "html"
    )
    book_rules = source.read("extract_rules").where("rule_set = 'book'")
    return rules.extract_fields(pages, book_rules, match_seconds=match_seconds)


def _report_unusable_rules(
    extraction: rules.ExtractionResult, output: Output
) -> DataFrame:
    output.publish("unusable_rules", extraction.unusable)
    return extraction.rows


def rule_extraction(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    match_seconds: float | None = None,
) -> DataFrame:
    """Extract fields from detail pages with the user-defined tiered 'book' rules, and publish `unusable_rules`.

    If `match_seconds` is set, a match exceeding that timeout fails the job with an error naming the rule and page.
    """
    extraction = _apply_book_rules(
        Source(spark, input_dir), match_seconds=match_seconds
    )
    return _report_unusable_rules(extraction, Output(spark, output_dir))


def rule_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which tier of the 'book' rules supplies each field, and how often it falls back to the default."""
    return rules.compute_tier_coverage(_apply_book_rules(Source(spark, input_dir)).rows)


def layout_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag hosts and days where a field's tier 1 match rate drops sharply, which suggests a markup change."""
    return rules.detect_drift(
        _apply_book_rules(Source(spark, input_dir), "url", "fetched_at").rows
    )


def rule_link_edges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    match_seconds: float | None = None,
) -> DataFrame:
    """Extract and resolve links from any site's `pages` with the 'links' rules.

    Unusable rules and timeouts are reported as in `rule_extraction`.
    """
    source = Source(spark, input_dir)
    link_rules = source.read("extract_rules").where("rule_set = 'links'")
    extraction = rules.extract_links(
        source.read("pages"), link_rules, match_seconds=match_seconds
    )
    edges = _report_unusable_rules(extraction, Output(spark, output_dir))
    return edges.select("page_id", "field_name", "pos", "tier", "href", "target")
