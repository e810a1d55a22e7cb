"""Jobs that query the catalogue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.operators import catalogue, search, tags
from crawlshelf.sources.folders import Output, Source

EXAMPLE_KEYWORD = "élanth|^velmor|雾灯"


def _read_catalogue(spark: SparkSession, input_dir: str) -> DataFrame:
    return Source(spark, input_dir).read("book_catalogue")


def catalogue_stats_report(
    spark: SparkSession, input_dir: str, count: int = 5
) -> DataFrame:
    """Report the book count, the top-rated books (comparing scores as strings) and the most recently crawled."""
    return catalogue.summary(_read_catalogue(spark, input_dir), count)


def top_rated_numeric(spark: SparkSession, input_dir: str, count: int = 5) -> DataFrame:
    """List the top-rated books, comparing scores numerically."""
    return catalogue.top_rated(_read_catalogue(spark, input_dir), count).select(
        "place", "book_id", "title", "score", "rating_people"
    )


def title_search(
    spark: SparkSession,
    input_dir: str,
    keyword: str = EXAMPLE_KEYWORD,
    literal: bool = False,
) -> DataFrame:
    """Search book titles case-insensitively for a regular expression, or for a substring if `literal` is set."""
    matches = search.search_by_title(
        _read_catalogue(spark, input_dir), keyword, literal
    )
    return matches.select(
        "book_id",
        "title",
        "author",
        "rating_score",
        "rating_people",
        F.concat_ws(", ", "js_tags").alias("tags"),
    )


def title_search_batch(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all saved title searches. Empty and invalid terms are published as `skipped_terms`."""
    matches, skipped_terms = search.run_saved_searches(
        _read_catalogue(spark, input_dir), Source(spark, input_dir).read("search_terms")
    )
    Output(spark, output_dir).publish("skipped_terms", skipped_terms)
    return matches


def catalogue_typed_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse free-form dates, page counts, prices and scores into typed values."""
    return catalogue.parse_typed_values(_read_catalogue(spark, input_dir))


def isbn_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate and normalise ISBNs, and count the books that share each ISBN."""
    return catalogue.check_isbns(_read_catalogue(spark, input_dir))


def edition_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster rows that represent the same work under different IDs."""
    return catalogue.cluster_editions(_read_catalogue(spark, input_dir))


def tag_top_books(spark: SparkSession, input_dir: str, count: int = 5) -> DataFrame:
    """Rank the top-rated books for each tag."""
    return tags.top_books_per_tag(_read_catalogue(spark, input_dir), count)


def tag_pairs(spark: SparkSession, input_dir: str, min_books: int = 2) -> DataFrame:
    """Find co-occurring tags to show which tag lists overlap."""
    return tags.compute_tag_overlaps(_read_catalogue(spark, input_dir), min_books)


def person_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each author's and translator's books and ratings."""
    return catalogue.summarize_contributors(_read_catalogue(spark, input_dir))


def publisher_year_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise each publisher's books, ratings and e-book offers by year."""
    return catalogue.summarize_publisher_years(_read_catalogue(spark, input_dir))


def tag_list_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many of each tag list's books are in the catalogue, to identify gaps in the crawl."""
    return catalogue.compute_list_coverage(
        _read_catalogue(spark, input_dir),
        Source(spark, input_dir).read("queued_requests"),
    )


def recrawl_candidates(
    spark: SparkSession, input_dir: str, stale_before: str = "2025-01-01"
) -> DataFrame:
    """List the books to recrawl because their record is failed, incomplete or stale."""
    return catalogue.find_recrawl_candidates(
        _read_catalogue(spark, input_dir),
        Source(spark, input_dir).read("fetch_log"),
        stale_before,
    )
