"""Catalogue reports: rankings, typed values, contributors, publishers, editions and recrawl candidates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import books, urls
from crawlshelf.functions.columns import is_true, percentage
from crawlshelf.functions.text import default_if_empty
from crawlshelf.functions.times import format_timestamp
from crawlshelf.operators.attempts import succeeded
from crawlshelf.operators.graph import connected_components
from crawlshelf.operators.skew import salted_join, top_overall
from crawlshelf.schemas import BOOK_FIELDS
from crawlshelf.sources.scratch import materialize


def _score() -> Column:
    return books.score(F.col("rating_score"))


def _is_failed() -> Column:
    return F.col("title").isin(books.FETCH_FAILED, books.PARSE_FAILED)


def flatten_books(catalogue: DataFrame) -> DataFrame:
    """Select the book fields as scalar columns, joining the tags with '|'."""
    return catalogue.select(*BOOK_FIELDS).withColumn(
        "js_tags", F.array_join("js_tags", "|")
    )


def _top_books_by(catalogue: DataFrame, column: str, limit: int) -> DataFrame:
    return top_overall(catalogue, [F.desc_nulls_last(column), F.col("book_id")], limit)


def top_rated(catalogue: DataFrame, limit: int = 5, as_text: bool = False) -> DataFrame:
    """Return the top-rated books. `as_text` sorts the raw scores lexicographically, ranking '9.1' above '10.0'."""
    if as_text:
        return _top_books_by(catalogue, "rating_score", limit)
    return _top_books_by(
        catalogue.withColumn("score", _score().cast("double")).where(
            F.isnotnull("score")
        ),
        "score",
        limit,
    )


def most_recent(catalogue: DataFrame, limit: int = 5) -> DataFrame:
    return _top_books_by(catalogue, "crawl_time", limit)


def summary(catalogue: DataFrame, limit: int = 5) -> DataFrame:
    """Build one table with sections for the book count, the top-rated books and the most recently crawled books."""
    output_cols = (
        "place",
        "book_id",
        "title",
        "rating_score",
        "rating_people",
        "crawl_time",
    )
    report = catalogue.select(
        F.lit("total").alias("section"),
        F.lit(1).alias("place"),
        F.count("*").alias("total"),
    )
    sections = {
        "top_rated": top_rated(catalogue, limit, as_text=True),
        "most_recent": most_recent(catalogue, limit),
    }
    for section, df in sections.items():
        report = report.unionByName(
            df.select(F.lit(section).alias("section"), *output_cols),
            allowMissingColumns=True,
        )
    return report


def parse_typed_values(catalogue: DataFrame) -> DataFrame:
    date = F.col("publish_date")
    price = F.col("price")
    return catalogue.select(
        "book_id",
        books.publication_year(date).alias("pub_year"),
        books.publication_month(date).alias("pub_month"),
        books.page_count(F.col("pages")).alias("page_count"),
        books.price_amount(price).alias("price_amount"),
        books.currency(price).alias("currency"),
        _score().alias("score"),
    )


def _with_isbn13(catalogue: DataFrame) -> DataFrame:
    normalized = catalogue.withColumn("isbn", books.normalize_isbn(F.col("isbn")))
    return normalized.withColumn("isbn13", books.isbn13(F.col("isbn")))


def check_isbns(catalogue: DataFrame) -> DataFrame:
    """Classify each book's ISBN as 'missing', 'invalid' or 'valid', and count the books sharing each valid ISBN."""
    state = (
        F.when(F.isnotnull("isbn13"), "valid")
        .when(F.col("isbn") != "", "invalid")
        .otherwise("missing")
    )
    classified = materialize(
        _with_isbn13(catalogue).select("book_id", state.alias("state"), "isbn13")
    )
    isbn_counts = classified.groupBy("isbn13").agg(F.count("*").alias("books_sharing"))
    return salted_join(classified, isbn_counts, ["isbn13"], "left").select(
        *classified.columns, "books_sharing"
    )


def cluster_editions(catalogue: DataFrame) -> DataFrame:
    """Cluster books that match on ISBN, or on both title and author, directly or transitively."""
    has_title_and_author = ~F.col("title").isin(*books.PLACEHOLDERS) & ~F.col(
        "author"
    ).isin(*books.PLACEHOLDERS)
    match_keys = F.array(
        F.when(F.isnotnull("isbn13"), F.array("isbn13")),
        F.when(has_title_and_author, F.array("title", "author")),
    )
    book_keys = _with_isbn13(catalogue).select(
        "book_id", F.explode(match_keys).alias("trait")
    )
    book_keys = materialize(book_keys.where(F.isnotnull("trait")))
    # Linking each book to the minimum book ID for its match key gives the same components as linking all pairs.
    hubs = (
        book_keys.groupBy("trait")
        .agg(F.min("book_id").alias("hub"), F.count("*").alias("books"))
        .where("books > 1")
    )
    edges = salted_join(book_keys, hubs, ["trait"]).select(
        F.col("book_id").alias("src"), F.col("hub").alias("dst")
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    clusters = salted_join(
        components, component_sizes, ["component"]
    ).withColumnRenamed("node", "book_id")
    return catalogue.join(clusters, "book_id", "left").select(
        "book_id",
        F.coalesce("component", "book_id").alias("work_id"),
        F.coalesce("size", F.lit(1)).alias("work_size"),
    )


def summarize_contributors(catalogue: DataFrame) -> DataFrame:
    """Aggregate book counts and ratings per author and translator. Scores are weighted by vote count."""
    roles = F.create_map(
        *(
            expr
            for role in ("author", "translator")
            for expr in (F.lit(role), F.col(role))
        )
    )
    contributors = (
        catalogue.withColumn("score", _score())
        .select(
            "book_id",
            "score",
            "rating_people",
            F.explode(roles).alias("person_role", "names"),
        )
        .withColumn("person", F.explode(books.distinct_names(F.col("names"))))
    )
    score = F.col("score")
    weight = F.when(score.isNotNull(), F.greatest("rating_people", F.lit(0))).otherwise(
        0
    )
    return contributors.groupBy("person_role", "person").agg(
        F.count("*").alias("books"),
        F.count(score).alias("rated_books"),
        F.sum(weight).alias("voters"),
        F.try_divide(F.sum(score * weight).cast("double"), F.sum(weight)).alias(
            "weighted_score"
        ),
        F.min_by(
            "book_id", F.when(score.isNotNull(), F.struct(-score, "book_id"))
        ).alias("best_book_id"),
    )


def summarize_publisher_years(catalogue: DataFrame) -> DataFrame:
    """Aggregate book counts, ratings and e-book counts per publisher and year. Unknown years are reported as 0."""
    return catalogue.groupBy(
        default_if_empty(F.col("publisher"), books.UNKNOWN).alias("publisher"),
        F.coalesce(books.publication_year(F.col("publish_date")), F.lit(0)).alias(
            "pub_year"
        ),
    ).agg(
        F.count("*").alias("books"),
        F.count(_score()).alias("rated_books"),
        F.try_divide(F.sum(_score()).cast("double"), F.count(_score())).alias(
            "mean_score"
        ),
        F.count_if(F.col("ebook_url") != "").alias("ebooks"),
    )


def compute_list_coverage(catalogue: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the harvested, failed and missing books linked from each tag list, across all of its pages."""
    list_page_url = urls.canonical(F.col("parent_url"))
    links = requests.where(urls.route(F.col("parent_url")) == "list").select(
        F.substring_index(list_page_url, "?", 1).alias("list_url"),
        urls.extract_book_id(F.col("url")).alias("book_id"),
    )
    listed_books = materialize(links.where(F.isnotnull("book_id")).distinct())
    book_statuses = catalogue.select("book_id", is_true(_is_failed()).alias("failed"))
    return (
        salted_join(listed_books, book_statuses, ["book_id"], "left")
        .groupBy("list_url")
        .agg(
            F.count("*").alias("books"),
            F.count_if(~F.col("failed")).alias("harvested"),
            F.count_if("failed").alias("failed"),
            F.count_if(F.isnull("failed")).alias("missing"),
        )
        .withColumn("harvested_pct", percentage(F.col("harvested"), F.col("books")))
    )


def find_recrawl_candidates(
    catalogue: DataFrame, log: DataFrame, stale_before: str
) -> DataFrame:
    """Return books whose row is failed, incomplete or stale, unless the log shows a later successful fetch."""
    title = F.col("title")
    crawl_time = F.col("crawl_time")
    reason = (
        F.when(_is_failed(), "failed")
        .when(title.isNull() | (title == books.UNKNOWN_TITLE), "incomplete")
        .when(crawl_time.isNull() | (crawl_time < stale_before), "stale")
    )
    candidates = catalogue.where(
        books.is_numeric_book_id(F.col("book_id")) & reason.isNotNull()
    )
    last_success = (
        log.where(succeeded())
        .groupBy(urls.extract_book_id(F.col("url")).alias("number"))
        .agg(F.max("ts").alias("ts"))
    )
    is_refetched = (F.col("book_id") == F.col("number")) & (
        crawl_time.isNull() | (format_timestamp(F.col("ts")) > crawl_time)
    )
    return candidates.join(last_success, is_refetched, "left_anti").select(
        "book_id", "url", "crawl_time", reason.alias("reason")
    )
