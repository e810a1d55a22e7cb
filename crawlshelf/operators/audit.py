"""Trace each book from the request queue to the catalogue to find where books drop out of the crawl."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import books, urls
from crawlshelf.functions.columns import is_true
from crawlshelf.operators.attempts import succeeded
from crawlshelf.operators.pages import is_ok


def stages(
    requests: DataFrame,
    log: DataFrame,
    pages: DataFrame,
    records: DataFrame,
    catalogue: DataFrame,
) -> DataFrame:
    """For each numeric book ID, return per-table counts, the last `stage` reached and whether it is catalogued."""
    url_book_id = urls.extract_book_id(F.col("url"))
    numeric_book_id = F.when(
        books.is_numeric_book_id(F.col("book_id")), F.col("book_id")
    )

    def select_flags(df: DataFrame, book_id: Column, **flags: Column) -> DataFrame:
        flagged = df.select(
            book_id.alias("book_id"),
            *(flag.alias(name) for name, flag in flags.items())
        )
        flagged = flagged.where(F.isnotnull("book_id"))
        return flagged.distinct().drop("event_id") if "event_id" in flags else flagged

    event_id = F.col("event_id")
    is_valid_record = ~is_true(F.array_contains("present", "error_info"))
    stage_dfs = [
        select_flags(requests, url_book_id, requested=F.lit(True)),
        select_flags(log, url_book_id, event_id=event_id, succeeded=succeeded()),
        select_flags(pages, url_book_id, usable=is_ok()),
        select_flags(records, numeric_book_id, event_id=event_id, good=is_valid_record),
        select_flags(
            catalogue,
            numeric_book_id,
            titled=~F.col("title").isin(books.FETCH_FAILED, books.PARSE_FAILED),
        ),
    ]
    stage = (
        F.when(F.bool_or("good"), "recorded")
        .when(F.bool_or("usable"), "no_record")
        .when(F.bool_or("succeeded"), "no_page")
        .when(F.count(F.coalesce("succeeded", "usable", "good")) > 0, "failed")
        .when(F.bool_or("requested"), "not_fetched")
        .otherwise("not_requested")
    )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            stage_dfs,
        )
        .groupBy("book_id")
        .agg(
            F.count("requested").alias("requests"),
            F.count("succeeded").alias("attempts"),
            F.count_if("succeeded").alias("successes"),
            F.count_if("usable").alias("usable_pages"),
            F.count_if("good").alias("good_records"),
            stage.alias("stage"),
            is_true(F.bool_or("titled")).alias("catalogued"),
        )
    )
