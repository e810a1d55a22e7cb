"""Parse free-form book fields into typed values."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlshelf.functions.text import first_match, is_full_match

# Placeholders for missing catalogue values: "unknown", "unknown title", "fetch failed" and "parse failed".
UNKNOWN = "未知"
UNKNOWN_TITLE = "未知标题"
FETCH_FAILED = "请求失败"
PARSE_FAILED = "解析出错"
PLACEHOLDERS = ("", UNKNOWN, UNKNOWN_TITLE, FETCH_FAILED, PARSE_FAILED)

NAME_SEPARATOR = " / "

_YEAR_AND_MONTH = "^([0-9]{4})(?:[-./年]([0-9]{1,2}))?"


def score(rating_score: Column) -> Column:
    """Parse the rating as a decimal, returning null for an unrated book."""
    return F.when(
        is_full_match(rating_score, r"[0-9]{1,2}(\.[0-9])?"),
        rating_score.try_cast("decimal(3,1)"),
    )


def is_numeric_book_id(book_id: Column) -> Column:
    """Check whether the id came from a detail URL, as opposed to a synthetic key for a URL with no numeric id."""
    return is_full_match(book_id, "[0-9]+")


def distinct_tags(tags: Column) -> Column:
    return F.array_except(tags, F.array(F.lit(""), F.lit(None).cast("string")))


def distinct_names(names: Column) -> Column:
    return F.array_except(
        F.split(names, NAME_SEPARATOR), F.array(F.lit(""), F.lit(UNKNOWN))
    )


def publication_year(publish_date: Column) -> Column:
    return first_match(publish_date, _YEAR_AND_MONTH).cast("int")


def publication_month(publish_date: Column) -> Column:
    month = first_match(publish_date, _YEAR_AND_MONTH, 2).cast("int")
    return F.when(month.between(1, 12), month)


def page_count(pages: Column) -> Column:
    return first_match(F.replace(pages, F.lit(",")), "([0-9]{1,9})").cast("int")


def price_amount(price: Column) -> Column:
    return first_match(
        F.replace(price, F.lit(",")), r"([0-9]{1,9}(\.[0-9]{1,2})?)"
    ).cast("decimal(11,2)")


def currency(price: Column) -> Column:
    currency_code = (
        F.when(price.contains("NT$"), "TWD")
        .when(price.contains("USD") | price.contains("$"), "USD")
        .when(price.contains("円"), "JPY")
        .otherwise("CNY")
    )
    return F.when(price.rlike("[0-9]"), currency_code)


def normalize_isbn(isbn: Column) -> Column:
    """Strip hyphens and spaces from an ISBN and uppercase the 'x' check digit."""
    return F.translate(isbn, "x- ", "X")


def isbn13(isbn: Column) -> Column:
    """Convert a normalized ISBN-10 or ISBN-13 to ISBN-13, returning null if the format or check digit is invalid."""
    prefixed = F.concat(F.lit("978"), F.substring(isbn, 1, 9))
    check_digit = F.pmod(-_weighted_digit_sum(prefixed, [1, 3] * 6), F.lit(10))
    is_valid_13 = is_full_match(isbn, "97[89][0-9]{10}") & (
        _weighted_digit_sum(isbn, [1, 3] * 6 + [1]) % 10 == 0
    )
    is_valid_10 = is_full_match(isbn, "[0-9]{9}[0-9X]") & (
        _weighted_digit_sum(isbn, [*range(10, 0, -1)]) % 11 == 0
    )
    return F.when(is_valid_13, isbn).when(
        is_valid_10, F.concat(prefixed, check_digit.cast("string"))
    )


def _weighted_digit_sum(digits: Column, weights: list[int]) -> Column:
    values = (
        F.position(F.substring(digits, index + 1, 1), F.lit("123456789X"))
        for index in range(len(weights))
    )
    return reduce(add, (value * weight for value, weight in zip(values, weights)))
