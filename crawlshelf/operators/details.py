"""Extract fields from book detail pages, in groups that can run individually or together in a single pass."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import markup
from crawlshelf.functions.books import NAME_SEPARATOR, UNKNOWN, UNKNOWN_TITLE
from crawlshelf.functions.text import (
    empty_to_null,
    first_match,
    is_full_match,
    default_if_empty,
    strip_tags,
    trim_unicode,
)

# CSS selectors for the detail page fields.
TITLE_SELECTOR = "h1 span"
COVER_SELECTOR = "div#mainpic a.nbg img"
INFO_BLOCK_SELECTOR = "div#info"
INFO_LABEL_SELECTOR = "span.pl"
SCORE_SELECTOR = "strong.rating_num"
VOTERS_LINK_SELECTOR = "a.rating_people span"
VOTERS_SUMMARY_SELECTOR = "div.rating_sum span"
COUNT_LINK_SELECTORS = {
    "comments_count": "div.mod-hd h2 a[href*=comments] span",
    "reviews_count": "div.mod-hd h2 a[href*=reviews] span",
}
EBOOK_LINK_SELECTOR = "div#buyinfo-printed li.ebook span.buy-info a"

# Field labels as they appear in the info block.
FIELD_LABELS = {
    "author": "作者",
    "translator": "译者",
    "publisher": "出版社",
    "publish_date": "出版年",
    "pages": "页数",
    "price": "定价",
    "binding": "装帧",
    "isbn": "ISBN",
    "subtitle": "副标题",
    "original_title": "原作名",
    "series": "丛书",
}

# Patterns for the tag list embedded in a script, a count ("all N entries") and the e-book price.
TAG_LIST_PATTERN = r"""criteria\s*=\s*['"]([^'"]+)['"]"""
COUNT_PATTERN = "全部([0-9]{1,9})条"
EBOOK_PRICE_PATTERN = r"(?U)¥\s*([0-9]+\.[0-9]+)"


class FieldGroup(NamedTuple):
    selections: dict[str, markup.Selection]
    fields: Callable[..., dict[str, Column]]
    """Builds the group's columns from the selection results, which are passed as keyword arguments."""


def extract(pages: DataFrame, groups: Sequence[FieldGroup]) -> DataFrame:
    """Replace `html` with the fields defined by `groups`. Tokenises each page once and requires no shuffle."""
    selections = {
        name: selection
        for group in groups
        for name, selection in group.selections.items()
    }
    fields = {}
    for group in groups:
        fields |= group.fields(
            **{name: F.col(f"_selected.{name}") for name in group.selections}
        )
    selected = pages.withColumn("_selected", markup.select(F.col("html"), **selections))
    return selected.withColumns(fields).drop("html", "_selected")


def _parse_title_and_cover(title: Column, covers: Column) -> dict[str, Column]:
    return {
        "title": default_if_empty(trim_unicode(title), UNKNOWN_TITLE),
        "cover_url": default_if_empty(F.get(covers, 0), ""),
    }


def build_contributor_fields(keep_spaces: bool = False) -> FieldGroup:
    """Build the author and translator fields. Spaces in names are removed, or collapsed if `keep_spaces` is set."""

    def normalize_name(name: Column) -> Column:
        return trim_unicode(
            F.regexp_replace(name, "[ \n]+", " " if keep_spaces else "")
        )

    def get_links_or_text(line: Column) -> Column:
        return F.when(F.size(line["links"]) > 0, line["links"]).otherwise(
            F.array(line["text"])
        )

    def extract_names(lines: Column, label: str) -> Column:
        first_line = F.slice(
            F.filter(lines, lambda line: line["label"].contains(label)), 1, 1
        )
        return F.array_remove(
            F.transform(
                F.flatten(F.transform(first_line, get_links_or_text)), normalize_name
            ),
            "",
        )

    def parse_contributors(lines: Column) -> dict[str, Column]:
        authors = extract_names(lines, FIELD_LABELS["author"])
        translators = extract_names(lines, FIELD_LABELS["translator"])
        return {
            "authors": authors,
            "translators": translators,
            "author": default_if_empty(F.array_join(authors, NAME_SEPARATOR), UNKNOWN),
            "translator": F.array_join(translators, NAME_SEPARATOR),
            "author_count": F.size(authors),
            "translator_count": F.size(translators),
        }

    return FieldGroup(
        {"lines": markup.labelled_lines(INFO_BLOCK_SELECTOR, INFO_LABEL_SELECTOR)},
        parse_contributors,
    )


def _parse_publication_info(blocks: Column) -> dict[str, Column]:
    info_html = F.array_join(blocks, "")

    def extract_field(
        field: str, value_pattern: str = "(.*?)(<br)", group: int = 1, prefix: str = ""
    ) -> Column:
        # If the first label's value is unterminated, so are any later ones; `.*` skips the remaining input.
        pattern = f"(?s){FIELD_LABELS[field]}:</span>{prefix}(?:{value_pattern}|.*)"
        return trim_unicode(F.regexp_extract(info_html, pattern, group))

    has_publisher = extract_field("publisher", group=2) != ""
    return {
        "publisher": F.when(
            has_publisher, trim_unicode(strip_tags(extract_field("publisher")))
        ).otherwise(UNKNOWN),
        **{
            field: extract_field(field)
            for field in ("publish_date", "pages", "price", "binding")
        },
        "isbn": extract_field("isbn", "(.*?)(?:<br|</div>)"),
        **{field: extract_field(field) for field in ("subtitle", "original_title")},
        "series": extract_field(
            "series",
            r"[^>]*+>(.*?)</\1>",
            group=2,
            prefix=r"\p{IsWhite_Space}*+<(span|a)(?=[\s>])",
        ),
    }


def _parse_rating(score: Column, linked: Column, summary: Column) -> dict[str, Column]:
    """Parse the score and voter count. A malformed linked count invalidates the rating, so the score is nulled."""
    linked = trim_unicode(linked)
    is_valid = is_full_match(linked, "[0-9]{1,9}")
    summary_count = F.when(linked.isNull(), first_match(summary, "([0-9]{1,9})"))
    source = (
        F.when(is_valid, "link")
        .when(~is_valid, "failed")
        .when(summary_count.isNotNull(), "summary")
        .otherwise("none")
    )
    return {
        "rating_score": F.when(
            linked.isNull() | is_valid, empty_to_null(trim_unicode(score))
        ),
        "rating_people": F.coalesce(
            F.when(is_valid, linked), summary_count, F.lit("0")
        ).cast("int"),
        "people_source": source,
    }


def _parse_tags(scripts: Column) -> dict[str, Column]:
    """Parse tags from script entries like '7:tag', skipping the '3:/' entry, which is the page's own path."""
    script = F.get(
        F.filter(scripts, lambda text: text.rlike("(?s)\\A[^>]*>.*?criteria")), 0
    )
    tokens = F.split(
        F.regexp_extract(default_if_empty(script, ""), TAG_LIST_PATTERN, 1), r"\|"
    )
    entries = F.filter(
        tokens, lambda token: token.contains(":") & ~token.startswith("3:/")
    )
    return {
        "js_tags": F.transform(entries, lambda entry: F.substring_index(entry, ":", -1))
    }


def _parse_counts(**texts: Column) -> dict[str, Column]:
    return {
        field: first_match(text, COUNT_PATTERN).cast("int")
        for field, text in texts.items()
    }


def _parse_ebook_offer(offer: Column, offer_links: Column) -> dict[str, Column]:
    return {
        "ebook_price": first_match(offer, EBOOK_PRICE_PATTERN),
        "ebook_url": empty_to_null(F.get(offer_links, 0)),
    }


TITLE_AND_COVER = FieldGroup(
    {
        "title": markup.own_text(TITLE_SELECTOR),
        "covers": markup.attributes(COVER_SELECTOR, "src"),
    },
    _parse_title_and_cover,
)
CONTRIBUTORS = build_contributor_fields()
PUBLICATION_INFO = FieldGroup(
    {"blocks": markup.elements(INFO_BLOCK_SELECTOR)}, _parse_publication_info
)
RATING = FieldGroup(
    {
        "score": markup.own_text(SCORE_SELECTOR),
        "linked": markup.own_text(VOTERS_LINK_SELECTOR),
        "summary": markup.own_text(VOTERS_SUMMARY_SELECTOR),
    },
    _parse_rating,
)
TAGS = FieldGroup({"scripts": markup.elements("script")}, _parse_tags)
COUNTS = FieldGroup(
    {
        field: markup.own_text(selector)
        for field, selector in COUNT_LINK_SELECTORS.items()
    },
    _parse_counts,
)
EBOOK_OFFER = FieldGroup(
    {
        "offer": markup.own_text(EBOOK_LINK_SELECTOR),
        "offer_links": markup.attributes(EBOOK_LINK_SELECTOR, "href"),
    },
    _parse_ebook_offer,
)
ALL_FIELD_GROUPS = (
    TITLE_AND_COVER,
    CONTRIBUTORS,
    PUBLICATION_INFO,
    RATING,
    TAGS,
    COUNTS,
    EBOOK_OFFER,
)
