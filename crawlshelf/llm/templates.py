"""Extract the main text of web pages by removing each site's template (Bar-Yossef and Rajagopalan, 2002).

Each block element's subtree gets two hashes: a content hash that includes its text, and a structural hash of its tags
and classes, which is stable when the text of a menu, advert or comment section changes. Spark counts the pages per host
that contain each hash, and frequent subtrees are removed. The article's container is frequent too, so the article is
located first, and neither it nor its ancestors are removed on a structural match.

Frequency counts cannot detect boilerplate on hosts with only a page or two, or a notice that appears on a single page.
A fallback based on hints in the markup handles these cases.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.llm.article import (
    Article,
    find_article,
    find_marked_boilerplate,
    find_menus,
)
from crawlshelf.llm.batches import apply_in_chunks, iter_chunks
from crawlshelf.llm.outline import LAYOUT_TAGS, Element, Outline, get_text_positions
from crawlshelf.operators.skew import salted_join
from crawlshelf.sources.scratch import materialize

HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"

_PAGE_HASHES_TYPE = pa.struct({"page": pa.int64(), "subtrees": pa.list_(pa.int64())})
_MAIN_TEXT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_template_chars": pa.int64(),
        "n_fallback_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum number and percentage of a host's distinct pages a subtree must appear on to count as recurring."""

    pages: int
    percent: int


def extract_main_texts(
    pages: DataFrame,
    outside: RecurrenceThreshold = RecurrenceThreshold(3, 40),
    inside: RecurrenceThreshold = RecurrenceThreshold(8, 80),
    fallback: bool = True,
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and per-step removed character counts for each (page_id, url, html) row.

    The text has one line per block, with character references decoded and whitespace collapsed. Articles can
    legitimately share a paragraph, so the threshold `inside` a declared article is stricter than the one `outside`. An
    article that mostly recurs is treated as a duplicate and kept intact. The `fallback` step then removes marked
    boilerplate and anything remaining outside a declared article.

    Null or empty pages yield empty text, and long pages are not truncated. Duplicate pages are counted once, but each
    gets an output row. Pages without a host have no template, and null ids pass through. Empty input gives empty
    output, and other columns are ignored.
    """

    def clean_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        unpack_cached = lru_cache(1024)(_unpack_hashes)
        for columns in batches:
            for chunk in iter_chunks(columns[0]):
                rows = zip(*(column[chunk].to_pylist() for column in columns))
                texts = [
                    _extract_main_text(
                        Outline(html), *map(unpack_cached, hashes), fallback
                    )
                    for html, *hashes in rows
                ]
                yield pa.array(texts, _MAIN_TEXT_TYPE)

    host = F.nullif(F.lower(F.regexp_extract("url", HOST_PATTERN, 1)), F.lit(""))
    markup = F.coalesce(F.make_valid_utf8("html"), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), markup.alias("html"))
    joined_df = salted_join(
        pages,
        materialize(detect_site_templates(count_subtrees(pages), outside, inside)),
        ["host"],
        "left",
    )
    clean_udf = F.arrow_udf(
        clean_batches, "text string, n_template_chars long, n_fallback_chars long"
    )
    return joined_df.withColumn(
        "cleaned", clean_udf("html", "outside", "inside")
    ).select("page_id", "url", "cleaned.*")


def count_subtrees(pages: DataFrame) -> DataFrame:
    """Return the `count` of distinct pages per `host` and `subtree` hash, with the host's `total` distinct pages."""
    page_hashes = apply_in_chunks(
        _hash_page_subtrees, "html", "page long, subtrees array<long>"
    )
    hashes_df = (
        pages.where("host is not null")
        .select("host", page_hashes.alias("census"))
        .select("host", "census.*")
    )
    hashes_df = materialize(
        hashes_df.groupBy("host", "page").agg(F.min("subtrees").alias("subtrees"))
    )
    counts = materialize(
        hashes_df.withColumn("subtree", F.explode("subtrees"))
        .groupBy("host", "subtree")
        .count()
    )
    return salted_join(
        counts,
        materialize(hashes_df.groupBy("host").agg(F.count("*").alias("total"))),
        ["host"],
    )


def detect_site_templates(
    counts: DataFrame, outside: RecurrenceThreshold, inside: RecurrenceThreshold
) -> DataFrame:
    """Return the hashes that meet each threshold, packed as eight bytes each, for every `host` with a template.

    Each list's length is bounded by the host's average number of hashes per page divided by the minimum page fraction.
    """
    count = F.col("count")
    total = F.col("total")
    thresholds = {"outside": outside, "inside": inside}
    is_recurring = {
        name: (count >= threshold.pages) & (100 * count >= threshold.percent * total)
        for name, threshold in thresholds.items()
    }
    return (
        counts.where(
            (count >= min(outside.pages, inside.pages))
            & (is_recurring["outside"] | is_recurring["inside"])
        )
        .groupBy("host")
        .agg(
            *(
                _pack_hashes(F.when(condition, F.col("subtree"))).alias(name)
                for name, condition in is_recurring.items()
            )
        )
    )


def _pack_hashes(hashes: Column) -> Column:
    """Aggregate a group's hashes into one binary value.

    The value is passed to the UDF with every page, and an array would need element-by-element conversion.
    """
    return F.listagg(F.unhex(F.lpad(F.hex(hashes), 16, "0")))


def _unpack_hashes(hashes: bytes | None) -> set[int]:
    return set(np.frombuffer(hashes or b"", ">i8").tolist())


def _hash_page_subtrees(markups: pa.Array) -> pa.Array:
    def collect_hashes(page: Outline) -> tuple[int, list[int]]:
        return page.digest, list(
            {
                subtree_hash
                for block in page.blocks
                for subtree_hash in (block.digest, block.skeleton)
            }
        )

    return pa.array(
        [collect_hashes(Outline(markup)) for markup in markups.to_pylist()],
        _PAGE_HASHES_TYPE,
    )


def _extract_main_text(
    page: Outline, outside_hashes: set[int], inside_hashes: set[int], fallback: bool
) -> tuple[str, int, int]:
    marked_boilerplate = find_marked_boilerplate(page)
    menus = find_menus(page)
    recurring = get_text_positions(
        [block for block in page.blocks if block.digest in outside_hashes]
    )
    article = find_article(page, marked_boilerplate, recurring)
    template_nodes = _find_template_nodes(
        page, article, menus, recurring, outside_hashes, inside_hashes
    )
    fallback_nodes = (
        _find_boilerplate_nodes(page, article, marked_boilerplate, menus)
        - template_nodes
        if fallback
        else set()
    )
    removed_nodes = template_nodes | fallback_nodes
    retained = (
        text
        for index, text in enumerate(page.pieces)
        if text is None or index not in removed_nodes
    )
    blocks = (
        "".join(block)
        for is_boundary, block in groupby(retained, lambda text: text is None)
        if not is_boundary
    )
    lines = (" ".join(block.split()) for block in blocks)
    return (
        "\n".join(filter(None, lines)),
        page.size_of(template_nodes),
        page.size_of(fallback_nodes),
    )


def _find_template_nodes(
    page: Outline,
    article: Article,
    menus: list[Element],
    recurring: set[int],
    outside_hashes: set[int],
    inside_hashes: set[int],
) -> set[int]:
    """Return the positions of text nodes that belong to the site template.

    Text is matched by content hash. Layout containers outside the article, and menus anywhere on the page, are also
    matched by structural hash.
    """
    if article.is_declared:
        article_nodes = {*article.span, *article.headline}
        recurring_inside = article_nodes & get_text_positions(
            [block for block in page.blocks if block.digest in inside_hashes]
        )
        recurring = recurring - article_nodes | (
            recurring_inside
            if 2 * page.size_of(recurring_inside) < page.size_of(article_nodes)
            else set()
        )
    containers = [
        block
        for block in page.blocks
        if block.name in LAYOUT_TAGS and block.skeleton in outside_hashes
    ]
    template_menus = [
        menu
        for menu in menus
        if menu.skeleton
        in (outside_hashes if article.is_beside(menu) else inside_hashes)
    ]
    containers, template_menus = list(filter(article.is_beside, containers)), [
        menu for menu in template_menus if menu not in article.holders
    ]
    return (
        recurring | get_text_positions(containers) | get_text_positions(template_menus)
    )


def _find_boilerplate_nodes(
    page: Outline,
    article: Article,
    marked_boilerplate: list[Element],
    menus: list[Element],
) -> set[int]:
    marked_nodes = get_text_positions(
        [element for element in marked_boilerplate if element not in article.holders]
    )
    if article.is_declared:
        return marked_nodes | set(range(len(page.pieces))) - {
            *article.span,
            *article.headline,
        }
    return marked_nodes | get_text_positions(list(filter(article.is_beside, menus)))
