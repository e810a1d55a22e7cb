"""Case-insensitive title search for a single keyword or a table of saved search terms.

A single keyword is a simple filter. Saved terms are joined to titles on n-grams: each term is indexed by an n-gram
of its required literal, and the full pattern is only evaluated against titles containing that n-gram. Any number of
terms therefore takes one scan of the catalogue, and no terms are collected to the driver.
"""

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions.columns import apply_text_udf
from crawlshelf.functions.patterns import InvalidPattern, Pattern, compile_pattern
from crawlshelf.operators.sieve import BloomFilter
from crawlshelf.operators.skew import (
    salted_join_with_counts,
    salted_join,
    will_be_broadcast,
)
from crawlshelf.sources.scratch import materialize

# Each literal is indexed by an n-gram of the largest size that fits. Terms with no literal, such as '^\d+$', are
# indexed by the empty n-gram, which every title contains.
GRAM_SIZES = (0, 1, 2, 4, 8)

_ANALYSIS_TYPE = "struct<java string, literals array<string>, problem string>"
_DOT_ABOVE = "\u0307"


def search_by_title(
    catalogue: DataFrame, keyword: str | None, literal: bool = False
) -> DataFrame:
    """Return the books whose title matches the keyword. An empty keyword matches nothing; an invalid one raises."""
    if not keyword:
        return catalogue.limit(0)
    pattern = re.escape(keyword) if literal else keyword
    title = F.col("title")
    java_regex = _compile_search_pattern(pattern).for_jvm()
    return catalogue.where(
        title.rlike(java_regex)
        if java_regex
        else _matches_in_python(title, F.lit(pattern))
    )


def run_saved_searches(
    catalogue: DataFrame, terms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the matches (term_id, book_id, title) of all saved searches, and skipped terms with their `problem`."""
    escaped_keyword = F.regexp_replace("keyword", r"\p{Punct}", r"\\$0")
    terms = terms.select(
        "term_id",
        "keyword",
        F.when(F.col("is_literal"), escaped_keyword).otherwise(F.col("keyword")),
    )
    terms = terms.toDF("term_id", "keyword", "written").withColumn(
        "analysis", apply_text_udf(_analyse_pattern, "written", _ANALYSIS_TYPE)
    )
    analysed_terms = materialize(
        terms.select("term_id", "keyword", "written", "analysis.*")
    )
    skipped_terms = analysed_terms.where(F.isnotnull("problem")).select(
        "term_id", "keyword", "problem"
    )
    return (
        _match_indexed_terms(
            catalogue,
            materialize(_index_terms(analysed_terms.where(F.isnull("problem")))),
        ),
        skipped_terms,
    )


def _index_terms(terms: DataFrame) -> DataFrame:
    """Index each term by one `gram` per literal, the rarest across terms. `grams` lists all the term's index keys."""
    gram_size = F.array_max(
        F.filter(F.lit(list(GRAM_SIZES)), lambda size: size <= F.length("literal"))
    )
    literals = terms.select(
        "term_id",
        F.explode(F.array_distinct(F.transform("literals", _casefold_column))).alias(
            "literal"
        ),
    )
    candidate_grams = literals.withColumn(
        "gram", F.explode(_ngrams(F.col("literal"), gram_size))
    )
    rarest_grams = (
        salted_join_with_counts(
            candidate_grams,
            materialize(candidate_grams.groupBy("gram").count()),
            ["gram"],
        )
        .groupBy("term_id", "literal")
        .agg(F.min(F.struct("count", "gram"))["gram"].alias("gram"))
        .groupBy("term_id")
        .agg(F.sort_array(F.collect_set("gram")).alias("grams"))
    )
    return terms.join(rarest_grams, "term_id").select(
        "term_id", "written", "java", "grams", F.explode("grams").alias("gram")
    )


def _match_indexed_terms(catalogue: DataFrame, term_index: DataFrame) -> DataFrame:
    gram_sizes, needs_python = term_index.agg(
        F.collect_set(F.length("gram")), F.bool_or(F.isnull("java"))
    ).first()
    titles = catalogue.where(F.isnotnull("title")).select(
        "book_id", "title", _casefold_column(F.col("title")).alias("folded")
    )
    grams = F.concat(
        *(_ngrams(F.col("folded"), F.lit(size)) for size in sorted(gram_sizes or [0]))
    )
    postings = titles.withColumn("gram", F.explode_outer(grams))
    if not will_be_broadcast(term_index):
        postings = materialize(
            BloomFilter(term_index.select("gram")).candidates(postings)
        )
    # A title joins to a term once per shared n-gram. Deduplicate by keeping only the row for the first one.
    is_first_gram = F.get(
        F.filter("grams", lambda gram: F.contains("folded", gram)), 0
    ) == F.col("gram")
    matches = salted_join(postings, term_index, ["gram"]).where(
        is_first_gram & (F.isnull("java") | F.rlike("title", "java"))
    )
    if needs_python:
        matches = matches.where(
            _matches_in_python(
                F.col("title"), F.when(F.isnull("java"), F.col("written"))
            )
        )
    return matches.select("term_id", "book_id", "title")


def _ngrams(text: Column, size: Column) -> Column:
    """Return the distinct character n-grams of length `size`, or an empty array if the text is shorter."""
    placeholders = F.array_repeat(F.lit(0), F.length(text) - size + 1)
    return F.array_distinct(
        F.transform(placeholders, lambda _, offset: F.substring(text, offset + 1, size))
    )


def _casefold_column(text: Column) -> Column:
    """Case-fold each letter regardless of context. Drops the combining dot that lowercasing U+0130 produces."""
    return F.upper(F.replace(F.lower(text), F.lit(_DOT_ABOVE)))


def _casefold_text(text: str) -> str:
    return text.lower().replace(_DOT_ABOVE, "").upper()


def _compile_search_pattern(written: str) -> Pattern:
    return compile_pattern(written, ignore_case=True, strict_end=True, groups_read=0)


def _analyse_pattern(written: str | None) -> dict:
    if not written:
        return {"problem": "empty keyword"}
    try:
        pattern = _compile_search_pattern(written)
    except InvalidPattern as exc:
        return {"problem": str(exc)}
    return {"java": pattern.for_jvm(), "literals": pattern.required(_casefold_text)}


def _matches_in_python(title: Column, written: Column) -> Column:
    """Match titles in a Python UDF, for patterns the JVM cannot run. A null pattern matches any non-null title."""

    def match_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        compile_cached = lru_cache(4096)(_compile_search_pattern)

        def is_match(title: str | None, written: str | None) -> bool:
            return title is not None and (
                written is None or bool(compile_cached(written).matcher.search(title))
            )

        for titles, patterns in batches:
            yield pa.array(
                map(is_match, titles.to_pylist(), patterns.to_pylist()), pa.bool_()
            )

    return F.arrow_udf(match_batches, "boolean")(
        F.make_valid_utf8(title), F.make_valid_utf8(written)
    )
