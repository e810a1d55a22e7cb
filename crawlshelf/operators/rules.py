"""Extraction driven by a table of user-written, tiered regular expressions, and reports on how they fare.

The rules become one projection over the pages. A field is a COALESCE of its rules, so a page is spared the later
ones once one has hit, and a rule is tried only on pages that hold the literal it needs. Python is planned only for
the patterns that the JVM cannot run; tiers, defaults and cleaning are column expressions for those too.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from crawlshelf.functions import text, urls
from crawlshelf.functions.columns import evaluate_once, apply_text_udf
from crawlshelf.functions.patterns import InvalidPattern, Pattern, compile_pattern
from crawlshelf.operators.skew import first_per_group
from crawlshelf.sources.local import iter_row_chunks, local_table
from crawlshelf.sources.scratch import materialize

log = logging.getLogger(__name__)

# Limits the size of the query plan. Larger rule sets are split across multiple scans.
RULES_PER_SCAN = 500

_UNUSABLE_RULES_SCHEMA = "rule_id bigint, field_name string, problem string"


class ExtractionResult(NamedTuple):
    rows: DataFrame
    unusable: DataFrame
    """Rules that can never match, with the reason in the `problem` column."""


class _Rule(NamedTuple):
    rule_id: int
    field_name: str
    tier: int
    strip_tags: bool
    pattern: Pattern


def extract_fields(
    pages: DataFrame,
    rules: DataFrame,
    rules_per_scan: int = RULES_PER_SCAN,
    match_seconds: float | None = None,
) -> ExtractionResult:
    """Extract one row per page and field, with `field_value` and the `tier` that produced it (0 for the default).

    Matching has no timeout by default. To debug a rule that hangs, set `match_seconds`: all rules then run in
    Python, where they can be interrupted, and a timeout fails the job with an error naming the rule and page.
    """
    extraction = _apply_rules(pages, rules, False, rules_per_scan, match_seconds)
    return extraction._replace(
        rows=extraction.rows.withColumnRenamed("found", "field_value")
    )


def extract_links(
    pages: DataFrame,
    rules: DataFrame,
    rules_per_scan: int = RULES_PER_SCAN,
    match_seconds: float | None = None,
) -> ExtractionResult:
    """Extract one row per match of each field's first matching rule, with `pos`, `href` and the resolved `target`."""
    extraction = _apply_rules(pages, rules, True, rules_per_scan, match_seconds)
    target = F.when(
        urls.is_web_link(F.col("url")), urls.resolve(F.col("url"), F.col("href"))
    )
    matches = extraction.rows.select(
        "*", F.posexplode("found").alias("pos", "href")
    ).drop("found")
    return extraction._replace(
        rows=matches.withColumns({"pos": F.col("pos") + 1, "target": target})
    )


def _apply_rules(
    pages: DataFrame,
    rules: DataFrame,
    all_matches: bool,
    rules_per_scan: int,
    seconds: float | None,
) -> ExtractionResult:
    """Return the first matching rule's value as `found` for each page and field. A single scan needs no shuffle."""
    scans, unusable_dfs = [], []
    for chunk in iter_row_chunks(rules.orderBy("tier", "rule_id"), rules_per_scan):
        compiled_rules, errors = _compile_rules(chunk)
        defaults = {
            rule.field_name: None if all_matches else rule.default_value
            for rule in reversed(chunk)
        }
        if scans:
            scans[-1] = materialize(scans[-1])
        scans.append(
            _scan(pages, compiled_rules, defaults, all_matches, seconds).withColumn(
                "scan", F.lit(len(scans))
            )
        )
        unusable_dfs.append(
            local_table(pages.sparkSession, errors, _UNUSABLE_RULES_SCHEMA)
        )
    extracted = reduce(DataFrame.union, scans)
    if len(scans) > 1:
        extracted = first_per_group(
            extracted, [*pages.drop("html").columns, "field_name"], ["missed", "scan"]
        )
    return ExtractionResult(
        extracted.drop("missed", "scan"), reduce(DataFrame.union, unusable_dfs)
    )


def _compile_rules(rules: Sequence[Row]) -> tuple[list[_Rule], list[dict]]:
    """Return the compiled rules and an error record for each unusable rule."""
    compiled_rules, errors = [], []
    for rule in rules:
        try:
            if not (pattern := compile_pattern(rule.regex)).matcher.groups:
                raise InvalidPattern(f"regular expression {rule.regex!r} has no group")
            compiled_rules.append(
                _Rule(
                    rule.rule_id, rule.field_name, rule.tier, rule.strip_tags, pattern
                )
            )
        except InvalidPattern as exc:
            log.warning("rule %d is unusable: %s", rule.rule_id, exc)
            errors.append(
                {
                    "rule_id": rule.rule_id,
                    "field_name": rule.field_name,
                    "problem": str(exc),
                }
            )
    return compiled_rules, errors


def _scan(
    pages: DataFrame,
    rules: list[_Rule],
    defaults: dict[str, str | None],
    all_matches: bool,
    seconds: float | None,
) -> DataFrame:
    page_columns = pages.drop("html").columns
    value_type = "array<string>" if all_matches else "string"
    pages, groups = _extract_first_groups(pages, rules, all_matches, seconds)
    results_by_field = {name: [] for name in defaults}
    for rule, group in zip(rules, groups):
        value = (
            group
            if all_matches
            else text.trim_unicode(text.strip_tags(group) if rule.strip_tags else group)
        )
        result = evaluate_once(value, partial(_result_if_nonempty, rule, all_matches))
        results_by_field[rule.field_name].append(
            F.when(rule.pattern.may_match(F.col("html")), result)
        )
    fields = [
        F.coalesce(
            *results_by_field[name],
            _result_struct(name, F.lit(defaults[name]).cast(value_type), 0, True),
        )
        for name in results_by_field
    ]
    results = F.array(*fields).cast(
        f"array<struct<field_name string, found {value_type}, tier int, missed boolean>>"
    )
    # Use inline_outer: a plain inline makes Spark add a size filter, which would run the regexes twice per page.
    return pages.select(*page_columns, F.inline_outer(results)).where(
        F.isnotnull("missed")
    )


def _result_if_nonempty(rule: _Rule, is_list: bool, found: Column) -> Column:
    return F.when(
        F.size(found) > 0 if is_list else found != "",
        _result_struct(rule.field_name, found, rule.tier, False),
    )


def _result_struct(field_name: str, found: Column, tier: int, missed: bool) -> Column:
    values = {"field_name": field_name, "found": found, "tier": tier, "missed": missed}
    return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))


def _extract_first_groups(
    pages: DataFrame, rules: list[_Rule], all_matches: bool, seconds: float | None
) -> tuple[DataFrame, list[Column]]:
    """Return the pages with any helper column, and one expression per rule for group 1 of the first or all matches."""
    html = F.col("html")
    page_json = F.to_json(F.struct(*pages.drop("html").columns))
    groups = []
    python_patterns = []
    for rule in rules:
        if seconds is None and (
            java_regex := rule.pattern.for_jvm(all_matches, group_only=not all_matches)
        ):
            groups.append(
                F.call_function(
                    "regexp_extract_all" if all_matches else "regexp_extract",
                    html,
                    F.lit(java_regex),
                )
            )
            continue
        timeout_message = F.concat(
            F.lit(f"rule {rule.rule_id} takes more than {seconds} seconds on page "),
            page_json,
        )
        groups.append(
            F.coalesce(
                F.get("_matched", len(python_patterns)), F.raise_error(timeout_message)
            )
        )
        python_patterns.append(rule.pattern)
    if not python_patterns:
        return pages, groups
    match_fn = partial(
        _match_in_python,
        [pattern.matcher for pattern in python_patterns],
        all_matches,
        seconds,
    )
    candidate_html = F.when(
        F.greatest(
            F.lit(False), *(pattern.may_match(html) for pattern in python_patterns)
        ),
        html,
    )
    matches = apply_text_udf(
        match_fn,
        candidate_html,
        "array<array<string>>" if all_matches else "array<string>",
    )
    return pages.withColumn("_matched", matches), groups


def _match_in_python(
    matchers: list[regex.Pattern],
    all_matches: bool,
    seconds: float | None,
    html: str | None,
) -> list[str | list[str] | None] | None:
    """Emulate `regexp_extract` or `regexp_extract_all` for each pattern, with None for any that times out."""

    def extract_first_group(matcher: regex.Pattern) -> str | list[str] | None:
        captures = (match[1] or "" for match in matcher.finditer(html, timeout=seconds))
        try:
            return list(captures) if all_matches else next(captures, "")
        except TimeoutError:
            return None

    return None if html is None else list(map(extract_first_group, matchers))


def compute_tier_coverage(extracted: DataFrame) -> DataFrame:
    """Compute the count and share of pages that got their value from each tier, per field."""
    tier_counts = extracted.groupBy("field_name", "tier").agg(
        F.count("*").alias("page_count"), F.min("capture_id").alias("example_id")
    )
    page_share = F.col("page_count") / F.sum("page_count").over(
        Window.partitionBy("field_name")
    )
    return tier_counts.select(
        "field_name", "tier", "page_count", page_share.alias("page_share"), "example_id"
    )


def detect_drift(extracted: DataFrame, min_pages: int = 5) -> DataFrame:
    """Flag each host, day and field whose tier 1 match rate is less than half the rate over all earlier days."""
    daily_counts = extracted.groupBy(
        urls.host(F.col("url")).alias("host"),
        F.to_date("fetched_at").alias("fetch_day"),
        "field_name",
    ).agg(
        F.count("*").alias("page_count"), F.count_if(F.col("tier") == 1).alias("hits")
    )
    cumulative_window = Window.partitionBy("host", "field_name").orderBy("fetch_day")
    history = daily_counts.withColumns(
        {
            "earlier_pages": F.sum("page_count").over(cumulative_window)
            - F.col("page_count"),
            "earlier_hits": F.sum("hits").over(cumulative_window) - F.col("hits"),
        }
    )

    def multiply_as_decimal(left: str, right: str) -> Column:
        return F.col(left).cast("decimal(19,0)") * F.col(right)

    is_below_half_rate = multiply_as_decimal(
        "hits", "earlier_pages"
    ) * 2 < multiply_as_decimal("earlier_hits", "page_count")
    return history.withColumn(
        "drifted",
        (F.least("page_count", "earlier_pages") >= min_pages) & is_below_half_rate,
    )
