"""Build and process book records before they are merged into the catalogue.

A record is sparse. Its `present` column lists the fields it sets, because setting a field to null (the rating
was removed) differs from omitting it (the page showed no comment count).
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import urls
from crawlshelf.functions.books import FETCH_FAILED, PARSE_FAILED, PLACEHOLDERS
from crawlshelf.functions.columns import map_lookup
from crawlshelf.functions.times import format_timestamp
from crawlshelf.operators import details
from crawlshelf.operators.pages import classify
from crawlshelf.schemas import BOOK_FIELDS
from crawlshelf.sources.local import local_table

ERROR_FIELDS = ("book_id", "url", "title", "error_info", "crawl_time")
OPTIONAL_FIELDS = ("comments_count", "reviews_count", "ebook_price", "ebook_url")
REGULAR_FIELDS = tuple(
    name for name in BOOK_FIELDS if name not in (*OPTIONAL_FIELDS, "error_info")
)

# The catalogue's error messages for DNS failures and timeouts.
ERROR_MESSAGES = {"dns": "DNS解析失败", "timeout": "请求超时"}
NO_MARKUP = "no markup"


def with_field_flags(records: DataFrame) -> DataFrame:
    """Encode `present` as a `field_flags` bit mask, so `is_field_set` need not scan the array for every field."""
    field_names_sql = ", ".join(map(repr, BOOK_FIELDS))
    flag_sql = f"shiftleft(1, int(coalesce(array_position(array({field_names_sql}), field), 0)))"
    return records.withColumn(
        "field_flags",
        F.expr(f"aggregate(present, 0, (flags, field) -> flags | {flag_sql})"),
    )


def is_field_set(field: str) -> Column:
    """Check whether a record sets the field. Requires the bit mask from `with_field_flags`."""
    return F.expr(f"getbit(field_flags, {list(BOOK_FIELDS).index(field) + 1}) = 1")


def has_key() -> Column:
    return F.isnotnull("book_id") & (F.col("book_id") != "")


def record_time() -> Column:
    """Return the crawl time, falling back to the sink arrival time. Unlike the wall clock, this is deterministic."""
    return F.coalesce("crawl_time", format_timestamp(F.col("received_at")))


def parse_pages(
    pages: DataFrame,
    field_groups: Sequence[details.FieldGroup] = details.ALL_FIELD_GROUPS,
) -> DataFrame:
    """Extract book fields from detail pages and add a rejection `reason` to unusable pages, reading each body once.

    The result is far smaller than the input, so materialize it if it is reused. Also supports streaming DataFrames.
    """
    is_detail = F.col("kind") == "detail"
    is_ok = F.col("verdict") == "ok"
    reason = F.when(~is_ok, F.col("verdict")).when(
        is_detail & ~F.col("html").contains("<"), NO_MARKUP
    )
    classified = classify(pages).select(
        "capture_id",
        "url",
        "kind",
        "fetched_at",
        "node",
        reason.alias("reason"),
        "html",
    )
    return details.extract(
        classified.withColumn(
            "html", F.when(is_detail & F.isnull("reason"), F.col("html"))
        ),
        field_groups,
    )


def _as_records(
    df: DataFrame,
    origin: str,
    source_id_col: str,
    fields: Sequence[str],
    optional_fields: Sequence[str] = (),
) -> DataFrame:
    """Build sparse records that always set `fields`, and set `optional_fields` only where they are not null."""
    values = [
        (
            name
            if name in (*fields, *optional_fields)
            else f"CAST(NULL AS {data_type}) AS {name}"
        )
        for name, data_type in BOOK_FIELDS.items()
    ]
    present = [
        *(f"'{name}'" for name in fields),
        *(f"IF({name} IS NULL, NULL, '{name}')" for name in optional_fields),
    ]
    return df.selectExpr(
        f"'{origin}' AS origin",
        f"{source_id_col} AS source_id",
        "node",
        "received_at",
        *values,
        f"array_compact(array({', '.join(present)})) AS present",
    )


def _identity_columns(key_prefix: str, time_col: str) -> dict[str, Column]:
    key = urls.record_key(F.col("url"), key_prefix)
    return {
        "book_id": key,
        "crawl_time": format_timestamp(F.col(time_col)),
        "received_at": F.col(time_col),
    }


def from_pages(parsed: DataFrame) -> DataFrame:
    """Build a 'success' record for each usable detail page from `parse_pages`."""
    books = parsed.where("kind = 'detail' and reason is null").withColumns(
        _identity_columns("unknown", "fetched_at")
    )
    return _as_records(books, "success", "capture_id", REGULAR_FIELDS, OPTIONAL_FIELDS)


def from_unparsable_pages(parsed: DataFrame) -> DataFrame:
    """Build a 'parse_error' record for each otherwise usable detail page that is not HTML, e.g. an undecoded body."""
    values = _identity_columns("error", "fetched_at") | {
        "title": F.lit(PARSE_FAILED),
        "error_info": F.col("reason"),
    }
    unparsable = parsed.where(F.col("reason") == NO_MARKUP).withColumns(values)
    return _as_records(unparsable, "parse_error", "capture_id", ERROR_FIELDS)


def from_failures(log: DataFrame) -> DataFrame:
    """Build a 'fetch_error' record for each failed attempt. Streaming input is not deduplicated."""
    error_kind = F.col("error_kind")
    http_message = F.when(
        error_kind == "http", F.concat_ws(" ", F.lit("HTTP"), "status")
    )
    reason = F.coalesce(
        http_message, map_lookup(error_kind, ERROR_MESSAGES), "message", F.lit("")
    )
    failures = log.where(error_kind.isNotNull()).select(
        "event_id", "url", "ts", "node", reason.alias("error_info")
    )
    failures = failures if log.isStreaming else failures.distinct()
    values = _identity_columns("failed", "ts") | {"title": F.lit(FETCH_FAILED)}
    return _as_records(
        failures.withColumns(values), "fetch_error", "event_id", ERROR_FIELDS
    )


def harvest(parsed: DataFrame, log: DataFrame) -> DataFrame:
    """Union the success, parse error and fetch error records under one schema."""
    return (
        from_pages(parsed)
        .unionByName(from_unparsable_pages(parsed))
        .unionByName(from_failures(log))
    )


def set_aside(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.isnotnull("reason")).select(
        "capture_id", "url", "kind", "fetched_at", "reason"
    )


@dataclass(frozen=True)
class Stage:
    """A numbered pipeline stage that drops records matching `drops` and applies `updates` to the rest."""

    number: int
    drops: Callable[[], Column] | None = None
    updates: Callable[[], dict[str, Column]] | None = None


def _fill_crawl_time() -> dict[str, Column]:
    return {"time_filled": F.isnull("crawl_time"), "crawl_time": record_time()}


STANDARD_STAGES = (
    Stage(100, drops=lambda: ~has_key()),
    Stage(200, drops=lambda: F.array_contains("present", "error_info")),
    Stage(300, updates=_fill_crawl_time),
)


def run_stages(records: DataFrame, stages: Iterable[Stage]) -> DataFrame:
    """Apply stages by ascending number. Dropped records are kept, marked with `dropped_at` and no longer updated."""
    records = records.withColumn("dropped_at", F.lit(None).cast("int"))
    is_active = F.isnull("dropped_at")
    for stage in sorted(stages, key=lambda stage: stage.number):
        if stage.drops:
            records = records.withColumn(
                "dropped_at",
                F.coalesce("dropped_at", F.when(stage.drops(), stage.number)),
            )
        if stage.updates:
            existing_cols = {name: F.col(name) for name in records.columns}
            updates = {
                name: F.when(is_active, value).otherwise(existing_cols.get(name))
                for name, value in stage.updates().items()
            }
            records = records.withColumns(updates)
    return records


def field_coverage(records: DataFrame) -> DataFrame:
    """Count the records in which each field is absent, null, a placeholder or filled."""
    field_names = F.lit(list(BOOK_FIELDS))
    states = F.zip_with(
        field_names,
        F.array(*map(_value_state, BOOK_FIELDS)),
        lambda name, state: F.when(F.array_contains("present", name), state).otherwise(
            "a"
        ),
    )
    # State patterns have low cardinality, so aggregate by pattern before exploding into fields.
    patterns = (
        records.select("event_id", F.array_join(states, "").alias("pattern"))
        .distinct()
        .groupBy("pattern")
        .count()
    )
    zero_count_row = local_table(
        records.sparkSession,
        [{"pattern": "", "count": 0}],
        "pattern string, count bigint",
    )
    fields = patterns.union(zero_count_row).select(
        "*", F.posexplode(field_names).alias("index", "field_name")
    )

    def count_state(state: str) -> Column:
        return F.sum(
            F.when(
                F.substring("pattern", F.col("index") + 1, 1) == state[0],
                F.col("count"),
            ).otherwise(0)
        )

    return fields.groupBy("field_name").agg(
        *(
            count_state(state).alias(f"{state}_count")
            for state in ("absent", "null", "placeholder", "filled")
        ),
        F.try_divide(count_state("filled"), F.sum("count")).alias("filled_share"),
    )


def _value_state(field: str) -> Column:
    """Return 'n' for null, 'p' for a placeholder or 'f' for a filled field."""
    value = F.col(field)
    if BOOK_FIELDS[field] == "string":
        is_placeholder = value.isin(*PLACEHOLDERS)
    else:
        is_placeholder = {
            "js_tags": F.size(value) == 0,
            "rating_people": value == 0,
        }.get(field, F.lit(False))
    return F.when(F.isnull(value), "n").when(is_placeholder, "p").otherwise("f")
