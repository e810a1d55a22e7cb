"""Fetch attempts per URL: the retry ledger and each URL's current state."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import times
from crawlshelf.functions.columns import is_true, percentage
from crawlshelf.operators.pages import classify, is_ok
from crawlshelf.operators.running import (
    next_non_null,
    build_ordered_groups,
    row_number,
    previous_non_null,
    running_sum,
)
from crawlshelf.operators.skew import HotKeys
from crawlshelf.sources.scratch import materialize

# HTTP statuses that trigger a retry, and the retry limit per URL.
RETRYABLE_STATUSES = (403, 404, 408, 429, 500, 502, 503, 504)
MAX_RETRIES = 3
# HTTP statuses indicating that the host is blocking the crawler.
BLOCKING_STATUSES = (403, 429)


@dataclass(frozen=True)
class RetryDelays:
    """Retry delays in seconds. Delays after a blocked page are jittered to avoid synchronized retries."""

    attempt: float = 10
    shortest_page: float = 5
    longest_page: float = 15

    def for_page(self, capture_id: Column) -> Column:
        """Return a deterministic delay, uniformly distributed over the range at millisecond resolution."""
        if self.longest_page < self.shortest_page:
            raise ValueError("the longest wait is shorter than the shortest")
        id_hash = F.conv(
            F.substring(F.md5(capture_id.cast("string")), 1, 8), 16, 10
        ).cast("bigint")
        num_buckets = round(1000 * (self.longest_page - self.shortest_page)) + 1
        return times.seconds(self.shortest_page + id_hash % num_buckets / 1000)


def succeeded() -> Column:
    return F.col("status").eqNullSafe(200)


def is_retryable() -> Column:
    return F.col("status").isin(*RETRYABLE_STATUSES)


def blocked() -> Column:
    return is_true(F.col("status").isin(*BLOCKING_STATUSES))


def deduplicate_attempts(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select distinct rows of `event_id` and `columns`, since the log may contain duplicates."""
    return log.select("event_id", *columns).distinct()


def _retry_action(max_retries: int) -> Column:
    return F.when(F.col("attempt_no") <= max_retries, "retry").otherwise("give_up")


def build_retry_ledger(log: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Number each URL's retryable attempts across all workers. A success does not reset the count."""
    retryable = materialize(
        deduplicate_attempts(log.where(is_retryable()), "url", "ts", "status")
    )
    numbered = (
        build_ordered_groups(retryable, ["url"], ["ts", "event_id"])
        .add(attempt_no=row_number())
        .rows
    )
    return numbered.withColumn("action", _retry_action(max_retries))


def build_page_retries(pages: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Number each URL's unusable pages and flag whether a usable page was fetched later."""
    classified = materialize(
        classify(pages).select("capture_id", "url", "kind", "verdict", "fetched_at")
    )
    is_usable = F.col("verdict") == "ok"
    history = build_ordered_groups(
        classified, ["url"], ["fetched_at", "capture_id"]
    ).add(
        attempt_no=running_sum((~is_usable).cast("int")),
        next_ok=next_non_null(F.when(is_usable, F.col("capture_id"))),
    )
    outcome_cols = {
        "action": _retry_action(max_retries),
        "recovered": F.isnotnull("next_ok"),
    }
    return history.rows.where(~is_usable).withColumns(outcome_cols).drop("next_ok")


def _retry_columns(due_at: Column) -> list[Column | str]:
    """Return the columns of a retry request, preserving `kind` so the page is routed to the same parser."""
    null_parent_url = F.lit(None).cast("string").alias("parent_url")
    flags = F.lit(0).alias("priority"), F.lit(True).alias("bypass_dedup")
    return ["url", "kind", *flags, null_parent_url, due_at.alias("queued_at")]


def retry_requests(
    retries: DataFrame, delays: RetryDelays = RetryDelays()
) -> DataFrame:
    """Build requests from the output of `build_page_retries`, each queued after its retry delay."""
    due_at = F.col("fetched_at") + delays.for_page(F.col("capture_id"))
    return retries.where(F.col("action") == "retry").select(
        "capture_id", *_retry_columns(due_at), "attempt_no"
    )


def schedule_retries(
    log: DataFrame,
    pages: DataFrame,
    delays: RetryDelays = RetryDelays(),
    max_retries: int = MAX_RETRIES,
) -> DataFrame:
    """Schedule the retries that `build_retry_ledger` and `build_page_retries` identify.

    `due_at` is when the retry is due, and `retried_at` is when its URL was next fetched.
    """
    columns = ("source_id", "origin", "url", "kind", "failed_at", "failed")
    attempts = deduplicate_attempts(
        log, F.lit("attempt"), "url", "kind", "ts", is_true(is_retryable())
    )
    captures = pages.select(
        "capture_id", F.lit("page"), "url", "kind", "fetched_at", ~is_ok()
    )
    fetches = materialize(attempts.toDF(*columns).union(captures))
    is_page = F.col("origin") == "page"
    failed = F.col("failed")
    history = build_ordered_groups(
        fetches, ["url"], ["failed_at", "origin", "source_id"]
    ).add(
        bad_pages=running_sum((failed & is_page).cast("int")),
        bad_attempts=running_sum((failed & ~is_page).cast("int")),
        retried_at=next_non_null(F.col("failed_at")),
    )
    retry_no = F.when(is_page, F.col("bad_pages")).otherwise(F.col("bad_attempts"))
    delay = F.when(is_page, delays.for_page(F.col("source_id"))).otherwise(
        times.seconds(delays.attempt)
    )
    return history.rows.where(failed & (retry_no <= max_retries)).select(
        "origin",
        "source_id",
        "url",
        "kind",
        retry_no.cast("int").alias("retry_no"),
        "failed_at",
        (F.col("failed_at") + delay).alias("due_at"),
        "retried_at",
    )


def get_pending_retry_requests(scheduled: DataFrame) -> DataFrame:
    """Build requests for the retries from `schedule_retries` that have no subsequent fetch yet."""
    return scheduled.where(F.isnull("retried_at")).select(
        "origin", "source_id", *_retry_columns(F.col("due_at"))
    )


def given_up(retries: DataFrame) -> DataFrame:
    """Return the URLs from `build_page_retries` that have exhausted their retries."""
    return (
        retries.where(F.col("action") == "give_up")
        .groupBy("url")
        .agg(
            F.max("attempt_no").alias("unusable_pages"),
            F.min("fetched_at").alias("gave_up_at"),
        )
    )


def compute_retry_success_rates(log: DataFrame) -> DataFrame:
    """Compute retry success rates by retry number and the status of the previous attempt.

    Retries after a request's first success are excluded.
    """
    attempts = materialize(
        deduplicate_attempts(
            log.where(F.isnotnull("request_id")), "request_id", "ts", "status"
        )
    )
    history = build_ordered_groups(attempts, ["request_id"], ["ts", "event_id"]).add(
        attempt_no=row_number(),
        before=previous_non_null(F.struct("status")),
        served=previous_non_null(F.when(succeeded(), True)),
    )
    retry_no = (F.col("attempt_no") - 1).cast("int")
    return (
        history.rows.where(F.isnotnull("before") & F.isnull("served"))
        .groupBy(
            F.col("before.status").alias("after_status"), retry_no.alias("retry_no")
        )
        .agg(F.count("*").alias("retries"), F.count_if(succeeded()).alias("successes"))
        .withColumn("success_pct", percentage(F.col("successes"), F.col("retries")))
    )


def summarize_url_outcomes(log: DataFrame) -> DataFrame:
    """Summarize each URL's totals, latest attempt and failures since its last success."""
    order_key = F.struct("ts", "event_id")
    last_success = (
        log.where(succeeded())
        .groupBy("url")
        .agg(F.max(order_key).alias("last_success"))
    )
    attempts = deduplicate_attempts(log, "url", "ts", "status", "error_kind")
    return (
        HotKeys(log, ["url"])
        .join(attempts, last_success, "left")
        .groupBy("url")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(succeeded()).alias("successes"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.max_by("status", order_key).alias("last_status"),
            F.max_by("error_kind", order_key).alias("last_error_kind"),
            F.count_if(
                F.isnull("last_success") | (order_key > F.col("last_success"))
            ).alias("failures_since_success"),
        )
    )
