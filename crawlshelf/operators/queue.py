"""Request queue operations: pending requests, scheduling and wait time metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlshelf.functions import times, urls
from crawlshelf.functions.columns import integer_divide
from crawlshelf.operators.frontier import QUEUE_ORDER
from crawlshelf.operators.hosts import DELAY_SECONDS
from crawlshelf.operators.running import (
    build_ordered_groups,
    row_number,
    running_max,
    running_sum,
)
from crawlshelf.operators.skew import first_per_group, top_overall, top_per_group
from crawlshelf.sources.scratch import materialize

# One minute's worth of fetches.
HOST_BUDGET = 12


def _priority_sort_key() -> Column:
    """Return an ascending sort key that puts the highest priority first."""
    return F.bitwise_not("priority")


def _serving_order() -> list[Column]:
    return [_priority_sort_key(), *map(F.col, QUEUE_ORDER)]


def _attempted_ids(log: DataFrame) -> DataFrame:
    return log.select("request_id").where(F.isnotnull("request_id")).distinct()


def _with_first_attempt(requests: DataFrame, log: DataFrame) -> DataFrame:
    return requests.join(
        log.groupBy("request_id").agg(F.min("ts").alias("first_attempt")),
        "request_id",
        "left",
    )


def waiting(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return the requests that were never attempted."""
    return requests.join(_attempted_ids(log), "request_id", "left_anti")


def get_next_batch(requests: DataFrame, batch_size: int) -> DataFrame:
    """Return the next requests to serve, with their rank in `place`."""
    return top_overall(requests, _serving_order(), batch_size)


def rank_by_serving_order(requests: DataFrame, *group_cols: str) -> DataFrame:
    """Add each stored request's rank within its group as `place`, ordered by priority, then age."""
    return (
        build_ordered_groups(requests, group_cols, _serving_order())
        .add(place=row_number())
        .rows
    )


def with_queue_date_range(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Add each request's `first_day` and `last_day` in the queue. `last_day` is null until it is attempted."""
    first_day = F.to_date("queued_at")
    attempt_day = F.to_date("first_attempt")
    date_cols = {
        "first_day": first_day,
        "last_day": F.when(
            F.isnotnull(attempt_day), F.greatest(first_day, attempt_day)
        ),
    }
    return (
        _with_first_attempt(requests, log).withColumns(date_cols).drop("first_attempt")
    )


def find_unattempted_requests(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Return one request per unattempted canonical URL. Requests with `bypass_dedup` are evaluated individually."""
    flagged = requests.join(
        _attempted_ids(log).withColumn("attempted", F.lit(True)), "request_id", "left"
    )
    bypass_dedup = F.col("bypass_dedup")
    dedup_keys = [
        F.when(bypass_dedup, F.col("request_id")),
        F.when(~bypass_dedup, urls.canonical(F.col("url"))),
    ]
    deduplicated = first_per_group(
        flagged, dedup_keys, QUEUE_ORDER, attempts=F.count("attempted")
    )
    return deduplicated.where("attempts = 0").select(requests.columns)


def rebuild_pending_queue(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Rebuild the queue after a restart by assigning a `queue_pos` to each row of `find_unattempted_requests`."""
    pending = materialize(
        find_unattempted_requests(requests.drop("parent_url"), log).drop("bypass_dedup")
    )
    return (
        build_ordered_groups(pending, [], _serving_order())
        .add(queue_pos=row_number())
        .rows
    )


def find_unrequested_links(links: DataFrame, requests: DataFrame) -> DataFrame:
    """Return admitted links that bypass deduplication or whose `fingerprint` matches no non-bypassing request."""
    seen_fingerprints = (
        requests.where("not bypass_dedup")
        .select(urls.fingerprint(F.col("url")).alias("fingerprint"))
        .distinct()
    )
    unseen_links = links.where("not bypass_dedup").join(
        seen_fingerprints, "fingerprint", "left_anti"
    )
    return links.where("bypass_dedup").unionByName(unseen_links)


def merge_queues(queues: Sequence[DataFrame], last_id: int) -> DataFrame:
    """Merge queues whose requests each have an `origin` and a `source_id`. New requests get ids after `last_id`."""
    requests = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), queues
    ).fillna({"pos": 0})
    sort_keys = [_priority_sort_key(), "queued_at", "origin", "source_id", "pos"]
    ranked = (
        build_ordered_groups(materialize(requests), [], sort_keys)
        .add(queue_pos=row_number())
        .rows
    )
    return ranked.withColumn(
        "request_id", F.coalesce("request_id", F.col("queue_pos") + last_id)
    )


def apply_host_budget(requests: DataFrame, budget: int = HOST_BUDGET) -> DataFrame:
    """Return each host's top `budget` URLs by priority, with their `slot` and the host's `deferred` URL count."""
    candidates = requests.groupBy("url").agg(F.max("priority").alias("priority"))
    candidates = materialize(candidates.withColumn("host", urls.host(F.col("url"))))
    top_urls = top_per_group(
        candidates, ["host"], [_priority_sort_key(), F.col("url")], budget, "slot"
    )
    deferred_counts = candidates.groupBy("host").agg(
        F.greatest(F.count("*") - budget, F.lit(0)).alias("deferred")
    )
    return top_urls.join(deferred_counts, "host").select(
        "host", "slot", "url", "priority", "deferred"
    )


def compute_earliest_fetch_times(
    requests: DataFrame, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Compute each request's earliest fetch time, keeping fetches to a host at least `delay_seconds` apart.

    The recurrence t[n] = max(queued[n], t[n-1] + delay) unrolls to n * delay plus the running maximum of
    queued[k] - k * delay, so no host has to be processed sequentially in a single task.
    """
    with_host = requests.select(
        "request_id", urls.host(F.col("url")).alias("host"), "queued_at", "priority"
    )
    offset = times.seconds(F.col("host_pos") * delay_seconds)
    return (
        build_ordered_groups(
            with_host, ["host"], ["queued_at", _priority_sort_key(), "request_id"]
        )
        .add(host_pos=row_number())
        .add(anchor=running_max(F.col("queued_at") - offset))
        .rows.select(
            "request_id",
            "host",
            "host_pos",
            (F.col("anchor") + offset).alias("fetch_at"),
        )
    )


def summarize_wait_times(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum wait for the first attempt, per kind and priority."""
    wait, count = F.col("wait"), F.col("count")
    group_cols = ["kind", "priority"]
    wait_seconds = times.seconds_between(
        F.col("queued_at"), F.col("first_attempt")
    ).alias("wait")
    histogram = materialize(
        _with_first_attempt(requests, log).groupBy(*group_cols, wait_seconds).count()
    )
    attempted_count = F.when(wait.isNotNull(), count).otherwise(0)
    cumulative = build_ordered_groups(histogram, group_cols, ["wait"]).add(
        up_to=running_sum(attempted_count),
        from_on=running_sum(attempted_count, backward=True),
    )
    # A median candidate has at least half of the wait times at or below it, and half at or above it.
    half_count = integer_divide(F.col("up_to") + F.col("from_on") - count + 1, 2)
    median_candidate = F.when(F.least("up_to", "from_on") >= half_count, wait)
    return cumulative.rows.groupBy(group_cols).agg(
        F.sum(count).alias("requests"),
        F.sum(attempted_count).alias("attempted"),
        F.try_divide(F.sum(wait * count).cast("double"), F.sum(attempted_count)).alias(
            "mean_wait_s"
        ),
        F.avg(median_candidate).cast("double").alias("median_wait_s"),
        F.max(wait).cast("double").alias("max_wait_s"),
    )


def backlog(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Count the requests enqueued and dequeued per host and hour, and those still pending at the end of the hour."""
    dequeued_at = F.when(
        F.isnotnull("first_attempt"), F.greatest("first_attempt", "queued_at")
    )
    events = _with_first_attempt(
        requests.withColumn("host", urls.host(F.col("url"))), log
    ).select(
        "host", F.posexplode(F.array("queued_at", dequeued_at)).alias("leaving", "at")
    )
    hourly_counts = (
        events.where(F.isnotnull("at"))
        .groupBy(
            "host", times.period_start(F.col("at"), times.HOUR).alias("hour_start")
        )
        .agg(
            F.sum(1 - F.col("leaving")).alias("entered"),
            F.sum("leaving").alias("served"),
        )
    )
    cumulative_window = Window.partitionBy("host").orderBy("hour_start")
    return hourly_counts.withColumn(
        "backlog", F.sum(F.col("entered") - F.col("served")).over(cumulative_window)
    )
