"""Per-host crawl metrics: availability, errors, politeness, throttling and blocking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import times, urls
from crawlshelf.functions.columns import is_true, percentage
from crawlshelf.operators.attempts import blocked, deduplicate_attempts, succeeded
from crawlshelf.operators.running import (
    next_non_null,
    build_ordered_groups,
    running_sum,
)
from crawlshelf.sources.scratch import materialize

# Minimum delay between consecutive fetches from the same host.
DELAY_SECONDS = 5
# Throttling settings: the target average of in-flight requests per host, and the maximum delay.
TARGET_CONCURRENCY = 0.2
MAX_DELAY_SECONDS = 30


def get_host_attempts(fetch_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated attempts with `host` in place of the full URL."""
    return deduplicate_attempts(
        fetch_log, urls.host(F.col("url")).alias("host"), *columns
    )


def compute_availability(fetch_log: DataFrame) -> DataFrame:
    """Compute the fetch success rate per worker and host."""
    attempts = F.count("*")
    successes = F.count_if(succeeded())
    return (
        get_host_attempts(fetch_log, "node", "ts", "status")
        .groupBy("node", "host")
        .agg(
            attempts.alias("attempts"),
            successes.alias("successes"),
            percentage(successes, attempts).alias("availability_pct"),
            F.max(F.when(succeeded(), F.col("ts"))).alias("last_success"),
        )
    )


def count_errors(fetch_log: DataFrame) -> DataFrame:
    """Count failed attempts per day, host and cause."""
    cause = (
        F.when(F.col("error_kind").isin("dns", "timeout"), F.col("error_kind"))
        .when(F.isnotnull("status"), F.concat_ws(" ", F.lit("HTTP"), "status"))
        .otherwise("other")
    )
    failed = fetch_log.where(F.isnotnull("error_kind") | ~succeeded())
    return (
        get_host_attempts(
            failed,
            F.to_date("ts").alias("fetch_day"),
            cause.alias("cause"),
            "url",
            "node",
        )
        .groupBy("fetch_day", "host", "cause")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("url").alias("url_count"),
            F.count_distinct("node").alias("node_count"),
        )
    )


def audit_politeness(
    fetch_log: DataFrame, delay_seconds: int = DELAY_SECONDS
) -> DataFrame:
    """Count crawl delay violations and find the peak minute for each host.

    To avoid a sort, attempts are grouped into time buckets of `delay_seconds`. Every attempt after the first in a
    bucket is a violation, and the first only needs comparing with the last attempt in the previous bucket.
    """
    attempts = get_host_attempts(fetch_log, "node", "ts")
    is_carryover = F.col("carried") == 1
    ts = F.col("ts")
    buckets = (
        attempts.withColumn("cell", times.period_number(ts, delay_seconds))
        # A null worker represents the rollup across all workers.
        .withColumn("worker", F.explode(F.array("node", F.lit(None))))
        .withColumn("carried", F.explode(F.lit([0, 1])))
        .groupBy("host", "worker", F.col("cell") + F.col("carried"))
        .agg(
            F.count_if(~is_carryover).alias("attempts"),
            (F.min(F.when(~is_carryover, ts)) - F.max(F.when(is_carryover, ts))).alias(
                "pause"
            ),
        )
        .where("attempts > 0")
    )
    violation_count = (
        F.col("attempts")
        - 1
        + is_true(F.col("pause") < times.seconds(delay_seconds)).cast("int")
    )
    violations = buckets.groupBy("host").agg(
        F.sum(F.when(F.isnotnull("worker"), violation_count)).alias(
            "too_soon_same_node"
        ),
        F.sum(F.when(F.isnull("worker"), violation_count)).alias("too_soon_any_node"),
    )
    host_load = (
        attempts.groupBy("host", times.period_start(ts, times.MINUTE).alias("minute"))
        .count()
        .groupBy("host")
        .agg(
            F.sum("count").alias("attempts"),
            F.max("count").alias("peak_per_minute"),
            F.min_by("minute", F.struct(-F.col("count"), "minute")).alias(
                "peak_minute"
            ),
        )
    )
    return host_load.join(violations, "host").select(
        "host",
        "attempts",
        "too_soon_same_node",
        "too_soon_any_node",
        "peak_per_minute",
        "peak_minute",
    )


def compute_throttle_delays(
    fetch_log: DataFrame, target_concurrency: float = TARGET_CONCURRENCY
) -> DataFrame:
    """Compute the per-host delay that achieves `target_concurrency`, and the resulting fetches per hour.

    Rejected requests return quickly and must never reduce the delay, so latency is the greater of the mean over
    all attempts and the mean over successes. Hosts with no successes get the maximum delay.
    """
    elapsed = F.col("elapsed_ms")
    latencies = (
        get_host_attempts(fetch_log.where(elapsed.isNotNull()), "status", "elapsed_ms")
        .groupBy("host")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(succeeded()).alias("successes"),
            F.greatest(F.avg(elapsed), F.avg(F.when(succeeded(), elapsed))).alias(
                "latency_ms"
            ),
        )
    )
    target_delay = F.when(
        F.col("successes") > 0, F.col("latency_ms") / 1000 / target_concurrency
    )
    delay = F.greatest(
        F.least(target_delay, F.lit(MAX_DELAY_SECONDS)), F.lit(DELAY_SECONDS)
    )
    return latencies.withColumns(
        {"delay_s": delay, "fetches_per_hour": F.floor(times.HOUR / delay)}
    )


def find_block_episodes(fetch_log: DataFrame) -> DataFrame:
    """Find runs of consecutive blocked attempts per worker and host, each with the time of the next success."""
    attempts = materialize(get_host_attempts(fetch_log, "node", "ts", "status"))
    # Gaps and islands: attempts in the same episode share a running count of unblocked attempts.
    history = build_ordered_groups(attempts, ["node", "host"], ["ts", "event_id"]).add(
        unblocked=running_sum((~blocked()).cast("int")),
        next_success=next_non_null(F.when(succeeded(), F.col("ts"))),
    )
    return (
        history.rows.where(blocked())
        .groupBy("node", "host", "unblocked")
        .agg(
            F.min_by("event_id", F.struct("ts", "event_id")).alias("first_event_id"),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("attempts"),
            F.min("next_success").alias("recovered_at"),
        )
        .select(
            "first_event_id",
            "node",
            "host",
            "started_at",
            "ended_at",
            "attempts",
            "recovered_at",
        )
    )
