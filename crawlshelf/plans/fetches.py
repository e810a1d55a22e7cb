"""Jobs that analyse fetch attempts: retries, failures, availability and politeness."""

from pyspark.sql import DataFrame, SparkSession

from crawlshelf.operators import attempts, hosts
from crawlshelf.sources.folders import Output, Source
from crawlshelf.sources.scratch import materialize


def attempt_ledger(
    spark: SparkSession, input_dir: str, max_retries: int = attempts.MAX_RETRIES
) -> DataFrame:
    """Number each URL's rejected fetch attempts and decide whether to retry or give up."""
    return attempts.build_retry_ledger(
        Source(spark, input_dir).read("fetch_log"), max_retries
    )


def blocked_page_retries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_retries: int = attempts.MAX_RETRIES,
) -> DataFrame:
    """Requeue unusable pages until their retries are exhausted. Publishes `retry_requests` and `given_up_urls`."""
    retries = materialize(
        attempts.build_page_retries(
            Source(spark, input_dir).read("crawl_pages"), max_retries
        )
    )
    output = Output(spark, output_dir)
    output.publish("retry_requests", attempts.retry_requests(retries))
    output.publish("given_up_urls", attempts.given_up(retries))
    return retries.drop("fetched_at")


def retry_schedule(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    attempt_wait: float = attempts.RetryDelays.attempt,
    shortest_page_wait: float = attempts.RetryDelays.shortest_page,
    longest_page_wait: float = attempts.RetryDelays.longest_page,
) -> DataFrame:
    """Compute the due time of each retry. Publishes those with no subsequent fetch as `pending_retries`."""
    source = Source(spark, input_dir)
    delays = attempts.RetryDelays(attempt_wait, shortest_page_wait, longest_page_wait)
    scheduled = materialize(
        attempts.schedule_retries(
            source.read("fetch_log"), source.read("crawl_pages"), delays
        )
    )
    Output(spark, output_dir).publish(
        "pending_retries", attempts.get_pending_retry_requests(scheduled)
    )
    return scheduled


def retry_payoff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute success rates by retry number and previous status, to help tune the retry policy."""
    return attempts.compute_retry_success_rates(
        Source(spark, input_dir).read("fetch_log")
    )


def url_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the current fetch state of every URL."""
    return attempts.summarize_url_outcomes(Source(spark, input_dir).read("fetch_log"))


def availability_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the fetch success rate per worker and host."""
    return hosts.compute_availability(Source(spark, input_dir).read("fetch_log"))


def fetch_error_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count failed fetches by day, host and cause."""
    return hosts.count_errors(Source(spark, input_dir).read("fetch_log"))


def politeness_audit(
    spark: SparkSession, input_dir: str, delay_seconds: int = hosts.DELAY_SECONDS
) -> DataFrame:
    """Check that workers respected the crawl delay for each host, and report its peak load."""
    return hosts.audit_politeness(
        Source(spark, input_dir).read("fetch_log"), delay_seconds
    )


def host_throttle_delays(
    spark: SparkSession,
    input_dir: str,
    target_concurrency: float = hosts.TARGET_CONCURRENCY,
) -> DataFrame:
    """Compute the delay between fetches for each host from its response times."""
    return hosts.compute_throttle_delays(
        Source(spark, input_dir).read("fetch_log"), target_concurrency
    )


def block_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the intervals in which a host blocked a worker, and when it next responded."""
    return hosts.find_block_episodes(Source(spark, input_dir).read("fetch_log"))
