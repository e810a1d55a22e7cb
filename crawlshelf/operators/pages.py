"""Validate, classify and deduplicate stored responses."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlshelf.functions import urls

KINDS = ("index", "list", "detail")

# Signs of a blocked fetch: a redirect to a login or security page, a captcha prompt, or a very short body.
LOGIN_MARKERS = ("login", "://sec.")
CHALLENGE_MARKERS = ("验证码", "人机验证")
MIN_BODY_BYTES = 1000

# Non-2xx statuses that are still parsed, either for all pages or only for certain kinds.
ALWAYS_PARSED_STATUSES = (403, 404)
PARSED_KINDS_BY_STATUS = {302: ("index", "list"), 429: KINDS}


def body_bytes() -> Column:
    return F.coalesce(F.octet_length("html"), F.lit(0)).cast("bigint")


def verdict(
    challenge_markers: Sequence[str] = CHALLENGE_MARKERS,
    min_bytes: int = MIN_BODY_BYTES,
) -> Column:
    """Return 'ok' for a usable page, otherwise the first matching failure reason."""

    def contains_any(column: str, markers: Sequence[str]) -> Column:
        return reduce(
            or_, (F.contains(column, F.lit(marker)) for marker in markers), F.lit(False)
        )

    size, status = body_bytes(), F.col("status")
    return (
        F.when(contains_any("final_url", LOGIN_MARKERS), "login")
        .when(size == 0, "empty")
        .when(status == 403, "forbidden")
        .when(contains_any("html", challenge_markers), "challenge")
        .when(size < min_bytes, "short")
        .when(~status.between(200, 299), "http_error")
        .otherwise("ok")
    )


def is_ok() -> Column:
    return verdict() == "ok"


def fetch_order() -> Column:
    """Return the sort key for the captures of a page."""
    return F.struct("fetched_at", "capture_id")


def classify(
    pages: DataFrame,
    challenge_markers: Sequence[str] = CHALLENGE_MARKERS,
    min_bytes: int = MIN_BODY_BYTES,
) -> DataFrame:
    """Add `body_bytes` and `verdict`. Also supports streaming DataFrames."""
    return pages.withColumns(
        {"body_bytes": body_bytes(), "verdict": verdict(challenge_markers, min_bytes)}
    )


def filter_full_detail_pages(pages: DataFrame) -> DataFrame:
    """Return detail pages with a body of at least MIN_BODY_BYTES, regardless of status."""
    return pages.where(
        (F.col("kind") == "detail") & (F.octet_length("html") >= MIN_BODY_BYTES)
    )


def route_by_status(pages: DataFrame) -> DataFrame:
    """Flag the responses accepted for parsing. Browser fetches report no status and default to 200."""
    status = F.coalesce("status", F.lit(200))
    accepted = status.between(200, 299) | status.isin(*ALWAYS_PARSED_STATUSES)
    for code, kinds in PARSED_KINDS_BY_STATUS.items():
        accepted |= (status == code) & F.col("kind").isin(*kinds)
    return pages.select(
        "capture_id",
        "kind",
        status.alias("effective_status"),
        accepted.alias("accepted"),
        F.when(~accepted, F.concat_ws(" ", F.lit("HTTP"), status)).alias("error_info"),
    )


def _validation_error() -> Column:
    return (
        F.when(~urls.is_web_url(F.col("url")), "bad_url")
        .when(~F.col("kind").isin(*KINDS), "bad_kind")
        .when(~F.col("status").between(100, 599), "bad_status")
    )


def with_delivery_digest(pages: DataFrame) -> DataFrame:
    """Add `fetch_day` and a `delivery` digest that serves as the deduplication key."""
    body_digest = F.coalesce(urls.digest(F.col("html")), F.lit("none"))
    delivery_digest = urls.digest(F.concat_ws("|", body_digest, "fetched_at", "url"))
    return pages.withColumns(
        {"delivery": delivery_digest, "fetch_day": F.to_date("fetched_at")}
    )


def find_rejection_candidates(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the (`url`, `fetched_at`) keys of invalid or possibly duplicate incoming pages, without reading bodies."""
    key_cols = ["url", "fetched_at"]
    return (
        incoming.select(*key_cols, F.isnotnull(_validation_error()).alias("faulty"))
        .unionByName(existing.select(key_cols), allowMissingColumns=True)
        .groupBy(key_cols)
        .agg(F.count("*").alias("pages"), F.bool_or("faulty").alias("faulty"))
        .where("faulty is not null and (faulty or pages > 1)")
        .select(key_cols)
    )


def classify_incoming_pages(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each incoming page's `capture_id` and `outcome`: its validation error, 'duplicate' or 'accepted'.

    Requires the `delivery` column from `with_delivery_digest`. Among duplicates, the page already in `existing`
    is accepted, or else the one with the smallest id.
    """
    candidates = incoming.where(F.isnull(_validation_error())).select(
        "delivery", "capture_id", F.lit(True).alias("is_new")
    )
    accepted = (
        candidates.union(existing.select("delivery", "capture_id", F.lit(False)))
        .groupBy("delivery")
        .agg(
            F.min_by("capture_id", F.struct("is_new", "capture_id")).alias("capture_id")
        )
        .withColumn("outcome", F.lit("accepted"))
    )
    joined = incoming.join(accepted, ["delivery", "capture_id"], "left")
    return joined.select(
        "capture_id",
        F.coalesce(_validation_error(), "outcome", F.lit("duplicate")).alias("outcome"),
    )


def summarize_host_health(pages: DataFrame) -> DataFrame:
    """Compute the page count, distinct URL count and mean body size per host and verdict."""
    counts = (
        classify(pages)
        .groupBy(urls.host(F.col("url")).alias("host"), "verdict")
        .agg(
            F.count("*").alias("page_count"),
            F.count_distinct("url").alias("url_count"),
            F.avg("body_bytes").alias("mean_bytes"),
        )
    )
    return counts.withColumn(
        "host_share",
        F.col("page_count") / F.sum("page_count").over(Window.partitionBy("host")),
    )


def get_latest_captures(pages: DataFrame) -> DataFrame:
    """Return the latest usable capture of each canonical URL, with counts of usable captures and content versions."""
    captures = pages.select(
        urls.canonical(F.col("url")).alias("canonical_url"),
        fetch_order().alias("copy"),
        is_ok().alias("ok"),
        "html",
    )
    is_usable, sort_key = F.col("ok"), F.col("copy")
    return (
        captures.groupBy("canonical_url")
        .agg(
            F.max(F.when(is_usable, sort_key)).alias("chosen"),
            F.count_if(is_usable).alias("ok_copies"),
            F.count_distinct(F.when(is_usable, urls.digest(F.col("html")))).alias(
                "versions"
            ),
            F.max_by(~is_usable, sort_key).alias("failed_since"),
        )
        .where(F.col("ok_copies") > 0)
        .select(
            "canonical_url",
            "chosen.capture_id",
            "chosen.fetched_at",
            "ok_copies",
            "versions",
            "failed_since",
        )
    )
