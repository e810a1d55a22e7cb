"""Domain allow-list for filtering out offsite requests."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import urls
from crawlshelf.functions.text import first_match
from crawlshelf.operators.skew import salted_join
from crawlshelf.sources.scratch import materialize

MAX_INLINE_DOMAINS = 200


class AllowList:
    """Domains that may be crawled, including their subdomains.

    A short list is inlined as a regex to avoid a shuffle. A longer one is joined to the distinct hosts.
    """

    def __init__(self, domains: DataFrame, max_inline: int = MAX_INLINE_DOMAINS):
        self._domains = domains.select(F.lower("domain_name").alias("domain")).where(
            F.col("domain") != ""
        )
        collected_domains = [row.domain for row in self._domains.take(max_inline + 1)]
        self._inline = (
            sorted(set(collected_domains))
            if len(collected_domains) <= max_inline
            else None
        )

    def match(self, requests: DataFrame) -> DataFrame:
        """Add the `host` of `url`, its longest matching allowed domain as `matched_domain`, and an `onsite` flag."""
        with_host = requests.withColumn("host", urls.host(F.col("url")))
        if self._inline is None:
            matched = salted_join(
                with_host, self._longest_entries(with_host), ["host"], "left"
            )
        else:
            pattern = rf"(?:\A|\.)({'|'.join(map(re.escape, self._inline))})\z"
            matched = with_host.withColumn(
                "matched_domain", first_match(F.col("host"), pattern)
            )
        return matched.withColumn("onsite", F.isnotnull("matched_domain"))

    def onsite(self, requests: DataFrame) -> DataFrame:
        """Return the requests for allowed hosts. Also supports streaming DataFrames."""
        if self._inline is not None or not requests.isStreaming:
            return self.match(requests).where("onsite").select(requests.columns)
        # A stream has no distinct-host table. Drop subdomains of other entries so each host matches at most once.
        suffixes = self._domains.select(
            "domain", F.explode(_domain_suffixes(F.col("domain"))).alias("above")
        )
        subdomains = suffixes.where("domain != above").join(
            self._domains.toDF("above"), "above", "left_semi"
        )
        root_domains = materialize(
            self._domains.subtract(subdomains.select("domain")).toDF("_suffix")
        )
        candidates = requests.withColumn(
            "_suffix", F.explode(_domain_suffixes(urls.host(F.col("url"))))
        )
        return candidates.join(root_domains, "_suffix").select(requests.columns)

    def offsite(self, requests: DataFrame) -> DataFrame:
        return self.match(requests).where("not onsite").select(requests.columns)

    def _longest_entries(self, requests: DataFrame) -> DataFrame:
        return (
            requests.select("host")
            .distinct()
            .withColumn("domain", F.explode(_domain_suffixes(F.col("host"))))
            .join(self._domains, "domain", "left_semi")
            .groupBy("host")
            .agg(F.max_by("domain", F.length("domain")).alias("matched_domain"))
        )


def _domain_suffixes(host: Column) -> Column:
    """Return an array of the host and all its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(
        labels,
        lambda _, index: F.array_join(F.slice(labels, index + 1, F.size(labels)), "."),
    )
