import random

import pytest
from pyspark.sql import functions as F

from crawlshelf.functions import urls
from tests.support import naive
from tests.support.tables import evaluate

# Reference resolution examples from RFC 3986, section 5.4.
RFC_BASE = "http://a/b/c/d;p?q"
RFC_TARGETS = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g;x?y#s": "http://a/b/c/g;x?y#s",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "..": "http://a/b/",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def random_malformed_urls(seed: int, count: int = 3000) -> list[str]:
    """Generate synthetic, deliberately malformed URLs."""
    rng = random.Random(seed)
    tokens = [
        "HTTP:",
        "x:",
        "//",
        "/",
        "/",
        "/",
        ".",
        "..",
        "../",
        "?",
        "#",
        "&",
        "A",
        "b",
        "书",
        "É",
        " ",
        "\n",
        "%2e",
        "://",
    ]
    return ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(count)]


def test_resolves_rfc_3986_examples(spark):
    assert evaluate(
        spark, lambda href: urls.resolve(F.lit(RFC_BASE), href), list(RFC_TARGETS)
    ) == list(RFC_TARGETS.values())


def test_resolve_matches_reference_implementation_on_malformed_links(spark):
    base_urls = [f"https://Host{suffix}" for suffix in random_malformed_urls(1)]
    hrefs = random_malformed_urls(2)
    assert evaluate(spark, urls.resolve, base_urls, hrefs) == list(
        map(naive.resolve, base_urls, hrefs)
    )


@pytest.mark.parametrize(
    "name", ["canonical", "fingerprint", "host", "is_web_url", "is_web_link"]
)
def test_url_functions_match_reference_implementation_on_malformed_urls(spark, name):
    malformed_urls = random_malformed_urls(3)
    assert evaluate(spark, getattr(urls, name), malformed_urls) == list(
        map(getattr(naive, name), malformed_urls)
    )


def test_canonicalization_is_idempotent(spark):
    canonical_urls = evaluate(spark, urls.canonical, random_malformed_urls(4))
    assert evaluate(spark, urls.canonical, canonical_urls) == canonical_urls


def test_canonicalization_ignores_fragment_host_case_and_parameter_order(spark):
    url_variants = [
        "HTTPS://A.example?b=2&a=1#top",
        "https://a.example/?a=1&&b=2",
        None,
    ]
    assert evaluate(spark, urls.canonical, url_variants) == [
        "https://a.example/?a=1&b=2"
    ] * 2 + [None]
