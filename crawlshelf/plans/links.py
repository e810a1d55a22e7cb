"""Jobs that extract links from pages and analyse the link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlshelf.functions import urls
from crawlshelf.operators import graph, links, seeds
from crawlshelf.sources.folders import Output, Source
from crawlshelf.sources.scratch import materialize


def _publish_requests(
    source: Source, output: Output, kind: str, leads_to: str
) -> DataFrame:
    page_links = materialize(links.find_links(source.read("crawl_pages"), [kind]))
    output.publish(
        f"{kind}_pages_without_links",
        links.find_pages_without_links(page_links, leads_to),
    )
    return output.publish(
        f"{kind}_page_requests",
        links.links_to_requests(page_links).select(*links.REQUEST_COLUMNS),
    )


def index_page_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate tag list requests from index pages. Also publishes `index_pages_without_links`."""
    return _publish_requests(
        Source(spark, input_dir), Output(spark, output_dir), "index", leads_to="list"
    )


def list_page_requests(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate book and next-page requests from tag lists. Also publishes `list_pages_without_links`."""
    return _publish_requests(
        Source(spark, input_dir), Output(spark, output_dir), "list", leads_to="detail"
    )


def link_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the outgoing links of each usable index and list page, and flag dead ends."""
    return links.count_links(
        links.find_links(Source(spark, input_dir).read("crawl_pages"))
    )


def held_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each link target by whether the page store has a usable capture, only failed captures, or none."""
    source = Source(spark, input_dir)
    return links.classify_link_targets(
        source.read("queued_requests"), source.read("crawl_pages")
    )


def crawl_depth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the link depth of every URL reachable from the seed URLs through stored pages."""
    source = Source(spark, input_dir)
    seed_nodes = seeds.accepted(source.read("start_urls")).select(
        urls.canonical(F.col("url")).alias("node")
    )
    requests = links.links_to_requests(links.find_links(source.read("crawl_pages")))
    return graph.distances(links.build_link_graph(requests), seed_nodes).toDF(
        "canonical_url", "depth", "reached_from"
    )


def pagination_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Follow next-page links from every list page and classify the chain as complete, truncated or cyclic."""
    next_page_links = links.next_pages(Source(spark, input_dir).read("crawl_pages"))
    return graph.resolve_chains(next_page_links).toDF(
        "canonical_url", "last_url", "page_count", "ending"
    )


def link_rank(spark: SparkSession, input_dir: str, iterations: int = 20) -> DataFrame:
    """Score URLs by PageRank over the queued links, to prioritise recrawls."""
    requests = Source(spark, input_dir).read("queued_requests")
    distinct_urls = (
        requests.select(F.explode(F.array("url", "parent_url")).alias("url"))
        .dropna()
        .distinct()
    )
    nodes = distinct_urls.select(urls.canonical(F.col("url")).alias("node"))
    return graph.page_rank(
        nodes, links.build_link_graph(requests), iterations
    ).withColumnRenamed("node", "canonical_url")
