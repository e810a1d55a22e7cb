"""Cluster pages by markup structure to detect layouts that extraction does not support.

A page's shape is its set of structural features (`landmarks`): the ids and classes of its block elements. Shapes are
deduplicated first, then bucketed with MinHash LSH. Each is compared only with its bucket's most common shape, so
the cost stays linear regardless of how many pages are similar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import markup, urls
from crawlshelf.operators import details, links
from crawlshelf.operators.graph import connected_components
from crawlshelf.operators.pages import is_ok
from crawlshelf.operators.skew import salted_join
from crawlshelf.sources.scratch import materialize

BLOCK_TAGS = (
    "div",
    "table",
    "ul",
    "ol",
    "dl",
    "h1",
    "form",
    "section",
    "article",
    "main",
    "nav",
    "header",
    "footer",
)
BANDS = 24
HASHES_PER_BAND = 6


def _is_extraction_empty(selected: Column) -> Column:
    """Check whether extraction finds no tag list links, book links or detail blocks, depending on the page kind."""
    target_kinds = links.build_page_links(selected)["kind"]
    return (
        F.when(F.col("kind") == "index", ~F.array_contains(target_kinds, "list"))
        .when(F.col("kind") == "list", ~F.array_contains(target_kinds, "detail"))
        .otherwise((F.col("kind") == "detail") & (F.size(selected["blocks"]) == 0))
    )


def assign_layouts(pages: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Assign each page a `layout_id` by clustering shapes on Jaccard similarity. Page bodies are dropped."""
    selections = (
        {"names": markup.ids_and_classes(BLOCK_TAGS)}
        | links.HREF_SELECTORS
        | details.PUBLICATION_INFO.selections
    )
    # Strip digits from the features, since they are usually just item numbers.
    features = F.transform(
        "selected.names", lambda name: F.regexp_replace(name, "[0-9](?![.#])", "")
    )
    page_shapes = materialize(
        pages.withColumn("selected", markup.select(F.col("html"), **selections))
        .select(
            "capture_id",
            urls.host(F.col("url")).alias("host"),
            "kind",
            "fetched_at",
            is_ok().alias("ok"),
            (is_ok() & _is_extraction_empty(F.col("selected"))).alias("missed"),
            F.sort_array(F.array_distinct(features)).alias("landmarks"),
        )
        .withColumn("shape", F.md5(F.array_join("landmarks", " ")))
    )
    shapes = page_shapes.groupBy("shape", "landmarks").count()
    layouts = connected_components(_find_similar_shapes(shapes, min_similarity)).toDF(
        "shape", "layout_id"
    )
    return salted_join(page_shapes, layouts, ["shape"], "left").withColumn(
        "layout_id", F.coalesce("layout_id", "shape")
    )


def _find_similar_shapes(shapes: DataFrame, min_similarity: float) -> DataFrame:
    def min_hash(seed: Column) -> Column:
        return F.array_min(
            F.transform("landmarks", lambda feature: F.xxhash64("band", seed, feature))
        )

    bucketed = materialize(
        shapes.withColumn(
            "band", F.explode(F.sequence(F.lit(1), F.lit(BANDS)))
        ).withColumn(
            "bucket",
            F.xxhash64(
                "band",
                F.transform(F.sequence(F.lit(1), F.lit(HASHES_PER_BAND)), min_hash),
            ),
        )
    )
    representatives = bucketed.groupBy("bucket").agg(
        F.max(F.struct("count", "shape", "landmarks")).alias("leader")
    )
    intersection_size = F.size(F.array_intersect("landmarks", "leader.landmarks"))
    return (
        salted_join(bucketed, representatives, ["bucket"])
        .where(
            intersection_size
            >= F.size(F.array_union("landmarks", "leader.landmarks")) * min_similarity
        )
        .select(F.col("shape").alias("src"), F.col("leader.shape").alias("dst"))
        .distinct()
    )


def summarize_layouts(page_layouts: DataFrame) -> DataFrame:
    """Return one summary row per layout, classified by `finding`.

    The finding is 'blocked' if most pages are known to be unusable, 'unrecognised' if extraction is empty for most
    usable pages (a new layout, or a block page without a marker), 'patchy' if it is empty for some, and else 'known'.
    """
    layouts = page_layouts.groupBy("layout_id").agg(
        F.count("*").alias("page_count"),
        F.count_if("ok").alias("ok_pages"),
        F.count_if("missed").alias("missed_pages"),
        F.count_distinct("host").alias("host_count"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.min("capture_id").alias("example_id"),
        F.array_join(F.min_by("landmarks", "capture_id"), " ").alias(
            "example_landmarks"
        ),
    )
    finding = (
        F.when(F.col("ok_pages") * 2 < F.col("page_count"), "blocked")
        .when(F.col("missed_pages") * 2 > F.col("ok_pages"), "unrecognised")
        .when(F.col("missed_pages") > 0, "patchy")
        .otherwise("known")
    )
    return layouts.withColumn("finding", finding)
