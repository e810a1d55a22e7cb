"""Top-rated books per tag and tag co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import books
from crawlshelf.operators.skew import HotKeys, salted_join, top_per_group
from crawlshelf.sources.scratch import materialize

# Longer tag lists are split into chunks so that pair generation is spread across tasks.
TAGS_PER_CHUNK = 64


def explode_tags(catalogue: DataFrame) -> DataFrame:
    """Return one row per book and distinct `tag`."""
    return catalogue.withColumn("tag", F.explode(books.distinct_tags(F.col("js_tags"))))


def _count_books_per_tag(catalogue: DataFrame) -> DataFrame:
    return explode_tags(catalogue).groupBy("tag").agg(F.count("*").alias("tag_books"))


def top_books_per_tag(catalogue: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top-rated books for each tag, with the tag's total book count."""
    scored_books = catalogue.withColumn(
        "score", books.score(F.col("rating_score")).cast("double")
    )
    rated_books = explode_tags(scored_books.where(F.isnotnull("score"))).select(
        "tag", "book_id", "title", "score", "rating_people"
    )
    order = [F.desc("score"), F.desc_nulls_last("rating_people"), F.col("book_id")]
    top_books = top_per_group(rated_books, ["tag"], order, limit, "place").join(
        _count_books_per_tag(catalogue), "tag"
    )
    return top_books.select(
        "tag", "place", "book_id", "title", "score", "rating_people", "tag_books"
    )


def compute_tag_overlaps(catalogue: DataFrame, min_books: int = 2) -> DataFrame:
    """Return the tag pairs shared by at least `min_books` books, with their Jaccard similarity as `overlap`.

    Pairs are generated within each book's tag list, not among a tag's books, so hot tags add no extra cost.
    """
    tag_counts = materialize(
        _count_books_per_tag(catalogue).where(F.col("tag_books") >= min_books)
    )
    pairs = materialize(
        count_pairs(_build_tag_lists(catalogue, tag_counts)).where(
            F.col("books_both") >= min_books
        )
    )
    pairs_with_counts = pairs
    for side in "ab":
        pairs_with_counts = HotKeys(pairs, [f"tag_{side}"]).join(
            pairs_with_counts, tag_counts.toDF(f"tag_{side}", f"books_{side}")
        )
    union_size = F.col("books_a") + F.col("books_b") - F.col("books_both")
    return pairs_with_counts.select(
        *pairs.columns,
        "books_a",
        "books_b",
        (F.col("books_both") / union_size).alias("overlap"),
    )


def _build_tag_lists(catalogue: DataFrame, frequent_tags: DataFrame) -> DataFrame:
    """Return each book's sorted `tags`, pruning long lists of tags too rare to appear in any reported pair."""
    tag_lists = catalogue.select(
        "book_id", books.distinct_tags(F.col("js_tags")).alias("tags")
    )
    exploded_tags = tag_lists.where(F.size("tags") > TAGS_PER_CHUNK).select(
        "book_id", F.explode("tags").alias("tag")
    )
    filtered_tags = salted_join(exploded_tags, frequent_tags, ["tag"], "left_semi")
    pruned_lists = filtered_tags.groupBy("book_id").agg(
        F.collect_list("tag").alias("tags")
    )
    short_lists = tag_lists.where(F.size("tags").between(2, TAGS_PER_CHUNK))
    return short_lists.unionByName(pruned_lists).select(
        F.sort_array("tags").alias("tags")
    )


def count_pairs(tag_lists: DataFrame) -> DataFrame:
    """Count co-occurring tag pairs in chunks.

    A chunk is a list suffix whose first TAGS_PER_CHUNK tags are each paired with every later tag. Identical chunks
    are exploded only once.
    """
    num_tags = F.size("tags")
    chunk_starts = tag_lists.withColumn(
        "start", F.explode(F.sequence(F.lit(1), num_tags, F.lit(TAGS_PER_CHUNK)))
    )
    chunks = chunk_starts.groupBy(
        F.slice("tags", F.col("start"), num_tags).alias("tags")
    ).count()
    # Chunks are small until exploded, so repartition explicitly to stop Spark from coalescing them into a few tasks.
    num_partitions = int(
        tag_lists.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        chunks.repartition(num_partitions, F.xxhash64("tags"))
        .select(
            "*",
            F.posexplode(F.slice("tags", 1, TAGS_PER_CHUNK)).alias("index", "tag_a"),
        )
        .withColumn("tag_b", F.explode(F.slice("tags", F.col("index") + 2, num_tags)))
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("count").alias("books_both"))
    )
