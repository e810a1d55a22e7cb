"""Tag suggestions from other editions of a book, and from books with the same author, publisher or series.

A tag's confidence for a book is its maximum confidence across the book's features. A book's top tags are
therefore always among the top tags of its features, so the model only needs to store those.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import books
from crawlshelf.functions.columns import is_true, map_lookup
from crawlshelf.models.holdout import ANY_BOOK, held_out, traits
from crawlshelf.operators.skew import HotKeys, salted_join, top_per_group
from crawlshelf.sources.scratch import materialize

# Pseudocounts, in books, for smoothing a feature's tag frequencies towards the global prior. Another
# edition is strong evidence for a book's tags; another book from the same publisher is weak evidence.
SMOOTHING_BOOKS = {"title": 2, "isbn": 2, "author": 10, "publisher": 10, "series": 10}


def examples(catalogue: DataFrame) -> DataFrame:
    """Return each book's features (`traits`), `tags` and `training` flag."""
    tags = books.distinct_tags(F.col("js_tags"))
    features = F.array_append(traits(*SMOOTHING_BOOKS), ANY_BOOK)
    is_training = is_true(F.size(tags) > 0) & ~held_out()
    return catalogue.select(
        "book_id",
        features.alias("traits"),
        tags.alias("tags"),
        is_training.alias("training"),
    )


def train(train_df: DataFrame, top_k: int = 3) -> DataFrame:
    """Build the model table: the `top_k` most likely tags for each feature (`trait`), with their `confidence`."""
    # Append a null tag to count the books per feature in the same aggregation.
    cooccurrences = materialize(
        train_df.withColumn("trait", F.explode("traits"))
        .withColumn(
            "tag", F.explode(F.array_append("tags", F.lit(None).cast("string")))
        )
        .groupBy("trait", "tag")
        .count()
    )
    pairs = cooccurrences.where(F.isnotnull("tag"))
    feature_totals = cooccurrences.where(F.isnull("tag")).select(
        "trait", F.col("count").alias("books")
    )
    with_totals = salted_join(pairs, feature_totals, ["trait"])
    priors = with_totals.where(F.col("trait") == ANY_BOOK).select(
        "tag", (F.col("count") / F.col("books")).alias("share")
    )
    smoothing = F.coalesce(
        map_lookup(F.substring_index("trait", "=", 1), SMOOTHING_BOOKS), F.lit(0)
    )
    confidence = (F.col("count") + F.col("share") * smoothing) / (
        F.col("books") + smoothing
    )
    scored = (
        HotKeys(pairs, ["tag"])
        .join(with_totals, priors)
        .select("trait", "tag", confidence.alias("confidence"))
    )
    return top_per_group(
        scored, ["trait"], [F.desc("confidence"), F.col("tag")], top_k, "place"
    ).drop("place")


def suggest_tags(model: DataFrame, df: DataFrame, top_k: int = 3) -> DataFrame:
    candidates = salted_join(
        df.select("book_id", F.explode("traits").alias("trait")), model, ["trait"]
    )
    ranking = F.sort_array(F.collect_list(F.struct(-F.col("confidence"), "tag")))
    top_tags = candidates.groupBy("book_id").agg(
        F.slice(F.array_distinct(ranking["tag"]), 1, top_k).alias("tags")
    )
    return top_tags.select(
        "book_id", F.posexplode("tags").alias("place", "tag")
    ).withColumn("place", F.col("place") + 1)


def evaluate(suggestions: DataFrame, df: DataFrame) -> dict:
    """Compute the hit rate: the fraction of tagged books with at least one correct suggestion."""
    labelled = suggestions.join(df.where(F.size("tags") > 0), "book_id")
    hits = labelled.groupBy("book_id").agg(
        F.bool_or(F.array_contains("tags", F.col("tag"))).cast("int").alias("hit")
    )
    return (
        hits.agg(F.count("*").alias("tagged_books"), F.avg("hit").alias("hit_share"))
        .first()
        .asDict()
    )
