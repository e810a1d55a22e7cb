"""The record feed, which combines harvested and worker-delivered records for loading into the catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.operators import merge
from crawlshelf.operators.running import build_ordered_groups, row_number
from crawlshelf.schemas import SCHEMAS
from crawlshelf.sources.scratch import materialize

# Feed records carry their origin and source ID so that appends are idempotent.
FEED_SCHEMA = f"{SCHEMAS['book_records']}, origin string, source_id bigint"
GIVEN_ORIGIN = "given"

_KEY_COLUMNS = ["origin", "source_id"]
_MAX_ID = (1 << 63) - 1


def _id_band() -> Column:
    """Return the event ID band, which breaks ties within a second: given records, then fetch errors, then pages."""
    return (
        F.when(F.col("origin") == GIVEN_ORIGIN, 0)
        .when(F.col("origin") == "fetch_error", 1)
        .otherwise(2)
    )


def find_new_records(
    feed: DataFrame, delivered: DataFrame, harvested: DataFrame
) -> DataFrame:
    """Return the delivered and harvested records not yet in `feed`, as `FEED_SCHEMA` rows.

    Fetch errors and pages get event IDs in two bands far above those of given records, so each band has room to grow.
    """
    key_exprs = {
        "origin": F.coalesce("origin", F.lit(GIVEN_ORIGIN)),
        "source_id": F.coalesce("source_id", "event_id"),
    }
    delivered = delivered.withColumns(key_exprs)
    max_ids = dict(
        delivered.unionByName(feed).groupBy(_id_band()).agg(F.max("event_id")).collect()
    )
    max_given_id = max(max_ids.get(0, 0), 0)
    offsets = F.array(
        *(
            F.lit(
                max_ids.get(band, max_given_id + band * ((_MAX_ID - max_given_id) // 3))
            )
            for band in range(3)
        )
    )

    existing_keys = feed.select(_KEY_COLUMNS).union(
        delivered.where(F.col("origin") != GIVEN_ORIGIN).select(_KEY_COLUMNS)
    )
    new_records = materialize(
        harvested.join(existing_keys, _KEY_COLUMNS, "left_anti").withColumn(
            "band", _id_band()
        )
    )
    numbered = (
        build_ordered_groups(new_records, ["band"], ["source_id"])
        .add(place=row_number())
        .rows
    )
    numbered = numbered.withColumn(
        "event_id", offsets[F.col("band")] + F.col("place")
    ).select(feed.columns)
    return numbered.unionByName(
        delivered.dropDuplicates(_KEY_COLUMNS).join(feed, _KEY_COLUMNS, "left_anti")
    )


def summarize_merge_outcomes(feed: DataFrame, merged: DataFrame) -> DataFrame:
    """Return each feed book's record counts, last applied record and upsert outcome from `merged`."""
    is_given = F.col("origin") == GIVEN_ORIGIN
    feed_stats = (
        merge.changes_from_records(feed)
        .groupBy("book_id")
        .agg(
            F.count_if(is_given).alias("given_records"),
            F.count_if(~is_given).alias("harvested_records"),
            *(F.max_by(name, "version").alias(f"last_{name}") for name in _KEY_COLUMNS),
        )
    )
    output_cols = [
        "title",
        "rating_score",
        "crawl_time",
        "changed_fields",
        F.col("effect").alias("outcome"),
    ]
    return feed_stats.join(merged.select("book_id", *output_cols), "book_id")
