"""Book change history: the effect of each record, field-level changes and rating trends."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.functions import books
from crawlshelf.functions.columns import integer_divide
from crawlshelf.operators.merge import (
    change_sets_field,
    changes_from_records,
    effect_counts,
)
from crawlshelf.operators.records import is_field_set
from crawlshelf.operators.running import (
    OrderedGroups,
    next_non_null,
    build_ordered_groups,
    row_number,
    previous_non_null,
)
from crawlshelf.schemas import VALUE_FIELDS
from crawlshelf.sources.scratch import materialize

# Number of records a worker's sink writes per batch.
SINK_BATCH_SIZE = 100
TRACKED_FIELDS = (
    "title",
    "author",
    "publisher",
    "price",
    "rating_score",
    "ebook_price",
)


def _build_timeline(
    catalogue: DataFrame, records: DataFrame, fields: Sequence[str], *extra_cols: str
) -> OrderedGroups:
    """Order each book's records by version, adding `new_<field>`, `old_<field>` and `known` (the book existed).

    Values are wrapped in structs to distinguish an explicit null from an unset field.
    """
    value_structs = {name: F.expr(f"struct({name} AS value)") for name in fields}
    new_values = {
        f"new_{name}": F.when(change_sets_field(name), value)
        for name, value in value_structs.items()
    }
    changes = (
        changes_from_records(records)
        .withColumns(new_values)
        .select("book_id", "version", "event_id", *extra_cols, *new_values)
    )
    # The existing catalogue row has a null version, so it sorts first.
    baseline = catalogue.select("book_id", *value_structs.values()).toDF(
        "book_id", *new_values
    )
    versions = materialize(
        changes.distinct().unionByName(baseline, allowMissingColumns=True)
    )
    old_values = {
        f"old_{name}": previous_non_null(F.col(f"new_{name}")) for name in fields
    }
    timeline = build_ordered_groups(versions, ["book_id"], ["version"]).add(
        known=previous_non_null(F.lit(True)), **old_values
    )
    return timeline.where(F.isnotnull("version"))


def _is_changed(field: str) -> Column:
    return F.expr(
        f"new_{field} IS NOT NULL AND new_{field}.value IS DISTINCT FROM old_{field}.value"
    )


def count_batch_effects(
    catalogue: DataFrame, records: DataFrame, batch_size: int = SINK_BATCH_SIZE
) -> DataFrame:
    """Count the inserts, updates and no-ops per worker and batch."""
    is_modified = reduce(or_, map(_is_changed, VALUE_FIELDS))
    effect = (
        F.when(F.isnull("known"), "inserted")
        .when(is_modified, "modified")
        .otherwise("unchanged")
    )
    timeline = _build_timeline(
        catalogue, records, VALUE_FIELDS, "node", "received_at"
    ).rows
    effects = materialize(
        timeline.select("node", "received_at", "event_id", effect.alias("effect"))
    )
    return (
        build_ordered_groups(effects, ["node"], ["received_at", "event_id"])
        .add(arrival=row_number())
        .rows.groupBy(
            "node",
            (integer_divide(F.col("arrival") - 1, batch_size) + 1).alias("batch_no"),
        )
        .agg(F.count("*").alias("record_count"), *effect_counts())
    )


def build_field_history(
    catalogue: DataFrame, records: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row per change to the given text fields, with the new value's validity interval in crawl time."""
    crawl_time = F.col("version.time")
    timeline = _build_timeline(catalogue, records, fields).add(
        **{
            f"until_{name}": next_non_null(F.when(_is_changed(name), crawl_time))
            for name in fields
        }
    )

    def build_entry(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("field_name"),
            "book_id",
            F.col(f"old_{name}.value").alias("old_value"),
            F.col(f"new_{name}.value").alias("new_value"),
            crawl_time.alias("valid_from"),
            F.col(f"until_{name}").alias("valid_to"),
        )

    entries = F.array_compact(
        F.array(*(F.when(_is_changed(name), build_entry(name)) for name in fields))
    )
    return timeline.rows.select("event_id", F.inline(entries))


def compute_rating_trends(records: DataFrame) -> DataFrame:
    """Compute the change in score and voter count between each book's first and last rated records."""
    ratings = (
        changes_from_records(records)
        .where(is_field_set("rating_score"))
        .select(
            "book_id",
            "version",
            books.score(F.col("rating_score")).alias("score"),
            "rating_people",
        )
        .where(F.isnotnull("score"))
        .distinct()
    )
    observation = F.struct(
        "version", "score", F.col("rating_people").cast("bigint").alias("voters")
    )
    return (
        ratings.groupBy("book_id")
        .agg(
            F.count("*").alias("observations"),
            F.min(observation).alias("first"),
            F.max(observation).alias("last"),
        )
        .where("observations >= 2")
        .select(
            "book_id",
            "observations",
            F.col("first.score").cast("double").alias("first_score"),
            F.col("last.score").cast("double").alias("last_score"),
            ((F.col("last.score") - F.col("first.score")) * 10)
            .cast("int")
            .alias("change_tenths"),
            (F.col("last.voters") - F.col("first.voters")).alias("voters_gained"),
        )
    )
