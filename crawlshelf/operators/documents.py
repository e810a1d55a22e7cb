"""Partial updates for a document store: JSON objects containing only the fields to set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlshelf.schemas import BOOK, VALUE_FIELDS


def update_documents(compacted_changes: DataFrame) -> DataFrame:
    """Serialise `compact_changes` output as one JSON line per book, keeping explicit nulls but not unset fields."""
    members = (
        F.when(F.isnotnull(f"new.{name}"), _json_member(name, f"new.{name}.value"))
        for name in VALUE_FIELDS
    )
    json_body = F.concat_ws(",", _json_member("book_id", "book_id"), *members)
    return compacted_changes.select(
        F.concat(F.lit("{"), json_body, F.lit("}")).alias("document")
    )


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return each `document` with its `book_id` and the names of the `value_fields` and `null_fields` it sets."""
    keys = F.json_object_keys("document").alias("keys")
    parsed = documents.select(
        "document",
        F.from_json("document", BOOK, {"mode": "FAILFAST"}).alias("book"),
        keys,
    )
    value_fields = F.array(
        *(F.when(F.isnotnull(f"book.{name}"), name) for name in sorted(VALUE_FIELDS))
    )
    null_fields = F.sort_array(
        F.array_except(F.array_remove("keys", "book_id"), value_fields)
    )
    field_lists = F.array_join(value_fields, ",").alias("value_fields"), F.array_join(
        null_fields, ","
    ).alias("null_fields")
    return parsed.select("book.book_id", "document", *field_lists)


def _json_member(name: str, value_col: str) -> Column:
    """Build a '"name":value' fragment by serialising a single-field object and stripping its braces."""
    json_object = F.to_json(
        F.struct(F.col(value_col).alias(name)), {"ignoreNullFields": "false"}
    )
    return F.btrim(json_object, F.lit("{}"))
