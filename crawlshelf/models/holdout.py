"""Holdout split and categorical book features shared by the catalogue models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlshelf.functions import books

# Constant feature shared by all books. It serves as the fallback when a book has no other known features.
ANY_BOOK = "*"


def held_out() -> Column:
    """Return whether a book is in the deterministic 20% holdout set, which is excluded from training."""
    return F.col("book_id").endswith("0") | F.col("book_id").endswith("5")


def traits(*fields: str) -> Column:
    """Encode the known values of the given book fields as an array of 'field=value' features."""

    def encode_field(field: str) -> Column:
        if field == "js_tags":
            values = books.distinct_tags(F.col(field))
        elif field in ("author", "translator"):
            values = books.distinct_names(F.col(field))
        else:
            values = F.when(~F.col(field).isin(*books.PLACEHOLDERS), F.array(field))
        return F.coalesce(
            F.transform(values, lambda value: F.concat(F.lit(f"{field}="), value)),
            F.array(),
        )

    return F.concat(*map(encode_field, fields))
