"""String trimming and regex extraction helpers with explicit handling of nulls and empty strings."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's default trim removes only U+0020.
UNICODE_SPACE = string.whitespace + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)


def trim_unicode(text: Column) -> Column:
    return F.btrim(text, F.lit(UNICODE_SPACE))


def trim_ascii(text: Column) -> Column:
    return F.btrim(text, F.lit(string.whitespace))


def strip_tags(text: Column) -> Column:
    """Remove '<...>' tags. An unclosed trailing tag is matched once and kept, to avoid rescanning from each '<'."""
    return F.regexp_replace(text, r"<[^>]++>|(<[^>]++\z)", "$1")


def empty_to_null(text: Column) -> Column:
    """Like nullif(text, ''), but `text` is evaluated once even inside a CASE branch or a lambda."""
    return F.get(F.array_remove(F.array(text), ""), 0)


def default_if_empty(text: Column, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return F.coalesce(empty_to_null(text), F.lit(default))


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if the group is missing or empty."""
    return empty_to_null(F.regexp_extract(text, pattern, group))


def is_full_match(text: Column, pattern: str) -> Column:
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))
