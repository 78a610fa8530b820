"""Column functions that turn Bronze's all-text payload into typed values.

Bronze keeps every feed value as text, as landed.  These functions give the
typed common schema without ever failing a job on a bad value: unreadable
text becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAGS_TYPE = "array<string>"

# Spark's timestamp range, 0001-01-01T00:00:00Z to 9999-12-31T23:59:59Z, in epoch seconds.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def parse_json(text: Column) -> Column:
    """A VARIANT if the text is exactly one JSON value, else null.

    Spark's parser ignores what follows a value, so the text is parsed twice: as
    the first of two array elements and as the only member of an object.  Text
    that closes one of these early cannot fit the other.
    """
    pair = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))), "$", "array<variant>")
    member = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$", "map<string,variant>")
    return F.when((F.size(pair) == 2) & (F.size(member) == 1), pair[0])


def parse_tags(col: Column) -> Column:
    """JSON array text to ``array<string>``.

    Strings are kept, numbers and booleans become their JSON text, JSON null a
    null element, nested values JSON text.  Anything that is not one JSON
    array (malformed, truncated, an object, a scalar, '') gives null.
    """
    return F.when(parse_json(col).isNotNull(), F.from_json(col, TAGS_TYPE))


def epoch_to_timestamp(col: Column) -> Column:
    """Epoch seconds held as text to a UTC timestamp; bad text gives null.

    Accepted: optional U+0020 padding around an optional '-' and ASCII digits
    whose value is a 64-bit integer inside Spark's timestamp range.
    """
    text = F.trim(col)
    seconds = F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("long"))
    in_range = seconds.between(F.lit(MIN_EPOCH_SECONDS), F.lit(MAX_EPOCH_SECONDS))
    return F.when(in_range, F.timestamp_seconds(seconds))


def remote_flag(col: Column) -> Column:
    """True only for the exact text 'true'; null stays null; anything else false."""
    return col == F.lit("true")


def url_fallback(primary: Column, fallback: Column) -> Column:
    """First non-null link; an empty string counts as a value."""
    return F.coalesce(primary, fallback)
