"""Column expressions for names, ids and tags."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    substring,
    substring_index,
    when,
)

NAME_KEY_SEPARATOR = "||"

# Every character with the Unicode White_Space property.
WHITESPACE = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)


def last_segment(text: Column | str, separator: str) -> Column:
    """Return the text after the last separator, or the whole string if there is none."""
    return substring_index(text, separator, -1)


def strip_whitespace(text: Column | str) -> Column:
    """Strip whitespace from both ends. Unlike ``trim``, this covers tabs and no-break spaces."""
    return btrim(text, lit(WHITESPACE))


def name_key(artist_name: Column | str, track_name: Column | str) -> Column:
    """Build the tag cache key from both names, lowercased and untrimmed. Null if either is null."""
    return lower(concat(artist_name, lit(NAME_KEY_SEPARATOR), track_name))


def null_to_empty_array(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, expr("array()"))


def extract_year(date_text: Column | str) -> Column:
    """Extract the year from a date of any precision: its first four characters, if all digits."""
    year_text = substring(date_text, 1, 4)
    return when(year_text.rlike(r"\A[0-9]+\z"), year_text.cast("int"))
