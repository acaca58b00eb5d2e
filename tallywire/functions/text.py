"""String helpers for normalising city names and building cache keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CACHE_KEY_PREFIX = "city:"

# Unicode whitespace, plus the four separator control characters that feeds also use as padding.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    # The lookbehind stops a long inner run of spaces from being rescanned at each position.
    return F.regexp_replace(
        text,
        rf"^{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def cache_key(request: Column) -> Column:
    """Build the cache key for a request, lowercased but not trimmed."""
    return F.concat(F.lit(CACHE_KEY_PREFIX), F.lower(request))


def decode_path(path: Column) -> Column:
    """Decode a URL-encoded path or file name from Spark's file metadata."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
