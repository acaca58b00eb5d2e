r"""LIKE matching for untrusted, user-supplied patterns.

``%`` matches zero or more characters, ``_`` matches exactly one, and ``\`` escapes the next one.
A pattern that ends in an unescaped backslash matches nothing. Spark's built-in LIKE raises an
error on such escapes, and takes exponential time on a pattern with many ``%``.

Patterns and texts must be lowercase, because uppercase letters are reserved as markers.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANY, _ONE, _BACKSLASH = "A", "O", "B"
_WILDCARDS = _ANY + _ONE

# Java's regex engine recurses once per segment and overflows the stack at a few thousand.
_MAX_REGEX_PATTERN_LENGTH = 500

# The number of literals checked by substring search, and a sentinel position beyond any text.
_MAX_SEARCHED_LITERALS = 6
_NOT_FOUND_POSITION = 1 << 30


def mark_wildcards(pattern: Column) -> Column:
    """Replace wildcards with markers and resolve escapes; null if there is a dangling escape.

    The result is the ``marked`` argument that the other functions expect.
    """
    text = F.replace(pattern, F.lit("\\\\"), F.lit(_BACKSLASH))
    has_dangling_escape = text.endswith("\\")
    text = F.regexp_replace(text, r"(?<!\\)%+", _ANY)
    text = F.regexp_replace(text, r"(?<!\\)_", _ONE)
    text = F.replace(F.replace(text, F.lit("\\")), F.lit(_BACKSLASH), F.lit("\\"))
    return F.when(~has_dangling_escape, text)


def has_wildcard(marked: Column) -> Column:
    """Return whether the pattern contains a wildcard."""
    return marked.contains(_ANY) | marked.contains(_ONE)


def has_literal(marked: Column) -> Column:
    """Return whether the pattern contains a literal character."""
    return marked.rlike(f"[^{_WILDCARDS}]")


def extract_literals(marked: Column) -> Column:
    """Split the pattern on wildcards into an array of literals, which may be empty strings."""
    return F.split(marked, f"[{_WILDCARDS}]")


def least_length(marked: Column) -> Column:
    """Return the minimum length of a matching text."""
    return F.length(F.replace(marked, F.lit(_ANY)))


def is_open_ended(marked: Column) -> Column:
    """Return whether texts longer than the minimum length can match."""
    return marked.contains(_ANY)


def build_pattern_metadata(marked: Column) -> Column:
    """Build the struct used by :func:`passes_prefilter` and :func:`verify_match`.

    Compute it once per pattern.
    """
    # A segment is a literal plus its trailing wildcards, and consumes at least its minimum length.
    segments = F.regexp_extract_all(
        marked, F.lit(rf"\G[^{_WILDCARDS}]*+[{_WILDCARDS}]++"), 0
    )
    padding = F.array_repeat(F.lit(""), _MAX_SEARCHED_LITERALS - F.size(segments))
    prefilter_segments = F.slice(F.concat(padding, segments), 1, _MAX_SEARCHED_LITERALS)
    return F.struct(
        F.get(extract_literals(marked), 0).alias("start"),
        F.element_at(extract_literals(marked), -1).alias("end"),
        F.transform(
            prefilter_segments, lambda segment: F.translate(segment, _WILDCARDS, "")
        ).alias("literals"),
        F.transform(prefilter_segments, least_length).alias("lengths"),
        (~marked.contains(_ONE) & (F.size(segments) <= _MAX_SEARCHED_LITERALS)).alias(
            "is_whole"
        ),
        F.when(F.length(marked) <= _MAX_REGEX_PATTERN_LENGTH, _to_regex(marked)).alias(
            "regex"
        ),
        marked.alias("marked"),
    )


def passes_prefilter(text: Column, metadata: Column) -> Column:
    """Return whether the text has the pattern's prefix, suffix and first few literals in order."""
    position = F.lit(1)
    for i in range(_MAX_SEARCHED_LITERALS):
        match_position = F.position(metadata["literals"][i], text, position)
        # A missing literal gives position 0, which pmod maps to _NOT_FOUND_POSITION.
        position = (
            F.pmod(match_position - 1, F.lit(_NOT_FOUND_POSITION))
            + 1
            + metadata["lengths"][i]
        )
    suffix_fits = position + F.length(metadata["end"]) <= F.length(text) + 1
    return (
        text.startswith(metadata["start"])
        & text.endswith(metadata["end"])
        & suffix_fits
    )


def verify_match(text: Column, metadata: Column) -> Column:
    """Verify a candidate from :func:`passes_prefilter`. Most patterns need no further check."""
    return (
        F.when(metadata["is_whole"], True)
        .when(metadata["regex"].isNotNull(), F.regexp_like(text, metadata["regex"]))
        .when(F.length(text) < least_length(metadata["marked"]), False)
        .otherwise(_match_with_nfa(text, metadata["marked"]))
    )


def _to_regex(marked: Column) -> Column:
    """Convert the pattern to a regex, using an atomic group for the text between two ``%``.

    The earliest match of that text is always sufficient, so no backtracking is needed.
    """
    regex = F.replace(
        F.regexp_replace(marked, r"\p{Punct}", r"\\$0"), F.lit(_ONE), F.lit(".")
    )
    regex = F.regexp_replace(regex, f"{_ANY}([^{_ANY}]*+)(?={_ANY})", "(?>.*?$1)")
    return F.concat(
        F.lit("(?s)^"), F.replace(regex, F.lit(_ANY), F.lit(".*")), F.lit(r"\z")
    )


def _match_with_nfa(text: Column, marked: Column) -> Column:
    """Match by NFA simulation, tracking the text positions reachable after each pattern symbol."""

    def reaches_end(chars: Column) -> Column:
        end = F.size(chars)

        def step(positions: Column, symbol: Column) -> Column:
            matching = F.filter(
                positions, lambda pos: (symbol == _ONE) | (F.get(chars, pos) == symbol)
            )
            next_positions = F.filter(
                F.transform(matching, lambda pos: pos + 1), lambda pos: pos <= end
            )
            can_skip = (symbol == _ANY) & (F.size(positions) > 0)
            return F.when(can_skip, F.sequence(F.get(positions, 0), end)).otherwise(
                next_positions
            )

        return F.array_contains(
            F.aggregate(F.split(marked, ""), F.array(F.lit(0)), step), end
        )

    # Bind the characters to a lambda argument so the text is split once rather than at every step.
    return F.exists(F.array(F.split(text, "")), reaches_end)
