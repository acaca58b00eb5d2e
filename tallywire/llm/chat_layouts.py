"""Normalise chat records from different layouts into canonical turns by schema fingerprint.

A record's fingerprint is a hash of its nested field paths. Each fingerprint selects one
declarative :class:`Layout`, so supporting a new format only requires a new layout definition.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.llm.frames import text_or_empty, unpack_row, pack_row

TURNS_TYPE = "array<struct<role: string, text: string>>"
ARROW_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


@dataclass(frozen=True)
class Turn:
    """A turn with a fixed ``role``, joining the ``text`` and ``extra`` fields with a blank line.

    An ``optional`` turn is skipped when its text is missing or empty.
    """

    role: str
    text: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> set[str]:
        """Return the required field paths."""
        return set() if self.optional else {self.text}

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` pairs from the record."""
        parts = [
            _extract_text(_resolve_path(record, path))
            for path in (self.text, self.extra)
            if path
        ]
        if any(parts) or not self.optional:
            yield self.role, "\n\n".join(filter(None, parts))


@dataclass(frozen=True)
class Messages:
    """One turn per element of ``array``, with ``roles`` as an optional role alias mapping."""

    array: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        """Return the required field paths."""
        return {f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"}

    def read(self, record: dict) -> Iterator[tuple[str, str]]:
        """Yield ``(role, text)`` pairs from the record."""
        for message in _resolve_path(record, self.array) or ():
            role = _extract_text(_resolve_path(message, self.role))
            yield self.roles.get(role, role), _extract_text(
                _resolve_path(message, self.text)
            )


@dataclass(frozen=True)
class Layout:
    """A mapping from a record format's fields to turns. Nested paths use dot notation."""

    name: str
    parts: Sequence[Turn | Messages]

    def paths(self) -> set[str]:
        """Return the required field paths."""
        return set().union(*(part.paths() for part in self.parts))


_SYSTEM_TURN = Turn("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

STANDARD_LAYOUTS = (
    Layout("turns", [Messages("turns", "role", "text")]),
    Layout("messages", [_SYSTEM_TURN, Messages("messages", "role", "content")]),
    Layout(
        "speakers",
        [_SYSTEM_TURN, Messages("conversations", "from", "value", _ROLE_ALIASES)],
    ),
    Layout("parts", [Messages("contents", "role", "parts", _ROLE_ALIASES)]),
    Layout(
        "instruction",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", "input"),
            Turn("assistant", "output"),
        ],
    ),
    Layout(
        "instruction_with_context",
        [
            _SYSTEM_TURN,
            Turn("user", "instruction", "context"),
            Turn("assistant", "response"),
        ],
    ),
    Layout(
        "completion",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "completion")],
    ),
    Layout(
        "response",
        [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")],
    ),
    Layout(
        "question",
        [_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")],
    ),
)


def field_paths(record: object) -> frozenset[str]:
    """Return all field paths, such as ``messages[].role``, ignoring field order and values."""
    paths, stack = set(), [("", record)]
    while stack:
        path, value = stack.pop()
        paths.add(path)
        if isinstance(value, dict):
            stack += [
                (f"{path}.{name}" if path else name, v) for name, v in value.items()
            ]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return frozenset(paths - {""})


def fingerprint(paths: frozenset[str]) -> str:
    """Return a 16-character hex digest of a set of field paths."""
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)))


def normalise_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = STANDARD_LAYOUTS,
    pinned: Mapping[str, Layout] | None = None,
    record_col: str = "record",
) -> DataFrame:
    """Add each record's ``fingerprint``, ``layout`` and ``turns`` (role and text) as columns.

    A record is a JSON string or a struct. It uses the layout ``pinned`` to its fingerprint, or
    else the first of ``layouts`` whose required paths it has; extra fields are allowed. Null roles
    and texts become empty strings, and text given as a list of parts is concatenated.

    No rows are dropped or merged. Records with no matching layout get null ``layout`` and
    ``turns``; null or invalid JSON records also get a null fingerprint. The three added columns
    overwrite existing columns of the same name.
    """
    result_type = pa.struct(
        {"fingerprint": pa.string(), "layout": pa.string(), "turns": ARROW_TURNS_TYPE}
    )

    def resolve_layout(paths: frozenset[str]) -> tuple[str, Layout | None]:
        schema_fingerprint = fingerprint(paths)
        matched_layout = next(
            (layout for layout in layouts if layout.paths() <= paths), None
        )
        return schema_fingerprint, (pinned or {}).get(
            schema_fingerprint, matched_layout
        )

    @F.arrow_udf(f"fingerprint string, layout string, turns {TURNS_TYPE}")
    def convert_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_resolver = lru_cache(maxsize=1024)(resolve_layout)
        for batch in batches:
            yield pa.array(
                (_convert_record(text.as_py(), cached_resolver) for text in batch),
                result_type,
            )

    record = F.col(record_col)
    if records.select(record).dtypes[0][1] != "string":
        record = F.to_json(record, {"ignoreNullFields": "false"})
    converted_df = records.select(pack_row(), record.alias("json")).select(
        "row", convert_batches(text_or_empty("json")).alias("result")
    )
    return unpack_row(
        converted_df, {name: F.col("result")[name] for name in result_type.names}
    )


def collect_turn_rows(
    df: DataFrame, turns_per_part: int = 1024, id_col: str = "conv_id"
) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into a ``record`` in the "turns" layout.

    Each conversation produces one record per ``part`` of ``turns_per_part`` turn numbers, so very
    long conversations do not cause oversized rows or tasks. Concatenating the formatted parts in
    order gives the full text.

    Rows are ordered by turn with nulls last, then by role and text. Duplicate rows are kept, rows
    with a null id form one conversation, and other columns are ignored.
    """
    part = F.coalesce(F.expr(f"turn div {turns_per_part:d}"), F.lit(2**63 - 1)).alias(
        "part"
    )
    turn_struct = F.struct("turn", "role", "text")
    turns = F.transform(
        F.sort_array(F.collect_list(turn_struct)),
        lambda row: F.struct(row["role"].alias("role"), row["text"].alias("text")),
    )
    return df.groupBy(id_col, part).agg(F.struct(turns.alias("turns")).alias("record"))


def _convert_record(text: str, resolve_layout) -> tuple:
    try:
        record = json.loads(text, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return None, None, None
    schema_fingerprint, layout = resolve_layout(field_paths(record))
    if layout is None:
        return schema_fingerprint, None, None
    return (
        schema_fingerprint,
        layout.name,
        [turn for part in layout.parts for turn in part.read(record)],
    )


def _resolve_path(value: object, path: str) -> object:
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _extract_text(value: object) -> str:
    """Convert a value to a string, or concatenate the ``text`` of its parts.

    Unpaired surrogates are replaced because JSON allows them but UTF-8 cannot encode them.
    """
    parts = value if isinstance(value, list) else [value]
    parts = [part.get("text") if isinstance(part, dict) else part for part in parts]
    text = "".join(
        p if isinstance(p, str) else json.dumps(p) for p in parts if p is not None
    )
    return text.encode(errors="replace").decode()
