r"""Render canonical turns as ChatML with a loss mask, and parse them back.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Text is escaped to prevent injection of markers
or other ``<|...|>`` special tokens: a backslash is inserted wherever ``<`` is followed by zero or
more backslashes and then ``|``. Parsing removes that backslash. Roles are percent-encoded.
"""

import hashlib
import itertools
import re
from collections import Counter
from collections.abc import Callable, Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from tallywire.llm.chat_layouts import ARROW_TURNS_TYPE
from tallywire.llm.frames import column_type_ddl, unpack_row, pack_row

START, END = "<|im_start|>", "<|im_end|>"

_TURN_PATTERN = re.compile(
    rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)
_OPENER = re.compile(r"<(?=\\*\|)")
_ESCAPED_OPENER = re.compile(r"<\\(?=\\*\|)")
_ARROW_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_ARROW_RENDERED_TYPE = pa.struct(
    {"formatted": pa.string(), "loss_spans": _ARROW_SPANS_TYPE}
)


def escape(text: str) -> str:
    """Escape the text so that it contains no ``<|``."""
    return _OPENER.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED_OPENER.sub("<", text)


def format_chats(
    conversations: DataFrame, loss_role: str = "assistant", turns_col: str = "turns"
) -> DataFrame:
    """Add the ``formatted`` ChatML text and the ``loss_spans`` for ``loss_role`` to each row.

    Each span covers one turn's text, from code point ``start`` (inclusive) to ``end`` (exclusive).
    A null turns array gives null in both columns, and an empty one gives an empty string. Null
    roles and texts are treated as empty. Existing columns of the same name are overwritten.
    """

    def render(turns: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        rendered_turns, spans, offset = [], [], 0
        for turn in filter(None, turns):
            header = f"{START}{quote(turn['role'] or '')}\n"
            text = escape(turn["text"] or "")
            if turn["role"] == loss_role:
                spans.append((offset + len(header), offset + len(header) + len(text)))
            rendered_turns.append(f"{header}{text}{END}\n")
            offset += len(rendered_turns[-1])
        return "".join(rendered_turns), spans

    rendered_df = conversations.select(
        pack_row(),
        _apply_per_chat(render, _ARROW_RENDERED_TYPE, F.col(turns_col)).alias("chat"),
    )
    return unpack_row(
        rendered_df, {name: F.col("chat")[name] for name in _ARROW_RENDERED_TYPE.names}
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted ChatML text back into turns."""
    return _apply_per_chat(_read, ARROW_TURNS_TYPE, formatted)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, with no separator."""
    return _apply_per_chat(_concat_loss_spans, pa.string(), formatted, loss_spans)


def chat_digests(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Compute sizes and SHA-256 digests of each chat's parsed content to audit the output.

    Partial digests cannot be merged, so each chat's rows are streamed through a single task in
    ``part`` order. Only one part is held at a time.
    """

    def digest_chat(conv_id: object, parts: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        sizes = Counter()
        for part in parts:
            turns = _read(part["formatted"])
            loss_text = _concat_loss_spans(part["formatted"], part["loss_spans"])
            turns_hash.update(
                "".join(f"{role}\n{body}\n" for role, body in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            sizes.update(n_turns=len(turns), loss_chars=len(loss_text))
            sizes.update(formatted_chars=len(part["formatted"]))
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        return {id_col: conv_id, **sizes, **digests}

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        digests = itertools.starmap(
            digest_chat, itertools.groupby(rows, lambda row: row[id_col])
        )
        while chunk := list(itertools.islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    schema = StructType.fromDDL(
        f"`{id_col}` {column_type_ddl(chats, id_col)}, n_turns long, turns_sha256 string, "
        "loss_chars long, loss_sha256 string, formatted_chars long"
    )
    arrow_schema = to_arrow_schema(schema)
    return (
        chats.select(id_col, "part", "formatted", "loss_spans")
        .where(F.isnotnull("formatted"))
        .repartition(id_col)
        .sortWithinPartitions(id_col, "part")
        .mapInArrow(digest_partition, schema)
    )


def _read(formatted: str) -> list[tuple[str, str]]:
    return [
        (unquote(role), unescape(body))
        for role, body in _TURN_PATTERN.findall(formatted)
    ]


def _concat_loss_spans(formatted: str, spans: list[dict]) -> str:
    return "".join(unescape(formatted[span["start"] : span["end"]]) for span in spans)


def _apply_per_chat(
    func: Callable, return_type: pa.DataType, *columns: Column
) -> Column:
    """Apply ``func`` to each row in an Arrow UDF, returning null if any argument is null."""

    def apply(*arrays: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*arrays))
        return pa.array(
            (None if None in row else func(*row) for row in rows), return_type
        )

    return F.arrow_udf(apply, from_arrow_type(return_type))(*columns)
