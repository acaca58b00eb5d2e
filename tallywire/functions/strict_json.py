"""Strict parsing of JSON objects of any size or depth.

By default ``from_json`` is too lenient for validation: it coerces numbers to strings, accepts
single quotes and ignores trailing content. It also rejects valid JSON with deep nesting, long
keys or numbers, or a duplicate nested key. The few inputs it rejects are therefore retried with
a fallback parser that has no such limits.
"""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.functions.evaluation import with_pushdown_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Matches JSON tokens. An invalid character also becomes a token, which the parser then rejects.
_TOKEN_PATTERN = re.compile(
    r'(?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")'
    r"|(?P<number>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
    r"|(?P<word>true|false|null)"
    r"|[^ \t\n\r]"
)
_VALUE_START_TOKENS = frozenset({"string", "number", "word", "{", "["})


def with_json_object(
    df: DataFrame, output_col: str, text: Column, members: Sequence[str]
) -> DataFrame:
    """Parse the given top-level members into a struct column, keeping each key's last value.

    The struct is null unless the entire text is one well-formed JSON object. To detect trailing
    content, the text is wrapped in an array followed by a sentinel holding its checksum. The parser
    reaches the sentinel only if nothing else follows the object, and the input cannot forge it.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(',{"_end_of_text":'),
        checksum.cast("string"),
        F.lit("}]}"),
    )
    fields = ", ".join(f"{member} variant" for member in members)
    schema = f"items array<struct<{fields}, _end_of_text string>>, malformed string"

    parsed = F.col(output_col)
    is_complete = F.get(parsed["items"], 1)["_end_of_text"] == checksum.cast("string")
    item = F.get(parsed["items"], 0)
    values = F.when(
        item.isNotNull(),
        F.struct(*(_variant_to_struct(item[m]).alias(m) for m in members)),
    )
    fallback_text = F.when(parsed.isNull() & F.is_valid_utf8(text), text)
    return (
        df.withColumn(
            output_col,
            with_pushdown_barrier(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)),
        )
        .withColumn(
            output_col,
            with_pushdown_barrier(
                F.when(parsed["malformed"].isNull() & is_complete, values)
            ),
        )
        .withColumn(
            output_col,
            with_pushdown_barrier(
                F.coalesce(parsed, _parse_with_fallback(fallback_text, members))
            ),
        )
    )


def json_string(member: Column) -> Column:
    """Return a member's decoded text; null unless it is a JSON string."""
    return member["string"]


def json_number(member: Column) -> Column:
    """Return a member's numeric value; null unless it is an unquoted JSON number."""
    return member["number"]


def _variant_to_struct(variant: Column) -> Column:
    type_name = F.substring_index(F.schema_of_variant(variant), "(", 1)
    is_number = type_name.isin("BIGINT", "DECIMAL", "DOUBLE")
    return F.struct(
        F.when(type_name == "STRING", variant.try_cast("string")).alias("string"),
        F.when(is_number, variant.try_cast("double")).alias("number"),
    )


def _parse_with_fallback(text: Column, members: Sequence[str]) -> Column:
    value_type = pa.struct({"string": pa.string(), "number": pa.float64()})

    @F.arrow_udf(
        ", ".join(f"{m} struct<string: string, number: double>" for m in members)
    )
    def parse_members(texts: pa.Array) -> pa.Array:
        objects = [
            _parse_top_level_members(text, members)
            for text in texts.drop_null().to_pylist()
        ]
        non_null_mask = texts.is_valid().to_numpy(zero_copy_only=False)
        indices = pa.array(non_null_mask.cumsum() - 1, mask=~non_null_mask)
        return pa.array(objects, pa.struct(dict.fromkeys(members, value_type))).take(
            indices
        )

    return parse_members(text)


def _parse_top_level_members(text: str, members: Sequence[str]) -> dict | None:
    """Return the requested members, or None if the text is not a well-formed JSON object.

    Unlike :func:`json.loads`, this does not recurse.
    """
    values, bracket_stack, key = {}, [], None
    expected, expects_key = {"{"}, False
    for token in _TOKEN_PATTERN.finditer(text):
        token_type = token.lastgroup or token[0]
        if token_type not in expected:
            return None
        if expects_key and token_type == "string":
            key = json.loads(token[0])
            expected = {":"}
            expects_key = False
            continue
        if (
            token_type in _VALUE_START_TOKENS
            and len(bracket_stack) == 1
            and key in members
        ):
            values[key] = _decode_token(token_type, token[0])

        if token_type in ("{", "["):
            bracket_stack.append("}" if token_type == "{" else "]")
        elif token_type in ("}", "]"):
            bracket_stack.pop()
        expects_key = token_type in ("{", ",") and bracket_stack[-1] == "}"
        if token_type in ("{", "[", ",", ":"):
            expected = {"string"} if expects_key else set(_VALUE_START_TOKENS)
            expected |= {bracket_stack[-1]} if token_type in ("{", "[") else set()
        else:
            expected = {",", bracket_stack[-1]} if bracket_stack else set()
    return None if expected else values


def _decode_token(token_type: str, token: str) -> dict:
    if token_type == "string":
        return {token_type: json.loads(token).encode(errors="replace").decode()}
    return {token_type: float(token)} if token_type == "number" else {}
