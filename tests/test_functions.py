"""Tests that compare column expressions with Python's results for the same inputs."""

import json
import random
import re
import sys
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywire.functions import clock, money
from tallywire.functions.rounding import percentage, round_binary
from tallywire.functions.strict_json import json_number, json_string, with_json_object
from tallywire.functions.text import cache_key, strip_space
from tests.builders import make_df


def evaluate(spark, column_fn, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def parse_time_strictly(text):
    if not re.fullmatch(r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d", text, re.ASCII):
        return None
    try:
        return datetime.strptime(text, "%Y/%m/%d %H:%M:%S")
    except ValueError:
        return None


def test_parse_record_time_requires_exact_format_and_valid_timestamp(spark):
    # Synthetic inputs: valid timestamps with one or two characters mutated at each position.
    symbols = [*"0369/-:. TZ+\n\t\0٣é", ""]
    texts = ["0000/01/01 00:00:00", "0001/01/01 00:00:00", "2024/03/01 23:59:60"]
    for valid in ["2024/02/29 23:59:59", "2024/03/10 02:30:00"]:
        for i in range(len(valid) + 1):
            texts += [
                valid[:i] + a + valid[i + skip :] for a in symbols for skip in (0, 1)
            ]
            texts += [
                valid[:i] + a + b + valid[i + 2 :] for a in symbols for b in symbols
            ]
    parsed = evaluate(spark, clock.parse_record_time, "string", texts)
    assert dict(zip(texts, parsed)) == {
        text: parse_time_strictly(text) for text in texts
    }


def test_time_arithmetic_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 44, 59),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]

    def format_bucket(ts):
        return clock.format_time(
            clock.floor_time(ts, clock.QUARTER_HOUR), "HH:mm yyyy/MM/dd"
        )

    def micros_since_midnight(ts):
        return clock.micros_between(clock.floor_time(ts, clock.DAY), ts)

    labels, micros = (
        evaluate(spark, f, "timestamp_ntz", timestamps)
        for f in (format_bucket, micros_since_midnight)
    )
    assert labels == ["02:30 2024/03/10", "23:45 1969/12/31"]
    assert micros == [9_899_000_000, 86_399_999_999]


def test_usable_debit_accepts_only_finite_in_range_values(spark):
    invalid = [None, float("nan"), float("inf"), -float("inf"), 1e14, -1e14, 1e300]
    valid = [0.0, -5000.0, 0.1, 1.23456, 99_999_999_999_999.0]
    assert evaluate(spark, money.usable_debit, "double", invalid + valid) == [
        *[None] * len(invalid),
        *map(Decimal, ["0", "-5000", "0.1", "1.2346", "99999999999999"]),
    ]


def test_reported_revenue_rounds_half_away_from_zero(spark):
    def format_revenue(amount):
        return money.reported_revenue(money.usable_debit(amount)).cast("string")

    debits = [10_050.0, -10_050.0, 10_049.9999, 9e13]
    assert evaluate(spark, format_revenue, "double", debits) == [
        "1.01",
        "-1.01",
        "1.00",
        "9000000000.00",
    ]


def test_round_binary_matches_python_round(spark):
    rng = random.Random(0)
    values = [micros / 1000 for micros in range(-2000, 30_000)]
    values += [rng.randrange(10**12) * 5 / 1000 for _ in range(5000)]
    assert evaluate(spark, round_binary, "double", values) == [
        round(v, 2) for v in values
    ]


def test_percentage_divides_first_and_returns_null_for_zero_total(spark):
    totals = [0, 3, 32, 800, 4000, 20_000]
    percentages = evaluate(
        spark, lambda total: percentage(F.lit(1), total), "bigint", totals
    )
    assert percentages == [
        round(1 / total * 100, 2) if total else None for total in totals
    ]


def test_strip_space_matches_python_strip(spark):
    characters = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    characters += ["\0", "\x1b", "\u180e", "\u200b", "\ufeff"]
    texts = [f"{c}{c}a{c}b{c}" for c in characters] + [
        "",
        " \t",
        "a" + " " * 200_000 + "b ",
    ]
    assert evaluate(spark, strip_space, "string", texts) == [
        text.strip() for text in texts
    ]


def test_cache_key_lowercases_unicode_names(spark):
    names = [" OSLO ", "İstanbul", "ΟΔΟΣ", "ẞ", "ЗУС", "𐐀"]
    assert evaluate(spark, cache_key, "string", names) == [
        f"city:{n.lower()}" for n in names
    ]


def parse_json_field(spark, texts):
    df = with_json_object(
        make_df(spark, "t string", zip(texts)), "object", F.col("t"), ["m"]
    )
    field = F.col("object.m")
    parsed_df = df.select(
        F.col("object").isNotNull(), json_string(field), json_number(field)
    )
    return dict(zip(texts, map(tuple, parsed_df.collect())))


def test_json_parser_requires_single_well_formed_object(spark):
    # Synthetic inputs that are deliberately malformed or not a single JSON object.
    invalid = [
        None,
        "",
        "null",
        "5",
        '"m"',
        '[{"m":"a"}]',
        "{'m':'a'}",
        '{m:"a"}',
        '{"m":"a",}',
    ]
    invalid += [
        '{"m":"a"',
        '{"m":"a"} x',
        '{"m":"a"}{}',
        '{"m":"a"},{}',
        '{"m":"a"}]}',
        '{"m":01}',
    ]
    invalid += [
        '{"m":NaN}',
        '{"m":"a\tb"}',
        '{"m":"a","x":"\\q"}',
        '\ufeff{"m":"a"}',
        '{"m":"a"},',
    ]
    assert parse_json_field(spark, invalid) == dict.fromkeys(
        invalid, (False, None, None)
    )


def test_json_parser_preserves_field_types(spark):
    expected = {
        ' {"m" : ""}\n': (True, "", None),
        '{"m":"12"}': (True, "12", None),
        '{"m":12}': (True, None, 12.0),
        '{"m":-1.5e2}': (True, None, -150.0),
        '{"m":0.25}': (True, None, 0.25),
        '{"m":true}': (True, None, None),
        '{"m":null}': (True, None, None),
        '{"M":"a","x":{"m":"b"}}': (True, None, None),
        '{"m":"a","m":"b","x":{"k":1,"k":2}}': (True, "b", None),
        '{"\\u006d":"\\ud83d\\ude00","_end_of_text":[1],"malformed":1}': (
            True,
            "😀",
            None,
        ),
    }
    assert parse_json_field(spark, list(expected)) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text(), min_size=20, max_size=40), st.booleans())
def test_strings_round_trip_through_json(spark, texts, ensure_ascii):
    expected = {
        json.dumps({"m": text}, ensure_ascii=ensure_ascii): (True, text, None)
        for text in texts
    }
    assert parse_json_field(spark, list(expected)) == expected


def test_json_parser_handles_deep_nesting_and_large_inputs(spark):
    nested = "[" * 100_000 + "]" * 100_000
    ignored_fields = [
        f'"x":{nested}',
        f'"x":{"9" * 5000}',
        f'"{"n" * 60_000}":{nested}',
    ]
    expected = {f'{{{field},"m":"a"}}': (True, "a", None) for field in ignored_fields}
    expected |= {
        f'{{"m":{value}}}': (True, None, None) for value in (nested, '{"a":1,"a":2}')
    }
    expected[f'{{"m":1.5{"0" * 5000}}}'] = (True, None, 1.5)
    expected[f'{{"m":"a","x":{nested[:-1]}}}'] = (False, None, None)
    assert list(parse_json_field(spark, list(expected)).values()) == list(
        expected.values()
    )


def test_fallback_parser_matches_python_json(spark):
    rng = random.Random(0)
    tokens = [
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"m"',
        '"m":',
        "1",
        "-",
        "null",
        " ",
        "[]",
        '{"m":2}',
    ]
    # The duplicate nested key makes Spark's built-in parser reject all of these inputs.
    suffixes = (
        "".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(20_000)
    )
    texts = sorted({f'{{"m":{{"k":1,"k":2}},"m":{suffix}}}' for suffix in suffixes})

    def parse_with_python(text):
        try:
            value = json.loads(text)["m"]
        except ValueError:
            return False, None, None
        return (
            True,
            value if value == "m" else None,
            value if isinstance(value, int) else None,
        )

    assert parse_json_field(spark, texts) == {
        text: parse_with_python(text) for text in texts
    }
