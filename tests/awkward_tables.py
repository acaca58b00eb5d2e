"""A full set of synthetic, deliberately dirty input tables for edge-case tests.

Values are drawn from small pools to produce many ties, duplicates and hot keys. Timestamps cluster
around midnight, window boundaries and New York's DST gap on 10 March 2024.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tallywire.sources.tables import CHARGING_FIELDS
from tests.builders import write_table

BULK_SENDER = "001010000000001"
SUBSCRIBERS = [BULK_SENDER] * 6 + [f"00{n % 3}020000000{n:03}" for n in range(9)]
SUBSCRIBERS += [
    None,
    "",
    "UNKNOWN",
    " 001010000000001",
    "001010000000001\n",
    "𝟘",
    "\uff10",
]

BAD_TIMES = [
    None,
    "",
    "x",
    "2024/1/1 00:00:00",
    "2024/02/30 00:00:00",
    "2024/03/01 24:00:00",
]
BAD_TIMES += ["2024-03-01 00:00:00", " 2024/03/01 00:00:00", "2024/03/01 00:00:00\n"]

DEBITS = [10_000.0] * 5 + [
    10_050.0,
    -10_050.0,
    0.0,
    -0.0,
    0.0001,
    12_345.67,
    700_000.0,
    None,
]
DEBITS += [float("nan"), float("inf"), -float("inf"), 1e14, -1e14]

NAMES = [
    "Oslo",
    "oslo",
    "OSLO",
    "Osloo",
    "Olso",
    "Oslø",
    " Oslo",
    "Lima",
    "Lim",
    "Lira",
    "",
    "a",
]
NAMES += [
    "Зусмуфол",
    "ЗУСМУФОЛ",
    "پلوک",
    "two\nlines",
    'Say "hi"',
    "a,b",
    "😀",
    "😀a",
    "\uffee",
]
NAMES += [
    "100%",
    "a_b",
    "back\\slash",
    "a.c",
    "(x)",
    "long " * 40,
    "long " * 39 + "lung ",
]
PATTERNS = [
    "%",
    "_",
    "__",
    "_%",
    "%%",
    "os%",
    "%LO",
    "%s%o%",
    "l_ma",
    "_im_",
    "os\\lo",
    "oslo\\",
]
PATTERNS += [
    "100\\%",
    "a\\_b",
    "back\\\\slash",
    "%\n%",
    "two_lines",
    "😀_",
    "a.%",
    "(%",
    "%ong l%",
]
UNKNOWN = [
    "Rome",
    "rome",
    "Osl",
    "Osllo",
    "Limaa",
    "b",
    "Nowhere " * 30,
    "long " * 40 + "x",
]
CODES = ["XA", "XB", "xa", ""]

DAYS = [
    datetime(2024, 2, 25),
    datetime(2024, 2, 26),
    datetime(2024, 3, 1),
    datetime(2024, 3, 3),
]
DAYS += [datetime(2024, 3, 10), datetime(2024, 3, 11), datetime(2024, 3, 15)]
OFFSETS = [
    -3600,
    -1800,
    -601,
    -600,
    -599,
    -1,
    0,
    0,
    1,
    599,
    600,
    899,
    900,
    1801,
    3600,
    8100,
    9000,
]


def _random_time(rng: random.Random) -> datetime:
    return rng.choice(DAYS) + timedelta(seconds=rng.choice(OFFSETS))


def _random_jittered_time(rng: random.Random) -> datetime:
    return _random_time(rng) + timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))


def _random_records(rng: random.Random) -> list[dict]:
    records = []
    for _ in range(700):
        event_time = rng.choice(
            [_random_time(rng)] * 30 + [datetime(1969, 12, 31, 23, 59, 59)]
        )
        record_date = rng.choice(
            [f"{event_time:%Y/%m/%d %H:%M:%S}"] * 9 + [rng.choice(BAD_TIMES)]
        )
        delay = timedelta(
            seconds=rng.choice([-0.5, 0, 7200, 7200.5, 8100, 8101, 300_000])
        )
        records.append(
            {
                "roamstate_519": rng.choice(["0", "0", "1", "2", " 1", None]),
                "cdr_id_1": rng.choice(
                    [str(rng.randrange(400))] * 8 + [None, "x1", "9" * 18]
                ),
                "cdr_sub_id_2": rng.choice(
                    ["0", "0", "1", "01", "2", "5", "00", "-1", None]
                ),
                "split_cdr_reason_4": rng.choice(
                    [None, None, "", 'a,"b"', "two\nlines", "😀"]
                ),
                "record_date": record_date,
                "paytype_515": rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6, 9, None]),
                "debit_amount_42": rng.choice(DEBITS),
                "eventsource_cate_17": rng.choice(["HANDSET", " gateway ", None]),
                "usage_service_type_19": rng.choice(["21", "21", "25", None]),
                "be_id_30": rng.choice(["101", "", None]),
                "calledpartyimsi_495": rng.choice(SUBSCRIBERS),
                "callingpartyimsi_494": rng.choice(SUBSCRIBERS),
                "source_file": f"file{rng.randrange(90)}.csv",
                "file_time": max(event_time, DAYS[0]) + delay,
            }
        )
    redelivered = [
        {**record, "file_time": _random_time(rng)} for record in rng.sample(records, 60)
    ]
    hot_key_record = dict(
        records[0], record_date="2024/02/29 23:59:30", callingpartyimsi_494=BULK_SENDER
    )
    return records + redelivered + [hot_key_record] * 300


def _render_csv(rng: random.Random, rows: list[list]) -> str:
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    ).writerows(rows)
    return rng.choice([buffer.getvalue(), buffer.getvalue().rstrip("\r\n")])


def _render_delivery(rng: random.Random, records: list[dict]) -> str:
    lines = [list(CHARGING_FIELDS), []]
    for record in rng.sample(records, 25):
        values = [record.get(name) for name in CHARGING_FIELDS] + ["surplus"]
        fields = [
            "" if value is None else str(value).replace("\n", " ") for value in values
        ]
        fields[7] = rng.choice([fields[7]] * 6 + ["1.0", " 1", "2147483648", "-1"])
        fields[8] = rng.choice(
            [fields[8]] * 6 + ["NaN", "1e4", "1d", "1,5", "Infinity"]
        )
        lines.append(fields[: rng.choice([16, 16, 16, 17, 9, 7])])
    rng.shuffle(lines)
    return _render_csv(rng, rng.choice([[], [[]]]) + [list(CHARGING_FIELDS)] + lines)


def _random_padded_text(rng: random.Random, pool: list[str]) -> str | None:
    text = rng.choice(pool)
    return rng.choice(
        [text] * 5 + [f"\t{text}\u00a0", f"\x1f{text}\u3000\n", " ", "", None]
    )


def _random_feed_file(rng: random.Random) -> str:
    header = rng.choice(
        [["city", "countyCode"], ["countyCode", "n", "city"], ["city", "code"]]
    )
    rows = [header]
    for _ in range(rng.choice([0, 15, 15])):
        values = {
            "city": _random_padded_text(rng, NAMES + UNKNOWN),
            "countyCode": _random_padded_text(rng, CODES),
        }
        fields = [values.get(name, "1") for name in header] + ["surplus"]
        rows.append(fields[: rng.choice([len(header)] * 5 + [0, 1, 9])])
    return rng.choice(["", "\ufeff"]) + _render_csv(rng, rows)


def _random_json(rng: random.Random, fields: dict) -> str | None:
    valid = json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    field = rng.choice(list(fields))
    mutated = json.dumps({**fields, field: rng.choice([None, True, [1], {}, 7, "7"])})
    return rng.choice(
        [valid] * 14
        + [mutated, mutated, None, "", valid[:-1], f"[{valid}]", valid + "x"]
    )


def _random_request(rng: random.Random) -> str:
    return rng.choice(rng.choice([NAMES[:3], NAMES, NAMES, PATTERNS, UNKNOWN]))


def _random_access_log(rng: random.Random) -> list[tuple]:
    log = []
    for seq in range(500):
        ts = _random_jittered_time(rng)
        latency = timedelta(
            microseconds=rng.choice([0, 5, 125, 2675, 2675, 1005, -15, 10**9])
        )
        code = rng.choice(CODES + [None])
        status = rng.choice(["Hit", "Miss", "hit", None])
        log.append((seq * 3 - 7, ts, ts + latency, _random_request(rng), code, status))
    return log + rng.sample(log, 40) + [log[1]] * 200


def _random_messages(rng: random.Random) -> list[tuple]:
    def random_payload() -> str | None:
        fields = {
            "response_time_ms": rng.choice([0, 3, 0.25, 1.5e-7, 1200.75]),
            "cache_status": rng.choice(["Hit", "Hit", "Miss", "HIT"]),
            "cache_hit_percentage": rng.randrange(10_000) / 100,
        }
        return _random_json(rng, fields)

    return [
        (i % 3, i // 3, _random_jittered_time(rng), random_payload())
        for i in range(300)
    ]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    records = _random_records(rng)

    def random_body() -> str | None:
        name = rng.choice(rng.choice([NAMES[:3], NAMES, UNKNOWN]))
        return _random_json(rng, {"name": name, "country_code": rng.choice(CODES)})

    city_names = rng.sample(NAMES, len(NAMES) - 4)
    tables = {
        "sms_records": records,
        "sms_csv_files": [
            (f"d{n}.csv", _render_delivery(rng, records)) for n in range(8)
        ]
        + [("e", "")],
        "pay_types": [
            (0, "Top up "),
            (1, 'Fleet, "big"'),
            (2, "Top up "),
            (3, "A"),
            (3, "B"),
        ]
        + [
            (4, None),
            (5, ""),
            (6, "two\nlines"),
            (6, "two\nlines"),
            (7, "Unused"),
            (None, "None"),
        ],
        "cities": [
            (n * 5 + 2, name, rng.choice(CODES[:2]))
            for n, name in enumerate(city_names)
        ],
        "city_feed": [
            (
                seq,
                _random_padded_text(rng, NAMES + UNKNOWN),
                _random_padded_text(rng, CODES),
            )
            for seq in rng.sample(range(-50, 900), 120)
        ],
        "city_feed_files": [
            (f"{stem}.csv", _random_feed_file(rng)) for stem in "bBaé😀\uffeez19"
        ],
        "city_posts": [
            (seq, _random_jittered_time(rng), random_body())
            for seq in rng.sample(range(2000), 250)
        ],
        "lookup_requests": [
            (seq * 2, _random_jittered_time(rng), _random_request(rng))
            for seq in range(600)
        ],
        "access_log": _random_access_log(rng),
        "cache_entries": [("city:oslo", "OLD", None), ("city:lima", "", DAYS[0])]
        + [("city:os%", "XP", datetime(2030, 1, 1)), ("city:unused", "XU", None)],
        "telemetry_messages": _random_messages(rng),
    }
    for table, rows in tables.items():
        write_table(data_dir, table, rows)
