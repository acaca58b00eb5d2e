"""Builders for small test tables. All test subscribers, cities and messages are synthetic."""

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tallywire.sources.tables import SCHEMAS

START = datetime(2024, 3, 1)

# Deliberately dirty charging files, including a line with 50,000 fields and one containing U+FFFF.
DIRTY_DELIVERIES = {
    "a 1+1.csv": "\r\n  \r\nheader\r\n,,1,,,,2024/03/01 00:00:00,0,10000"
    + ",x" * 50_000
    + "\r\n",
    "b.csv": (
        "header\n"
        ",,2,,,\uffff,2024/03/01 00:14:59,0,2e4\n"
        "header\n"
        "\n"
        ',,3,,,"a,""b""","2024/03/01 00:15:00",1,30000\n'
        ",,4,,,,2024/03/02 23:59:59,1.0,50"
    ),
    "c.csv": "header\n,,5,,,,2024/03/01 00:01:00,0,-5000\n,,6,,,,2024/03/01 00:02:00,0,12d\n",
    "d.csv": "header",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(second: float) -> datetime:
    return START + timedelta(seconds=second)


def make_arrow_table(schema: str, rows: Iterable) -> pa.Table:
    """Build an Arrow table from tuples or partial dicts. ``schema`` is a table name or DDL."""
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()]
    )
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_table(data_dir: Path, table: str, rows: Iterable) -> str:
    """Write a table to ``data_dir`` as Parquet and return its path."""
    path = data_dir / f"{table}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    return str(path)


def add_stream_file(source_dir: Path, table: str, rows: Iterable) -> str:
    """Add a Parquet file to a streaming source directory and return the directory."""
    source_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), source_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(source_dir)


def write_files(directory: Path, contents: dict[str, str]) -> str:
    """Write text files to a directory and return its path."""
    directory.mkdir(exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def make_record(
    second: int, debit: float | None = 10_000.0, delivered: int | None = None, **fields
):
    """Build a charging record ``second`` seconds after ``START``, by default delivered at once."""
    return {
        "record_date": f"{at(second):%Y/%m/%d %H:%M:%S}",
        "paytype_515": 0,
        "debit_amount_42": debit,
        "callingpartyimsi_494": fields.pop("sender", "ann"),
        "calledpartyimsi_495": fields.pop("recipient", "bob"),
        "source_file": "delivery.csv",
        "file_time": at(second if delivered is None else delivered),
        **fields,
    }


def make_post(seq: int, name, code, second: float = 0) -> tuple:
    return seq, at(second), json.dumps({"name": name, "country_code": code})


def make_lookup(
    seq: int, second: float, name: str, code="XA", status="Miss", micros=1000
) -> tuple:
    return (
        seq,
        at(second),
        at(second) + timedelta(microseconds=micros),
        name,
        code,
        status,
    )
