"""Readers for raw charging deliveries and the pay-type lookup table, as CSV with headers.

Fields are mapped by position, because header case and order are unreliable. Lines are split with
column expressions, since Spark's CSV parser fails on very wide rows. All fields are read as strings
before the two numeric ones are cast, so a malformed value nulls only that field.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.functions.clock import to_utc_ntz
from tallywire.functions.evaluation import with_pushdown_barrier
from tallywire.functions.text import decode_path
from tallywire.operators.skew import repartition_if_few_files
from tallywire.sources.tables import (
    CHARGING_FIELDS,
    SCHEMAS,
    is_parquet,
    read_parquet,
    build_file_stream_reader,
)

_CSV_OPTIONS = {"escape": '"'}
# The delimiter cannot occur within a line, so the CSV reader only drops blank lines and headers.
_WHOLE_LINE_OPTIONS = {"header": True, "lineSep": "\n", "sep": "\n\n", "quote": ""}
# Quoted line breaks require the CSV parser, which preallocates space for this many fields.
_MAX_MULTI_LINE_FIELDS = 1 << 20

# Commas inside quotes are literal only if the quotes enclose the whole field.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'

# Valid formats per numeric type. Spark's casts would also accept "1d", "Inf" and padded values.
_NUMBER_PATTERNS = {
    "int": r"^[+-]?\d+\z",
    "double": r"^(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN)\z",
}


def _cast_field(name: str, data_type: str) -> Column:
    raw_value = F.col(name)
    if data_type == "string":
        return raw_value
    return F.when(
        raw_value.rlike(_NUMBER_PATTERNS[data_type]), raw_value.try_cast(data_type)
    ).alias(name)


def _cast_fields() -> list[Column]:
    return [_cast_field(name, data_type) for name, data_type in CHARGING_FIELDS.items()]


def _with_fields(lines: DataFrame) -> DataFrame:
    """Split ``line`` into one string column per charging field, ignoring any extra fields."""
    line = F.col("line")
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1
    )
    simple_split = F.split(line, ",", len(CHARGING_FIELDS) + 1)
    fields = F.when(line.contains('"'), quote_aware_split).otherwise(simple_split)

    def extract_field(position: int) -> Column:
        field_sql = f"get(fields, {position})"
        unquoted_sql = (
            f"""replace(substr({field_sql}, 2, length({field_sql}) - 2), '""', '"')"""
        )
        return F.expr(
            f"""nullif(if({field_sql} LIKE '"%"', {unquoted_sql}, {field_sql}), '')"""
        )

    return lines.withColumn("fields", with_pushdown_barrier(fields)).withColumns(
        {name: extract_field(position) for position, name in enumerate(CHARGING_FIELDS)}
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "file_name": decode_path(F.col("_metadata.file_name")),
            "file_time": to_utc_ntz(F.col("_metadata.file_modification_time")),
        }
    )


def _read_lines(reader, location: str) -> DataFrame:
    lines = _with_file_metadata(
        reader.options(**_WHOLE_LINE_OPTIONS).csv(location, "line string")
    )
    line = F.col("line")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return _with_fields(lines.withColumn("line", line_without_cr))


def unpack_deliveries(archive: DataFrame) -> DataFrame:
    """Parse charging records from an archive table of ``file_name`` and whole-file ``content``."""
    csv_body = F.regexp_replace("content", r"^\s*+[^\n]*+", "")
    lines = archive.select(
        "file_name", F.explode(F.split(csv_body, r"\r?\n")).alias("line")
    )
    lines = repartition_if_few_files(lines.filter(F.col("line").rlike(r"\S")), archive)
    return _with_fields(lines).select("file_name", *_cast_fields())


def read_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Read charging records, with ``file_name``, from a CSV directory or a Parquet archive."""
    if is_parquet(location):
        return unpack_deliveries(read_parquet(spark, location, "sms_csv_files"))
    return _read_lines(spark.read, location).select("file_name", *_cast_fields())


def stream_deliveries(
    spark: SparkSession,
    input_dir: str,
    files_per_batch: int | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Stream charging records, with ``file_name`` and ``file_time``, from a CSV directory.

    ``multi_line`` allows line breaks inside quoted fields. It makes files non-splittable and
    limits a record to about a million fields, so leave it off unless needed.
    """
    reader = build_file_stream_reader(spark, files_per_batch)
    if multi_line:
        schema = ", ".join(f"{name} string" for name in CHARGING_FIELDS)
        reader = reader.options(
            multiLine=True, maxColumns=_MAX_MULTI_LINE_FIELDS, **_CSV_OPTIONS
        )
        raw_records = _with_file_metadata(reader.csv(input_dir, schema, header=True))
    else:
        raw_records = _read_lines(reader, input_dir)
    return raw_records.select("file_name", "file_time", *_cast_fields())


def read_pay_types(spark: SparkSession, location: str) -> DataFrame:
    """Read pay-type codes and labels from Parquet or a directory of CSV files with headers."""
    if is_parquet(location):
        return read_parquet(spark, location, "pay_types")
    return read_headed_csv(spark, location, SCHEMAS["pay_types"])


def read_headed_csv(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read small CSV files losslessly: empty fields are null, quoted empty fields are ``""``."""
    # Spark distinguishes the two only if nullValue is not the empty string.
    return spark.read.csv(
        location, schema, header=True, multiLine=True, nullValue="\0", **_CSV_OPTIONS
    )
