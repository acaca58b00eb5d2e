"""Schemas and readers for the input tables.

Schemas are declared rather than inferred, which avoids a Spark job to read Parquet footers and
lets a stream start on an empty directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallywire.storage.filesystem import join_path, is_file

# Charging record fields, in source CSV column order.
CHARGING_FIELDS = {
    "roamstate_519": "string",
    "cust_local_start_date_15": "string",
    "cdr_id_1": "string",
    "cdr_sub_id_2": "string",
    "cdr_type_3": "string",
    "split_cdr_reason_4": "string",
    "record_date": "string",
    "paytype_515": "int",
    "debit_amount_42": "double",
    "serviceflow_498": "string",
    "eventsource_cate_17": "string",
    "usage_service_type_19": "string",
    "specialnumberindicator_534": "string",
    "be_id_30": "string",
    "calledpartyimsi_495": "string",
    "callingpartyimsi_494": "string",
}

_CHARGING_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CHARGING_FIELDS.items()
)
_ARCHIVE_SCHEMA = "file_name string, content string"

SCHEMAS = {
    "sms_records": f"{_CHARGING_SCHEMA}, source_file string, file_time timestamp_ntz",
    "sms_csv_files": _ARCHIVE_SCHEMA,
    "pay_types": "paytype int, value string",
    "cities": "id bigint, name string, country_code string",
    "city_feed": "seq bigint, city string, countycode string",
    "city_feed_files": _ARCHIVE_SCHEMA,
    "city_posts": "seq bigint, ts timestamp_ntz, body string",
    "lookup_requests": "seq bigint, ts timestamp_ntz, city_name string",
    "access_log": (
        "seq bigint, ts timestamp_ntz, finished_at timestamp_ntz, city_name string, "
        "country_code string, cache_status string"
    ),
    "cache_entries": "cache_key string, country_code string, last_access timestamp_ntz",
    "telemetry_messages": (
        "partition_no bigint, msg_offset bigint, ts timestamp_ntz, payload string"
    ),
}


def is_parquet(location: str) -> bool:
    """Return whether the path has a ``.parquet`` extension, to distinguish it from CSV input."""
    return location.rstrip("/").endswith(".parquet")


def read_parquet(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read Parquet files using the declared schema for ``table_name``."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(location)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader, overriding Spark's default of skipping files over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession,
    location: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the schema for ``table_name``."""
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(SCHEMAS[table_name])
        .parquet(location)
    )


def table_location(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_parquet(spark, table_location(data_dir, table_name), table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, table_name) for table_name in table_names]


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir`` as a stream."""
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    name_pattern = (
        f"{{{table_name}}}"
        if is_file(spark, table_location(data_dir, table_name))
        else table_name
    )
    return stream_parquet(spark, table_location(data_dir, name_pattern), table_name)
