"""CSV and Parquet writers.

Caller-supplied paths are never overwritten. Refreshable outputs, such as reports, are overwritten
in a subdirectory named by the job.
"""

from pyspark.sql import DataFrame

from tallywire.storage.filesystem import join_path


def write_headed_csv(rows: DataFrame, location: str, mode: str = "error") -> None:
    """Write CSV with a header, escaping quotes by doubling them and preserving whitespace."""
    rows.write.csv(
        location,
        mode,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_parquet(
    rows: DataFrame, location: str, divided_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to a new directory and return a DataFrame backed by the written files.

    If ``divided_by`` is set, the output is partitioned by that column.
    """
    rows.write.parquet(location, partitionBy=divided_by)
    return _read_back(rows, location)


def replace_parquet(
    rows: DataFrame, output_dir: str, name: str, divided_by: str | None = None
) -> DataFrame:
    """Like :func:`write_parquet`, but overwrite the dataset ``name`` in ``output_dir``."""
    writer = rows.write.option("partitionOverwriteMode", "static")
    writer.parquet(
        join_path(output_dir, name), mode="overwrite", partitionBy=divided_by
    )
    return _read_back(rows, join_path(output_dir, name))


def replace_partitions(
    rows: DataFrame, output_dir: str, name: str, divided_by: str
) -> None:
    """Overwrite only the partitions of dataset ``name`` that are present in ``rows``."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(
        join_path(output_dir, name), mode="overwrite", partitionBy=divided_by
    )


def _read_back(rows: DataFrame, location: str) -> DataFrame:
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(location)
        .select(*rows.columns)
    )
