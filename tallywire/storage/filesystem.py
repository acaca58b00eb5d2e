"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def join_path(location: str, *parts: str) -> str:
    """Join path components. Avoids ``pathlib``, which would collapse the ``//`` of a URI."""
    return "/".join([location.rstrip("/"), *parts])


def resolve_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists. The location may be a glob."""
    fs, path = resolve_path(spark, location)
    return bool(fs.globStatus(path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    # Concatenate the paths in the JVM, since fetching them individually costs a millisecond each.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a regular file. Globs are not expanded."""
    fs, path = resolve_path(spark, location)
    return fs.isFile(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create the directory if it does not exist, raising ``OSError`` on failure."""
    try:
        fs, path = resolve_path(spark, location)
        created = fs.mkdirs(path)
    except Py4JJavaError as exc:
        raise OSError(f"Could not make {location}: {exc.java_exception}") from exc
    if not created:
        raise OSError(f"Could not make {location}.")


def move_data_files(spark: SparkSession, source: str, target: str) -> None:
    """Move Spark's part files from ``source`` to ``target``. Their names are already unique."""
    for name in list_names(spark, source):
        if name.startswith("part-"):
            fs, path = resolve_path(spark, join_path(source, name))
            if not fs.rename(path, resolve_path(spark, join_path(target, name))[1]):
                raise OSError(f"Could not move {name} from {source} to {target}.")


def create_marker(spark: SparkSession, location: str, content: str = "") -> None:
    """Atomically create a marker file, raising ``FileExistsError`` if it already exists."""
    fs, path = resolve_path(spark, location)
    parent = path.getParent()
    _, temp_path = resolve_path(
        spark, join_path(parent.getParent().toString(), f"_draft-{uuid.uuid4().hex}")
    )
    stream = fs.create(temp_path, False)
    stream.write(content.encode())
    stream.close()
    fs.mkdirs(parent)
    try:
        if fs.getUri().getScheme() == "file":
            # A local rename would overwrite a concurrent writer's file; a hard link fails instead.
            os.link(*(fs.pathToFile(p).getPath() for p in (temp_path, path)))
        elif fs.exists(path) or not fs.rename(temp_path, path):
            error_class = FileExistsError if fs.exists(path) else OSError
            raise error_class(f"Could not create {location}.")
    finally:
        fs.delete(temp_path, False)


def read_marker(spark: SparkSession, location: str) -> str:
    """Return the contents of a marker file."""
    fs, path = resolve_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
