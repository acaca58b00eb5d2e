"""Scratch space in the cluster's shared checkpoint directory.

Data written here survives executor loss. Each scratch directory is created with a random name,
and cleanup only ever deletes those directories.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywire.session import is_local, run_together
from tallywire.storage import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallywire-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a new path, deleted when the enclosing :func:`scratch_scope` or application ends."""
    scratch_dir = filesystem.join_path(
        _shared_folder(spark), f"tallywire-{uuid.uuid4().hex}"
    )
    scoped_dirs = _scoped_folders.get()
    if scoped_dirs is None:
        fs, path = filesystem.resolve_path(spark, scratch_dir)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
    else:
        scoped_dirs.append(scratch_dir)
    return filesystem.join_path(scratch_dir, "data")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running jobs do not leak them."""
    scoped_dirs: list[str] = []
    token = _scoped_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for scratch_dir in scoped_dirs:
            fs, path = filesystem.resolve_path(spark, scratch_dir)
            fs.delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This truncates the lineage and keeps nondeterministic results stable across retries. Unlike an
    RDD checkpoint, it also gives the optimizer accurate size statistics and allows column pruning.
    """
    spark = rows.sparkSession
    location = scratch_folder(spark)
    rows.write.parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    return run_together(dfs[0].sparkSession, *(partial(materialize, df) for df in dfs))
