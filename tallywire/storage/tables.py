"""Parquet tables with atomic, idempotent writes.

Overwriting a Parquet directory while reading it loses data, and retrying an append duplicates
rows. Each write therefore goes to its own directory and becomes visible only once a commit marker
references it. Readers never see partial writes, and a failed write leaves the table unchanged.

Markers are named only by their sequential version number. If two writers race for a version, one
gets :class:`CommitConflict`. The latest marker can be found without listing the directory.
"""

import json
import re
import uuid
from collections.abc import Callable
from contextlib import suppress
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywire.storage import filesystem

_VERSION = "version"


class CommitConflict(RuntimeError):
    """Raised when a concurrent writer commits first. The failed write has no effect."""


class _Commit(NamedTuple):
    """Metadata for a commit whose data covers versions ``first`` through ``number``."""

    number: int
    first: int
    folder: str
    tag: str


class StoredTable:
    """A versioned table that supports atomic appends and overwrites.

    A write may carry a tag, such as a load or micro-batch ID, as an idempotency key. Writes with an
    already committed tag are skipped, so retries are safe. With concurrent writers, data derived
    from the table should be written with ``after`` set to the :meth:`version` it was read from.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str):
        self.spark = spark
        self.location = location
        self.schema = StructType.fromDDL(schema)
        self._seen = 0
        self._numbered = lru_cache(maxsize=256)(self._read_marker)

    def version(self) -> int:
        """Return the latest commit number, using exponential search from the last one seen."""
        version, step = self._seen, 1
        while step:
            if filesystem.is_file(self.spark, self._marker(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._seen = version
        return version

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.version() > 0

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        candidate_versions = map(
            int, filesystem.list_names(self.spark, self._path("_tags", tag))
        )
        return any(
            v <= self.version() and self._numbered(v).tag == tag
            for v in candidate_versions
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot at ``version``, by default the latest. A missing table reads as empty."""
        return self._read(self._parts(version))

    def append(self, df: DataFrame, tag: str = "") -> None:
        """Append ``df`` to the table."""
        version = self._following(None)
        self._commit(self._conform(df), tag, version, first=version)

    def replace(self, df: DataFrame, tag: str = "", after: int | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit(self._conform(df), tag, self._following(after), first=1)

    def superseded(self) -> list[str]:
        """List data directories unused by the latest snapshot, for a retention policy to expire."""
        version = self.version()
        obsolete = set(range(1, version + 1)) - {
            commit.number for commit in self._parts(version)
        }
        return [self._path(self._numbered(v).folder) for v in sorted(obsolete)]

    def _path(self, *parts: str) -> str:
        return filesystem.join_path(self.location, *parts)

    def _marker(self, version: int) -> str:
        return self._path("_commits", f"{version:010d}")

    def _read_marker(self, version: int) -> _Commit:
        return _Commit(
            **json.loads(filesystem.read_marker(self.spark, self._marker(version)))
        )

    def _following(self, version: int | None) -> int:
        return (self.version() if version is None else version) + 1

    def _parts(self, version: int | None) -> list[_Commit]:
        """Return the commits not superseded as of ``version``, newest first."""
        commits, first = [], self._following(version)
        while first > 1:
            commits.append(self._numbered(first - 1))
            first = commits[-1].first
        return commits

    def _read(self, commits: list[_Commit]) -> DataFrame:
        if commits:
            paths = (self._path(commit.folder) for commit in commits)
            return self.spark.read.schema(self.schema).parquet(*paths)
        null_cols = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(*null_cols).limit(0)

    def _conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the table schema."""
        return df.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )

    def _commit(self, df: DataFrame, tag: str, version: int, first: int) -> None:
        if not re.fullmatch(r"(\w[\w.-]*)?", tag):
            raise ValueError(
                f"A tag holds letters, digits, '_', '.' and '-' only, not {tag!r}."
            )
        if tag and self.has(tag):
            return
        commit = _Commit(version, first, f"{version:010d}-{uuid.uuid4().hex[:8]}", tag)
        df.write.parquet(self._path(commit.folder))
        if tag:
            # Index the version by tag for has(). The commit marker remains the source of truth.
            with suppress(FileExistsError):
                filesystem.create_marker(
                    self.spark, self._path("_tags", tag, str(version))
                )
        try:
            filesystem.create_marker(
                self.spark, self._marker(version), json.dumps(commit._asdict())
            )
        except FileExistsError as exc:
            raise CommitConflict(
                f"{self.location} already has commit {version}."
            ) from exc


class MergeOnReadTable(StoredTable):
    """A keyed table that supports upserts without a full rewrite.

    ``combine`` reduces rows in the table schema to one per key, and must give the same result
    regardless of how they were pre-aggregated. Each upsert writes a delta, and readers merge the
    deltas. To limit their number, by default every 8th upsert compacts the last 8 commits, every
    64th the last 64, and so on, so each row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        fold_every: int = 8,
    ):
        if fold_every < 2:
            raise ValueError("It takes at least two parts to fold.")
        super().__init__(spark, location, schema)
        self.combine = combine
        self.fold_every = fold_every

    def read(self, version: int | None = None) -> DataFrame:
        """Read the merged snapshot, with one row per key."""
        commits = self._parts(version)
        df = self._read(commits)
        return self.combine(df) if len(commits) > 1 else df

    def read_parts(self) -> DataFrame:
        """Read the unmerged rows, so callers can filter by key before merging."""
        return super().read()

    def upsert(self, df: DataFrame, tag: str = "", after: int | None = None) -> None:
        """Merge ``df`` into the table. It must have at most one row per key."""
        version, span = self._following(after), 1
        while version % (span * self.fold_every) == 0:
            span *= self.fold_every
        first, df = version - span + 1, self._conform(df)
        if span > 1:
            to_compact = [
                commit for commit in self._parts(version - 1) if commit.number >= first
            ]
            first = min(commit.first for commit in to_compact)
            df = self._conform(self.combine(self._read(to_compact).union(df)))
        self._commit(df, tag, version, first)


class UpsertTable(MergeOnReadTable):
    """A :class:`MergeOnReadTable` with last-write-wins upserts on a non-null key."""

    def __init__(self, spark: SparkSession, location: str, schema: str, key: str):
        super().__init__(spark, location, f"{schema}, {_VERSION} bigint", self._latest)
        self.key = key

    def _latest(self, df: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*df.columns), _VERSION).alias("latest")
        return df.groupBy(self.key).agg(latest).select("latest.*")

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest row per key. The base data is not shuffled while the deltas are small."""
        commits = self._parts(version)
        df = self._read(commits[-1:])
        if len(commits) > 1:
            deltas = self._read(commits[:-1])
            df = self._latest(deltas).unionByName(
                df.join(deltas, self.key, "left_anti")
            )
        return df.drop(_VERSION)

    def upsert(self, df: DataFrame, tag: str = "", after: int | None = None) -> None:
        """Insert the rows of ``df``, replacing existing rows with the same key."""
        version = self._following(after)
        super().upsert(df.withColumn(_VERSION, F.lit(version)), tag, after=version - 1)
