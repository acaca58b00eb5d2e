"""City table storage and upsert logic."""

from contextlib import suppress
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywire.operators.ordered import RunningSum, with_window_measures
from tallywire.sources.tables import SCHEMAS, is_parquet, read_parquet
from tallywire.storage.scratch import materialize, scratch_scope
from tallywire.storage.tables import CommitConflict, UpsertTable

Writer = Literal["feed", "post"]

# Per-city provenance: the writer that last set its code and the latest post applied to it.
_PROVENANCE_SCHEMA = "last_writer string, last_post_seq bigint"


def index_by_lowercase_name(cities: DataFrame) -> DataFrame:
    """Build a lookup index that maps each lowercase name (``text``) to one city.

    Writes are case-sensitive but lookups are not, so a key can have several ``matches``. It
    resolves to the city with the lowest id.
    """
    return (
        cities.groupBy(F.lower("name").alias("text"))
        .agg(
            F.count("*").alias("matches"),
            F.min(F.struct("id", "name", "country_code")).alias("city"),
        )
        .select("text", "matches", "city.*")
    )


def compact_changes(changes: DataFrame, writer: Writer = "feed") -> DataFrame:
    """Return one row per name with its ``first_seq`` and latest ``new_code`` and ``post_seq``."""
    post_seq = F.max("seq") if writer == "post" else F.lit(None).cast("bigint")
    return changes.groupBy("name").agg(
        F.max_by("country_code", "seq").alias("new_code"),
        F.min("seq").alias("first_seq"),
        post_seq.alias("post_seq"),
    )


def _with_provenance(cities: DataFrame) -> DataFrame:
    if "last_writer" in cities.columns:
        return cities
    defaults = {
        "last_writer": F.lit("stored"),
        "last_post_seq": F.lit(None).cast("bigint"),
    }
    return cities.withColumns(defaults)


def merge_cities(
    cities: DataFrame,
    changes: DataFrame,
    writer: Writer = "feed",
    lowest_id_only: bool = False,
) -> DataFrame:
    """Merge changes in ``seq`` order, joining on exact name. No rows are deleted.

    Existing names keep their id, and new names get sequential ids after the current maximum, in
    arrival order. Posts share a global sequence, so a post no newer than the last one applied to
    a city is a redelivery or has been superseded, and is ignored. If several cities share a name,
    all are updated unless ``lowest_id_only`` is set.

    In addition to the table's columns, each row has ``previous_code``, the ``first_seq`` of its
    changes, ``differs`` (whether its code or latest post changed) and an ``outcome``: inserted,
    changed, confirmed or untouched.
    """
    latest_changes = materialize(compact_changes(changes, writer))
    joined = _with_provenance(cities).join(latest_changes, "name", "left")
    is_stale = F.coalesce(F.col("post_seq") <= F.col("last_post_seq"), F.lit(False))
    should_update = F.col("new_code").isNotNull() & ~is_stale
    if lowest_id_only:
        affected_cities = cities.join(
            latest_changes.select("name"), "name", "left_semi"
        )
        lowest_ids = affected_cities.groupBy("name").agg(F.min("id").alias("lowest_id"))
        joined = joined.join(lowest_ids, "name", "left")
        should_update &= F.col("id") == F.col("lowest_id")

    code_changed = F.col("new_code") != F.col("country_code")
    outcome = (
        F.when(~should_update, "untouched")
        .when(code_changed, "changed")
        .otherwise("confirmed")
    )
    existing_rows = joined.select(
        "id",
        "name",
        F.when(should_update, F.col("new_code"))
        .otherwise(F.col("country_code"))
        .alias("country_code"),
        F.col("country_code").alias("previous_code"),
        outcome.alias("outcome"),
        "first_seq",
        F.when(should_update, writer)
        .otherwise(F.col("last_writer"))
        .alias("last_writer"),
        F.greatest("last_post_seq", "post_seq").alias("last_post_seq"),
        (should_update & (code_changed | F.col("post_seq").isNotNull())).alias(
            "differs"
        ),
    )

    # Filter with a semi join first so a small batch can be merged without shuffling the table.
    matched_cities = cities.join(latest_changes.select("name"), "name", "left_semi")
    new_cities = with_window_measures(
        latest_changes.join(matched_cities, "name", "left_anti"),
        [],
        ["first_seq"],
        position=RunningSum(F.lit(1)),
    )
    max_id = cities.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    inserted_rows = new_cities.select(
        (max_id + F.col("position")).alias("id"),
        "name",
        F.col("new_code").alias("country_code"),
        F.lit("inserted").alias("outcome"),
        "first_seq",
        F.lit(writer).alias("last_writer"),
        F.col("post_seq").alias("last_post_seq"),
        F.lit(True).alias("differs"),
    )
    return existing_rows.unionByName(inserted_rows, allowMissingColumns=True)


class CityTable:
    """The persisted city table. Before the first commit, reads return ``initial`` or no rows.

    Writes use optimistic concurrency control: the merge is retried on a commit conflict.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        initial: DataFrame | None = None,
        lowest_id_only: bool = False,
    ):
        self.stored = UpsertTable(
            spark, location, f"{SCHEMAS['cities']}, {_PROVENANCE_SCHEMA}", key="id"
        )
        self._initial = initial
        self._lowest_id_only = lowest_id_only

    def read(self, *provenance_cols: str) -> DataFrame:
        """Read the latest snapshot, optionally including ``last_writer`` or ``last_post_seq``."""
        return self._as_of(self.stored.version()).select(
            "id", "name", "country_code", *provenance_cols
        )

    def upsert(
        self,
        changes: DataFrame,
        writer: Writer = "feed",
        tag: str = "",
        confirm: bool = False,
    ) -> None:
        """Merge and commit the changes, unless ``tag`` has already been committed.

        A feed row with an unchanged code updates ``last_writer`` only if ``confirm`` is set, since
        doing so can rewrite most of the table.
        """
        write_condition = (
            F.col("outcome") != "untouched" if confirm else F.col("differs")
        )
        if not (tag and self.stored.has(tag)):
            with scratch_scope(self.stored.spark):
                self._merge_and_commit(
                    changes, writer, tag, write_condition, keep=False
                )

    def upsert_with_outcomes(
        self, changes: DataFrame, writer: Writer = "feed"
    ) -> DataFrame:
        """Like :meth:`upsert`, but also return the result of :func:`merge_cities`."""
        return self._merge_and_commit(changes, writer, "", F.col("differs"), keep=True)

    def _as_of(self, version: int) -> DataFrame:
        if version == 0 and self._initial is not None:
            return _with_provenance(self._initial)
        return self.stored.read(version)

    def _merge_and_commit(
        self,
        changes: DataFrame,
        writer: Writer,
        tag: str,
        write_condition: Column,
        keep: bool,
    ) -> DataFrame:
        """Write all merged rows on the first commit, then only those meeting ``write_condition``."""
        while True:
            version = self.stored.version()
            merged = merge_cities(
                self._as_of(version), changes, writer, self._lowest_id_only
            )
            merged = materialize(merged) if keep else merged
            with suppress(CommitConflict):
                self.stored.upsert(
                    merged.filter(write_condition) if version else merged, tag, version
                )
                return merged


def read_cities(spark: SparkSession, location: str) -> DataFrame:
    """Read cities from a Parquet export or a :class:`CityTable`, which must exist."""
    if is_parquet(location):
        return read_parquet(spark, location, "cities")
    table = CityTable(spark, location)
    if not table.stored.exists():
        raise FileNotFoundError(f"There is no city table at {location}.")
    return table.read()


def open_city_table(
    spark: SparkSession,
    location: str,
    initial: str | None = None,
    lowest_id_only: bool = False,
) -> CityTable:
    """Open the table at ``location``, seeding a new table from the ``initial`` path if given."""
    cities = None if initial is None else read_cities(spark, initial)
    return CityTable(spark, location, cities, lowest_id_only)
