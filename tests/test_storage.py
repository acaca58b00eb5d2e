"""Tests for atomic commits and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tallywire.storage import filesystem
from tallywire.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tallywire.storage.tables import (
    CommitConflict,
    UpsertTable,
    MergeOnReadTable,
    StoredTable,
)
from tests.builders import make_df
from tests.comparison import assert_rows

SCHEMA = "key string, n bigint"


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, (tmp_path / "table").as_uri(), SCHEMA)


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists()
    assert table.read().dtypes == [("key", "string"), ("n", "bigint")]
    assert table.read().isEmpty()


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    table.append(make_df(spark, SCHEMA, [("", 1)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", F.col("n") + 1))
    assert_rows(table.read(), [("", 2)])
    assert_rows(snapshot_df, [("", 1)])
    assert len(table.superseded()) == 1


def test_commits_are_idempotent_per_tag(spark, table):
    for n in (1, 2):
        table.append(make_df(spark, SCHEMA, [("a", n)]), tag="load-2024.03")
    assert table.has("load-2024.03") and not table.has("load-2024")
    assert_rows(table.read(), [("a", 1)])
    with pytest.raises(ValueError):
        table.append(table.read(), tag="../elsewhere")


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table):
    table.append(make_df(spark, SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("n", F.raise_error(F.lit("disk full"))), tag="next"
        )
    assert_rows(table.read(), [("a", 1)])
    table.replace(make_df(spark, SCHEMA, [("b", 2)]), tag="next")
    assert_rows(table.read(), [("b", 2)])


def test_write_from_stale_version_raises_commit_conflict(spark, table):
    concurrent_writer = StoredTable(spark, table.location, SCHEMA)
    version = table.version()
    concurrent_writer.replace(make_df(spark, SCHEMA, [("rival", 1)]), after=version)
    with pytest.raises(CommitConflict):
        table.replace(make_df(spark, SCHEMA, [("own", 1)]), "own", after=version)
    assert not table.has("own")
    assert_rows(table.read(), [("rival", 1)])


def test_commit_does_not_scan_full_history(spark, tmp_path, table, monkeypatch):
    commits_dir = tmp_path / "table" / "_commits"
    commits_dir.mkdir(parents=True)
    for version in range(1, 3001):
        (commits_dir / f"{version:010d}").touch()
    spies = {
        name: Mock(wraps=getattr(filesystem, name))
        for name in ("is_file", "list_names")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(filesystem, name, spy)
    table.replace(make_df(spark, SCHEMA, [("a", 1)]), tag="new")
    assert table.version() == 3001 and table.read().count() == 1
    assert spies["is_file"].call_count < 60
    assert "_commits" not in str(spies["list_names"].call_args_list)


def test_upserts_merge_consistently_before_and_after_compaction(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    table = MergeOnReadTable(spark, str(tmp_path), SCHEMA, sum_by_key, fold_every=2)
    load_ids = set()
    for load_id in "01223045":
        table.upsert(make_df(spark, SCHEMA, [("all", 1), (load_id, 1)]), tag=load_id)
        load_ids.add(load_id)
        assert_rows(
            table.read(),
            [("all", len(load_ids)), *((load_id, 1) for load_id in load_ids)],
        )
    # The first four loads are now compacted into one part, and the last two into another.
    assert_rows(table.read_parts().filter("key = 'all'"), [("all", 4), ("all", 2)])
    assert len(table.superseded()) == 4


def test_upsert_keeps_latest_row_per_key_across_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, key="key")
    expected = {}
    for n, key in enumerate("abacbdabca"):
        table.upsert(make_df(spark, SCHEMA, [(key, -n)]))
        expected[key] = -n
        if n >= 6:
            assert_rows(table.read(), expected.items())


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))

    def write_scratch_file():
        return Path(urlsplit(materialize(session.range(1)).inputFiles()[0]).path)

    unscoped_path = write_scratch_file()
    with scratch_scope(session):
        scoped_path = write_scratch_file()
        assert scoped_path.is_relative_to(tmp_path) and scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
