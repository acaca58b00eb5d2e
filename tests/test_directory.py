"""Tests for city table loading and city name lookups."""

import itertools
import threading
from collections import Counter
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywire.plans.directory.changes import write_posts_by_verdict
from tallywire.plans.directory.loading import apply_posts, load_feeds
from tallywire.plans.directory.queries import city_duplicate_clusters
from tallywire.plans.directory.table import CityTable, read_cities
from tallywire.plans.lookups.queries import lookup_suggestions
from tallywire.plans.lookups.resolving import serve_lookups
from tallywire.session import run_together
from tallywire.sources.tables import table_location
from tallywire.storage import filesystem
from tests import brute_force
from tests.builders import at, make_df, make_post, write_table
from tests.comparison import assert_rows, select

CHANGES_SCHEMA = "seq bigint, name string, country_code string"


def apply_changes_sequentially(cities, changes):
    """Apply changes in sequence order and return the final rows and per-change responses."""
    table = {name: (city_id, name, code) for city_id, name, code in cities}
    responses = []
    for seq, name, code in sorted(changes):
        is_new = name not in table
        city_id = max(table.values(), default=(0,))[0] + 1 if is_new else table[name][0]
        table[name] = (city_id, name, code)
        responses.append((seq, "inserted" if is_new else "updated", *table[name]))
    return list(table.values()), responses


def test_feed_load_is_idempotent(spark, tmp_path):
    feeds_dir = tmp_path / "feeds"
    table_path = str(tmp_path / "table")
    feeds_dir.mkdir()
    (feeds_dir / "1.csv").write_text(
        'city,countyCode\nParis,US\n" Lima "," PE "\nparis,FR\n,DE\n'
    )
    (feeds_dir / "2.csv").write_text(
        'countyCode,city\n,Rome\nXX," "\nPL,Lima\nUS,"Washington, D.C."'
    )
    initial_path = write_table(
        tmp_path, "cities", [(1, "Paris", "FR"), (2, "Oslo", "NO")]
    )
    expected = [
        (1, "Paris", "US"),
        (2, "Oslo", "NO"),
        (3, "Lima", "PL"),
        (4, "paris", "FR"),
    ]
    expected += [(5, "", "XX"), (6, "Washington, D.C.", "US")]
    for _ in range(2):
        assert load_feeds(spark, str(feeds_dir), table_path, initial_path) == (
            8,
            2,
            6,
            0,
        )
        assert_rows(read_cities(spark, table_path), expected)

    with pytest.raises(FileNotFoundError, match="no city feed"):
        load_feeds(spark, str(tmp_path / "missing.csv"), table_path)
    assert_rows(read_cities(spark, table_path), expected)


WRITE_STRATEGY = st.tuples(
    st.sampled_from(["", "a", "A", " a", "b", "é"]), st.sampled_from(["", "X", "Y"])
)


@settings(max_examples=3, deadline=None, database=None)
@given(st.lists(WRITE_STRATEGY, min_size=6, max_size=12), st.integers(0, 12))
def test_upserts_are_independent_of_batch_boundaries(
    spark, tmp_path_factory, writes, split_index
):
    changes = [(seq, *write) for seq, write in enumerate(writes)]
    table = CityTable(spark, str(tmp_path_factory.mktemp("cities")))
    for batch in (changes[:split_index], changes[split_index:]):
        table.upsert(make_df(spark, CHANGES_SCHEMA, batch[::-1]))
    assert_rows(table.read(), apply_changes_sequentially([], changes)[0])


def test_incremental_upsert_writes_only_changed_rows(spark, tmp_path):
    initial_df = make_df(spark, "cities", [(n, f"City {n}", "XA") for n in range(50)])
    table = CityTable(spark, str(tmp_path), initial_df)
    for batch in ([], [(1, "City 1", "XA"), (2, "City 2", "XB"), (3, "New", "XA")]):
        table.upsert(make_df(spark, CHANGES_SCHEMA, batch))
    assert table.read().count() == 51
    assert table.stored.read_parts().count() == 52


def test_batched_posts_match_sequential_processing(
    spark_at_scale, awkward_tables, tmp_path
):
    accepted = select(
        awkward_tables, "SELECT seq, name, country_code FROM accepted_posts"
    )
    rejected = select(
        awkward_tables, "SELECT seq FROM city_posts_validate WHERE reason NOT NULL"
    )
    cities, responses = apply_changes_sequentially(
        select(awkward_tables, "FROM cities"), accepted
    )
    responses += [(seq, "rejected", None, None, None) for (seq,) in rejected]

    posts_path, initial_path = (
        table_location(awkward_tables, name) for name in ("city_posts", "cities")
    )
    table_path = str(tmp_path / "table")
    verdicts_path = str(tmp_path / "posts")
    assert_rows(
        apply_posts(
            spark_at_scale, posts_path, table_path, verdicts_path, initial_path
        ),
        responses,
    )
    assert_rows(read_cities(spark_at_scale, table_path), cities)


def test_rejected_partition_retains_post_bodies_and_reasons(spark, tmp_path):
    posts = [
        make_post(1, "", ""),
        make_post(2, 7, "XA"),
        make_post(3, "Oslo", None),
        (4, at(0), "name=Oslo"),
    ]
    write_posts_by_verdict(make_df(spark, "city_posts", posts), str(tmp_path / "posts"))
    rejected_df = spark.read.parquet(str(tmp_path / "posts" / "verdict=rejected"))
    reasons = ["bad_name", "bad_country_code", "not_an_object"]
    assert_rows(
        rejected_df.select("body", "reason"),
        zip([body for *_, body in posts[1:]], reasons),
    )


def test_lookups_check_cache_then_fall_back_to_table(spark, tmp_path):
    expected = {
        "OSLO": ("NO", "Miss"),
        "Os\\lo": ("NO", "Miss"),
        "PARIS": ("US", "Miss"),
        "%": ("US", "Miss"),
        "l_ma": ("", "Miss"),
        "Lima": ("outdated", "Hit"),
        " Oslo": (None, None),
        "Oslo\\": (None, None),
    }
    cities = [
        (4, "paris", "FR"),
        (1, "Paris", "US"),
        (2, "Oslo", "NO"),
        (3, "Lima", ""),
    ]
    responses_df = serve_lookups(
        spark,
        write_table(
            tmp_path,
            "lookup_requests",
            [(n, at(n), term) for n, term in enumerate(expected)],
        ),
        write_table(
            tmp_path, "cache_entries", [("city:lima", "outdated"), ("city:oslo", "")]
        ),
        write_table(tmp_path, "cities", cities),
        str(tmp_path / "answers"),
    )
    assert_rows(
        responses_df.drop("seq"),
        [(term, *response) for term, response in expected.items()],
    )
    not_found_df = spark.read.parquet(str(tmp_path / "answers" / "outcome=not_found"))
    assert_rows(not_found_df.select("city"), [(" Oslo",), ("Oslo\\",)])


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_duplicate_clusters_match_brute_force_components(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cities = select(data_dir, "FROM cities")
    clusters = brute_force.components(
        (a[0], b[0])
        for a, b in itertools.combinations(cities, 2)
        if a[2] == b[2] and brute_force.within_one_edit(a[1].lower(), b[1].lower())
    )
    assert clusters
    assert_rows(
        city_duplicate_clusters(spark, data_dir),
        [
            (n, name, min(clusters[n]), len(clusters[n]))
            for n, name, _ in cities
            if n in clusters
        ],
    )


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_suggestions_count_all_cities_within_edit_distance_one(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    cities = select(data_dir, "FROM cities")
    request_counts = Counter(
        term.lower() for _, _, term in select(data_dir, "FROM lookup_requests")
    )
    expected = []
    for term in request_counts.keys() - {name.lower() for _, name, _ in cities}:
        matches = [
            city
            for city in cities
            if brute_force.within_one_edit(term, city[1].lower())
        ]
        expected.append(
            (
                term,
                request_counts[term],
                len(matches),
                *min(matches, default=[None] * 3),
            )
        )
    assert_rows(lookup_suggestions(spark, data_dir), expected)


def test_concurrent_upserts_both_commit(spark, tmp_path, monkeypatch):
    commit_barrier = threading.Barrier(2, timeout=120)
    create_marker = filesystem.create_marker

    def create_marker_with_barrier(session, location, content=""):
        if location.endswith("_commits/0000000001"):
            commit_barrier.wait()
        create_marker(session, location, content)

    def upsert(name):
        CityTable(spark, str(tmp_path)).upsert(
            make_df(spark, CHANGES_SCHEMA, [(1, name, "XA")])
        )

    monkeypatch.setattr(filesystem, "create_marker", create_marker_with_barrier)
    run_together(spark, partial(upsert, "Lima"), partial(upsert, "Rome"))
    ids, names, _ = zip(*read_cities(spark, str(tmp_path)).collect())
    assert (sorted(ids), sorted(names)) == ([1, 2], ["Lima", "Rome"])
