"""Tests for boilerplate removal based on per-site line frequency."""

from tallywire.definitions import load_sql_definition
from tallywire.llm.boilerplate import strip_boilerplate
from tallywire.llm.queries import boilerplate_free_text
from tallywire.sources.tables import table_location
from tests.builders import make_df
from tests.comparison import assert_rows, connect
from tests.llm.corpus import with_conflicting_columns


def strip(spark, rows, **options):
    df = with_conflicting_columns(
        make_df(spark, "source string, text string, n_lines string", rows)
    )
    stripped = strip_boilerplate(df, **options)
    assert stripped.columns == [*df.columns, "n_lines_dropped"]
    return stripped.select("source", "text", "n_lines_dropped")


def test_query_matches_sql_definition(spark, medium_tables):
    connection = connect(medium_tables)
    connection.read_parquet(table_location(medium_tables, "documents")).create_view(
        "documents"
    )
    expected = connection.sql(load_sql_definition("boilerplate_free_text")).fetchall()
    assert any(row[-1] for row in expected)
    assert_rows(boilerplate_free_text(spark, medium_tables), expected)


def test_drops_only_lines_above_per_host_ratio(spark_at_scale):
    def make_site(host, n_menu_pages, n_pages):
        return [
            (host, f"page {n}" + "\n\n Menu\r\nMenu" * (n < n_menu_pages))
            for n in range(n_pages)
        ]

    unchanged = make_site("on the ratio", 3, 6) + make_site("too few pages", 2, 2)
    stripped = strip(
        spark_at_scale, make_site(None, 3, 5) + unchanged, max_ratio=0.5, min_pages=3
    )
    changed = [(None, f"page {n}" + "\n" * (n < 3), 2 * (n < 3)) for n in range(5)]
    assert_rows(stripped, changed + [(*row, 0) for row in unchanged])


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(map(str, range(200_000)))
    unchanged = [("copies", "one story")] * 9 + [("a", None), ("a", "")]
    rows = [("a", "Menu"), ("a", "Menu\nMenu"), ("a", f"{long_text}\nMenu")]
    assert_rows(
        strip(spark, rows + unchanged, min_pages=3),
        [("a", "", 1), ("a", "", 2), ("a", long_text, 1)]
        + [(*row, 0) for row in unchanged],
    )
    assert_rows(strip(spark, []), [])
