"""Line-level deduplication based on each line's document frequency within its host."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.llm.frames import materialise, unpack_row, pack_row
from tallywire.llm.recurrence import find_recurring_items
from tallywire.operators.skew import lookup_join


def strip_boilerplate(
    documents: DataFrame,
    max_ratio: float = 0.01,
    min_pages: int = 5,
    host_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines found on more than ``max_ratio`` of a host's pages. No rows are dropped.

    A line must also appear on at least ``min_pages`` pages, since every line of a small host has a
    high ratio. Lines are split on line feeds and compared after trimming spaces, tabs and carriage
    returns. Blank lines are kept, and the remaining lines keep their order and original text.

    Adds ``n_lines`` and ``n_lines_dropped``, replacing any columns with those names; other columns
    pass through. Identical texts within a host, including duplicate rows, count as one page. Rows
    with a null host are treated as one host. A null text stays null, has no lines and does not
    count as a page. A text containing only boilerplate becomes empty.
    """
    lines_df = documents.select(
        pack_row(),
        F.struct(F.col(host_col).alias("name")).alias("host"),
        F.xxhash64(text_col).alias("content"),
        F.split(text_col, "\n").alias("lines"),
    ).withColumn("items", F.transform("lines", _line_hash))

    pages_df = lines_df.filter(F.isnotnull(F.col("row")[text_col])).select(
        "host",
        "content",
        F.array_except("items", F.array(_line_hash(F.lit("")))).alias("items"),
    )
    # Each host's list is bounded by its average number of lines per page divided by max_ratio.
    boilerplate_df = (
        find_recurring_items(pages_df, min_pages)
        .filter(F.col("share") > max_ratio)
        .groupBy("host")
        .agg(F.collect_list("item").alias("boilerplate"))
    )

    def should_keep_line(_: Column, index: Column) -> Column:
        is_boilerplate = F.array_contains("boilerplate", F.col("items")[index])
        return ~F.coalesce(is_boilerplate, F.lit(False))

    stripped_df = lookup_join(
        lines_df, materialise(boilerplate_df), ["host"]
    ).withColumn("kept", F.filter("lines", should_keep_line))
    n_lines, n_kept = (
        F.coalesce(F.array_size(column), F.lit(0)) for column in ("lines", "kept")
    )
    return unpack_row(
        stripped_df,
        {
            text_col: F.array_join("kept", "\n"),
            "n_lines": n_lines,
            "n_lines_dropped": n_lines - n_kept,
        },
    )


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(" \t\r")))
