"""Per-host page frequency of hashed items, such as lines or element subtrees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywire.llm.frames import materialise
from tallywire.operators.skew import lookup_join


def find_recurring_items(pages: DataFrame, min_pages: int) -> DataFrame:
    """Find the items that appear on at least ``min_pages`` pages of a host.

    The input must have a non-null ``host``, a ``content`` hash and an ``items`` array. The output
    has ``host``, ``item``, the page count ``pages`` and its ``share`` of the host's pages.

    Pages are deduplicated by content within each host. Otherwise a page fetched many times would
    be mistaken for a template, and its text would be removed from every copy.
    """
    # Append a null sentinel to every page so the same aggregation also yields per-host totals.
    item = F.explode(F.array_append("items", F.lit(None))).alias("item")
    counts_df = materialise(
        pages.select("host", "content", item)
        .distinct()
        .groupBy("host", "item")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    totals_df = counts_df.filter(F.isnull("item")).select(
        "host", F.col("pages").alias("host_pages")
    )
    return lookup_join(
        counts_df.filter(F.isnotnull("item")), materialise(totals_df), ["host"], "inner"
    ).select(
        "host", "item", "pages", (F.col("pages") / F.col("host_pages")).alias("share")
    )
