"""Main-text extraction by site template removal.

Each page is parsed once into text blocks with subtree hashes. Spark counts the subtrees per host
and removes those that recur. An element recurs at least as often as any enclosing subtree, so it
is enough to count and remove the innermost element of each block.

Recurrence cannot detect reader comments, one-off adverts or the menus of a single-page host, so
the remaining blocks are also filtered using the page's own markup.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.llm.batches import split_batches
from tallywire.llm.frames import materialise, text_or_empty, column_type_ddl
from tallywire.llm.html_blocks import extract_blocks
from tallywire.llm.recurrence import find_recurring_items
from tallywire.operators.skew import lookup_join

_BLOCKS_TYPE = "array<struct<text: string, subtree: long, in_article: boolean, furniture: boolean>>"
_ARROW_BLOCK_TYPE = pa.struct(
    {
        "text": pa.string(),
        "subtree": pa.int64(),
        "in_article": pa.bool_(),
        "furniture": pa.bool_(),
    }
)
_HOST_PATTERN = (
    r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*://|//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class RecurrenceThreshold:
    """Minimum count and share of a host's pages for a subtree to be classified as template."""

    pages: int
    share: float

    def is_met(self) -> Column:
        """Return the threshold predicate for rows from :func:`find_recurring_items`."""
        return (F.col("pages") >= self.pages) & (F.col("share") >= self.share)


def url_host(url: Column) -> Column:
    """Extract a URL's lower-cased host without user or port, or an empty string if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))


def extract_main_text(
    pages: DataFrame,
    around_article: RecurrenceThreshold = RecurrenceThreshold(pages=3, share=0.005),
    within_article: RecurrenceThreshold = RecurrenceThreshold(pages=5, share=0.8),
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, URL, main ``text`` (one block per line) and ``n_chars``.

    ``template_blocks`` counts the blocks removed as recurring, and ``furniture_blocks`` counts
    boilerplate detected only from markup. Articles quote each other, so the ``within_article``
    threshold requires a subtree to appear on nearly every page of the host.

    Null or empty HTML yields empty text, and malformed HTML of any length or depth is parsed in
    full. Pages without a host have no template. Duplicate rows each produce an output row but
    count once for template detection. Ids are passed through, and other columns are ignored.
    """
    parsed_df = materialise(_parse_pages(pages, id_col, url_col, html_col))
    templates_df = materialise(
        _detect_templates(parsed_df, around_article, within_article)
    )

    def is_template(block: Column) -> Column:
        template_hashes = F.when(block["in_article"], F.col("within")).otherwise(
            F.col("around")
        )
        return F.coalesce(
            F.array_contains(template_hashes, block["subtree"]), F.lit(False)
        )

    page_template_cols = {
        region: F.array_intersect(region, "blocks.subtree")
        for region in ("around", "within")
    }
    text = F.array_join("main.text", "\n")
    return (
        lookup_join(parsed_df, templates_df, ["host"])
        .withColumns(page_template_cols)
        .withColumn("own", F.filter("blocks", lambda block: ~is_template(block)))
        .withColumn("main", _drop_boilerplate_blocks("own"))
        .select(
            F.col("id").alias(id_col),
            F.col("url").alias(url_col),
            text.alias("text"),
            F.length(text).cast("long").alias("n_chars"),
            (F.size("blocks") - F.size("own")).alias("template_blocks"),
            (F.size("own") - F.size("main")).alias("furniture_blocks"),
        )
    )


def _drop_boilerplate_blocks(blocks_col: str) -> Column:
    return F.filter(blocks_col, lambda block: ~block["furniture"])


def _parse_pages(
    pages: DataFrame, id_col: str, url_col: str, html_col: str
) -> DataFrame:
    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, column="html"):
            blocks = [extract_blocks(html) for html in batch["html"].to_pylist()]
            blocks_array = pa.array(blocks, pa.list_(_ARROW_BLOCK_TYPE))
            yield batch.select(["id", "url"]).append_column("blocks", blocks_array)

    return (
        pages.select(id_col, F.col(url_col).cast("string"), text_or_empty(html_col))
        .toDF("id", "url", "html")
        .mapInArrow(
            parse_batches,
            f"id {column_type_ddl(pages, id_col)}, url string, blocks {_BLOCKS_TYPE}",
        )
        .withColumn("host", url_host(F.col("url")))
    )


def _detect_templates(
    parsed_df: DataFrame,
    around_article: RecurrenceThreshold,
    within_article: RecurrenceThreshold,
) -> DataFrame:
    """Return one row per host with arrays of its template subtree hashes.

    Each array's size is bounded by the average blocks per page divided by the threshold share.
    """
    pages = parsed_df.filter(F.col("host") != "").select(
        "host",
        F.xxhash64(_drop_boilerplate_blocks("blocks")["subtree"]).alias("content"),
        F.col("blocks.subtree").alias("items"),
    )
    return (
        find_recurring_items(pages, min(around_article.pages, within_article.pages))
        .groupBy("host")
        .agg(
            F.collect_list(F.when(around_article.is_met(), F.col("item"))).alias(
                "around"
            ),
            F.collect_list(F.when(within_article.is_met(), F.col("item"))).alias(
                "within"
            ),
        )
    )
