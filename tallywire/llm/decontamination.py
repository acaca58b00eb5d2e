"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item and a long document have a Jaccard similarity near zero, so their MinHash sketches
would rarely match. Sketches are therefore truncated at a common hash value instead of a common
length. An item keeps its ``k`` smallest shingle hashes, and a document keeps every hash up to the
cutoff. The fraction of the item's sketch found in the document's sketch estimates containment,
regardless of their sizes.

Items are partitioned by size, and each partition's upper bound sets ``k`` above the number of
shingles that a contained item may be missing. A true match therefore always becomes a candidate.
Candidates are verified against the actual shingles. Only DataFrame functions are used.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywire.llm.frames import (
    bloom_prefilter,
    materialise,
    unpack_row,
    pack_row,
    bloom_anti_join,
)
from tallywire.operators.skew import lookup_join

# Number of sketch hashes kept beyond those allowed to be missing. A candidate needs this many
# hits, so a common phrase that happens to be in a sketch does not produce a false positive.
_MIN_SKETCH_HITS = 4


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return document-item pairs with a containment of at least ``threshold``.

    Containment is the fraction of a benchmark item's shingles that appear in the document.

    ``items`` must have ``item_id`` and ``text`` columns. The result has the document id,
    ``item_id``, ``item_shingles``, ``shared_shingles`` and ``containment``. Words are
    case-insensitive runs of letters and digits. An item shorter than one shingle must match in
    full. Documents are never truncated.

    Texts that are null or have no words never match. Duplicate rows on either side produce a
    single pair, null ids are preserved, and other columns are ignored.
    """
    pairs_df = _find_contaminated_pairs(
        _with_row_key(documents, id_col, text_col), items, shingle_words, threshold
    )
    return pairs_df.select(
        F.col("key.id").alias(id_col),
        F.col("item.id").alias("item_id"),
        F.col("size").cast("long").alias("item_shingles"),
        F.col("shared").alias("shared_shingles"),
        (F.col("shared") / F.col("size")).alias("containment"),
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all columns."""
    keyed_df = _with_row_key(documents, id_col, text_col)
    contaminated_keys_df = (
        _find_contaminated_pairs(keyed_df, items, shingle_words, threshold)
        .select("key")
        .distinct()
    )
    return unpack_row(
        bloom_anti_join(keyed_df, materialise(contaminated_keys_df), "key")
    )


def _with_row_key(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Pack each row and add ``text`` and a composite ``key`` safe for null or duplicate ids."""
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    return df.select(pack_row(), key.alias("key"), F.col(text_col).alias("text"))


def _find_contaminated_pairs(
    documents: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("A shingle needs a word, and the threshold must be in (0, 1].")
    item_sketches_df = materialise(
        _sketch_items(items, width, Fraction(threshold).limit_denominator(10_000))
    )
    max_hashes_df = item_sketches_df.groupBy("width").agg(F.max(F.array_max("sketch")))
    max_hash_by_width = dict(max_hashes_df.take(width)) or {width: 0}

    item_hashes_df = item_sketches_df.select(
        "item", "min_hits", F.explode("sketch").alias("hash")
    )
    doc_hashes_df = _union_all(
        _shingles(documents, shingle_width)
        .select("key", F.xxhash64("shingle").alias("hash"))
        .filter(F.col("hash") <= max_hash)
        for shingle_width, max_hash in max_hash_by_width.items()
    )
    candidates_df = materialise(
        lookup_join(doc_hashes_df, materialise(item_hashes_df), ["hash"], "inner")
        .groupBy("key", "item", "min_hits")
        .agg(F.count_distinct("hash").alias("hits"))
        .filter(F.col("hits") >= F.col("min_hits"))
        .select("key", "item")
    )
    return _verify(candidates_df, documents, item_sketches_df, list(max_hash_by_width))


def _sketch_items(items: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute each item's ``shingles`` and ``sketch``, and the minimum match count for each."""

    def min_shared_shingles(size: Column) -> Column:
        return F.ceil(size.cast("long") * threshold.numerator / threshold.denominator)

    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    shingles = F.transform(
        starts, lambda start: F.slice("words", start, F.col("width"))
    )
    hashes = F.array_distinct(
        F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    )
    size_upper_bound = F.round(F.pow(2, F.ceil(F.log2("size")))).cast("int")
    return (
        _with_row_key(items, "item_id", "text")
        .select(F.col("key").alias("item"), _tokenize_words().alias("words"))
        .dropDuplicates(["item"])
        .filter(F.size("words") > 0)
        .withColumn("width", F.least(F.size("words"), F.lit(width)))
        .withColumn("shingles", F.array_distinct(shingles))
        .withColumn("size", F.size("shingles"))
        .withColumn(
            "may_lack",
            (size_upper_bound - min_shared_shingles(size_upper_bound)).cast("int"),
        )
        .withColumn(
            "sketch",
            F.slice(F.sort_array(hashes), 1, F.col("may_lack") + _MIN_SKETCH_HITS),
        )
        .withColumn("needed", min_shared_shingles(F.col("size")))
        .withColumn("min_hits", F.size("sketch") - (F.col("size") - F.col("needed")))
        .drop("words", "may_lack")
    )


def _verify(
    candidates_df: DataFrame,
    documents: DataFrame,
    item_sketches_df: DataFrame,
    widths: list[int],
) -> DataFrame:
    """Verify candidates by exact shingle overlap, reading each document once for all its items."""
    keys_df = materialise(candidates_df.select("key").distinct())
    candidate_docs_df = bloom_prefilter(documents, keys_df, "key").join(
        keys_df, "key", "left_semi"
    )
    item_shingles_df = item_sketches_df.select(F.explode("shingles").alias("shingle"))
    item_shingles_df = materialise(
        item_shingles_df.select(F.xxhash64("shingle").alias("hash")).distinct()
    )
    doc_shingles_df = (
        _union_all(_shingles(candidate_docs_df, width) for width in widths)
        .join(item_shingles_df, F.xxhash64("shingle") == F.col("hash"), "left_semi")
        .distinct()
    )
    expected_shingles_df = lookup_join(
        candidates_df,
        item_sketches_df.select("item", "size", "needed", "shingles"),
        ["item"],
        "inner",
    ).withColumn("shingle", F.explode("shingles"))
    return (
        expected_shingles_df.join(doc_shingles_df, ["key", "shingle"], "left_semi")
        .groupBy("key", "item", "size", "needed")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= F.col("needed"))
    )


def _tokenize_words() -> Column:
    text = F.lower(F.coalesce("text", F.lit("")))
    return F.array_remove(F.split(text, r"[^\p{L}\p{M}\p{N}]+"), "")


def _shingles(documents: DataFrame, width: int) -> DataFrame:
    """Return one row per shingle. Positions are exploded because lambdas do not support codegen."""
    last_start = F.size("words") - width
    starts = F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))).alias(
        "at"
    )
    shingle = F.array(
        *(F.col("words")[F.col("at") + offset] for offset in range(width))
    )
    return (
        documents.select("key", _tokenize_words().alias("words"))
        .select("key", "words", starts)
        .select("key", shingle.alias("shingle"))
    )


def _union_all(dfs) -> DataFrame:
    return reduce(DataFrame.union, dfs)
