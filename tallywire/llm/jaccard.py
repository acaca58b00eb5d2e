"""Exact Jaccard similarity self-join on word shingles, and connected components of the matches.

The join avoids enumerating all pairs within a component:

1. Identical shingle sets are deduplicated. A set whose unshared segments cover its required probe
   units cannot match another, so one count of all segment subsets prunes most of a corpus.
2. The remaining sets' subsets and one-deletion neighbourhoods go into an inverted index, and each
   set allocates its probe units to its shortest posting lists.
3. Each set is first verified against its most central candidate (the one with the highest probe
   cost), which connects a cluster of near-duplicates with one comparison per member.
4. The centres of the other posting lists, and then all remaining candidates, are verified only
   where a match could still merge two components.

:mod:`tallywire.llm.segments` explains why there are no false negatives.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.llm.batches import RaggedArray, mix64, split_batches
from tallywire.llm.frames import (
    bloom_prefilter,
    materialise,
    text_or_empty,
    column_type_ddl,
    unpack_row,
    pack_row,
    bloom_anti_join,
)
from tallywire.llm.packed_shuffle import reduce_by_signature
from tallywire.llm.segments import (
    PARITY_WORDS,
    SegmentedSets,
    SegmentScheme,
    parity_bits,
)
from tallywire.operators.components import assign_component_groups
from tallywire.operators.skew import lookup_join

Batches = Iterator[pa.RecordBatch]

# Exclusive upper bound on bands per set, used to pack a set id and band position into one long.
_MAX_PLACEMENTS = 64
_EDGES_PER_TASK = 1_000_000


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the minimum id in its component).

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than ``shingle_words``
    forms a single shingle. Documents are connected if their shingle sets have a Jaccard
    similarity of at least ``threshold``. Texts are never truncated.

    A null or blank text has no shingles and matches nothing. Duplicate rows each get a result.
    Rows with a null id are matched as usual, but ignored when choosing the component id. Other
    columns are ignored.
    """
    grouped = _group(
        documents, SegmentScheme(shingle_words, threshold), id_col, text_col
    )
    component_ids = (
        grouped.filter(F.col("group").isNotNull())
        .groupBy("group")
        .agg(F.min("key.id").alias("least"))
    )
    return lookup_join(grouped, materialise(component_ids), ["group"]).select(
        F.col("key.id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce("least", "key.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one row per component of :func:`jaccard_components`, with all its columns.

    The row with the minimum id is kept, with null ids ordered last. Identical rows are
    deduplicated too. Rows without words belong to no component and are all kept.
    """
    grouped = _group(
        documents, SegmentScheme(shingle_words, threshold), id_col, text_col
    )
    grouped = grouped.filter(F.col("group").isNotNull())
    representatives = (
        grouped.groupBy("group")
        .agg(
            F.min_by("key", F.struct(F.isnull("key.id"), "key")).alias("keeper"),
            _rows(),
        )
        .filter(F.col("rows") > 1)
    )
    duplicate_keys = materialise(
        lookup_join(
            grouped, materialise(representatives.drop("rows")), ["group"], "inner"
        )
        .groupBy("key", (F.col("key") == F.col("keeper")).alias("stays"))
        .agg(_rows())
        .filter(~F.col("stays") | (F.col("rows") > 1))
    )
    keyed = documents.select(pack_row(), _row_key(id_col, text_col))
    deduplicated = bloom_anti_join(keyed, duplicate_keys, "key")
    retained_keys = duplicate_keys.filter("stays")
    if not retained_keys.isEmpty():
        duplicates = bloom_prefilter(keyed, retained_keys, "key").join(
            retained_keys, "key", "left_semi"
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates(["key"]))
    return unpack_row(deduplicated)


def _rows() -> Column:
    return F.count("*").alias("rows")


def _row_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash, since ids may be null or non-unique."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest")
    ).alias("key")


def _group(
    documents: DataFrame, scheme: SegmentScheme, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and ``group`` (null for an empty set)."""
    texts = documents.select(
        _row_key(id_col, text_col), text_or_empty(text_col).alias("text")
    )
    signatures_df = materialise(
        _compute_signatures(texts, scheme).withColumn(
            "set", F.monotonically_increasing_id()
        )
    )
    # Identify each distinct set by its minimum row id.
    set_ids = materialise(
        signatures_df.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(F.min("set").alias("set"))
    )
    rows = signatures_df.select("key", "size", "digest", F.col("set").alias("row_no"))
    rows = materialise(lookup_join(rows, set_ids, ["digest"]).drop("digest"))
    duplicates = rows.filter(F.col("row_no") != F.col("set")).select(
        F.col("row_no").alias("set")
    )

    candidates = materialise(_find_candidate_sets(signatures_df, duplicates))
    candidate_texts = bloom_prefilter(texts, candidates, "key").join(candidates, "key")
    groups = _cluster_similar_sets(
        materialise(candidate_texts.drop("key").dropDuplicates(["set"])), scheme
    )
    grouped = lookup_join(rows, groups.toDF("set", "group"), ["set"])
    return materialise(
        grouped.select("key", "size", F.coalesce("group", "set").alias("group"))
    )


def _sum_column(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _compute_signatures(texts: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Compute a 128-bit ``digest`` of each row's shingle set and its subset ``signatures`` by band.

    ``slack`` is the number of a band's subsets that can be shared while the unshared ones still
    cover its required probe units.
    """

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            sets = scheme.sets(batch["text"])
            placements = scheme.place(sets.sizes)
            digests = [
                xxhash.xxh3_128_digest(row) if len(row) else None for row in sets.rows()
            ]
            subsets = RaggedArray(
                SegmentedSets(sets, placements).subsets.values, placements.segments
            )
            signatures = pa.array(
                [band.tobytes() for band in subsets.rows()], pa.binary()
            )
            offsets = np.searchsorted(placements.row, np.arange(len(batch) + 1))
            n_subsets = np.bincount(
                placements.row, placements.segments, len(batch)
            ).astype(np.int64)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": pa.array(digests, pa.binary()),
                    "size": sets.sizes,
                    "n_subsets": n_subsets,
                    "n_indexed": n_subsets + np.diff(offsets) * sets.sizes,
                    "slack": pa.ListArray.from_arrays(
                        offsets, placements.segments - placements.units
                    ),
                    "signatures": pa.ListArray.from_arrays(offsets, signatures),
                }
            )

    return texts.mapInArrow(
        compute_batch_signatures,
        f"key {column_type_ddl(texts, 'key')}, digest binary, size long, n_subsets long, n_indexed long, "
        "slack array<long>, signatures array<binary>",
    )


def _find_candidate_sets(signatures_df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return the distinct sets whose shared subset count exceeds the slack in at least one band."""

    def explode_bands(df: DataFrame, column: str) -> DataFrame:
        bands = df.select("*", F.posexplode(column).alias("place", "value"))
        return bands.withColumn(
            "owner", F.col("set") * _MAX_PLACEMENTS + F.col("place")
        )

    def emit_entries(batches: Batches) -> Iterator[np.ndarray]:
        for batch in split_batches(batches, column="value"):
            signatures = np.frombuffer(b"".join(batch["value"].to_pylist()), np.int64)
            counts = pc.binary_length(batch["value"]).to_numpy() // signatures.itemsize
            yield np.column_stack(
                [signatures, np.repeat(batch["owner"].to_numpy(), counts)]
            )

    def redistribute_hot_keys(entries: np.ndarray) -> np.ndarray:
        # Two entries are enough to show that a subset is shared. To avoid skew, re-key the rest by
        # owner hash, and flag them as shared by complementing the owner id.
        excess_indices = np.flatnonzero(entries[2:, 0] == entries[:-2, 0]) + 2
        owners = entries[excess_indices, 1]
        entries[excess_indices, 0] = mix64(owners.view(np.uint64)).view(np.int64)
        entries[excess_indices, 1] = ~owners
        return entries

    def count_shared(entries: np.ndarray) -> pa.Table:
        signatures, owners = entries.T
        equals_next = np.append(signatures[1:] == signatures[:-1], False)
        owners = owners[equals_next | np.roll(equals_next, 1) | (owners < 0)]
        owner_counts = np.unique(np.maximum(owners, ~owners), return_counts=True)
        return pa.table(list(owner_counts), ["owner", "shared"])

    distinct_sets = bloom_anti_join(
        signatures_df.select("set", "signatures"), duplicates, "set"
    )
    shared_counts = reduce_by_signature(
        explode_bands(distinct_sets, "signatures").select("owner", "value"),
        emit_entries,
        redistribute_hot_keys,
        count_shared,
        "owner long, shared long",
        _sum_column(signatures_df, "n_subsets"),
    )
    return (
        shared_counts.groupBy("owner")
        .agg(F.sum("shared").alias("shared"))
        .join(explode_bands(signatures_df, "slack"), "owner")
        .filter(F.col("shared") > F.col("value"))
        .select("set", "key", "n_indexed")
        .distinct()
    )


def _cluster_similar_sets(sets: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Return each matched set as a ``vertex``, with its connected component as ``group``."""
    entries = materialise(_build_posting_entries(sets, scheme))
    probes = entries.filter("asks").select("list", F.col("entry").alias("one"))
    centres = materialise(
        entries.filter(~F.col("asks"))
        .groupBy("list")
        .agg(F.max("entry").alias("other"))
    )
    centre_pairs = materialise(
        _pairs(probes.join(centres, "list").filter(_passes_similarity_bounds(scheme)))
    )
    best_pairs = materialise(
        centre_pairs.groupBy("a").agg(F.max_by("b", F.struct("cost", "b")).alias("b"))
    )
    groups = _find_components(_verify(best_pairs, sets, scheme))

    def merge_components(groups: DataFrame, candidates: DataFrame) -> DataFrame:
        unverified = materialise(
            candidates.select("a", "b").join(best_pairs, ["a", "b"], "left_anti")
        )
        if (
            unverified.isEmpty()
            or (edges := _verify(unverified, sets, scheme)).isEmpty()
        ):
            return groups
        return _find_components(groups.toDF("a", "b").union(edges))

    grouped = _with_group(_with_group(centre_pairs, "a", groups), "b", groups)
    groups = merge_components(
        groups, grouped.filter(F.col("a_group") != F.col("b_group"))
    )
    return merge_components(
        groups, _pairs(_find_cross_group_candidates(entries, centres, groups, scheme))
    )


def _find_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of ``edges``.

    Each task fully resolves its local edges, so fewer, larger partitions save iterations.
    """
    return assign_component_groups(edges.coalesce(edges.count() // _EDGES_PER_TASK + 1))


def _pairs(candidates: DataFrame) -> DataFrame:
    """Return the distinct candidate pairs ``a`` and ``b``, with the probe ``cost`` of ``b``."""
    return (
        candidates.select("one.set", "other.set", "other.cost")
        .toDF("a", "b", "cost")
        .distinct()
    )


def _with_group(df: DataFrame, end: str, groups: DataFrame) -> DataFrame:
    group_col = f"{end}_group"
    return df.join(groups.toDF(end, group_col), end, "left").withColumn(
        group_col, F.coalesce(group_col, end)
    )


def _build_inverted_index(sets: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Index the subsets and one-deletion variants (``shortened``) that share a signature.

    Signatures shared only by deletion variants are dropped. Each row includes the lengths of
    both of its signature's posting lists.
    """
    column_names = ["signature", "shortened", "set", "band", "segment", "spare_units"]

    def generate_signatures(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles = scheme.sets(batch["text"])
            placements = scheme.place(shingles.sizes)
            set_ids = batch["set"].to_numpy()[placements.row]
            spare_units = 2 * placements.segments - placements.units
            segmented = SegmentedSets(shingles, placements)
            for is_deletion, (values, idx, segment) in enumerate(
                [segmented.subsets, segmented.deletions()]
            ):
                deletion_flags = np.full(len(idx), is_deletion)
                columns = [
                    values,
                    deletion_flags,
                    set_ids[idx],
                    placements.band[idx],
                    segment,
                    spare_units[idx],
                ]
                yield pa.record_batch(columns, column_names)

    def emit_entries(batches: Batches) -> Iterator[np.ndarray]:
        for batch in generate_signatures(batches):
            is_deletion = batch["shortened"].to_numpy()
            yield np.column_stack(
                [batch["signature"].to_numpy(), 1 - is_deletion, is_deletion]
            )

    def sum_by_signature(entries: np.ndarray) -> np.ndarray:
        run_ends = np.flatnonzero(np.append(entries[1:, 0] != entries[:-1, 0], True))
        counts = (
            np.diff(entries[:, col_idx].cumsum()[run_ends], prepend=0)
            for col_idx in (1, 2)
        )
        return np.column_stack([entries[run_ends, 0], *counts])

    def find_shared_signatures(entries: np.ndarray) -> pa.Table:
        totals = sum_by_signature(entries).T
        is_shared = (totals[1] > 0) & (totals[1] + totals[2] > 1)
        return pa.table(
            list(totals[:, is_shared]), ["signature", "n_whole", "n_shortened"]
        )

    schema = "signature long, n_whole long, n_shortened long"
    lengths = reduce_by_signature(
        sets,
        emit_entries,
        sum_by_signature,
        find_shared_signatures,
        schema,
        _sum_column(sets, "n_indexed"),
    )
    return (
        sets.mapInArrow(
            generate_signatures, ", ".join(f"{name} long" for name in column_names)
        )
        .join(materialise(lengths), "signature")
        .withColumn("shortened", F.col("shortened") == 1)
    )


def _posting_list_key(is_deletion: Column) -> Column:
    """Build a posting list key that separates a signature's full subsets from deletion variants."""
    return F.col("signature").bitwiseXOR(is_deletion.cast("long")).alias("list")


def _select_probe_lists(index: DataFrame) -> DataFrame:
    """Select the posting lists that each ``set`` probes, with their ``cost``.

    The ``spare_units`` most expensive probe units are skipped. A segment's first unit probes for
    identical subsets. The second also probes for subsets that are one shingle longer or shorter.
    Segments with no matches contribute their units at no cost.
    """
    is_deletion = F.col("shortened")

    def build_probe(unit: int, in_deletions: Column, cost: Column) -> Column:
        return F.struct(
            F.lit(unit).alias("unit"),
            _posting_list_key(in_deletions),
            cost.alias("cost"),
        )

    exact_probe = build_probe(
        1, F.lit(False), F.when(~is_deletion, F.col("n_whole") - 1)
    )
    n_neighbours = F.when(is_deletion, F.col("n_whole")).otherwise(F.col("n_shortened"))
    segment_cols = ["set", "band", "spare_units", "segment"]
    segments = (
        index.select(
            *segment_cols,
            F.inline(F.array(exact_probe, build_probe(2, ~is_deletion, n_neighbours))),
        )
        .filter(F.col("cost") > 0)
        .repartition("set", "band")
        .groupBy(*segment_cols)
        .agg(
            F.sum("cost").alias("both"),
            F.sum(F.when(F.col("unit") == 1, F.col("cost")).otherwise(0)).alias(
                "first"
            ),
            F.collect_list(F.struct("unit", "list", "cost")).alias("lookups"),
        )
    )
    # The second unit must be skipped before the first, so assign it at least half the total cost.
    first_unit_cost = F.least("first", F.col("both") / 2)
    unit_cost = F.when(F.col("unit") == 1, first_unit_cost).otherwise(
        F.col("both") - first_unit_cost
    )
    cost_window = Window.partitionBy("set", "band").orderBy(
        unit_cost.desc(), "segment", F.desc("unit")
    )
    return (
        segments.withColumn("unit", F.explode(F.array(F.lit(1), F.lit(2))))
        .withColumn("place", F.row_number().over(cost_window))
        .filter(F.col("place") > F.col("spare_units"))
        .select(
            "set",
            F.inline(F.filter("lookups", lambda probe: probe["unit"] == F.col("unit"))),
        )
        .drop("unit")
    )


def _build_posting_entries(sets: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Return the probes (``asks`` is true) and postings (``asks`` is false) of each ``list``.

    Each row has an ``entry`` struct that sorts by the set's probe cost. A set with no probes
    cannot match another, so its postings are dropped too.
    """
    parity_cols = [f"bits{word}" for word in range(PARITY_WORDS)]

    def compute_sketches(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingles = scheme.sets(batch["text"])
            columns = [batch["set"], shingles.sizes, *parity_bits(shingles).T]
            yield pa.record_batch(columns, ["set", "size", *parity_cols])

    index = materialise(_build_inverted_index(sets, scheme))
    probes = materialise(_select_probe_lists(index))
    schema = "set long, size long, " + ", ".join(f"{name} long" for name in parity_cols)
    set_metadata = (
        probes.groupBy("set")
        .agg(F.sum("cost").alias("cost"))
        .join(sets.mapInArrow(compute_sketches, schema), "set")
        .select("set", F.struct("cost", "set", "size", *parity_cols).alias("entry"))
    )
    probed_lists = materialise(probes.select("list").distinct())
    postings = index.select(_posting_list_key(F.col("shortened")), "set").join(
        probed_lists, "list", "left_semi"
    )
    return (
        probes.select("list", "set", F.lit(True).alias("asks"))
        .union(postings.withColumn("asks", F.lit(False)))
        .join(set_metadata, "set")
    )


def _passes_similarity_bounds(scheme: SegmentScheme) -> Column:
    """Check whether entries ``one`` and ``other`` pass the size and parity-bit filters.

    Both sets of a matching pair find each other, so only the lower-cost one needs to probe.
    """
    left, right = F.col("one"), F.col("other")
    hamming_distance = sum(
        F.bit_count(left[f"bits{word}"].bitwiseXOR(right[f"bits{word}"]))
        for word in range(PARITY_WORDS)
    )
    min_difference = F.greatest(hamming_distance, F.abs(left["size"] - right["size"]))
    scaled_limit = (left["size"] + right["size"]) * (scheme.of - scheme.shared)
    return (left < right) & (
        min_difference * (scheme.of + scheme.shared) <= scaled_limit
    )


def _find_cross_group_candidates(
    entries: DataFrame, centres: DataFrame, groups: DataFrame, scheme: SegmentScheme
) -> DataFrame:
    """Return candidate pairs of non-centre sets that are in different groups.

    The join never generates pairs within the centre's own group.
    """
    non_centres = materialise(
        entries.join(
            centres.select("list", F.col("other.set").alias("centre")), "list"
        ).filter(F.col("set") != F.col("centre"))
    )
    grouped = materialise(
        _with_group(_with_group(non_centres, "set", groups), "centre", groups).select(
            "list",
            "asks",
            "entry",
            F.col("set_group").alias("group"),
            (F.col("set_group") == F.col("centre_group")).alias("inside"),
        )
    )
    inside_flags = F.array_distinct(F.array(F.lit(False), ~F.col("inside")))
    probes = grouped.filter("asks").select(
        "list",
        F.explode(inside_flags).alias("inside"),
        F.col("entry").alias("one"),
        "group",
    )
    postings = grouped.filter(~F.col("asks")).select(
        "list",
        "inside",
        F.col("entry").alias("other"),
        F.col("group").alias("other_group"),
    )
    is_cross_group = F.col("group") != F.col("other_group")
    return probes.join(postings, ["list", "inside"]).filter(
        is_cross_group & _passes_similarity_bounds(scheme)
    )


def _verify(pairs: DataFrame, sets: DataFrame, scheme: SegmentScheme) -> DataFrame:
    """Filter the materialised ``pairs`` to those whose Jaccard similarity meets the threshold."""

    def filter_matches(batches: Batches) -> Batches:
        get_shingles = lru_cache(maxsize=4)(scheme.exact_set)
        for batch in batches:
            is_match = [
                scheme.links(get_shingles(a_text.as_py()), get_shingles(b_text.as_py()))
                for a_text, b_text in zip(batch["a_text"], batch["b_text"])
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_match, pa.bool_()))

    # Join key b is skewed because a centre appears in many pairs. Joining it last lets Spark see
    # the partition's size including the texts of side a, and split it.
    with_texts = pairs
    for end in ("a", "b"):
        texts = sets.select("set", F.col("text").cast("binary")).toDF(
            end, f"{end}_text"
        )
        with_texts = with_texts.join(texts, end)
    return materialise(with_texts.mapInArrow(filter_matches, "a long, b long"))
