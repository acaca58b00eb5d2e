"""Find texts at edit distance 1 (insertion, deletion or substitution) without comparing all pairs.

Uses symmetric deletion: each text is indexed by itself and by every variant with one character
deleted. Two texts that share a variant differ by a substitution if the deletion positions match,
and by an insertion if one of them is the variant itself. There are no false negatives.

Texts are deduplicated first, so the size of a variant's group depends on the alphabet and the
text length, never on the row count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.operators.skew import lookup_join
from tallywire.storage.scratch import materialize

# Longer variants are hashed with SHA-256 so that shuffle size is not quadratic in text length.
_MAX_UNHASHED_LENGTH = 63

# Compute cost is also quadratic in length, so longer texts are prefiltered for a possible match.
_MAX_UNFILTERED_LENGTH = 256


def _prefilter_by_length(texts: DataFrame) -> DataFrame:
    """Drop long texts whose length is not within one character of any other text's."""
    length = F.length("text")
    candidate_lengths = (
        texts.filter(length >= _MAX_UNFILTERED_LENGTH)
        .select(F.explode(F.sequence(length - 1, length + 1)).alias("length"))
        .groupBy("length")
        .count()
        .agg(F.collect_set(F.when(F.col("count") > 1, F.col("length"))))
    )
    has_candidate = F.array_contains(candidate_lengths.scalar(), length)
    return texts.filter((length <= _MAX_UNFILTERED_LENGTH) | has_candidate)


def _deletion_variants(texts: DataFrame) -> DataFrame:
    """Explode each ``text`` into one row per deletion ``variant``.

    ``lost`` is the 1-based position of the deleted character, or 0 for the original text.
    """
    deleted_pos = F.col("lost")
    variant = F.col("variant")
    shortened = F.overlay("text", F.lit(""), deleted_pos, 1)
    return (
        _prefilter_by_length(texts)
        .withColumn("lost", F.explode(F.sequence(F.lit(0), F.length("text"))))
        .withColumn(
            "variant", F.when(deleted_pos > 0, shortened).otherwise(F.col("text"))
        )
        .withColumn(
            "variant",
            F.when(F.octet_length(variant) <= _MAX_UNHASHED_LENGTH, variant).otherwise(
                F.sha2(variant, 256)
            ),
        )
    )


def build_fuzzy_edges(entries: DataFrame) -> DataFrame:
    """Build edges ``a``, ``b`` connecting entries in the same ``block`` within edit distance 1.

    ``entries`` has columns ``id``, ``text`` and ``block``. Entries that all match each other are
    linked to one representative rather than pairwise, which gives the same connected components.
    """
    texts = materialize(
        entries.groupBy("block", "text").agg(
            F.min("id").alias("a"), F.count("*").alias("entries")
        )
    )
    duplicates = texts.filter(F.col("entries") > 1)
    exact_edges = lookup_join(entries, duplicates, ["block", "text"], "inner").select(
        "a", "id"
    )

    variant_window = Window.partitionBy("block", "variant").orderBy("lost")
    position_window = Window.partitionBy("block", "variant", "lost")
    fuzzy_edges = (
        _deletion_variants(texts)
        .withColumn(
            "shorter",
            F.min(F.when(F.col("lost") == 0, F.col("a"))).over(variant_window),
        )
        .withColumn("replaced", F.min("a").over(position_window))
        .select("a", F.explode(F.array("shorter", "replaced")).alias("b"))
    )
    return fuzzy_edges.union(exact_edges).filter(F.col("a") != F.col("b"))


def match_by_edit_distance(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return total ``matches`` and minimum ``id`` of the targets one edit from each ``probe``.

    ``probes`` has a unique ``probe`` for each ``text``; unmatched probes are omitted. In
    ``targets``, each ``text`` represents ``matches`` entries whose minimum id is ``id``. Texts
    must be unique across both inputs.
    """
    deleted_pos = F.col("lost")
    texts = probes.unionByName(targets, allowMissingColumns=True)
    # Deleting any character in a repeated run gives the same variant, so count only the first.
    char, prev_char = (
        F.substring("text", pos, F.lit(1)) for pos in (deleted_pos, deleted_pos - 1)
    )
    variants = _deletion_variants(texts).withColumn(
        "counts", (deleted_pos <= 1) | (char != prev_char)
    )

    variant_window = Window.partitionBy("variant")
    position_window = Window.partitionBy("variant", "lost")

    def aggregate_indels(agg_fn: Callable[[Column], Column], name: str) -> Column:
        shorter = agg_fn(F.when(deleted_pos == 0, F.col(name))).over(variant_window)
        longer = agg_fn(F.when((deleted_pos > 0) & F.col("counts"), F.col(name))).over(
            variant_window
        )
        return (
            F.when(deleted_pos == 0, longer).when(F.col("counts"), shorter).alias(name)
        )

    indels = F.struct(aggregate_indels(F.sum, "matches"), aggregate_indels(F.min, "id"))
    substitutions = F.struct(
        F.sum("matches").over(position_window).alias("matches"),
        F.min("id").over(position_window).alias("id"),
    )
    return (
        variants.withColumn("inserted", indels)
        .withColumn("replaced", substitutions)
        .filter(F.col("probe").isNotNull())
        .select("probe", F.inline(F.array("inserted", "replaced")))
        .filter(F.col("matches").isNotNull())
        .groupBy("probe")
        .agg(F.sum("matches").alias("matches"), F.min("id").alias("id"))
    )
