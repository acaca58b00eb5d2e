"""Match many LIKE patterns against many texts without a cross join.

Each kind of pattern becomes an equi-join:

* patterns without wildcards join on the text itself;
* wildcard-only patterns join on the text length;
* all others join on the rarest fragment of their literals, and the candidates are then verified.

If the fragments are small enough to broadcast, the prefix and suffix of a pattern such as
``ber%n`` are combined into one fragment. A short prefix or suffix alone occurs in a sizeable
fraction of all texts, so the number of texts to index would grow with the number of patterns.

A pattern such as ``%a%e%`` has only common fragments, so a sizeable fraction of all texts are
candidates. However, such a pattern also matches early. When only the first match is needed, texts
are therefore scanned in id ranges (bands) of increasing size, and a pattern is dropped after the
first band in which it matches.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.functions import wildcards
from tallywire.functions.evaluation import with_pushdown_barrier
from tallywire.operators.skew import fits_broadcast, lookup_join
from tallywire.session import shuffle_partitions
from tallywire.storage.scratch import materialize

# Anchor a fragment to the start or end of a text. Texts are lower-case, so these cannot collide.
_START, _END = "S", "E"
# Placeholder for everything between a pattern's prefix and suffix.
_GAP_MARKER = "G"

# Allowed fragment sizes, in bytes. Longer fragments give fewer false positives, but every size in
# use must be extracted at every offset of every text.
_FRAGMENT_SIZES = (1, 2, 3, 4, 6, 9, 16)

# Each id band has _BAND_GROWTH times as many texts as the previous one. The first band targets
# _FIRST_BAND_CANDIDATES candidates per pattern, with a floor of _LEAST_BAND_CANDIDATES in total,
# below which the overhead of extra jobs outweighs the savings.
_BAND_GROWTH = 8
_FIRST_BAND_CANDIDATES = 100
_LEAST_BAND_CANDIDATES = 2_000_000


def match_patterns(patterns: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each matching ``pattern`` with its total ``matches`` and its lowest-``id`` target.

    ``patterns`` has distinct lower-case values of ``pattern``. In ``targets``, each lower-case
    ``text`` has a unique ``id`` and represents ``matches`` entries; other columns pass through.
    Both inputs are scanned several times, so they should be cheap to read.
    """
    return _match_patterns(patterns, targets, first_only=False)


def first_matches(patterns: DataFrame, targets: DataFrame) -> DataFrame:
    """Like :func:`match_patterns`, but omit the count to avoid checking every candidate."""
    return _match_patterns(patterns, targets, first_only=True).drop("matches")


def _match_patterns(
    patterns: DataFrame, targets: DataFrame, first_only: bool
) -> DataFrame:
    marked = F.col("marked")
    patterns = patterns.withColumn(
        "marked", with_pushdown_barrier(wildcards.mark_wildcards(F.col("pattern")))
    )
    exact_matches = patterns.filter(~wildcards.has_wildcard(marked)).join(
        targets, marked == F.col("text")
    )

    wildcard_patterns = materialize(
        patterns.filter(wildcards.has_wildcard(marked)).withColumn(
            "pattern_no", F.monotonically_increasing_id()
        )
    )
    by_length = _match_by_length(
        wildcard_patterns.filter(~wildcards.has_literal(marked)), targets
    )
    by_fragment = _match_by_fragment(
        wildcard_patterns.filter(wildcards.has_literal(marked)), targets, first_only
    )
    matched = by_length.unionByName(by_fragment)
    return (
        matched.join(targets.drop("matches"), "id")
        .unionByName(exact_matches.drop("marked"))
        .select("pattern", *targets.columns)
    )


def _aggregate_matches(matches: DataFrame, *keys: str | Column) -> DataFrame:
    return matches.groupBy(*keys).agg(
        F.sum("matches").alias("matches"), F.min("id").alias("id")
    )


def _match_by_length(patterns: DataFrame, targets: DataFrame) -> DataFrame:
    """Match wildcard-only patterns such as ``___`` and ``_%`` using text counts per length."""
    patterns = patterns.withColumn("length", wildcards.least_length(F.col("marked")))
    lengths = targets.select(
        F.length("text").alias("length"), "matches", "id"
    ).unionByName(patterns.select("length"), allowMissingColumns=True)
    # There is one row per distinct length, so a single window partition stays small.
    min_length_window = Window.partitionBy(F.isnull("length")).orderBy(F.desc("length"))
    totals = _aggregate_matches(lengths, "length").select(
        "length",
        F.struct("matches", "id").alias("exactly"),
        F.struct(
            F.sum("matches").over(min_length_window).alias("matches"),
            F.min("id").over(min_length_window).alias("id"),
        ).alias("at_least"),
    )
    is_open_ended = wildcards.is_open_ended(F.col("marked"))
    return (
        patterns.join(totals, "length")
        .withColumn(
            "fitting",
            F.when(is_open_ended, F.col("at_least")).otherwise(F.col("exactly")),
        )
        .select("pattern", "fitting.*")
    )


def _add_boundary_markers(text: str) -> Column:
    return F.concat(F.lit(_START), F.col(text), F.lit(_END))


def _fragment_shape(literal: Column) -> Column:
    """Return a literal's fragment sizes: ``size`` before the gap and ``tail`` after it, if any."""

    def fragment_size(part_no: int) -> Column:
        length = F.octet_length(
            F.split_part(literal, F.lit(_GAP_MARKER), F.lit(part_no))
        )
        return F.greatest(
            F.lit(0), *(F.when(length >= size, size) for size in _FRAGMENT_SIZES)
        )

    return F.struct(fragment_size(1).alias("size"), fragment_size(2).alias("tail"))


def _with_raw_bytes(rows: DataFrame, text: Column) -> DataFrame:
    return rows.withColumn("raw", with_pushdown_barrier(text.cast("binary")))


def _fragments(rows: DataFrame, owner: str) -> DataFrame:
    """Return ``owner`` and the hash of each ``fragment`` of ``raw`` with the row's ``shape``.

    A shape without a tail is extracted at every offset. One with a tail combines the text's prefix
    and suffix.
    """
    shape, raw = F.col("shape"), F.col("raw")
    size, tail = shape["size"], shape["tail"]
    last_offset = F.length(raw) - size - tail + 1
    offsets = F.sequence(F.lit(1), F.when(tail > 0, 1).otherwise(last_offset))
    fragment = F.xxhash64(
        shape, raw.substr(F.col("offset"), size), raw.substr(-tail, tail)
    )
    return (
        rows.filter(last_offset >= 1)
        .withColumn("offset", F.explode(offsets))
        .select(owner, fragment.alias("fragment"))
    )


def _literals_with_shapes(patterns: DataFrame, ends_together: bool) -> DataFrame:
    """Explode each pattern into its ``literal`` parts, each with a fragment ``shape`` to look up.

    The prefix and suffix are joined by a gap marker, either to each other (``ends_together``) or
    to the opposite boundary marker.
    """
    parts = wildcards.extract_literals(_add_boundary_markers("marked"))
    literal = F.col("literal")
    prefix = F.get(parts, 0)
    suffix = F.element_at(parts, -1)
    pairs = (
        [(prefix, suffix)]
        if ends_together
        else [(prefix, F.lit(_END)), (F.lit(_START), suffix)]
    )
    affixes = F.array(*(F.concat_ws(_GAP_MARKER, *pair) for pair in pairs))
    # Only a long prefix or suffix can contain a fragment more selective than its anchored one.
    is_affix = literal.startswith(_START) != literal.endswith(_END)
    is_short_affix = is_affix & (F.octet_length(literal) <= _FRAGMENT_SIZES[-1])
    return (
        patterns.withColumn("literal", F.explode(F.concat(parts, affixes)))
        .filter(~literal.isin("", _START + _GAP_MARKER + _END) & ~is_short_affix)
        .withColumn("shape", _fragment_shape(literal))
    )


def _required_fragments(literals: DataFrame) -> DataFrame:
    return _fragments(_with_raw_bytes(literals, F.col("literal")), "pattern_no")


def _match_by_fragment(
    patterns: DataFrame, targets: DataFrame, first_only: bool
) -> DataFrame:
    """Match each pattern with literals against only the texts containing its rarest fragment."""
    literals = _literals_with_shapes(patterns, ends_together=True)
    if not fits_broadcast(_required_fragments(literals).select("fragment")):
        # Without a broadcast, all text fragments are shuffled, and pairing affixes yields more.
        literals = _literals_with_shapes(patterns, ends_together=False)
    required = _required_fragments(literals)
    # The set is bounded for any patterns: at most one shape per size and per pair of sizes.
    text_shapes = targets.withColumn(
        "shapes", literals.agg(F.collect_set("shape")).scalar()
    )
    text_shapes = _with_raw_bytes(
        text_shapes, _add_boundary_markers("text")
    ).withColumn("shape", F.explode("shapes"))
    text_fragments = _fragments(text_shapes, "id")
    inverted_index = materialize(
        text_fragments.join(required, "fragment", "left_semi").distinct()
    )

    # A fragment found in no text has a null count, sorts first, and leaves its pattern unmatched.
    rarest = (
        required.join(inverted_index.groupBy("fragment").count(), "fragment", "left")
        .groupBy("pattern_no")
        .agg(F.min(F.struct("count", "fragment")).alias("rarest"))
    )
    metadata = wildcards.build_pattern_metadata(F.col("marked")).alias("outline")
    probes = materialize(
        patterns.join(rarest, "pattern_no").select("pattern", "rarest.*", metadata)
    )
    n_probes, n_candidates = probes.agg(
        F.count("*"), F.coalesce(F.sum("count"), F.lit(0))
    ).first()
    spread = n_candidates > _LEAST_BAND_CANDIDATES

    band_results = []
    candidate_budget = max(_FIRST_BAND_CANDIDATES * n_probes, _LEAST_BAND_CANDIDATES)
    for last_id in (
        _band_upper_bounds(targets, n_candidates / candidate_budget)
        if first_only
        else ()
    ):
        in_band = F.col("id") <= last_id
        matched = materialize(
            _try(
                probes, inverted_index.filter(in_band), targets.filter(in_band), spread
            )
        )
        probes = materialize(probes.join(matched, "pattern", "left_anti"))
        inverted_index = inverted_index.filter(~in_band)
        band_results.append(matched)
    return reduce(
        DataFrame.union, band_results, _try(probes, inverted_index, targets, spread)
    )


def _band_upper_bounds(targets: DataFrame, reduction: float) -> list[int]:
    """Return the inclusive upper id bound of every band except the last.

    The first band holds at most about ``1 / reduction`` of the targets.
    """
    bounds: list[int] = []
    while reduction > 1:
        bounds.insert(
            0, targets.agg(F.percentile_approx("id", 1 / _BAND_GROWTH, 100)).first()[0]
        )
        targets = targets.filter(F.col("id") <= bounds[0])
        reduction = reduction / _BAND_GROWTH
    return bounds


def _try(
    probes: DataFrame, holders: DataFrame, targets: DataFrame, spread: bool
) -> DataFrame:
    """Verify each pattern's candidates and return its total ``matches`` and minimum ``id``.

    ``holders`` is an inverted index from each fragment to the ids of the texts containing it.
    """
    texts = holders.join(targets.select("id", "text", "matches"), "id")
    if spread:
        # The join fans out heavily, but Spark would size it by its small input and use one task.
        candidates = texts.join(
            probes.select("fragment").distinct(), "fragment", "left_semi"
        )
        texts = candidates.repartition(shuffle_partitions(texts.sparkSession), "id")
    text, metadata = F.col("text"), F.col("outline")
    matched = (
        lookup_join(texts, probes, ["fragment"], "inner", holders)
        .filter(wildcards.passes_prefilter(text, metadata))
        # Keep this out of the join condition so the join can drop most candidates using codegen.
        .withColumn(
            "is_match", with_pushdown_barrier(wildcards.verify_match(text, metadata))
        )
        .filter("is_match")
    )
    return _aggregate_matches(matched, "pattern")
