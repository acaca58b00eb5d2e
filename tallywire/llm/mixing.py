"""Sample a corpus to target token shares by iterative proportional fitting (raking).

Documents are aggregated into cells, one per combination of levels such as source, language and
topic. Cell weights are rescaled to each marginal in turn until they converge. Documents are then
sampled with their cell's weight as the probability. Only DataFrame functions are used.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywire.llm.frames import materialise, unpack_row, pack_row
from tallywire.operators.skew import lookup_join

# Up to this many cells are raked in a single partition, which avoids a shuffle at every step.
_CELLS_IN_ONE_TASK = 100_000
_ITERATIONS_PER_CHECK = 4
# Cap the weights, which would otherwise diverge for a level that cannot reach its target.
_MAX_WEIGHT = 1e9


@dataclass(frozen=True)
class Marginal:
    """The target token distribution over the values of ``level``. Null is a separate level.

    If ``shares`` is set, the listed levels get tokens in those proportions and others get none.
    Otherwise, each level's target is proportional to its token count raised to ``exponent``: 1
    keeps the natural distribution, and 0 makes it uniform. In both cases, targets are normalised
    over the levels present in the data.
    """

    level: Column
    shares: Mapping[str, float] | None = None
    exponent: float = 1.0

    def demand(self, level: Column, tokens: Column) -> Column:
        """Return the level's unnormalised target weight."""
        if self.shares is None:
            target_weight = F.pow(tokens, self.exponent)
        else:
            pairs = (
                (F.lit(name), F.lit(float(share)))
                for name, share in self.shares.items()
            )
            target_weight = F.try_element_at(
                F.create_map(*chain.from_iterable(pairs)), level
            )
        return F.when((tokens > 0) & (target_weight > 0), target_weight).otherwise(0.0)


def word_count(text_col: str = "text") -> Column:
    """Count whitespace-separated words as a tokenizer-free measure of document size."""
    return F.size(F.array_remove(F.split(F.coalesce(text_col, F.lit("")), r"\s+"), ""))


def vocabulary_topic(text_col: str = "text", topics: int = 8) -> Column:
    """Derive a proxy topic label by bucketing the MinHash of the text's longer words.

    The more vocabulary two texts share, the more likely they are to share a bucket. A text with
    no word of at least six letters has a null topic.
    """
    words = F.regexp_extract_all(F.lower(text_col), F.lit(r"\p{L}{6,}"), 0)
    return F.pmod(
        F.array_min(F.transform(words, lambda word: F.xxhash64(word))), F.lit(topics)
    )


def calibrate_mixture(
    documents: DataFrame,
    marginals: Mapping[str, Marginal],
    tokens: Column,
    token_share: float = 0.5,
    tolerance: float = 1e-4,
    max_sweeps: int = 60,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """Annotate every row with its levels, ``n_tokens``, ``probability`` and a ``selected`` flag.

    The selected rows are expected to contain ``token_share`` of all ``tokens``, distributed
    according to ``marginals``. Sampling is without replacement: a cell whose weight exceeds 1 is
    selected in full, and raking compensates in other cells. Raking converges when no probability's
    relative change exceeds ``tolerance``. Infeasible targets are not met; use
    :func:`mixture_report` to check for this.

    Sampling is deterministic given the id and ``seed``, so duplicate rows get the same outcome;
    rows with a null id are hashed on their levels and token count. Null or negative token counts
    are treated as 0, and a row with 0 tokens is never selected. The added columns, including one
    per key of ``marginals``, overwrite any of the same name. Empty input gives an empty result.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be in (0, 1].")
    level_cols = [f"level{i}" for i in range(len(marginals))]
    annotated = documents.select(
        pack_row(),
        F.greatest(tokens.cast("long"), F.lit(0)).alias("tokens"),
        *(
            marginal.level.alias(name)
            for name, marginal in zip(level_cols, marginals.values())
        ),
    ).withColumn(
        "cell",
        F.struct(*(F.col(name).cast("string").alias(name) for name in level_cols)),
    )

    cells = materialise(annotated.groupBy("cell").agg(F.sum("tokens").alias("tokens")))
    with_targets = _with_targets(
        cells, dict(zip(level_cols, marginals.values())), token_share
    )
    raked = _rake_weights(with_targets, level_cols, tolerance, max_sweeps)

    doc_id = F.col("row")[id_col]
    fallback_key = F.when(doc_id.isNull(), F.struct("cell", "tokens"))
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(doc_id, fallback_key, F.lit(seed)), 11)
        / 2.0**53
    )
    probabilities = materialise(
        raked.select("cell", _sampling_probability().alias("probability"))
    )
    probability = F.when(F.col("tokens") > 0, F.col("probability")).otherwise(0.0)
    return unpack_row(
        lookup_join(annotated, probabilities, ["cell"]),
        {
            **{
                name: F.col(level_col) for name, level_col in zip(marginals, level_cols)
            },
            "n_tokens": F.col("tokens"),
            "probability": probability,
            "selected": uniform_draw < probability,
        },
    )


def mixture_report(calibrated: DataFrame, *names: str) -> DataFrame:
    """Sum ``available``, ``expected`` and ``selected`` tokens by ``marginal`` and ``level``."""
    levels = (F.struct(F.lit(name), F.col(name).cast("string")) for name in names)
    return (
        calibrated.select(
            F.inline(F.array(*levels)).alias("marginal", "level"),
            "n_tokens",
            "probability",
            "selected",
        )
        .groupBy("marginal", "level")
        .agg(
            F.sum("n_tokens").alias("available"),
            F.sum(F.col("n_tokens") * F.col("probability")).alias("expected"),
            F.sum(F.col("n_tokens") * F.col("selected").cast("int")).alias("selected"),
        )
    )


def _sampling_probability() -> Column:
    return F.least("weight", F.lit(1.0))


def _level_key(level_col: str) -> Column:
    """Wrap the level in a struct to make a null-safe join key."""
    return F.struct(F.col("cell")[level_col].alias("value"))


def _with_targets(
    cells: DataFrame, marginals: dict[str, Marginal], share: float
) -> DataFrame:
    """Add an initial ``weight`` and each level's target token count to the cells."""
    result = cells.withColumn("weight", F.lit(float(share)))
    for level_col, marginal in marginals.items():
        level_totals = materialise(
            cells.groupBy(_level_key(level_col).alias("key"))
            .agg(F.sum("tokens").alias("supply"))
            .withColumn("demand", marginal.demand(F.col("key.value"), F.col("supply")))
        )
        total_tokens, total_weight = level_totals.agg(
            F.sum("supply"), F.sum("demand")
        ).first()
        target = F.col("demand") * (
            share * total_tokens / total_weight if total_weight else 0.0
        )
        targets = level_totals.select("key", target.alias(f"{level_col}_target"))
        result = (
            result.withColumn("key", _level_key(level_col))
            .join(targets, "key")
            .drop("key")
        )
    return materialise(result)


def _rake_weights(
    cells: DataFrame, level_cols: list[str], tolerance: float, max_sweeps: int
) -> DataFrame:
    single_partition = cells.count() <= _CELLS_IN_ONE_TASK
    for sweep in range(0, max_sweeps, _ITERATIONS_PER_CHECK):
        cells = (cells.coalesce(1) if single_partition else cells).withColumn(
            "before", _sampling_probability()
        )
        for level_col in level_cols * min(_ITERATIONS_PER_CHECK, max_sweeps - sweep):
            factor = F.coalesce(
                F.try_divide(f"{level_col}_target", "reached"), F.lit(0.0)
            )
            weight = F.least(F.col("weight") * factor, F.lit(_MAX_WEIGHT))
            cells = (
                _with_expected_tokens(cells, level_col, single_partition)
                .withColumn("weight", weight)
                .drop("reached")
            )
        cells = materialise(cells)
        exceeds_tolerance = F.abs(
            _sampling_probability() - F.col("before")
        ) > tolerance * F.col("before")
        if cells.filter(exceeds_tolerance).isEmpty():
            break
    return cells


def _with_expected_tokens(
    cells: DataFrame, level_col: str, single_partition: bool
) -> DataFrame:
    """Add ``reached``, the expected token count of each cell's level at the current weights."""
    expected_tokens = F.sum(F.col("tokens") * _sampling_probability())
    if single_partition:
        return cells.withColumn(
            "reached",
            expected_tokens.over(Window.partitionBy(F.col("cell")[level_col])),
        )
    keyed = materialise(cells.withColumn("key", _level_key(level_col)))
    totals = materialise(keyed.groupBy("key").agg(expected_tokens.alias("reached")))
    return lookup_join(keyed, totals, ["key"]).drop("key")
