"""Compare operators with brute-force results, using a session that partitions even small data."""

import itertools
import math
import random
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallywire.operators import communities as merging
from tallywire.operators import patterns as pattern_matching
from tallywire.operators.communities import detect_communities
from tallywire.operators.components import connected_components
from tallywire.operators.edit_distance import match_by_edit_distance, build_fuzzy_edges
from tallywire.operators.ordered import (
    Lead,
    PreviousNonNull,
    RunningSum,
    GroupSum,
    with_window_measures,
)
from tallywire.operators.pagerank import pagerank
from tallywire.operators.patterns import first_matches, match_patterns
from tallywire.operators.ranking import exact_percentiles, sample_per_group
from tallywire.operators.sequences import find_sequence_gaps
from tallywire.operators.skew import lookup_join, tiled_join
from tests import brute_force
from tests.builders import make_df
from tests.comparison import assert_rows


def enumerate_strings(alphabet, max_length):
    return [
        "".join(letters)
        for length in range(max_length + 1)
        for letters in itertools.product(alphabet, repeat=length)
    ]


def max_partition_share(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture(scope="module")
def skewed(spark_at_scale):
    """Return a DataFrame with 90% of rows on one key and long runs of null ``mark`` values."""
    rng = random.Random(0)
    keys = ["hot"] * 36 + [None, None, "a", "z"]
    rows = [
        (rng.choice(keys), n, rng.randint(-5, 8), None if n % 700 else n)
        for n in range(2000)
    ]
    return make_df(spark_at_scale, "key string, n int, value int, mark int", rows)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_window_measures_match_native_windows_without_skew(skewed, keys):
    value, mark = F.col("value"), F.col("mark")
    actual_df = with_window_measures(
        skewed,
        keys,
        ["n"],
        a=RunningSum(value),
        b=GroupSum(value),
        c=PreviousNonNull(mark),
        d=Lead(mark),
    )
    window = Window.partitionBy(*keys).orderBy("n")
    expected_df = skewed.select(
        "*",
        F.sum(value).over(window),
        F.sum(value).over(Window.partitionBy(*keys)),
        F.last(mark, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead(mark).over(window),
    )
    assert_rows(actual_df, expected_df.collect())
    assert max_partition_share(actual_df) < 0.4


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, skewed, how):
    lookup_df = make_df(
        spark_at_scale, "key string, label int", [("hot", 1), ("hot", 2), (None, 3)]
    )
    assert_rows(
        lookup_join(skewed, lookup_df, ["key"], how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark_at_scale, skewed):
    lookup_df = make_df(spark_at_scale, "key string, label int", [("hot", 1)])
    assert max_partition_share(lookup_join(skewed, lookup_df, ["key"])) < 0.5


def test_exact_percentiles_use_nearest_rank(skewed):
    groups = {}
    for row in skewed.collect():
        groups.setdefault(row.key, []).append(row.n)
    assert_rows(
        exact_percentiles(skewed, ["key"], "n", {"p1": 1, "p95": 95}),
        [
            (key, len(values), sum(values) / len(values))
            + tuple(
                sorted(values)[math.ceil(len(values) * percent / 100) - 1]
                for percent in (1, 95)
            )
            for key, values in groups.items()
        ],
    )


def test_duplicate_rows_are_sampled_independently(spark):
    rows = [
        (group, f"row {n}" if n < 40 else None)
        for group in range(150)
        for n in range(60)
    ]
    indexed_rows = [(*row, index) for index, row in enumerate(rows + [(None, "x")] * 3)]
    population_df = make_df(spark, "group int, item string, place int", indexed_rows)
    sample = sample_per_group(population_df, ["group"], "place", 12, seed=0).collect()

    duplicate_counts = Counter(row.group for row in sample if row.item is None)
    assert duplicate_counts.total() / (150 * 12) == pytest.approx(1 / 3, abs=0.04)
    assert max(duplicate_counts.values()) < 11 and len(duplicate_counts) > 140
    assert {(row.group is None, row.weight) for row in sample} == {
        (False, 5.0),
        (True, 1.0),
    }
    assert (
        len({(row.group, row.sample_no) for row in sample})
        == len(sample)
        == 150 * 12 + 3
    )
    assert_rows(
        sample_per_group(population_df.repartition(5), ["group"], "place", 12, seed=0),
        sample,
    )


def test_finds_sequence_gaps_across_bitmap_word_boundaries(spark_at_scale):
    present = sorted({0, 1, 62, 63, 64, 127, 129, *range(192, 400), 448, 10**18 - 1})
    numbers_df = make_df(spark_at_scale, "n bigint", zip(present * 2))
    assert_rows(
        find_sequence_gaps(numbers_df, F.col("n")),
        [
            (low + 1, high - 1)
            for low, high in itertools.pairwise(present)
            if high - low > 1
        ],
    )


def assert_pattern_matches(spark, patterns, texts):
    targets = [(text, 2, text_id) for text_id, text in enumerate(texts)]
    matched_df = match_patterns(
        make_df(spark, "pattern string", zip(patterns)),
        make_df(spark, "text string, matches bigint, id int", targets),
    )
    expected_ids = {
        p: [n for text, _, n in targets if brute_force.like(p, text)] for p in patterns
    }
    assert_rows(
        matched_df,
        [
            (p, texts[ids[0]], 2 * len(ids), ids[0])
            for p, ids in expected_ids.items()
            if ids
        ],
    )


def test_all_short_patterns_match_brute_force(spark_at_scale):
    assert_pattern_matches(
        spark_at_scale,
        enumerate_strings("ab%_\\", 5),
        enumerate_strings("ab%\\", 3) + enumerate_strings("ab", 5)[15:],
    )


def test_adversarial_patterns_do_not_fail_or_hang(spark):
    # Synthetic requests designed to break a regex-based matcher.
    symbols = "a.*+?()[]{}^$|\\%_#&- \n\r\x85😀"
    texts = [f"x{symbol}y" for symbol in symbols] + [
        "a" * 400,
        "abcdefghijklmnopqrstuvwxyz" * 2,
    ]
    patterns = [
        left + symbol + right
        for symbol in symbols
        for left, right in ("%y", "__", "%%")
    ]
    patterns += [
        "%a" * 60 + "%b",
        "%a" * 60 + "%",
        "a_" * 200,
        "_" * 20_000,
        "a%" * 20_000,
    ]
    patterns += ["%cdefghijklmnopqrstuvw%", "%zabcd%", "%bcdefghijk_m%z", "\\q%\\e"]
    assert_pattern_matches(spark, sorted(set(patterns)), texts)


def test_long_patterns_are_matched_without_truncation(spark):
    texts = [
        "ab" * 10_000 + "c",
        "ab" * 10_000 + "d",
        "x" * 300 + "😀" * 300,
        "y" * 300_000 + "end",
    ]
    patterns = [
        "a_" * 10_000 + "c",
        "a_" * 10_000,
        "a_" * 9000 + "%d",
        "%x" * 300 + "%_😀",
    ]
    assert_pattern_matches(
        spark, [*patterns, "%x" * 301 + "%", "%yen%", "%bd%", "_%"], texts
    )


def test_first_matches_resolves_common_patterns_in_early_bands(spark, monkeypatch):
    rng = random.Random(0)
    texts = list({"".join(rng.choices("abcde", k=9)): 0 for _ in range(3000)}) + [
        "z" + "a" * 12
    ]
    patterns = [
        "%{}%{}%{}%".format(*letters)
        for letters in itertools.product("abcde", repeat=3)
    ]
    patterns += ["%a" * 12, "%a_b%c", "%b" * 12]
    candidate_counts = []
    original_try = pattern_matching._try

    def spy_try(probes_df, text_fragments_df, *args):
        candidate_counts.append(text_fragments_df.join(probes_df, "fragment").count())
        return original_try(probes_df, text_fragments_df, *args)

    monkeypatch.setattr(pattern_matching, "_LEAST_BAND_CANDIDATES", 100)
    monkeypatch.setattr(pattern_matching, "_try", spy_try)
    targets = [(text, 1, text_id) for text_id, text in enumerate(texts)]
    matched_df = first_matches(
        make_df(spark, "pattern string", zip(patterns)),
        make_df(spark, "text string, matches bigint, id int", targets),
    )
    expected = (
        next(
            ((p, text, n) for text, _, n in targets if brute_force.like(p, text)), None
        )
        for p in patterns
    )
    assert_rows(matched_df, filter(None, expected))
    assert (
        len(candidate_counts) > 2
        and sum(candidate_counts) < len(patterns) * len(texts) / 20
    )


def test_pattern_candidates_must_match_both_prefix_and_suffix(spark, monkeypatch):
    syllables = ["".join(letters) for letters in itertools.product("bdkl", "aeiou")]
    texts = [
        f"{prefix}r{suffix}"
        for prefix, suffix in itertools.product(syllables, repeat=2)
    ]
    patterns = [f"{syllable}%{syllable}" for syllable in syllables]
    counts, original_try = [], pattern_matching._try

    def spy_try(probes_df, text_fragments_df, *args):
        counts.append(
            (
                text_fragments_df.count(),
                text_fragments_df.join(probes_df, "fragment").count(),
            )
        )
        return original_try(probes_df, text_fragments_df, *args)

    monkeypatch.setattr(pattern_matching, "_try", spy_try)
    assert_pattern_matches(spark, patterns, texts)
    assert counts == [(len(patterns), len(patterns))]


def test_prefixes_and_suffixes_are_not_paired_for_shuffle_joins(
    spark_at_scale, monkeypatch
):
    fragment_counts = []
    original_fragments = pattern_matching._fragments

    def spy_fragments(df, id_col, *args):
        fragments_df = original_fragments(df, id_col, *args)
        if id_col == "id":
            fragment_counts.append(fragments_df.count())
        return fragments_df

    monkeypatch.setattr(pattern_matching, "_fragments", spy_fragments)
    patterns = [
        f"{prefix}%{suffix}"
        for prefix in ("a", "ab", "abc")
        for suffix in ("z", "yz", "xyz")
    ]
    assert_pattern_matches(spark_at_scale, patterns, ["abcxyz"])
    assert fragment_counts == [3 + 3]


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_prefixes_and_suffixes_of_any_length_match_without_overlap(request, session):
    # Synthetic names with multi-byte characters that byte-based slicing would split.
    names = ["abcdefghijklmnopqrstuvwxyz0123456789", "зусмуфол-é😀-зусмуфол", "aaaa"]
    patterns = {
        name[:start] + wildcard + name[end:]
        for name in names
        for start, end in itertools.product(range(len(name) + 1), repeat=2)
        for wildcard in "%_"
    }
    texts = [*names, *(name * 2 for name in names), "a", ""]
    assert_pattern_matches(request.getfixturevalue(session), sorted(patterns), texts)


def test_match_patterns_handles_nulls_empty_strings_and_duplicate_ids(spark):
    patterns_df = make_df(
        spark, "pattern string", zip([None, "", "a%b", "c_d", "e%f", "a%b\\"])
    )
    targets = [
        (None, 1, 0),
        ("", 1, 1),
        ("ab", 1, None),
        ("axb", 2, 5),
        ("ef", 1, None),
    ]
    targets += [("cxd", 1, 7), ("other", 1, 7)]
    assert_rows(
        match_patterns(
            patterns_df, make_df(spark, "text string, matches bigint, id int", targets)
        ),
        [
            ("", "", 1, 1),
            ("a%b", "axb", 2, 5),
            ("c_d", "cxd", 1, 7),
            ("c_d", "other", 1, 7),
        ],
    )


def test_tiled_join_splits_hot_keys_across_tasks(spark):
    left_df = spark.range(600).selectExpr(
        "if(id < 590, 'hot left', 'hot right') AS key", "id AS a"
    )
    right_df = spark.range(600).selectExpr(
        "if(id < 10, 'hot left', 'hot right') AS key", "id AS b"
    )
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=20)
    assert_rows(joined_df, left_df.join(right_df, "key").collect())
    by_task = joined_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    input_sizes_df = by_task.agg(
        F.greatest(F.count_distinct("a"), F.count_distinct("b"))
    )
    assert max(row_count for _, row_count in input_sizes_df.collect()) < 250


NEAR_DUPLICATE_TEXTS = enumerate_strings("a😀", 5)[::2] + [
    "b" * n + suffix for n in (62, 63, 64) for suffix in ("", "c")
]


def test_fuzzy_edges_yield_same_components_as_all_pairs(spark_at_scale):
    rng = random.Random(0)
    texts = NEAR_DUPLICATE_TEXTS * 2 + ["", "", "", "a", "a"]
    entries = [(text_id, text, rng.randrange(4)) for text_id, text in enumerate(texts)]
    edges = build_fuzzy_edges(
        make_df(spark_at_scale, "id int, text string, block int", entries)
    ).collect()
    all_pairs = [
        (a[0], b[0])
        for a, b in itertools.combinations(entries, 2)
        if a[2] == b[2] and brute_force.within_one_edit(a[1], b[1])
    ]
    assert brute_force.components(edges) == brute_force.components(all_pairs)


@pytest.mark.parametrize("seed", [0, 1])
def test_match_by_edit_distance_counts_each_neighbour_once(spark, seed):
    texts = sorted({*NEAR_DUPLICATE_TEXTS, *enumerate_strings("abc", 4)})
    random.Random(seed).shuffle(texts)
    probes = list(enumerate(texts[::2]))
    targets = list(enumerate(texts[1::2]))
    matched_df = match_by_edit_distance(
        make_df(spark, "probe int, text string", probes),
        make_df(
            spark, "id int, text string, matches bigint", [(*row, 3) for row in targets]
        ),
    )
    neighbours = {
        p: [n for n, t in targets if brute_force.within_one_edit(q, t)]
        for p, q in probes
    }
    assert_rows(
        matched_df,
        [(probe, 3 * len(ids), min(ids)) for probe, ids in neighbours.items() if ids],
    )


def test_fuzzy_edges_compare_long_texts_in_full_and_skip_length_outliers(spark):
    texts = [
        "ab" * 1000 + "c",
        "ab" * 1000,
        "ab" * 1000 + "dd",
        "z" * 257,
        "z" * 256,
        "y" * 10**6,
    ]
    entries_df = make_df(
        spark, "id int, text string, block int", [(*e, 0) for e in enumerate(texts)]
    )
    assert {frozenset(edge) for edge in build_fuzzy_edges(entries_df).collect()} == {
        frozenset((0, 1)),
        frozenset((3, 4)),
    }


def test_connected_components_on_path_star_and_random_edges(spark_at_scale):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [
        *itertools.pairwise(path),
        *((1000, n) for n in range(400, 500)),
        (7000, 7000),
    ]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(50)]
    rng.shuffle(edges)
    assert_rows(
        connected_components(make_df(spark_at_scale, "a bigint, b bigint", edges)),
        [
            (v, min(component), len(component))
            for v, component in brute_force.components(edges).items()
        ],
    )


def test_pagerank_redistributes_rank_of_dangling_vertices(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("d", "a", 2), ("", "e", 1)]
    scores = dict.fromkeys(["", *"abcde"], 1 / 6)
    for _ in range(7):
        contributions = Counter()
        for src, dst, weight in edges:
            contributions[dst] += (
                0.8 * scores[src] * weight / sum(w for s, _, w in edges if s == src)
            )
        scores = {
            vertex: contributions[vertex] + (1 - contributions.total()) / 6
            for vertex in scores
        }
    ranks_df = pagerank(
        make_df(spark, "a string, b string, weight bigint", edges), 7, damping=0.8
    )
    assert_rows(ranks_df, scores.items())


def test_detect_communities_finds_planted_cliques(spark):
    rng = random.Random(0)
    cliques = [range(start, start + 6) for start in range(0, 48, 6)]
    edges = [
        (*pair, rng.randint(5, 9))
        for c in cliques
        for pair in itertools.combinations(c, 2)
    ]
    edges += [(a[0], b[1], 1) for a, b in itertools.pairwise(cliques)]
    communities_df = detect_communities(
        make_df(spark, "a int, b int, weight bigint", edges)
    )
    assert_rows(
        communities_df, [(vertex, clique[0]) for clique in cliques for vertex in clique]
    )


def test_communities_merge_until_modularity_stops_improving(spark):
    # A hierarchy of nested pairs takes several levels to merge.
    edges = [(n - 1, n, 20 - (n & -n).bit_length()) for n in range(1, 256)]
    labels = dict(
        detect_communities(
            make_df(spark, "a int, b int, weight bigint", edges)
        ).collect()
    )
    final_modularity = brute_force.modularity(edges, labels)
    for left, right in {
        (labels[a], labels[b]) for a, b, _ in edges if labels[a] != labels[b]
    }:
        merged = {
            vertex: left if label == right else label
            for vertex, label in labels.items()
        }
        assert brute_force.modularity(edges, merged) <= final_modularity


@pytest.mark.parametrize("scale", [1, 10**9])
def test_hub_merging_one_pair_per_level_needs_few_passes(spark, monkeypatch, scale):
    # Merging any one of the 60 pairs with the hub's pair improves modularity, but merging
    # all of them does not. Only the first 14 are merged.
    edges = [(n, n + 1, 3) for n in range(0, 122, 2)] + [
        (0, n, 1) for n in range(2, 122, 2)
    ]
    edges = [(a, b, weight * scale) for a, b, weight in [*edges, (122, 123, 307)]]
    monkeypatch.setattr(merging, "_merge", merge_spy := Mock(wraps=merging._merge))
    communities_df = detect_communities(
        make_df(spark, "a int, b int, weight bigint", edges)
    )
    assert_rows(communities_df, [(n, 0 if n < 30 else n - n % 2) for n in range(124)])
    assert merge_spy.call_count == 2


def test_communities_match_for_distributed_and_single_task_final_levels(
    spark, monkeypatch
):
    rng = random.Random(0)
    edges = [(n, n + 1, rng.randint(3, 4)) for n in range(0, 80, 2)]
    edges += [(0, n, 1) for n in range(2, 80, 2)] + [(3, 5, 1), (5, 7, 1), (80, 81, 70)]
    edges = [(str(a), str(b), weight) for a, b, weight in edges]
    edges = make_df(spark, "a string, b string, weight bigint", edges)
    monkeypatch.setattr(
        merging, "_last_levels", last_levels_spy := Mock(wraps=merging._last_levels)
    )
    distributed_rows = detect_communities(edges, links_per_task=0).collect()
    assert not last_levels_spy.called
    assert_rows(detect_communities(edges), map(tuple, distributed_rows))
    assert last_levels_spy.called
