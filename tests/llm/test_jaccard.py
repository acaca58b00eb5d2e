"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from tallywire.llm import jaccard
from tallywire.llm.jaccard import drop_near_duplicates, jaccard_components
from tallywire.llm.queries import near_duplicate_groups, read_corpus_table
from tallywire.llm.segments import SegmentScheme
from tests import brute_force
from tests.comparison import assert_rows
from tests.llm.corpus import make_documents, random_words, with_conflicting_columns


def shingle_set(text, width):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(rows, width, percent):
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, set_a), (b, set_b) in itertools.combinations(shingle_sets.items(), 2)
        if (overlap := len(set_a & set_b))
        and 100 * overlap >= percent * (len(set_a) + len(set_b) - overlap)
    ]
    components = brute_force.components(edges)
    return [
        (doc_id, len(shingles), min(components.get(doc_id, [doc_id])))
        for doc_id, shingles in shingle_sets.items()
    ]


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 80), (2, 50)])
def test_clusters_near_threshold_match_brute_force(spark_at_scale, width, percent):
    rng = random.Random(percent)
    texts, shared_suffix = [], random_words(rng, 30)
    for size in [
        1,
        2,
        3,
        5,
        6,
        7,
        8,
        11,
        12,
        17,
        18,
        26,
        27,
        39,
        58,
        60,
        87,
        130,
        200,
        450,
    ]:
        variants = [random_words(rng, size) + shared_suffix * (size % 3 == 0)]
        max_edits = 1 + len(variants[0]) * (100 - percent) // (60 * width)
        for _ in range(25):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, max_edits))
            )
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_clusters(rows, width, percent)
    assert 30 < len({row[2] for row in expected}) < 400
    components_df = jaccard_components(
        make_documents(spark_at_scale, rows), width, percent / 100
    )
    assert_rows(components_df, expected)


def test_near_duplicate_groups_match_brute_force(spark, medium_tables):
    rows = (
        read_corpus_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_rows(
        near_duplicate_groups(spark, medium_tables), brute_force_clusters(rows, 4, 85)
    )


@pytest.mark.parametrize("percent", [30, 80, 85, 99])
def test_compatible_set_sizes_share_a_band_with_enough_units(percent):
    sizes = np.arange(300)
    units = defaultdict(dict)
    for size, band, segments, required_units in zip(
        *SegmentScheme(4, percent / 100).place(sizes)
    ):
        assert required_units <= segments
        units[size][band] = required_units
    for small, large in itertools.combinations_with_replacement(range(1, 300), 2):
        min_overlap = -(-percent * (small + large) // (100 + percent))
        max_distance = small + large - 2 * min_overlap
        if min_overlap <= small and max_distance:
            bands = units[small].keys() & units[large].keys()
            assert any(
                min(units[small][band], units[large][band]) > max_distance
                for band in bands
            )


def test_handles_edge_case_texts_and_pair_exactly_at_threshold(spark):
    rng = random.Random(0)
    exact = random_words(rng, 23)
    short = random_words(rng, 22)
    long = random_words(rng, 150_000)
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One",
        "oNE\x0b",
        "a b",
        "a\u00a0b",
        "É",
        "é",
        "x " * 50,
    ]
    texts += map(" ".join, [exact, exact[:-3], short, short[:-3]])
    texts += map(" ".join, [long, long[9000:], long[:-40_000]])
    rows = list(enumerate([*texts, "x x x x", "x x x"]))
    components_df = jaccard_components(
        with_conflicting_columns(make_documents(spark, rows)), 4, 0.85
    )
    assert_rows(components_df, brute_force_clusters(rows, 4, 85))


def test_connects_large_cluster_without_verifying_all_pairs(spark, monkeypatch):
    rng = random.Random(0)
    base_words = random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base_words, 2)))
        for doc_id in range(2000)
    ]
    pair_counts, original_verify = [], jaccard._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    components_df = jaccard_components(make_documents(spark, rows))
    assert_rows(components_df.groupBy("component_id").count(), [(0, 2000)])
    assert sum(pair_counts) < 5 * len(rows)


def test_deduplication_keeps_one_row_per_cluster(spark_at_scale):
    rng = random.Random(0)
    a, b, c, d = (" ".join(random_words(rng, 50)) for _ in range(4))
    expected = [(1, a), (3, b), (None, c), (2, d), (7, None), (8, ""), (9, "")]
    duplicates = [(2, f"{a} more"), (None, a), (3, b), (None, c)]
    docs_df = with_conflicting_columns(
        make_documents(spark_at_scale, expected + duplicates)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(jaccard_components(make_documents(spark, [])), [])
