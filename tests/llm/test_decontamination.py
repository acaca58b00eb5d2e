"""Tests for the containment search against a brute-force comparison of all item-document pairs."""

import random
import re

import pytest

from tallywire.llm.decontamination import drop_contaminated, find_contamination
from tallywire.llm.queries import benchmark_leaks, read_corpus_table
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import make_documents, random_words, with_conflicting_columns


def items(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id bigint, text string", rows))


def brute_force_contamination(texts, benchmark, percent):
    def tokenize(text):
        return re.findall(r"[^\W_]+", text.lower())

    def make_shingles(text, width):
        return set(zip(*(tokenize(text)[offset:] for offset in range(width))))

    benchmark_items = [
        (item_id, text, min(5, len(tokenize(text)))) for item_id, text in benchmark
    ]
    benchmark_items = [
        (item_id, make_shingles(text, width), width)
        for item_id, text, width in benchmark_items
    ]
    for doc_id, text in texts:
        doc_shingles = {width: make_shingles(text, width) for width in range(1, 6)}
        for item_id, item_shingles, width in benchmark_items:
            if 100 * (
                overlap := len(item_shingles & doc_shingles[width])
            ) >= percent * len(item_shingles):
                yield doc_id, item_id, len(item_shingles), overlap, overlap / len(
                    item_shingles
                )


@pytest.mark.parametrize("percent", [80, 35])
def test_matches_brute_force_for_edited_items_of_varying_length(
    spark_at_scale, percent
):
    rng = random.Random(percent)
    passages = [
        random_words(rng, size)
        for size in (1, 3, 5, 6, 9, 14, 20, 21, 36, 37, 68, 150, 400)
    ]
    texts = []
    for passage in passages * 25:
        edit_rate = rng.random() * (100 - percent) / 200
        leaked = [word if rng.random() > edit_rate else "changed" for word in passage]
        texts.append(
            " ".join(
                [*random_words(rng, rng.randrange(200)), ",\n".join(leaked).upper()]
            )
        )
    texts = list(enumerate(texts))
    benchmark = list(enumerate(map(" ".join, passages)))
    expected = list(brute_force_contamination(texts, benchmark, percent))
    assert 100 < len(expected) < 300
    input_dfs = make_documents(spark_at_scale, texts), items(spark_at_scale, benchmark)
    assert_rows(find_contamination(*input_dfs, threshold=percent / 100), expected)


def test_query_finds_all_benchmark_leaks(spark, medium_tables):
    texts = (
        read_corpus_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )
    benchmark = read_corpus_table(spark, medium_tables, "benchmark").collect()
    expected = list(brute_force_contamination(texts, benchmark, 80))
    assert expected
    assert_rows(benchmark_leaks(spark, medium_tables), expected)


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    item = " ".join(random_words(rng, 12))
    long_text = " ".join(random_words(rng, 200_000))
    clean_rows = [
        (None, "clean"),
        (1, "same id, other text"),
        (2, None),
        (3, ""),
        (3, ""),
    ]
    documents = make_documents(
        spark,
        [*clean_rows, (None, item), (1, item), (1, item), (4, f"{long_text} {item}")],
    )
    documents = with_conflicting_columns(documents)
    benchmark = items(spark, [(7, item), (7, item), (8, None), (None, "?!")])
    matches = find_contamination(documents, benchmark)
    assert_rows(matches, [(doc_id, 7, 8, 8, 1.0) for doc_id in (None, 1, 4)])
    decontaminated = drop_contaminated(documents, benchmark)
    assert decontaminated.dtypes == documents.dtypes
    assert_rows(decontaminated.select("doc_id", "text"), clean_rows)
    assert_rows(find_contamination(documents, benchmark.limit(0)), [])
    assert_rows(find_contamination(documents.limit(0), benchmark), [])
