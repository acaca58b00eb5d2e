"""Tests for license scanning, using notices embedded in synthetic documents."""

import random

import pytest

from tallywire.llm.license_templates import LicenseTemplate, standard_templates
from tallywire.llm.licenses import LicenseIndex, scan_licenses
from tests.comparison import assert_rows
from tests.llm.corpus import make_documents, random_words, with_conflicting_columns


def test_lsh_bands_satisfy_miss_probability_for_every_template():
    index = LicenseIndex(
        standard_templates(), 0.8, rows_per_band=2, miss_probability=1e-4
    )
    for pattern in index.patterns:
        assert (1 - pattern.least_similarity**2) ** index.bands[pattern.level] <= 1e-4


def test_detects_every_template_at_any_offset_without_matching_similar_licenses(spark):
    rng, rows, expected = random.Random(0), [], []
    for template in standard_templates() * 8:
        prefix = random_words(rng, rng.randrange(300))
        text = " ".join(
            [*prefix, template.text.upper(), *random_words(rng, rng.randrange(3) * 40)]
        )
        expected.append(
            (len(rows), template.license, template.form, 1.0, len(prefix) + 1)
        )
        rows.append((len(rows), text))
    assert_rows(scan_licenses(make_documents(spark, rows)).drop("last_word"), expected)


def test_edited_passage_detection_matches_brute_force_sliding_window(spark):
    def get_bigrams(words):
        return list(zip(words, words[1:]))

    rng = random.Random(1)
    template_words = random_words(rng, 41)
    rows = []
    expected = []
    for doc_id in range(300):
        passage = list(template_words)
        for _ in range(rng.randrange(9)):
            pos = rng.randrange(len(passage))
            passage[pos : pos + 1] = random_words(rng, rng.randrange(6))
        words = random_words(rng, rng.randrange(150)) + passage + random_words(rng, 20)
        windows = (get_bigrams(words[pos : pos + 51]) for pos in range(len(words)))
        max_overlap = max(
            len(set(window) & set(get_bigrams(template_words))) for window in windows
        )
        rows.append((doc_id, " ".join(words)))
        expected += [(doc_id, max_overlap / 40)] * (max_overlap >= 32)
    assert 100 < len(expected) < 250
    matches_df = scan_licenses(
        make_documents(spark, rows),
        [LicenseTemplate("X", "x", " ".join(template_words))],
    )
    assert_rows(matches_df.select("doc_id", "containment"), expected)


def test_handles_edge_case_rows(spark):
    long_text = " ".join(random_words(random.Random(0), 100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "rights"),
        (4, "Licensed under the Apache License 1.1"),
    ]
    rows += [(None, "“All rights\nreserved”")] * 2
    rows += [(5, f"All rights reserved. {long_text} Released under the MIT License.")]
    matches_df = scan_licenses(with_conflicting_columns(make_documents(spark, rows)))
    reserved = "LicenseRef-All-Rights-Reserved"
    expected = [(None, reserved), (None, reserved), (5, reserved), (5, "MIT")]
    assert_rows(matches_df.select("doc_id", "license"), expected)
    assert_rows(scan_licenses(make_documents(spark, [(1, None)])), [])
    assert_rows(scan_licenses(make_documents(spark, [])), [])


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="shorter than a shingle"):
        scan_licenses(make_documents(spark, []), [LicenseTemplate("X", "x", "free")])
