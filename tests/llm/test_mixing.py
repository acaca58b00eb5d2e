"""Tests for raking to target marginals and sampling the training mixture."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallywire.llm import mixing
from tallywire.llm.mixing import Marginal, calibrate_mixture, mixture_report
from tallywire.llm.queries import training_mixture
from tests.builders import make_df
from tests.comparison import assert_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "doc_id bigint, source string, lang string, topic int, n int"


@pytest.fixture(scope="module")
def rows():
    rng, records = random.Random(0), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "fr"], [3 if source == "web" else 1, 1])[0]
        records.append(
            (
                doc_id,
                source,
                lang,
                rng.randrange(2 + (lang == "en")),
                rng.randint(1, 200),
            )
        )
    return records


def marginals():
    return {
        "source": Marginal(F.col("source"), exponent=0.5),
        "lang": Marginal(F.col("lang"), shares={"en": 3, "fr": 2, "absent": 5}),
        "topic": Marginal(F.col("topic"), exponent=0),
    }


def expected_targets(rows, share):
    tokens_by_source = Counter()
    token_budget = share * sum(row[4] for row in rows)
    for row in rows:
        tokens_by_source[row[1]] += row[4]
    weights = {
        ("source", name): tokens**0.5 for name, tokens in tokens_by_source.items()
    }
    target_shares = {
        key: weight / sum(weights.values()) for key, weight in weights.items()
    }
    target_shares |= {("lang", "en"): 0.6, ("lang", "fr"): 0.4} | {
        ("topic", t): 1 / 3 for t in "012"
    }
    return {key: token_budget * fraction for key, fraction in target_shares.items()}


@pytest.mark.parametrize("share", [0.25, 0.45])
def test_meets_all_marginals_even_with_fully_sampled_cells(spark, rows, share):
    mixture_df = calibrate_mixture(
        make_df(spark, SCHEMA, rows), marginals(), F.col("n"), share
    )
    report = mixture_report(mixture_df, *marginals()).collect()
    assert {row[:2]: row.expected for row in report} == pytest.approx(
        expected_targets(rows, share), 1e-3
    )
    assert {row[:2]: row.selected for row in report} == pytest.approx(
        expected_targets(rows, share), 0.12
    )
    assert (mixture_df.agg(F.max("probability")).first()[0] == 1) == (share > 0.4)


def test_distributed_raking_matches_single_task_raking(
    spark, spark_at_scale, rows, monkeypatch
):
    def build_mixture(session):
        docs_df = make_df(session, SCHEMA, rows).repartition(3)
        return calibrate_mixture(docs_df, marginals(), F.col("n"), max_sweeps=2)

    single_task_rows = build_mixture(spark).collect()
    monkeypatch.setattr(mixing, "_CELLS_IN_ONE_TASK", 0)
    assert_rows(build_mixture(spark_at_scale), single_task_rows)


def test_fully_samples_undersized_level_and_excludes_unlisted_level(spark):
    rows = [(1, "rare", "", 0, 10), (2, "web", "", 0, 890), (3, "spam", "", 0, 100)]
    target_marginals = {
        "source": Marginal(F.col("source"), shares={"rare": 1, "web": 1})
    }
    mixture_df = calibrate_mixture(
        make_df(spark, SCHEMA, rows), target_marginals, F.col("n")
    )
    assert_rows(
        mixture_df.select("doc_id", "probability"), [(1, 1.0), (2, 250 / 890), (3, 0.0)]
    )


def test_preserves_input_columns_for_edge_case_rows(spark_at_scale):
    schema = (
        "doc_id bigint, text string, lang string, source string, probability string"
    )
    rows = [
        (None,) * 5,
        (1, " ", "en", "a"),
        *[(2, "lengthy " * 200_000, None, "b")] * 2,
    ]
    docs_df = with_conflicting_columns(make_df(spark_at_scale, schema, rows))
    mixture_df = training_mixture(docs_df)
    assert mixture_df.columns == [*docs_df.columns, "topic", "n_tokens", "selected"]
    assert_rows(
        mixture_df.select("doc_id", "n_tokens", "probability", "cell"),
        [(None, 0, 0.0, "cell"), (1, 0, 0.0, "cell"), *[(2, 200_000, 0.5, "cell")] * 2],
    )
    assert_rows(training_mixture(docs_df.limit(0)), [])
