"""Tests for each stage of the corpus pipeline."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallywire.llm import frames
from tallywire.llm.frames import materialise
from tallywire.llm.queries import read_corpus_table
from tallywire.storage.scratch import CHECKPOINT_SETTING
from tests.comparison import assert_rows
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_decontamination import brute_force_contamination as leaks
from tests.llm.test_jaccard import brute_force_clusters as groups


def run_stages(spark, docs_df, data_dir):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs_df.dtypes
        results.append(materialise(stage(spark, results[-1], data_dir)))
    return results


def test_each_stage_processes_previous_stage_output(spark, medium_tables):
    stage_dfs = run_stages(
        spark, read_corpus_table(spark, medium_tables, "documents"), medium_tables
    )
    raw, filtered, stripped, deduplicated, decontaminated, sampled = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs
    )
    labels = read_corpus_table(spark, medium_tables, "labels").collect()
    assert filtered.items() < raw.items()
    assert sum((row.doc_id in filtered) != row.quality for row in labels) < 0.02 * len(
        labels
    )

    assert stripped.keys() == filtered.keys() and stripped != filtered
    assert stage_dfs[2].filter(F.length("text") != F.col("n_chars")).isEmpty()
    assert deduplicated == {
        min_id: stripped[min_id] for _, _, min_id in groups(stripped.items(), 5, 80)
    }

    benchmark = read_corpus_table(spark, medium_tables, "benchmark").collect()
    contaminated_ids = {row[0] for row in leaks(deduplicated.items(), benchmark, 80)}
    assert (
        contaminated_ids
        and decontaminated.keys() == deduplicated.keys() - contaminated_ids
    )
    assert (
        sampled.items() < decontaminated.items()
        and 0.4 < len(sampled) / len(decontaminated) < 0.6
    )
    assert_rows(corpus_pipeline.run(spark, medium_tables), stage_dfs[-1].collect())


def test_checkpoint_directory_retains_only_stage_outputs(spark, small_tables, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    mixture_df = corpus_pipeline.run(session, small_tables)
    assert len(list(tmp_path.iterdir())) == len(corpus_pipeline.STAGES)
    assert not mixture_df.isEmpty()


@pytest.mark.parametrize("is_empty", [False, True])
def test_all_stages_handle_nulls_duplicates_and_empty_input(
    spark, small_tables, is_empty
):
    base_df = read_corpus_table(spark, small_tables, "documents")
    docs_df = base_df.union(base_df)
    for column in base_df.columns:
        docs_df = docs_df.union(
            base_df.filter("doc_id < 9").withColumn(column, F.lit(None))
        )
    docs_df = with_conflicting_columns(docs_df.filter(F.lit(not is_empty)))
    result_df = run_stages(spark, docs_df, small_tables)[-1]
    assert result_df.isEmpty() == is_empty
    assert result_df.count() == result_df.select("text").distinct().count()


@pytest.mark.parametrize(
    "name", ["line_dedup", "benchmark_decontamination", "source_mixing"]
)
def test_stage_plans_have_no_python_udfs_or_cross_joins(
    spark, small_tables, monkeypatch, capsys, name
):
    def explain_and_materialize(df, materialize=frames.materialize):
        df.explain()
        return materialize(df)

    monkeypatch.setattr(frames, "materialize", explain_and_materialize)
    docs_df = read_corpus_table(spark, small_tables, "documents")
    materialise(dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_tables))
    plans = capsys.readouterr().out
    assert not any(
        keyword in plans
        for keyword in ("Python", "Arrow", "RDD", "Cartesian", "NestedLoop")
    )
