"""Tests for the physical plan properties that jobs depend on at scale."""

import re

import pytest

from tallywire.catalog import QUERIES
from tallywire.plans.directory.changes import accepted_posts
from tallywire.plans.revenue.reports import (
    aggregate_by_quarter_hour,
    aggregate_with_untimed,
)
from tallywire.sources.charging_csv import read_deliveries
from tallywire.sources.tables import read_table
from tallywire.streaming.telemetry import TelemetryMonitor


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_reports_read_three_columns_parse_once_and_shuffle_once(
    spark, small_tables, plan
):
    plan_text = plan(
        aggregate_by_quarter_hour(read_table(spark, small_tables, "sms_records"))
    )
    assert (
        "ReadSchema: struct<record_date:string,paytype_515:int,debit_amount_42:double>"
        in plan_text
    )
    assert plan_text.count("replace(record_date") == 1
    assert len(re.findall(r"\(\d+\) Exchange", plan_text)) == 1


def test_monthly_statements_sort_once(spark, small_tables, plan):
    plan_text = plan(QUERIES["sender_monthly_statement"](spark, small_tables))
    assert len(re.findall(r"\(\d+\) Sort", plan_text)) == 1


def test_accepted_posts_parses_json_once(spark, small_tables, plan):
    plan_text = plan(accepted_posts(read_table(spark, small_tables, "city_posts")))
    assert plan_text.count("from_json(") == 1


def test_aggregate_with_untimed_scans_and_parses_once(spark, tmp_path, plan):
    plan_text = plan(aggregate_with_untimed(read_deliveries(spark, str(tmp_path))))
    assert (
        len(re.findall(r"\(\d+\) Scan csv", plan_text))
        == plan_text.count("regexp_extract_all(")
        == 1
    )


def test_telemetry_monitor_parses_json_once(spark, small_tables, tmp_path, plan):
    messages_df = read_table(spark, small_tables, "telemetry_messages")
    assert (
        plan(TelemetryMonitor(spark, str(tmp_path)).summarise(messages_df)).count(
            "from_json("
        )
        == 1
    )


def test_audit_sample_shuffles_only_by_stratum(spark, small_tables, plan):
    plan_text = plan(QUERIES["audit_sample"](spark, small_tables))
    shuffle_keys = re.findall(r"hashpartitioning\((.*?)\)", plan_text)
    assert shuffle_keys and not any("cdr_id_1" in key for key in shuffle_keys)


def test_hit_totals_pushes_down_filter_and_prunes_columns(spark, small_tables, plan):
    plan_text = plan(QUERIES["hit_totals"](spark, small_tables))
    assert "PushedFilters: [IsNotNull(country_code)]" in plan_text
    assert "city_name" not in plan_text


@pytest.mark.parametrize(
    "name", ["top_senders_daily", "recent_keys_top_k", "audit_sample"]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, small_tables, plan, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan(QUERIES[name](spark, small_tables))
    )


def test_city_table_is_broadcast_only_below_threshold(
    spark, spark_at_scale, small_tables, plan
):
    assert "BroadcastHashJoin" in plan(QUERIES["lookup_cities"](spark, small_tables))
    at_scale_plan = plan(QUERIES["lookup_cities"](spark_at_scale, small_tables))
    assert "Broadcast" not in at_scale_plan and "_salt" in at_scale_plan


@pytest.mark.parametrize(
    "name",
    [
        "lookup_not_found",
        "lookup_suggestions",
        "bulk_sender_bursts",
        "quarter_hour_dense_series",
    ],
)
def test_queries_use_equi_joins_and_no_python_udfs(
    spark_at_scale, small_tables, plan, name
):
    plan_text = plan(QUERIES[name](spark_at_scale, small_tables))
    assert not re.search("NestedLoopJoin|CartesianProduct|EvalPython", plan_text)
