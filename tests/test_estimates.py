"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywire.catalog import QUERIES
from tallywire.functions.clock import DAY, HOUR
from tallywire.plans.assurance.attribution import predict_pay_types
from tallywire.plans.revenue.forecast import forecast_revenue
from tallywire.plans.subscribers.activity import (
    estimate_active_senders,
    write_daily_sketches,
)
from tallywire.plans.subscribers.churn import score_churn
from tallywire.plans.subscribers.fraud import compute_fraud_signals, score_fraud
from tallywire.plans.subscribers.segments import segment_senders
from tallywire.sources.tables import read_table
from tests import brute_force
from tests.builders import at, make_df, make_record
from tests.comparison import assert_rows, select

CUTOFF = datetime(2024, 3, 11)


@pytest.fixture
def records(spark, medium_tables):
    return read_table(spark, medium_tables, "sms_records")


@pytest.fixture
def records_before_cutoff(records):
    return records.filter(F.col("record_date") < f"{CUTOFF:%Y/%m/%d}").repartition(3)


def test_active_sender_counts_are_exact_within_sketch_capacity(spark, awkward_tables):
    query = "SELECT event_day, sender FROM timed_charges WHERE sender NOT NULL"
    events = select(awkward_tables, query)

    def count_senders(end_date, window_days):
        return len(
            {
                sender
                for day, sender in events
                if 0 <= (end_date - day).days < window_days
            }
        )

    assert_rows(
        QUERIES["approx_active_senders"](spark, awkward_tables),
        {
            (day, count_senders(day, 1), count_senders(day, 7), count_senders(day, 28))
            for day, _ in set(events)
        },
    )


def test_high_cardinality_sketches_are_accurate_compact_and_ignore_duplicates(
    spark, tmp_path
):
    df = spark.range(200_000).selectExpr(
        "concat('2024/03/0', 1 + id % 2, ' 00:00:00') AS record_date",
        "string(id) AS callingpartyimsi_494",
        "'' AS calledpartyimsi_495",
        "0d AS debit_amount_42",
    )
    sketches_df = write_daily_sketches(df, str(tmp_path / "once"))
    estimates = sorted(estimate_active_senders(sketches_df).collect())
    assert estimates[1][1:] == pytest.approx((100_000, 200_000, 200_000), rel=0.03)
    assert all(len(row.sketch) < 140_000 for row in sketches_df.collect())
    duplicate_sketches_df = write_daily_sketches(
        df.union(df).repartition(3), str(tmp_path / "twice")
    )
    assert_rows(estimate_active_senders(duplicate_sketches_df), estimates)


SPEND_SQL = """
    SELECT paytype_515, coalesce(sum(amount), 0)::DOUBLE FROM timed_charges
    WHERE sender NOT NULL GROUP BY paytype_515, sender, event_day
"""
RESPONSE_TIMES_SQL = """
    SELECT cache_status, response_time_ms FROM decoded_messages
    WHERE cache_status NOT NULL AND response_time_ms NOT NULL
"""


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
@pytest.mark.parametrize(
    ("name", "values", "percents", "error"),
    [
        ("approx_spend_quantiles", SPEND_SQL, (25, 50, 75, 90, 99), 0.5),
        ("approx_latency_quantiles", RESPONSE_TIMES_SQL, (50, 90, 95, 99), 0.2),
    ],
    ids=["spend", "latency"],
)
def test_percentiles_are_within_rank_error_bounds(
    spark, request, tables, name, values, percents, error
):
    data_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for key, value in select(data_dir, values):
        groups[key].append(value)
    rows = QUERIES[name](spark, data_dir).collect()
    assert Counter(row[:2] for row in rows) == {
        (key, p): 1 for key in groups for p in percents
    }
    for key, percent, size, estimate in rows:
        exact = np.array(groups[key])
        is_equal = np.isclose(exact, estimate, rtol=1e-9, atol=0)
        assert size == len(exact) and is_equal.any()
        assert ((exact < estimate) | is_equal).sum() >= size * (
            percent - error
        ) / 100 - 1
        assert ((exact < estimate) & ~is_equal).sum() <= size * (
            percent + error
        ) / 100 + 1


def test_hot_keys_have_at_least_one_percent_of_requests(spark, medium_tables):
    requests = select(medium_tables, "SELECT city_name FROM lookup_requests")
    key_counts = Counter(f"city:{name.lower()}" for (name,) in requests)
    hot_keys = [
        (key, count)
        for key, count in key_counts.items()
        if count * 100 >= key_counts.total()
    ]
    assert_rows(QUERIES["approx_hot_keys"](spark, medium_tables), hot_keys)


def test_audit_sample_covers_every_stratum(spark, awkward_tables):
    columns = "event_day, paytype_515, cdr_id_1, cdr_sub_id_2, record_date"
    population = Counter(select(awkward_tables, f"SELECT {columns} FROM timed_charges"))
    stratum_sizes = Counter(row[:2] for row in population.elements())
    sample = QUERIES["audit_sample"](spark, awkward_tables).collect()
    assert Counter(row[:2] + row[3:6] for row in sample) <= population
    assert Counter((*row[:3], row.weight) for row in sample) == {
        (*stratum, i + 1, size / min(size, 20)): 1
        for stratum, size in stratum_sizes.items()
        for i in range(min(size, 20))
    }


def test_forecast_beats_seasonal_naive_baseline(
    records, records_before_cutoff, medium_tables
):
    actual = dict(
        select(medium_tables, "SELECT hour_start, amount::DOUBLE FROM hourly_revenue")
    )
    forecasts = forecast_revenue(records, CUTOFF).collect()
    assert sorted(row[0] for row in forecasts) == [
        CUTOFF + timedelta(hours=n) for n in range(168)
    ]
    assert [row.actual for row in forecasts] == pytest.approx(
        [actual[row[0]] for row in forecasts]
    )

    forecast_error = sum(abs(row.forecast - row.actual) for row in forecasts)
    naive_error = sum(
        abs(actual[row[0] - timedelta(weeks=1)] - row.actual) for row in forecasts
    )
    assert forecast_error < 0.8 * naive_error
    no_lookahead_df = forecast_revenue(records_before_cutoff, CUTOFF)
    assert_rows(no_lookahead_df.drop("actual"), [row[:2] for row in forecasts])


def test_pay_type_classifier_beats_majority_class_baseline(records):
    labeled = (
        predict_pay_types(records, CUTOFF).filter("paytype_515 IS NOT NULL").collect()
    )
    model_errors = sum(row.paytype_515 != row.predicted_paytype for row in labeled)
    baseline_errors = len(labeled) - max(
        Counter(row.paytype_515 for row in labeled).values()
    )
    assert len(labeled) > 1000 and model_errors < baseline_errors / 10


def test_all_non_training_records_get_a_label_seen_in_training(
    spark_at_scale, awkward_tables
):
    is_training = f"event_time < TIMESTAMP '{CUTOFF}' AND paytype_515 NOT NULL"
    base_query = (
        "SELECT cdr_id_1, cdr_sub_id_2, record_date, paytype_515 FROM timed_charges"
    )
    labels = select(
        awkward_tables, f"SELECT paytype_515 FROM timed_charges WHERE {is_training}"
    )
    predictions_df = QUERIES["pay_type_classifier"](spark_at_scale, awkward_tables)
    is_known_label = F.col("predicted_paytype").isin(
        [label for (label,) in set(labels)]
    )
    assert_rows(
        predictions_df.withColumn("predicted_paytype", is_known_label),
        [
            (*row, True)
            for row in select(awkward_tables, f"{base_query} WHERE NOT ({is_training})")
        ],
    )


def test_price_takes_precedence_over_sender_pay_type_history(spark):
    train_records = [
        make_record(0, 10.0, paytype_515=1),
        make_record(0, 20.0, sender="bob", paytype_515=2),
    ]
    train_records += [make_record(0, 10.0, sender="eve", paytype_515=3)] * 2
    cases = [
        ("ann", 10.0, 1),
        ("ann", 20.0, 2),
        ("ann", 5.0, 1),
        ("new", 20.0, 2),
        (None, None, 3),
    ]
    holdout_records = [
        make_record(DAY, debit, sender=sender, paytype_515=9, cdr_id_1=str(i))
        for i, (sender, debit, _) in enumerate(cases)
    ]
    predictions_df = predict_pay_types(
        make_df(spark, "sms_records", train_records + holdout_records), at(DAY)
    )
    assert_rows(
        predictions_df.select("cdr_id_1", "predicted_paytype"),
        [(str(i), label) for i, (*_, label) in enumerate(cases)],
    )


SENDER_PROFILES_SQL = """
    SELECT sender, count(*), count(DISTINCT recipient),
           coalesce(sum(amount) FILTER (amount > 0), 0)::DOUBLE,
           count(*) FILTER (hour(event_time) < 6) / count(*),
           count(*) FILTER (roamstate_519 IN ('1', '2')) / count(*)
    FROM timed_charges WHERE sender NOT NULL GROUP BY sender
"""


def test_segments_are_compact_and_deterministic(records, medium_tables):
    segmented_df = segment_senders(records)
    assert_rows(
        segmented_df.drop("segment"), select(medium_tables, SENDER_PROFILES_SQL)
    )
    rows = segmented_df.collect()
    features = np.array([[*np.log1p(row[1:4]), *row[4:6]] for row in rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(6))

    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_segments == segments).mean() > 0.98
    assert ((features - centroids[segments]) ** 2).sum() < 0.35 * (features**2).sum()
    assert_rows(segment_senders(records.repartition(5)), rows)


def test_senders_with_identical_features_share_one_segment(spark):
    df = make_df(
        spark, "sms_records", [make_record(0, sender=name) for name in ("ann", "eve")]
    )
    assert_rows(
        segment_senders(df).select("sender", "segment"), [("ann", 0), ("eve", 0)]
    )


def test_churn_scores_rank_well_and_are_calibrated_without_leakage(
    records, records_before_cutoff
):
    rows = score_churn(records, CUTOFF.date()).collect()
    labels = [row.fell_silent for row in rows]
    probabilities = [row.churn_probability for row in rows]
    recency_auc = brute_force.area_under_roc(
        [CUTOFF - row.last_seen for row in rows], labels
    )
    assert brute_force.area_under_roc(probabilities, labels) > recency_auc - 0.01
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.06)

    no_lookahead_df = score_churn(records_before_cutoff, CUTOFF.date())
    assert_rows(
        no_lookahead_df.drop("fell_silent"), [(*row[:2], row[3]) for row in rows]
    )


def test_churn_uses_two_week_lookback_and_one_week_horizon(spark):
    times = {
        "gone": [-14 * DAY - 1],
        "quiet": [-14 * DAY, 7 * DAY],
        "back": [-1, 7 * DAY - 1],
    }
    records = [
        make_record(offset, sender=name)
        for name, offsets in times.items()
        for offset in offsets
    ]
    scored_df = score_churn(
        make_df(spark, "sms_records", [*records, make_record(0)]), date(2024, 3, 1)
    )
    assert_rows(
        scored_df.filter(F.col("churn_probability").between(0, 1)).drop(
            "churn_probability"
        ),
        [("quiet", at(-14 * DAY), True), ("back", at(-1), False)],
    )


FRAUD_SIGNALS_SQL = """
    WITH sent AS (
        SELECT *, upper(trim(eventsource_cate_17)) IS DISTINCT FROM 'GATEWAY' AS by_handset,
               count(event_time) OVER (PARTITION BY sender, date_trunc('hour', event_time)) AS rate,
               EXISTS (FROM charges b WHERE b.sender = a.recipient AND b.recipient = a.sender)
                   AS is_answered
        FROM charges a WHERE sender NOT NULL
    )
    SELECT sender, count(*), max(rate), count(DISTINCT recipient) FILTER (NOT is_answered),
           count(*) FILTER (by_handset),
           count(DISTINCT recipient) FILTER (by_handset AND recipient <> sender),
           count(*) FILTER (usage_service_type_19 = '25'),
           coalesce(sum(amount) FILTER (usage_service_type_19 = '25' AND amount > 0), 0)::DOUBLE
    FROM sent GROUP BY sender
"""


def test_fraud_signals_match_reference_sql(spark, awkward_tables):
    signals_df = compute_fraud_signals(read_table(spark, awkward_tables, "sms_records"))
    assert_rows(signals_df, select(awkward_tables, FRAUD_SIGNALS_SQL))


def test_detects_each_fraud_type_without_flagging_normal_senders(spark):
    normal_records = [
        make_record(hour * HOUR, sender=f"user{n}", recipient=f"user{n ^ 1}")
        for n in range(200)
        for hour in range(2 + n % 7)
    ]
    spam_fields = {"sender": "flood", "eventsource_cate_17": " gateway"}
    premium_fields = {
        "sender": "premium",
        "recipient": None,
        "usage_service_type_19": "25",
    }
    fraud_records = [
        make_record(n, recipient=f"user{n}", **spam_fields) for n in range(200)
    ]
    fraud_records += [
        make_record(n * HOUR, sender="box", recipient=f"user{n}") for n in range(200)
    ]
    fraud_records += [
        make_record(n * HOUR, 900_000.0, **premium_fields) for n in range(9)
    ]
    scored_df = score_fraud(
        make_df(spark, "sms_records", normal_records + fraud_records)
    )
    assert scored_df.count() == 203
    assert_rows(
        scored_df.select("sender", "suspected").dropna(),
        [("flood", "spam"), ("box", "gateway_abuse"), ("premium", "premium_fraud")],
    )


CONTACTS_SQL = """
    SELECT least(sender, recipient), greatest(sender, recipient), count(*) FROM charges
    WHERE sender <> recipient GROUP BY ALL HAVING count(DISTINCT sender) = 2
"""


@pytest.mark.parametrize("tables", ["awkward_tables", "medium_tables"])
def test_community_modularity_matches_or_exceeds_baselines(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = select(data_dir, CONTACTS_SQL)
    communities = dict(QUERIES["contact_communities"](spark, data_dir).collect())
    assert communities.keys() == {vertex for edge in edges for vertex in edge[:2]}
    assert all(
        communities[label] == label <= member for member, label in communities.items()
    )

    adjacency = defaultdict(list)
    for a, b, weight in edges:
        adjacency[a].append((-weight, b))
        adjacency[b].append((-weight, a))
    for baseline_edges in (
        edges,
        [(vertex, min(neighbors)[1]) for vertex, neighbors in adjacency.items()],
    ):
        baseline = {
            vertex: min(group)
            for vertex, group in brute_force.components(baseline_edges).items()
        }
        assert brute_force.modularity(edges, communities) >= brute_force.modularity(
            edges, baseline
        )
