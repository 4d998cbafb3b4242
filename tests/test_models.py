"""Test models against dense reference solutions, on holdout dates, and for data leakage."""

import json
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from reachbook.models import agents, forecasts, propensity
from reachbook.operators.calls import classify_calls, read_calls, read_queue_and_calls
from tests.compare import assert_rows, query, collect_sorted_rows

CUTOFF_SQL = "(SELECT max(business_date) - 13 FROM export_batches)"
HOLDOUT_QUERIES = {
    "promise_propensity": f"""
        SELECT src_pos, is_promise
        FROM calls WHERE account IS NOT NULL AND call_date >= {CUTOFF_SQL}""",
    "contact_propensity": f"""
        SELECT acct_num, queue_date,
               EXISTS (FROM calls WHERE account = acct_num AND call_date = queue_date)
        FROM states WHERE queue_date >= {CUTOFF_SQL}""",
}
MIDDLE_DATE = date(2024, 1, 3)


@pytest.mark.parametrize(
    "name, least_area", [("promise_propensity", 0.64), ("contact_propensity", 0.68)]
)
def test_holdout_auc_and_calibration(spark, sample_dir, tmp_path, name, least_area):
    scored_df = getattr(propensity, f"run_{name}")(spark, sample_dir, str(tmp_path))
    assert_rows(scored_df.drop("score"), query(HOLDOUT_QUERIES[name], sample_dir))
    *_, label, score = (
        pd.Series(column) for column in zip(*collect_sorted_rows(scored_df))
    )
    auc = (score.rank()[label].mean() - (label.sum() + 1) / 2) / (~label).sum()
    assert auc >= least_area and abs(score.mean() - label.mean()) <= 0.05
    (metrics_path,) = tmp_path.glob("quality/*.json")
    assert json.loads(metrics_path.read_text())["area_under_roc"] == pytest.approx(
        auc, abs=0.002
    )


def test_promise_scores_are_reproducible_and_ignore_holdout_labels(
    spark, awkward_dir, tmp_path
):
    queue, calls = read_queue_and_calls(spark, awkward_dir)
    flipped_df = calls.withColumn(
        "is_promise", col("is_promise") != (col("call_date") >= MIDDLE_DATE)
    )
    baseline_result, flipped_result = (
        propensity.promise_propensity(
            queue, df, lit(MIDDLE_DATE), str(tmp_path / subdir)
        )
        for df, subdir in ((calls, "one"), (flipped_df.repartition(3), "other"))
    )
    scores = collect_sorted_rows(baseline_result, "src_pos", "score")
    assert scores == collect_sorted_rows(flipped_result, "src_pos", "score")
    assert all(0 < score < 1 for _, score in scores)

    features_df = propensity.build_promise_features(queue, calls, lit(MIDDLE_DATE))
    holdout_df = features_df.where(col("call_date") >= MIDDLE_DATE)
    rescored_df = propensity.score(
        PipelineModel.load(str(tmp_path / "one/model")), holdout_df
    )
    assert collect_sorted_rows(rescored_df, "src_pos", "score") == scores


def test_scoring_works_after_agent_adjusted_rate_in_same_session(spark, empty_dir):
    session = spark.newSession()
    agents.run_agent_adjusted_promise_rate(session, empty_dir).collect()
    train_df = session.range(8).selectExpr(
        "string(id % 2) AS parity", "id % 2 = 0 AS even"
    )
    scored_df = propensity.score(propensity.fit(train_df, ["parity"], "even"), train_df)
    assert [row.score > 0.5 for row in scored_df.collect()] == [True, False] * 4


def test_features_do_not_leak_future_data(spark, awkward_dir):
    queue, calls = read_queue_and_calls(spark, awkward_dir)
    queued_by_cutoff = col("queue_date") <= MIDDLE_DATE
    called_by_cutoff = col("call_date") <= MIDDLE_DATE
    queue_history = queue.where(queued_by_cutoff)
    assert_rows(
        propensity.build_promise_features(queue, calls, lit(MIDDLE_DATE)).where(
            called_by_cutoff
        ),
        propensity.build_promise_features(queue_history, calls, lit(MIDDLE_DATE)).where(
            called_by_cutoff
        ),
    )
    call_history = calls.where(col("call_date") < MIDDLE_DATE)
    assert_rows(
        propensity.build_contact_features(queue, calls)
        .where(queued_by_cutoff)
        .drop("was_reached"),
        propensity.build_contact_features(queue_history, call_history).drop(
            "was_reached"
        ),
    )


def test_call_volume_forecast_holdout_error_is_within_tolerance(spark, sample_dir):
    call_rows = query("SELECT team, call_date FROM unique_calls", sample_dir)
    volumes = Counter(call_rows)
    rows = collect_sorted_rows(forecasts.run_call_volume_forecast(spark, sample_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 42
    assert all(
        actual == volumes[team, day] and forecast >= 0
        for team, day, actual, forecast in rows
    )
    assert sum(abs(row[2] - row[3]) for row in rows) <= 0.2 * sum(
        row[2] for row in rows
    )


def test_call_volume_forecast_does_not_leak_future_data(spark, awkward_dir):
    calls = read_calls(spark, awkward_dir)
    cutoff = lit(MIDDLE_DATE)
    expected = forecasts.call_volume_forecast(
        calls.where(col("call_date") < cutoff), cutoff
    )
    assert_rows(
        forecasts.call_volume_forecast(calls, cutoff).drop("actual"),
        expected.drop("actual"),
    )


def test_call_volume_forecast_is_robust_to_holiday_in_short_history(frame):
    monday_volumes = {
        datetime(2024, 1, 1, 9): 4,
        datetime(2024, 1, 8, 9): 0,
        datetime(2024, 1, 15, 9): 5,
    }
    calls = [
        (0, 1, str(n), day, "GC", "T", "")
        for day in monday_volumes
        for n in range(monday_volumes[day])
    ]
    cutoff = date(2024, 1, 20)
    result = forecasts.call_volume_forecast(
        classify_calls(frame("call_log", calls * 2)), lit(cutoff)
    )
    expected = [("GC", cutoff + timedelta(days), 0, 4.0) for days in (2, 9)]
    assert_rows(result.where("forecast > 0"), expected)


def reference_exit_forecast(data_dir, max_horizon):
    state_rows = query("SELECT acct_num, queue_date, bucket FROM states", data_dir)
    states = {(account, day): bucket for account, day, bucket in state_rows}
    days = sorted({day for _, day in states})
    next_day = dict(zip(days, days[1:]))
    transitions = {bucket: [] for bucket in states.values()}
    for (account, day), bucket in states.items():
        if day in next_day:
            transitions[bucket].append(states.get((account, next_day[day])))
    exit_probs, rows = dict.fromkeys(transitions, 0.0), []
    for horizon in range(1, max_horizon + 1):
        exit_probs = {
            bucket: sum(exit_probs.get(state, 1.0) for state in next_states)
            / max(len(next_states), 1)
            for bucket, next_states in transitions.items()
        }
        rows += [
            (bucket, horizon, len(transitions[bucket]), exit_probs[bucket])
            for bucket in transitions
        ]
    return rows


def test_exit_forecast(spark, data_dir):
    result = forecasts.run_bucket_exit_forecast(spark, data_dir)
    assert_rows(result, reference_exit_forecast(data_dir, 60))


def test_bucket_without_transitions_has_zero_exit_probability(frame):
    states = [("old", "a", 1), ("old", "b", 1), ("new", "a", 2)]
    rows = [
        (n, 1, *state[:2], 0, date(2024, 1, state[2]), None)
        for n, state in enumerate(states)
    ]
    result = forecasts.bucket_exit_forecast(frame("queue_entries", rows), 2)
    assert_rows(result.where("horizon = 2"), [("new", 2, 0, 0.0), ("old", 2, 2, 0.5)])


def test_adjusted_rates_match_dense_ridge_regression(spark, data_dir):
    samples = query(
        "SELECT person, bucket, is_promise FROM pairs WHERE person IS NOT NULL",
        data_dir,
    )
    names, buckets = (sorted({sample[field] for sample in samples}) for field in (0, 1))
    one_hot_rows = [
        [a == n for n in names] + [b == k for k in buckets] for a, b, _ in samples
    ]
    design = np.array(one_hot_rows, float)
    outcome = np.array([sample[2] for sample in samples], float)
    regularized_gram = design.T @ design + 10 * np.eye(design.shape[1])
    effects = np.linalg.solve(regularized_gram, design.T @ (outcome - outcome.mean()))
    expected = [
        (
            name,
            int(mask.sum()),
            float(mask @ outcome / mask.sum()),
            float(outcome.mean() + effect),
        )
        for name, mask, effect in zip(names, design.T, effects)
    ]
    assert_rows(agents.run_agent_adjusted_promise_rate(spark, data_dir), expected)


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    result = agents.run_agent_segments(spark, sample_dir)
    shares_sql = "avg((direction = 'OB')::INT), avg(is_promise::INT)"
    sql = f"SELECT agent, count(*) n, {shares_sql} FROM calls WHERE agent > '' GROUP BY 1 HAVING n > 19"
    assert_rows(result.drop("segment"), query(sql, sample_dir))
    points = result.toPandas().set_index("segment")[["outbound_share", "promise_share"]]
    within_cluster_sse = (
        ((points - points.groupby("segment").transform("mean")) ** 2).to_numpy().sum()
    )
    assert set(points.index) == {0, 1, 2}
    assert within_cluster_sse <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()


@pytest.mark.parametrize(
    "outbound, segments",
    [
        ([5, 5], [0, 0]),
        ([0, 0, 0, 1, 2], [0, 0, 0, 1, 2]),
        ([0, 1, 9, 10, 20, 20], [0, 0, 1, 1, 2, 2]),
    ],
)
def test_segments_with_few_agents(frame, outbound, segments):
    calls = [
        (str(agent), "OB" if n < count else "IB", False)
        for agent, count in enumerate(outbound)
        for n in range(20)
    ]
    excluded_calls = [("rare", "OB", True)] * 19 + [
        ("", "OB", True),
        (None, "OB", True),
    ] * 30
    schema = "agent string, direction string, is_promise boolean"
    result = agents.agent_segments(frame(schema, calls + excluded_calls))
    assert [
        segment for _, segment in collect_sorted_rows(result, "agent", "segment")
    ] == segments
