"""Propensity models for reaching an account and for a call resulting in a promise.

Both models are logistic regressions on a few binned features. The training data can therefore be
aggregated losslessly into counts per feature combination. The optimiser iterates over this table,
whose size is bounded by the bins, instead of over the raw rows.

Each job writes the fitted ``model``, the holdout ``scores`` and their ``quality`` metrics to its
output directory. To score new rows, load the model as a ``PipelineModel`` and pass it to
:func:`score`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    lag,
    least,
    lit,
)

from reachbook.concurrency import execute_concurrently
from reachbook.models.holdout import holdout_start, evaluate_scores
from reachbook.operators.asof import asof_join, with_queue_state
from reachbook.operators.calls import (
    get_account_calls,
    aggregate_calls_by_account_day,
    read_queue_and_calls,
)
from reachbook.operators.queue import get_daily_account_states
from reachbook.operators.skew import lookup_join
from reachbook.sources.tables import read_table
from reachbook.storage.folders import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

log = logging.getLogger(__name__)

PROMISE_FEATURES = (
    "bucket",
    "overdue",
    "evening",
    "by_owner",
    "account_record",
    "agent_record",
)
CONTACT_FEATURES = (
    "bucket",
    "overdue",
    "weekday",
    "reached_last_time",
    "account_record",
)

_BUCKET_SLOTS = 251
_FEATURE_SLOTS = 2048


def _queue_features() -> list[Column]:
    """Hash the bucket into a fixed number of slots and bin days past due into 15-day intervals."""
    return [
        expr(f"string(pmod(hash(bucket), {_BUCKET_SLOTS})) AS bucket"),
        expr(
            "coalesce(string(width_bucket(delinq, 0, 150, 10)), 'unknown') AS overdue"
        ),
    ]


def _record(
    successes: Column, trials: Column, key: str, date_col: str, prior: float
) -> Column:
    """Return each key's smoothed log-odds of success over earlier days, rounded to the nearest 0.25.

    Smoothing adds ``prior`` pseudo-trials at a 25% success rate, shrinking small samples towards it.
    """
    window = (
        Window.partitionBy(key)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_successes, n_trials = (
        coalesce(F.sum(count).over(window), lit(0)) for count in (successes, trials)
    )
    log_odds = F.log(
        (n_successes + prior / 4) / (n_trials - n_successes + prior * 3 / 4)
    )
    return F.round(greatest(least(log_odds, lit(4.0)), lit(-4.0)) * 4) / 4


def build_promise_features(
    queue: DataFrame, calls: DataFrame, cutoff: Column
) -> DataFrame:
    """Build one feature row per call that has a timestamp and an account.

    Outcomes on or after ``cutoff`` are excluded from the features to prevent target leakage.
    """
    valid_calls = get_account_calls(calls.filter("call_ts IS NOT NULL")).fillna(
        "", subset=["agent"]
    )
    is_train = col("call_date") < cutoff

    def aggregate_daily(key: str) -> DataFrame:
        return valid_calls.groupBy(key, "call_date").agg(
            count_if(is_train).alias("tried"),
            count_if(is_train & col("is_promise")).alias("won"),
        )

    def with_log_odds(
        df: DataFrame, key: str, output_col: str, prior: float
    ) -> DataFrame:
        log_odds = _record(col("won"), col("tried"), key, "call_date", prior)
        return df.withColumn(output_col, log_odds).drop("won", "tried")

    states = with_queue_state(aggregate_daily("acct_num"), queue, max_age_days=7)
    accounts = with_log_odds(states, "acct_num", "account_record", prior=12)
    agents = with_log_odds(aggregate_daily("agent"), "agent", "agent_record", prior=40)
    enriched = lookup_join(valid_calls, accounts, ["acct_num", "call_date"], "src_pos")
    return lookup_join(
        enriched, agents, ["agent", "call_date"], "src_pos", keys_from=valid_calls
    ).select(
        "src_pos",
        "call_date",
        "is_promise",
        *_queue_features(),
        expr("hour(call_ts) >= 17 AS evening"),
        expr("coalesce(agent = associate, false) AS by_owner"),
        "account_record",
        "agent_record",
    )


def build_contact_features(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Build one feature row per queued account and day. Features only use calls from earlier days."""
    call_days = aggregate_calls_by_account_day(calls).selectExpr(
        "acct_num", "call_date AS queue_date", "call_date"
    )
    account_days = asof_join(
        get_daily_account_states(queue), call_days, "acct_num", "queue_date"
    )
    reached = col("was_reached")
    prev_reached = lag(reached).over(
        Window.partitionBy("acct_num").orderBy("queue_date")
    )
    return account_days.withColumn(
        "was_reached", expr("call_date <=> queue_date")
    ).select(
        "acct_num",
        "queue_date",
        "was_reached",
        *_queue_features(),
        expr("string(weekday(queue_date)) AS weekday"),
        coalesce(prev_reached.cast("string"), lit("new")).alias("reached_last_time"),
        _record(reached.cast("int"), lit(1), "acct_num", "queue_date", 4).alias(
            "account_record"
        ),
    )


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression that predicts a boolean label from binned features."""
    counts = train_df.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).count()
    # Add one pseudo-observation with null features per class to keep the fit finite on any data.
    prior = train_df.sparkSession.range(2).selectExpr(
        "double(id) AS label", "1L AS count"
    )
    counts = materialize(counts.unionByName(prior, allowMissingColumns=True), "cells")
    hasher = FeatureHasher(
        inputCols=[*feature_cols], outputCol="features", numFeatures=_FEATURE_SLOTS
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.002, maxIter=30, tol=1e-5
    )
    # Binning bounds the table size. One sorted partition fixes the summation order for a deterministic fit.
    sorted_counts = counts.coalesce(1).sortWithinPartitions(*counts.columns)
    return Pipeline(stages=[hasher, regression]).fit(sorted_counts)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add each row's predicted probability as ``score``."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(*df.columns, probability.alias("score"))


def _fit_and_score(
    dataset: DataFrame,
    is_holdout: Column,
    key: Sequence[str],
    feature_cols: Sequence[str],
    label_col: str,
    output: str,
) -> DataFrame:
    spark = dataset.sparkSession
    with scratch_scope(spark):
        dataset = materialize(dataset, "cases")
        model = fit(dataset.filter(~is_holdout), feature_cols, label_col)
        scores = score(model, dataset.filter(is_holdout)).select(
            *key, label_col, "score"
        )
        scores, _ = execute_concurrently(
            spark,
            lambda: write_table(scores, f"{output}/scores"),
            lambda: model.save(f"{output}/model"),
        )
    metrics = evaluate_scores(scores, label_col)
    log.info("Held-out quality of the %s model: %s", label_col, metrics)
    metric_cols = [
        lit(value).alias(name) for name, value in metrics.items() if value is not None
    ]
    spark.range(1, numPartitions=1).select(*metric_cols).write.json(f"{output}/quality")
    return scores


def promise_propensity(
    queue: DataFrame, calls: DataFrame, cutoff: Column, output: str
) -> DataFrame:
    """Train on calls before ``cutoff`` and predict the promise probability of the remaining calls."""
    dataset = build_promise_features(queue, calls, cutoff)
    is_holdout = col("call_date") >= cutoff
    return _fit_and_score(
        dataset, is_holdout, ["src_pos"], PROMISE_FEATURES, "is_promise", output
    )


def contact_propensity(
    queue: DataFrame, calls: DataFrame, cutoff: Column, output: str
) -> DataFrame:
    """Train on account-days before ``cutoff`` and predict the contact probability of the rest."""
    dataset = build_contact_features(queue, calls)
    is_holdout = col("queue_date") >= cutoff
    key = ["acct_num", "queue_date"]
    return _fit_and_score(
        dataset, is_holdout, key, CONTACT_FEATURES, "was_reached", output
    )


def run_promise_propensity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the promise probability for each call in the last two weeks."""
    cutoff = holdout_start(read_table(spark, data_dir, "export_batches"))
    output = output or create_scratch_folder(spark, "promise-model")
    return promise_propensity(*read_queue_and_calls(spark, data_dir), cutoff, output)


def run_contact_propensity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the contact probability for each queued account and day in the last two weeks."""
    cutoff = holdout_start(read_table(spark, data_dir, "export_batches"))
    output = output or create_scratch_folder(spark, "contact-model")
    return contact_propensity(*read_queue_and_calls(spark, data_dir), cutoff, output)
