"""Segment agents by calling behaviour and compare their bucket-adjusted promise rates."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    expr,
    hypot,
    var_pop,
)

from reachbook.operators.calls import (
    aggregate_calls_by_account,
    read_calls,
    read_queue_and_calls,
)
from reachbook.operators.reports import count_account_contacts
from reachbook.operators.skew import lookup_join
from reachbook.storage.folders import materialize

_SEGMENT_FEATURES = ("outbound_share", "promise_share")
_MAX_RESTARTS = 8
# Accept a clustering that leaves at most this fraction of the variance unexplained.
_GOOD_FIT_THRESHOLD = 0.4


def agent_segments(
    calls: DataFrame, num_segments: int = 3, min_calls: int = 20
) -> DataFrame:
    """Cluster agents with at least ``min_calls`` calls by outbound share and promise share.

    Segments are numbered in ascending order of outbound share.
    """
    agents = (
        calls.filter("agent != ''")
        .groupBy("agent")
        .agg(
            expr("count(*) AS calls"),
            expr("count_if(direction = 'OB') / count(*) AS outbound_share"),
            expr("count_if(is_promise) / count(*) AS promise_share"),
        )
        .filter(col("calls") >= min_calls)
    )
    agents = materialize(agents, "agents")
    distances = array(
        *[
            hypot(
                col(_SEGMENT_FEATURES[0]) - outbound,
                col(_SEGMENT_FEATURES[1]) - promise,
            )
            for outbound, promise in _fit_centroids(agents, num_segments)
            or [(0.0, 0.0)]
        ]
    )
    nearest = array_position(distances, array_min(distances)) - 1
    return agents.withColumn("segment", nearest.cast("int"))


def _fit_centroids(agents: DataFrame, num_segments: int) -> list[tuple[float, ...]]:
    """Fit k-means centroids to the agent features, restarting with a new seed if the fit is poor."""
    points = materialize(agents.groupBy(*_SEGMENT_FEATURES).count(), "points")
    first_points = points.select(*_SEGMENT_FEATURES).take(num_segments + 1)
    if len(first_points) <= num_segments:
        return sorted(map(tuple, first_points))
    (total_sum_squares,) = agents.agg(
        sum(var_pop(name) for name in _SEGMENT_FEATURES) * count("*")
    ).first()
    vectors = points.withColumn("features", array_to_vector(array(*_SEGMENT_FEATURES)))
    fits = []
    for seed in range(_MAX_RESTARTS):
        model = KMeans(
            k=num_segments, weightCol="count", seed=seed, maxIter=50, tol=1e-6
        ).fit(vectors)
        empty_clusters = num_segments - np.count_nonzero(model.summary.clusterSizes)
        centroids = sorted(
            tuple(centroid.tolist()) for centroid in model.clusterCenters()
        )
        fits.append((empty_clusters, model.summary.trainingCost, centroids))
        if (
            not empty_clusters
            and model.summary.trainingCost <= _GOOD_FIT_THRESHOLD * total_sum_squares
        ):
            break
    return min(fits)[-1]


def agent_adjusted_promise_rate(
    queue: DataFrame, calls: DataFrame, shrinkage: float = 10.0
) -> DataFrame:
    """Estimate each agent's promise rate on an average bucket.

    Fits a ridge regression of contact outcomes with one effect per agent and one per bucket, and
    L2 penalty ``shrinkage``. Given the bucket effects, an agent's effect has a closed form. That
    leaves a linear system in the bucket effects alone, which is solved by conjugate gradients.
    Vectors are DataFrames with one row per bucket; each iteration collects only a few sums.
    """
    account_calls = aggregate_calls_by_account(
        calls.filter("agent != ''"), scope=("batch_id", "agent")
    )
    sums = [F.sum(name).alias(name) for name in ("contacts", "promises")]
    contacts = count_account_contacts(queue, account_calls, ["bucket"]).filter(
        "agent IS NOT NULL"
    )
    agent_buckets = materialize(contacts.groupBy("agent", "bucket").agg(*sums), "cells")
    mean_rate = (
        agent_buckets.agg(F.sum("promises") / F.sum("contacts")).first()[0] or 0.0
    )
    excess_promises = col("promises") - mean_rate * col("contacts")
    weight = F.sum("contacts") + shrinkage

    def join_bucket_effects(buckets: DataFrame, effect_col: str) -> DataFrame:
        """Join bucket effects to the agent-bucket totals and add the promises ``explained`` by them."""
        joined = lookup_join(
            agent_buckets,
            buckets.select("bucket", effect_col),
            ["bucket"],
            "agent",
            "inner",
        )
        return joined.withColumn("explained", col("contacts") * col(effect_col))

    def sum_residuals(df: DataFrame, promises: Column) -> DataFrame:
        """Subtract agent effects from ``promises`` and sum the residuals per bucket as ``rest``."""
        df = df.withColumn("promises", promises)
        agent_window = Window.partitionBy("agent")
        effect = F.sum("promises").over(agent_window) / (
            F.sum("contacts").over(agent_window) + shrinkage
        )
        residuals = df.withColumn("rest", col("promises") - col("contacts") * effect)
        return residuals.groupBy("bucket").agg(
            F.sum("rest").alias("rest"), weight.alias("scale")
        )

    def matvec(buckets: DataFrame) -> DataFrame:
        residuals = sum_residuals(
            join_bucket_effects(buckets, "direction"), col("explained")
        ).drop("scale")
        product = col("rest") + shrinkage * col("direction")
        return (
            buckets.join(residuals, "bucket").withColumn("image", product).drop("rest")
        )

    rhs = sum_residuals(agent_buckets, excess_promises).withColumnRenamed(
        "rest", "residual"
    )
    fitted = join_bucket_effects(_conjugate_gradients(matvec, rhs), "solution")
    return fitted.groupBy("agent").agg(
        F.sum("contacts").alias("contacts"),
        expr("sum(promises) / sum(contacts) AS raw_rate"),
        (mean_rate + F.sum(excess_promises - col("explained")) / weight).alias(
            "adjusted_rate"
        ),
    )


def _conjugate_gradients(
    matvec: Callable[[DataFrame], DataFrame], rhs: DataFrame
) -> DataFrame:
    """Solve a positive definite system with right-hand side ``residual``, adding ``solution``.

    ``scale`` is the approximate diagonal, used as a preconditioner. ``matvec`` adds ``image``, the
    system matrix times ``direction``. Each iteration materializes the vectors and then aggregates
    their inner products. An ``Observation`` would avoid that extra job, but leaves the session
    unable to apply fitted models.
    """
    state = rhs.selectExpr("*", "0D AS solution", "residual / scale AS direction")
    state = materialize(state, "vectors")
    initial_error = None
    products = {
        "error": "residual * residual / scale",
        "curvature": "direction * image",
        "overlap": "residual * image / scale",
        "length": "image * image / scale",
    }
    for _ in range(10 * state.count() + 100):
        totals = [
            expr(f"coalesce(sum({term}), 0D) AS {name}")
            for name, term in products.items()
        ]
        state = materialize(matvec(state), "vectors")
        error, curvature, cross_term, squared_norm = state.agg(*totals).first()
        initial_error = initial_error or error
        if error <= 1e-24 * initial_error:
            return state
        alpha = error / curvature
        beta = max(1 - (2 * alpha * cross_term - alpha**2 * squared_norm) / error, 0.0)
        residual = col("residual") - alpha * col("image")
        updates = {
            "solution": col("solution") + alpha * col("direction"),
            "residual": residual,
            "direction": residual / col("scale") + beta * col("direction"),
        }
        state = state.withColumns(updates)
    raise ArithmeticError("The bucket effects did not converge")


def run_agent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster agents into three behavioural segments, regardless of the team their names imply."""
    return agent_segments(read_calls(spark, data_dir))


def run_agent_adjusted_promise_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's promise rate, adjusted for bucket difficulty."""
    return agent_adjusted_promise_rate(*read_queue_and_calls(spark, data_dir))
