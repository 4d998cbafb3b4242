"""Skew-resistant, row-level joins that salt hot keys.

Most jobs avoid skew by aggregating both sides before joining. These joins are for results that
keep every row. Adaptive query execution (AQE) cannot be relied on here: it does not split skewed
partitions in a full outer join, or in a join whose other side ends in an aggregation.

A key is hot if its row count exceeds half the average partition size. Its rows are salted across
a proportional number of partitions, and the matching rows on the other side are replicated for
each salt. All other keys join as usual, and the result always equals that of the unsalted join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from reachbook.concurrency import execute_concurrently
from reachbook.session import get_shuffle_partitions

# Groups rows by the given columns and counts the rows that satisfy each named condition.
CountAggregator = Callable[[DataFrame, Sequence[str], Mapping[str, str]], DataFrame]

_SALT = "_salt"
_SKETCH_SLOTS = 1024
_SAMPLES_PER_SLOT = 100
# Salts are hash-partitioned, so several are needed per task to balance the load.
_SALTS_PER_TASK = 32
_ROWS_PER_TASK = 500_000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_id: str,
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has only a few rows per key.

    The lookup table is broadcast if its estimated size is within the session's broadcast
    threshold. Otherwise, hot keys are salted.

    Args:
        row_id: a column that distinguishes rows with the same key. Salts are hashed from it rather
            than generated randomly, so that task retries are deterministic.
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        keys_from: a DataFrame with the same keys as ``rows`` that is cheaper to scan for hot keys.
    """
    if _fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(on), how)
    (hot,) = _find_hot_keys(on, rows if keys_from is None else keys_from)
    salted = rows.withColumn(_SALT, _assign_salts(rows, on, hot, row_id))
    replicated = lookup_df.withColumn(_SALT, _copy(on, hot, lit(0)))
    return salted.join(replicated, [*on, _SALT], how).drop(_SALT)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an ``inner`` or ``full`` many-to-many join where either side may have hot keys.

    ``left_id`` and ``right_id`` are non-null columns that distinguish rows with the same key. At
    most one join key column may be free text. Each hot key is salted on the side where it has
    more rows and replicated on the other.
    """
    left_loads, right_loads = _find_hot_keys(on, left, right)
    left_hot = {
        key: load for key, load in left_loads.items() if load >= right_loads.get(key, 0)
    }
    right_hot = {key: load for key, load in right_loads.items() if key not in left_hot}
    left_replicated = _is_key_in(on, right_hot)
    right_replicated = _is_key_in(on, left_hot)
    left_salt = _copy(on, right_hot, _assign_salts(left, on, left_hot, left_id))
    right_salt = _copy(on, left_hot, _assign_salts(right, on, right_hot, right_id))
    left = left.withColumn(_SALT, left_salt)
    right = right.withColumn(_SALT, right_salt)
    # Rows are replicated only if their key is on the other side, so unmatched replicas are spurious.
    is_spurious = (left_replicated & isnull(right_id)) | (
        right_replicated & isnull(left_id)
    )
    return left.join(right, [*on, _SALT], how).filter(~is_spurious).drop(_SALT)


def estimate_num_partitions(rows: DataFrame, size: int | None = None) -> int:
    """Estimate the partition count needed to use every core and sort or aggregate in memory.

    AQE sizes partitions by compressed bytes, which can put millions of narrow rows in one task.
    Triggers a count unless ``size``, the row count or an upper bound on it, is given.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        cores, math.ceil((rows.count() if size is None else size) / _ROWS_PER_TASK)
    )


def split_hot_keys(
    rows: DataFrame, on: Sequence[str], size: int | None = None, keep_nulls: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return rows with hot or null keys unshuffled, and the rest in small partitions by key.

    Intended for keys that mostly occur once or twice. Map-side aggregation of those keys does not
    reduce the shuffle, and holds a whole input split in memory. Only the first DataFrame needs it.

    Args:
        size: see :func:`estimate_num_partitions`.
        keep_nulls: if false, null keys are excluded from both DataFrames. The first then requires
            no scan unless a key is hot.
    """
    tasks = estimate_num_partitions(rows, size)
    (hot,) = _find_hot_keys(on, rows, tasks=tasks)
    is_hot = _is_key_in(on, hot)
    is_hot_or_null = is_hot | expr(" OR ".join(f"`{name}` IS NULL" for name in on))
    return rows.filter(is_hot_or_null if keep_nulls else is_hot), rows.filter(
        ~is_hot_or_null
    ).repartition(tasks, *on)


def count_by_keys(
    rows: DataFrame, keys: Sequence[str], conditions: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and count the rows that satisfy each named SQL condition."""
    counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return rows.groupBy(*keys).agg(*counts)


def make_copartitioned_aggregator(
    on: Sequence[str], *sides: DataFrame
) -> CountAggregator:
    """Return a :func:`count_by_keys` variant for ``sides`` that co-partitions results by ``on``.

    Grouping by more columns than the join key takes one shuffle to aggregate and another to join,
    and the first barely reduces the data when most keys have one or two rows. Rows are therefore
    shuffled by the join key alone. A window computes the counts using the sort that a sort-merge
    join needs anyway, since a hash aggregation would use more memory. Only hot keys are
    pre-aggregated, to avoid skewed partitions.
    """
    hot = {key for keys in _find_hot_keys(on, *sides) for key in keys}
    is_hot = _is_key_in(on, hot)

    def aggregate(
        rows: DataFrame, keys: Sequence[str], conditions: Mapping[str, str]
    ) -> DataFrame:
        if set(keys) == set(on):
            return count_by_keys(rows, keys, conditions)
        flags = [
            f"if({condition}, 1L, 0L) AS {name}"
            for name, condition in conditions.items()
        ]
        key_window = Window.partitionBy(*dict.fromkeys([*on, *keys])).orderBy(lit(0))
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = [F.sum(name).over(full_window).alias(name) for name in conditions]
        return (
            rows.filter(~is_hot)
            .select(*keys, *map(expr, flags))
            .unionByName(count_by_keys(rows.filter(is_hot), keys, conditions))
            .repartition(*on)
            .select(*keys, *sums, row_number().over(key_window).alias("_copy"))
            .filter("_copy = 1")
            .drop("_copy")
        )

    return aggregate


def _fits_broadcast(df: DataFrame) -> bool:
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return size_bytes <= sql_conf.autoBroadcastJoinThreshold()


def _join_key_string(on: Sequence[str]) -> Column:
    """Concatenate the join key columns into one string, which is null if any column is null."""
    return expr(" || '|' || ".join(f"CAST(`{name}` AS STRING)" for name in on))


def _find_hot_keys(
    on: Sequence[str], *sides: DataFrame, tasks: int = 0
) -> list[dict[str, float]]:
    """Return each side's hot keys, mapped to the number of partitions each key would fill.

    There are at most about two hot keys per task. The threshold is based on the total row count of
    all sides. Otherwise every key of a tiny side would be hot, and its matching rows would be
    replicated regardless of their number. A top-k sketch finds the keys in one pass. If there are
    too many tasks for the sketch, keys are counted in a sample that scales with the task count.
    """
    spark = sides[0].sparkSession
    tasks = max(tasks, get_shuffle_partitions(spark))
    key_dfs = [rows.select(_join_key_string(on).alias("key")) for rows in sides]
    num_slots = 2 * tasks

    def estimate_from_sketch(rows: DataFrame) -> tuple[list[Row], int]:
        top_k_expr = f"approx_top_k(key, {num_slots}, {max(16 * num_slots, 1024)})"
        return rows.selectExpr(top_k_expr, "count(*)").first()

    def estimate_from_sample(rows: DataFrame) -> tuple[list[Row], int]:
        size = rows.count()
        fraction = min(_SAMPLES_PER_SLOT * num_slots / max(size, 1), 1.0)
        counts = (
            rows.sample(fraction, seed=0)
            .groupBy("key")
            .agg((F.count("*") / fraction).alias("n"))
        )
        return counts.filter(col("n") * num_slots > size).collect(), size

    estimator = (
        estimate_from_sketch if num_slots <= _SKETCH_SLOTS else estimate_from_sample
    )
    estimates = execute_concurrently(
        spark, *[partial(estimator, rows) for rows in key_dfs]
    )
    rows_per_task = sum(size for _, size in estimates) / tasks
    return [
        {
            key: count / rows_per_task
            for key, count in top_keys
            if key is not None and 2 * count > rows_per_task
        }
        for top_keys, _ in estimates
    ]


def _is_key_in(on: Sequence[str], keys: Collection[str]) -> Column:
    return coalesce(_join_key_string(on).isin(sorted(keys)), lit(False))


def _num_salts(on: Sequence[str], hot: Mapping[str, float]) -> Column:
    """Return the salt count for a row's key, rounded up to a power of two to limit branches."""

    def get_salt_count(key: str) -> int:
        return 1 << math.ceil(math.log2(_SALTS_PER_TASK * hot[key]))

    key_groups = groupby(sorted(hot, key=get_salt_count), key=get_salt_count)
    return coalesce(
        *[when(_is_key_in(on, list(keys)), n) for n, keys in key_groups], lit(1)
    )


def _assign_salts(
    rows: DataFrame, on: Sequence[str], hot: Mapping[str, float], row_id: str
) -> Column:
    """Return a salt for hot and null keys. Null keys never match, so any salt is safe for them."""
    null_salt_count = _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    salt_count = when(_join_key_string(on).isNull(), null_salt_count).otherwise(
        _num_salts(on, hot)
    )
    return pmod(xxhash64(row_id), salt_count).cast("int")


def _copy(on: Sequence[str], hot: Mapping[str, float], default_salt: Column) -> Column:
    """Explode rows that match a hot key into one row per salt. Other rows get ``default_salt``."""
    all_salts = sequence(lit(0), _num_salts(on, hot) - 1)
    return explode(when(_is_key_in(on, hot), all_salts).otherwise(array(default_salt)))
