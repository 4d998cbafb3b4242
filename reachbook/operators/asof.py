"""As-of joins by account and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, datediff, last, lit, when

from reachbook.operators.queue import get_daily_account_states


def asof_join(
    df: DataFrame, history: DataFrame, join_key: str, date_col: str
) -> DataFrame:
    """Add the latest non-null value of each ``history`` value column on or before each row's date.

    Both inputs are unioned and forward-filled per key, which avoids generating candidate pairs.
    Aggregate them to daily grain first, so that window size is bounded by the number of days even
    for skewed keys.
    """
    value_cols = [name for name in history.columns if name not in (join_key, date_col)]
    timeline = df.withColumn("_probe", lit(True)).unionByName(
        history.withColumn("_probe", lit(False)), allowMissingColumns=True
    )
    window = Window.partitionBy(join_key).orderBy(date_col, "_probe")
    latest_values = {
        name: last(name, ignorenulls=True).over(window) for name in value_cols
    }
    return timeline.withColumns(latest_values).filter("_probe").drop("_probe")


def with_queue_state(
    account_days: DataFrame, queue: DataFrame, max_age_days: int
) -> DataFrame:
    """Add the latest queue state of each ``acct_num`` as of ``call_date``.

    The added columns are ``queue_date``, ``bucket``, ``associate`` and ``delinq``. They are null if
    the state is missing or older than ``max_age_days``.
    """
    history = get_daily_account_states(queue).selectExpr(
        "acct_num",
        "queue_date AS call_date",
        "(queue_date, bucket, associate, delinq) AS state",
    )
    is_recent = datediff("call_date", "state.queue_date") <= max_age_days
    return (
        asof_join(account_days, history, "acct_num", "call_date")
        .withColumn("state", when(is_recent, col("state")))
        .select(*account_days.columns, "state.*")
    )
