"""The two-week holdout period and model evaluation metrics."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit

HOLDOUT_DAYS = 14


def holdout_start(batches: DataFrame) -> Column:
    """Return the start of the 14-day period ending on the latest business day, as a date literal."""
    (latest_date,) = batches.agg(F.max("business_date")).first()
    return lit(latest_date and latest_date - timedelta(days=HOLDOUT_DAYS - 1)).cast(
        "date"
    )


def evaluate_scores(predictions: DataFrame, label_col: str) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics for ``score`` against a boolean label.

    AUC is computed from a histogram of 1,001 score bins to avoid sorting the rows.
    """
    bins = (
        predictions.groupBy(F.round("score", 3).alias("bin"))
        .agg(count("*"), count_if(label_col), F.sum("score"))
        .collect()
    )
    _, counts, positives, score_sums = (
        np.array(sorted(bins), dtype=float).reshape(-1, 4).T
    )
    negatives = counts - positives
    total = counts.sum()
    num_pairs = positives.sum() * negatives.sum()
    negatives_below = np.cumsum(negatives) - negatives / 2
    return {
        "rows": int(total),
        "positive_share": float(positives.sum() / total) if total else None,
        "mean_score": float(score_sums.sum() / total) if total else None,
        "area_under_roc": (
            float(positives @ negatives_below / num_pairs) if num_pairs else None
        ),
    }
