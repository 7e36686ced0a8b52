"""Calibration of ensemble scores: fraud probabilities that observed labels bear out.

Members are trained with fraud rows weighted up, so their scores rank well but
are too high.  A never-decreasing function, fitted per model version by least
squares (isotonic regression), maps them to observed fraud rates.

Scores are rounded to 6 places.  A version therefore has at most 1,000,001
distinct ones, however many transactions were scored, and fitting and lookup
work on one row for each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.plans.evaluation.scores import shared_scored
from fraudscope.session import run_folder
from fraudscope.sources.scores import labelled

CALIBRATION = "model_version string, low double, high double, fraud_rate double"


def _fit(counts: pd.DataFrame) -> pd.DataFrame:
    """Pool neighbouring scores until the fraud rate rises from each pool to the next."""
    counts, pools = counts.sort_values("score"), []
    for score, rows, frauds in zip(counts["score"].tolist(), counts["rows"].tolist(), counts["frauds"].tolist()):
        low = score
        while pools and pools[-1][3] * rows >= frauds * pools[-1][2]:
            low, _, more_rows, more_frauds = pools.pop()
            rows, frauds = rows + more_rows, frauds + more_frauds
        pools.append((low, score, rows, frauds))
    version = counts["model_version"].iloc[0]
    return pd.DataFrame([(version, low, high, frauds / rows) for low, high, rows, frauds in pools], columns=["model_version", "low", "high", "fraud_rate"])


def fit_calibration(scored: DataFrame) -> DataFrame:
    """The ranges of ``score`` with one fraud rate, per model version with labelled rows."""
    known = labelled(scored).where("score is not null")
    counts = known.groupBy("model_version", "score").agg(F.count("*").alias("rows"), F.sum("label").alias("frauds"))
    return counts.groupBy("model_version").applyInPandas(_fit, CALIBRATION)


def _look_up(scores: pd.DataFrame, ranges: pd.DataFrame) -> pd.DataFrame:
    """Fraud rate at each score, in a straight line between two ranges."""
    if scores.empty or ranges.empty:
        return scores.iloc[:0].assign(calibrated_score=0.0)
    ranges = ranges.sort_values("low")
    ends, first = np.unique(ranges[["low", "high"]].to_numpy().ravel(), return_index=True)
    rates = np.repeat(ranges["fraud_rate"].to_numpy(), 2)[first]
    x = scores["score"].to_numpy()
    above = rates[np.minimum(np.searchsorted(ends, x, side="right"), len(ends) - 1)]
    # Rounding must not lift a score above the range that follows it.
    return scores.assign(calibrated_score=np.minimum(np.interp(x, ends, rates), above))


def calibrate_scores(scored: DataFrame, calibration: DataFrame) -> DataFrame:
    """Each transaction's ``calibrated_score``; NULL without a score or where its version has no calibration."""
    distinct = scored.where("score is not null").select("model_version", "score").distinct()
    rates = distinct.groupBy("model_version").cogroup(calibration.groupBy("model_version"))
    rates = rates.applyInPandas(_look_up, "model_version string, score double, calibrated_score double")
    rows = scored.select("transaction_id", "model_version", "score").join(rates, ["model_version", "score"], "left")
    return rows.select("transaction_id", "model_version", "score", "calibrated_score")


def calibrate_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and store each version's calibration, and apply the stored one."""
    scored, folder = shared_scored(spark, tables_dir), run_folder(spark, "score_calibration")
    fit_calibration(scored).write.parquet(folder)
    return calibrate_scores(scored, spark.read.schema(CALIBRATION).parquet(folder))
