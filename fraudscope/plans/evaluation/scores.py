"""Ensemble decisions and model-quality evaluation over scored transactions.

Every job starts from the latest scoring of each transaction and the blended
ensemble score.  Curves and ROC AUC are exact and come from label counts per
distinct score (see :mod:`fraudscope.operators.curves`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import curves
from fraudscope.plans.common import read_table
from fraudscope.session import checkpoint_root
from fraudscope.sources.scores import current_scores, labelled, latest_baselines, with_score

# The metrics monitored per model version, in report order.
METRICS = ["accuracy", "precision", "recall", "f1_score", "auc_roc"]

# Score bands of the risk decision: low below 0.3, medium below 0.7, otherwise high.
LOW_BELOW = 0.3
MEDIUM_BELOW = 0.7

CHAMPION = "v1.0.0"
CHALLENGER = "v1.1.0"


def scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest scoring per transaction with its blended ``score``."""
    return with_score(current_scores(read_table(spark, tables_dir, "scored_labels")))


def shared_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`scored`, de-duplicated once for jobs that read it in several branches.

    Recomputing it after a lost executor gives the same rows: only exact
    copies tie on (transaction_id, scored_at).
    """
    from pyspark import StorageLevel

    rows = scored(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()
    return rows


def history_table(spark: SparkSession, name: str) -> str:
    """A shared, append-only table under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "tables", name)


# ---------------------------------------------------------------- decisions


def blend_scores(s: DataFrame) -> DataFrame:
    return s.select("transaction_id", "model_version", "score", (1 - F.col("score")).alias("score_complement"))


def predict_label(s: DataFrame, threshold: float = 0.5) -> DataFrame:
    return s.select("transaction_id", "score", (F.col("score") >= threshold).cast("int").alias("prediction"))


def risk_band(score: str = "score"):
    return (
        F.when(F.col(score) < LOW_BELOW, F.lit("low"))
        .when(F.col(score) < MEDIUM_BELOW, F.lit("medium"))
        .otherwise(F.lit("high"))
    )


def risk_decision(s: DataFrame) -> DataFrame:
    """Band, block decision, and the score rounded to 4 places after banding."""
    banded = s.withColumn("risk_category", risk_band())
    return banded.select(
        "transaction_id",
        F.bround("score", 4).alias("risk_score"),
        "risk_category",
        (F.col("risk_category") == "high").alias("should_block"),
        "model_version",
    )


# ---------------------------------------------------------------- curves


def _curve(s: DataFrame) -> DataFrame:
    counts = curves.label_counts(labelled(s), ["model_version"])
    return curves.precision_recall(curves.at_or_above(counts, ["model_version"]))


def precision_recall_curve(s: DataFrame) -> DataFrame:
    return _curve(s).select("model_version", "score", "tp", "fp", "fn", "precision", "recall")


def best_f2_threshold(s: DataFrame) -> DataFrame:
    """Per version, the score with the largest F2 (lowest on ties)."""
    curve = _curve(s).withColumn("f2", curves.f2(F.col("tp"), F.col("fn"), F.col("fp")))
    best = curve.groupBy("model_version").agg(
        F.max_by(
            F.struct("score", "f2", "precision", "recall"), F.struct(F.col("f2"), -F.col("score"))
        ).alias("_b")
    )
    return best.select(
        "model_version",
        F.col("_b.score").alias("threshold"),
        F.col("_b.f2").alias("f2"),
        F.coalesce(F.col("_b.precision"), F.lit(0.0)).alias("precision"),
        F.col("_b.recall").alias("recall"),
    )


def roc_auc(s: DataFrame) -> DataFrame:
    return curves.roc_auc(_curve(s), ["model_version"])


# ---------------------------------------------------------------- quality


def quality(s: DataFrame, by: list[str] = ["model_version"]) -> DataFrame:
    """n, accuracy, precision, recall, F1 at score > 0.5, and exact AUC per group."""
    lab = labelled(s)
    confusion = curves.confusion_metrics(lab, by)
    counts = curves.label_counts(lab, by)
    auc = curves.roc_auc(curves.at_or_above(counts, by), by).select(*by, "auc_roc")
    return confusion.join(auc, by, "left")


def metrics_long(metrics: DataFrame, by: list[str] = ["model_version"]) -> DataFrame:
    """One row per group and metric: ``metric``, ``value``."""
    return metrics.select(
        *by,
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in METRICS])).alias("_m"),
    ).select(*by, "_m.metric", "_m.value")


def append_history(metrics: DataFrame, path: str) -> None:
    metrics.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(path)


def classification_metrics(s: DataFrame) -> DataFrame:
    return quality(s).select("model_version", "n", *METRICS)


def degradation_alerts(s: DataFrame, baselines: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Baselines the current metric has fallen more than ``tolerance`` below."""
    current = metrics_long(quality(s)).withColumn("_known", F.lit(True))
    base = latest_baselines(baselines)
    joined = base.join(current, ["model_version", "metric"], "left").withColumn(
        "current", F.when(F.col("_known"), F.col("value")).otherwise(F.lit(0.0))
    )
    degraded = joined.withColumn(
        "degradation", F.try_divide(F.col("baseline") - F.col("current"), F.col("baseline"))
    )
    return degraded.where(F.col("degradation") > tolerance).select(
        "model_version", "metric", "baseline", "current", "degradation"
    )


def monitor_model_quality(s: DataFrame, baselines: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Every version and metric with current value, baseline and alert state."""
    versions = s.select("model_version").unionByName(baselines.select("model_version")).distinct()
    grid = versions.select("model_version", F.explode(F.array(*[F.lit(m) for m in METRICS])).alias("metric"))
    current = metrics_long(quality(s)).withColumn("_known", F.lit(True))
    base = latest_baselines(baselines)
    joined = grid.join(current, ["model_version", "metric"], "left").join(base, ["model_version", "metric"], "left")
    value = F.when(F.col("_known"), F.col("value")).otherwise(F.lit(0.0))
    alert = (F.col("baseline") > 0) & (
        F.try_divide(F.col("baseline") - F.col("current"), F.col("baseline")) > tolerance
    )
    return joined.withColumn("current", value).select(
        "model_version", "metric", "current", "baseline", F.coalesce(alert, F.lit(False)).alias("alert")
    )


def champion_challenger(s: DataFrame, champion: str = CHAMPION, challenger: str = CHALLENGER) -> DataFrame:
    """Each metric of the two serving arms side by side, with the difference."""
    arms = s.where(F.col("model_version").isin(champion, challenger))
    share = s.agg(
        F.count("*").alias("_all"),
        F.count_if(F.col("model_version") == champion).alias("_champ"),
        F.count_if(F.col("model_version") == challenger).alias("_chall"),
    ).select(
        F.lit("traffic_share").alias("metric"),
        F.try_divide(F.col("_champ").cast("double"), F.col("_all")).alias("champion"),
        F.try_divide(F.col("_chall").cast("double"), F.col("_all")).alias("challenger"),
    )
    long = metrics_long(quality(arms))
    side = long.groupBy("metric").agg(
        F.max(F.when(F.col("model_version") == champion, F.col("value"))).alias("champion"),
        F.max(F.when(F.col("model_version") == challenger, F.col("value"))).alias("challenger"),
    )
    names = arms.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")
    side = F.broadcast(names).join(side, "metric", "left")
    return share.unionByName(side).withColumn("difference", F.col("challenger") - F.col("champion"))


def score_calibration(s: DataFrame, bins: int = 10) -> DataFrame:
    """Mean blended score against observed fraud rate in equal-width score bins, per version.

    A calibrated ensemble has both close in every bin.  All bins appear for
    each version with labelled rows; empty bins have count 0.
    """
    lab = labelled(s)
    bin_of = (F.least(F.floor(F.col("score") * bins), F.lit(bins - 1)) + 1).cast("int")
    per_bin = lab.groupBy("model_version", bin_of.alias("bin")).agg(
        F.count("*").alias("n"), F.avg("score").alias("mean_score"), F.avg("label").alias("fraud_rate")
    )
    grid = lab.select("model_version").distinct().select(
        "model_version", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    return grid.join(per_bin, ["model_version", "bin"], "left").select(
        "model_version",
        "bin",
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_low"),
        (F.col("bin") / F.lit(float(bins))).alias("bin_high"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "mean_score",
        "fraud_rate",
    )


# ---------------------------------------------------------------- jobs


def blend_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blend_scores(scored(spark, tables_dir))


def predict_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_label(scored(spark, tables_dir))


def risk_decision_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk_decision(scored(spark, tables_dir))


def precision_recall_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return precision_recall_curve(scored(spark, tables_dir))


def best_f2_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_f2_threshold(scored(spark, tables_dir))


def roc_auc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roc_auc(scored(spark, tables_dir))


def classification_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the metrics, append them with a timestamp to the history, return them."""
    metrics = classification_metrics(shared_scored(spark, tables_dir))
    append_history(metrics, history_table(spark, "metric_history"))
    return metrics


def degradation_alerts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the alerts and record them in the alert table."""
    alerts = degradation_alerts(shared_scored(spark, tables_dir), read_table(spark, tables_dir, "model_baselines"))
    append_history(alerts, history_table(spark, "degradation_alerts"))
    return alerts


def monitor_model_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One monitoring run: metrics to the history, alerts to the alert table, full report back."""
    s = shared_scored(spark, tables_dir)
    report = monitor_model_quality(s, read_table(spark, tables_dir, "model_baselines"))
    append_history(classification_metrics(s), history_table(spark, "metric_history"))
    append_history(report.where(F.col("alert")), history_table(spark, "monitoring_alerts"))
    return report


def champion_challenger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return champion_challenger(shared_scored(spark, tables_dir))


def score_calibration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_calibration(scored(spark, tables_dir))
