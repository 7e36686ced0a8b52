"""Score evaluation on the hand-worked seven-score table."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fraudscope.plans.evaluation import scores

SCORES = [0.9, 0.8, 0.7, 0.5, 0.5, 0.3, 0.1]
LABELS = [1, 0, 1, 1, 0, 0, 0]
SCHEMA = (
    "transaction_id string, customer_id string, model_version string, score_a double, score_b double, "
    "score_c double, label int, scored_at timestamp, labelled_at timestamp"
)


@pytest.fixture
def scored(spark):
    t = datetime(2024, 3, 1)
    rows = [(f"T{i}", "C", "v1.0.0", s, s, s, lab, t, t) for i, (s, lab) in enumerate(zip(SCORES, LABELS))]
    return scores.with_score(scores.current_scores(spark.createDataFrame(rows, SCHEMA)))


def test_auc(scored):
    assert scores.roc_auc(scored).first()["auc_roc"] == pytest.approx(9.5 / 12)


def test_best_f2(scored):
    row = scores.best_f2_threshold(scored).first()
    assert row["threshold"] == pytest.approx(0.5)
    assert row["f2"] == pytest.approx(15 / 17)


def test_confusion_metrics(scored):
    row = scores.classification_metrics(scored).first()
    assert row["accuracy"] == pytest.approx(5 / 7)
    for m in ["precision", "recall", "f1_score"]:
        assert row[m] == pytest.approx(2 / 3)


def test_risk_bands(scored):
    counts = {r["risk_category"]: r["count"] for r in scores.risk_decision(scored).groupBy("risk_category").count().collect()}
    assert counts == {"high": 3, "medium": 3, "low": 1}


def test_recall_alert_edge(spark, scored):
    base = spark.createDataFrame(
        [("v1.0.0", "recall", 0.75, datetime(2024, 1, 1)), ("v1.0.0", "precision", 0.70, datetime(2024, 1, 1))],
        "model_version string, metric string, baseline double, set_at timestamp",
    )
    alerts = {(r["metric"]) for r in scores.degradation_alerts(scored, base).collect()}
    assert alerts == {"recall"}


def test_missing_member_drops_out_of_blend(spark):
    t = datetime(2024, 3, 1)
    rows = [("T", "C", "v1.0.0", 0.2, 0.4, None, 1, t, t)]
    s = scores.with_score(spark.createDataFrame(rows, SCHEMA))
    assert s.first()["score"] == pytest.approx(0.3)


def test_latest_rescoring_wins(spark):
    rows = [
        ("T", "C", "v1.0.0", 0.2, 0.2, 0.2, 1, datetime(2024, 3, 1), None),
        ("T", "C", "v1.0.0", 0.8, 0.2, 0.2, 1, datetime(2024, 3, 2), None),
    ]
    s = scores.with_score(scores.current_scores(spark.createDataFrame(rows, SCHEMA)))
    assert s.count() == 1 and s.first()["score"] == pytest.approx(0.44)


def test_curve_recall_never_rises(spark, sf_small):
    curve = scores.precision_recall_curve(scores.scored(spark, sf_small))
    from pyspark.sql import Window

    w = Window.partitionBy("model_version").orderBy("score")
    bad = curve.withColumn("_next", F.lead("recall").over(w)).where(F.col("_next") > F.col("recall") + 1e-12)
    assert bad.count() == 0
