"""Physical plans: no Python in batch jobs, pruned scans, no cross products."""

import importlib

import pytest

JOBS = {
    "fraudscope.plans.reports.summaries": ["hourly_fraud_stats", "merchant_summary", "customer_summary", "high_risk_merchants"],
    "fraudscope.plans.reports.distributions": ["describe_columns", "amount_box_stats", "amount_histogram"],
    "fraudscope.plans.reports.timelines": ["correlation_matrix", "gap_by_class"],
    "fraudscope.plans.features.behaviour": ["rolling_velocity", "travel_features", "interaction_flags"],
    "fraudscope.plans.features.profile_jobs": ["attach_customer_stats", "segment_lift"],
    "fraudscope.plans.evaluation.scores": ["roc_auc", "monitor_model_quality"],
}
CASES = [(m, n) for m, names in JOBS.items() for n in names]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_batch_plan_has_no_python_and_no_cross_product(spark, sf_tiny, module, name):
    plan = plan_text(getattr(importlib.import_module(module), f"{name}_job")(spark, sf_tiny))
    for marker in ["EvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]:
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, sf_tiny):
    from fraudscope.plans.reports import summaries

    plan = plan_text(summaries.hourly_fraud_stats_job(spark, sf_tiny))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for line in scans:
        assert "device_id" not in line and "ip_address" not in line and "merchant_category" not in line
