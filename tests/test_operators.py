"""Distributed ranking, exact percentiles, samples and sketches against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudscope.operators.percentiles import exact_percentiles
from fraudscope.operators.ranking import global_row_number
from fraudscope.plans.features import profile_jobs
from fraudscope.plans.reports import distributions, summaries
from fraudscope.plans.common import current_feed, valid_feed


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    rows = []
    for g, n in [("hot", 3000), ("one", 1), ("two", 2), ("ties", 50)]:
        vals = rng.integers(0, 20, n).astype(float) if g == "ties" else rng.normal(size=n)
        rows += [(g, float(v)) for v in vals]
    rows.append(("hot", None))
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    qs = {"p10": 0.1, "p50": 0.5, "p99": 0.99}
    for limit in [100_000, 40]:
        got = {r["g"]: r for r in exact_percentiles(df, "v", qs, by=["g"], buffer_limit=limit).collect()}
        for g in ["hot", "one", "two", "ties"]:
            vals = np.array([v for k, v in rows if k == g and v is not None])
            for name, q in qs.items():
                assert got[g][name] == pytest.approx(np.quantile(vals, q, method="linear"))
    overall = exact_percentiles(df, "v", {"m": 0.5}).first()["m"]
    assert overall == pytest.approx(np.quantile([v for _, v in rows if v is not None], 0.5))


def test_global_row_number_is_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"))
    ranked = global_row_number(df, [F.col("k").desc(), F.col("id")], "r").collect()
    order = sorted(ranked, key=lambda r: (-r["k"], r["id"]))
    assert [r["r"] for r in order] == list(range(1, 5001))


def test_capped_sample_law(spark, sf_small):
    tx = current_feed(spark, sf_small)
    small = {r["transaction_id"] for r in distributions.capped_sample(tx, n=500).collect()}
    large = {r["transaction_id"] for r in distributions.capped_sample(tx, n=2000).collect()}
    assert len(small) == 500 and len(large) == 2000 and small <= large


def test_approx_quantiles_rank_bound(spark, sf_small):
    tx = valid_feed(spark, sf_small)
    approx = {r["customer_id"]: r for r in profile_jobs.approx_customer_amount_quantiles(tx).collect()}
    amounts = {}
    for r in tx.select("customer_id", "amount").collect():
        amounts.setdefault(r["customer_id"], []).append(r["amount"])
    for cust, vals in amounts.items():
        vals.sort()
        n = len(vals)
        row = approx[cust]
        assert row["tx_count"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            exact_rank = max(1, int(np.ceil(q * n)))
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[name]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= slack


def test_approx_distinct_customers(spark, sf_small):
    tx = current_feed(spark, sf_small)
    approx = summaries.approx_merchant_unique_customers(tx)
    exact = (
        tx.where(F.col("customer_id").isNotNull() & F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count_distinct("customer_id").alias("exact"))
    )
    rows = approx.join(exact, "merchant_id").collect()
    within = [abs(r["unique_customers_approx"] - r["exact"]) <= 0.05 * r["exact"] for r in rows]
    assert sum(within) >= 0.95 * len(rows)
    assert all(r["unique_customers_approx"] <= r["tx_count"] for r in rows)
