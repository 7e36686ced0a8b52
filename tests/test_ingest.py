"""Request parsing, feed validation and incremental profile refresh."""

from datetime import datetime

from pyspark.sql import functions as F

from fraudscope.plans.ingest import feed
from tests.fixtures import at, transactions

# Request bodies below are made up for the test.
BODIES = [
    (1, '{"transaction_id": "T1", "customer_id": "C1", "merchant_id": "M1", "amount": 12.5, "timestamp": "2024-01-01T10:00:00Z"}'),
    (2, '{"transactions": [{"transaction_id": "T2", "customer_id": "C1", "merchant_id": "M1", "amount": "7", "timestamp": "2024-01-01 10:00:00"},'
        ' {"transaction_id": "T3", "customer_id": null, "merchant_id": "M1", "amount": 1, "timestamp": "2024-01-01T10:00:00+02:00"}]}'),
    (3, '{"transaction_id": "T4", "customer_id": "C1", "merchant_id": "M1", "amount": -3, "timestamp": "2024-01-01T10:00:00Z"}'),
    (4, '{"transaction_id": "T5", "customer_id": "C1", "merchant_id": "M1", "amount": 3, "timestamp": "not-a-date", "note": "x"}'),
    (5, '{"transactions": [{"transaction_id": "T6"'),
    (6, "[]"),
    (7, '{"transactions": []}'),
]


def test_validation_quarantines_current_invalid_versions(spark):
    raw = transactions(
        spark,
        [
            {"transaction_id": "A", "customer_id": "C", "merchant_id": "M", "timestamp": at(0), "amount": 5.0, "ingested_at": at(1)},
            {"transaction_id": "A", "customer_id": "C", "merchant_id": "M", "timestamp": at(0), "amount": -5.0, "ingested_at": at(2)},
            {"transaction_id": "B", "customer_id": " ", "merchant_id": "M", "timestamp": at(0), "amount": 5.0},
            {"transaction_id": "C", "customer_id": "C", "merchant_id": "M", "timestamp": at(0), "amount": float("nan")},
            {"transaction_id": "D", "customer_id": "C", "merchant_id": "M", "timestamp": at(0), "amount": 5.0},
            {"transaction_id": "D", "customer_id": "C", "merchant_id": "M", "timestamp": at(0), "amount": 5.0},
        ],
    )
    valid, quarantine = feed.validate_feed(raw)
    assert [r["transaction_id"] for r in valid.collect()] == ["D"]
    reasons = {r["transaction_id"]: r["reasons"] for r in quarantine.collect()}
    assert reasons == {"A": ["bad_amount"], "B": ["missing_customer_id"], "C": ["bad_amount"]}


def test_refresh_merge_equals_full_profile_and_is_idempotent(spark):
    rows = [
        {"transaction_id": "1", "customer_id": "C", "merchant_id": "M", "timestamp": at(0), "amount": 10.0, "ingested_at": at(0)},
        {"transaction_id": "2", "customer_id": "C", "merchant_id": "M", "timestamp": at(1), "amount": 90.0, "ingested_at": at(1)},
        {"transaction_id": "3", "customer_id": "D", "merchant_id": "M", "timestamp": at(1), "amount": 5.0, "ingested_at": at(1)},
    ]
    batch_rows = [
        {"transaction_id": "2", "customer_id": "C", "merchant_id": "M", "timestamp": at(1), "amount": 20.0, "ingested_at": at(5)},
        {"transaction_id": "4", "customer_id": "E", "merchant_id": "M", "timestamp": at(6), "amount": 7.0, "ingested_at": at(6)},
    ]
    stored = transactions(spark, rows)
    batch = transactions(spark, batch_rows)
    current = feed.txs.current_rows(stored)
    profile = feed.refreshable_profile(current)
    cur1, prof1 = feed.merge_batch(current, profile, batch)
    cur2, prof2 = feed.merge_batch(cur1, prof1, batch)
    full = feed.refreshable_profile(feed.txs.current_rows(stored.unionByName(batch)))

    def rows_of(df):
        return sorted(tuple(r) for r in df.select(*feed.REFRESHED_COLUMNS).collect())

    assert rows_of(prof1) == rows_of(full) == rows_of(prof2)
    c = {r["customer_id"]: r for r in prof1.collect()}
    assert c["C"]["customer_amount_max"] == 20.0 and c["D"]["customer_tx_count"] == 1
    assert prof1.where(F.col("customer_id") == "E").count() == 1
