"""Small tables built by the tests themselves."""

from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from fraudscope.sources.transactions import TRANSACTION_SCHEMA

START = datetime(2024, 1, 1)


def transactions(spark: SparkSession, rows: list[dict]):
    """A transaction table from partial rows; missing columns are NULL."""
    names = [f.name for f in TRANSACTION_SCHEMA.fields]
    full = []
    for r in rows:
        r = dict(r)
        r.setdefault("ingested_at", r.get("timestamp") or START)
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


# The hand-worked timeline: one customer, times in hours after 2024-01-01 00:00.
TIMELINE = [
    ("1", 0, "M1", 10.0),
    ("2", 1, "M2", 20.0),
    ("3", 1, "M1", 30.0),
    ("4", 24, "M3", 40.0),
    ("5", 25, "M1", 50.0),
    ("6", 200, "M2", 60.0),
]


def timeline_table(spark: SparkSession):
    return transactions(
        spark,
        [
            {"transaction_id": tid, "customer_id": "C1", "merchant_id": m, "timestamp": at(h), "amount": a, "is_fraud": 0}
            for tid, h, m, a in TIMELINE
        ],
    )
