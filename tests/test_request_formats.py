"""Which made-up request bodies and items are accepted."""

import datetime
import json

import pytest
from fraudscope.sources.transactions import rejection_reasons

ITEM = {"transaction_id": "t", "customer_id": "c", "merchant_id": "m", "amount": 12.5, "timestamp": "2024-01-01T10:00:00Z"}


def test_ids_of_white_space_are_missing(spark):
    now = datetime.datetime(2024, 1, 1)
    rows = spark.createDataFrame([("\t", "m", now, 1.0), ("c", " \n", now, 1.0)], "customer_id string, merchant_id string, timestamp timestamp, amount double")
    assert [r[0] for r in rows.select(rejection_reasons()).collect()] == [["missing_customer_id"], ["missing_merchant_id"]]
