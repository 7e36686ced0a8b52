"""Labelled training rows with what was known before each transaction."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators.history import with_history
from fraudscope.operators.timeline import PART_ROWS, Timeline
from fraudscope.plans.common import valid_feed
from fraudscope.session import run_folder
from fraudscope.sources import transactions as txs

VALIDATION_FROM = "2024-05-01 00:00:00"
TEST_FROM = "2024-06-01 00:00:00"


def training_set(tx: DataFrame, validation_from: str = VALIDATION_FROM, test_from: str = TEST_FROM, part_rows: int = PART_ROWS) -> DataFrame:
    """One row per labelled transaction, with its customer's and merchant's history.

    The history is all valid rows with an earlier time, labelled or not.  So
    neither later rows nor the row's own label reach a history column, and a
    model learns from what it will know when it scores.
    """
    rows = tx.select("transaction_id", "customer_id", "merchant_id", "timestamp", "amount", "is_fraud")
    customers = with_history(Timeline.build(rows, part_rows=part_rows), "amount", "customer")
    customers = with_history(customers, "amount", "pair", by=["merchant_id"])
    known = customers.rows.drop("_us", "_part", "pair_mean", "pair_std", "pair_max")
    merchants = Timeline.build(known, key="merchant_id", part_rows=part_rows)
    merchants = with_history(with_history(merchants, "amount", "merchant"), "is_fraud", "label")
    time = F.col("timestamp")
    split = F.when(time < F.to_timestamp(F.lit(validation_from)), "train").when(time < F.to_timestamp(F.lit(test_from)), "validation")
    return merchants.rows.where("is_fraud is not null").select(
        "transaction_id",
        split.otherwise("test").alias("split"),
        "is_fraud",
        "amount",
        F.col("customer_n").alias("customer_tx_count"),
        F.col("customer_mean").alias("customer_amount_mean"),
        F.col("customer_std").alias("customer_amount_std"),
        F.col("customer_max").alias("customer_amount_max"),
        F.col("merchant_n").alias("merchant_tx_count"),
        F.col("merchant_mean").alias("merchant_avg_amount"),
        F.col("label_mean").alias("merchant_fraud_rate"),
        F.col("pair_n").alias("customer_merchant_frequency"),
    )


def build_training_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the training set and read it back."""
    path = os.path.join(run_folder(spark, "build_training_set"), "rows")
    txs.write_table(training_set(valid_feed(spark, tables_dir)), path, partition_by=None)
    return spark.read.parquet(path)
