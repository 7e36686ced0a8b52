"""Entity profiles and their many-to-one joins back onto transactions.

A profile is one ``groupBy`` per key (customer, merchant, customer-merchant
pair) with map-side partial aggregation, so a hot key costs one partial row
per task before the shuffle.  Attaching a profile is a left equi-join on its
key; adaptive execution broadcasts a small profile and splits skewed join
partitions of a large one.  The same operators serve training (profiles of
the same rows) and scoring (profiles read from storage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.functions.calendar import elapsed_days
from fraudscope.operators.percentiles import exact_percentiles

CUSTOMER_STAT_COLUMNS = [
    "customer_amount_mean",
    "customer_amount_std",
    "customer_amount_min",
    "customer_amount_max",
    "customer_amount_median",
]
MERCHANT_STAT_COLUMNS = ["merchant_avg_amount", "merchant_std_amount", "merchant_tx_count", "merchant_fraud_rate"]
LIFETIME_COLUMNS = ["customer_total_amount", "customer_tx_count", "first_tx", "last_tx", "customer_age_days"]


def customer_amount_stats(tx: DataFrame, median: bool = True) -> DataFrame:
    """Per customer: mean, sample std (NULL for one row), min, max and median of amount."""
    stats = tx.groupBy("customer_id").agg(
        F.avg("amount").alias("customer_amount_mean"),
        F.stddev_samp("amount").alias("customer_amount_std"),
        F.min("amount").alias("customer_amount_min"),
        F.max("amount").alias("customer_amount_max"),
    )
    if not median:
        return stats
    medians = exact_percentiles(tx, "amount", {"customer_amount_median": 0.5}, by=["customer_id"])
    return stats.join(medians, "customer_id", "left")


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per customer: exact count and approximate p50, p90, p99 of amount.

    ``percentile_approx`` keeps a bounded sketch per customer (rank error at
    most ``1 / accuracy`` of the count), so even the largest customer needs
    a fixed amount of memory.
    """
    qs = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        tx.groupBy("customer_id")
        .agg(F.count("*").alias("tx_count"), qs.alias("_q"))
        .select(
            "customer_id",
            "tx_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def merchant_amount_stats(tx: DataFrame) -> DataFrame:
    """Per merchant: mean and sample std of amount, row count, fraud rate of labelled rows."""
    return tx.groupBy("merchant_id").agg(
        F.avg("amount").alias("merchant_avg_amount"),
        F.stddev_samp("amount").alias("merchant_std_amount"),
        F.count("*").alias("merchant_tx_count"),
        F.avg("is_fraud").alias("merchant_fraud_rate"),
    )


def customer_lifetime(tx: DataFrame) -> DataFrame:
    """Per customer: total spend, count, first and last time, whole days between them."""
    return (
        tx.groupBy("customer_id")
        .agg(
            F.sum("amount").alias("customer_total_amount"),
            F.count("*").alias("customer_tx_count"),
            F.min("timestamp").alias("first_tx"),
            F.max("timestamp").alias("last_tx"),
        )
        .withColumn("customer_age_days", elapsed_days(F.col("first_tx"), F.col("last_tx")))
    )


def customer_merchant_counts(tx: DataFrame) -> DataFrame:
    """Rows per customer-merchant pair over the whole input."""
    return tx.groupBy("customer_id", "merchant_id").agg(F.count("*").alias("customer_merchant_frequency"))


def attach(tx: DataFrame, profile: DataFrame, key: list[str] | str) -> DataFrame:
    """Left-join a profile onto each transaction by its key."""
    return tx.join(profile, key, "left")
