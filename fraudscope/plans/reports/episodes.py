"""Attacks on customers: their fraud transactions, grouped by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.functions.calendar import MICROS_PER_HOUR
from fraudscope.plans.common import valid_feed

EPISODE_GAP_HOURS = 24


def fraud_episodes(tx: DataFrame, gap_hours: int = EPISODE_GAP_HOURS) -> DataFrame:
    """One row per episode, with the loss that a block after its first fraud would have avoided.

    A customer's fraud rows belong together as long as each comes at most
    ``gap_hours`` after the one before.  Rows within one span of that length
    always do, so they are first reduced to one row per customer and span.  The
    window by customer then grows with the time covered, not with the rows.
    """
    gap = gap_hours * MICROS_PER_HOUR
    us = F.unix_micros("timestamp")
    frauds = tx.where("is_fraud = 1").select("customer_id", "merchant_id", "timestamp", "amount", (us - F.pmod(us, F.lit(gap))).alias("span"))
    spans = frauds.groupBy("customer_id", "span").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    in_order = Window.partitionBy("customer_id").orderBy("span")
    spans = spans.withColumn("before", F.lag("last").over(in_order))
    continued = F.unix_micros("first") - F.unix_micros("before") <= gap
    spans = spans.withColumn("start", F.when(continued, None).otherwise(F.col("first")))
    spans = spans.select("customer_id", "span", F.last("start", ignorenulls=True).over(in_order).alias("started_at"))
    return (
        frauds.join(spans, ["customer_id", "span"])
        .groupBy("customer_id", "started_at")
        .agg(
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("fraud_count"),
            F.count_distinct("merchant_id").alias("merchant_count"),
            F.sum("amount").alias("fraud_amount"),
            F.sum(F.when(F.col("timestamp") > F.col("started_at"), F.col("amount")).otherwise(0.0)).alias("avoidable_amount"),
        )
    )


def fraud_episodes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_episodes(valid_feed(spark, tables_dir))
