"""Customer and merchant profiles, attached to transactions or reported alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import profiles, velocity
from fraudscope.operators.timeline import Timeline
from fraudscope.plans.common import current_feed, valid_feed

# Merchant categories flagged as high risk; compared exactly as stored.
HIGH_RISK_CATEGORIES = ["gambling", "crypto", "cash_advance"]

# Row weight of fraud rows for the weighted boosted member.
POSITIVE_WEIGHT = 3.5


def customer_amount_stats(tx: DataFrame) -> DataFrame:
    return profiles.customer_amount_stats(tx.select("customer_id", "amount"))


def attach_customer_stats(tx: DataFrame, profile: DataFrame | None = None) -> DataFrame:
    """Customer amount profile per transaction, amount against it, smoothed z-score."""
    profile = profile if profile is not None else customer_amount_stats(tx)
    joined = profiles.attach(tx.select("transaction_id", "customer_id", "amount"), profile, "customer_id")
    return joined.select(
        "transaction_id",
        *profiles.CUSTOMER_STAT_COLUMNS,
        (F.col("amount") / (F.col("customer_amount_mean") + 1)).alias("amount_vs_personal_avg"),
        ((F.col("amount") - F.col("customer_amount_mean")) / (F.col("customer_amount_std") + 1)).alias("amount_zscore"),
    )


def merchant_amount_stats(tx: DataFrame) -> DataFrame:
    return profiles.merchant_amount_stats(tx.select("merchant_id", "amount", "is_fraud"))


def high_risk_category_flag(category: str = "merchant_category") -> Column:
    return F.coalesce(F.col(category).isin(*HIGH_RISK_CATEGORIES), F.lit(False)).cast("int")


def attach_merchant_stats(tx: DataFrame, profile: DataFrame | None = None, new_below: int = 100) -> DataFrame:
    """Merchant profile per transaction with the high-risk-category and new-merchant flags."""
    profile = profile if profile is not None else merchant_amount_stats(tx)
    joined = profiles.attach(tx.select("transaction_id", "merchant_id", "merchant_category"), profile, "merchant_id")
    return joined.select(
        "transaction_id",
        *profiles.MERCHANT_STAT_COLUMNS,
        high_risk_category_flag().alias("is_high_risk_merchant"),
        (F.coalesce(F.col("merchant_tx_count"), F.lit(0)) < new_below).cast("int").alias("is_new_merchant"),
    )


def customer_lifetime(tx: DataFrame) -> DataFrame:
    """Lifetime profile with average days between transactions."""
    life = profiles.customer_lifetime(tx.select("customer_id", "amount", "timestamp"))
    return life.withColumn(
        "avg_days_between_tx", F.col("customer_age_days") / (F.col("customer_tx_count") + 1)
    )


def approx_customer_amount_quantiles(tx: DataFrame) -> DataFrame:
    return profiles.approx_amount_quantiles(tx.select("customer_id", "amount"))


def class_weights(tx: DataFrame, positive_weight: float = POSITIVE_WEIGHT) -> DataFrame:
    """Row weights of labelled rows: fixed positive weight, and balanced n / (2 n_c)."""
    labelled = tx.where(F.col("is_fraud").isNotNull()).select("transaction_id", "is_fraud")
    # Two label values: the class sizes come back as literals.
    sizes = {r["is_fraud"]: r["n"] for r in labelled.groupBy("is_fraud").agg(F.count("*").alias("n")).collect()}
    n = sum(sizes.values())
    balanced = F.lit(None).cast("double")
    for label, size in sizes.items():
        balanced = F.when(F.col("is_fraud") == label, F.lit(n / (2.0 * size))).otherwise(balanced)
    return labelled.select(
        "transaction_id",
        "is_fraud",
        F.when(F.col("is_fraud") == 1, F.lit(positive_weight)).otherwise(F.lit(1.0)).alias("weight_positive"),
        balanced.alias("weight_balanced"),
    )


def segment_lift(
    tx: DataFrame, velocity_above: int = 10, new_below: int = 100, mid_range: tuple[float, float] = (500.0, 2000.0)
) -> DataFrame:
    """Fraud rate and lift of the segments the exploration calls risky."""
    base = tx.select("transaction_id", "customer_id", "merchant_id", "timestamp", "amount", "is_fraud")
    tl = Timeline.build(base, hours=[24])
    rows = velocity.with_prior(tl, "_prior", 24).rows
    merchants = base.groupBy("merchant_id").agg(F.count("*").alias("_merchant_rows"))
    pairs = profiles.customer_merchant_counts(base)
    joined = rows.join(merchants, "merchant_id", "left").join(pairs, ["customer_id", "merchant_id"], "left")
    lo, hi = mid_range
    segments = {
        "high_velocity": F.col("_prior") > velocity_above,
        "new_merchant": F.col("_merchant_rows") < new_below,
        "round_amount": (F.col("amount") % 100) == 0,
        "mid_range_amount": F.col("amount").between(lo, hi),
        "first_visit": F.col("customer_merchant_frequency") == 1,
    }
    aggs = [F.avg("is_fraud").alias("_overall")]
    for name, cond in segments.items():
        aggs.append(F.count_if(cond).alias(f"{name}__rows"))
        aggs.append(F.avg(F.when(cond, F.col("is_fraud"))).alias(f"{name}__rate"))
    wide = joined.agg(*aggs)
    long = wide.select(
        "_overall",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("segment"), F.col(f"{name}__rows").alias("rows"), F.col(f"{name}__rate").alias("fraud_rate"))
                    for name in segments
                ]
            )
        ).alias("_s"),
    )
    return long.select(
        "_s.segment", "_s.rows", "_s.fraud_rate", F.try_divide(F.col("_s.fraud_rate"), F.col("_overall")).alias("lift")
    )


# ---------------------------------------------------------------- jobs


def customer_amount_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_amount_stats(valid_feed(spark, tables_dir))


def attach_customer_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach_customer_stats(valid_feed(spark, tables_dir))


def merchant_amount_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_amount_stats(valid_feed(spark, tables_dir))


def attach_merchant_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attach_merchant_stats(valid_feed(spark, tables_dir))


def customer_lifetime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_lifetime(valid_feed(spark, tables_dir))


def approx_customer_amount_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_customer_amount_quantiles(valid_feed(spark, tables_dir))


def class_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_weights(current_feed(spark, tables_dir))


def segment_lift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_lift(valid_feed(spark, tables_dir))
