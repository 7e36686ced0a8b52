"""Counts, rates and per-entity summaries of the current transaction feed.

Each report is an operator over the current rows (``tx``) and a job of
``(spark, tables_dir)`` that reads the feed and runs it.  All aggregations
are plain ``groupBy`` plans, so Spark combines partial results on the map
side before shuffling and a hot customer or merchant never sits in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.functions.calendar import (
    day_of_week,
    elapsed_days,
    exact_mean,
    exact_sum,
    hour_of_day,
    is_late_night,
    round_half_even,
    rounded_ratio,
)
from fraudscope.functions.binning import bin_right_closed
from fraudscope.operators.ranking import global_row_number
from fraudscope.plans.common import current_feed, raw_feed
from fraudscope.session import table_path



def _fraud():
    return F.col("is_fraud") == 1

# Amount bands, right-closed: (0, 100], (100, 500], (500, 1000], (1000, 5000], (5000, 10000], above 10000.
AMOUNT_BANDS = [
    ("0-100", 0.0, 100.0),
    ("100-500", 100.0, 500.0),
    ("500-1K", 500.0, 1000.0),
    ("1K-5K", 1000.0, 5000.0),
    ("5K-10K", 5000.0, 10000.0),
    ("10K+", 10000.0, None),
]

# Merchant fraud-rate tiers, right-closed on the rate rounded to 4 places.
RISK_TIERS = [
    ("Very Low", 0.0, 0.01),
    ("Low", 0.01, 0.02),
    ("Medium", 0.02, 0.05),
    ("High", 0.05, 0.10),
    ("Very High", 0.10, 1.0),
]


# ---------------------------------------------------------------- by period


def hourly_fraud_stats(tx: DataFrame) -> DataFrame:
    """Per UTC hour: fraud count, labelled count, fraud rate and mean amount."""
    rate = rounded_ratio(F.count_if(_fraud()), F.count("is_fraud"), 4)
    return (
        tx.where(F.col("timestamp").isNotNull())
        .groupBy(hour_of_day().alias("hour"))
        .agg(
            F.count_if(_fraud()).alias("fraud_count"),
            F.count("is_fraud").alias("total_count"),
            rate.alias("fraud_rate"),
            exact_mean("amount", 4).alias("avg_amount"),
        )
        .withColumn("fraud_rate_pct", F.col("fraud_rate") * 100)
    )


def daily_fraud_stats(tx: DataFrame) -> DataFrame:
    """Per UTC date with rows: fraud count, labelled count and fraud rate."""
    return (
        tx.where(F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.count_if(_fraud()).alias("fraud_count"), F.count("is_fraud").alias("total_count"))
        .withColumn("fraud_rate", F.try_divide(F.col("fraud_count"), F.col("total_count")))
    )


def counts_by_hour(tx: DataFrame) -> DataFrame:
    """Rows per UTC hour and fraud label (NULL label its own group)."""
    return (
        tx.where(F.col("timestamp").isNotNull())
        .groupBy(hour_of_day().alias("hour"), "is_fraud")
        .agg(F.count("*").alias("row_count"))
    )


def counts_by_weekday(tx: DataFrame) -> DataFrame:
    """Rows per weekday (Monday 0) and fraud label."""
    return (
        tx.where(F.col("timestamp").isNotNull())
        .groupBy(day_of_week().alias("day_of_week"), "is_fraud")
        .agg(F.count("*").alias("row_count"))
    )


def night_vs_day_fraud(tx: DataFrame) -> DataFrame:
    """Fraud rate at night (hours 0-6) against the rest of the day, in one pass."""
    night = is_late_night() == 1
    return (
        tx.where(F.col("timestamp").isNotNull() & F.col("is_fraud").isNotNull())
        .agg(
            F.avg(F.when(night, F.col("is_fraud"))).alias("night_fraud_rate"),
            F.avg(F.when(~night, F.col("is_fraud"))).alias("day_fraud_rate"),
            F.count_if(night).alias("night_count"),
            F.count_if(~night).alias("day_count"),
        )
    )


# ---------------------------------------------------------------- whole feed


def dataset_overview(raw: DataFrame) -> DataFrame:
    """Size and time range of every stored row, copies and invalid rows included."""
    return raw.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("distinct_transactions"),
        F.lit(len(raw.columns)).cast("int").alias("column_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )


def missing_counts(raw: DataFrame, only_missing: bool = False) -> DataFrame:
    """Missing values per column (NULL, or NaN in a double column), in one scan."""
    kinds = {f.name: f.dataType for f in raw.schema.fields}

    def missing(name: str):
        cond = F.col(name).isNull()
        if isinstance(kinds[name], (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(name)
        return F.count_if(cond)

    names = list(raw.columns)
    wide = raw.agg(F.count("*").alias("_rows"), *[missing(c).alias(c) for c in names])
    long = wide.select(
        "_rows",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_count")) for c in names])).alias("_m"),
    ).select(
        "_m.column_name",
        "_m.missing_count",
        F.try_divide(F.col("_m.missing_count"), F.col("_rows")).alias("missing_share"),
    )
    return long.where(F.col("missing_count") > 0) if only_missing else long


def class_balance(tx: DataFrame) -> DataFrame:
    """Rows per fraud label, with each label's share of the labelled rows."""
    per_label = tx.groupBy("is_fraud").agg(F.count("*").alias("row_count"))
    # At most three rows (0, 1, NULL): the labelled total is a tiny window.
    labelled = F.sum(F.when(F.col("is_fraud").isNotNull(), F.col("row_count"))).over(Window.partitionBy(F.lit(0)))
    return per_label.withColumn(
        "share", F.when(F.col("is_fraud").isNotNull(), F.try_divide(F.col("row_count"), labelled))
    )


def repeat_customers(tx: DataFrame) -> DataFrame:
    """Customers, those with more than one row, and their percentage."""
    per_customer = tx.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
    return per_customer.agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("count") > 1).alias("repeat_customers"),
    ).withColumn("repeat_pct", F.try_divide(F.col("repeat_customers") * 100.0, F.col("customers")))


def fraud_by_amount_band(tx: DataFrame) -> DataFrame:
    """Rows and fraud rate per right-closed amount band; empty bands stay."""
    spark = tx.sparkSession
    edges = [lo for _, lo, _ in AMOUNT_BANDS] + [float("inf")]
    band = bin_right_closed(F.col("amount"), edges, list(range(1, len(AMOUNT_BANDS) + 1))).cast("int")
    per_band = (
        tx.select(band.alias("band_order"), "is_fraud")
        .where(F.col("band_order").isNotNull())
        .groupBy("band_order")
        .agg(F.count("*").alias("row_count"), F.avg("is_fraud").alias("fraud_rate"))
    )
    bands = spark.createDataFrame(
        [(name, i) for i, (name, _, _) in enumerate(AMOUNT_BANDS, start=1)], "band string, band_order int"
    )
    return (
        F.broadcast(bands)
        .join(per_band, "band_order", "left")
        .select("band", "band_order", F.coalesce("row_count", F.lit(0)).alias("row_count"), "fraud_rate")
    )


# ---------------------------------------------------------------- customers


def customer_summary(tx: DataFrame) -> DataFrame:
    """Per customer: count, amount mean, deviation and total, fraud rate, lifetime."""
    return (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("tx_count"),
            exact_mean("amount", 2).alias("avg_amount"),
            round_half_even(F.stddev_samp("amount"), 2).alias("std_amount"),
            exact_sum("amount", 2).alias("total_amount"),
            rounded_ratio(F.sum("is_fraud"), F.count("is_fraud"), 2).alias("fraud_rate"),
            F.min("timestamp").alias("first_tx"),
            F.max("timestamp").alias("last_tx"),
        )
        .withColumn("lifetime_days", elapsed_days(F.col("first_tx"), F.col("last_tx")))
    )


def high_risk_customers(tx: DataFrame, above: float = 0.1) -> DataFrame:
    """Customers whose rounded fraud rate exceeds ``above``."""
    return customer_summary(tx).where(F.col("fraud_rate") > above)


# ---------------------------------------------------------------- merchants


def merchant_summary(tx: DataFrame) -> DataFrame:
    """Per merchant: count, mean amount, volume, fraud count and rate, customers."""
    return (
        tx.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("tx_count"),
            exact_mean("amount", 4).alias("avg_amount"),
            exact_sum("amount", 4).alias("total_volume"),
            F.count_if(_fraud()).alias("fraud_count"),
            rounded_ratio(F.sum("is_fraud"), F.count("is_fraud"), 4).alias("fraud_rate"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )


def _merchant_rates(tx: DataFrame) -> DataFrame:
    return (
        tx.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(
            F.count("*").alias("tx_count"),
            F.count_if(_fraud()).alias("fraud_count"),
            rounded_ratio(F.sum("is_fraud"), F.count("is_fraud"), 4).alias("fraud_rate"),
        )
    )


def merchant_risk_tiers(tx: DataFrame) -> DataFrame:
    """Merchants and their share in five right-closed fraud-rate tiers."""
    spark = tx.sparkSession
    edges = [lo for _, lo, _ in RISK_TIERS] + [RISK_TIERS[-1][2]]
    tier = bin_right_closed(F.col("fraud_rate"), edges, list(range(1, len(RISK_TIERS) + 1))).cast("int")
    per_tier = (
        _merchant_rates(tx)
        .select(tier.alias("tier_order"))
        .where(F.col("tier_order").isNotNull())
        .groupBy("tier_order")
        .agg(F.count("*").alias("merchant_count"))
    )
    tiers = spark.createDataFrame(
        [(name, i) for i, (name, _, _) in enumerate(RISK_TIERS, start=1)], "tier string, tier_order int"
    )
    counted = F.broadcast(tiers).join(per_tier, "tier_order", "left").select(
        "tier", "tier_order", F.coalesce("merchant_count", F.lit(0)).alias("merchant_count")
    )
    # Five rows: the total over tiers is a tiny window.
    total = F.sum("merchant_count").over(Window.partitionBy(F.lit(0)))
    return counted.select(
        "tier", "merchant_count", F.try_divide(F.col("merchant_count").cast("double"), total).alias("share")
    )


def top_fraud_merchants(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the highest fraud percentage, no minimum volume."""
    per_merchant = (
        tx.where(F.col("merchant_id").isNotNull() & F.col("is_fraud").isNotNull())
        .groupBy("merchant_id")
        .agg((F.avg("is_fraud") * 100).alias("fraud_pct"), F.count("*").alias("labelled_count"))
    )
    top = per_merchant.orderBy(F.col("fraud_pct").desc(), "merchant_id").limit(k)
    # At most k rows remain, so numbering them in one task is fine.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("fraud_pct").desc(), "merchant_id")
    return top.withColumn("rank", F.row_number().over(order))


def high_risk_merchants(tx: DataFrame, min_rate: float = 0.05, min_count: int = 100) -> DataFrame:
    """Merchants above both thresholds, ranked by fraud rate."""
    qualifying = _merchant_rates(tx).where((F.col("fraud_rate") > min_rate) & (F.col("tx_count") > min_count))
    return global_row_number(qualifying, [F.col("fraud_rate").desc(), F.col("merchant_id")])


def riskiest_categories(tx: DataFrame, min_labelled: int = 100, k: int = 15) -> DataFrame:
    """Categories (as stored) with enough labelled rows, top ``k`` by fraud rate."""
    per_category = (
        tx.where(F.col("merchant_category").isNotNull() & F.col("is_fraud").isNotNull())
        .groupBy(F.col("merchant_category").alias("category"))
        .agg(F.count("*").alias("labelled_count"), F.avg("is_fraud").alias("fraud_rate"))
        .where(F.col("labelled_count") > min_labelled)
    )
    top = per_category.orderBy(F.col("fraud_rate").desc(), "category").limit(k)
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("fraud_rate").desc(), "category")
    return top.withColumn("rank", F.row_number().over(order))


def _category_name(name: str):
    """One spelling per category: trimmed, in lower case, words joined by single underscores."""
    trimmed = F.regexp_replace(name, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return F.regexp_replace(F.lower(trimmed), "[ _]+", "_")


def category_normalised_risk(tx: DataFrame, codes: DataFrame) -> DataFrame:
    """Fraud rate of each category as stored, next to that of all its spellings and codes together.

    ``codes`` names the category of 4-digit codes; a code that it does not
    name stands for itself.  Names are normalised after counting, so the
    work on text and the join see one row per stored category.
    """
    stored = (
        tx.where("merchant_category is not null and is_fraud is not null")
        .groupBy("merchant_category")
        .agg(F.count("*").alias("stored_count"), F.sum("is_fraud").alias("_frauds"))
        .withColumn("_name", _category_name("merchant_category"))
        .where("_name != ''")
    )
    named = codes.select(F.col("code").alias("_name"), _category_name("category").alias("_coded")).where("_coded != ''")
    named = named.where(F.col("_name").rlike(r"\A[0-9]{4}\z")).groupBy("_name").agg(F.min("_coded").alias("_coded"))
    merged = Window.partitionBy("category")
    return (
        stored.join(named, "_name", "left")
        .withColumn("category", F.coalesce("_coded", "_name"))
        .withColumn("labelled_count", F.sum("stored_count").over(merged))
        .withColumn("fraud_rate", F.sum("_frauds").over(merged) / F.col("labelled_count"))
        .withColumn("stored_fraud_rate", F.col("_frauds") / F.col("stored_count"))
        .select("merchant_category", "category", "stored_count", "stored_fraud_rate", "labelled_count", "fraud_rate")
    )


def merchant_fraud_concentration(tx: DataFrame, top_share: float = 0.05) -> DataFrame:
    """Share of all fraud carried by the top ``top_share`` of merchants by fraud count."""
    per_merchant = (
        tx.where(F.col("merchant_id").isNotNull() & F.col("is_fraud").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count_if(_fraud()).alias("fraud_count"))
    )
    totals = per_merchant.agg(F.count("*").alias("merchant_count"), F.sum("fraud_count").alias("total_fraud_count")).first()
    merchants = totals["merchant_count"]
    total_fraud = totals["total_fraud_count"] or 0
    k = math.ceil(merchants * top_share)
    ranked = global_row_number(per_merchant, [F.col("fraud_count").desc(), F.col("merchant_id")], "_rank")
    top = ranked.where(F.col("_rank") <= k).agg(F.coalesce(F.sum("fraud_count"), F.lit(0)).alias("top_fraud_count"))
    return top.select(
        F.lit(merchants).cast("bigint").alias("merchant_count"),
        F.lit(k).cast("bigint").alias("top_merchants"),
        F.col("top_fraud_count").cast("bigint"),
        F.lit(total_fraud).cast("bigint").alias("total_fraud_count"),
        F.try_divide(F.col("top_fraud_count").cast("double"), F.lit(total_fraud)).alias("fraud_share"),
    )


def approx_merchant_unique_customers(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per merchant by HyperLogLog++, capped by the row count.

    The sketch has a fixed size per merchant, so memory stays bounded however
    many customers a merchant has.
    """
    return (
        tx.where(F.col("customer_id").isNotNull() & F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count("*").alias("tx_count"), F.approx_count_distinct("customer_id", rsd).alias("_approx"))
        .select("merchant_id", "tx_count", F.least("_approx", "tx_count").alias("unique_customers_approx"))
    )


# ---------------------------------------------------------------- jobs


def hourly_fraud_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_fraud_stats(current_feed(spark, tables_dir))


def daily_fraud_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_fraud_stats(current_feed(spark, tables_dir))


def counts_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts_by_hour(current_feed(spark, tables_dir))


def counts_by_weekday_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts_by_weekday(current_feed(spark, tables_dir))


def night_vs_day_fraud_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return night_vs_day_fraud(current_feed(spark, tables_dir))


def dataset_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dataset_overview(raw_feed(spark, tables_dir))


def missing_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_counts(raw_feed(spark, tables_dir))


def class_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_balance(current_feed(spark, tables_dir))


def repeat_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_customers(current_feed(spark, tables_dir))


def fraud_by_amount_band_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_by_amount_band(current_feed(spark, tables_dir))


def customer_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_summary(current_feed(spark, tables_dir))


def high_risk_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_risk_customers(current_feed(spark, tables_dir))


def merchant_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_summary(current_feed(spark, tables_dir))


def merchant_risk_tiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_risk_tiers(current_feed(spark, tables_dir))


def top_fraud_merchants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_fraud_merchants(current_feed(spark, tables_dir))


def high_risk_merchants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_risk_merchants(current_feed(spark, tables_dir))


def riskiest_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return riskiest_categories(current_feed(spark, tables_dir))


def category_normalised_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_normalised_risk(current_feed(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "category_codes")))


def merchant_fraud_concentration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_fraud_concentration(current_feed(spark, tables_dir))


def approx_merchant_unique_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_merchant_unique_customers(current_feed(spark, tables_dir))
