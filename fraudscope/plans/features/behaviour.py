"""Per-transaction behaviour features over the valid current rows.

Each job returns one row per valid transaction.  Time-ordered features run
on a :class:`~fraudscope.operators.timeline.Timeline`, so the
windows shuffle once by customer and a hot customer is spread
over many tasks.  Whole-customer statistics are aggregated and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions import calendar as cal
from fraudscope.operators import profiles, velocity
from fraudscope.operators.timeline import Timeline, seconds_between, with_previous
from fraudscope.plans.common import valid_feed

# Planar degrees-to-kilometres factor of the travel features.
KM_PER_DEGREE = 111.0


def calendar_features(tx: DataFrame) -> DataFrame:
    """Hour, weekday (Monday 0), day of month, late-night and weekend flags, hour sine and cosine."""
    return tx.select(
        "transaction_id",
        cal.hour_of_day().alias("transaction_hour"),
        cal.day_of_week().alias("transaction_day_of_week"),
        F.dayofmonth("timestamp").alias("transaction_day_of_month"),
        cal.is_late_night().alias("is_late_night"),
        cal.is_weekend().alias("is_weekend"),
        F.sin(cal.hour_angle()).alias("hour_sin"),
        F.cos(cal.hour_angle()).alias("hour_cos"),
    )


def previous_gap(tx: DataFrame) -> DataFrame:
    """Valid rows with ``gap_us``, microseconds since the customer's previous row (NULL first)."""
    tl = Timeline.build(tx.select("transaction_id", "customer_id", "timestamp"))
    prev = with_previous(tl, [])
    return prev.select("transaction_id", "customer_id", (F.col("_us") - F.col("prev__us")).alias("gap_us"))


def seconds_since_last(tx: DataFrame) -> DataFrame:
    """Seconds since the customer's previous transaction; 0 on the first."""
    gaps = previous_gap(tx)
    return gaps.select(
        "transaction_id",
        "customer_id",
        F.coalesce(F.col("gap_us") / F.lit(1_000_000.0), F.lit(0.0)).alias("seconds_since_last_transaction"),
    )


def hours_since_last(tx: DataFrame) -> DataFrame:
    """Hours since the customer's previous transaction; NULL on the first."""
    gaps = previous_gap(tx)
    return gaps.select("transaction_id", "customer_id", (F.col("gap_us") / F.lit(3.6e9)).alias("hours_since_last"))


def rolling_velocity(tx: DataFrame, hours: tuple[int, ...] = velocity.ROLLING_HOURS) -> DataFrame:
    """Count, amount sum and distinct merchants over ``[t - w, t)`` for each window."""
    tl = Timeline.build(
        tx.select("transaction_id", "customer_id", "merchant_id", "timestamp", "amount"),
        hours=hours,
    )
    names = [f"{total}_{w}h" for total in ("tx_count", "tx_amount_sum", "unique_merchants") for w in hours]
    out = velocity.with_rolling(tl, hours).rows.select("transaction_id", *names)
    if 1 in hours and 6 in hours:
        out = out.withColumn("velocity_acceleration", F.col("tx_count_1h") / (F.col("tx_count_6h") + 1))
    return out


def trailing_activity(tx: DataFrame, hours: int = 24) -> DataFrame:
    """Count and amount over ``(t - 24h, t]`` up to and including the row."""
    tl = Timeline.build(tx.select("transaction_id", "customer_id", "timestamp", "amount"), hours=[hours])
    rows = velocity.with_trailing(tl, hours).rows
    return rows.select("transaction_id", f"tx_count_{hours}h", f"amount_sum_{hours}h")


def prior_count_24h(tx: DataFrame, above: int = 10, hours: int = 24) -> DataFrame:
    """Earlier rows in ``[t - 24h, t]`` and the high-velocity flag."""
    tl = Timeline.build(tx.select("transaction_id", "customer_id", "timestamp"), hours=[hours])
    rows = velocity.with_prior(tl, "txn_count_24h", hours).rows
    return rows.select(
        "transaction_id", "txn_count_24h", (F.col("txn_count_24h") > above).cast("int").alias("high_velocity")
    )


def customer_zscore(tx: DataFrame, above: float = 3.0) -> DataFrame:
    """(amount - mean) / std within the customer; 0 for one row or no spread."""
    stats = profiles.customer_amount_stats(tx.select("customer_id", "amount"), median=False)
    joined = profiles.attach(tx.select("transaction_id", "customer_id", "amount"), stats, "customer_id")
    spread = F.col("customer_amount_std")
    z = F.when(spread.isNull() | (spread == 0), F.lit(0.0)).otherwise(
        (F.col("amount") - F.col("customer_amount_mean")) / spread
    )
    return joined.select("transaction_id", z.alias("amount_zscore")).withColumn(
        "is_amount_anomaly", (F.abs("amount_zscore") > above).cast("int")
    )


def customer_merchant_frequency(tx: DataFrame) -> DataFrame:
    """Rows of the transaction's customer-merchant pair, and whether it is the only one."""
    pairs = profiles.customer_merchant_counts(tx)
    joined = profiles.attach(tx.select("transaction_id", "customer_id", "merchant_id"), pairs, ["customer_id", "merchant_id"])
    return joined.select(
        "transaction_id",
        "customer_merchant_frequency",
        (F.col("customer_merchant_frequency") == 1).cast("int").alias("is_first_merchant_transaction"),
    )


def travel_features(tx: DataFrame, max_kmh: float = 1000.0) -> DataFrame:
    """Planar distance, time and speed from the customer's previous transaction."""
    tl = Timeline.build(tx.select("transaction_id", "customer_id", "timestamp", "latitude", "longitude"))
    prev = with_previous(tl, ["latitude", "longitude"])
    first = F.col("prev__us").isNull()
    gap_s = seconds_between(F.col("_us"), F.col("prev__us"))
    located = (
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("prev_latitude").isNotNull()
        & F.col("prev_longitude").isNotNull()
    )
    km = F.lit(KM_PER_DEGREE) * F.sqrt(
        (F.col("latitude") - F.col("prev_latitude")) ** 2 + (F.col("longitude") - F.col("prev_longitude")) ** 2
    )
    distance = F.when(first, F.lit(0.0)).when(located, km)
    time_since = F.when(first, F.lit(0.0)).otherwise(gap_s)
    speed = (
        F.when(first, F.lit(0.0))
        .when(~located, F.lit(None).cast("double"))
        .when(gap_s == 0, F.lit(0.0))
        .otherwise(km / (gap_s / F.lit(3600.0)))
    )
    out = prev.select(
        "transaction_id",
        distance.alias("distance_from_prev"),
        time_since.alias("time_since_prev"),
        speed.alias("speed"),
    )
    return out.withColumn("impossible_travel", F.coalesce((F.col("speed") > max_kmh).cast("int"), F.lit(0)))


def interaction_flags(tx: DataFrame, velocity_above: int = 3) -> DataFrame:
    """Late night with high amount, high velocity with high amount, only visit to the merchant."""
    base = tx.select("transaction_id", "customer_id", "merchant_id", "timestamp", "amount")
    means = base.groupBy("customer_id").agg(F.avg("amount").alias("_mean"))
    pairs = profiles.customer_merchant_counts(base)
    tl = Timeline.build(base, hours=[1])
    counts = velocity.with_totals(tl, {"_count_1h": velocity.Total("count", 1)}).rows.select(
        "transaction_id", "customer_id", "merchant_id", "timestamp", "amount", "_count_1h"
    )
    joined = counts.join(means, "customer_id", "left").join(pairs, ["customer_id", "merchant_id"], "left")
    high = F.col("amount") > F.col("_mean")
    return joined.select(
        "transaction_id",
        F.coalesce((cal.is_late_night() == 1) & high, F.lit(False)).cast("int").alias("late_night_high_amount"),
        F.coalesce((F.col("_count_1h") > velocity_above) & high, F.lit(False)).cast("int").alias("high_velocity_high_amount"),
        (F.col("customer_merchant_frequency") == 1).cast("int").alias("is_first_merchant_transaction"),
    )


# ---------------------------------------------------------------- jobs


def calendar_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar_features(valid_feed(spark, tables_dir))


def seconds_since_last_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seconds_since_last(valid_feed(spark, tables_dir))


def hours_since_last_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hours_since_last(valid_feed(spark, tables_dir))


def rolling_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_velocity(valid_feed(spark, tables_dir))


def trailing_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trailing_activity(valid_feed(spark, tables_dir))


def prior_count_24h_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prior_count_24h(valid_feed(spark, tables_dir))


def customer_zscore_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_zscore(valid_feed(spark, tables_dir))


def customer_merchant_frequency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_merchant_frequency(valid_feed(spark, tables_dir))


def travel_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return travel_features(valid_feed(spark, tables_dir))


def interaction_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interaction_flags(valid_feed(spark, tables_dir))
