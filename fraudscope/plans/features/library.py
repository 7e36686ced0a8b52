"""The two feature sets: the 42-column feature library and the 14 rule features.

Both are one lazy plan per call.  Every time-ordered feature is computed on
one timeline (a single shuffle by customer), and
the entity profiles are aggregated once and joined back by key.  Profiles
can be passed in, so the same code builds training features (profiles of the
same rows) and scoring features (stored profiles; unseen keys get count 0
and NULL statistics).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions import calendar as cal
from fraudscope.operators import velocity
from fraudscope.operators.timeline import Timeline, seconds_between, with_previous
from fraudscope.plans.common import current_feed, shared_valid_feed
from fraudscope.plans.features.behaviour import KM_PER_DEGREE
from fraudscope.plans.features.profile_jobs import high_risk_category_flag
from fraudscope.plans.ingest import feed
from fraudscope.session import run_folder
from fraudscope.sources import transactions as txs

TEMPORAL = [
    "transaction_hour",
    "transaction_day_of_week",
    "transaction_day_of_month",
    "is_late_night",
    "is_weekend",
    "hour_sin",
    "hour_cos",
    "seconds_since_last_transaction",
]
VELOCITY = (
    [f"tx_count_{w}h" for w in velocity.ROLLING_HOURS]
    + [f"tx_amount_sum_{w}h" for w in velocity.ROLLING_HOURS]
    + [f"unique_merchants_{w}h" for w in velocity.ROLLING_HOURS]
    + ["velocity_acceleration"]
)
STATISTICAL = [
    "customer_amount_mean",
    "customer_amount_std",
    "customer_amount_min",
    "customer_amount_max",
    "customer_amount_median",
    "merchant_avg_amount",
    "merchant_std_amount",
    "merchant_tx_count",
    "amount_vs_personal_avg",
    "amount_zscore",
]
MERCHANT = ["merchant_fraud_rate", "is_high_risk_merchant", "is_new_merchant"]
CUSTOMER = ["customer_total_amount", "customer_tx_count", "customer_age_days", "avg_days_between_tx"]
INTERACTION = [
    "late_night_high_amount",
    "high_velocity_high_amount",
    "is_first_merchant_transaction",
    "customer_merchant_frequency",
]
FEATURES = TEMPORAL + VELOCITY + STATISTICAL + MERCHANT + CUSTOMER + INTERACTION

RULE_FEATURES = [
    "hour_of_day",
    "day_of_week",
    "is_weekend",
    "txn_count_24h",
    "high_velocity",
    "avg_amount",
    "std_amount",
    "max_amount",
    "amount_zscore",
    "is_amount_anomaly",
    "distance_from_prev",
    "time_since_prev",
    "speed",
    "impossible_travel",
]

KEY_COLUMNS = ["transaction_id", "customer_id", "merchant_id", "timestamp", "amount", "is_fraud"]

# Features selected when no model supplies its own list, most important first.
DEFAULT_SELECTED = [
    "transaction_hour",
    "is_late_night",
    "seconds_since_last_transaction",
    "tx_count_1h",
    "tx_count_24h",
    "amount_vs_personal_avg",
    "amount_zscore",
    "velocity_acceleration",
    "merchant_fraud_rate",
    "is_high_risk_merchant",
    "customer_merchant_frequency",
    "is_first_merchant_transaction",
    "late_night_high_amount",
    "high_velocity_high_amount",
]


def select_features(features: DataFrame, names: list[str] | None = None, n: int = 50) -> DataFrame:
    """The id plus the first ``n`` of ``names`` (a model's own order) or of the default list."""
    chosen = (names or DEFAULT_SELECTED)[:n]
    return features.select("transaction_id", *chosen)


def fit_library_profiles(tx: DataFrame) -> dict[str, DataFrame]:
    """Profiles of the given rows in the form :func:`build_features` joins."""
    return feed.fit_profiles(tx)


def build_features(
    tx: DataFrame,
    profiles: dict[str, DataFrame] | None = None,
    new_merchant_below: int = 100,
    velocity_above: int = 3,
    keep: list[str] | None = None,
    tie: str = "transaction_id",
) -> DataFrame:
    """Key columns plus the 42 library features, one row per input row.

    ``keep`` names extra input columns carried to the output; ``tie`` orders
    rows of a customer at the same instant (a unique column).
    """
    profiles = profiles or fit_library_profiles(tx)
    keep = [c for c in (keep or []) if c not in KEY_COLUMNS]
    extra = [c for c in [tie] if c not in KEY_COLUMNS and c not in keep]
    base = tx.select(*KEY_COLUMNS, "merchant_category", *keep, *extra)
    hours = velocity.ROLLING_HOURS
    tl = Timeline.build(base, hours=hours, tie=tie)
    tl = velocity.with_rolling(tl, hours)
    # The customer profile joins on the timeline's own partitioning.
    rows = with_previous(tl, [], per_key=profiles["customer"])

    merchant = profiles["merchant"]
    pairs = profiles["customer_merchant"]
    joined = (
        rows.join(merchant, "merchant_id", "left")
        .join(pairs, ["customer_id", "merchant_id"], "left")
    )
    mean = F.col("customer_amount_mean")
    high = F.coalesce(F.col("amount") > mean, F.lit(False))
    merchant_count = F.coalesce(F.col("merchant_tx_count"), F.lit(0)).cast("bigint")
    customer_count = F.coalesce(F.col("customer_tx_count"), F.lit(0)).cast("bigint")
    pair_count = F.coalesce(F.col("customer_merchant_frequency"), F.lit(0)).cast("bigint")
    cols = {
        "transaction_hour": cal.hour_of_day(),
        "transaction_day_of_week": cal.day_of_week(),
        "transaction_day_of_month": F.dayofmonth("timestamp"),
        "is_late_night": cal.is_late_night(),
        "is_weekend": cal.is_weekend(),
        "hour_sin": F.sin(cal.hour_angle()),
        "hour_cos": F.cos(cal.hour_angle()),
        "seconds_since_last_transaction": F.coalesce(seconds_between(F.col("_us"), F.col("prev__us")), F.lit(0.0)),
        "velocity_acceleration": F.col("tx_count_1h") / (F.col("tx_count_6h") + 1),
        "merchant_tx_count": merchant_count,
        "amount_vs_personal_avg": F.col("amount") / (mean + 1),
        "amount_zscore": (F.col("amount") - mean) / (F.col("customer_amount_std") + 1),
        "is_high_risk_merchant": high_risk_category_flag(),
        "is_new_merchant": (merchant_count < new_merchant_below).cast("int"),
        "customer_tx_count": customer_count,
        "avg_days_between_tx": F.col("customer_age_days") / (customer_count + 1),
        "late_night_high_amount": ((cal.is_late_night() == 1) & high).cast("int"),
        "high_velocity_high_amount": ((F.col("tx_count_1h") > velocity_above) & high).cast("int"),
        "is_first_merchant_transaction": (pair_count == 1).cast("int"),
        "customer_merchant_frequency": pair_count,
    }
    return joined.withColumns(cols).select(*KEY_COLUMNS, *keep, *FEATURES)


def build_rule_features(tx: DataFrame, insights: dict) -> DataFrame:
    """The 14 rule features, thresholds taken from the insights document."""
    base = tx.select(*KEY_COLUMNS, "latitude", "longitude")
    tl = Timeline.build(base, hours=[24])
    tl = velocity.with_prior(tl, "txn_count_24h", 24)
    rows = with_previous(tl, ["latitude", "longitude"])
    stats = base.groupBy("customer_id").agg(
        F.avg("amount").alias("avg_amount"), F.stddev_samp("amount").alias("std_amount"), F.max("amount").alias("max_amount")
    )
    joined = rows.join(stats, "customer_id", "left")
    spread = F.col("std_amount")
    z = F.when(spread.isNull() | (spread == 0), F.lit(0.0)).otherwise((F.col("amount") - F.col("avg_amount")) / spread)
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
    speed = (
        F.when(first, F.lit(0.0))
        .when(~located, F.lit(None).cast("double"))
        .when(gap_s == 0, F.lit(0.0))
        .otherwise(km / (gap_s / F.lit(3600.0)))
    )
    cols = {
        "hour_of_day": cal.hour_of_day(),
        "day_of_week": cal.day_of_week(),
        "is_weekend": cal.is_weekend(),
        "high_velocity": (F.col("txn_count_24h") > int(insights["velocity_threshold"])).cast("int"),
        "amount_zscore": z,
        "distance_from_prev": F.when(first, F.lit(0.0)).when(located, km),
        "time_since_prev": F.when(first, F.lit(0.0)).otherwise(gap_s),
        "speed": speed,
    }
    out = joined.withColumns(cols).withColumns(
        {
            "is_amount_anomaly": (F.abs("amount_zscore") > float(insights["amount_zscore_threshold"])).cast("int"),
            "impossible_travel": F.coalesce((F.col("speed") > float(insights["max_possible_speed"])).cast("int"), F.lit(0)),
        }
    )
    return out.select("transaction_id", *RULE_FEATURES)


# ---------------------------------------------------------------- jobs


def build_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the feature library for every valid transaction, write it, read it back."""
    path = os.path.join(run_folder(spark, "build_features"), "features")
    txs.write_table(build_features(shared_valid_feed(spark, tables_dir)), path)
    return spark.read.parquet(path)


def select_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The features that the model ranks highest, for every valid transaction."""
    return select_features(build_features(shared_valid_feed(spark, tables_dir)))


def build_rule_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the insights, read their thresholds back, build and write the rule features."""
    out = run_folder(spark, "build_rule_features")
    insights_path = os.path.join(out, "insights")
    feed.write_insights(feed.insights(current_feed(spark, tables_dir)), insights_path)
    settings = feed.insight_values(feed.read_insights(spark, insights_path))
    path = os.path.join(out, "features")
    txs.write_table(build_rule_features(shared_valid_feed(spark, tables_dir), settings), path)
    return spark.read.parquet(path)
