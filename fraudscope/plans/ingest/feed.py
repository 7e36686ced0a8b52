"""Ingestion of the transaction feed, the insights document and stored profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudscope.operators import profiles
from fraudscope.operators.ranking import partition_count
from fraudscope.plans.common import current_feed, raw_feed
from fraudscope.plans.reports import summaries
from fraudscope.session import run_folder
from fraudscope.sources import transactions as txs

# Fixed settings published in the insights document next to the base rate.
INSIGHT_SETTINGS = {
    "high_risk_hours": [0, 1, 2, 3, 4, 5, 6],
    "velocity_threshold": 10,
    "high_risk_amount_range": [500, 2000],
    "new_merchant_threshold": 100,
    "amount_zscore_threshold": 3.0,
    "max_possible_speed": 1000.0,
}
INSIGHTS_SCHEMA = T.StructType(
    [
        T.StructField("fraud_base_rate", T.DoubleType()),
        T.StructField("high_risk_hours", T.ArrayType(T.IntegerType())),
        T.StructField("velocity_threshold", T.IntegerType()),
        T.StructField("high_risk_amount_range", T.ArrayType(T.IntegerType())),
        T.StructField("new_merchant_threshold", T.IntegerType()),
        T.StructField("amount_zscore_threshold", T.DoubleType()),
        T.StructField("max_possible_speed", T.DoubleType()),
    ]
)

# Training profiles see rows before this time; later rows are held out.
PROFILE_CUTOFF = "2024-06-01 00:00:00"
# Rows ingested before this time form the stored profile; later rows are a new batch.
REFRESH_CUT = "2024-05-01 00:00:00"

CUSTOMER_PROFILE_COLUMNS = [
    "customer_id",
    "customer_tx_count",
    "customer_total_amount",
    "customer_amount_mean",
    "customer_amount_min",
    "customer_amount_max",
    "customer_amount_std",
    "customer_amount_median",
    "first_tx",
    "last_tx",
    "customer_age_days",
]
REFRESHED_COLUMNS = [
    "customer_id",
    "customer_tx_count",
    "customer_total_amount",
    "customer_amount_min",
    "customer_amount_max",
    "customer_amount_mean",
    "first_tx",
    "last_tx",
]


# ---------------------------------------------------------------- ingestion


def validate_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the current versions into valid rows (with ``event_date``) and the quarantine."""
    cur = txs.current_rows(raw).withColumn("_reasons", txs.rejection_reasons())
    valid = cur.where(F.size("_reasons") == 0).drop("_reasons").withColumn("event_date", F.to_date("timestamp"))
    quarantine = cur.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    return valid, quarantine


def ingest_transactions(raw: DataFrame, table: str, quarantine_path: str) -> DataFrame:
    """Write valid current rows by event date (overwriting) and the quarantine; read the table back."""
    valid, quarantine = validate_feed(raw)
    # Range-partitioning on (date, id) keeps every writer on one or two dates,
    # so each date gets few files without sending a whole day to one task.
    spread = valid.repartitionByRange(partition_count(valid), "event_date", "transaction_id")
    txs.write_table(spread, table, partition_by=["event_date"])
    txs.write_table(quarantine, quarantine_path)
    spark = raw.sparkSession
    schema = T.StructType([*txs.TRANSACTION_SCHEMA.fields, T.StructField("event_date", T.DateType())])
    return spark.read.schema(schema).parquet(table)


def ingest_transactions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "ingest_transactions")
    return ingest_transactions(
        raw_feed(spark, tables_dir), os.path.join(out, "transactions"), os.path.join(out, "quarantine")
    )


# ---------------------------------------------------------------- insights


def insights(tx: DataFrame) -> DataFrame:
    """The one-row insights document: fraud base rate plus the fixed settings."""
    s = INSIGHT_SETTINGS
    return tx.where(F.col("is_fraud").isNotNull()).agg(F.avg("is_fraud").alias("fraud_base_rate")).select(
        "fraud_base_rate",
        F.array(*[F.lit(h) for h in s["high_risk_hours"]]).alias("high_risk_hours"),
        F.lit(s["velocity_threshold"]).alias("velocity_threshold"),
        F.array(*[F.lit(a) for a in s["high_risk_amount_range"]]).alias("high_risk_amount_range"),
        F.lit(s["new_merchant_threshold"]).alias("new_merchant_threshold"),
        F.lit(s["amount_zscore_threshold"]).alias("amount_zscore_threshold"),
        F.lit(s["max_possible_speed"]).alias("max_possible_speed"),
    )


def write_insights(doc: DataFrame, path: str) -> None:
    """The insights as a JSON document (one line, one file)."""
    doc.coalesce(1).write.mode("overwrite").json(path)


def read_insights(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INSIGHTS_SCHEMA).json(path)


def insight_values(doc: DataFrame) -> dict:
    """The insights document as a Python dict of settings (one row)."""
    return doc.first().asDict(recursive=True)


def eda_insights(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Explore the labelled feed, write raw rows, report tables and insights; read insights back."""
    cur = current_feed(spark, tables_dir)
    txs.write_table(raw_feed(spark, tables_dir), os.path.join(out, "raw_transactions"))
    reports = {
        "hourly_fraud_stats": summaries.hourly_fraud_stats(cur),
        "daily_fraud_stats": summaries.daily_fraud_stats(cur),
        "class_balance": summaries.class_balance(cur),
        "fraud_by_amount_band": summaries.fraud_by_amount_band(cur),
        "merchant_summary": summaries.merchant_summary(cur),
        "customer_summary": summaries.customer_summary(cur),
    }
    for name, report in reports.items():
        txs.write_table(report, os.path.join(out, "reports", name))
    path = os.path.join(out, "insights")
    write_insights(insights(cur), path)
    return read_insights(spark, path)


def eda_insights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return eda_insights(spark, tables_dir, run_folder(spark, "eda_insights"))


# ---------------------------------------------------------------- profiles


def customer_profile(valid: DataFrame) -> DataFrame:
    """Stored customer profile: counts, amount statistics and lifetime."""
    stats = profiles.customer_amount_stats(valid.select("customer_id", "amount"))
    life = profiles.customer_lifetime(valid.select("customer_id", "amount", "timestamp"))
    return life.join(stats, "customer_id").select(*CUSTOMER_PROFILE_COLUMNS)


def fit_profiles(valid: DataFrame) -> dict[str, DataFrame]:
    """Customer, merchant and customer-merchant profiles of the given rows."""
    return {
        "customer": customer_profile(valid),
        "merchant": profiles.merchant_amount_stats(valid.select("merchant_id", "amount", "is_fraud")),
        "customer_merchant": profiles.customer_merchant_counts(valid.select("customer_id", "merchant_id")),
    }


def store_profiles(fitted: dict[str, DataFrame], folder: str, model_version: str) -> dict[str, str]:
    """Write each profile stamped with the model version; return their paths."""
    paths = {}
    for name, df in fitted.items():
        paths[name] = os.path.join(folder, name)
        txs.write_table(df.withColumn("model_version", F.lit(model_version)), paths[name])
    return paths


def load_profiles(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(p).drop("model_version") for name, p in paths.items()}


def training_rows(valid: DataFrame, before: str = PROFILE_CUTOFF) -> DataFrame:
    return valid.where(F.col("timestamp") < F.to_timestamp(F.lit(before)))


def build_profiles(spark: SparkSession, tables_dir: str, out: str, model_version: str = "v1.0.0") -> DataFrame:
    valid = txs.valid_rows(current_feed(spark, tables_dir))
    paths = store_profiles(fit_profiles(training_rows(valid)), out, model_version)
    return spark.read.parquet(paths["customer"]).select(*CUSTOMER_PROFILE_COLUMNS)


def build_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_profiles(spark, tables_dir, run_folder(spark, "build_profiles"))


# ---------------------------------------------------------------- incremental refresh


def refreshable_profile(current: DataFrame) -> DataFrame:
    """The customer profile kept up to date by :func:`merge_batch` (valid current rows)."""
    valid = txs.valid_rows(current)
    return valid.groupBy("customer_id").agg(
        F.count("*").alias("customer_tx_count"),
        F.sum("amount").alias("customer_total_amount"),
        F.min("amount").alias("customer_amount_min"),
        F.max("amount").alias("customer_amount_max"),
        F.avg("amount").alias("customer_amount_mean"),
        F.min("timestamp").alias("first_tx"),
        F.max("timestamp").alias("last_tx"),
    )


def merge_batch(stored_current: DataFrame, stored_profile: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of feed rows into the stored current versions and profile.

    A re-sent transaction replaces its earlier version, so minimum and maximum
    cannot be patched in place: the customers touched by the batch (owners of
    the new rows and of the versions they replace) are recomputed from their
    current rows, and every other customer keeps its stored row.  Applying
    the same batch again changes nothing.
    """
    merged = txs.current_rows(stored_current.unionByName(batch.select(*stored_current.columns)))
    replaced = stored_current.join(batch.select("transaction_id").distinct(), "transaction_id", "left_semi")
    touched = (
        batch.select("customer_id")
        .unionByName(replaced.select("customer_id"))
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )
    recomputed = refreshable_profile(merged.join(touched, "customer_id", "left_semi"))
    kept = stored_profile.join(touched, "customer_id", "left_anti")
    return merged, kept.unionByName(recomputed.select(*kept.columns))


def refresh_profiles(spark: SparkSession, tables_dir: str, out: str, cut: str = REFRESH_CUT) -> DataFrame:
    """Store a profile of the rows ingested before ``cut``, then merge the rest in as a batch."""
    raw = raw_feed(spark, tables_dir)
    at_cut = F.to_timestamp(F.lit(cut))
    before, batch = raw.where(F.col("ingested_at") < at_cut), raw.where(F.col("ingested_at") >= at_cut)
    stored_current = txs.current_rows(before)
    txs.write_table(stored_current, os.path.join(out, "current_0"))
    txs.write_table(refreshable_profile(stored_current), os.path.join(out, "profile_0"))
    current, profile = merge_batch(
        spark.read.parquet(os.path.join(out, "current_0")), spark.read.parquet(os.path.join(out, "profile_0")), batch
    )
    txs.write_table(current, os.path.join(out, "current_1"))
    txs.write_table(profile, os.path.join(out, "profile_1"))
    return spark.read.parquet(os.path.join(out, "profile_1")).select(*REFRESHED_COLUMNS)


def refresh_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_profiles(spark, tables_dir, run_folder(spark, "refresh_profiles"))
