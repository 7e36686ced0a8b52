"""Distribution reports: histograms, densities, quantiles, box plots, samples.

Quantiles are exact (linear interpolation between closest ranks) and come
from the distributed ranking in :mod:`fraudscope.operators.percentiles`, so
no group, and not the whole table, is buffered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators.density import gaussian_kde
from fraudscope.operators.histogram import equal_width_histogram
from fraudscope.operators.percentiles import exact_percentiles
from fraudscope.operators.sampling import smallest_by_hash
from fraudscope.plans.common import current_feed
from fraudscope.sources.transactions import CORE_COLUMNS

# Columns summarised by describe_columns.
DESCRIBED_COLUMNS = ["amount", "is_fraud", "latitude", "longitude"]


def amount_histogram(tx: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of every non-NULL amount."""
    return equal_width_histogram(tx, "amount", bins)


def amount_histogram_by_class(tx: DataFrame, bins: int = 30) -> DataFrame:
    """Amount histograms of fraud and genuine rows on one shared set of edges."""
    labelled = tx.where(F.col("is_fraud").isNotNull())
    return equal_width_histogram(labelled, "amount", bins, split_by=["is_fraud"])


def customer_activity_histogram(tx: DataFrame, bins: int = 50) -> DataFrame:
    """Histograms of rows per customer and of mean amount per customer."""
    per_customer = (
        tx.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("tx_count"), F.avg("amount").alias("avg_amount"))
    )
    measures = per_customer.select(
        F.explode(
            F.array(
                F.struct(F.lit("tx_count").alias("measure"), F.col("tx_count").cast("double").alias("value")),
                F.struct(F.lit("avg_amount").alias("measure"), F.col("avg_amount").alias("value")),
            )
        ).alias("_m")
    ).select("_m.measure", "_m.value")
    return equal_width_histogram(measures, "value", bins, edges_by=["measure"])


def merchant_volume_histogram(tx: DataFrame, bins: int = 50) -> DataFrame:
    """Histogram of rows per merchant (the empty string is a merchant)."""
    per_merchant = tx.where(F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(F.count("*").alias("tx_count"))
    return equal_width_histogram(per_merchant, "tx_count", bins)


def amount_quantile(tx: DataFrame, q: float) -> float | None:
    """The exact ``q`` quantile of all non-NULL amounts (one number)."""
    row = exact_percentiles(tx, "amount", {"q": q}).first()
    return None if row is None else row["q"]


def trim_above_quantile(tx: DataFrame, q: float = 0.95) -> DataFrame:
    """Transactions whose amount is strictly below the ``q`` quantile of amounts."""
    cut = amount_quantile(tx, q)
    if cut is None:
        return tx.sparkSession.createDataFrame([], "transaction_id string, amount double, q double")
    return tx.where(F.col("amount") < F.lit(cut)).select("transaction_id", "amount", F.lit(cut).alias("q"))


def amount_density(tx: DataFrame, grid: int = 200) -> DataFrame:
    return gaussian_kde(tx, "amount", grid)


def trimmed_amount_density(tx: DataFrame, q: float = 0.95, grid: int = 200) -> DataFrame:
    """Kernel density of the amounts strictly below the ``q`` quantile."""
    return gaussian_kde(trim_above_quantile(tx, q), "amount", grid)


def amount_box_stats(tx: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers and outlier counts of amount per fraud label."""
    values = tx.where(F.col("is_fraud").isNotNull() & F.col("amount").isNotNull()).select("is_fraud", "amount")
    # Two label groups, each a large share of the table: rank them directly.
    quart = exact_percentiles(values, "amount", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["is_fraud"], buffer_limit=0)
    quart = quart.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns(
        {
            "_fence_lo": F.col("q1") - F.lit(whisker) * F.col("iqr"),
            "_fence_hi": F.col("q3") + F.lit(whisker) * F.col("iqr"),
        }
    )
    # One row per label value (0 or 1): a tiny table joined to every value.
    fenced = values.join(F.broadcast(quart), "is_fraud")
    whiskers = fenced.groupBy("is_fraud").agg(
        F.count("*").alias("n"),
        F.min(F.when(F.col("amount") >= F.col("_fence_lo"), F.col("amount"))).alias("lower_whisker"),
        F.max(F.when(F.col("amount") <= F.col("_fence_hi"), F.col("amount"))).alias("upper_whisker"),
        F.count_if((F.col("amount") < F.col("_fence_lo")) | (F.col("amount") > F.col("_fence_hi"))).alias("outlier_count"),
    )
    return quart.join(whiskers, "is_fraud").select(
        "is_fraud", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outlier_count"
    )


def describe_columns(tx: DataFrame, columns: list[str] = DESCRIBED_COLUMNS) -> DataFrame:
    """Count, mean, deviation, min, quartiles and max of numeric columns."""
    spark = tx.sparkSession
    long = tx.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias("value"))
                    for c in columns
                ]
            )
        ).alias("_c")
    ).select("_c.column_name", "_c.value").where(F.col("value").isNotNull())
    moments = long.groupBy("column_name").agg(
        F.count("*").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    # One group per column, each as large as the table: rank them directly.
    quartiles = exact_percentiles(long, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=["column_name"], buffer_limit=0)
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        F.broadcast(names)
        .join(moments, "column_name", "left")
        .join(quartiles, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            "mean",
            "std",
            "min",
            "p25",
            "p50",
            "p75",
            "max",
        )
    )


def capped_sample(tx: DataFrame, n: int = 10000, seed: str = "42") -> DataFrame:
    """A seeded uniform sample of at most ``n`` current transactions."""
    return smallest_by_hash(tx.select(*CORE_COLUMNS), n, seed)


def balanced_sample(tx: DataFrame, seed: str = "42") -> DataFrame:
    """Every fraud row plus as many genuine rows, the genuine ones by seeded hash."""
    labelled = tx.where(F.col("is_fraud").isNotNull()).select(*CORE_COLUMNS)
    fraud = labelled.where(F.col("is_fraud") == 1)
    genuine = labelled.where(F.col("is_fraud") == 0)
    return fraud.unionByName(smallest_by_hash(genuine, fraud.count(), seed))


# ---------------------------------------------------------------- jobs


def amount_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_histogram(current_feed(spark, tables_dir))


def amount_histogram_by_class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_histogram_by_class(current_feed(spark, tables_dir))


def customer_activity_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_activity_histogram(current_feed(spark, tables_dir))


def merchant_volume_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merchant_volume_histogram(current_feed(spark, tables_dir))


def trim_above_quantile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trim_above_quantile(current_feed(spark, tables_dir))


def amount_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_density(current_feed(spark, tables_dir))


def trimmed_amount_density_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trimmed_amount_density(current_feed(spark, tables_dir))


def amount_box_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amount_box_stats(current_feed(spark, tables_dir))


def describe_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_columns(current_feed(spark, tables_dir))


def capped_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return capped_sample(current_feed(spark, tables_dir))


def balanced_sample_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return balanced_sample(current_feed(spark, tables_dir))
