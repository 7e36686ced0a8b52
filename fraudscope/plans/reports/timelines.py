"""Reports built on customer timelines of the current feed.

Rows without a customer or a time are left out; amounts may be NULL.  The
time-ordered measures come from the timeline operators, so the hot
customer is processed in many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.functions.calendar import hour_of_day
from fraudscope.operators import velocity
from fraudscope.operators.histogram import equal_width_histogram
from fraudscope.operators.timeline import Timeline, timeline_positions, with_previous
from fraudscope.plans.common import current_feed
from fraudscope.session import run_folder
from fraudscope.sources.transactions import write_table

# Features of the correlation report, in output order.
CORRELATION_FEATURES = ["amount", "hour", "tx_count_24h", "amount_sum_24h", "hours_since_last", "is_fraud"]


def _on_timeline(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull())


def hours_since_previous(tx: DataFrame) -> DataFrame:
    """Rows with ``hours_since_last`` (NULL for a customer's first row)."""
    base = _on_timeline(tx).select("transaction_id", "customer_id", "timestamp", "amount", "is_fraud")
    prev = with_previous(Timeline.build(base), [])
    return prev.withColumn("hours_since_last", (F.col("_us") - F.col("prev__us")) / F.lit(3.6e9)).drop(
        "_us", "prev__us"
    )


def gap_by_class(tx: DataFrame) -> DataFrame:
    """Mean hours since the previous transaction, per fraud label."""
    gaps = hours_since_previous(tx).where(F.col("hours_since_last").isNotNull() & F.col("is_fraud").isNotNull())
    return gaps.groupBy("is_fraud").agg(
        F.count("*").alias("rows"), F.avg("hours_since_last").alias("mean_hours_since_last")
    )


def gap_histogram_by_class(tx: DataFrame, below: float = 48.0, bins: int = 48) -> DataFrame:
    """Histograms of gaps under ``below`` hours, fraud against genuine, shared edges."""
    gaps = hours_since_previous(tx).where(
        (F.col("hours_since_last") < below) & F.col("is_fraud").isNotNull()
    )
    return equal_width_histogram(gaps, "hours_since_last", bins, split_by=["is_fraud"])


def trailing_day_activity(tx: DataFrame) -> DataFrame:
    """Rows with the trailing 24-hour count and amount sum, and hours since the previous row.

    Both come from one timeline: one shuffle by customer.
    """
    base = _on_timeline(tx).select("transaction_id", "customer_id", "timestamp", "amount", "is_fraud")
    tl = Timeline.build(base, hours=[24])
    totals = {
        "tx_count_24h": velocity.Total("count", 24, "", False),
        "amount_sum_24h": velocity.Total("sum", 24, "amount", False),
        "_amounts": velocity.Total("count", 24, "amount", False),
    }
    tl = velocity.with_totals(tl, totals)
    peers_so_far = tl.peers.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = tl.rows.withColumn("_peer_sum", F.sum("amount").over(peers_so_far))
    # The 24-hour sum skips NULL amounts and is NULL only when every amount in the frame is.
    known = (F.col("_amounts") > 0) | F.col("_peer_sum").isNotNull()
    rows = rows.withColumns(
        {
            "tx_count_24h": F.col("tx_count_24h") + F.row_number().over(tl.peers),
            "amount_sum_24h": F.when(known, F.col("amount_sum_24h") + F.coalesce("_peer_sum", F.lit(0.0))),
        }
    )
    prev = with_previous(tl.with_rows(rows.drop("_amounts")), [])
    return prev.withColumn("hours_since_last", (F.col("_us") - F.col("prev__us")) / F.lit(3.6e9)).drop(
        "_peer_sum", "_us", "prev__us"
    )


def fraud_by_velocity(tx: DataFrame, limit: int = 20) -> DataFrame:
    """Fraud rate for each of the ``limit`` smallest trailing 24-hour counts."""
    counts = trailing_day_activity(tx).groupBy("tx_count_24h").agg(
        F.count("*").alias("row_count"), F.avg("is_fraud").alias("fraud_rate")
    )
    return counts.orderBy("tx_count_24h").limit(limit)


def correlation_features(tx: DataFrame) -> DataFrame:
    """The six correlation features per row, rows missing any of them dropped."""
    rows = trailing_day_activity(tx).select(
        F.col("amount"),
        hour_of_day().cast("double").alias("hour"),
        F.col("tx_count_24h").cast("double").alias("tx_count_24h"),
        F.col("amount_sum_24h"),
        F.col("hours_since_last"),
        F.col("is_fraud").cast("double").alias("is_fraud"),
    )
    return rows.na.drop(subset=CORRELATION_FEATURES)


def _pearson(a: str, b: str):
    # try_divide gives NULL instead of failing when a feature is constant.
    r = F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
    # Rounding can carry r just past 1, and off 1 for a feature with itself.
    return F.when(r.isNotNull(), F.lit(1.0) if a == b else F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(tx: DataFrame) -> DataFrame:
    """Pearson correlation of every ordered pair of the six features, one pass."""
    feats = correlation_features(tx)
    pairs = [(a, b) for i, a in enumerate(CORRELATION_FEATURES) for b in CORRELATION_FEATURES[i:]]
    wide = feats.agg(*[_pearson(a, b).alias(f"{a}__{b}") for a, b in pairs])
    cells = []
    for a, b in pairs:
        cells.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), F.col(f"{a}__{b}").alias("r")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"), F.col(f"{a}__{b}").alias("r")))
    return wide.select(F.explode(F.array(*cells)).alias("_c")).select("_c.feature_a", "_c.feature_b", "_c.r")


def label_correlations(tx: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Features ranked by absolute correlation with the label (NULL last, then by name)."""
    feats = correlation_features(tx)
    others = [c for c in CORRELATION_FEATURES if c != label]
    wide = feats.agg(*[_pearson(c, label).alias(c) for c in others])
    long = wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("r")) for c in others])).alias("_c")
    ).select("_c.feature", "_c.r", F.abs("_c.r").alias("abs_r"))
    # Five rows: ranking them in one task is fine.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("abs_r").desc_nulls_last(), "feature")
    return long.withColumn("rank", F.row_number().over(order))


def customer_timeline(tx: DataFrame) -> DataFrame:
    """Each customer's transactions numbered in (time, id) order."""
    base = _on_timeline(tx).select("customer_id", "transaction_id", "timestamp", "amount")
    numbered = timeline_positions(Timeline.build(base))
    return numbered.select("customer_id", "transaction_id", "timestamp", "amount", "seq")


def write_customer_timeline(timeline: DataFrame, path: str) -> None:
    """Write the timeline sorted by customer and time (range-partitioned, sorted files)."""
    order = ["customer_id", "seq"]
    write_table(timeline.repartitionByRange(*order).sortWithinPartitions(*order), path)


# ---------------------------------------------------------------- jobs


def gap_by_class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gap_by_class(current_feed(spark, tables_dir))


def gap_histogram_by_class_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gap_histogram_by_class(current_feed(spark, tables_dir))


def fraud_by_velocity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fraud_by_velocity(current_feed(spark, tables_dir))


def correlation_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation_matrix(current_feed(spark, tables_dir))


def label_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_correlations(current_feed(spark, tables_dir))


def customer_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number each customer's transactions, write the export sorted, and read it back."""
    path = run_folder(spark, "customer_timeline")
    write_customer_timeline(customer_timeline(current_feed(spark, tables_dir)), path)
    return spark.read.parquet(path)

