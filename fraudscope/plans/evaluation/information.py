"""How well single features separate fraud from genuine transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators.percentiles import exact_percentiles
from fraudscope.plans.common import shared_valid_feed
from fraudscope.plans.evaluation.drift import DECILES, SHARE_FLOOR
from fraudscope.plans.features.library import DEFAULT_SELECTED, build_features, select_features
from fraudscope.plans.model.training_set import training_set
from fraudscope.session import run_folder


def information_value(rows: DataFrame, names: list[str], floor: float = SHARE_FLOOR) -> DataFrame:
    """Information value of each named column of ``rows`` for ``is_fraud``; NULL without both classes.

    A feature is cut at its deciles, with missing values in a bin of their own,
    so that effects which rise and fall again count too.  0 means no difference
    between the classes.  Rows without a label are left out.
    """
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names])
    values = rows.where("is_fraud is not null").select("is_fraud", F.explode(pairs).alias("_f")).select("is_fraud", "_f.*")
    # One group per feature, each as large as the table: rank them directly.
    edges = exact_percentiles(values, "value", DECILES, by=["feature"], buffer_limit=0)
    edges = edges.select("feature", F.array(*DECILES).alias("edges"))  # one row per feature
    below = F.size(F.filter("edges", lambda edge: edge < F.col("value")))
    bins = values.join(F.broadcast(edges), "feature", "left").groupBy("feature", F.when(F.col("value").isNotNull(), below).alias("bin"))
    bins = bins.agg(F.count_if(F.col("is_fraud") == 0).alias("genuine"), F.count_if(F.col("is_fraud") == 1).alias("fraud"))
    totals = bins.groupBy("feature").agg(F.sum("genuine").alias("all_genuine"), F.sum("fraud").alias("all_fraud"))
    bins = bins.join(totals.where("all_genuine > 0 and all_fraud > 0"), "feature")
    g = F.greatest(F.col("genuine") / F.col("all_genuine"), F.lit(floor))
    f = F.greatest(F.col("fraud") / F.col("all_fraud"), F.lit(floor))
    found = bins.groupBy("feature").agg(F.sum((g - f) * F.log(g / f)).alias("information_value"))
    every = rows.sparkSession.createDataFrame([(n,) for n in names], "feature string")
    return every.join(found, "feature", "left")


def feature_information_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Information value of the selected features.

    The merchant's fraud rate is the one known before each transaction: over
    all rows it would hold the row's own label and look better than it is.
    """
    tx = shared_valid_feed(spark, tables_dir)
    features = select_features(build_features(tx)).drop("merchant_fraud_rate")
    known = training_set(tx).select("transaction_id", "is_fraud", "merchant_fraud_rate")
    folder = run_folder(spark, "information_value")
    features.join(known, "transaction_id").write.parquet(folder)
    return information_value(spark.read.parquet(folder), DEFAULT_SELECTED)
