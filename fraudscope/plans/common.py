"""Loading helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.session import table_path, use_utc
from fraudscope.sources import transactions as txs


def raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return txs.read_transactions(spark, table_path(tables_dir, "card_txns"))


def current_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each transaction, NaN amounts as NULL."""
    return txs.current_rows(raw_feed(spark, tables_dir))


def valid_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current transactions, the input of every feature job."""
    return txs.valid_rows(current_feed(spark, tables_dir))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))


# Feed columns the feature and model jobs read.
FEATURE_INPUT = [
    "transaction_id",
    "customer_id",
    "merchant_id",
    "timestamp",
    "amount",
    "is_fraud",
    "merchant_category",
    "latitude",
    "longitude",
]


def shared_valid_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid current rows, de-duplicated once and kept for a job's several branches.

    A job that joins profiles back onto the rows reads the feed in several
    branches; without this each branch would scan and shuffle it again.  The
    kept copy can be recomputed after a lost executor with the same result,
    because only exact copies tie on (transaction_id, ingested_at).
    """
    return _kept(valid_feed(spark, tables_dir).select(*FEATURE_INPUT))


def _kept(rows: DataFrame) -> DataFrame:
    from pyspark import StorageLevel

    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()
    return rows
