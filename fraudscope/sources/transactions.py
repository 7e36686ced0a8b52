"""The card transaction feed: canonical schema, current versions, validity.

The feed arrives in ingestion order with exact copies and re-sent
corrections.  Every job works on the *current* version of each
``transaction_id`` (its row with the latest ``ingested_at``), and most on the
*valid* current rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("merchant_category", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("ip_address", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# Columns every transaction-level feature job starts from.
CORE_COLUMNS = ["transaction_id", "customer_id", "merchant_id", "timestamp", "amount", "is_fraud"]


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Scan the feed with its canonical schema (every stored row)."""
    return spark.read.schema(TRANSACTION_SCHEMA).parquet(path)


def coerce_timestamp(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Parse the time column unless it already is a timestamp (text is read in the session zone)."""
    kind = df.schema[column].dataType
    if isinstance(kind, T.TimestampType):
        return df
    if isinstance(kind, T.TimestampNTZType):
        return df.withColumn(column, F.col(column).cast("timestamp"))
    return df.withColumn(column, F.col(column).try_cast("timestamp"))


def nan_to_null(column: str) -> Column:
    """A double column with NaN turned into NULL."""
    return F.nanvl(F.col(column), F.lit(None).cast("double")).alias(column)


def current_rows(raw: DataFrame) -> DataFrame:
    """Keep the latest ingested version of each transaction_id.

    Exact copies collapse into one row, and a re-sent correction replaces the
    earlier version.  NaN amounts become NULL.  One shuffle on the id, which
    is nearly unique, so no task holds more than a handful of versions.
    """
    latest = Window.partitionBy("transaction_id").orderBy(F.col("ingested_at").desc())
    cols = [nan_to_null(c) if c == "amount" else F.col(c) for c in raw.columns]
    return (
        raw.withColumn("_version", F.row_number().over(latest))
        .where(F.col("_version") == 1)
        .select(*cols)
    )


def _blank(column: str) -> Column:
    """Whether a text is empty apart from white space of any kind."""
    return F.col(column).rlike(r"^\s*$")


def valid_condition(nonblank_ids: bool = False) -> Column:
    """The rule a transaction must pass to be featurised or scored."""
    cond = (
        F.col("customer_id").isNotNull()
        & F.col("merchant_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("amount").isNotNull()
        & ~F.isnan("amount")
        & (F.col("amount") > 0)
    )
    if nonblank_ids:
        cond = cond & ~_blank("customer_id") & ~_blank("merchant_id")
    return cond


def rejection_reasons() -> Column:
    """Why a row fails validation, as an array of reason codes (empty if valid)."""
    return F.array_compact(
        F.array(
            F.when(F.col("customer_id").isNull() | _blank("customer_id"), F.lit("missing_customer_id")),
            F.when(F.col("merchant_id").isNull() | _blank("merchant_id"), F.lit("missing_merchant_id")),
            F.when(F.col("timestamp").isNull(), F.lit("missing_timestamp")),
            F.when(
                F.col("amount").isNull() | F.isnan("amount") | (F.col("amount") <= 0),
                F.lit("bad_amount"),
            ),
        )
    )


def valid_rows(current: DataFrame, nonblank_ids: bool = False) -> DataFrame:
    """Valid current rows; see :func:`valid_condition`."""
    return current.where(valid_condition(nonblank_ids))


def load_current(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Current versions of the feed, optionally only some columns."""
    cur = current_rows(read_transactions(spark, path))
    return cur.select(*columns) if columns else cur


def load_valid(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Valid current rows of the feed, optionally only some columns."""
    cur = valid_rows(current_rows(read_transactions(spark, path)))
    return cur.select(*columns) if columns else cur


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table, optionally partitioned by columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
