"""Load a text export of the feed into the typed feed table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.sources.text_feed import read_text_feed
from fraudscope.sources.transactions import TRANSACTION_COLUMNS


def import_text_feed(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Write the readable records of ``source`` under ``folder``/feed, and the others with their reason under /unreadable.

    Copies of a version (equal ``transaction_id`` and ``ingested_at``) are
    stored once.  Invalid transactions stay, as the feed table has them too.
    """
    work = os.path.join(folder, "records")
    # Parsed once, since one file is one task.
    read_text_feed(spark, source).write.parquet(work)
    records = spark.read.parquet(work)
    records.where("reason is not null").select("reason", "record").write.parquet(os.path.join(folder, "unreadable"))
    path = os.path.join(folder, "feed")
    rows = records.where(F.col("reason").isNull()).select(*TRANSACTION_COLUMNS)
    rows.dropDuplicates(["transaction_id", "ingested_at"]).write.parquet(path)
    return spark.read.parquet(path)
