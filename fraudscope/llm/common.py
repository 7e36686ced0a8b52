"""Tables and tokenizer files that the text jobs read."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.session import run_folder, table_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python 1000 rows at a time, in this session, so that long ones do not fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def text_key(text: Column) -> Column:
    """128 bits that stand for a text; a null is the empty text."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"))


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows read back from a table in the shared folder, so that they are computed once."""
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
