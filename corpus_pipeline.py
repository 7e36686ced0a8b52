"""From raw documents to tokens: the stages that make a training corpus.

Each stage takes (spark, docs, tables folder) and returns the documents it
keeps, with the columns of ``documents``; the last one adds their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm import bpe, decontaminate, language, near_copies, repeats
from fraudscope.llm.common import read_documents, tokenizer_path, written
from fraudscope.session import table_path


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without letters."""
    model = language.fit(docs, tokenizer_path("piece_bpe_32k.model"))
    if not model.languages:  # nothing was labelled, so that any text with letters may have a language
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.withColumn("_language", language.identify(F.col("text"), model))
    return found.where(F.col("_language.lang") != language.UNDETERMINED).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal or similar ones."""
    return near_copies.near_copies(docs).where("kept").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out long passages that occur more than once. A document made of nothing else goes."""
    cleaned = repeats.remove_repeats(docs).where("removal.n_removed = 0 or removal.n_removed < removal.n_words")
    text = F.when(F.col("removal.n_removed") > 0, F.col("removal.kept")).otherwise(F.col("text"))
    cleaned = cleaned.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(tables_dir, "benchmark"))
    return docs.where(F.size(decontaminate.find_overlaps(F.col("text"), benchmark)) == 0)


def encode_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each document's ``token_ids``, and whether they decode to its exact text."""
    encoded = bpe.encode_documents(docs, tokenizer_path("byte_bpe_50k.json"))
    return encoded.withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("language", identify_language),
    ("near_copies", drop_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_leaks", drop_contaminated),
    ("tokens", encode_text),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
