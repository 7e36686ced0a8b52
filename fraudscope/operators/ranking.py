"""Positions in a total order without funnelling rows through one task.

A window with no partition key (``row_number().over(Window.orderBy(...))``)
moves every row into a single task.  Here the rows are range-partitioned on
the order instead, numbered inside each sorted partition, and shifted by the
sizes of the partitions before them.  The table of partition sizes has one
row per partition, so it is small by construction and safe to broadcast.

Range bounds come from sampling, so two evaluations of the same plan can cut
the order at different places.  The numbered rows are therefore checkpointed
to the session's checkpoint folder once, and both the partition sizes and
the rows are read from that copy; a lost executor cannot make them disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.session import checkpoint_root


def partition_count(df: DataFrame) -> int:
    """The session's shuffle partition count (the default when it is not a number)."""
    value = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return int(value) if str(value).isdigit() else 200


def sorted_positions(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``; add ``_pid`` and a rising ``_pos``.

    ``_pos`` grows with the order inside each partition, and partitions hold
    consecutive ranges of the order.
    """
    checkpoint_root(df.sparkSession)
    numbered = (
        df.repartitionByRange(partition_count(df), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    return numbered.checkpoint(eager=True)


def global_row_number(df: DataFrame, order: list[Column | str], name: str = "rank") -> DataFrame:
    """Add ``name``, the 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.
    """
    ranked = sorted_positions(df, order)
    sizes = ranked.groupBy("_pid").agg(F.count("*").alias("_cnt"), F.min("_pos").alias("_start"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    return (
        ranked.join(F.broadcast(offsets.select("_pid", "_start", "_before")), "_pid")
        .withColumn(name, (F.col("_before") + F.col("_pos") - F.col("_start") + 1).cast("int"))
        .drop("_pid", "_pos", "_start", "_before")
    )
