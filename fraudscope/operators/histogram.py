"""Equal-width histograms with every bin present.

Edges come from one aggregation of the minimum and maximum per edge group;
that table has one row per group.  Counting is a single ``groupBy`` on the
bin number with map-side partial counts, so skewed values cost nothing
extra.  Bin ``i`` (1-based) covers ``[lo + (i-1)w, lo + iw)``; the last bin
also holds the maximum, and when all values are equal they fall in bin 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(
    df: DataFrame,
    value: str,
    bins: int,
    edges_by: Sequence[str] = (),
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Counts per bin.

    ``edges_by`` columns get edges of their own; ``split_by`` columns share
    the edges of their ``edges_by`` group.  Output columns: edges_by,
    split_by, ``bin``, ``bin_low``, ``bin_high``, ``count``; one row per
    group combination present and bin 1 to ``bins``.
    """
    edges_by, split_by = list(edges_by), list(split_by)
    values = df.select(*edges_by, *split_by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    edges = values.groupBy(*edges_by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    edges = edges.withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    if not edges_by:
        # Overall edges are one row: read them back and use them as literals.
        row = edges.first()
        edges = df.sparkSession.createDataFrame([(row["_lo"], row["_hi"], row["_w"])], "_lo double, _hi double, _w double")
    bin_of = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.lit(bins))
    )
    if edges_by:
        with_edges = values.join(edges, edges_by)
    else:
        with_edges = values.withColumns({"_lo": F.lit(row["_lo"]).cast("double"), "_w": F.lit(row["_w"]).cast("double")})
    counts = with_edges.groupBy(*edges_by, *split_by, bin_of.alias("bin")).agg(F.count("*").alias("count"))

    groups = values.select(*edges_by, *split_by).distinct() if (edges_by or split_by) else None
    all_bins = F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    if edges_by:
        frame = groups.join(edges, edges_by)
    elif groups is not None:
        frame = groups.withColumns({"_lo": F.lit(row["_lo"]).cast("double"), "_w": F.lit(row["_w"]).cast("double")})
    else:
        frame = edges
    frame = frame.select(*edges_by, *split_by, "_lo", "_w", all_bins)
    return (
        frame.join(counts, [*edges_by, *split_by, "bin"], "left")
        .select(
            *edges_by,
            *split_by,
            "bin",
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        )
    )
