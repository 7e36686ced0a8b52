"""Gaussian kernel density on an evenly spaced grid, Scott's bandwidth.

Two passes over the values: one aggregation for n, the sample deviation and
the range (a single row, read back as literals), then one aggregation that
adds every value's kernel at each grid point.  The grid is a fixed-size
literal, and Spark sums kernels per task before combining the partial sums.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gaussian_kde(values: DataFrame, value: str, grid: int = 200) -> DataFrame:
    """Rows ``point`` (0 to grid-1), ``x``, ``density``.

    Bandwidth ``h = s * n^(-1/5)``.  Fewer than two values, or no spread,
    give no rows.
    """
    spark = values.sparkSession
    v = values.select(F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    stats = v.agg(
        F.count("*").alias("n"), F.stddev_samp("_v").alias("s"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
    ).first()
    schema = "point int, x double, density double"
    n, s, lo, hi = stats["n"], stats["s"], stats["lo"], stats["hi"]
    if n is None or n < 2 or s is None or s == 0:
        return spark.createDataFrame([], schema)
    h = s * n ** (-1.0 / 5.0)
    step = (hi - lo) / (grid - 1)
    xs = [lo + i * step for i in range(grid)]
    inv = 1.0 / (2.0 * h * h)
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    # Each value meets the fixed grid through a literal array; partial sums per
    # grid point are combined map-side, so only ``grid`` rows per task shuffle.
    points = F.posexplode(F.array(*[F.lit(x) for x in xs])).alias("point", "x")
    kernels = v.select("_v", points).select(
        F.col("point").cast("int").alias("point"), "x", F.exp(-((F.col("_v") - F.col("x")) ** 2) * F.lit(inv)).alias("_k")
    )
    return kernels.groupBy("point", "x").agg((F.sum("_k") * F.lit(norm)).alias("density"))
