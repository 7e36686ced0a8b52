"""Exact percentiles with linear interpolation, per group or overall.

Spark's exact ``percentile`` keeps every value of a group in one buffer, so a
hot customer (or the whole table, for an overall quantile) would sit in one
task.  Groups small enough to buffer still use it; the rest are ranked with
a distributed sort instead: rows are
range-partitioned on (group, value), numbered inside each sorted partition,
and a small table of per-partition counts turns local numbers into ranks
within the group.  Only the two rows around each requested rank are then
picked out and interpolated, as ``lo + (hi - lo) * frac`` with the position
``q * (n - 1)`` (the "closest ranks" definition).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.operators.ranking import sorted_positions


# Groups up to this many values are buffered by Spark's own percentile aggregate.
BUFFER_LIMIT = 100_000


def exact_percentiles(
    df: DataFrame,
    value: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    buffer_limit: int = BUFFER_LIMIT,
) -> DataFrame:
    """One row per group in ``by`` holding a column per entry of ``quantiles``.

    NULL values are ignored; groups without values are absent.  With no
    ``by`` the result is one row (or none for an empty input).  Groups of
    at most ``buffer_limit`` values use the ``percentile`` aggregate, whose
    buffer is then bounded; larger groups are ranked by a distributed sort.
    Pass ``buffer_limit=0`` when every group is as large as the table (one
    group per column or per label), which skips the size check.
    """
    by = list(by)
    values = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not by or buffer_limit <= 0:
        return _ranked_percentiles(values, quantiles, by)
    sizes = values.groupBy(*by).agg(F.count("*").alias("_n"))
    hot = sizes.where(F.col("_n") > buffer_limit).select(*by)
    names = list(quantiles)
    buffered = values.groupBy(*by).agg(F.percentile("_v", [float(q) for q in quantiles.values()]).alias("_p"))
    buffered = buffered.select(*by, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
    if hot.limit(1).count() == 0:
        return buffered
    # At most rows / buffer_limit hot groups exist, so their keys are a small broadcast.
    hot_keys = F.broadcast(hot)
    small = values.join(hot_keys, by, "left_anti")
    large = values.join(hot_keys, by, "left_semi")
    small_out = small.groupBy(*by).agg(F.percentile("_v", [float(q) for q in quantiles.values()]).alias("_p"))
    small_out = small_out.select(*by, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
    return small_out.unionByName(_ranked_percentiles(large, quantiles, by))


def _ranked_percentiles(values: DataFrame, quantiles: Mapping[str, float], by: list[str]) -> DataFrame:
    """Percentiles of ``_v`` by a distributed sort and per-partition offsets."""
    names = list(quantiles)
    ranked = sorted_positions(values, [*by, "_v"])

    chunks = ranked.groupBy(*by, "_pid").agg(
        F.count("*").alias("_cnt"), F.min("_pos").alias("_start")
    )
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    earlier = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))).withColumn(
        "_n", F.sum("_cnt").over(group)
    )

    wanted = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("_q"),
                    F.lit(side).alias("_side"),
                    (F.floor(F.lit(float(q)) * (F.col("_n") - 1)) if side == "lo" else F.ceil(F.lit(float(q)) * (F.col("_n") - 1))).alias("_rank"),
                    (F.lit(float(q)) * (F.col("_n") - 1) - F.floor(F.lit(float(q)) * (F.col("_n") - 1))).alias("_frac"),
                )
                for name, q in quantiles.items()
                for side in ("lo", "hi")
            ]
        )
    )
    targets = (
        chunks.select(*by, "_cnt", "_start", "_before", wanted.alias("_t"))
        .select(*by, "_cnt", "_start", "_before", "_t.*")
        .where((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_cnt")))
        .select(*by, "_q", "_side", "_frac", (F.col("_start") + F.col("_rank") - F.col("_before")).alias("_pos"))
    )
    picked = targets.join(ranked.select("_pos", "_v"), "_pos")
    per_quantile = picked.groupBy(*by, "_q").agg(
        F.max(F.when(F.col("_side") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col("_v"))).alias("_hi"),
        F.max("_frac").alias("_frac"),
    )
    interpolated = per_quantile.select(
        *by, "_q", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac")).alias("_value")
    )
    if by:
        return interpolated.groupBy(*by).pivot("_q", names).agg(F.first("_value"))
    return interpolated.groupBy(F.lit(0).alias("_one")).pivot("_q", names).agg(F.first("_value")).drop("_one")
