"""What is known of a key at each instant: statistics over all its earlier rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from fraudscope.operators.timeline import Timeline

_MOMENTS = ("n", "mean", "var", "max")


def _moments(column: str) -> list[Column]:
    value = F.col(column).cast("double")
    return [F.count(value), F.avg(value), F.var_samp(value), F.max(value)]


def with_history(tl: Timeline, column: str, name: str, by: Sequence[str] = ()) -> Timeline:
    """Adds ``{name}_n``, ``_mean``, ``_std`` and ``_max`` of ``column`` over the key's earlier rows.

    Rows at the same instant, and the row itself, are not part of its history.
    Nulls are skipped.  Without earlier values the count is 0 and the rest is
    null; the (sample) deviation needs two.  ``by`` names columns that must be
    equal as well.

    Parts of a long timeline are joined by their means and squared deviations,
    which keeps the deviation exact where amounts are large and close together.
    """
    frame = Window.partitionBy(*tl.parts, *by).orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    names = [f"{name}_{m}" for m in _MOMENTS]
    n, mean, var, top = (F.col(c) for c in names)
    rows = tl.rows.withColumns({c: m.over(frame) for c, m in zip(names, _moments(column))})
    if tl.cuts is not None:
        keys = [*tl.parts, *by]
        parts = tl.rows.groupBy(*keys).agg(*[m.alias(c) for c, m in zip(names, _moments(column))])
        order = Window.partitionBy(tl.key, *by).orderBy("_part")
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        # Means are taken from the first part's, so that their squares stay small.
        start = F.first(mean, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        parts = parts.withColumn("_off", F.coalesce(mean - start, F.lit(0.0))).withColumn("_start", start)
        squares = F.coalesce((n - 1) * var, F.lit(0.0)) + n * F.col("_off") ** 2
        sums = {"_n": F.sum(n), "_sum": F.sum(n * F.col("_off")), "_squares": F.sum(squares), "_max": F.max(top)}
        parts = parts.select(*keys, "_start", *[s.over(before).alias(c) for c, s in sums.items()])
        # Null keys of ``by`` never meet here, as they have no history of their own.
        rows = rows.join(parts, keys, "left")
        old, inside = F.coalesce("_n", F.lit(0)), F.coalesce(mean - F.col("_start"), F.lit(0.0))
        both = old + n
        total = F.coalesce("_sum", F.lit(0.0)) + n * inside
        spread = F.coalesce("_squares", F.lit(0.0)) + F.coalesce((n - 1) * var, F.lit(0.0)) + n * inside**2 - total**2 / both
        rows = rows.withColumns({
            names[0]: both,
            names[1]: F.when(both > 0, F.col("_start") + total / both),
            names[2]: F.when(both > 1, F.greatest(spread, F.lit(0.0)) / (both - 1)),
            names[3]: F.greatest(top, "_max"),
        }).drop("_start", *sums)
    return tl.with_rows(rows.withColumn(f"{name}_std", F.when(n > 1, F.sqrt(var))).drop(names[2]))
