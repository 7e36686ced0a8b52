"""Per-customer timelines cut by number of rows, for skew-safe windows.

A window partitioned by customer alone puts each customer in one task, and a
payment-facilitator account can hold a large share of all rows.  So the
timeline of a customer with more than ``part_rows`` rows is cut into parts of
consecutive minutes that hold about so many rows each.  Windows run inside a
part, and what earlier parts contribute is carried in from small tables with
one row per part.  Most feeds have few such customers or none; then no part
is cut, nothing is carried, and a window is a plain window by customer.

Results do not depend on where the parts are cut.  A minute is never divided,
so that only more than ``part_rows`` rows of one customer in one minute make a
larger part.

Order within a customer is (event time in microseconds, transaction_id).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fraudscope.session import checkpoint_root

PART_ROWS = 500_000
MOST_CUTS = 1_000_000  # a longer table of cuts is not broadcast
MINUTE = 60_000_000


@dataclass(frozen=True)
class Timeline:
    """Rows of customers in time.

    ``rows`` has the input columns, ``_us`` (event micros) and, where timelines
    are cut, ``_part``, which counts a customer's parts.  ``cuts`` holds the
    first microsecond of each part (``_starts``) of the customers in several
    parts; it is None when there are none.
    """

    rows: DataFrame
    key: str
    tie: str
    cuts: DataFrame | None = None

    @classmethod
    def build(
        cls,
        df: DataFrame,
        hours: Sequence[int] = (),
        part_rows: int = PART_ROWS,
        key: str = "customer_id",
        ts: str = "timestamp",
        tie: str = "transaction_id",
    ) -> Timeline:
        """Lay out ``df``.

        ``hours`` are the lengths of the totals to come: a row adds to the work
        when it leaves each.  The rows are checkpointed, since they are read
        once to find busy customers and again for the windows.
        """
        checkpoint_root(df.sparkSession)
        rows = df.withColumn("_us", F.unix_micros(F.col(ts))).checkpoint()
        cuts = _cuts(rows.select(key, "_us"), key, hours, part_rows)
        if cuts is None:
            return cls(rows, key, tie)
        rows = rows.join(cuts, key, "left").withColumn("_part", part_at(F.col("_us"))).drop("_starts")
        return cls(rows, key, tie, cuts)

    def with_rows(self, rows: DataFrame) -> Timeline:
        """The timeline with columns added to its rows."""
        return replace(self, rows=rows)

    @property
    def parts(self) -> list[str]:
        """Columns that tell which part a row is in."""
        return [self.key] if self.cuts is None else [self.key, "_part"]

    @property
    def seq(self) -> WindowSpec:
        """The part's rows in time order, ties by id."""
        return Window.partitionBy(*self.parts).orderBy("_us", self.tie)

    @property
    def peers(self) -> WindowSpec:
        """Rows at the same instant, by id (same partitioning, no new shuffle)."""
        return Window.partitionBy(*self.parts, "_us").orderBy(self.tie)


def part_at(us: Column) -> Column:
    """The part that holds a time; customers in one part have no ``_starts``."""
    return F.coalesce(F.size(F.filter("_starts", lambda start: start <= us)), F.lit(0))


def _cuts(rows: DataFrame, key: str, hours: Sequence[int], part_rows: int) -> DataFrame | None:
    """Starts of the parts of each customer with more than ``part_rows`` rows; a few rows per ``part_rows`` input rows."""
    busy = rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > part_rows).select(key).checkpoint()
    if busy.isEmpty():
        return None
    minutes = rows.join(busy, key, "left_semi").groupBy(key, F.floor(F.col("_us") / MINUTE).alias("_minute")).agg(F.count("*").alias("_n"))
    # A row counts where it arrives and where it leaves each total.
    moves = F.explode(F.array(*[F.col("_minute") + 60 * h for h in (0, *hours)]))
    load = minutes.select(key, moves.alias("_minute"), "_n").groupBy(key, "_minute").agg(F.sum("_n").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy(key).orderBy("_minute")) - F.col("_n")
    parts = load.withColumn("_part", F.floor(before / part_rows)).groupBy(key, "_part").agg(F.min("_minute").alias("_minute"))
    cuts = parts.groupBy(key).agg(F.sort_array(F.collect_list(F.col("_minute") * MINUTE)).alias("_starts")).checkpoint()
    return F.broadcast(cuts) if cuts.agg(F.sum(F.size("_starts"))).first()[0] <= MOST_CUTS else cuts


def with_previous(
    timeline: Timeline,
    columns: Sequence[str],
    prefix: str = "prev_",
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Rows with the previous row's ``_us`` and ``columns`` attached.

    Adds ``{prefix}_us`` and ``{prefix}{c}``; all NULL on a customer's first
    row.  The result keeps ``_us``.  ``per_key`` (one row per key, such as a
    customer profile) is attached through the table of parts, so the rows are
    not shuffled again by key alone.
    """
    key, cols = timeline.key, ["_us", *columns]
    rows = timeline.rows.withColumns({f"{prefix}{c}": F.lag(c).over(timeline.seq) for c in cols})
    if timeline.cuts is None:
        return rows if per_key is None else rows.join(per_key, key, "left")
    # The first row of a part follows the last row of the part before.
    last = F.max_by(F.struct(*cols), F.struct("_us", timeline.tie)).alias("_last")
    lasts = timeline.rows.select(*timeline.parts, timeline.tie, *cols).groupBy(*timeline.parts).agg(last)
    carried = lasts.select(*timeline.parts, F.lag("_last").over(Window.partitionBy(key).orderBy("_part")).alias("_last"))
    if per_key is not None:
        carried = carried.join(per_key, key, "left")
    joined = rows.join(carried, timeline.parts, "left")
    first = F.col(f"{prefix}_us").isNull()
    filled = {f"{prefix}{c}": F.when(first, F.col(f"_last.{c}")).otherwise(F.col(f"{prefix}{c}")) for c in cols}
    return joined.withColumns(filled).drop("_last", "_part")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two microsecond times in seconds."""
    return (later - earlier) / F.lit(1_000_000.0)


def timeline_positions(timeline: Timeline, name: str = "seq") -> DataFrame:
    """Rows with ``name``, the 1-based position in the customer's whole timeline.

    Row numbers inside each part are shifted by the rows of the customer's
    earlier parts.
    """
    rows = timeline.rows.withColumn(name, F.row_number().over(timeline.seq).cast("bigint"))
    if timeline.cuts is None:
        return rows
    sizes = timeline.rows.groupBy(*timeline.parts).agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(timeline.key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*timeline.parts, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(offsets, timeline.parts).withColumn(name, F.col(name) + F.col("_before")).drop("_before", "_part")
