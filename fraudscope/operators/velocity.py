"""Rolling activity of a customer: counts, amount sums and distinct merchants.

Three different look-back frames are in use and are kept apart:

* ``rolling``  -- ``[t - w, t)``: earlier rows only; rows at ``t`` itself (the
  row and its ties) are excluded.
* ``trailing`` -- ``(t - w, t]`` up to the row: the row and earlier ties count,
  later ties and rows at exactly ``t - w`` do not.
* ``prior``    -- ``[t - w, t]`` before the row: earlier ties and rows at
  exactly ``t - w`` count, the row and later ties do not.

A count or sum over the time before the row's instant is the difference of
two running totals: of the rows before the instant, and of those before the
frame.  A merchant's visit counts until the next one arrives or it leaves the
frame, so distinct merchants are a running total of visits that start and end.
Where a customer's timeline is cut into parts, rows leave a frame in another
part than they enter it, and all totals are running totals of such changes,
carried on from part to part.  The cost of a row never depends on how many rows
its frame holds.  Ties are numbered separately.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.calendar import MICROS_PER_HOUR
from fraudscope.operators.timeline import Timeline, part_at

ROLLING_HOURS = (1, 6, 24, 168)
# Amounts are added and taken back exactly, which doubles would not allow.
EXACT_AMOUNT = "decimal(28,8)"


@dataclass(frozen=True)
class Total:
    """A total over the rows of the last ``hours`` before the row's instant.

    ``of`` is ``count`` (rows, or rows with a ``column``), ``sum`` (of
    ``column``) or ``distinct`` (values of ``column``).  ``with_start`` tells whether rows exactly ``hours`` back count.
    """

    of: str
    hours: int
    column: str = ""
    with_start: bool = True

    def value(self) -> Column:
        """What a row adds."""
        if self.of == "sum":
            return F.coalesce(F.col(self.column).try_cast(EXACT_AMOUNT), F.lit(0).cast(EXACT_AMOUNT))
        return (F.col(self.column).isNotNull() if self.column else F.lit(True)).cast("bigint")

    @property
    def back(self) -> int:
        """Microseconds from a row to the last instant that its frame leaves out."""
        return self.hours * MICROS_PER_HOUR + (1 if self.with_start else 0)

    @property
    def type(self) -> str:
        return "double" if self.of == "sum" else "bigint"


def with_totals(tl: Timeline, totals: dict[str, Total]) -> Timeline:
    """The timeline with one more column for each total."""
    counted = {} if tl.cuts is not None else {name: t for name, t in totals.items() if t.of != "distinct"}
    changing = {name: t for name, t in totals.items() if name not in counted}
    if changing:
        tl = _with_running_changes(tl, changing)
    if not counted:
        return tl
    in_time = Window.partitionBy(tl.key).orderBy("_us")

    def before(t: Total, us: int) -> Column:
        total = F.sum(t.value()).over(in_time.rangeBetween(Window.unboundedPreceding, -us))
        return F.coalesce(total, F.lit(0))

    return tl.with_rows(tl.rows.withColumns({name: (before(t, 1) - before(t, t.back)).cast(t.type) for name, t in counted.items()}))


def _next_visit(tl: Timeline, column: str) -> DataFrame:
    """The rows with ``_next``, the time of the customer's next row with the same ``column``."""
    rows = tl.rows.withColumn("_next", F.lead("_us").over(Window.partitionBy(*tl.parts, column).orderBy("_us")))
    if tl.cuts is None:
        return rows
    firsts = tl.rows.groupBy(*tl.parts, column).agg(F.min("_us").alias("_first"))
    later = F.lead("_first").over(Window.partitionBy(tl.key, column).orderBy("_part"))
    firsts = firsts.where(F.col(column).isNotNull()).select(*tl.parts, column, later.alias("_later"))
    return rows.join(firsts, [*tl.parts, column], "left").withColumn("_next", F.coalesce("_next", "_later")).drop("_later")


def _with_running_changes(tl: Timeline, totals: dict[str, Total]) -> Timeline:
    """Totals as sums of what rows add when they arrive and take back when they leave."""
    columns = tl.rows.columns
    distinct = {t.column for t in totals.values() if t.of == "distinct"}
    rows = tl.rows if tl.cuts is not None else tl.rows.repartition(tl.key)
    for column in distinct:
        rows = _next_visit(tl.with_rows(rows), column).withColumnRenamed("_next", f"_next_{column}")

    def change(at: Column, sign: int, names: set[str], row: Column) -> Column:
        kind = lambda t: EXACT_AMOUNT if t.of == "sum" else "bigint"
        changes = [(t.value() * sign if name in names else F.lit(None)).cast(kind(t)).alias(name) for name, t in totals.items()]
        return F.struct(at.cast("bigint").alias("_at"), *changes, row.alias("_row"))

    row = F.struct(*columns)
    nothing = F.when(F.lit(False), row)
    changes = [change(F.col("_us"), 1, set(totals), row)]
    leaving: dict[tuple, set[str]] = {}
    for name, t in totals.items():
        leaving.setdefault((t.back - 1, t.column if t.of == "distinct" else ""), set()).add(name)
    for (us, column), names in leaving.items():
        end = F.col("_us") + us
        changes.append(change(F.least(end, F.col(f"_next_{column}")) if column else end, -1, names, nothing))
    moves = rows.select(tl.key, F.explode(F.array(*changes)).alias("_e")).select(tl.key, "_e.*")
    if tl.cuts is not None:
        moves = moves.join(tl.cuts, tl.key, "left").withColumn("_part", part_at(F.col("_at"))).drop("_starts")
    earlier = Window.partitionBy(*tl.parts).orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    sums = {name: F.coalesce(F.sum(name).over(earlier), F.lit(0)) for name in totals}
    summed = moves.select(*tl.parts, "_row", *[c.alias(name) for name, c in sums.items()]).where("_row is not null")
    if tl.cuts is not None:
        changed = moves.groupBy(*tl.parts).agg(*[F.sum(name).alias(name) for name in totals])
        parts_before = Window.partitionBy(tl.key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        carried = changed.select(*tl.parts, *[F.coalesce(F.sum(name).over(parts_before), F.lit(0)).alias(f"_{name}") for name in totals])
        summed = summed.join(carried, tl.parts).withColumns({name: F.col(name) + F.col(f"_{name}") for name in totals})
    return tl.with_rows(summed.select("_row.*", *[F.col(name).cast(t.type).alias(name) for name, t in totals.items()]))


def with_rolling(tl: Timeline, hours: tuple[int, ...] = ROLLING_HOURS) -> Timeline:
    """Adds ``tx_count_{w}h``, ``tx_amount_sum_{w}h`` and ``unique_merchants_{w}h`` over ``[t - w, t)``."""
    totals = {f"tx_count_{w}h": Total("count", w) for w in hours}
    totals |= {f"tx_amount_sum_{w}h": Total("sum", w, "amount") for w in hours}
    totals |= {f"unique_merchants_{w}h": Total("distinct", w, "merchant_id") for w in hours}
    return with_totals(tl, totals)


def with_trailing(tl: Timeline, hours: int = 24) -> Timeline:
    """Adds ``tx_count_{w}h`` and ``amount_sum_{w}h`` over ``(t - w, t]`` up to the row."""
    count, amount = f"tx_count_{hours}h", f"amount_sum_{hours}h"
    tl = with_totals(tl, {count: Total("count", hours, "", False), amount: Total("sum", hours, "amount", False)})
    up_to_row = F.sum("amount").over(tl.peers.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = {count: F.col(count) + F.row_number().over(tl.peers), amount: F.col(amount) + up_to_row}
    return tl.with_rows(tl.rows.withColumns(totals))


def with_prior(tl: Timeline, name: str, hours: int = 24) -> Timeline:
    """Adds the number of rows in ``[t - w, t]`` before the row."""
    tl = with_totals(tl, {name: Total("count", hours)})
    return tl.with_rows(tl.rows.withColumn(name, F.col(name) + F.row_number().over(tl.peers) - 1))
