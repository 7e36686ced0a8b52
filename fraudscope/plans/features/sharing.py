"""How many customers share a device or an address, a sign of stolen cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import velocity
from fraudscope.operators.timeline import PART_ROWS, Timeline
from fraudscope.plans.common import valid_feed


def sharing_customers(tx: DataFrame, column: str, name: str, hours: tuple[int, ...] = velocity.ROLLING_HOURS, part_rows: int = PART_ROWS) -> DataFrame:
    """``{name}_{w}h``: customers with a row of the same ``column`` in ``[t - w, t)``, per transaction that has one."""
    rows = tx.where(F.col(column) != "").select("transaction_id", "customer_id", "timestamp", column)
    totals = {f"{name}_{w}h": velocity.Total("distinct", w, "customer_id") for w in hours}
    shared = velocity.with_totals(Timeline.build(rows, hours=hours, key=column, part_rows=part_rows), totals)
    return shared.rows.select("transaction_id", *totals)


def device_ip_sharing(tx: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """Customers per device and per address before each transaction; null where it has no device or address."""
    devices = sharing_customers(tx, "device_id", "device_customers", part_rows=part_rows)
    addresses = sharing_customers(tx, "ip_address", "ip_customers", part_rows=part_rows)
    return tx.select("transaction_id").join(devices, "transaction_id", "left").join(addresses, "transaction_id", "left")


def device_ip_sharing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_ip_sharing(valid_feed(spark, tables_dir))
