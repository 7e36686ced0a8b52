"""Seeded, reproducible samples ordered by an MD5 hash of seed and id.

The n rows with the smallest hash are found without sorting the table: the
hash prefix is uniform, so a threshold that keeps a small multiple of n rows
is applied first, widened until it keeps at least n, and only the survivors
are ranked.  The survivors always form a prefix of the hash order, so the
result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.operators.ranking import global_row_number

PREFIX_RANGE = 16**8


def sample_hash(seed: str, key: str = "transaction_id") -> Column:
    """Lower-case hex MD5 of ``seed + ':' + key``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key)))


def smallest_by_hash(df: DataFrame, n: int, seed: str, key: str = "transaction_id") -> DataFrame:
    """The ``min(n, rows)`` rows with the smallest hash, ties by ``key``."""
    total = df.count()
    if n >= total:
        return df
    hashed = df.withColumn("_h", sample_hash(seed, key)).withColumn(
        "_prefix", F.conv(F.substring("_h", 1, 8), 16, 10).cast("bigint")
    )
    share = min(1.0, 2.0 * n / total + 64.0 / total)
    while True:
        cut = int(share * PREFIX_RANGE) + 1
        survivors = hashed.where(F.col("_prefix") < cut)
        if share >= 1.0 or survivors.count() >= n:
            break
        share = min(1.0, share * 2)
    ranked = global_row_number(survivors, [F.col("_h"), F.col(key)], "_rank")
    return ranked.where(F.col("_rank") <= n).drop("_h", "_prefix", "_rank")
