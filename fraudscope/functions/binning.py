"""Labelling values by right-closed bins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_right_closed(value: Column, edges: Sequence[float], labels: Sequence) -> Column:
    """The label of the bin ``(edges[i], edges[i + 1]]`` holding ``value``; NULL outside.

    ``edges`` ascend and have one more entry than ``labels``; the last edge
    may be ``float("inf")``.  Spark's ``Bucketizer`` is left-closed, so the
    bins are written out as a ``when`` chain instead.
    """
    if len(edges) != len(labels) + 1:
        raise ValueError("edges must have one more entry than labels")
    out = F.lit(None)
    for lo, hi, label in reversed(list(zip(edges[:-1], edges[1:], labels))):
        inside = value > F.lit(lo)
        if hi != float("inf"):
            inside = inside & (value <= F.lit(hi))
        out = F.when(inside, F.lit(label)).otherwise(out)
    return out
