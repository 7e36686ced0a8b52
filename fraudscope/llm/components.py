"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.session import checkpoint_root


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node of the edges (``a``, ``b``).

    Large-star and small-star steps alternate (Kiveris et al., 2014) until
    nothing changes.  Each step keeps at most one row per edge, and a node with
    many edges is handled by a partial aggregate and a join.  Nodes of one
    type that can be ordered; null ends are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a is not null and b is not null and a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links = links.distinct().checkpoint()
    before, after = None, _fingerprint(links)
    while after != before:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").where("b > m").union(least).distinct()
        links = small.toDF("a", "b").checkpoint()
        before, after = after, _fingerprint(links)
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
