"""Near-duplicate embeddings found with randomly rotated binary codes.

A vector is turned by a fixed random rotation and kept as one sign per
dimension, with a correction factor: the share of the vector that its code
catches.  Code and factor give an unbiased estimate of the cosine with any
other vector, and a bound on its error.  Only pairs whose upper bound reaches
the threshold are computed exactly.  The bound always holds (Cauchy-Schwarz on
what the code leaves out), so no link is lost.

Equal vectors are compared once.  A label's distinct vectors are dealt into
blocks of bounded size, and each pair of blocks is one group, so a large label
spreads over many tasks.  Links are counted and reduced to one edge per vector
inside the group; pairs never become rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.components import connected_components
from fraudscope.session import checkpoint_root, table_path

THRESHOLD = 0.93
BLOCK_ROWS = 2048


def rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def binary_codes(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes (as +-1/sqrt(d)) of rotated unit vectors, and each one's correction factor."""
    codes = np.where(unit >= 0, 1, -1) / np.sqrt(unit.shape[1])
    return codes.astype(np.float32), np.einsum("ij,ij->i", codes, unit)


def cosine_links(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which unit vectors of ``left`` and ``right`` have a cosine of at least ``threshold``."""
    turn = rotation(left.shape[1])
    codes, factor = binary_codes(left @ turn)
    factor = factor[:, None]
    estimate = codes @ (right @ turn).T.astype(np.float32) / factor
    caught = estimate * factor
    bound = estimate * factor**2 + np.sqrt(np.clip((1 - factor**2) * (1 - caught**2), 0, None))
    open_pairs = bound >= threshold - 1e-4
    links = np.zeros(open_pairs.shape, dtype=bool)
    rows = np.flatnonzero(open_pairs.any(axis=1))
    links[rows] = open_pairs[rows] & (left[rows] @ right.T >= threshold)
    return links


def _block_links(threshold: float):
    def links(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the two blocks of a group: their weight and the smallest vector reached, per vector."""
        parts = []
        for size, same in rows.groupby(rows["embedding"].map(len)):
            unit = np.stack(same["embedding"].to_numpy()).astype(np.float64)
            unit /= np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            first = (same["block"] == same["i"]).to_numpy()
            a = np.flatnonzero(first)
            b = np.flatnonzero(~first) if (same["i"] != same["j"]).any() else a
            found = cosine_links(unit[a], unit[b], threshold) if len(a) and len(b) else np.zeros((len(a), len(b)), bool)
            if b is a:
                found |= found.T
                np.fill_diagonal(found, False)
            copies, ids = same["copies"].to_numpy(), same["vec_id"].to_numpy()
            n_links, least = np.zeros(len(same), np.int64), ids.copy()
            n_links[a] = found @ copies[b]
            if b is not a:
                n_links[b] = found.T @ copies[a]
            top = np.iinfo(np.int64).max
            while found.any():
                before = least.copy()
                for x, y, m in ((a, b, found), (b, a, found.T)):
                    least[x] = np.minimum(least[x], np.where(m, least[y][None, :], top).min(axis=1))
                if (before == least).all():
                    break
            parts.append(pd.DataFrame({"node": same["node"], "vec_id": ids, "n_links": n_links, "least": least}))
        return pd.concat(parts)

    return links


def link_embeddings(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per vector (``vec_id``, ``embedding``, ``label``): links with the same label, and its component.

    A vector links with nothing if it or its label is null, if it is zero or
    holds a null or non-finite number.  Vectors of different lengths do not
    link.  Repeated rows are vectors of their own; rows sharing a ``vec_id``
    share a component.
    """
    v = F.col("embedding").cast("array<double>")
    usable = F.col("label").isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists(v, lambda x: x != 0) & F.col("vec_id").isNotNull()
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    node = F.when(F.col("usable"), F.struct(F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "embedding", "label")))
    rows = rows.withColumn("node", node.cast("struct<x:long,y:long>"))
    distinct = rows.where("usable").groupBy("label", "node").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")
    )
    blocks = rows.where("usable").groupBy("label").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = distinct.join(blocks, "label").withColumn("block", F.pmod(F.col("node.y"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("blocks", "other")
    links = dealt.groupBy("label", "i", "j").applyInPandas(
        _block_links(threshold), "node struct<x:long,y:long>, vec_id long, n_links long, least long"
    ).where("n_links > 0").checkpoint()
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("least").alias("b")))
    per_node = distinct.select("node", F.col("vec_id").alias("first"), "copies").join(
        links.groupBy("node").agg(F.sum("n_links").alias("n")), "node", "left"
    ).join(components.withColumnRenamed("node", "first"), "first", "left")
    result = rows.select("vec_id", "node").join(per_node, "node", "left").select(
        "vec_id",
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.coalesce(F.col("copies") - 1, F.lit(0)).alias("equal"),
        F.coalesce("component", "first", "vec_id").alias("component_id"),
    )
    return result.select(
        "vec_id", (F.col("n") + F.col("equal")).cast("long").alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings; ``kept`` marks one vector of each."""
    checkpoint_root(spark)
    return link_embeddings(spark.read.parquet(table_path(tables_dir, "embeddings")))
