"""Removal of long word sequences that occur more than once in the corpus.

Every window of ``WINDOW`` words is a path in a de Bruijn graph whose edges
are runs of ``EDGE`` words.  Of a window's edges only the one with the least
hash is kept, so equal windows keep the same edge, and neighbouring windows
mostly share one.  Neighbouring windows with one edge form a path, which
stands for all of them:

1. A fixed-size bitmap of the edges seen twice drops the text that is unique.
2. Equal paths are compacted to one row with a count.  Where an edge has a
   single path, the path is decided as a whole.  Only where paths branch are
   their windows compared one by one.
3. Repeated windows return to the places they came from, and the words they
   cover are removed.

All comparisons use 128 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fraudscope.llm.common import read_documents, text_key, use_small_batches, written
from fraudscope.llm.words import RunHasher, mix, texts_of, word_hashes

WINDOW = 35
EDGE = 8
WINDOWS_PER_EDGE = WINDOW - EDGE + 1
BITMAP_BITS = 27  # 16 MB; when it fills up, more unique text is compared, with the same result
PATHS = "x long, y long, start int, edge long, path long, size int"


def paths_of(text: bytes) -> tuple[RunHasher, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of each path of a text, and its edge's hash."""
    runs = RunHasher(word_hashes(text.split()))
    edges = runs.grams(EDGE)
    if len(edges) < WINDOWS_PER_EDGE:
        return runs, *np.zeros((2, 0), np.int64), np.zeros(0, np.uint64)
    view = np.lib.stride_tricks.sliding_window_view(edges, WINDOWS_PER_EDGE)
    least = np.arange(len(view)) + view.argmin(axis=1)
    first = np.concatenate([[0], np.flatnonzero(np.diff(least)) + 1])
    last = np.concatenate([first[1:] - 1, [len(view) - 1]])
    return runs, first, last, edges[least[first]]


def _place(edge: np.ndarray) -> np.ndarray:
    """Bit of an edge in a bitmap. Edges are least hashes and so lie close together, which mixing mends."""
    return mix(edge) >> np.uint64(64 - BITMAP_BITS)


def _bitmap(bits: DataFrame) -> Broadcast:
    """A bitmap with the numbers in ``bit`` set."""
    parts = bits.groupBy((F.col("bit") / 32768).cast("int").alias("part")).agg(
        F.bitmap_construct_agg((F.col("bit") % 32768).cast("long")).alias("bits")
    )
    bitmap = np.zeros((max(1, (1 << BITMAP_BITS) // 32768), 4096), dtype=np.uint8)
    for row in parts.collect():  # at most the fixed size of the bitmap
        bitmap[row.part] = np.frombuffer(bytes(row.bits), dtype=np.uint8)
    return bits.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _seen_twice(docs: DataFrame) -> Broadcast:
    """Bitmap of the edges that occur at least twice."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [paths_of(t)[3] for t in texts_of(batch.column(0))]
            bits = _place(np.concatenate(found or [np.zeros(0, np.uint64)]))
            yield pa.record_batch([pa.array(bits.astype(np.int32))], ["bit"])

    return _bitmap(docs.select("text").mapInArrow(places, "bit int").groupBy("bit").count().where("count > 1"))


def _marked(edges: DataFrame) -> Broadcast:
    """Bitmap of the given edges."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _place(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            yield pa.record_batch([pa.array(bits.astype(np.int32))], ["bit"])

    return _bitmap(edges.select("edge").mapInArrow(places, "bit int"))


def _paths(docs: DataFrame, marked: Broadcast, with_windows: bool) -> DataFrame:
    """Paths whose edge is in the bitmap: text key, first window, hashes of edge and path, and of each window."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)]
            rows, columns, windows = [], [], []
            for row, text in enumerate(texts_of(batch.column(2))):
                runs, first, last, edge = paths_of(text)
                place = _place(edge)
                found = np.flatnonzero(marked.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                if len(found):
                    first, last = first[found], last[found]
                    rows.append(np.full(len(found), row))
                    columns.append((first, edge[found], runs.runs(first, last + WINDOW), last - first + 1))
                    if with_windows:
                        grams = runs.grams(WINDOW)
                        windows += [grams[a : b + 1] for a, b in zip(first.tolist(), last.tolist())]
            if not rows:
                continue
            row = np.concatenate(rows)
            start, edge, path, size = (np.concatenate(c) for c in zip(*columns))
            arrays = [keys[0][row], keys[1][row], start.astype(np.int32), edge.view(np.int64), path.view(np.int64), size.astype(np.int32)]
            names = ["x", "y", "start", "edge", "path", "size"]
            arrays = [pa.array(a) for a in arrays]
            if with_windows:
                ends = pa.array(np.concatenate([[0], np.cumsum(size)]).astype(np.int32))
                arrays.append(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(windows).view(np.int64))))
                names.append("windows")
            yield pa.record_batch(arrays, names)

    key = text_key(F.col("text"))
    schema = PATHS + (", windows array<long>" if with_windows else "")
    return docs.select(key.x.alias("x"), key.y.alias("y"), "text").mapInArrow(paths, schema)


def _repeated_windows(texts: DataFrame, places: DataFrame) -> DataFrame:
    """For each path with repeated windows, which they are: bit i of ``mask`` for its i-th window."""
    distinct = written(places.groupBy("edge", "path").agg(F.count("*").alias("n"), F.first("size").alias("size")), "paths")
    branching = written(distinct.groupBy("edge").count().where("count > 1").select("edge"), "branching")
    alone = distinct.where("n > 1").join(branching, "edge", "left_anti")
    whole = alone.select("edge", "path", F.expr("shiftleft(1L, size) - 1 as mask"))
    # Only where paths branch are their windows needed, so the texts are read again for those.
    branches = _paths(texts, _marked(branching), True).join(branching, "edge", "left_semi")
    branches = branches.groupBy("edge", "path").agg(F.count("*").alias("n"), F.first("windows").alias("windows"))
    branches = written(branches, "branches")
    windows = branches.select("edge", "path", "n", F.posexplode("windows").alias("i", "window"))
    repeated = windows.groupBy("edge", "window").agg(F.sum("n").alias("n")).where("n > 1").drop("n")
    bit = F.expr("shiftleft(1L, i)")
    return whole.union(windows.join(repeated, ["edge", "window"]).groupBy("edge", "path").agg(F.bit_or(bit).alias("mask")))


REMOVED = StructType([StructField("kept", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())])


@F.arrow_udf(REMOVED)
def _remove(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Drop the words covered by repeated windows; the kept ones are joined by one space."""
    bits, result = np.arange(WINDOWS_PER_EDGE), []
    for text, found in zip(texts_of(texts), spans):
        words, removed = text.split(), 0
        n = len(words)
        if found.is_valid and len(found):
            start = found.values.field("start").to_numpy()
            mask = found.values.field("mask").to_numpy()
            at = (start[:, None] + bits)[(mask[:, None] >> bits & 1).astype(bool)]
            at = at[at <= n - WINDOW]
            covered = np.zeros(n + 1, dtype=np.int64)
            np.add.at(covered, at, 1)
            np.add.at(covered, at + WINDOW, -1)
            keep = np.cumsum(covered)[:n] == 0
            words = [w for w, k in zip(words, keep.tolist()) if k]
        result.append((b" ".join(words).decode(), n, n - len(words)))
    kept, sizes, gone = zip(*result) if result else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(gone, pa.int64())], ["kept", "n_words", "n_removed"]
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Documents with ``removal``: the ``kept`` text, and the numbers of words before and removed.

    Words are what stands between ASCII white space.  A word goes if any window
    of ``WINDOW`` words over it has the same words as a window that starts
    elsewhere, in this or another document, so every occurrence goes.  Null and
    shorter texts lose nothing.  Repeated rows repeat each other.  An input
    column named ``removal`` is replaced.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select("text")
    places = written(_paths(texts, _seen_twice(texts), False), "places")
    places = places.join(_repeated_windows(texts, places), ["edge", "path"])
    places = places.groupBy("x", "y", "start").agg(F.first("mask").alias("mask"))  # once for all copies of a text
    spans = places.groupBy(F.struct("x", "y").alias("_text_key")).agg(F.collect_list(F.struct("start", "mask")).alias("_spans"))
    rows = docs.withColumn("_text_key", text_key(F.col("text"))).join(spans, "_text_key", "left")
    return rows.withColumn("removal", _remove("text", "_spans")).drop("_text_key", "_spans")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated passages from every document; counts and a digest of what is kept."""
    cleaned = remove_repeats(read_documents(spark, tables_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "removal.n_words", "removal.n_removed", F.sha2("removal.kept", 256).alias("kept_sha256"))
