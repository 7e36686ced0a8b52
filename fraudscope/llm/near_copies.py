"""Near-duplicate documents by consistent weighted sampling over TF-IDF shingles.

A text is the set of its runs of five words, each weighted by how often it
occurs in the text and how rare it is in the corpus.  Improved consistent
weighted sampling (Ioffe, 2010) draws a shingle such that two texts draw the
same one with a probability equal to their weighted Jaccard similarity.  Two
draws form a band, and texts that share two bands are compared exactly.

Document frequencies come from a sketch of fixed size.  It never counts too
few, and the excess stays the same share of the corpus at every size.

Texts of a bucket are not compared in all pairs.  Each is compared with the
least of its buckets, and groups grow from the links found.  Then texts that
share a bucket but not a group are compared with further ones, which joins most
of the large groups.  What is left in buckets of several groups is joined on
its rarest shingles: similar texts always share one of them, however many other
texts hold the same long passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.llm.common import read_documents, text_key, use_small_batches, written
from fraudscope.llm.components import connected_components
from fraudscope.llm.words import RunHasher, mix, texts_of, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 14
DRAWS_PER_BAND = 2
SHARED_BANDS = 2  # texts at the similarity limit share so many with probability 0.99998, closer ones nearly always
ROUNDS = 2  # more rounds leave less to the join on rare shingles, and find nothing that it would not
DRAWN = 6  # texts of each bucket that the others are compared with in a round
ROUNDING = 1e-9  # sums of weights may be off by so much
SKETCH_BITS = 18
SMOOTHING = 100


def shingles(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of a text and their counts. A text of fewer words is one shingle."""
    words = word_hashes(text.split())
    if not len(words):
        return words, np.zeros(0, np.int64)
    return np.unique(RunHasher(words).grams(min(SHINGLE, len(words))), return_counts=True)


def _cell(shingle: np.ndarray) -> np.ndarray:
    return shingle >> np.uint64(64 - SKETCH_BITS)


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency for each cell of the sketch."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, n = np.zeros(1 << SKETCH_BITS, dtype=np.int64), 0
        for batch in batches:
            found = [_cell(shingles(text)[0]) for text in texts_of(batch.column(0))]
            seen += np.bincount(np.concatenate(found or [[]]).astype(np.int64), minlength=len(seen))
            n += batch.num_rows
        used = np.flatnonzero(seen)
        yield pa.record_batch([pa.array(np.append(used, -1)), pa.array(np.append(seen[used], n))], ["cell", "n"])

    total = docs.select("text").mapInArrow(cells, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((1 << SKETCH_BITS) + 1)
    counts[total["cell"]] = total["n"]  # the last cell holds the number of documents
    return inverse_frequency(counts[:-1], counts[-1])


def inverse_frequency(counts: np.ndarray, documents: float) -> np.ndarray:
    """Weight of a shingle found in so many documents.

    The smoothing keeps the weights of rare and very common shingles within
    about 1 to 1.4.  Without it, the text that a large group of near copies
    shares would weigh so little that their few differences part them.
    """
    return np.log(SMOOTHING + documents / np.maximum(counts, 1))


def _gamma_quantiles(size: int) -> np.ndarray:
    """Evenly spaced quantiles of the Gamma(2, 1) distribution."""
    x = np.geomspace(1e-6, 60, 200_000)
    return np.interp((np.arange(size) + 0.5) / size, 1 - np.exp(-x) * (1 + x), x)


_GAMMA = _gamma_quantiles(1 << 16).astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)
_DRAW_KEYS = np.random.default_rng(11).integers(1, 2**63, BANDS * DRAWS_PER_BAND, dtype=np.uint64)[:, None]


def draws(shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """One consistent weighted sample per draw, as a hash of the shingle and its quantised weight."""
    h = mix(shingle ^ _DRAW_KEYS)
    random = h.view(np.uint16).reshape(*h.shape, 4)
    r, log_c, beta = _GAMMA.take(random[..., 0]), _LOG_GAMMA.take(random[..., 1]), random[..., 2] * np.float32(1 / 65536)
    step = np.log(weight).astype(np.float32) / r
    step += beta
    np.floor(step, out=step)
    # The least log_c - r * (step - beta) - r wins. Working in place keeps the arrays in the processor's cache.
    beta -= step
    beta -= 1
    beta *= r
    beta += log_c
    best = beta.argmin(axis=1)
    rows = np.arange(len(best))
    return mix(h[rows, best] + step[rows, best].astype(np.int64).view(np.uint64))


def weighted_jaccard(a: tuple, b: tuple) -> float:
    """Similarity of two weighted shingle sets (sorted shingles, weights)."""
    both, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    total = a[1].sum() + b[1].sum() - shared
    return float(shared / total) if total else 0.0


def _weighted(text: bytes, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = shingles(text)
    return found, counts * idf[_cell(found).astype(np.int64)]


def band_hashes(text: Column, idf: Broadcast) -> Column:
    """One hash per band for each text; none for a text without words."""

    @F.arrow_udf("array<long>")
    def bands(column: pa.Array) -> pa.Array:
        result = []
        for text in texts_of(column):
            found, weights = _weighted(text, idf.value)
            if len(found):
                drawn = draws(found, weights).reshape(BANDS, DRAWS_PER_BAND)
                result.append(mix(drawn[:, 0] * np.uint64(3) + drawn[:, 1]).view(np.int64))
            else:
                result.append(None)
        return pa.array(result, pa.list_(pa.int64()))

    return bands(text)


def _similarity(a: Column, b: Column, idf: Broadcast) -> Column:
    @F.arrow_udf("double")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        last, pairs = (None, None), []
        for a, b in zip(texts_of(left), texts_of(right)):
            if b != last[0]:
                last = b, _weighted(b, idf.value)
            pairs.append(weighted_jaccard(_weighted(a, idf.value), last[1]))
        return pa.array(pairs, pa.float64())

    return similar(a, b)


def _linked(pairs: DataFrame, texts: DataFrame, idf: Broadcast) -> DataFrame:
    """The pairs (``a``, ``b``) of text keys whose texts are similar enough."""
    met = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
    texts = texts.join(met, "key", "left_semi")  # late rounds have few pairs and so move few texts
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.where(_similarity(F.col("text_a"), F.col("text_b"), idf) >= SIMILARITY).select("a", "b")


def _rarest_shingles(texts: DataFrame, idf: Broadcast) -> DataFrame:
    """The rarest shingles of each text (``key``, ``group``, ``text``), enough to share one with every similar text.

    Similar texts share at least ``SIMILARITY`` of either's ``weight``.  So the
    first shingle they share, from the rarest on, comes while the shingles from
    there on (``rest``) still weigh that much.
    """
    order = texts.sparkSession.sparkContext.broadcast(rarity(texts))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                found = []
                for row, text in enumerate(texts_of(part.column(2))):
                    shingle, weight = _weighted(text, idf.value)
                    place = np.lexsort((shingle, -order.value[_cell(shingle).astype(np.int64)]))
                    rest = np.cumsum(weight[place][::-1])[::-1]
                    n = np.count_nonzero(rest >= (SIMILARITY - ROUNDING) * rest[0])
                    found.append((np.full(n, row), shingle[place[:n]].view(np.int64), np.full(n, rest[0]), rest[:n]))
                rows, *columns = map(np.concatenate, zip(*found))
                keys = [part.column(i).take(pa.array(rows)) for i in (0, 1)]
                yield pa.record_batch([*keys, *map(pa.array, columns)], ["key", "group", "shingle", "weight", "rest"])

    key = "struct<x:long,y:long>"
    return texts.select("key", "group", "text").mapInArrow(
        rarest, f"key {key}, group {key}, shingle long, weight double, rest double"
    )


def _possible_pairs(texts: DataFrame, idf: Broadcast) -> DataFrame:
    """All pairs of texts of different groups that can be similar enough, by their rarest shingles."""
    held = written(_rarest_shingles(texts, idf), "shingles")
    sizes = held.groupBy("shingle", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"))
    held = held.join(largest.where("groups > 1").select("shingle", "largest.group").toDF("shingle", "largest"), "shingle")
    held = written(held, "shingles")
    # The texts of a shingle's largest group are never laid beside each other.
    a, b = held.where("group != largest").alias("a"), held.alias("b")
    enough = F.expr("a.weight + b.weight") * ((SIMILARITY - ROUNDING) / (1 + SIMILARITY))
    possible = F.expr("a.shingle = b.shingle and a.group != b.group") & (F.least("a.rest", "b.rest") >= enough)
    return a.join(b, possible).select(F.greatest("a.key", "b.key").alias("a"), F.least("a.key", "b.key").alias("b")).distinct()


def _promising(pairs: DataFrame, bands: DataFrame) -> DataFrame:
    """The pairs that share at least ``SHARED_BANDS`` bands in all."""
    both = pairs.join(bands.toDF("a", "bands_a"), "a").join(bands.toDF("b", "bands_b"), "b")
    same = F.size(F.filter(F.zip_with("bands_a", "bands_b", lambda x, y: x == y), lambda equal: equal))
    return both.where(same >= SHARED_BANDS).select("a", "b")


def _drawn_pairs(named: DataFrame, number: int) -> DataFrame:
    """Pairs of texts of different groups to compare in a round, about ``DRAWN`` for a text however large its buckets are.

    Each bucket draws texts that the others meet: by hash, from those that share
    most buckets, since they are in the middle of their group.  The hash leaves
    out the band, so that texts with many buckets in common meet the same few
    texts in all of them.
    """
    member, seeds = F.struct("key", "group"), [F.lit(number * DRAWN + i) for i in range(DRAWN)]
    others = F.array(*[F.min_by(member, F.struct(-F.col("n_shared"), F.xxhash64("key", seed))) for seed in seeds])
    drawn = named.groupBy("band", "value").agg(F.array_distinct(others).alias("others"))
    met = named.join(drawn, ["band", "value"]).select("key", "group", F.explode("others").alias("other"))
    met = met.where("group != other.group").groupBy("key", "other.key").agg(F.count("*").alias("n")).toDF("a", "b", "n")
    return met.where(F.col("n") >= SHARED_BANDS).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def group_texts(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate texts: ``node`` and ``component`` text keys, for texts with a near copy."""
    use_small_batches(docs.sparkSession)
    idf = docs.sparkSession.sparkContext.broadcast(rarity(docs))
    texts = docs.select(text_key(F.col("text")).alias("key"), "text")
    bands = texts.select("key", band_hashes(F.col("text"), idf).alias("bands")).where("bands is not null")
    bands = written(bands.groupBy("key").agg(F.first("bands").alias("bands")), "bands")
    buckets = bands.select("key", F.posexplode("bands").alias("band", "value"))
    sizes = buckets.groupBy("band", "value").agg(F.count("*").alias("n"), F.min("key").alias("least")).where("n > 1")
    shared = buckets.join(sizes.drop("n"), ["band", "value"]).withColumn("n_shared", F.count("*").over(Window.partitionBy("key")))
    shared = written(shared.where(F.col("n_shared") >= SHARED_BANDS), "buckets")
    candidates = shared.select("key").distinct()
    bands = written(bands.join(candidates, "key", "left_semi"), "bands")
    texts = written(texts.join(candidates, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text")), "texts")
    # First each text meets only the least text that it shares most buckets with. That joins most groups.
    met = shared.where("key != least").groupBy("key", "least").agg(F.count("*").alias("n"))
    best = met.groupBy("key").agg(F.max(F.struct("n", "least")).alias("best"))
    pairs = best.select(F.col("key").alias("a"), F.col("best.least").alias("b"))
    tried = written(_promising(pairs, bands), "pairs")
    links = written(_linked(tried, texts, idf), "links")
    for number in range(1, ROUNDS + 2):
        groups = written(connected_components(links), "groups")
        named = shared.join(groups.withColumnRenamed("node", "key"), "key", "left").select(
            "band", "value", "key", "n_shared", F.coalesce("component", "key").alias("group")
        )
        if number > ROUNDS:
            break
        pairs = written(_drawn_pairs(named, number).join(tried, ["a", "b"], "left_anti"), "pairs")
        new = None if pairs.isEmpty() else written(_linked(pairs, texts, idf), "links")
        if new is None or new.isEmpty():
            break
        links, tried = groups.toDF("a", "b").union(new), tried.union(pairs)
    mixed = named.groupBy("band", "value").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    left = named.join(mixed, ["band", "value"], "left_semi").select("key", "group").distinct()
    left = written(left.join(texts, "key"), "texts")
    if left.isEmpty():
        return groups
    pairs = written(_possible_pairs(left, idf).join(tried, ["a", "b"], "left_anti"), "pairs")
    return written(connected_components(groups.toDF("a", "b").union(_linked(pairs, left.select("key", "text"), idf))), "groups")


def _numbered(docs: DataFrame) -> DataFrame:
    """The rows with ``_row``, their place in the stored files, which stays the same however Spark divides these."""
    stored = docs if docs.inputFiles() else written(docs, "documents")
    return stored.withColumn("_row", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")))


def near_copies(docs: DataFrame) -> DataFrame:
    """Documents with ``group_id``, the least ``doc_id`` of their group, and ``kept``, true for one row of it.

    A group holds documents linked by equal texts or by weighted Jaccard
    similarity of at least ``SIMILARITY``.  Null and empty texts equal each
    other.  Where several rows of a group carry the least ``doc_id``, one of
    them is kept.  Groups whose ids are all null have a null ``group_id``.
    ``docs`` is a stored table, or columns or a part of its rows; other rows
    are stored first.
    """
    rows = _numbered(docs).withColumn("_key", text_key(F.col("text")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    texts = rows.groupBy("_key").agg(first).join(group_texts(docs).toDF("_key", "_group"), "_key", "left")
    texts = written(texts.withColumn("_group", F.coalesce("_group", "_key")), "texts")
    chosen = texts.groupBy("_group").agg(F.min("first").alias("_first"))
    rows = rows.join(texts.join(chosen, "_group").select("_key", "_first"), "_key")
    rows = rows.withColumns({"group_id": F.col("_first.doc_id"), "kept": F.col("_first._row") == F.col("_row")})
    return rows.drop("_key", "_row", "_first")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_copies(read_documents(spark, tables_dir).select("doc_id", "text")).select("doc_id", "group_id", "kept")
