"""Runs of words that repeat themselves, such as a phrase written many times in a row.

A run is a stretch of words with a period: words ``period`` apart are equal.
Two positions of one text whose following words agree over at least twice
their distance start such a run.  They are found by uniting positions in
order of falling agreement (the longest common prefix of their suffixes), as
Kruskal's algorithm unites nodes: each class keeps its positions in order, and
only positions that become neighbours in a class are looked at.  Positions of a
run one period apart always become neighbours when they first share a class,
since one between them would give the run a shorter period.

Only words near a repeated sequence of ``SEED`` words can belong to a run, so
suffixes are sorted for those alone, for a whole batch of texts at once.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from fraudscope.llm.common import use_small_batches
from fraudscope.llm.words import mix, texts_of

LEAST_WORDS = 24
LEAST_PERIODS = 3
SEED = 16  # any run of LEAST_WORDS words and LEAST_PERIODS periods has two equal sequences of this length, one period apart
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FOUND = StructType([StructField("runs", ArrayType(RUN)), StructField("n_words", LongType()), StructField("collapsed", StringType())])


def _near_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word is part of a sequence of ``SEED`` words that its text holds twice."""
    near = np.zeros(len(words), dtype=bool)
    n = len(words) - SEED + 1
    if n < 2:
        return near
    with np.errstate(over="ignore"):
        hashes = mix(words.astype(np.uint64) + (text.astype(np.uint64) << np.uint64(32)) + np.uint64(1))
        size = 1
        while size < SEED:  # SEED is a power of two
            hashes = mix(hashes[:-size] * np.uint64(3) + hashes[size:])
            size *= 2
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + SEED, -1)
    return np.cumsum(edges[:-1]) > 0


def _sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes in order, and how many words each shares with the next.

    The ranks of sequences of 1, 2, 4, ... words are kept, four bytes a word
    and length, as the shared words are counted from them.
    """
    n, size, ranks = len(words), 1, [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while True:
        rank = ranks[-1].astype(np.int64)
        following = np.zeros(n, dtype=np.int64)
        following[: max(0, n - size)] = rank[size:] + 1
        key = rank * (n + 1) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if new[-1] == n - 1:
            break
        rank = np.empty(n, dtype=np.int32)
        rank[order] = new
        ranks.append(rank)
        size *= 2
    a, b, shared = order[:-1], order[1:], np.zeros(n - 1, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        inside = np.flatnonzero(np.maximum(a, b) + shared < n)
        equal = inside[ranks[level][a[inside] + shared[inside]] == ranks[level][b[inside] + shared[inside]]]
        shared[equal] += 1 << level
    return order, shared


def _runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of each run."""
    order, shared = _sorted_suffixes(words)
    steps = np.flatnonzero(shared >= SEED)
    steps = steps[np.argsort(-shared[steps], kind="stable")]
    above: dict[int, int] = {}
    members: dict[int, list[int]] = {}
    runs = []

    def root(place: int) -> int:
        while above.get(place, place) != place:
            above[place] = place = above.get(above[place], above[place])
        return place

    for left, right, agreed in zip(order[steps].tolist(), order[steps + 1].tolist(), shared[steps].tolist()):
        left, right = root(left), root(right)
        large, small = members.pop(left, [left]), members.pop(right, [right])
        if len(large) < len(small):
            left, right, large, small = right, left, small, large
        above[right] = left
        members[left] = large
        for place, after in zip(small, chain(small[1:], (None,))):
            at = bisect_left(large, place)
            pairs = [(large[at - 1], place)] if at else []
            if at < len(large) and (after is None or large[at] < after):
                pairs.append((place, large[at]))
            large.insert(at, place)
            for start, later in pairs:
                period = later - start
                length = agreed + period
                # A run that reaches further to the left is found from there.
                if length >= max(LEAST_WORDS, LEAST_PERIODS * period) and (start == 0 or words[start - 1] != words[later - 1]):
                    runs.append((start, length, period))
    return runs


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as words, by start and period."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not sizes.sum():
        return found
    words = pa.array(chain.from_iterable(texts), pa.large_binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes
    near = _near_repeats(words, text)
    if not near.any():
        return found
    # Each stretch left out, and each border between texts, becomes one word that occurs nowhere else.
    place = np.flatnonzero(near)
    gap = np.concatenate([[True], (np.diff(place) > 1) | (np.diff(text[place]) != 0)])
    at = np.arange(len(place)) + np.cumsum(gap)
    # Equal words of different texts are kept apart.
    kept = np.arange(-1, -len(place) - gap.sum() - 1, -1)
    kept[at] = text[place] * (words.max() + 1) + words[place]
    origin = np.zeros(len(kept), dtype=np.int64)
    origin[at] = place
    for start, length, period in _runs(kept):
        start = int(origin[start])
        row = int(text[start])
        found[row].append((start - int(first[row]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    keep = np.cumsum(edges[:-1]) == 0
    return [w for w, k in zip(words, keep.tolist()) if k]


@F.arrow_udf(FOUND)
def _find(column: pa.Array) -> pa.Array:
    texts = [t.split() for t in texts_of(column)]
    runs = runs_of_texts(texts)
    ends = np.concatenate([[0], np.cumsum([len(r) for r in runs])]).astype(np.int32)
    fields = np.array(list(chain.from_iterable(runs)), dtype=np.int64).reshape(-1, 3).T
    rows = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
    collapsed = pa.array([b" ".join(collapse(t, r)).decode() for t, r in zip(texts, runs)], pa.string())
    sizes = pa.array([len(t) for t in texts], pa.int64())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, rows), sizes, collapsed], ["runs", "n_words", "collapsed"])


def find_runs(text: Column) -> Column:
    """The periodic runs of each text, its number of words, and the text with one period of each run.

    Words are what stands between ASCII white space.  A run has the smallest
    ``period`` of its words, at least ``LEAST_WORDS`` words and
    ``LEAST_PERIODS`` periods, and no neighbouring word continues it.  ``runs``
    lists ``start`` (a word number from 0), ``length`` and ``period``, by start
    and period.  ``collapsed`` joins the words that are left by one space.
    Null, empty and shorter texts have no runs.
    """
    use_small_batches(SparkSession.getActiveSession())
    return _find(text)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document, its most repeated run, and digests of all runs and of the collapsed text.

    That run has the greatest ratio of length to period, then the smallest
    start and period.  Its columns are null in a document without runs.
    """
    rows = docs.select("doc_id", find_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # Ratios are compared as fractions, which are exact.
    more = lambda a, b: a.length.cast("decimal(19,0)") * b.period - b.length.cast("decimal(19,0)") * a.period
    top = F.aggregate("runs", F.col("runs")[0], lambda best, run: F.when(more(run, best) > 0, run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    rows = rows.withColumn("top", F.when(F.size("runs") > 0, top))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("(1000 * top.length) div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
