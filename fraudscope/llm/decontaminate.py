"""Benchmark passages in training texts, found with spaced seeds.

A seed mask looks at some positions of a short run of words and ignores the
others, so that a passage is still hit when words in it were replaced.  The
hashes of the benchmark's seeds are looked up at every position of every text.
Around each hit the benchmark item is laid over the text word by word, and the
overlap counts when enough words agree.
"""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.common import read_documents
from fraudscope.session import table_path

MASKS = ("1111", "11011", "101011", "1100101")
WINDOW = 13  # words of an item that must be found together; the whole item if it is shorter
SHORTEST = 8  # shorter items cannot be told from ordinary text and match nothing
AGREEMENT = 0.8
CHARS_PER_PASS = 32_000_000  # benchmark text held in memory at once; more takes further passes over the texts
WORD = re.compile(r"\w+")
OVERLAP = "array<struct<item_id:long,start:int,length:int,agreeing:int>>"
FILTER_BITS = 22


def words_of(text: str | None) -> list[str]:
    """Words without case and punctuation."""
    return WORD.findall((text or "").lower())


class Vocabulary(dict):
    """Numbers of the benchmark's words; 0 for any other word."""

    def __missing__(self, word: str) -> int:
        return 0


class SeedIndex:
    """Seeds of a set of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.vocabulary, self.items = Vocabulary(), []
        for item_id, text in items:
            words = words_of(text)
            if len(words) >= SHORTEST:
                self.items.append((item_id, np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words])))
        self.codes = np.random.default_rng(7).integers(1, 2**63, len(self.vocabulary) + 1, dtype=np.uint64)
        self.seeds = []
        for mask in MASKS:
            hashes = [self.hashes(words, mask) for _, words in self.items]
            hashed = np.concatenate(hashes or [np.zeros(0, np.uint64)])
            places = np.array([(i, k) for i, h in enumerate(hashes) for k in range(len(h))], dtype=np.int64).reshape(-1, 2)
            order = np.argsort(hashed, kind="stable")
            present = np.zeros(1 << FILTER_BITS, dtype=bool)
            present[hashed >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds.append((mask, hashed[order], places[order], present))

    def hashes(self, words: np.ndarray, mask: str) -> np.ndarray:
        """Hash of the words under the mask at each position."""
        n = max(0, len(words) - len(mask) + 1)
        total, codes = np.zeros(n, dtype=np.uint64), self.codes[words]
        for i, used in enumerate(mask):
            if used == "1":
                total = (total ^ codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
                total ^= total >> np.uint64(29)
        return total * np.uint64(0xBF58476D1CE4E5B9)

    def overlaps(self, text: str | None) -> list[dict]:
        """The best overlap of each item with the text."""
        found = words_of(text)
        words = np.fromiter(map(self.vocabulary.__getitem__, found), dtype=np.int64, count=len(found))
        lines = set()
        for mask, hashed, places, present in self.seeds:
            h = self.hashes(words, mask)
            hits = np.flatnonzero(present[h >> np.uint64(64 - FILTER_BITS)])
            first, last = np.searchsorted(hashed, h[hits]), np.searchsorted(hashed, h[hits], side="right")
            for at, a, b in zip(hits.tolist(), first.tolist(), last.tolist()):
                lines.update((item, at - offset) for item, offset in places[a:b].tolist())
        best: dict[int, dict] = {}
        for item, shift in sorted(lines):
            overlap = self._verify(words, item, shift)
            if overlap and overlap["agreeing"] > best.get(item, overlap | {"agreeing": 0})["agreeing"]:
                best[item] = overlap
        return list(best.values())

    def _verify(self, words: np.ndarray, item: int, shift: int) -> dict | None:
        item_id, own = self.items[item]
        start, end = max(0, shift), min(len(words), shift + len(own))
        size = min(WINDOW, len(own))
        if end - start < size:
            return None
        same = words[start:end] == own[start - shift : end - shift]
        total = np.concatenate([[0], np.cumsum(same)])
        if (total[size:] - total[:-size]).max() < AGREEMENT * size:
            return None
        return {"item_id": item_id, "start": start, "length": end - start, "agreeing": int(total[-1])}


_indexes: dict[str, SeedIndex] = {}


def _find(text: Column, benchmark: DataFrame) -> Column:
    items = [(r.item_id, r.text) for r in benchmark.select("item_id", "text").collect()]
    shared = benchmark.sparkSession.sparkContext.broadcast(items)
    number = uuid.uuid4().hex

    @F.arrow_udf(OVERLAP)
    def overlaps(column: pa.Array) -> pa.Array:
        if number not in _indexes:
            if len(_indexes) > 3:
                _indexes.clear()
            _indexes[number] = SeedIndex(shared.value)
        kind = pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("length", pa.int32()), ("agreeing", pa.int32())])
        return pa.array([_indexes[number].overlaps(x.as_py()) for x in column], pa.list_(kind))

    return overlaps(text)


def find_overlaps(text: Column, benchmark: DataFrame) -> Column:
    """Overlaps of each text with the benchmark (``item_id``, ``text``), as an array with one entry per item.

    ``start`` counts the text's words from 0.  Null and short texts have none.
    """
    texts = benchmark.where("text is not null")
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // CHARS_PER_PASS + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    return F.concat(*[_find(text, texts.where(part == i)) for i in range(passes)])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark passage found in a document: which item, where, and how many of its words agree."""
    docs, benchmark = read_documents(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "benchmark"))
    found = docs.select("doc_id", F.explode(find_overlaps(F.col("text"), benchmark)).alias("o"))
    return found.select("doc_id", "o.item_id", F.col("o.start").alias("start_word"), F.col("o.length").alias("n_words"), F.col("o.agreeing").alias("n_agreeing"))
