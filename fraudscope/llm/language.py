"""Language identification with unigram piece models, summed over all segmentations.

A language is a probability for each piece of a fixed public vocabulary.  The
probability of a word is the sum over every way to cut it into pieces, which a
forward pass computes without listing them; words are independent, and a text
belongs to the language that gives it the highest probability.  The piece
probabilities come from expectation-maximisation over labelled words.
"""

from __future__ import annotations

import math
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.common import read_documents, tokenizer_path, use_small_batches

TRAINING_TEXTS = 3000  # about so many labelled texts are learned from, chosen by a hash of the text
ROUNDS = 3
SMOOTHING = 0.01  # pieces added to each count
LEAST_USE = 2  # longer pieces that no language uses so often are dropped
UNKNOWN = 1e-7  # probability of a letter outside the vocabulary, in any language
KEPT_WORDS = 400_000
WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


class Model(NamedTuple):
    languages: list[str]
    pieces: dict[str, tuple[float, ...]]  # probability per language
    longest: int


def letter_pieces(path: str) -> list[str]:
    """Pieces made of lower-case letters, some with the mark of a word start."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).lower() for i in range(model.vocab_size()) if not model.is_byte(i)}
    return sorted(p for p in pieces if WORD.fullmatch(p.removeprefix("▁")) or p == "▁")


def forward(word: str, model: Model) -> tuple[list[list[float]], list[float]]:
    """Sums over all segmentations of each prefix, per language, and the logarithm taken out of each sum."""
    unknown = (UNKNOWN,) * len(model.languages)
    sums, logs, find, log = [[1.0] * len(model.languages)], [0.0], model.pieces.get, 0.0
    for end in range(1, len(word) + 1):
        total = [a * b for a, b in zip(sums[-1], find(word[end - 1]) or unknown)]
        for start in range(max(0, end - model.longest), end - 1):
            p = find(word[start:end])
            if p:
                before = sums[start]
                if logs[start] != log:
                    scale = math.exp(logs[start] - log)
                    before = [a * scale for a in before]
                total = [t + a * b for t, a, b in zip(total, before, p)]
        top = max(total)
        if top < 1e-150:
            log += math.log(top)
            total = [t / top for t in total]
        sums.append(total)
        logs.append(log)
    return sums, logs


def word_scores(word: str, model: Model) -> list[float]:
    """Log-probability of a word in each language, at most 690 below the best one's."""
    sums, logs = forward("▁" + word, model)
    return [math.log(max(s, 1e-300)) + logs[-1] for s in sums[-1]]


def expected_pieces(word: str, language: int, model: Model) -> dict[str, float]:
    """How often each piece is used in the word, averaged over its segmentations."""
    single = Model(["one"], {}, model.longest)
    found = {word[i:j] for i in range(len(word)) for j in range(i + 1, min(len(word), i + model.longest) + 1)}
    single.pieces.update({p: (model.pieces[p][language],) for p in found if p in model.pieces})
    sums, logs = forward(word, single)
    # The backward pass is the forward pass over the reversed word.
    mirrored = Model(["one"], {p[::-1]: v for p, v in single.pieces.items()}, model.longest)
    back, back_logs = forward(word[::-1], mirrored)
    used: dict[str, float] = defaultdict(float)
    n = len(word)
    for start in range(n):
        for end in range(start + 1, min(n, start + model.longest) + 1):
            p = single.pieces.get(word[start:end])
            if p:
                log = logs[start] + back_logs[n - end] - logs[n]
                used[word[start:end]] += sums[start][0] * p[0] * back[n - end][0] / sums[n][0] * math.exp(log)
    return used


def fit(labelled: DataFrame, path: str) -> Model:
    """Learn a model from ``text`` and ``lang``; rows with a null in either teach nothing."""
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    share = min(1.0, TRAINING_TEXTS / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < math.ceil(share * 1_000_000))
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))
    words = chosen.select("lang", F.explode(found).alias("word")).groupBy("lang", "word").count().persist()
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    pieces = letter_pieces(path)
    even = (1 / len(pieces),) * len(languages)
    model = Model(languages, dict.fromkeys(pieces, even), max(map(len, pieces)))
    spark = labelled.sparkSession
    for _ in range(ROUNDS if languages else 0):
        shared = spark.sparkContext.broadcast(model)

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, used = shared.value, defaultdict(float)
            for batch in batches:
                for lang, word, n in zip(*(c.to_pylist() for c in batch.columns)):
                    for piece, times in expected_pieces("▁" + word, model.languages.index(lang), model).items():
                        used[lang, piece] += n * times
            keys = list(used)
            columns = [[k[0] for k in keys], [k[1] for k in keys], list(used.values())]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.float64()))], ["lang", "piece", "n"])

        counts = words.mapInArrow(expected, "lang string, piece string, n double").groupBy("lang", "piece").agg(F.sum("n"))
        table = np.full((len(pieces), len(languages)), SMOOTHING)
        place = {p: i for i, p in enumerate(pieces)}
        for lang, piece, n in counts.collect():  # at most one row per language and piece
            table[place[piece], languages.index(lang)] += n
        used = table.max(axis=1) >= LEAST_USE
        table /= table.sum(axis=0)
        kept = {p: tuple(row) for p, row, u in zip(pieces, table.tolist(), used) if u or len(p) == 1}
        model = Model(languages, kept, max(map(len, kept)))
    words.unpersist()
    return model


class WordTable(dict):
    """Row numbers of words in a table of scores that grows as words are met."""

    def __init__(self, model: Model) -> None:
        self.model = model
        self.scores = np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = word_scores(word, self.model)
        return row

    def text_scores(self, text: str) -> np.ndarray | None:
        """Log-probability of a text in each language; none without letters, and "½" is none."""
        words = WORD.findall(text.lower())
        if not any(c.isalpha() for word in words for c in word):
            return None
        if len(self) > KEPT_WORDS:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))
        return self.scores[rows].sum(axis=0)


_tables: dict[str, WordTable] = {}


def _table(number: str, model: Model) -> WordTable:
    """The worker's table for a model, kept from task to task."""
    if number not in _tables:
        _tables.clear()
        _tables[number] = WordTable(model)
    return _tables[number]


def identify(text: Column, model: Model) -> Column:
    """Language of each text and its probability among the known languages (``lang``, ``score``)."""
    spark = SparkSession.getActiveSession()
    use_small_batches(spark)
    shared = spark.sparkContext.broadcast(model)
    number = uuid.uuid4().hex

    @F.arrow_udf("lang string, score double")
    def languages(column: pa.Array) -> pa.Array:
        table, names, scores = _table(number, shared.value), [], []
        for text in column:
            found = table.text_scores(text.as_py() or "") if shared.value.languages else None
            best = UNDETERMINED if found is None else shared.value.languages[int(found.argmax())]
            names.append(best)
            scores.append(0.0 if found is None else float(1 / np.exp(found - found.max()).sum()))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return languages(text)


def held_out() -> Column:
    """A fixed quarter of the documents that the model never learns from."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2


def fit_documents(docs: DataFrame) -> Model:
    return fit(docs.where(~held_out()), tokenizer_path("piece_bpe_32k.model"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; ``und`` where the text is null or has no letters."""
    docs = read_documents(spark, tables_dir)
    found = docs.select("doc_id", held_out().alias("held_out"), identify(F.col("text"), fit_documents(docs)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
