"""Token counts from a finite-state transducer compiled from a BPE vocabulary.

The last token of every prefix of a word follows from the last tokens of
shorter prefixes: it is the one suffix piece that BPE leaves apart from the
token before it.  A state therefore needs only the longest suffix that may
still grow into a piece, with the last token at each of its positions.  A
transition reads one character and is annotated with the change in the number
of tokens.  States are compiled when first reached.

A text is read in chunks.  A chunk starting inside a word does not know its
state, but every state leads to the same one at the next word start.  So its
state map is the text up to there, the tokens after it, and the state at the
end.  Neighbouring maps compose, and a pairwise scan gives the whole text.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.common import read_documents, tokenizer_path

BLANK = "▁"  # stands for a space in the pieces
WORD = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
WORD_START = re.compile(f"(?<=[^{BLANK}]){BLANK}")  # no piece reaches across this point
CHUNK_CHARS = 32_768
KEPT_STATES = 300_000
KEPT_WORDS = 1_000_000
TOKEN_LIMIT = 4096


class State:
    """What the transducer must know of the word so far."""

    __slots__ = ("suffix", "tokens", "counts", "steps")

    def __init__(self, suffix: str, tokens: tuple[str, ...], counts: tuple[int, ...]) -> None:
        self.suffix = suffix  # longest suffix of the word that is a proper prefix of a piece
        self.tokens = tokens  # last token before each position of the suffix and at its end
        self.counts = counts  # tokens up to there, less those at the end
        self.steps: dict[str, tuple[State, int]] = {}  # by character: next state, change in tokens


class ChunkMap(NamedTuple):
    head: str  # text before the first word start, still to be read from the state on entry
    state: State | None  # state at the end; None while the chunk holds no word start
    tokens: int  # tokens after the head


class Transducer:
    """Counts BPE tokens one character at a time."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.rank = {model.id_to_piece(i): (-model.get_score(i), i) for i in ids}
        if any(BLANK in piece.lstrip(BLANK) for piece in self.rank):
            raise ValueError("pieces that span words are not supported")
        self.prefixes = {piece[:n] for piece in self.rank for n in range(1, len(piece))}
        self.apart: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple, State] = {}
        self.start = State("", ("",), (0,))
        self.words = WordCounts(self)

    def merge(self, text: str) -> list[str]:
        """Plain BPE of a short string: join the best-ranked neighbours, leftmost first."""
        parts = list(text)
        while True:
            pairs = [(self.rank[a + b][0], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def _stays_apart(self, left: str, right: str) -> bool:
        if not left:
            return True
        key = (left, right)
        if key not in self.apart:
            if len(self.apart) >= KEPT_STATES:
                self.apart.clear()
            self.apart[key] = self.merge(left + right) == [left, right]
        return self.apart[key]

    def _compile(self, state: State, char: str) -> tuple[State, int]:
        seen = state.suffix + char
        size = len(seen)
        for start in range(size):  # the longest piece first
            token = seen[start:]
            if (token in self.rank or start == size - 1) and self._stays_apart(state.tokens[start], token):
                break
        cost = 1 if token in self.rank else len(token.encode())  # an unknown character falls back to its bytes
        change = state.counts[start] + cost
        cut = next((i for i in range(size) if seen[i:] in self.prefixes), size)
        counts = tuple(c - change for c in state.counts[cut:]) + (0,)
        key = (seen[cut:], state.tokens[cut:] + (token,), counts)
        if key not in self.states:
            if len(self.states) >= KEPT_STATES:
                self.states.clear()
                self.start.steps.clear()
            self.states[key] = State(*key)
        state.steps[char] = self.states[key], change
        return state.steps[char]

    def run(self, state: State, text: str) -> tuple[State, int]:
        """Read ``text`` from ``state``: the state after it and the tokens it adds."""
        total = 0
        for char in text:
            state, change = state.steps.get(char) or self._compile(state, char)
            total += change
        return state, total

    def chunk_map(self, chunk: str) -> ChunkMap:
        """What the chunk does to the state in which it is entered."""
        start = WORD_START.search(chunk)
        if start is None:
            return ChunkMap(chunk, None, 0)
        *words, last = WORD.findall(chunk, start.start())
        state, tokens = self.run(self.start, last)
        return ChunkMap(chunk[: start.start()], state, tokens + sum(map(self.words.__getitem__, words)))

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of chunk a followed by chunk b; it does not matter which neighbours are joined first."""
        if a.state is None:
            return ChunkMap(a.head + b.head, b.state, b.tokens)
        state, tokens = self.run(a.state, b.head)
        return ChunkMap(a.head, b.state or state, a.tokens + tokens + b.tokens)

    def count(self, text: str) -> int:
        """Tokens of a whole text, without begin and end marks."""
        if not text:
            return 0
        text = BLANK + text.replace(" ", BLANK)
        maps = [ChunkMap("", self.start, 0)]
        maps += [self.chunk_map(text[i : i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2 :]
        return maps[0].tokens


class WordCounts(dict):
    """Tokens of whole words, counted by the transducer when first asked for."""

    def __init__(self, transducer: Transducer) -> None:
        self.transducer = transducer

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        tokens = self.transducer.run(self.transducer.start, word)[1]
        if len(word) <= 64:
            self[word] = tokens
        return tokens


_transducers: dict[str, Transducer] = {}


def _transducer(path: str) -> Transducer:
    """The worker's transducer, kept from task to task."""
    if path not in _transducers:
        _transducers[path] = Transducer(path)
    return _transducers[path]


def count_tokens(text: Column, path: str) -> Column:
    """Number of tokens of each text under a sentencepiece BPE model; a null text has none."""

    @F.arrow_udf("long")
    def counts(column: pa.Array) -> pa.Array:
        transducer = _transducer(path)
        return pa.array([transducer.count(x.as_py() or "") for x in column], pa.int64())

    return counts(text)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``TOKEN_LIMIT`` tokens."""
    docs = read_documents(spark, tables_dir)
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), tokenizer_path("piece_bpe_32k.model")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
