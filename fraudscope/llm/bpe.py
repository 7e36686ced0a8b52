"""Byte-level BPE encoding and decoding that encodes repeated text once.

A rolling hash over the last 16 characters cuts a text into chunks, so the
same passage is cut alike in every document.  The inside of a chunk, from its
first to its last word start, has the same tokens wherever it stands and is
encoded once per task.  What lies between two insides is the join: it is
encoded again as one piece, and it grows over further chunks until both sides
agree on a word start.  The result equals encoding the text as a whole.

A task keeps its own chunks (``KEPT_CHARS`` bounds them), so no text is
shuffled and a lost executor only repeats its own documents.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.llm.common import read_documents, tokenizer_path, use_small_batches

# Split pattern of the byte-level pre-tokenizer that the vocabulary files name "ByteLevel".
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A blank after a visible character always starts a new word under PATTERN.
WORD_START = re.compile(r"(?<=[^\s\x1c-\x1f\x85])[ \n]")
# Runs of white space too long for the pattern's search; these are the characters that it counts as white space.
LONG_BLANK = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
CUT_BITS = 9  # a cut every 512 characters on average
KEPT_CHARS = 8_000_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def load_encoding(path: str) -> tiktoken.Encoding:
    """Read a byte-level BPE ``tokenizer.json``.

    Its ids must follow the order of its merges, as they do in every
    vocabulary trained in one go; anything else is refused.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, letters = spec["model"]["vocab"], _byte_letters()
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged) or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE with ids in merge order")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def cuts(text: str) -> list[int]:
    """Positions where the rolling hash cuts ``text``; they depend on the 16 characters before them only."""
    h = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    factor = 0x01000193
    for width in (1, 2, 4, 8):
        if len(h) <= width:
            return []
        h = h[width:] + h[:-width] * np.uint32(factor)
        factor = factor * factor & 0xFFFFFFFF
    return (np.flatnonzero((h * np.uint32(0x9E3779B1)) >> np.uint32(32 - CUT_BITS) == 0) + 16).tolist()


class ChunkEncoder:
    """Encodes texts, reusing the tokens of chunks it has met before."""

    def __init__(self, path: str) -> None:
        self.encoding = load_encoding(path)
        self.kept: dict[str, array] = {}
        self.room = KEPT_CHARS

    def _plain(self, text: str) -> list[int]:
        """Tokens of a piece of text.  A long run of white space is one word, without its last character if another word follows."""
        ids, done = [], 0
        for run in LONG_BLANK.finditer(text):
            start, end = run.span()
            if end < len(text) and not text.startswith(tuple(self.encoding.special_tokens_set), end):
                end -= 1
            ids += self.encoding.encode(text[done:start], allowed_special="all")
            ids += self.encoding._encode_single_piece(text[start:end])
            done = end
        return ids + self.encoding.encode(text[done:], allowed_special="all")

    def _inside(self, text: str) -> array:
        ids = self.kept.get(text)
        if ids is None:
            ids = array("i", self._plain(text))
            if self.room < len(text):
                self.kept.clear()
                self.room = KEPT_CHARS
            self.kept[text] = ids
            self.room -= len(text)
        return ids

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        done = start = 0
        for end in [*cuts(text), len(text)]:
            first = _word_start(text, start, end)
            last = _last_word_start(text, first, end)
            if last > first:
                if first > done:
                    ids += self._plain(text[done:first])
                ids += self._inside(text[first:last])
                done = last
            start = end
        if done < len(text):
            ids += self._plain(text[done:])
        return ids


def _word_start(text: str, start: int, end: int) -> int:
    """First certain word start from ``start`` on, or ``end``."""
    found = WORD_START.search(text, start, end) if start else None
    return found.start() if found else end if start else 0


def _last_word_start(text: str, start: int, end: int) -> int:
    """Last certain word start up to ``end``, or ``start``."""
    while end > start and end < len(text) and not WORD_START.match(text, end):
        end = max(text.rfind(" ", start, end), text.rfind("\n", start, end), start)
    return end


_encoders: dict[str, ChunkEncoder] = {}


def _encoder(path: str) -> ChunkEncoder:
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


def encode(text: Column, path: str) -> Column:
    """Token ids of each text; a null text counts as empty. Special strings in a text become their tokens."""

    @F.arrow_udf("array<int>")
    def ids(column: pa.Array) -> pa.Array:
        encoder, parts, ends = _encoder(path), [], [0]
        for text in column:
            part = np.array(encoder.encode(text.as_py() or ""), dtype=np.int32)
            parts.append(part)
            ends.append(ends[-1] + len(part))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(parts or [np.zeros(0, np.int32)])))

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The text of each list of token ids, special tokens included."""

    @F.arrow_udf("string")
    def texts(column: pa.Array) -> pa.Array:
        encoding = _encoder(path).encoding
        return pa.array([encoding.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in column], pa.string())

    return texts(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Documents with ``token_ids`` and ``decoded``, the text read back from them."""
    use_small_batches(docs.sparkSession)
    encoded = docs.withColumn("token_ids", encode(F.col("text"), path))
    return encoded.withColumn("decoded", decode(F.col("token_ids"), path))


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document: number of tokens and digests of the ids and of the decoded text."""
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests prove the round trip."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return token_digests(encode_documents(docs, tokenizer_path("byte_bpe_50k.json")))
