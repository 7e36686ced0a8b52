"""Token ids and counts against the tokenizers' own libraries."""

import hashlib
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fraudscope.llm import bpe, token_counts
from fraudscope.llm.common import tokenizer_path

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR names the folder of vocabulary files", allow_module_level=True)

ROWS = "doc_id long, text string, extra string"


def odd_texts():
    """Made-up texts with long runs, blanks, special strings and rare characters."""
    rng = random.Random(5)
    letters = ["a", "b", "the", "ing", " ", "  ", "\n", "\t", "é", "ß", "日本", "😀", "1", "23", "'s", "...", "<|endoftext|>", "<s>", "\x1c", "\x85", "▁", "-", "　"]
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(400)]
    passage = " ".join("".join(rng.choices("abcdest", k=rng.randint(1, 9))) for _ in range(3000))
    return texts + ["", " ", "x" * 5000, "ab " * 9000, "-" * 3000, " " * 3000, passage, "again " + passage, passage[7:] * 3, "<|endoftext|>" * 400]


def test_chunked_encoding_equals_whole_encoding():
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    encoder = bpe.ChunkEncoder(tokenizer_path("byte_bpe_50k.json"))
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert encoder.encode(text) == ids
        assert encoder.encoding.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_long_white_space():
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    encoder = bpe.ChunkEncoder(tokenizer_path("byte_bpe_50k.json"))
    blanks = [" " * 20_001, "\n" * 20_000, " \t\x85\u3000" * 6000, " " * 1_100_000]
    for blank in blanks:
        for text in (blank, f"word{blank}word", f"{blank}<|endoftext|>{blank}. x", f"a b{blank}\x1c{blank}"):
            assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_transducer_counts_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))
    transducer = token_counts.Transducer(tokenizer_path("piece_bpe_32k.model"))
    for text in odd_texts():
        assert transducer.count(text) == len(library.encode(text)), text[:80]


def test_chunk_maps_compose_in_any_order():
    transducer = token_counts.Transducer(tokenizer_path("piece_bpe_32k.model"))
    text = token_counts.BLANK + "some words that are cut anywhere by the chunks".replace(" ", token_counts.BLANK)
    for size in (1, 2, 3, 7):
        start = token_counts.ChunkMap("", transducer.start, 0)
        left, maps = start, [transducer.chunk_map(text[i : i + size]) for i in range(0, len(text), size)]
        for m in maps:
            left = transducer.compose(left, m)
        right = maps.pop()
        while maps:
            right = transducer.compose(maps.pop(), right)
        assert left.tokens == transducer.compose(start, right).tokens == transducer.run(transducer.start, text)[1]


def test_jobs_on_odd_rows(spark):
    rows = [(1, "Hello again", "x"), (1, "Hello again", "x"), (None, None, None), (2, "", "y")]
    docs = spark.createDataFrame(rows, ROWS)
    encoded = bpe.token_digests(bpe.encode_documents(docs, tokenizer_path("byte_bpe_50k.json"))).collect()
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert sorted((r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in encoded) == sorted(
        [(0, sha(""), sha(""))] * 2 + [(2, sha("15496,757"), sha("Hello again"))] * 2
    )
    counts = docs.select(token_counts.count_tokens(docs.text, tokenizer_path("piece_bpe_32k.model")).alias("n")).collect()
    assert [r.n for r in counts] == [2, 2, 0, 0]
    assert bpe.encode_documents(docs.limit(0), tokenizer_path("byte_bpe_50k.json")).count() == 0
