"""Language scores against listed segmentations, and benchmark passages with replaced words."""

import math
import os
import random

import pytest

import corpus_pipeline
from fraudscope.llm import decontaminate, language
from fraudscope.llm.common import tokenizer_path

SCHEMA = "doc_id long, text string, lang string, item_id string"


def segmentations(word):
    if not word:
        yield []
    for i in range(1, len(word) + 1):
        for rest in segmentations(word[i:]):
            yield [word[:i], *rest]


def test_forward_pass_sums_all_segmentations():
    pieces = {"▁": (0.1, 0.2), "▁a": (0.3, 0.01), "a": (0.2, 0.2), "ab": (0.1, 0.3), "b": (0.05, 0.1), "▁aba": (0.01, 0.02)}
    model = language.Model(["x", "y"], pieces, 4)
    for word in ("a", "ab", "abab", "abz"):
        for k, score in enumerate(language.word_scores(word, model)):
            known = lambda p: pieces[p][k] if p in pieces else language.UNKNOWN if len(p) == 1 else 0
            assert score == pytest.approx(math.log(sum(math.prod(map(known, s)) for s in segmentations("▁" + word))))
        used = language.expected_pieces("▁" + word, 0, model)
        if "z" not in word:
            assert sum(len(p) * n for p, n in used.items()) == pytest.approx(len(word) + 1)
    assert language.word_scores("b" * 3000, model)[1] == pytest.approx(3000 * math.log(0.1) + math.log(0.2), rel=1e-6)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of vocabulary files")
def test_long_pieces_of_the_vocabulary_are_used():
    assert {"▁because", "▁through"} <= set(language.letter_pieces(tokenizer_path("piece_bpe_32k.model")))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of vocabulary files")
def test_languages_of_odd_rows(spark):
    # Made-up training texts; their languages are told apart by their letters.
    rng = random.Random(4)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(i, text(letters), lang, "clash") for i in range(20) for letters, lang in (("thern", "en"), ("quélo", "fr"))]
    docs = spark.createDataFrame(rows + [(99, "x y", None, ""), (None, None, "en", "")], SCHEMA)
    model = language.fit(docs, tokenizer_path("piece_bpe_32k.model"))
    assert model.languages == ["en", "fr"]
    odd = [(1, text("thern"), None, ""), (2, text("quélo"), None, ""), (3, None, None, ""), (4, "12 ... _", None, ""), (5, "", None, ""), (6, "½ ²", None, "")]
    found = spark.createDataFrame(odd, SCHEMA)
    got = {r.doc_id: r.found for r in found.select("doc_id", language.identify(found.text, model).alias("found")).collect()}
    assert [got[i].lang for i in range(1, 7)] == ["en", "fr", "und", "und", "und", "und"]
    assert all(0 <= g.score <= 1 for g in got.values()) and got[1].score > 0.9
    nothing = language.fit(docs.limit(0), tokenizer_path("piece_bpe_32k.model"))
    assert {r[0].lang for r in found.select(language.identify(found.text, nothing)).collect()} == {"und"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of vocabulary files")
def test_texts_with_letters_stay_whatever_is_labelled(spark):
    # Made-up texts; a table with one labelled row still teaches its language.
    unlabelled = [(1, "some words", None, ""), (2, "élan 7", None, ""), (3, None, None, ""), (4, "12 ...", None, ""), (5, "", None, "")]
    for rows, kept in ((unlabelled, [1, 2]), ([(5, "some words", "en", "")], [5])):
        docs = spark.createDataFrame(rows, SCHEMA)
        assert sorted(r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == kept


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names the folder of vocabulary files")
def test_held_out_accuracy(spark, sf_small):
    found = language.document_languages(spark, sf_small).where("held_out")
    known = spark.read.parquet(os.path.join(sf_small, "documents.parquet")).select("doc_id", "lang").where("lang is not null")
    both = found.join(known, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert both > 0.95


def test_passages_with_replaced_words_are_found(spark):
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=4)) for _ in range(n)]
    items = {i: words(n) for i, n in enumerate([15, 20, 55, 9, 3])}
    replaced = lambda item, step: [w if k % step else "other" for k, w in enumerate(items[item])]
    texts = {
        1: words(50) + items[0] + words(9), 2: replaced(1, 6) + words(30), 3: words(20) + items[2][20:40], 4: items[3], 5: items[4] * 3,
        6: words(400), 7: words(5) + replaced(2, 2) + words(5), 8: [w.upper() + "," for w in items[1]], 9: items[2][:6] + words(60),
    }
    expected = {1: [0], 2: [1], 3: [2], 4: [3], 5: [], 6: [], 7: [], 8: [1], 9: [], 10: [], 11: []}
    rows = [(i, " ".join(w), None, "clash") for i, w in texts.items()] + [(10, None, None, None), (11, "", None, None)]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(None, None), (9, "")], "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA)
    for chars in (decontaminate.CHARS_PER_PASS, 300):
        decontaminate.CHARS_PER_PASS, kept = chars, decontaminate.CHARS_PER_PASS
        found = docs.select("doc_id", decontaminate.find_overlaps(docs.text, benchmark).alias("o")).collect()
        decontaminate.CHARS_PER_PASS = kept
        assert {r.doc_id: [o.item_id for o in r.o] for r in found} == expected
    assert {r.doc_id: r.o[0].start for r in found if r.doc_id in (1, 4)} == {1: 50, 4: 0}
    assert docs.select(decontaminate.find_overlaps(docs.text, benchmark.limit(0)).alias("o")).where("size(o) > 0").count() == 0
