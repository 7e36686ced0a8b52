"""Near copies and repeated passages against brute force on small, made-up texts."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from fraudscope.llm import near_copies, repeats
from fraudscope.llm.words import RunHasher, word_hashes

SCHEMA = "doc_id long, text string, removal string, kept string"


def made_up_texts():
    """Texts with shared passages, near and exact copies, one word over and over, nulls and odd white space."""
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choices("abcde", k=rng.randint(1, 7))) for _ in range(n)]
    passage, texts = words(60), [None, "", " \n", "one", "a b c", "x " * 90, "y\x0b" * 34, "y " * 35, "\x85 \x1f é" * 20]
    for i in range(25):
        body = words(rng.choice([20, 80, 200]))
        if i % 3 == 0:
            cut = rng.randint(0, 30)
            body[5:5] = passage[cut : cut + rng.choice([34, 35, 36, 60])]
        texts.append(" ".join(body))
        for changes in range(i % 4):
            for _ in range(changes):
                body[rng.randrange(len(body))] = "changed"
            texts.append("\n".join(body) if changes else " ".join(body))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "t")
    spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], SCHEMA).write.parquet(path)
    return spark.read.parquet(path)


def test_removed_words_equal_brute_force(docs, texts):
    size = repeats.WINDOW
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    got = {r.doc_id: r.removal for r in repeats.remove_repeats(docs.drop("removal")).collect()}
    total = 0
    for i, w in enumerate(words):
        gone = {k for s in range(len(w) - size + 1) if seen[tuple(w[s : s + size])] > 1 for k in range(s, s + size)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (got[i].kept, got[i].n_words, got[i].n_removed) == (kept, len(w), len(gone)), i
        total += len(gone)
    assert total > 1000


def test_groups_equal_brute_force(docs, texts):
    sets = [near_copies.shingles((t or "").encode()) for t in texts]
    df = np.bincount(np.concatenate([near_copies._cell(s) for s, _ in sets]).astype(int), minlength=1 << near_copies.SKETCH_BITS)
    idf = near_copies.inverse_frequency(df, len(texts))
    weighted = [(s, n * idf[near_copies._cell(s).astype(int)]) for s, n in sets]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            equal = (texts[i] or "") == (texts[j] or "")
            if equal or near_copies.weighted_jaccard(weighted[i], weighted[j]) >= near_copies.SIMILARITY:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_copies.near_copies(docs.drop("kept")).collect()
    assert {r.doc_id: r.group_id for r in rows} == dict(enumerate(group))
    assert sorted(r.doc_id for r in rows if r.kept) == sorted(set(group))


def test_near_copies_among_texts_around_one_passage(spark, tmp_path):
    # Made-up texts: all hold the same long passage, and only the two of a pair share more.
    rng = random.Random(3)
    words = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    passage, rows = words(170), []
    for i in range(400):
        own = words(30)
        rows += [(2 * i, " ".join(passage + own + words(14)), "", ""), (2 * i + 1, " ".join(passage + own + words(14)), "", "")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "a"))
    got = near_copies.near_copies(spark.read.parquet(str(tmp_path / "a"))).collect()
    assert {r.doc_id: r.group_id for r in got} == {i: i - i % 2 for i in range(800)}


def test_texts_of_large_buckets_meet_few_others(spark):
    # Made-up buckets: 300 texts, each its own group, share all of them.
    n = 300
    rows = [(band, 0, (i, i), near_copies.BANDS, (i, i)) for band in range(near_copies.BANDS) for i in range(n)]
    key = "struct<x:long,y:long>"
    named = spark.createDataFrame(rows, f"band int, value long, key {key}, n_shared long, group {key}")
    pairs = near_copies._drawn_pairs(named, 1)
    assert n - 1 <= pairs.count() <= near_copies.DRAWN * n
    assert pairs.select("a").union(pairs.select("b")).distinct().count() == n


def test_draws_agree_as_often_as_texts_are_similar():
    rng = np.random.default_rng(2)
    shingle = rng.integers(0, 2**63, 300, dtype=np.uint64)
    a, b = (shingle[:250], rng.uniform(1, 5, 250)), (shingle[50:], rng.uniform(1, 5, 250))
    same = [np.mean(near_copies.draws(a[0] ^ k, a[1]) == near_copies.draws(b[0] ^ k, b[1])) for k in rng.integers(1, 2**62, 400, dtype=np.uint64)]
    order = lambda s: (np.sort(s[0]), s[1][np.argsort(s[0])])
    assert abs(np.mean(same) - near_copies.weighted_jaccard(order(a), order(b))) < 0.02


def test_bands_miss_hardly_any_text_at_the_limit():
    same, n = near_copies.SIMILARITY**near_copies.DRAWS_PER_BAND, near_copies.BANDS
    assert sum(math.comb(n, k) * same**k * (1 - same) ** (n - k) for k in range(near_copies.SHARED_BANDS)) < 0.00004


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    rows = [(1, "some text here", "", "")] * 3 + [(None, "other", "", "")] * 2
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "a"))
    got = near_copies.near_copies(spark.read.parquet(str(tmp_path / "a"))).collect()
    assert sorted((r.group_id or 0, r.kept) for r in got) == [(0, False), (0, True), (1, False), (1, False), (1, True)]
    empty = spark.createDataFrame([], SCHEMA)
    assert near_copies.near_copies(empty).count() == repeats.remove_repeats(empty).count() == 0


def test_all_documents_stay_when_files_are_divided_anew(spark, tmp_path):
    # Made-up texts of one word list each. A cluster that gains cores reads small files in other groups.
    rows = [(i, " ".join(f"{i}-{k}" for k in range(9)), "", "") for i in range(188)]
    spark.createDataFrame(rows, SCHEMA).repartition(8).write.parquet(str(tmp_path / "a"))
    setting = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(setting, "2")
        found = near_copies.near_copies(spark.read.parquet(str(tmp_path / "a")).where("doc_id < 180").select("doc_id", "text"))
        spark.conf.set(setting, "8")
        assert found.where("kept").count() == 180
    finally:
        spark.conf.unset(setting)


def test_run_hashes_depend_on_the_words_only():
    words = [b"a", b"b", b"c", b"a", b"b", b"c", b"b", b"a"]
    runs = RunHasher(word_hashes(words))
    grams = runs.grams(3)
    assert grams[0] == grams[3] and len(set(grams.tolist())) == 5
    assert (runs.runs(np.arange(6), np.arange(6) + 3) == grams).all()
    assert len(runs.grams(9)) == 0
    assert hashlib.sha1(runs.grams(8).tobytes()).digest() != hashlib.sha1(RunHasher(word_hashes(words[::-1])).grams(8).tobytes()).digest()
