"""Periodic runs against a check of every start and period."""

import hashlib
import random

from fraudscope.llm import periodic

SCHEMA = "doc_id long, text string, found string"


def all_runs(words):
    """Every maximal run, from the periods of all stretches."""
    runs, n = {}, len(words)
    for period in range(1, n // 3 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                runs.setdefault((start, end - start), period)  # the smallest period comes first
            start = max(start + 1, end - period + 1)
    return sorted((s, size, p) for (s, size), p in runs.items())


def made_up_texts(seed, n):
    rng = random.Random(seed)
    for _ in range(n):
        words = rng.choices("abcd"[: rng.randint(1, 4)], k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            phrase = rng.choices("abc", k=rng.randint(1, 20))
            words += (phrase * 9)[: rng.randint(1, 9 * len(phrase))] + rng.choices("abcde", k=rng.randint(0, 9))
        yield words


def test_runs_equal_a_check_of_all_stretches():
    texts = list(made_up_texts(1, 1500)) + [["x"] * n for n in (0, 1, 23, 24, 5000)] + [["a", "b", "a"] * 700]
    found = periodic.runs_of_texts([[w.encode() for w in t] for t in texts])
    for words, runs in zip(texts, found):
        assert [r for r in runs] == sorted(all_runs(words), key=lambda r: (r[0], r[2]))
    assert sum(len(r) > 1 for r in found) > 100


def test_sequences_without_periods():
    # Thue-Morse words repeat themselves everywhere, but never three times in a row.
    words = [bytes([97 + bin(i).count("1") % 2]) for i in range(5000)]
    assert periodic.runs_of_texts([words]) == [[]]


def test_digests_of_odd_rows(spark):
    phrase = "one two three four "
    texts = {
        1: None, 2: "", 3: " \n\t ", 4: "a b c", 5: "start " + phrase * 8 + "end", 6: "é x " * 30, 7: phrase * 8 + "x " * 40, 8: phrase * 8 + "x " * 40,
        9: "word " * 300_000,
    }
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] + [(None, "a " * 24, None)], SCHEMA)
    rows = {r.doc_id: r for r in periodic.run_digests(docs).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i in (1, 2, 3, 4):
        assert rows[i].n_runs == 0 and rows[i].start is rows[i].length is rows[i].period is rows[i].exponent_milli is None
        assert rows[i].runs_sha256 == digest("")
    assert rows[4].collapsed_sha256 == digest("a b c")
    assert tuple(rows[5])[1:6] == (1, 1, 32, 4, 8000)
    assert rows[5].collapsed_sha256 == digest("start one two three four end")
    assert rows[6].length == 30 and rows[6].collapsed_sha256 == digest("é x")
    assert tuple(rows[7])[1:6] == (2, 32, 40, 1, 40000) and rows[7].runs_sha256 == digest("0,32,4\n32,40,1\n")
    assert tuple(rows[8])[1:] == tuple(rows[7])[1:]
    assert rows[9].length == 300_000 and rows[None].n_runs == 1
    assert periodic.run_digests(docs.limit(0)).count() == 0
