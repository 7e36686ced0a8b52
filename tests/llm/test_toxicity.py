"""Toxicity scores learned from a few confirmed texts among many unlabelled ones."""

import os
import random

import pytest

from fraudscope.llm import toxicity

SCHEMA = "doc_id long, text string, toxic int, score string"


def made_up_rows(n, seed):
    # Made-up syllables; the words with the stem "zorgle" play the insults. Every fifth text has some.
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ba", "ti", "no", "ler", "su", "mi"], k=3))
    rows = []
    for i in range(n):
        words = [word() for _ in range(60)]
        if i % 5 == 0:
            words[::15] = ["zorgle" + rng.choice(["n", "st", "ry", "", "d"]) for _ in words[::15]]
        rows.append((i, " ".join(words), int(i % 5 == 0), "clash"))
    return rows


def test_confirmed_texts_teach_unlabelled_ones(spark):
    rows = made_up_rows(600, 1)
    docs = spark.createDataFrame(rows, SCHEMA)
    # One in three toxic texts is confirmed; the others stay among the unlabelled.
    labels = docs.where("toxic = 1 and doc_id % 3 = 0").select("doc_id", "toxic", "text")
    model = toxicity.fit(docs, labels, prior=0.2)
    new = spark.createDataFrame(made_up_rows(300, 2), SCHEMA)
    found = new.select("toxic", toxicity.score(new.text, model).alias("p")).collect()
    assert sum((r.p >= 0.5) == bool(r.toxic) for r in found) >= 290
    assert toxicity.fit(docs.orderBy("text"), labels.unionAll(labels), prior=0.2).weights == pytest.approx(model.weights)

    odd = [(1, None, None, None), (2, "", None, ""), (3, "12 ...", None, ""), (None, "zorgle " * 300_000, None, "")]
    odd = spark.createDataFrame(odd, SCHEMA)
    got = {r.doc_id: r.p for r in odd.select("doc_id", toxicity.score(odd.text, model).alias("p")).collect()}
    assert got[1] == got[2] == got[3] < 0.5 and all(0 <= p <= 1 for p in got.values())


def test_nothing_confirmed_scores_zero(spark):
    docs = spark.createDataFrame(made_up_rows(10, 3), SCHEMA)
    for labels in (docs.limit(0), docs.where("toxic = 0"), docs.selectExpr("doc_id", "int(null) toxic")):
        model = toxicity.fit(docs, labels)
        assert {r[0] for r in docs.select(toxicity.score(docs.text, model)).collect()} == {0.0}
    assert toxicity.fit(docs.limit(0), docs).weights == {}


def test_estimate_follows_the_share_of_toxic_texts():
    # With the same texts, a larger known share of toxic ones raises the scores.
    rows = made_up_rows(400, 4)
    toxic, texts = [r[1] for r in rows if r[2]][:20], [r[1] for r in rows]
    low, high = (toxicity.learn(toxic, texts, prior) for prior in (0.05, 0.3))
    assert low.bias < high.bias
    assert max(high.weights, key=high.weights.get).startswith("zorgle")


def test_held_out_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    found = toxicity.document_toxicity(spark, tables)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    labels = spark.read.parquet(os.path.join(tables, "labels.parquet")).where("toxic is not null")
    sums = found.where("held_out").join(labels, "doc_id").selectExpr(
        "avg(if(toxic = 1, predicted, null)) caught", "avg(if(toxic = 0, predicted, null)) blamed"
    )
    result = sums.first()
    assert result.caught > 0.8 and result.blamed < 0.03
