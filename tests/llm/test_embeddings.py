"""Near-duplicate embeddings against all pairs computed one by one."""

import math

import numpy as np

from fraudscope.llm import embeddings
from fraudscope.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def expected(rows, threshold=0.93):
    """Links and components by comparing every pair."""
    good = lambda v, l: l is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)
    near = {i: set() for i in range(len(rows))}
    for i, (_, v, l) in enumerate(rows):
        for j, (_, w, m) in enumerate(rows[:i]):
            if l == m and good(v, l) and good(w, m) and len(v) == len(w):
                a, b = np.array(v, np.float32).astype(float), np.array(w, np.float32).astype(float)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                    near[i].add(j), near[j].add(i)
    result = []
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        result.append((row[0], len(near[i]), min(rows[k][0] for k in seen)))
    return sorted(result)


def test_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)  # several blocks for a label
    rng = np.random.default_rng(3)
    rows = []
    for i in range(60):
        base = rng.standard_normal(24)
        for _ in range(rng.integers(1, 6)):
            base = base + rng.standard_normal(24) * rng.choice([0, 0.2, 0.4])
            rows.append((len(rows), [float(x) for x in base], int(i % 2)))
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [math.nan] + [1.0] * 23, [math.inf] * 24, [1.0, 2.0], [1e-30, 2e-30]]
    rows += [(len(rows) + k, v, 1) for k, v in enumerate(odd)] + [(9000, rows[0][1], None), (9001, rows[0][1], rows[0][2])]
    got = embeddings.link_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in got) == expected(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_estimate_is_unbiased_and_bounded():
    rng = np.random.default_rng(1)
    unit = rng.standard_normal((300, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit + 0.04 * rng.standard_normal(unit.shape)
    near /= np.linalg.norm(near, axis=1, keepdims=True)
    assert (embeddings.cosine_links(unit, near, 0.93) == (unit @ near.T >= 0.93)).all()
    errors = []
    for _ in range(40):
        turn = np.linalg.qr(rng.standard_normal((64, 64)))[0]
        codes, factor = embeddings.binary_codes(unit @ turn)
        errors.append((codes * (near @ turn)).sum(axis=1) / factor - (unit * near).sum(axis=1))
    assert abs(np.mean(errors)) < 0.01


def test_empty_tables(spark):
    assert embeddings.link_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, 5), (5, 5), (None, 3), (6, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {5: 5, 6: 5, 7: 5}
