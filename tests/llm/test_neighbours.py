import os

import numpy as np
import pytest

from convive.llm.neighbours import nearest_neighbours, rotate

SCHEMA = "vec_id long, embedding array<float>, vector string"


def brute_force(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(float)
    out = {}
    for q, v in queries:
        s = (x * np.array(v, np.float32).astype(float)).sum(axis=1)
        best = [i for i in np.lexsort((ids, -s)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(s[i])) for i in best]
    return out


def found(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def recall(got, want):
    hits = sum(len({i for i, _ in got.get(q, [])} & {i for i, _ in w}) for q, w in want.items())
    return hits / sum(map(len, want.values()))


def test_rotation_keeps_products():
    x = np.random.default_rng(1).normal(size=(50, 64))
    y = rotate(x, 3)
    assert np.allclose(y @ y.T / 64 ** 3, x @ x.T)


@pytest.mark.parametrize("unit", [True, False])
def test_recall_against_brute_force(spark, unit):
    r = np.random.default_rng(5)
    x = r.normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    if not unit:
        x *= r.uniform(0.5, 2, (3000, 1))
    x[1000:1400] = x[7]  # copies: equal scores go by id
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = found(nearest_neighbours(df, df.where("vec_id % 20 = 0"), 20))
    want = brute_force(rows, rows[::20], 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert recall(got, want) > 0.9
    assert [i for i, _ in got[1000]] == [i for i, _ in want[1000]]


@pytest.mark.parametrize("longer", [{7: 2}, dict.fromkeys(range(100, 250), 5)])
def test_recall_with_few_long_vectors(spark, longer):
    x = np.random.default_rng(6).normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    for i, times in longer.items():
        x[i] *= times
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    df = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = found(nearest_neighbours(df, df.where("vec_id % 20 = 0"), 20))
    share = recall(got, brute_force(rows, rows[::20], 20))
    assert share > 0.95, share


def test_few_and_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0]), (3, [0.5, 0.5])]
    odd = [(4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [None, 1.0]), (None, [1.0, 1.0]),
           (8, [1.0, 2.0, 3.0]), (9, []), (3, [0.5, 0.5])]
    df = spark.createDataFrame([(*row, "x") for row in rows + odd], SCHEMA)
    assert found(nearest_neighbours(df, df, 20)) == brute_force(rows, rows, 20)
    assert nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_recall_on_given_vectors(spark, sf001):
    df = spark.read.parquet(os.path.join(sf001, "embeddings.parquet"))
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    queries = [row for row in rows if row[0] % 20 == 0]
    got = found(nearest_neighbours(df, df.where("vec_id % 20 = 0"), 20))
    assert recall(got, brute_force(rows, queries, 20)) > 0.9
