"""Point-in-time features, spam rings and similar businesses against their reference SQL."""

import numpy as np
import pytest
from convive.operators.similar import most_similar
from convive.plans import influence, model, rings
from tests.oracle import assert_same, duck


def test_only_first_visits_of_friends_count(spark):
    """Made-up visits: a leads b at x, both come to y on one day, c is no friend."""
    visits = [("a", "x", "2020-01-01 10:00:00"), ("b", "x", "2020-01-03 10:00:00"), ("a", "x", "2020-01-09 10:00:00"),
              ("c", "x", "2020-01-02 10:00:00"), ("a", "y", "2020-02-01 23:00:00"), ("b", "y", "2020-02-01 01:00:00"),
              ("d", "z", "2020-01-01 10:00:00"), ("e", "z", "2020-01-01 11:00:00")]
    curated = spark.createDataFrame(visits, "user_id string, business_id string, ts string").selectExpr(
        "user_id", "business_id", "cast(ts as timestamp) review_ts")
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("e", "d")], "src_user_id string, dst_user_id string")
    factors = spark.createDataFrame([("a", 0.5), ("c", 1.0)], "user_id string, gamma float")
    assert {tuple(r) for r in influence.observed_influence(curated, edges, factors).collect()} == {
        ("a", 1, 0, 1, 1.0, 0.5), ("b", 0, 1, 1, 0.0, None), ("d", 0, 0, 1, None, None), ("e", 0, 0, 1, None, None)}


def test_chains_of_shared_texts_form_one_ring(spark):
    """Made-up reviews: each account shares a text with the next one only, and one text is everywhere."""
    chain = [(f"u{i:03}", f"text {k}", "x") for i in range(40) for k in (i, i + 1)]
    common = [(f"v{i:03}", text, "x") for i in range(500) for text in ("Great! ", "great!")]
    alone = [("w1", "mine", "x"), ("w1", "mine", "x"), ("w2", "", "x"), ("w3", " ", "x"), ("w4", None, "x")]
    rows = rings.spam_rings(spark.createDataFrame(chain + common + alone, "user_id string, text string, city string"))
    found = {r.user_id: tuple(r)[1:] for r in rows.collect()}
    assert found == ({f"u{i:03}": ("u000", 40, 39, 2 - (i in (0, 39))) for i in range(40)}
                     | {f"v{i:03}": ("v000", 500, 1, 2) for i in range(500)})


def test_similar_in_both_directions_over_blocks(spark):
    r = np.random.default_rng(2)
    x = r.normal(size=(300, 8)).round(1)
    x[5] = 0
    x[7:12] = x[6] * 3
    vectors = spark.createDataFrame([(f"b{i:03}", v.tolist()) for i, v in enumerate(x)], "id string, vec array<double>")
    found = {(a.id, a.rank): (a.similar_id, a.similarity) for a in most_similar(vectors, 5, block_rows=64).collect()}
    length = np.linalg.norm(x, axis=1, keepdims=True)
    unit = np.divide(x, length, out=np.zeros_like(x), where=length > 0)
    near = np.round(unit @ unit.T, 6)
    for i in range(300):
        best = sorted((-near[i, k], k) for k in range(300) if k != i)[:5]
        assert [found[f"b{i:03}", n + 1] for n in range(5)] == [(f"b{k:03}", pytest.approx(-s)) for s, k in best]
