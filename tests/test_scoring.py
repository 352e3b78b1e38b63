"""Blocked top-n scoring and ranking against a brute-force computation.

The inputs are small rows built here: string query and item ids, a query
that asks for no items, a query with a missing ``top_n`` (ten by default),
tied scores, and block sizes of one row so that many (query block, item
block) pairs hold no rows on one side.
"""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import types as T

from convive.operators import scoring
from convive.operators.scoring import merge_top_n, rank_blocked, top_n_blocked

QUERIES = [("q1", [1.0, 0.0], 3), ("q2", [0.0, 1.0], 0), ("q3", [0.5, 0.5], None),
           ("q4", [-1.0, 2.0], 1)]
ITEMS = [("a", [1.0, 0.0]), ("b", [0.0, 1.0]), ("c", [1.0, 0.0]), ("d", [0.25, 0.75]),
         ("e", [2.0, -1.0])]


def _brute_top(queries, items):
    rows = []
    for qid, qv, n in queries:
        n = 10 if n is None else n
        scored = sorted(((float(np.dot(qv, iv)), iid) for iid, iv in items),
                        key=lambda t: (-t[0], t[1]))
        rows += [(qid, iid, s, r + 1) for r, (s, iid) in enumerate(scored[:n])]
    return sorted(rows)


@pytest.mark.parametrize("block_rows", [1, 2, 1000])
def test_top_n_matches_brute_force(spark, block_rows):
    q = spark.createDataFrame(QUERIES, "qid string, qvec array<double>, top_n int")
    i = spark.createDataFrame(ITEMS, "item_id string, ivec array<double>")
    partial = top_n_blocked(q, i, q_block_rows=block_rows, i_block_rows=block_rows,
                            min_q_blocks=4)
    got = sorted(tuple(r) for r in merge_top_n(partial, q).collect())
    want = _brute_top(QUERIES, ITEMS)
    assert [(a, b, d) for a, b, _, d in got] == [(a, b, d) for a, b, _, d in want]
    assert np.allclose([g[2] for g in got], [w[2] for w in want])


def test_top_n_with_no_rows_to_return(spark):
    q = spark.createDataFrame([("q2", [0.0, 1.0], 0)],
                              "qid string, qvec array<double>, top_n int")
    i = spark.createDataFrame(ITEMS, "item_id string, ivec array<double>")
    partial = top_n_blocked(q, i, q_block_rows=1, i_block_rows=1)
    assert merge_top_n(partial, q).count() == 0
    empty = spark.createDataFrame([], T.StructType([T.StructField("item_id", T.StringType()),
                                                    T.StructField("ivec",
                                                                  T.ArrayType(T.DoubleType()))]))
    assert merge_top_n(top_n_blocked(q, empty), q).count() == 0


def test_rank_matches_brute_force(spark):
    cases = [("u1", [1.0, 0.0], "c", 1.0, ["a"]), ("u2", [0.0, 1.0], "d", 0.75, None),
             ("u3", [1.0, 1.0], "a", 1.0, ["b", "zz"])]
    df = spark.createDataFrame(
        cases, "qid string, qvec array<double>, target_id string, target_score double, "
               "masked array<string>")
    i = spark.createDataFrame(ITEMS, "item_id string, ivec array<double>")
    got = {r.qid: (r.n_ahead, r.n_unmasked)
           for r in rank_blocked(df, i, q_block_rows=1, i_block_rows=1, min_q_blocks=3).collect()}
    want = {}
    for qid, qv, tid, ts, masked in cases:
        keep = [(iid, float(np.dot(qv, iv))) for iid, iv in ITEMS if iid not in (masked or [])]
        ahead = sum(1 for iid, s in keep if s > ts or (s == ts and iid < tid))
        want[qid] = (ahead, len(keep))
    assert got == want


def test_memory_of_a_block_does_not_grow_with_its_rows(monkeypatch):
    draws = np.random.default_rng(3)
    q, items = draws.normal(size=(1000, 8)), draws.normal(size=(500, 8)).astype(np.float32)
    monkeypatch.setattr(scoring, "_CELLS", 5000)
    scores = scoring._Scores(q, items)
    parts = [s for _, s in scores.slices()]
    assert max(s.size for s in parts) <= 5000
    assert np.all(np.abs(np.vstack(parts) - q @ items.T) <= scores.error[:, None])


def test_scores_of_a_tile_fit_the_processors_cache():
    draws = np.random.default_rng(4)
    q, items = draws.normal(size=(300, 8)), draws.normal(size=(5000, 8)).astype(np.float32)
    scores = scoring._Scores(q, items)
    tiles = [(own, at, t) for own in scoring._chunks(300) for at, t in scores.tiles(own)]
    assert sum(t.size for *_, t in tiles) == 300 * 5000 and max(t.nbytes for *_, t in tiles) <= 2 ** 20
    for own, at, t in tiles:
        assert np.all(np.abs(t - items[at:at + len(t)] @ q[own].T) <= scores.error[own])


def test_distances_of_a_tile_are_compared_as_by_the_formula():
    draws, n = np.random.default_rng(5), 60
    lat, lon = draws.normal(40, 1, 200), draws.normal(-80, 1, 200)
    at = draws.normal(40, 1, n), draws.normal(-80, 1, n)
    # Every limit is the very distance of an item, or the next smaller number.
    most = scoring._haversine(*at, lat[:n], lon[:n])
    most[::2] = np.nextafter(most[::2], 0)
    most[-3:] = -1, 30_000, 0
    queries = pd.DataFrame({c: [None] * n for c in scoring.QUERY_FILTER_COLS}).assign(f_max_km=most, f_lat=at[0], f_lon=at[1])
    items = pd.DataFrame({c: [None] * 200 for c in scoring.ITEM_META_COLS}).assign(
        has_meta=True, latitude=lat, longitude=lon)
    passing = scoring.ItemFilter(queries, items).tile(slice(0, n), 0, 200)
    want = scoring._haversine(*at, lat[:, None], lon[:, None]) <= most
    want[:, -1] = True  # a limit of 0 is none
    assert np.array_equal(passing, want)


def test_near_ties_in_large_blocks_are_ranked_exactly(spark):
    # Scores closer to each other than single precision can tell.
    items = [(f"i{k:04d}", [1.0 + (k * 37 % 1000) * 1e-12, 0.5]) for k in range(1000)]
    q = spark.createDataFrame([("q", [1.0, 1.0], 5)], "qid string, qvec array<double>, top_n int")
    i = spark.createDataFrame(items, "item_id string, ivec array<double>")
    want = _brute_top([("q", [1.0, 1.0], 1000)], items)
    order = [r[1] for r in sorted(want, key=lambda r: r[3])]
    got = {r["rank"]: r["item_id"] for r in merge_top_n(top_n_blocked(q, i), q).collect()}
    assert [got[k] for k in range(1, 6)] == order[:5]
    target = order[700]
    case = spark.createDataFrame([("q", [1.0, 1.0], target, sum(dict(items)[target]), order[:3])],
                                 "qid string, qvec array<double>, target_id string, target_score double, "
                                 "masked array<string>")
    assert rank_blocked(case, i).first()[1:] == (697, 997)
