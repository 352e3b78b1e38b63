"""Evaluation on later visits and vectors of new users, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from convive import jobs
from convive.plans import newcomers


@pytest.fixture(scope="module")
def prepared(spark, sf001):
    return jobs.Prepared(spark, sf001)


def test_new_users_get_vectors_that_explain_their_visits(spark, prepared):
    p = prepared
    known = p.t.user_factors().where("user_id > 'V'")  # so that many users are new
    new = {r.user_id: r for r in newcomers.fit_new_users(p.curated(), known, p.t.item_factors(), p.popularity()).collect()}
    items = {r.business_id: np.array(r.vec, float) for r in p.t.item_factors().collect()}
    chance = {r.business_id: r.prob for r in p.popularity().collect() if r.business_id in items}
    others, weight = np.array([items[b] for b in chance]), np.array(list(chance.values())) / sum(chance.values())
    edges, old = {}, {r.user_id for r in known.collect()}
    for r in p.curated().collect():
        if r.user_id not in old and r.business_id in items:
            edges.setdefault(r.user_id, []).append((items[r.business_id], r.edge_weight))
    assert {u: r.n_edges for u, r in new.items()} == {u: len(e) for u, e in edges.items()} and len(new) > 50
    losses = []
    for user, own in edges.items():
        v, w = np.array([x for x, _ in own]), np.array([x for _, x in own])
        loss = lambda u: np.mean(w * (np.logaddexp(0, -v @ u) + weight @ np.logaddexp(0, others @ u)))
        u = np.array(new[user].vec, float)
        assert np.isfinite(u).all() and len(u) == 50 and new[user].gamma == 0
        losses.append((loss(u), loss(np.zeros(50))))
    fitted, zero = np.array(losses).T
    assert (fitted <= zero).all() and fitted.sum() <= 0.7 * zero.sum() and (fitted / zero).mean() <= 0.7
    table = newcomers.all_user_factors(known, spark.createDataFrame(list(new.values())))
    assert table.count() == len(new) + len(old)


def test_no_new_users(prepared):
    p = prepared
    everyone = p.curated().select("user_id").distinct().withColumn("vec", F.array(F.lit(0.0)))
    assert newcomers.fit_new_users(p.curated(), everyone, p.t.item_factors(), p.popularity()).count() == 0


def test_fitting_is_spread_over_tasks_however_few_bytes_it_reads(prepared, monkeypatch):
    monkeypatch.setattr(newcomers, "_USERS_PER_TASK", 10)
    p = prepared
    known = p.t.user_factors().where("user_id > 'V'")
    new = newcomers.fit_new_users(p.curated(), known, p.t.item_factors(), p.popularity())
    assert new.select(F.spark_partition_id()).distinct().count() > 1
