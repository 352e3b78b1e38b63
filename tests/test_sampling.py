"""Random splits, samples, draws and batches: exact cover, and shares within chance."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from convive.plans import sampling, splits, vocabulary


def far_off(found: Counter, shares: dict) -> float:
    """Chi-square of counts against expected shares, by degrees of freedom."""
    n = sum(found.values())
    assert set(found) <= set(shares)
    return sum((found[k] - n * p) ** 2 / (n * p) for k, p in shares.items()) / max(1, len(shares) - 1)


def numbered(spark, n, **columns):
    return spark.range(n).select(*(F.expr(e).alias(c) for c, e in columns.items()))


def test_random_split_takes_its_share_and_stays(spark):
    edges = numbered(spark, 20_000, group_id="cast(id div 4 as string)", business_id="cast(id % 4 as string)")
    first = splits.split_random(edges, test_probability=0.2)
    n = Counter(r.split for r in first.collect())
    assert far_off(n, {"test": 0.2, "train": 0.8}) < 11
    again = splits.split_random(edges.repartition(7), test_probability=0.2)
    assert first.exceptAll(again).isEmpty()
    other = splits.split_random(edges, seed=1, test_probability=0.2)
    assert not first.exceptAll(other).isEmpty()


def test_sampled_users_are_distinct_and_equally_likely(spark):
    users = numbered(spark, 400, user_id="cast(id % 200 as string)")  # each twice
    found = Counter()
    for seed in range(20):
        some = [r.user_id for r in sampling.sample_users(users, 50, seed).collect()]
        assert len(set(some)) == len(some) == 50
        found.update(int(u) // 20 for u in some)
    assert far_off(found, {k: 0.1 for k in range(10)}) < 3
    assert sampling.sample_users(users, 5000).count() == 200


def test_every_edge_is_in_one_batch_of_each_epoch(spark):
    edges = numbered(spark, 1300, graph="if(id < 1000, 'uv', 'gv')", edge_key="cast(id as string)")
    rows = sampling.epoch_batches(edges, epochs=3, batch_size=128).collect()
    assert Counter((r.epoch, r.edge_key) for r in rows) == Counter((e, str(i)) for e in (1, 2, 3) for i in range(1300))
    sizes = Counter((r.epoch, r.graph, r.batch) for r in rows)
    for epoch in (1, 2, 3):
        assert [sizes[epoch, "uv", b] for b in range(8)] == [128] * 7 + [104]
        assert [sizes[epoch, "gv", b] for b in range(3)] == [128, 128, 44]
    batch = {(r.epoch, r.edge_key): r.batch for r in rows}
    assert sum(batch[1, str(i)] == batch[2, str(i)] for i in range(1000)) < 250  # about one in eight


def test_vocabulary_numbers_have_no_gaps(spark):
    curated = numbered(spark, 500, user_id="cast(id % 90 as string)", business_id="if(id = 3, null, cast(id % 40 as string))")
    groups = numbered(spark, 30, user_id="concat('g', id)")
    edges = numbered(spark, 60, group_id="cast(id % 20 as string)", business_id="cast(id as string)")
    found = {}
    for r in vocabulary.index_vocabulary(curated, groups, edges).collect():
        found.setdefault(r.kind, []).append((r.idx, r.id))
    assert {k: len(v) for k, v in found.items()} == {"user": 120, "business": 60, "group": 20}
    for ids in found.values():
        assert sorted(i for i, _ in ids) == list(range(len(ids))) and len({x for _, x in ids}) == len(ids)


def test_draws_follow_popularity(spark):
    shares = {"a": 0.6, "b": 0.3, "c": 0.09, "d": 0.01}
    popularity = spark.createDataFrame(list(shares.items()), "business_id string, prob double")
    edges = numbered(spark, 4000, review_id="cast(id as string)")
    rows = sampling.negatives_uv(edges, popularity, k=5).collect()
    assert Counter((r.review_id, r.k) for r in rows) == Counter((str(i), k) for i in range(4000) for k in range(5))
    assert far_off(Counter(r.business_id for r in rows), shares) < 5


def test_group_draws_follow_their_distribution(spark):
    items = [str(i) for i in range(10)]
    seen = spark.createDataFrame([("g", "0", 8), ("g", "1", 1)], "group_id string, business_id string, visits long")
    prob = sampling.group_item_prob(seen, 10, eps=sampling.SMOOTHING)
    popularity = spark.createDataFrame([(i, 0.1) for i in items], "business_id string, prob double")
    vocab = spark.createDataFrame(list(enumerate(items)), "idx long, id string")
    edges = numbered(spark, 4000, group_id="if(id < 2000, 'g', 'unknown')", business_id="cast(id as string)")
    rows = sampling.negatives_gv(edges, prob, popularity, vocab, k=3).collect()
    assert len(rows) == len({(r.business_id, r.k) for r in rows}) == 12_000
    own = {r.business_id: r.prob for r in prob.collect() if r.business_id}
    rest = next(r.prob for r in prob.collect() if r.business_id is None)
    assert sum(own.values()) + 8 * rest == pytest.approx(1)
    drawn = Counter(r.neg_business_id for r in rows if r.group_id == "g")
    common = Counter({k: drawn[k] for k in own})
    assert far_off(common, {k: p / sum(own.values()) for k, p in own.items()}) < 11
    assert sum(drawn.values()) - sum(common.values()) <= 10 + 6000 * 8 * rest * 3
    assert far_off(Counter(r.neg_business_id for r in rows if r.group_id != "g"), {i: 0.1 for i in items}) < 3
