import collections
import re

import numpy as np
import pytest

from convive.llm.mixing import mix_sources, mixed_documents
from convive.llm.sharding import curve_steps, hilbert_index, shard_documents, write_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def documents(spark, n=600):
    """Made-up rows with a source of half the rows, nulls, copies and repeated rows."""
    rows = [(i, "w " * (i * 37 % 90), "en" if i % 3 else None, "big" if i % 2 else f"s{i % 7}",
             i, "x") for i in range(n)]
    rows += [(n, None, None, None, None, None), (n + 1, "a b", None, None, 1, "x"),
             (None, "a", "en", "s1", 1, "x"), (5, "w " * (5 * 37 % 90), "en", "big", 5, "x"),
             (n + 2, "é\x1c b\tc " * 3000, "fr", "s0", 1, "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_sources_come_near_their_targets(spark):
    rows = mix_sources(documents(spark)).collect()
    sizes = collections.Counter()
    for r in documents(spark).collect():
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    assert {r.source: r.source_size for r in rows} == dict(sizes)
    # Filling step by step, by hand.
    weights = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full, total = {}, sum(sizes.values())
    while True:
        rest = {s for s in sizes if s not in full}
        part = (total - sum(full.values())) / max(1, sum(weights[s] for s in rest))
        over = {s: 3 * sizes[s] for s in rest if weights[s] * part > 3 * sizes[s]}
        if not over:
            break
        full |= over
    want = full | {s: weights[s] * part for s in rest}
    for r in rows:
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken == r.copies * r.size <= 3 * r.size
    for s in sizes:
        own = [r for r in rows if r.source == s]
        assert abs(sum(r.taken for r in own) - want[s]) <= max(r.size for r in own) + 1
    assert sorted(map(str, mix_sources(documents(spark)).collect())) == sorted(map(str, rows))


def test_shorter_documents_make_up_for_a_very_long_one(spark):
    # Made-up rows: one document holds a third of its source.
    rows = [(i, "w " * (20 + i * 7 % 40), None, "ab"[i % 2], i, "x") for i in range(400)]
    rows.append((400, "w " * 4000, None, "a", 1, "x"))
    given, wanted = collections.Counter(), {}
    for r in mix_sources(spark.createDataFrame(rows, SCHEMA)).collect():
        given[r.source] += r.taken
        wanted[r.source] = r.target
        assert r.taken <= 3 * r.size
    assert all(given[s] == pytest.approx(wanted[s], rel=0.01) for s in wanted)


def test_documents_are_repeated_as_planned(spark):
    docs = documents(spark).where("doc_id is null or doc_id <> 5")
    plan = {(r.doc_id, r.source): r.copies for r in mix_sources(docs).collect() if r.copies}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert collections.Counter((r.doc_id, r.source) for r in mixed.collect()) == plan


def test_empty_tables(spark):
    none = documents(spark).limit(0)
    assert mix_sources(none).count() == mixed_documents(none).count() == 0
    assert shard_documents(none).count() == 0


@pytest.mark.parametrize("dims", [2, 3])
def test_curve_visits_neighbouring_cells(spark, dims):
    side = 8
    assert len(curve_steps(dims)) == dims << 2 * dims
    cells = spark.range(side ** dims).selectExpr(
        *(f"cast(id div {side ** d} % {side} as int) c{d}" for d in range(dims)))
    at = cells.withColumn("at", hilbert_index([cells[f"c{d}"] for d in range(dims)], 3)).collect()
    path = np.array([r[:dims] for r in sorted(at, key=lambda r: r["at"])])
    assert sorted(r["at"] for r in at) == list(range(side ** dims))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_without_gaps(spark, tmp_path):
    docs = documents(spark)
    rows = shard_documents(docs, 7).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(7)) and len(rows) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    # A shard holds fewer sources and languages than rows dealt by number would give it.
    held = lambda shard: len({(shard(r), r.source, r.lang) for r in rows})
    assert held(lambda r: r.shard) < 0.8 * held(lambda r: hash((r.doc_id, 1)) % 7)
    plain = docs.drop("shard")
    write_shards(plain, str(tmp_path / "shards"), 7)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, back.select(*plain.columns).collect())) == sorted(map(str, plain.collect()))
