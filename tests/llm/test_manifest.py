import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from convive.llm.manifest import audit_documents, build_manifest, missing_nodes, prove, row_digest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, at string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels(nodes):
    """All levels of a tree, built run by run."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest("".join(out[-1][i:i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree, at):
    found = []
    for nodes in tree[:-1]:
        run = at // 16 * 16
        found += [d for i, d in enumerate(nodes[run:run + 16], run) if i != at]
        at //= 16
    return found


def fold(tree, at, claimed):
    for nodes in tree[:-1]:
        run = at // 16 * 16
        claimed = digest("".join(claimed if i == at else d for i, d in enumerate(nodes[run:run + 16], run)))
        at //= 16
    return claimed


def expected(rows):
    """Proofs of rows (doc_id, text, lang, source, n_chars, received) with distinct ids."""
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    own = {s: sorted(r for r in rows if r[3] == s) for s in sources}
    trees = {s: levels([leaf(r[0], r[3], r[2], r[4], r[1]) for r in own[s]]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    out = {}
    for k, s in enumerate(sources):
        for at, r in enumerate(own[s]):
            folded = fold(top, k, fold(trees[s], at, leaf(r[0], r[3], r[2], r[4], r[5])))
            out[r[0]] = (trees[s][0][at], trees[s][-1][0], top[-1][0],
                         digest("".join(siblings(trees[s], at) + siblings(top, k))), folded, folded == top[-1][0])
    return out


@pytest.mark.parametrize("sources", [1, 3, 40])
def test_equals_trees_built_by_hand(spark, sources):
    # Made-up rows; the texts of every seventh one changed on the way.
    rows = []
    for i in range(4600 if sources == 3 else 290):
        source = f"s{i % sources}" if sources != 3 else ["hot", "hot", "é", None][min(i % 90, 3)]
        text = [f"Text {i}", "", None, "ü\n" * 50][i % 4]
        rows.append((i * 7 % 9973, text, None if i % 5 == 0 else "en", source, i if i % 3 else None,
                     text and text.lower() if i % 7 == 0 else text))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "received string").withColumn("tree", F.lit("x")).withColumn("size", F.lit(1))
    found = {r.doc_id: tuple(r)[1:] for r in audit_documents(docs, "received").collect()}
    assert found == expected(rows)
    assert {r[-1] for r in found.values()} == {True, False}


def test_proofs_of_some_leaves_ask_for_what_they_lack(spark):
    leaves = spark.range(700).select(F.when(F.col("id") > 20, "a").alias("group"), F.col("id").alias("key"),
                                     row_digest(F.col("id")).alias("digest"))
    manifest, placed = build_manifest(leaves)
    some = placed.where("key in (3, 21, 22, 699)").selectExpr("key as id", "tree", "at", "digest", "digest as claimed")
    trees = {0: levels([leaf(i) for i in range(21)]), 1: levels([leaf(i) for i in range(21, 700)])}
    top = levels([trees[k][-1][0] for k in trees])
    rows = prove(manifest, some).collect()
    assert len(rows) == 4 and all(r.verified and r.folded_root == top[-1][0] for r in rows)
    for r in rows:
        k = int(r.id > 20)
        assert r.siblings == siblings(trees[k], r.id - 21 * k) + siblings(top, k)


def test_missing_nodes_are_the_fewest():
    assert missing_nodes(np.arange(300), 300) == []
    assert missing_nodes(np.array([0]), 1) == []
    assert missing_nodes(np.array([16, 17]), 18) == [(1, 0)]
    found = missing_nodes(np.array([5, 40]), 300)
    assert len(found) == 15 + 15 + 14 + 1 and (1, 0) not in found and (1, 2) not in found


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1, None, None)] * 20 + [(None,) * 7], SCHEMA)
    rows = audit_documents(docs, "text").collect()
    assert len(rows) == 21 and all(r.verified for r in rows)
    assert audit_documents(docs.limit(0), "text").count() == 0
