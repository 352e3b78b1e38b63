"""Groups of near-duplicate documents, found by shared MinHash coordinates."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convive.llm.shingles import shingle_set, signature, similar
from convive.operators.components import connected_components
from convive.session import materialize

COORDINATES = 64
_BLOCK = 1000


def least_matches(percent: int, missed: float = 4e-6) -> int:
    """In how many coordinates two sets with a similarity of ``percent`` agree at
    least, but for a share ``missed`` of such pairs."""
    p, below = percent / 100, 0.0
    for m in range(COORDINATES):
        below += math.comb(COORDINATES, m) * p ** m * (1 - p) ** (COORDINATES - m)
        if below > missed:
            return max(1, m)
    return COORDINATES


def _described(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs``: doc_id, text_key, n_shingles, set_id and the signature."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ids, signs = [], [], []
            for text in batch.column(2):
                found = shingle_set(text.as_py(), words)
                n.append(found.size)
                ids.append(xxhash.xxh3_128_digest(found) if found.size else None)
                signs.append(signature(found, COORDINATES).view(np.int32) if found.size else None)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(n, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(signs, pa.list_(pa.int32()))],
                names=["doc_id", "text_key", "n_shingles", "set_id", "signature"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        describe, "doc_id long, text_key long, n_shingles long, set_id binary, signature array<int>")


def _posts(classes: DataFrame, least: int) -> DataFrame:
    """The coordinate-value pairs under which each set is posted.

    Two sets that agree in ``least`` coordinates share one of the
    ``COORDINATES - least + 1`` rarest of each, so the others, common
    passages above all, need no posting.  Values held by one set alone are the
    rarest and lead nowhere."""
    tokens = classes.select("node", F.posexplode("signature").alias("coordinate", "value")).select(
        "node", "coordinate", (F.col("coordinate") * F.lit(1 << 32) + F.col("value")).alias("token"))
    held = tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    own = Window.partitionBy("node")
    return (tokens.join(held, "token")
            .withColumn("place", F.row_number().over(own.orderBy("n", "token")))
            .withColumn("common", F.count("*").over(own))
            .withColumn("weight", F.sum("n").over(own))
            .where(F.col("place") <= F.col("common") - least + 1)
            .withColumn("posted", F.sum(F.expr("shiftleft(1L, coordinate)")).over(own))
            .select("token", "coordinate", "node", "weight", "posted"))


def _full_sets(docs: DataFrame, classes: DataFrame, posts: DataFrame, words: int) -> DataFrame:
    """node, signature and the shingles themselves of every posted set."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(1)]
            signs = [signature(s, COORDINATES).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(signs, pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["node", "signs", "shingles"])

    wanted = (classes.join(posts.select("node").distinct(), "node", "left_semi")
              .select("node", F.col("first.doc_id").alias("first_doc"),
                      F.col("first.text_key").alias("first_key")))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    found = texts.join(wanted, (F.col("text_key") == F.col("first_key"))
                       & F.col("doc_id").eqNullSafe(F.col("first_doc")))
    return (found.select("node", "text").mapInArrow(build, "node long, signs binary, shingles binary")
            .dropDuplicates(["node"]))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that match in enough coordinates and in their full sets."""
    least = least_matches(percent)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for _, _, signs, shingles, other_signs, other in zip(*batch.columns):
                same = (np.frombuffer(signs.as_py(), np.uint32)
                        == np.frombuffer(other_signs.as_py(), np.uint32)).sum()
                keep.append(same >= least and similar(
                    np.frombuffer(shingles.as_py(), np.uint64),
                    np.frombuffer(other.as_py(), np.uint64), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    of = lambda side: sets.select(F.col("node").alias(side), F.col("signs").alias(f"{side}_signs"),
                                  F.col("shingles").alias(f"{side}_shingles"))
    return (pairs.join(of("b"), "b").join(of("a"), "a")
            .select("a", "b", "a_signs", "a_shingles", "b_signs", "b_shingles")
            .mapInArrow(confirm, "a long, b long"))


def links_in_cell(nodes: np.ndarray, groups: np.ndarray, posted: np.ndarray, signs: np.ndarray,
                  sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, coordinate: int,
                  percent: int) -> list[tuple[int, int]]:
    """Links that join different groups, between the members ``left`` and
    ``right`` of one posting list: as many as it takes to join them, no more.

    A pair that shares an earlier posted coordinate is skipped; it is looked at there."""
    matches = np.zeros((left.size, right.size), np.uint8)
    skip = groups[left][:, None] == groups[right][None]
    for k in range(COORDINATES):
        same = signs[left, k][:, None] == signs[right, k][None]
        matches += same
        if k < coordinate:
            bit = (posted >> k & 1).astype(bool)
            skip |= same & bit[left][:, None] & bit[right][None]
    open_ = (matches >= least_matches(percent)) & ~skip
    size = np.array([s.size for s in sets])
    groups, links = groups.copy(), []
    for i in np.flatnonzero(open_.any(axis=1)):
        a = left[i]
        others = right[np.flatnonzero(open_[i])]
        others = others[(groups[others] != groups[a]) & (100 * np.minimum(size[others], size[a])
                                                        >= percent * np.maximum(size[others], size[a]))]
        if not others.size:
            continue
        every = np.concatenate([sets[b] for b in others])
        at = np.minimum(np.searchsorted(sets[a], every), size[a] - 1)
        starts = np.cumsum(size[others]) - size[others]
        shared = np.add.reduceat((sets[a][at] == every).astype(np.int64), starts)
        near = 100 * shared >= percent * (size[others] + size[a] - shared)
        for b in others[near]:
            if groups[b] != groups[a]:
                links.append((int(nodes[a]), int(nodes[b])))
                groups[groups == groups[b]] = groups[a]
    return links


def _remaining_links(posts: DataFrame, centres: DataFrame, groups: DataFrame, sets: DataFrame,
                     percent: int) -> DataFrame:
    """Links between members of a list that its centre didn't bring together.

    Long lists are dealt to blocks of about _BLOCK members and compared block
    by block, each pair of blocks in a task of its own."""

    def compare(cell: pa.Table) -> pa.Table:
        column = lambda name: cell.column(name).to_numpy()
        signs = np.vstack([np.frombuffer(x.as_py(), np.uint32) for x in cell.column("signs")])
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in cell.column("shingles")]
        low, high, block = column("low")[0], column("high")[0], column("block")
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        links = links_in_cell(column("node"), column("component"), column("posted"), signs, sets,
                              left, right, int(column("coordinate")[0]), percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})

    members = (posts.join(centres.select("token", F.col("centre").alias("node")),
                          ["token", "node"], "left_anti")
               .join(groups, "node", "left")
               .withColumn("component", F.coalesce("component", "node")))
    lists = (members.groupBy("token")
             .agg(F.count("*").alias("n"), F.min("component").alias("c0"), F.max("component").alias("c1"))
             .where("c0 < c1").select("token", F.ceil(F.col("n") / _BLOCK).alias("blocks")))
    cells = (members.join(lists, "token")
             .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
             .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .select("token", "coordinate", "low", "high", "block", "node", "component", "posted"))
    return cells.join(sets, "node").groupBy("token", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Links documents whose sets of ``words``-word shingles share at least
    ``percent`` of their union, and names each document's linked group.

    Equal sets are one node.  Nodes are posted under their rarest MinHash
    coordinates (:func:`_posts`); every list is first compared with its most
    typical member, which joins most groups of copies with one comparison a
    member, then in blocks for what is left.  Links are confirmed on the full
    sets, so none is wrong; a link is missed if the signatures of two similar
    sets agree in too few of their coordinates, which :func:`least_matches` bounds.

    ``docs`` has doc_id and text; other columns are ignored.  Returns one row
    per row of ``docs``: doc_id, text_key, n_shingles, component_id (the smallest doc_id
    of the group; own doc_id without words) and kept (doc_id = component_id).
    Rows that repeat a doc_id are all in the group of their own text; a row
    without doc_id is kept only if its group has none either.
    """
    rows = materialize(_described(docs, words), "shingle-sets")
    classes = materialize(
        rows.where("set_id is not null").groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.min("doc_id").alias("least_doc"),
             F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id()), "shingle-classes")
    posts = materialize(_posts(classes, least_matches(percent)), "shingle-posts")
    sets = materialize(_full_sets(docs, classes, posts, words), "full-sets")
    centres = materialize(
        posts.groupBy("token").agg(F.max(F.struct("weight", "node")).alias("top"))
        .select("token", F.col("top.node").alias("centre")), "list-centres")
    pairs = (posts.join(centres, "token").where("node <> centre")
             .select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct())
    links = materialize(_confirmed(pairs, sets, percent), "near-links")
    groups = materialize(connected_components(links), "near-groups")
    more = materialize(_remaining_links(posts, centres, groups, sets, percent), "near-links")
    joined = connected_components(
        groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    named = (classes.select("node", "set_id", "least_doc").join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    least = named.groupBy("component").agg(F.min("least_doc").alias("component_id"))
    names = named.join(least, "component").select("set_id", "component_id")
    out = rows.drop("signature").join(names, "set_id", "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "text_key", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def distinct_documents(docs: DataFrame, **settings) -> DataFrame:
    """One row of ``docs`` from each group of :func:`near_duplicates`."""
    kept = near_duplicates(docs, **settings).where("kept").select(
        F.col("doc_id").alias("kept_doc"), F.col("text_key").alias("kept_text"))
    key = "text_key" + "_" * max(map(len, docs.columns))  # no column of ``docs``
    own = docs.withColumn(key, F.xxhash64("text"))
    return (own.join(kept, own["doc_id"].eqNullSafe(F.col("kept_doc")) & (own[key] == F.col("kept_text")),
                     "left_semi").dropDuplicates(["doc_id", key]).drop(key))
