"""A Merkle manifest of a dataset, and proofs that rows belong to it.

Rows are hashed to leaves.  The leaves of each group form a tree of their own,
and the roots of these trees the tree above them, whose root stands for the
whole dataset.  Up to ``WIDTH`` consecutive nodes share a parent.

Digests are SHA-256 as lower-case hexadecimal text; a parent hashes the
digests below it one after another.  A proof of a leaf lists the other nodes
of each run from the leaf to the root.  Whoever holds the root can so check one
row without the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convive.llm.ranks import with_rank
from convive.session import materialize

WIDTH = 16
#: Leaves whose proofs are made together; a power of WIDTH.
BLOCK = WIDTH ** 3
#: Name of the tree above all groups; names of groups are empty or start with "=".
TOP = "top"


def digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """Hashes values in order: ``-`` for null, else the length in bytes, ``:`` and
    the value as text, so that no two different rows hash the same text."""
    text = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in text)), 256)


@dataclass
class Manifest:
    """``nodes``: tree, level (0: leaves), at, digest.  ``groups``: tree, size
    (its leaves), subroot, top_at (its place in the tree above).  ``root`` is
    null for a dataset without rows."""

    nodes: DataFrame
    groups: DataFrame
    n_groups: int
    root: str | None


def _grow(leaves: DataFrame) -> DataFrame:
    """All nodes (tree, level, at, digest, size) over leaves (tree, at, digest, size);
    ``size`` counts the nodes of the tree on that level, 1 at its root."""
    level = materialize(leaves.select("tree", F.lit(0).alias("level"), "at", "digest", "size"), "nodes")
    nodes = level
    below = F.array_sort(F.collect_list(F.struct("at", "digest")))
    while level.where("size > 1").limit(1).count():
        level = materialize(
            level.where("size > 1").groupBy("tree", "level", "size", F.expr(f"at div {WIDTH}").alias("above"))
            .agg(F.sha2(F.array_join(below["digest"], ""), 256).alias("digest"))
            .selectExpr("tree", "level + 1 as level", "above as at", "digest",
                        f"(size + {WIDTH - 1}) div {WIDTH} as size"), "nodes")
        nodes = nodes.unionByName(level)
    return nodes


def build_manifest(leaves: DataFrame) -> tuple[Manifest, DataFrame]:
    """The manifest of ``leaves`` (group, key, digest), and the leaves with their
    ``tree`` and place ``at``.

    A group's leaves ascend by ``key``, equal keys by digest; groups ascend by
    name in byte order, the null group first.  No group is sorted or gathered
    in one task, and a parent meets at most ``WIDTH`` nodes.
    """
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "group"), F.lit("")))
    placed = with_rank(named, ["key", "digest"], "tree", "leaves").withColumnRenamed("rank", "at")
    sizes = placed.groupBy("tree").agg(F.count("*").alias("size"))
    nodes = _grow(placed.join(sizes, "tree"))
    roots = with_rank(nodes.where("size = 1").select("tree", "digest"), ["tree"], name="subroots")
    n = roots.count()
    top = _grow(roots.select(F.lit(TOP).alias("tree"), F.col("rank").alias("at"), "digest",
                             F.lit(n).cast("long").alias("size")))
    root = top.where("size = 1").first()
    groups = materialize(roots.join(sizes, "tree").select(
        "tree", "size", F.col("digest").alias("subroot"), F.col("rank").alias("top_at")), "groups")
    return Manifest(nodes.unionByName(top).drop("size"), groups, n, root and root["digest"]), placed


def missing_nodes(at: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The fewest nodes (level, at) which prove the leaves ``at`` of a tree with
    ``size`` leaves, beside those leaves and what follows from them."""
    level, missing, known = 0, [], np.unique(at)
    while size > 1:
        runs = np.unique(known // WIDTH)
        needed = (runs[:, None] * WIDTH + np.arange(WIDTH)).ravel()
        missing += [(level, int(x)) for x in np.setdiff1d(needed[needed < size], known)]
        known, size, level = runs, -(-size // WIDTH), level + 1
    return missing


class _Proofs:
    """Proofs of leaves of one tree from known nodes (tree is the group's or
    TOP, level, at); parents are derived once and shared."""

    def __init__(self, known: dict, size: int, top_at: int, n_groups: int):
        self.nodes, self.size, self.top_at, self.n_groups = known, size, top_at, n_groups
        self.others_above: dict = {}

    def run(self, node: tuple) -> tuple[range, tuple | None]:
        """The places of the node's run, and the node above; None: the node is the root."""
        top, level, at = node
        n = self.n_groups if top else self.size
        for _ in range(level):
            n = -(-n // WIDTH)
        if n == 1:
            return range(at, at + 1), None if top or self.n_groups == 1 else (True, 0, self.top_at)
        first = at - at % WIDTH
        return range(first, min(first + WIDTH, n)), (top, level + 1, at // WIDTH)

    def value(self, node: tuple) -> str:
        if node not in self.nodes:
            top, level, at = node
            if top and level == 0 and at == self.top_at:  # the group's root
                below, above = (False, 0, 0), self.run((False, 0, 0))[1]
                while above and not above[0]:
                    below, above = above, self.run(above)[1]
                self.nodes[node] = self.value(below)
            else:
                n = self.n_groups if top else self.size
                for _ in range(level - 1):
                    n = -(-n // WIDTH)
                self.nodes[node] = digest(self.value((top, level - 1, x))
                                          for x in range(at * WIDTH, min(at * WIDTH + WIDTH, n)))
        return self.nodes[node]

    def others(self, node: tuple | None) -> str:
        """The digests of a proof from ``node`` to the root."""
        if node is None:
            return ""
        if node not in self.others_above:
            run, above = self.run(node)
            own = "".join(self.value((*node[:2], x)) for x in run if x != node[2])
            if node[:2] == (False, 0):  # leaves are asked for once
                return own + self.others(above)
            self.others_above[node] = own + self.others(above)
        return self.others_above[node]

    def fold(self, node: tuple, claimed: str) -> str:
        """The root that follows from ``claimed`` in place of ``node``."""
        while True:
            run, above = self.run(node)
            if len(run) > 1 or above and above[0] == node[0]:
                if claimed == self.value(node):
                    claimed = self.value(above)
                else:
                    claimed = digest(claimed if x == node[2] else self.value((*node[:2], x)) for x in run)
            if above is None:
                return claimed
            node = above


def prove(manifest: Manifest, wanted: DataFrame, with_siblings: bool = True) -> DataFrame:
    """Proves the leaves ``wanted`` (id, tree, at, digest, claimed) of a manifest.

    Each block of leaves asks once for the fewest nodes that it lacks, derives
    the shared nodes above its leaves and cuts every leaf's own proof from them.
    Returns id, digest, subroot, ``siblings`` if asked for (the proof's digests
    from leaf to root), proof_sha256 (their digest), folded_root (what follows
    from ``claimed``) and ``verified``: whether
    that is the manifest's root.
    """
    n_groups, root = manifest.n_groups, manifest.root
    rows = (wanted.select("id", "tree", "at", "digest", "claimed").join(manifest.groups, "tree")
            .withColumn("block", F.expr(f"at div {BLOCK}")))
    id_type = wanted.schema["id"].dataType.simpleString()

    def lacks(key: tuple, leaves: pd.DataFrame) -> pd.DataFrame:
        tree, block = key
        top_at, size = int(leaves["top_at"].iat[0]), int(leaves["size"].iat[0])
        found = [(tree, block, tree, *x) for x in missing_nodes(leaves["at"].to_numpy(), size)]
        found += [(tree, block, TOP, *x) for x in missing_nodes(np.array([top_at]), n_groups)]
        return pd.DataFrame(found, columns=["for_tree", "block", "tree", "level", "at"])

    missing = (rows.select("tree", "block", "at", "size", "top_at").groupBy("tree", "block")
               .applyInPandas(lacks, "for_tree string, block long, tree string, level int, at long"))
    fetched = missing.join(manifest.nodes, ["tree", "level", "at"])

    def expand(leaves: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        known = {(t == TOP, int(l), int(a)): d
                 for t, l, a, d in zip(nodes["tree"], nodes["level"], nodes["at"], nodes["digest"])}
        known |= {(False, 0, int(a)): d for a, d in zip(leaves["at"], leaves["digest"])}
        proofs = _Proofs(known, int(leaves["size"].iat[0]), int(leaves["top_at"].iat[0]), n_groups)
        out = []
        for at, claimed in zip(leaves["at"], leaves["claimed"]):
            node = (False, 0, int(at))
            others = proofs.others(node)
            folded = proofs.fold(node, claimed)
            siblings = [others[i:i + 64] for i in range(0, len(others), 64)] if with_siblings else []
            out.append((siblings, digest([others]), folded, folded == root))
        made = pd.DataFrame(out, columns=["siblings", "proof_sha256", "folded_root", "verified"])
        return pd.concat([leaves[["id", "digest", "subroot"]].reset_index(drop=True), made], axis=1)

    proven = (rows.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "block"))
              .applyInPandas(expand, f"id {id_type}, digest string, subroot string, siblings array<string>, "
                                     "proof_sha256 string, folded_root string, verified boolean"))
    return proven if with_siblings else proven.drop("siblings")


def audit_documents(docs: DataFrame, received: str) -> DataFrame:
    """Checks texts as received, in column ``received``, against the manifest of ``docs``.

    ``docs``: doc_id, source (the groups), lang, n_chars and text, which are all
    hashed.  Returns doc_id, leaf, subroot, root, proof_sha256, folded_root and
    verified (see ``prove``).  A null differs from an empty value; repeated rows are
    leaves of their own; other columns play no part.
    """
    fields = lambda text: row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", text)))
    leaves = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("key"),
                         fields("text").alias("digest"), fields(received).alias("claimed"))
    manifest, placed = build_manifest(leaves)
    proven = prove(manifest, placed.withColumnRenamed("key", "id"), with_siblings=False)
    return proven.select(F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot",
                         F.lit(manifest.root).alias("root"), "proof_sha256", "folded_root", "verified")
