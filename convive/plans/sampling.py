"""Reproducible sampling: evaluation users, proxy members, negative
businesses and per-epoch mini-batches.

Every random choice is a uniform derived from md5(seed | keys), so a draw
depends only on the seed and the row's key - never on partitioning, row
order or the number of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convive.functions import uniform
from convive.operators.indexing import ordered_index
from convive.operators.weighted import draw_weighted
from convive.plans.social import PREP_SQL_PREFIX

SMOOTHING = 1e-6
POWER = 0.75
N_NEGATIVES = 6


def sample_users(eligible: DataFrame, size: int = 5000, seed: int = 42) -> DataFrame:
    """``min(size, n)`` distinct users without replacement, each equally likely.

    Users are ordered by a hash uniform and the first ``size`` kept; Spark
    plans this as a per-partition top-k merged once (bounded by ``size``).
    """
    users = eligible.select("user_id").distinct()
    return (users.withColumn("_u", uniform(f"{seed}|sample", F.col("user_id")))
            .orderBy("_u", "user_id").limit(size).select("user_id"))


def proxy_members(group_edges: DataFrame, curated: DataFrame, k: int = 10) -> DataFrame:
    """Legacy membership: the first ``k`` visit rows of each group's first
    business (by review time, then review id); one user may fill several
    positions.

    The per-business top-k uses a literal limit, so Spark keeps only ``k``
    rows per business on each partition before the shuffle - a business
    holding a large share of all reviews stays cheap.
    """
    first_edge = Window.partitionBy("group_id").orderBy("visit_dt", "business_id")
    firsts = (group_edges.select("group_id", "business_id", "visit_dt")
              .withColumn("_r", F.row_number().over(first_edge))
              .where(F.col("_r") == 1).select("group_id", "business_id"))
    by_time = Window.partitionBy("business_id").orderBy("review_ts", "review_id")
    visitors = (curated.select("business_id", "user_id", "review_ts", "review_id")
                .withColumn("_rn", F.row_number().over(by_time))
                .where(F.col("_rn") <= k)
                .select("business_id", (F.col("_rn") - 1).cast("int").alias("pos"), "user_id"))
    return firsts.join(visitors, "business_id").select("group_id", "pos", "user_id")


def group_item_prob(seen: DataFrame, n_businesses, eps: float = SMOOTHING,
                    power: float = POWER) -> DataFrame:
    """Per-group negative-sampling distribution over all businesses.

    ``seen`` has (group_id, business_id, visits) for visited businesses;
    every other business of the vocabulary has weight eps^power and is
    represented by one row with null business_id, its single-business
    probability and the number of such businesses - N probabilities per
    group are never materialised.
    """
    base = eps ** power
    w = F.pow(F.col("visits").cast("double") + F.lit(eps), F.lit(power))
    totals = seen.groupBy("group_id").agg(
        F.sum(w).alias("_s"), F.count(F.lit(1)).alias("_k"))
    totals = totals.withColumn("_unvisited", (F.lit(n_businesses) - F.col("_k")).cast("long")) \
        .withColumn("_total", F.col("_s") + F.col("_unvisited") * F.lit(base))
    rows = (seen.join(totals, "group_id")
            .select("group_id", "business_id", F.col("visits").cast("long").alias("visits"),
                    (w / F.col("_total")).alias("prob"),
                    F.lit(None).cast("long").alias("n_unvisited")))
    rest = totals.select("group_id", F.lit(None).cast("string").alias("business_id"),
                         F.lit(0).cast("long").alias("visits"),
                         (F.lit(base) / F.col("_total")).alias("prob"),
                         F.col("_unvisited").alias("n_unvisited"))
    return rows.unionByName(rest)


def negatives_uv(curated: DataFrame, popularity: DataFrame, k: int = N_NEGATIVES,
                 seed: int = 42, extra_keys: tuple = ()) -> DataFrame:
    """``k`` popularity-weighted draws with replacement for every
    interaction; the edge's own business is not excluded.  ``extra_keys``
    (e.g. an epoch column) are kept and enter the draw's hash."""
    extra = list(extra_keys)
    draws = (curated.select(*extra, "review_id")
             .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
             .withColumn("_u", uniform(f"{seed}|neg_uv", *[F.col(c) for c in extra],
                                       F.col("review_id"), F.col("k"))))
    weights = popularity.select(F.col("business_id").alias("item"), F.col("prob").alias("w"))
    picked = draw_weighted(draws, weights, "_u")
    return picked.select(*extra, "review_id", F.col("k").cast("int").alias("k"),
                         F.col("item").alias("business_id"))


def negatives_gv(train_edges: DataFrame, group_prob: DataFrame, popularity: DataFrame,
                 businesses: DataFrame, k: int = N_NEGATIVES, seed: int = 42,
                 extra_keys: tuple = ()) -> DataFrame:
    """``k`` group-aware draws for every training group edge.

    A group's distribution is a mixture: with probability
    (N * eps^.75) / total a business uniform over all N businesses of the
    vocabulary, otherwise a visited business with weight
    (c + eps)^.75 - eps^.75.  Both parts are sampled with equi-joins; groups
    without a distribution fall back to popularity.  ``businesses`` holds
    the vocabulary's business ids with a dense ``idx``.
    """
    base = SMOOTHING ** POWER
    extra = list(extra_keys)
    edges = train_edges.select(*extra, "group_id", "business_id")
    keys = [*extra, "group_id", "business_id", "k"]
    visited = group_prob.where(F.col("business_id").isNotNull())
    rest = group_prob.where(F.col("business_id").isNull()).select(
        "group_id", F.col("prob").alias("_p0"), F.col("n_unvisited").alias("_nu"))
    # Total mass of the uniform part: N * eps^.75 / total = N * p0 where p0 is
    # the single unvisited probability.
    k_seen = visited.groupBy("group_id").agg(F.count(F.lit(1)).alias("_k"))
    mix = (rest.join(k_seen, "group_id", "left")
           .withColumn("_n", F.col("_nu") + F.coalesce("_k", F.lit(0)))
           .withColumn("_p_uniform", F.col("_n") * F.col("_p0"))
           .select("group_id", "_n", "_p_uniform"))
    # Draws are made after the join, which so moves an edge once and not ``k`` times.
    d = (edges.join(mix, "group_id", "left")
         .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
         .withColumn("_u1", uniform(f"{seed}|neg_gv_mix", *keys))
         .withColumn("_u2", uniform(f"{seed}|neg_gv_pick", *keys)))
    no_dist = d.where(F.col("_p_uniform").isNull()).drop("_n", "_p_uniform")
    has = d.where(F.col("_p_uniform").isNotNull())
    uni = (has.where(F.col("_u1") < F.col("_p_uniform"))
           .withColumn("_idx", F.floor(F.col("_u2") * F.col("_n")).cast("long"))
           .join(businesses.select(F.col("idx").alias("_idx"), F.col("id").alias("neg")), "_idx")
           .select(*keys, "neg"))
    seen_w = visited.select("group_id", F.col("business_id").alias("item"),
                            (F.pow(F.col("visits").cast("double") + F.lit(SMOOTHING), F.lit(POWER))
                             - F.lit(base)).alias("w"))
    part = has.where(F.col("_u1") >= F.col("_p_uniform")).select(*keys, "_u2")
    vis = (draw_weighted(part, seen_w, "_u2", key_cols=["group_id"])
           .select(*keys, F.col("item").alias("neg")))
    pop = popularity.select(F.col("business_id").alias("item"), F.col("prob").alias("w"))
    fb = (draw_weighted(no_dist.select(*keys, "_u2"), pop, "_u2")
          .select(*keys, F.col("item").alias("neg")))
    return (uni.unionByName(vis).unionByName(fb)
            .select(*extra, "group_id", "business_id", F.col("k").cast("int").alias("k"),
                    F.col("neg").alias("neg_business_id")))


def epoch_batches(edges: DataFrame, epochs: int = 10, batch_size: int = 512, seed=42,
                  n_buckets: int = 1024) -> DataFrame:
    """Shuffle the edges of each (epoch, graph) and cut them into batches.

    ``edges`` has (graph, edge_key).  The shuffle order is a hash uniform of
    (seed, epoch, graph, key); positions come from ``ordered_index`` with
    the uniform's leading bits as buckets, so batch sizes are exact (B,
    except the last) without a global sort in one task.
    """
    e = (edges.select("graph", "edge_key")
         .withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
         .withColumn("_u", uniform(f"{seed}|epoch", F.col("epoch"), F.col("graph"), F.col("edge_key")))
         .withColumn("_b", F.floor(F.col("_u") * n_buckets).cast("int")))
    pos = ordered_index(e, ["_b"], ["_u", "edge_key"], ["epoch", "graph"], out="_pos")
    return pos.select(F.col("epoch").cast("int").alias("epoch"), "graph", "edge_key",
                      F.floor(F.col("_pos") / batch_size).cast("long").alias("batch"))


# ------------------------------------------------------- reference SQL (DuckDB)

GROUP_ITEM_PROB_SQL = f"""{PREP_SQL_PREFIX},
vocab_items AS (SELECT business_id FROM curated UNION SELECT business_id FROM group_edges),
seen AS (
  SELECT m.group_id, c.business_id, count(*) AS visits
  FROM capped m JOIN curated c USING (user_id) GROUP BY ALL),
tot AS (
  SELECT group_id, sum(pow(visits + 1e-6, 0.75e0)) AS s, count(*) AS k FROM seen GROUP BY group_id),
norm AS (
  SELECT group_id, k, (SELECT count(*) FROM vocab_items) - k AS unvisited,
         s + ((SELECT count(*) FROM vocab_items) - k) * pow(1e-6, 0.75e0) AS total FROM tot)
SELECT s.group_id, s.business_id, s.visits, pow(s.visits + 1e-6, 0.75e0) / n.total AS prob,
       CAST(NULL AS BIGINT) AS n_unvisited
FROM seen s JOIN norm n USING (group_id)
UNION ALL
SELECT group_id, NULL, 0, pow(1e-6, 0.75e0) / total, unvisited FROM norm"""

PROXY_MEMBERS_SQL = f"""{PREP_SQL_PREFIX},
firsts AS (
  SELECT group_id, business_id FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id ORDER BY visit_dt, business_id) AS r
    FROM group_edges) WHERE r = 1),
visitors AS (
  SELECT business_id, CAST(rn - 1 AS INTEGER) AS pos, user_id FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY review_ts, review_id) AS rn
    FROM curated) WHERE rn <= 10)
SELECT f.group_id, v.pos, v.user_id FROM firsts f JOIN visitors v USING (business_id)"""
