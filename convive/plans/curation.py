"""Curated user-business interactions and per-user views of them.

The curated table has one row per staged review with its trust score and an
edge weight ``max(0.1, trust * stars / 5)``; ``trusted`` marks the rows
with trust at or above a threshold.  User and business ids are kept even
when no reviewer or business row exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convive.plans.quality import FLAGS_CTE, flagged
from convive.plans.staging import KEPT_VERSIONS_CTE

TRUST_THRESHOLD = 0.75
MIN_EDGE_WEIGHT = 0.1
CURATED_COLUMNS = ["review_id", "user_id", "business_id", "review_ts", "stars", "trust",
                   "edge_weight", "trusted"]


def curate(flags_and_staged: DataFrame, trust_threshold: float = TRUST_THRESHOLD) -> DataFrame:
    """From staged rows carrying ``trust`` (see ``quality.flagged``)."""
    return flags_and_staged.select(
        "review_id", "user_id", "business_id", "review_ts", "stars", "trust",
        F.greatest(F.lit(MIN_EDGE_WEIGHT), F.col("trust") * F.col("stars") / F.lit(5.0))
        .alias("edge_weight"),
        (F.col("trust") >= F.lit(trust_threshold)).alias("trusted"))


def curated_interactions(staged: DataFrame, trust_threshold: float = TRUST_THRESHOLD) -> DataFrame:
    return curate(flagged(staged), trust_threshold)


def user_features(curated: DataFrame) -> DataFrame:
    """Per-user activity: counts, means and first/last review time.

    One aggregation with map-side partial aggregates; the distinct-business
    count is computed from a (user, business) pre-aggregate so a heavy user's
    rows are combined before the shuffle.
    """
    per_ub = curated.groupBy("user_id", "business_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_stars"),
        F.sum("trust").alias("_trust"), F.min("review_ts").alias("_first"),
        F.max("review_ts").alias("_last"))
    return per_ub.groupBy("user_id").agg(
        F.sum("_n").cast("long").alias("n_reviews"),
        F.count(F.lit(1)).cast("long").alias("n_businesses"),
        (F.sum("_stars") / F.sum("_n")).cast("double").alias("mean_stars"),
        (F.sum("_trust") / F.sum("_n")).cast("double").alias("mean_trust"),
        F.min("_first").alias("first_review_ts"),
        F.max("_last").alias("last_review_ts"))


def user_items(curated: DataFrame) -> DataFrame:
    """Each user's business ids in (review_ts, review_id) order, repeats kept.

    The list is as long as the user's history; it is built by sorting the
    collected (ts, id, business) structs, so no ordered window is needed.
    """
    agg = curated.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("review_ts", "review_id", "business_id")))
        .alias("_visits"))
    return agg.select(
        "user_id",
        F.transform("_visits", lambda v: v["business_id"]).alias("business_ids"),
        F.size("_visits").cast("long").alias("n"),
        F.size(F.array_distinct(F.transform("_visits", lambda v: v["business_id"])))
        .cast("long").alias("n_distinct"))


def item_popularity(curated: DataFrame) -> DataFrame:
    """Rows per business and ``prob = n^0.75 / sum(n^0.75)``."""
    counts = curated.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum(F.pow(F.col("n").cast("double"), 0.75))).scalar()
    return counts.select("business_id", F.col("n").cast("long").alias("n"),
                         (F.pow(F.col("n").cast("double"), 0.75) / total).alias("prob"))


def leave_last_out(curated: DataFrame) -> DataFrame:
    """Each user's last row by (review_ts, review_id) as a held-out target.

    Users with at least 2 rows.  The last row comes from a ``max`` over a
    struct (partial aggregation, no per-user sort), and whether the target
    business also occurs among the other rows from a (user, business)
    pre-aggregate.
    """
    last = curated.groupBy("user_id").agg(
        F.max(F.struct("review_ts", "review_id", "business_id")).alias("_last"),
        F.count(F.lit(1)).alias("_n"))
    per_ub = curated.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("_nb"))
    t = (last.where(F.col("_n") >= 2)
         .select("user_id", F.col("_last.review_id").alias("review_id"),
                 F.col("_last.business_id").alias("business_id"),
                 (F.col("_n") - 1).cast("long").alias("n_train")))
    return (t.join(per_ub, ["user_id", "business_id"], "left")
            .select("user_id", "review_id", "business_id", "n_train",
                    (F.col("_nb") >= 2).alias("target_repeated")))


# ------------------------------------------------------- reference SQL (DuckDB)

CURATED_CTE = r"""
curated AS (
  SELECT s.review_id, s.user_id, s.business_id, s.review_ts, s.stars, f.trust,
         greatest(0.1e0, f.trust * s.stars / 5e0) AS edge_weight, f.trust >= 0.75e0 AS trusted
  FROM staged s JOIN flags f USING (review_id))"""

_PREFIX = f"WITH {KEPT_VERSIONS_CTE},\n{FLAGS_CTE},\n{CURATED_CTE}\n"

CURATED_INTERACTIONS_SQL = _PREFIX + "SELECT * FROM curated"

USER_FEATURES_SQL = _PREFIX + """
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       avg(stars) AS mean_stars, avg(trust) AS mean_trust,
       min(review_ts) AS first_review_ts, max(review_ts) AS last_review_ts
FROM curated GROUP BY user_id"""

USER_ITEMS_SQL = _PREFIX + """
SELECT user_id, list(business_id ORDER BY review_ts, review_id) AS business_ids,
       count(*) AS n, count(DISTINCT business_id) AS n_distinct
FROM curated GROUP BY user_id"""

ITEM_POPULARITY_SQL = _PREFIX + """,
c AS (SELECT business_id, count(*) AS n FROM curated GROUP BY business_id)
SELECT business_id, n, pow(n, 0.75e0) / (SELECT sum(pow(n, 0.75e0)) FROM c) AS prob FROM c"""
ITEM_POPULARITY_SQL = ITEM_POPULARITY_SQL.replace("\n,\nc AS", ",\nc AS")

LEAVE_LAST_OUT_SQL = _PREFIX + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY review_ts DESC, review_id DESC) AS rn,
         count(*) OVER (PARTITION BY user_id) AS n_user,
         count(*) OVER (PARTITION BY user_id, business_id) AS n_ub
  FROM curated)
SELECT user_id, review_id, business_id, n_user - 1 AS n_train, n_ub >= 2 AS target_repeated
FROM ranked WHERE rn = 1 AND n_user >= 2"""
LEAVE_LAST_OUT_SQL = LEAVE_LAST_OUT_SQL.replace("\n,\nranked AS", ",\nranked AS")
