"""Social graph, friend co-visits and implicit dining groups.

Friendship comes from each reviewer's free-text ``friends`` list.  Two
users are friends when an edge links them in either direction.  An implicit
group is the set of visitors of one business on one UTC day who have at
least one friend among that day's visitors.

Co-visits are found by joining each visit with the visitor's friends and
then checking (semi-join) that the friend visited the same business that
day.  Work is bounded by visits x friends-per-user; the join never pairs
all visitors of a busy business-day with each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convive.functions import trim_ws, utc_date
from convive.plans.curation import CURATED_CTE
from convive.plans.quality import FLAGS_CTE
from convive.plans.staging import KEPT_VERSIONS_CTE

MEMBER_CAP = 10


def social_edges(reviewers: DataFrame) -> DataFrame:
    """Directed friend edges between known reviewers, as listed."""
    entries = (reviewers.select(F.col("user_id").alias("src_user_id"),
                                F.explode(F.split("friends", ",")).alias("_e"))
               .select("src_user_id", trim_ws("_e").alias("dst_user_id"))
               .where((F.length("dst_user_id") > 0) & (F.col("dst_user_id") != "None")
                      & (F.col("dst_user_id") != F.col("src_user_id"))))
    known = reviewers.select(F.col("user_id").alias("dst_user_id")).distinct()
    return entries.join(known, "dst_user_id", "left_semi") \
        .select("src_user_id", "dst_user_id").distinct()


def social_degree(reviewers: DataFrame, edges: DataFrame) -> DataFrame:
    """Out-degree, in-degree and distinct friends (either direction) per reviewer."""
    both = (edges.select(F.col("src_user_id").alias("user_id"),
                         F.col("dst_user_id").alias("other"),
                         F.lit(1).alias("_out"), F.lit(0).alias("_in"))
            .unionByName(edges.select(F.col("dst_user_id").alias("user_id"),
                                      F.col("src_user_id").alias("other"),
                                      F.lit(0).alias("_out"), F.lit(1).alias("_in"))))
    per_pair = both.groupBy("user_id", "other").agg(F.sum("_out").alias("_o"),
                                                    F.sum("_in").alias("_i"))
    per_user = per_pair.groupBy("user_id").agg(
        F.sum("_o").alias("out_degree"), F.sum("_i").alias("in_degree"),
        F.count(F.lit(1)).alias("n_friends"))
    return (reviewers.select("user_id").distinct().join(per_user, "user_id", "left")
            .select("user_id",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("out_degree", "in_degree", "n_friends")]))


def friend_pairs(edges: DataFrame) -> DataFrame:
    """Undirected friendship as both orientations (a, b), distinct."""
    return (edges.select(F.col("src_user_id").alias("a"), F.col("dst_user_id").alias("b"))
            .unionByName(edges.select(F.col("dst_user_id").alias("a"),
                                      F.col("src_user_id").alias("b")))
            .distinct())


def daily_visits(curated: DataFrame) -> DataFrame:
    """One row per (user, business, UTC date) with the first review time."""
    return (curated.withColumn("visit_date", utc_date("review_ts"))
            .groupBy("user_id", "business_id", "visit_date")
            .agg(F.min("review_ts").alias("first_ts")))


def _covisit_pairs(visits: DataFrame, pairs: DataFrame) -> DataFrame:
    """(business, date, a, b): a visited, b is a friend of a and visited too."""
    # Most visits are the only one of their day there: looking for friends starts from the others.
    days = visits.groupBy("business_id", "visit_date").count().where("count > 1")
    visits = visits.join(days, ["business_id", "visit_date"], "left_semi")
    cand = (visits.select("user_id", "business_id", "visit_date")
            .join(pairs, visits["user_id"] == pairs["a"])
            .select("business_id", "visit_date", "a", "b"))
    other = visits.select(F.col("user_id").alias("b"), "business_id", "visit_date")
    return cand.join(other, ["b", "business_id", "visit_date"], "left_semi")


def friend_covisits(curated: DataFrame, edges: DataFrame) -> DataFrame:
    pairs = _covisit_pairs(daily_visits(curated), friend_pairs(edges))
    return (pairs.where(F.col("a") < F.col("b"))
            .select("business_id", "visit_date", F.col("a").alias("user_a"),
                    F.col("b").alias("user_b")))


def group_id_col(business_id="business_id", visit_date="visit_date"):
    return F.concat(F.col(business_id), F.lit("|"), F.date_format(F.col(visit_date), "yyyy-MM-dd"))


def implicit_groups(curated: DataFrame, edges: DataFrame) -> DataFrame:
    """Members of implicit groups: visitors with a friend visiting the same
    business on the same day.  Friendship is symmetric here, so every group
    found has at least two members."""
    visits = daily_visits(curated)
    pairs = _covisit_pairs(visits, friend_pairs(edges))
    members = pairs.select(F.col("a").alias("user_id"), "business_id", "visit_date").distinct()
    return (members.join(visits, ["user_id", "business_id", "visit_date"])
            .select(group_id_col().alias("group_id"), "user_id", "business_id", "visit_date",
                    "first_ts"))


def group_item_edges(groups: DataFrame) -> DataFrame:
    """One edge per group: its business, date, weight 1.0 and member count."""
    return groups.groupBy("group_id", "business_id").agg(
        F.min("visit_date").alias("visit_dt"),
        F.lit(1.0).alias("edge_weight"),
        F.count(F.lit(1)).cast("long").alias("group_size"))


def group_members_capped(groups: DataFrame, cap: int = MEMBER_CAP) -> DataFrame:
    """The first ``cap`` members per group by (first_ts, user_id), pos 0-based.

    The literal limit lets Spark apply a partial per-group limit before the
    shuffle (``WindowGroupLimit``).
    """
    w = Window.partitionBy("group_id").orderBy("first_ts", "user_id")
    return (groups.select("group_id", "user_id", "first_ts")
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= cap)
            .select("group_id", "user_id", (F.col("_rn") - 1).cast("int").alias("pos")))


def avg_group_size(capped: DataFrame) -> DataFrame:
    sizes = capped.groupBy("group_id").agg(F.count(F.lit(1)).alias("_n"))
    return sizes.agg(F.count(F.lit(1)).cast("long").alias("n_groups"),
                     F.coalesce(F.avg("_n"), F.lit(0.0)).cast("double").alias("avg_size"))


def group_seen_items(capped: DataFrame, curated: DataFrame) -> DataFrame:
    """Businesses visited by each group's members, with visit counts.

    Interactions are pre-aggregated per (user, business) before the join,
    so a heavy user's repeat reviews are combined first.
    """
    per_ub = curated.groupBy("user_id", "business_id").agg(F.count(F.lit(1)).alias("_n"))
    return (capped.select("group_id", "user_id").join(per_ub, "user_id")
            .groupBy("group_id", "business_id")
            .agg(F.sum("_n").cast("long").alias("visits"),
                 F.count(F.lit(1)).cast("long").alias("n_members")))


# ------------------------------------------------------- reference SQL (DuckDB)
# Brute force: pairs of visitors are formed per business-day and then
# checked for friendship; fine for the small test folders only.

SOCIAL_EDGES_CTE = r"""
friend_entries AS (
  SELECT user_id AS src_user_id, regexp_replace(e, '^\s+|\s+$', '', 'g') AS dst_user_id
  FROM (SELECT user_id, unnest(string_split(friends, ',')) AS e FROM reviewers)),
social AS (
  SELECT DISTINCT src_user_id, dst_user_id FROM friend_entries
  WHERE length(dst_user_id) > 0 AND dst_user_id <> 'None' AND dst_user_id <> src_user_id
    AND dst_user_id IN (SELECT user_id FROM reviewers)),
friends AS (
  SELECT src_user_id AS a, dst_user_id AS b FROM social
  UNION SELECT dst_user_id, src_user_id FROM social)"""

GROUPS_CTE = r"""
visits AS (
  SELECT user_id, business_id, CAST(review_ts AT TIME ZONE 'UTC' AS DATE) AS visit_date,
         min(review_ts) AS first_ts
  FROM curated GROUP BY ALL),
covisit AS (
  SELECT v1.business_id, v1.visit_date, v1.user_id AS a, v2.user_id AS b
  FROM visits v1 JOIN visits v2
    ON v1.business_id = v2.business_id AND v1.visit_date = v2.visit_date
   AND v1.user_id <> v2.user_id
  WHERE (v1.user_id, v2.user_id) IN (SELECT (a, b) FROM friends)),
groups AS (
  SELECT DISTINCT v.business_id || '|' || strftime(v.visit_date, '%Y-%m-%d') AS group_id,
         v.user_id, v.business_id, v.visit_date, v.first_ts
  FROM visits v JOIN covisit c
    ON c.a = v.user_id AND c.business_id = v.business_id AND c.visit_date = v.visit_date),
group_edges AS (
  SELECT group_id, business_id, min(visit_date) AS visit_dt, 1e0 AS edge_weight,
         count(*) AS group_size
  FROM groups GROUP BY group_id, business_id),
capped AS (
  SELECT group_id, user_id, CAST(rn - 1 AS INTEGER) AS pos FROM (
    SELECT group_id, user_id, row_number() OVER (PARTITION BY group_id ORDER BY first_ts, user_id) AS rn
    FROM groups) WHERE rn <= 10)"""

PREP_SQL_PREFIX = f"WITH {KEPT_VERSIONS_CTE},\n{FLAGS_CTE},\n{CURATED_CTE},\n{SOCIAL_EDGES_CTE},\n{GROUPS_CTE}"
_PREP = PREP_SQL_PREFIX + "\n"

SOCIAL_EDGES_SQL = f"WITH {SOCIAL_EDGES_CTE}\nSELECT * FROM social"

SOCIAL_DEGREE_SQL = f"""WITH {SOCIAL_EDGES_CTE}
SELECT r.user_id,
  (SELECT count(*) FROM social s WHERE s.src_user_id = r.user_id) AS out_degree,
  (SELECT count(*) FROM social s WHERE s.dst_user_id = r.user_id) AS in_degree,
  (SELECT count(DISTINCT b) FROM friends f WHERE f.a = r.user_id) AS n_friends
FROM (SELECT DISTINCT user_id FROM reviewers) r"""

FRIEND_COVISITS_SQL = _PREP + """
SELECT DISTINCT business_id, visit_date, a AS user_a, b AS user_b FROM covisit WHERE a < b"""

IMPLICIT_GROUPS_SQL = _PREP + "SELECT * FROM groups"
GROUP_ITEM_EDGES_SQL = _PREP + "SELECT * FROM group_edges"
GROUP_MEMBERS_CAPPED_SQL = _PREP + "SELECT * FROM capped"
AVG_GROUP_SIZE_SQL = _PREP + """
SELECT count(*) AS n_groups, coalesce(avg(n), 0e0) AS avg_size
FROM (SELECT group_id, count(*) AS n FROM capped GROUP BY group_id)"""
GROUP_SEEN_ITEMS_SQL = _PREP + """
SELECT m.group_id, c.business_id, count(*) AS visits, count(DISTINCT m.user_id) AS n_members
FROM capped m JOIN curated c USING (user_id) GROUP BY m.group_id, c.business_id"""
