"""Jobs over the trained factor tables: statistics, group vectors,
precomputed recommendations and scored edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convive.functions import dot, vec_to_double
from convive.operators.checks import assert_unique
from convive.operators.pooling import pool_members
from convive.operators.scoring import merge_top_n, top_n_blocked
from convive.operators.similar import most_similar
from convive.plans.social import PREP_SQL_PREFIX

TOP_N = 10


def model_stats(user_factors: DataFrame, item_factors: DataFrame) -> DataFrame:
    """Row counts and the common vector length (null when lengths differ or
    the tables are empty); fails when an id occurs twice."""
    assert_unique(user_factors, ["user_id"], "user_factors")
    assert_unique(item_factors, ["business_id"], "item_factors")
    sizes = (user_factors.select(F.size("vec").alias("d"), F.lit(1).alias("u"), F.lit(0).alias("i"))
             .unionByName(item_factors.select(F.size("vec").alias("d"), F.lit(0).alias("u"),
                                              F.lit(1).alias("i"))))
    return sizes.agg(
        F.coalesce(F.sum("u"), F.lit(0)).cast("long").alias("n_users"),
        F.coalesce(F.sum("i"), F.lit(0)).cast("long").alias("n_items"),
        F.when(F.min("d") == F.max("d"), F.min("d")).cast("int").alias("dim"))


def group_embeddings(capped: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Influence-weighted vector of every group with at least one member
    that has factors."""
    return pool_members(capped.select("group_id", "pos", "user_id"), user_factors, "group_id") \
        .select("group_id", "n_members", "vec")


def _items(item_factors: DataFrame) -> DataFrame:
    return item_factors.select(F.col("business_id").alias("item_id"), F.col("vec").alias("ivec"))


def top_items(queries: DataFrame, key: str, item_factors: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` items by score for every query row (key, qvec)."""
    q = queries.select(F.col(key).alias("qid"), "qvec", F.lit(n).alias("top_n"))
    top = merge_top_n(top_n_blocked(q, _items(item_factors)), q)
    return top.select(F.col("qid").alias(key), "rank", F.col("item_id").alias("business_id"),
                      "score")


def recommend_all_users(user_factors: DataFrame, item_factors: DataFrame, n: int = TOP_N) -> DataFrame:
    q = user_factors.select("user_id", vec_to_double("vec").alias("qvec"))
    return top_items(q, "user_id", item_factors, n)


def recommend_implicit_groups(group_emb: DataFrame, item_factors: DataFrame,
                              n: int = TOP_N) -> DataFrame:
    return top_items(group_emb.select("group_id", F.col("vec").alias("qvec")), "group_id",
                     item_factors, n)


def recommendation_coverage(user_lists: DataFrame, group_lists: DataFrame,
                            item_factors: DataFrame, businesses: DataFrame) -> DataFrame:
    """How much of the catalogue the precomputed lists reach, per population
    ('users', 'groups'): lists, distinct businesses and their share of the
    businesses with vectors, distinct cities and their share of those
    businesses' cities (cities compared as stored, nulls not counted).
    Both populations always have a row; shares are 0 for an empty catalogue.
    The two catalogue totals are single-row aggregates."""
    catalogue = item_factors.select("business_id").join(
        businesses.select("business_id", "city"), "business_id", "left")
    totals = catalogue.agg(F.count(F.lit(1)).alias("nb"), F.count_distinct("city").alias("nc"))
    nb, nc = totals.first()
    recs = (user_lists.select(F.lit("users").alias("population"), F.col("user_id").alias("_key"),
                              "business_id")
            .unionByName(group_lists.select(F.lit("groups").alias("population"),
                                            F.col("group_id").alias("_key"), "business_id")))
    per = (recs.join(catalogue, "business_id", "left").groupBy("population")
           .agg(F.count_distinct("_key").alias("n_lists"),
                F.count_distinct("business_id").alias("n_businesses"),
                F.count_distinct("city").alias("n_cities")))
    pops = recs.sparkSession.createDataFrame([("users",), ("groups",)], "population string")

    def share(col, total):
        return (F.coalesce(F.col(col), F.lit(0)) / F.lit(total)) if total else F.lit(0.0)

    return pops.join(per, "population", "left").select(
        "population",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_lists", "n_businesses")],
        share("n_businesses", nb).cast("double").alias("business_coverage"),
        F.coalesce(F.col("n_cities"), F.lit(0)).cast("long").alias("n_cities"),
        share("n_cities", nc).cast("double").alias("city_coverage"))


def score_interactions(curated: DataFrame, user_factors: DataFrame,
                       item_factors: DataFrame) -> DataFrame:
    u = user_factors.select("user_id", F.col("vec").alias("_u"))
    i = item_factors.select("business_id", F.col("vec").alias("_v"))
    return (curated.select("review_id", "user_id", "business_id").join(u, "user_id").join(i, "business_id")
            .select("review_id", "user_id", "business_id", dot("_u", "_v").alias("score")))


def score_group_edges(group_edges: DataFrame, group_emb: DataFrame,
                      item_factors: DataFrame) -> DataFrame:
    g = group_emb.select("group_id", F.col("vec").alias("_g"))
    i = item_factors.select("business_id", F.col("vec").alias("_v"))
    return (group_edges.select("group_id", "business_id").join(g, "group_id").join(i, "business_id")
            .select("group_id", "business_id", dot("_g", "_v").alias("score")))


def similar_businesses(item_factors: DataFrame, businesses: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` businesses most alike to each one by the model, with name and city."""
    assert_unique(item_factors, ["business_id"], "item_factors")
    near = most_similar(item_factors.select(F.col("business_id").alias("id"), "vec"), n)
    about = businesses.select(F.col("business_id").alias("similar_id"), "name", "city")
    return near.join(about, "similar_id", "left").select(
        F.col("id").alias("business_id"), "rank", "similar_id", "similarity",
        F.coalesce("name", F.lit("Unknown")).alias("name"), "city")


# ------------------------------------------------------- reference SQL (DuckDB)

def _dot_sql(a: str, b: str) -> str:
    return (f"list_reduce(list_transform(list_zip(CAST({a} AS DOUBLE[]), CAST({b} AS DOUBLE[])), "
            "lambda z: z[1] * z[2]), lambda x, y: x + y)")


GROUP_EMB_CTE = """
gm AS (
  SELECT c.group_id, c.pos, CAST(u.gamma AS DOUBLE) AS gamma, CAST(u.vec AS DOUBLE[]) AS vec
  FROM capped c JOIN user_factors u USING (user_id)),
gw AS (
  SELECT group_id, pos, vec, exp(gamma - mx) / sum(exp(gamma - mx)) OVER (PARTITION BY group_id) AS w
  FROM (SELECT *, max(gamma) OVER (PARTITION BY group_id) AS mx FROM gm)),
group_emb AS (
  SELECT group_id, CAST(max(n) AS INTEGER) AS n_members, list(s ORDER BY k) AS vec FROM (
    SELECT group_id, k, sum(w * vec[k]) AS s, count(*) AS n
    FROM (SELECT group_id, w, vec, unnest(range(1, len(vec) + 1)) AS k FROM gw)
    GROUP BY group_id, k)
  GROUP BY group_id)"""

GROUP_EMBEDDINGS_SQL = f"{PREP_SQL_PREFIX},\n{GROUP_EMB_CTE}\nSELECT * FROM group_emb"

MODEL_STATS_SQL = """
SELECT (SELECT count(*) FROM user_factors) AS n_users, (SELECT count(*) FROM item_factors) AS n_items,
       (SELECT CASE WHEN min(d) = max(d) THEN CAST(min(d) AS INTEGER) END FROM (
          SELECT len(vec) AS d FROM user_factors UNION ALL SELECT len(vec) FROM item_factors)) AS dim"""

RECOMMEND_ALL_USERS_SQL = f"""
SELECT user_id, CAST(rank AS INTEGER) AS rank, business_id, score FROM (
  SELECT u.user_id, i.business_id, {_dot_sql('u.vec', 'i.vec')} AS score,
         row_number() OVER (PARTITION BY u.user_id
                            ORDER BY {_dot_sql('u.vec', 'i.vec')} DESC, i.business_id) AS rank
  FROM user_factors u CROSS JOIN item_factors i)
WHERE rank <= 10"""

RECOMMEND_IMPLICIT_GROUPS_SQL = f"""{PREP_SQL_PREFIX},
{GROUP_EMB_CTE}
SELECT group_id, CAST(rank AS INTEGER) AS rank, business_id, score FROM (
  SELECT g.group_id, i.business_id, {_dot_sql('g.vec', 'i.vec')} AS score,
         row_number() OVER (PARTITION BY g.group_id
                            ORDER BY {_dot_sql('g.vec', 'i.vec')} DESC, i.business_id) AS rank
  FROM group_emb g CROSS JOIN item_factors i)
WHERE rank <= 10"""

SCORE_INTERACTIONS_SQL = f"""{PREP_SQL_PREFIX}
SELECT c.review_id, c.user_id, c.business_id, {_dot_sql('u.vec', 'i.vec')} AS score
FROM curated c JOIN user_factors u USING (user_id) JOIN item_factors i USING (business_id)"""

SCORE_GROUP_EDGES_SQL = f"""{PREP_SQL_PREFIX},
{GROUP_EMB_CTE}
SELECT e.group_id, e.business_id, {_dot_sql('g.vec', 'i.vec')} AS score
FROM group_edges e JOIN group_emb g USING (group_id) JOIN item_factors i USING (business_id)"""

RECOMMENDATION_COVERAGE_SQL = f"""
WITH u AS ({RECOMMEND_ALL_USERS_SQL}),
g AS ({RECOMMEND_IMPLICIT_GROUPS_SQL}),
cat AS (SELECT i.business_id, b.city FROM item_factors i LEFT JOIN businesses b USING (business_id)),
tot AS (SELECT count(*) AS nb, count(DISTINCT city) AS nc FROM cat),
recs AS (SELECT 'users' AS population, user_id AS key, business_id FROM u
         UNION ALL SELECT 'groups', group_id, business_id FROM g),
per AS (
  SELECT population, count(DISTINCT key) AS n_lists, count(DISTINCT r.business_id) AS n_b,
         count(DISTINCT c.city) AS n_c
  FROM recs r LEFT JOIN cat c USING (business_id) GROUP BY population)
SELECT pop.population, coalesce(n_lists, 0) AS n_lists, coalesce(n_b, 0) AS n_businesses,
       CASE WHEN nb > 0 THEN coalesce(n_b, 0) / nb ELSE 0e0 END AS business_coverage,
       coalesce(n_c, 0) AS n_cities,
       CASE WHEN nc > 0 THEN coalesce(n_c, 0) / nc ELSE 0e0 END AS city_coverage
FROM (VALUES ('users'), ('groups')) pop(population) LEFT JOIN per USING (population), tot"""

SIMILAR_BUSINESSES_SQL = """
WITH v AS (SELECT business_id, vec::DOUBLE[] AS vec, sqrt(list_dot_product(vec::DOUBLE[], vec::DOUBLE[])) AS len
           FROM item_factors),
near AS (
  SELECT a.business_id, b.business_id AS similar_id,
         round(CASE WHEN a.len * b.len = 0 THEN 0e0
                    ELSE list_dot_product(a.vec, b.vec) / (a.len * b.len) END, 6) AS similarity
  FROM v a JOIN v b ON a.business_id <> b.business_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, similar_id) AS rank
           FROM near)
SELECT r.business_id, r.rank, r.similar_id, r.similarity, coalesce(b.name, 'Unknown') AS name, b.city
FROM ranked r LEFT JOIN businesses b ON b.business_id = r.similar_id WHERE r.rank <= 10"""
