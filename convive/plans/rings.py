"""Rings of accounts that post the same review texts.

Accounts and texts are the nodes of one graph, and each posting is a link.  A text
that thousands of accounts posted so adds a link for each of them, not one for
every two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convive.functions import text_key
from convive.operators.components import connected_components
from convive.plans.quality import FLAGS_CTE
from convive.plans.staging import KEPT_VERSIONS_CTE
from convive.session import materialize


def spam_rings(staged: DataFrame) -> DataFrame:
    """One row per account that shares a normalised text with another one.

    A ring joins all accounts that a chain of shared texts connects.  ``ring_id`` is
    its smallest user_id, ``ring_users`` and ``ring_texts`` its size, and
    ``user_reviews`` counts the account's own reviews with such texts.
    """
    posts = (staged.select("user_id", text_key("text").alias("text_key")).where("text_key is not null")
             .groupBy("user_id", "text_key").agg(F.count("*").alias("n")))
    shared = posts.groupBy("text_key").count().where("count > 1").select("text_key")
    posts = materialize(posts.join(shared, "text_key"), "shared-texts")
    # Accounts sort before texts, so a ring's smallest node is an account.
    node = lambda mark, c: F.concat(F.lit(mark), c)
    rings = materialize(connected_components(
        posts.select(node("a", "user_id").alias("a"), node("t", "text_key").alias("b"))), "rings")
    is_user = F.col("node").startswith("a")
    sizes = rings.groupBy("component").agg(F.count_if(is_user).alias("ring_users"),
                                           F.count_if(~is_user).alias("ring_texts"))
    name = lambda c: F.expr(f"substr({c}, 2)")
    return (rings.where(is_user).join(sizes, "component")
            .select(name("node").alias("user_id"), name("component").alias("ring_id"), "ring_users", "ring_texts")
            .join(posts.groupBy("user_id").agg(F.sum("n").alias("user_reviews")), "user_id"))


# ------------------------------------------------------- reference SQL (DuckDB)

SPAM_RINGS_SQL = f"""WITH RECURSIVE {KEPT_VERSIONS_CTE},
{FLAGS_CTE},
posts AS (SELECT user_id, norm, count(*) AS n FROM flag_base
          WHERE norm IN (SELECT norm FROM shared_texts) GROUP BY user_id, norm),
reached AS (
  SELECT DISTINCT user_id AS a, user_id AS b FROM posts
  UNION
  SELECT r.a, q.user_id FROM reached r JOIN posts p ON p.user_id = r.b JOIN posts q ON q.norm = p.norm),
rings AS (SELECT a AS user_id, min(b) AS ring_id FROM reached GROUP BY a),
sizes AS (SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT norm) AS ring_texts
          FROM rings JOIN posts USING (user_id) GROUP BY ring_id)
SELECT user_id, ring_id, ring_users, ring_texts,
       (SELECT CAST(sum(n) AS BIGINT) FROM posts p WHERE p.user_id = r.user_id) AS user_reviews
FROM rings r JOIN sizes USING (ring_id)"""
