"""How often friends follow a user to a business, beside the influence that the model learned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convive.functions import utc_date
from convive.plans.social import PREP_SQL_PREFIX, friend_pairs


def observed_influence(curated: DataFrame, edges: DataFrame, user_factors: DataFrame) -> DataFrame:
    """Per user, how many first visits of friends came after, before and on the
    day of the user's own first visit to the same business.

    Each friendship and business that both friends visited is one case for
    either of them: the earlier one led, the other followed.  Later visits
    never matter.  Visits meet friends by user and then the friend's visits by
    (friend, business), so visitors of a busy business are never paired with
    each other.  ``lead_share`` is null for users who only came together with
    friends, ``gamma`` for users without factors; users without a case have no
    row.
    """
    first = curated.groupBy("user_id", "business_id").agg(F.min(utc_date("review_ts")).alias("day"))
    once = friend_pairs(edges).where("a < b")
    cases = (first.withColumnRenamed("user_id", "a").join(once, "a").withColumnRenamed("day", "a_day")
             .join(first.withColumnRenamed("user_id", "b"), ["b", "business_id"]))
    # 1: came first, -1: came later.
    order = F.signum(F.datediff("day", "a_day"))
    sides = cases.select(F.explode(F.array(
        F.struct(F.col("a").alias("user_id"), order.alias("lead")),
        F.struct(F.col("b").alias("user_id"), (-order).alias("lead")))).alias("side")).select("side.*")
    counts = sides.groupBy("user_id").agg(
        F.count_if(F.col("lead") > 0).alias("led"), F.count_if(F.col("lead") < 0).alias("followed"),
        F.count_if(F.col("lead") == 0).alias("together"))
    learned = user_factors.groupBy("user_id").agg(F.max("gamma").alias("gamma"))
    return (counts.join(learned, "user_id", "left")
            .select("user_id", "led", "followed", "together",
                    F.try_divide("led", F.col("led") + F.col("followed")).alias("lead_share"), "gamma"))


# Brute force over all pairs of visitors of a business; for small folders only.
OBSERVED_INFLUENCE_SQL = PREP_SQL_PREFIX + """,
first_visits AS (
  SELECT user_id, business_id, min(visit_date) AS day FROM visits GROUP BY ALL),
cases AS (
  SELECT x.user_id, x.day AS own_day, y.day AS friend_day
  FROM first_visits x JOIN first_visits y USING (business_id)
  WHERE (x.user_id, y.user_id) IN (SELECT (a, b) FROM friends)),
counts AS (
  SELECT user_id, count(*) FILTER (own_day < friend_day) AS led,
         count(*) FILTER (own_day > friend_day) AS followed,
         count(*) FILTER (own_day = friend_day) AS together
  FROM cases GROUP BY user_id)
SELECT c.user_id, led, followed, together,
       CASE WHEN led + followed > 0 THEN led / (led + followed) END AS lead_share,
       (SELECT max(gamma) FROM user_factors f WHERE f.user_id = c.user_id) AS gamma
FROM counts c"""
