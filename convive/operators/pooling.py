"""Influence-weighted pooling of member vectors into a group vector.

Member weights are a softmax of the members' influence scalars ``gamma``:
``exp(gamma - max gamma) / sum``.  The group vector is the weighted sum of
member vectors.  Members are folded in their position order, so the result
is the same floating-point value whatever the partitioning.  A group's
members are one bounded list (a capped group or the ids of one request),
collected per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pool_members(members: DataFrame, user_factors: DataFrame, group_key: str) -> DataFrame:
    """(group_key, pos, user_id) x (user_id, vec, gamma) ->
    (group_key, n_members, vec array<double>, entries array<struct<pos,user_id,weight>>).

    Unknown users are dropped; groups without a known member are absent.
    """
    joined = members.join(user_factors.select("user_id", "vec", "gamma"), "user_id")
    g = joined.groupBy(group_key).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("pos"), F.col("user_id"), F.col("gamma").cast("double").alias("gamma"),
            F.col("vec")))).alias("_m"))
    mx = F.array_max(F.transform("_m", lambda x: x["gamma"]))
    g = g.withColumn("_e", F.transform("_m", lambda x: F.exp(x["gamma"] - mx)))
    g = g.withColumn("_s", F.aggregate("_e", F.lit(0.0), lambda a, x: a + x))
    g = g.withColumn("_w", F.transform("_e", lambda x: x / F.col("_s")))
    dim = F.size(F.col("_m")[0]["vec"])
    zero = F.array_repeat(F.lit(0.0), dim)
    pairs = F.arrays_zip(F.col("_m").alias("m"), F.col("_w").alias("w"))
    vec = F.aggregate(pairs, zero, lambda acc, z: F.zip_with(
        acc, z["m"]["vec"], lambda a, v: a + z["w"] * v.cast("double")))
    entries = F.transform(pairs, lambda z: F.struct(
        z["m"]["pos"].alias("pos"), z["m"]["user_id"].alias("user_id"), z["w"].alias("weight")))
    return g.select(group_key, F.size("_m").cast("int").alias("n_members"),
                    vec.alias("vec"), entries.alias("entries"))
