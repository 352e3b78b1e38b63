"""Id vocabularies and dense indexes for training.

Users: ids of curated interactions and implicit-group members.  Businesses:
ids of curated interactions and group edges.  Groups: ids of group edges.
Ids are compared exactly (case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convive.operators.indexing import dense_ids


def vocabulary(curated: DataFrame, groups: DataFrame, group_edges: DataFrame) -> DataFrame:
    """Distinct (kind, id) rows."""
    users = (curated.select(F.col("user_id").alias("id"))
             .unionByName(groups.select(F.col("user_id").alias("id")))
             .where(F.col("id").isNotNull()).withColumn("kind", F.lit("user")))
    items = (curated.select(F.col("business_id").alias("id"))
             .unionByName(group_edges.select(F.col("business_id").alias("id")))
             .where(F.col("id").isNotNull()).withColumn("kind", F.lit("business")))
    grps = (group_edges.select(F.col("group_id").alias("id"))
            .where(F.col("id").isNotNull()).withColumn("kind", F.lit("group")))
    return users.unionByName(items).unionByName(grps).select("kind", "id")


def index_vocabulary(curated: DataFrame, groups: DataFrame, group_edges: DataFrame,
                     n_buckets: int = 4096) -> DataFrame:
    """(kind, id, idx) with idx dense per kind."""
    return dense_ids(vocabulary(curated, groups, group_edges), "id", ["kind"], n_buckets) \
        .select("kind", "id", "idx")


def business_count(curated: DataFrame, group_edges: DataFrame):
    """Scalar-subquery column: number of businesses in the vocabulary."""
    ids = (curated.select("business_id").unionByName(group_edges.select("business_id"))
           .where(F.col("business_id").isNotNull()))
    return ids.select(F.count_distinct("business_id")).scalar()
