"""Train/test splits of the group-business graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convive.functions import uniform
from convive.operators.indexing import ordered_index
from convive.plans.social import PREP_SQL_PREFIX as _PREP_PREFIX

TRAIN_FRACTION = 0.8
TEST_PROBABILITY = 0.2


def split_temporal(group_edges: DataFrame, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Earliest ``floor(fraction * n)`` edges by (visit_dt nulls last,
    group_id, business_id) are 'train', the rest 'test'.

    The global position is computed per visit date (see ``ordered_index``),
    so no single task sorts the whole graph.
    """
    e = (group_edges.select("group_id", "business_id", "visit_dt")
         .withColumn("_nulls", F.col("visit_dt").isNull()))
    n = group_edges.select(F.count(F.lit(1))).scalar()
    cut = F.floor(F.lit(float(train_fraction)) * n)
    idx = ordered_index(e, ["_nulls", "visit_dt"], ["group_id", "business_id"], out="_pos")
    return idx.select("group_id", "business_id", "visit_dt",
                      F.when(F.col("_pos") < cut, F.lit("train")).otherwise(F.lit("test"))
                      .alias("split"))


def split_random(group_edges: DataFrame, seed: int = 42,
                 test_probability: float = TEST_PROBABILITY) -> DataFrame:
    """Each edge is 'test' with the given probability, decided by a hash of
    the seed and the edge key only."""
    u = uniform(f"{seed}|split", F.col("group_id"), F.col("business_id"))
    return group_edges.select(
        "group_id", "business_id",
        F.when(u < F.lit(float(test_probability)), F.lit("test")).otherwise(F.lit("train"))
        .alias("split"))


def split_auto(group_edges: DataFrame, seed: int = 42) -> DataFrame:
    """Temporal split when the edges carry visit dates, random otherwise."""
    if "visit_dt" in group_edges.columns:
        return split_temporal(group_edges)
    return split_random(group_edges, seed)


# ------------------------------------------------------- reference SQL (DuckDB)

SPLIT_TEMPORAL_CTE = """
split AS (
  SELECT group_id, business_id, visit_dt,
         CASE WHEN row_number() OVER (ORDER BY visit_dt NULLS LAST, group_id, business_id) - 1
                   < floor(0.8e0 * count(*) OVER ()) THEN 'train' ELSE 'test' END AS split
  FROM group_edges)"""

SPLIT_TEMPORAL_SQL = f"{_PREP_PREFIX},\n{SPLIT_TEMPORAL_CTE}\nSELECT * FROM split"
TEST_SET_SQL = (f"{_PREP_PREFIX},\n{SPLIT_TEMPORAL_CTE}\n"
                "SELECT group_id, business_id, visit_dt FROM split WHERE split = 'test'")
