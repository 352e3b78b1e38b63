"""Dense 0..n-1 positions following an order, computed in parallel.

A global ``row_number()`` without ``partitionBy`` moves every row into one
task.  :func:`ordered_index` instead splits the order into a coarse prefix
(``bucket_cols``) and the rest (``order_cols``):

1. count rows per (group, bucket) - an aggregation with partial counts;
2. running sum of those counts per group, ordered by bucket - a window over
   the small count table;
3. ``row_number()`` within each (group, bucket), plus the bucket's offset.

The result equals ``row_number() over (partition by group order by
bucket_cols, order_cols) - 1`` as long as the buckets are a prefix of the
order.  Work per task is bounded by the largest bucket, so buckets should
be many and even (a hash or a uniform draw, a calendar date, ...).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_index(df: DataFrame, bucket_cols: list[str], order_cols: list, group_cols=(),
                  out: str = "idx") -> DataFrame:
    group_cols = list(group_cols)
    counts = df.groupBy(*group_cols, *bucket_cols).agg(F.count(F.lit(1)).alias("_n"))
    run = (Window.partitionBy(*group_cols).orderBy(*bucket_cols)
           .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(run), F.lit(0))).drop("_n")
    within = Window.partitionBy(*group_cols, *bucket_cols).orderBy(*order_cols)
    return (df.withColumn("_rn", F.row_number().over(within))
            .join(offsets, [*group_cols, *bucket_cols], "inner")
            .withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("long"))
            .drop("_rn", "_off"))


def hash_bucket(col, n_buckets: int) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.pmod(F.xxhash64(c), F.lit(n_buckets)).cast("int")


def dense_ids(ids: DataFrame, id_col: str, group_cols=(), n_buckets: int = 4096,
              out: str = "idx") -> DataFrame:
    """Give each distinct id (per group) a dense index 0..n-1.

    Which id gets which index is a deterministic function of the id set
    (hash bucket, then id order), so reruns and recomputed partitions agree.
    """
    d = ids.select(*group_cols, id_col).distinct().withColumn("_b", hash_bucket(id_col, n_buckets))
    return ordered_index(d, ["_b"], [id_col], group_cols, out).drop("_b")
