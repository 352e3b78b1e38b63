"""Row numbers in a global order, without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from convive.session import materialize


def with_rank(df: DataFrame, order: list[str], group: str | None = None,
              name: str = "ranked") -> DataFrame:
    """``df`` with ``rank``: the row's place from 0 in ``order``, within its
    ``group`` if one is given.

    The rows are range-partitioned and sorted, so a group with most of the
    rows spreads over many tasks; only one count per partition and group is
    gathered to number them through.  ``order`` should end in columns that
    tell rows apart, as rows with equal values land in one partition.
    ``group`` has no nulls.
    """
    keys = ([group] if group else []) + order
    laid = materialize(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("row_at", F.monotonically_increasing_id()), name)
    run = [F.shiftright("row_at", 33).alias("run_part")]
    by = [group] if group else []
    runs = laid.groupBy(*run, *by).agg(F.count("*").alias("n"), F.min("row_at").alias("run_at"))
    before = (Window.partitionBy(*by).orderBy("run_part")
              .rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("rank_before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    return (laid.withColumn("run_part", run[0]).join(runs, ["run_part", *by])
            .withColumn("rank", F.col("rank_before") + F.col("row_at") - F.col("run_at"))
            .drop("run_part", "rank_before", "run_at", "row_at"))
