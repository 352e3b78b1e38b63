"""Publishing runs write what the jobs compute: each written table reads
back equal to the job's DataFrame, a rerun gives the same table, and
metrics runs accumulate with their run times."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from convive import jobs, publish


def _same(a, b):
    """Equal as multisets of rows (the inputs are the small odd tables)."""
    cols = sorted(a.columns)
    assert sorted(b.columns) == cols
    assert (Counter(tuple(r) for r in a.select(*cols).collect())
            == Counter(tuple(r) for r in b.select(*cols).collect()))


def test_evaluation_appends_runs(spark, odd, tmp_path):
    out = str(tmp_path / "results")
    path = publish.publish_evaluation(spark, odd, out)["eval_metrics"]
    publish.publish_evaluation(spark, odd, out)
    written = spark.read.parquet(path)
    report = jobs.evaluation_report(spark, odd)
    assert written.select("run_at").distinct().count() == 2
    per_run = written.groupBy("run_at").count().select("count").distinct().collect()
    assert [r["count"] for r in per_run] == [report.count()]
    latest = written.where(F.col("run_at") == written.agg(F.max("run_at")).first()[0])
    _same(latest.select("protocol", "metric", "value"), report)
