"""Model and evaluation jobs against brute-force reference SQL."""

import pytest

from convive import jobs
from convive.plans import model
from tests.oracle import assert_same, duck


def test_size_cases_add_up(spark, sf001):
    by_size = jobs.eval_groups_by_size(spark, sf001)
    total = {r.metric: r.value for r in jobs.eval_groups_temporal(spark, sf001).collect()}
    per_size = by_size.where("metric = 'cases'").collect()
    assert sum(r.value for r in per_size) == total["cases"]
    assert all(r.group_size in ("1", "2", "3", "4", "5+") for r in per_size)
