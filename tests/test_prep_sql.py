"""Staging, flags and curation jobs against their reference SQL."""

import pytest

from convive import jobs
from convive.plans import quality, staging
from tests.oracle import assert_same, duck

CASES = [
    (jobs.stage_reviews, staging.STAGED_REVIEWS_SQL),
    (jobs.quarantine_reviews, staging.QUARANTINED_REVIEWS_SQL),
    (jobs.flag_reviews, quality.FLAG_REVIEWS_SQL),
    (jobs.dq_report, quality.DQ_REPORT_SQL),
    (jobs.coordinated_texts, quality.COORDINATED_TEXTS_SQL),
    (jobs.flag_rate_by_business, quality.FLAG_RATES_BY_BUSINESS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_interactions_are_made_without_writing_texts(spark, sf001, monkeypatch):
    written, write = [], jobs.materialize
    monkeypatch.setattr(jobs, "materialize", lambda df, name: written.append(df.columns) or write(df, name))
    jobs.curated_interactions(spark, sf001)
    assert written and not any("text" in columns for columns in written)
