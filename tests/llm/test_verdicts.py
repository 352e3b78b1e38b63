"""Labels from people's verdicts, and the filter of false alarms that learns from them."""

import os

import numpy as np
import pytest

from convive.llm import queries
from convive.llm.secrets import train_scanner
from convive.llm.verdicts import LABELLED_FINDINGS_SQL, as_examples, label_findings
from tests.conftest import data_root
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_labels_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(queries.labelled_findings(spark, data_dir), duck(data_dir), LABELLED_FINDINGS_SQL)


def test_only_the_latest_verdict_of_a_judge_counts(spark):
    """Made-up findings and verdicts."""
    findings = spark.createDataFrame(
        [(i, f, f and f"my {f} here", None) for i, f in enumerate(["aaaaa", "bbbbb", "ccccc", "ddddd", None, ""])],
        "finding_id long, found string, passage string, source string")
    said = [(0, "x", "true", 1), (0, "x", " FALSE\n", 2), (0, "x", " FALSE\n", 2),  # changed their mind
            (1, "x", "true", 1), (1, "x", "unsure", 2), (1, "y", "True", 1),        # took it back
            (2, "x", "true", 1), (2, "y", "false", 1),                              # a tie
            (4, None, "true", None), (5, "x", "false", 3), (5, "x", "true", 3), (5, "x", None, 3), (9, "x", "true", 1)]
    verdicts = spark.createDataFrame(said, "finding_id long, judge string, verdict string, judged_at int")
    labelled = label_findings(findings, verdicts)
    assert {(r.finding_id, r.is_secret, r.n_true, r.n_false) for r in labelled.collect()} == {
        (0, False, 0, 1), (1, True, 1, 0), (4, True, 1, 0), (5, True, 1, 0)}
    assert {tuple(r) for r in as_examples(labelled).collect()} == {
        ("aaaaa", "my ", " here", None, 0), ("bbbbb", "my ", " here", None, 1)}
    assert label_findings(findings, verdicts.limit(0)).count() == 0


def test_filter_agrees_with_people_on_strings_it_never_saw(spark):
    """People err themselves, so no filter can agree with all of them."""
    labelled = queries.labelled_findings(spark, os.path.join(data_root(), "sf0.1"))
    scanner = train_scanner(as_examples(labelled.where("part = 'train'")))
    held_out = as_examples(labelled.where("part = 'test'")).collect()
    secret = np.array([r.secret for r in held_out]) == 1
    found = scanner.probability([tuple(r[:4]) for r in held_out]) >= 0.5
    assert (found == secret).mean() > 0.82 and found[secret].mean() > 0.88
    assert max(secret.mean(), 1 - secret.mean()) < 0.7  # what guessing would reach
