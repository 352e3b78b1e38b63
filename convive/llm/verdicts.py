"""Labelled findings of a secret scan, from the verdicts of several people."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convive.functions.columns import trim_ws, uniform

LABELLED_FINDINGS_SQL = r"""
with said as (
    select finding_id, judge, judged_at, lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) as verdict
    from finding_verdicts),
latest as (
    select finding_id, verdict from said
    qualify row_number() over (partition by finding_id, judge
                               order by judged_at desc nulls last, verdict desc nulls last) = 1),
votes as (
    select finding_id, count(*) filter (verdict = 'true') as n_true,
           count(*) filter (verdict = 'false') as n_false
    from latest group by finding_id)
select finding_id, found, passage, source, n_true > n_false as is_secret, n_true, n_false,
       case when ('0x' || substr(md5('11|' || coalesce(found, '')), 1, 13))::bigint / 4503599627370496.0 < 0.2
            then 'test' else 'train' end as part
from scan_findings join votes using (finding_id)
where n_true <> n_false
"""


def label_findings(findings: DataFrame, verdicts: DataFrame, test_share: float = 0.2, seed: int = 11) -> DataFrame:
    """The findings (finding_id, found, passage, source) on which most judges agree.

    Of what a judge said about a finding only the latest verdict counts; a
    latest one that is neither true nor false is no vote.  Ties between the
    votes, findings without votes and verdicts on unknown findings give no row.
    Blanks around verdicts, their case and verdicts sent twice change nothing.

    Returns the findings with is_secret, n_true, n_false and part.  All
    findings of one string are in the same part, ``test`` for about
    ``test_share`` of the strings, so a filter is never measured on strings
    that it has learned."""
    said = F.struct("judged_at", F.lower(trim_ws("verdict")).alias("said"))
    votes = (verdicts.groupBy("finding_id", "judge").agg(F.max(said)["said"].alias("said"))
             .groupBy("finding_id").agg(F.count_if(F.col("said") == "true").alias("n_true"),
                                        F.count_if(F.col("said") == "false").alias("n_false"))
             .where("n_true <> n_false"))
    tested = uniform(seed, F.coalesce("found", F.lit(""))) < test_share
    return findings.select("finding_id", "found", "passage", "source").join(votes, "finding_id").select(
        "finding_id", "found", "passage", "source", (F.col("n_true") > F.col("n_false")).alias("is_secret"),
        "n_true", "n_false", F.when(tested, "test").otherwise("train").alias("part"))


def as_examples(labelled: DataFrame, context: int = 80) -> DataFrame:
    """What :func:`convive.llm.secrets.train_scanner` learns from: value, the
    text before and after it in its passage, path (the source) and secret.

    Findings without a string are left out; those whose passage is null or
    lacks the string have no text around them."""
    at = "locate(found, coalesce(passage, ''))"
    around = lambda start, length: F.expr(f"if({at} > 0, substring(passage, {start}, {length}), '')")
    return labelled.where("found <> '' and is_secret is not null").select(
        F.col("found").alias("value"),
        around(f"greatest(1, {at} - {context})", f"least({at} - 1, {context})").alias("before"),
        around(f"{at} + length(found)", str(context)).alias("after"),
        F.col("source").alias("path"), F.col("is_secret").cast("int").alias("secret"))
