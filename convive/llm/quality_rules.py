"""Quality rules: a fixed base and a decision list learned from labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convive.llm.words import FEATURES, labelled_sample, text_counts
from convive.session import materialize


@dataclass(frozen=True)
class Rule:
    """Rejects texts for which all ``tests`` (feature, sign, bound) hold."""

    tests: tuple[tuple[str, str, float], ...]
    precision: float
    covered: int

    def condition(self) -> Column:
        out = F.lit(True)
        for name, sign, bound in self.tests:
            out = out & (F.col(name) > bound if sign == ">" else F.col(name) <= bound)
        return out


def _holds(x: np.ndarray, tests: list[tuple[int, str, float]]) -> np.ndarray:
    out = np.ones(len(x), bool)
    for i, sign, bound in tests:
        out &= x[:, i] > bound if sign == ">" else x[:, i] <= bound
    return out


def _precision(bad: np.ndarray) -> float:
    return (bad.sum() + 1) / (bad.size + 2)


def _grow(x: np.ndarray, bad: np.ndarray, inside: np.ndarray, cuts: list[np.ndarray], most_tests: int,
          least_covered: int) -> list[tuple[int, str, float]]:
    """Thresholds, one after another, that part the bad rows ``inside`` from the others best."""
    tests: list[tuple[int, str, float]] = []
    rows = inside
    while len(tests) < most_tests and bad[inside].sum() >= least_covered and not bad[inside].all():
        before = np.log2(_precision(bad[inside]))
        best = (1e-9, None)
        for i, bounds in enumerate(cuts):
            value = x[inside, i]
            order = np.argsort(value, kind="stable")
            wrong = np.concatenate([[0], np.cumsum(bad[inside][order])])
            at = np.searchsorted(value[order], bounds, side="right")
            for sign, hits, n in (("<=", wrong[at], at),
                                  (">", wrong[-1] - wrong[at], value.size - at)):
                gain = hits * (np.log2((hits + 1) / (n + 2)) - before)
                if gain.size and gain.max() > best[0]:
                    best = (gain.max(), (i, sign, float(bounds[gain.argmax()])))
        if best[1] is None:
            break
        tests.append(best[1])
        inside = rows & _holds(x, tests)
    return tests


def learn_rules(x: np.ndarray, bad: np.ndarray, names: list[str], most_rules: int = 12,
                most_tests: int = 3, least_precision: float = 0.95,
                least_covered: int = 10, folds: int = 5) -> list[Rule]:
    """Sequential covering: grows a conjunction of thresholds by information
    gain, prunes it, takes the rows it covers away and goes on while rules are
    right in ``least_precision`` of all cases (smoothed).

    How many tests a rule keeps, and how right it is, is told by rules grown
    without a fold of the rows and tried on that fold; all folds count together,
    so few labelled rows are enough."""
    rules: list[Rule] = []
    fold = np.arange(len(x)) % folds
    cuts = [np.unique(np.quantile(x[:, i], np.linspace(0, 1, 65)[1:-1])) if len(x) else []
            for i in range(len(names))]
    alive = np.ones(len(x), bool)
    while len(rules) < most_rules:
        tests = _grow(x, bad, alive, cuts, most_tests, least_covered)
        if not tests:
            break
        tried = np.zeros((len(tests), len(x)), bool)
        for f in range(folds):
            own = _grow(x, bad, alive & (fold != f), cuts, most_tests, least_covered * (folds - 1) // folds)
            for k in range(len(tests)):
                tried[k] |= alive & (fold == f) & _holds(x, own[:k + 1]) & bool(own)
        # The shortest beginning that does as well on rows not used for growing.
        scores = np.array([_precision(bad[rows]) for rows in tried])
        tests = tests[:int(np.argmax(scores >= scores.max() - 0.005)) + 1]
        covered = alive & _holds(x, tests)
        if covered.sum() < least_covered or min(_precision(bad[covered]), scores.max()) < least_precision:
            break
        rules.append(Rule(tuple((names[i], s, b) for i, s, b in tests),
                          float(_precision(bad[covered])), int(covered.sum())))
        alive &= ~covered
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that rejects a row; null if none does."""
    out = F.when(F.lit(False), F.lit(0))
    for n, rule in enumerate(rules, 1):
        out = out.when(rule.condition(), F.lit(n))
    return out


def judge_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 50_000) -> DataFrame:
    """Judges ``docs`` (doc_id, text) by a base rule and learned ones.

    The base rejects texts of under 50 words and those in which over half of
    the words lie in repeated windows of three.  ``labels`` (doc_id, quality 0
    or 1) teach a decision list for the others, on at most ``most_labelled``
    labelled documents; without any, only the base applies.

    Returns doc_id, text_key (xxhash64 of the text), the counts of :mod:`convive.llm.words`, base_failed, rule
    (the number of the rejecting rule or null) and kept.  A null text has no
    words; rows that repeat a doc_id are judged each by their text.
    """
    counts = materialize(text_counts(docs.withColumn("text_key", F.xxhash64("text")), "text_key"),
                         "text-counts")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = counts.withColumn("base_failed", failed).select(
        "*", *(F.expr(c).alias(n) for n, c in FEATURES.items()))
    names = list(FEATURES)
    sample = (labelled_sample(rows.where("not base_failed").select("doc_id", *names), labels,
                              "quality", most_labelled).select(*names, "label").toPandas())
    rules = learn_rules(sample[names].to_numpy(float), sample["label"].to_numpy() == 0, names)
    return (rows.withColumn("rule", F.when(~F.col("base_failed"), first_rule(rules)))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()).drop(*names))


def good_documents(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps."""
    kept = judge_quality(docs, labels, **settings).where("kept").select(
        F.col("doc_id").alias("kept_doc"), F.col("text_key").alias("kept_text"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col("kept_doc"))
                     & (F.xxhash64(docs["text"]) == F.col("kept_text")), "left_semi")
