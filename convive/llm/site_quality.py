"""Document quality from the text and from what its site usually holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convive.llm.words import FEATURES, labelled_sample, text_counts
from convive.session import materialize

_LEAST, _MOST = 1e-3, 1 - 1e-3


def logit(p: Column) -> Column:
    p = F.greatest(F.lit(_LEAST), F.least(F.lit(_MOST), p))
    return F.log(p / (1 - p))


def fit_logistic(x: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic regression, by Newton's method.
    Without rows all are 0."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    keep = np.full(x.shape[1], penalty)
    keep[-1] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(keep), x.T @ (good - p) - keep * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w[:-1], float(w[-1])


def _strength(groups: DataFrame, parent: str, share: float) -> float:
    """How many documents the parent's share is worth: few if the groups differ
    by more than chance, many if they don't."""
    rate = F.col("good") / F.col("n")
    k, n, spread = groups.agg(F.count("*"), F.sum("n"), F.sum(F.col("n") * (rate - F.col(parent)) ** 2)).first()
    chance = max(share * (1 - share), _LEAST)
    alike = ((spread or 0) / chance - k) / max((n or 0) - k, 1)
    return 1 / min(max(alike, 1e-3), 0.5) - 1


def judge_sites(docs: DataFrame, labels: DataFrame, host: str = "host", path: str = "path",
                most_labelled: int = 50_000) -> DataFrame:
    """Judges ``docs`` (doc_id, text, ``host``, ``path``) by text and site.

    A logistic regression on the form of at most ``most_labelled`` labelled
    texts (``labels``: doc_id, quality 0 or 1) gives each document's own
    evidence.  All documents' probabilities are summed by host and by path
    within the host; a path's share of good documents is drawn towards its
    host's, and that towards the overall share, the more the fewer documents
    it has.  A document's own part is taken out of its path's sum.

    Returns doc_id, evidence (log odds of the text alone), host_quality,
    path_quality, score (both combined) and kept (score of 0.5 or more).
    A null text counts as an empty one, null hosts and paths as values of
    their own; without labels every text's evidence is 0.
    """
    counts = materialize(text_counts(docs.withColumns({"site_host": F.col(host).cast("string"),
                                                       "site_path": F.col(path).cast("string")}),
                                     "site_host", "site_path"), "text-counts")
    names = list(FEATURES)
    rows = counts.select("*", F.log1p("n_words").alias("log_words"), *(F.expr(c).alias(n) for n, c in FEATURES.items()))
    names.append("log_words")
    sample = labelled_sample(rows.select("doc_id", *names), labels, "quality", most_labelled).toPandas()
    x = sample[names].to_numpy(float)
    middle, width = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(len(names)), np.ones(len(names)))
    weights, offset = fit_logistic((x - middle) / width, sample["label"].to_numpy(float))
    prior = float(sample["label"].mean()) if len(x) else 0.5
    own = F.lit(offset - float(np.log((prior + _LEAST) / (1 - prior + _LEAST))))
    for n, w, m, s in zip(names, weights, middle, width):
        own = own + (F.col(n) - float(m)) / float(s) * float(w)
    judged = materialize(rows.select("doc_id", "site_host", "site_path", own.alias("evidence"))
                         .withColumn("good", 1 / (1 + F.exp(-F.col("evidence") - logit(F.lit(prior))))), "evidence")

    sums = [F.count("*").alias("n"), F.sum("good").alias("good")]
    paths = materialize(judged.groupBy("site_host", "site_path").agg(*sums), "path-sums")
    hosts = paths.groupBy("site_host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    n, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    overall = (good or 0.5) / (n or 1)
    weight = _strength(hosts.withColumn("overall", F.lit(overall)), "overall", overall)
    hosts = hosts.select(F.col("site_host").alias("known_host"),
                         ((F.col("good") + weight * overall) / (F.col("n") + weight)).alias("host_quality"))
    paths = paths.join(hosts, F.col("site_host").eqNullSafe(F.col("known_host")))
    weight = _strength(paths, "host_quality", overall)
    paths = paths.select("known_host", F.col("site_path").alias("known_path"), "host_quality",
                         F.col("n").alias("path_n"), F.col("good").alias("path_good"))
    of_path = (F.col("path_good") - F.col("good") + weight * F.col("host_quality")) / (F.col("path_n") - 1 + weight)
    return (judged.join(paths, F.col("site_host").eqNullSafe(F.col("known_host"))
                        & F.col("site_path").eqNullSafe(F.col("known_path")))
            .withColumn("path_quality", of_path)
            .withColumn("score", 1 / (1 + F.exp(-F.col("evidence") - logit(F.col("path_quality")))))
            .select("doc_id", "evidence", "host_quality", "path_quality", "score",
                    (F.col("score") >= 0.5).alias("kept")))
