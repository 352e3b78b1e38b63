import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from convive.llm.languages import chances, label_languages, learn_languages, word_grams

SCHEMA = "doc_id long, text string, lang string, spans string"


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


@pytest.fixture(scope="module")
def model(docs):
    return learn_languages(docs.where("doc_id % 3 > 0"), most_texts=400)


def test_held_out_texts(docs, model):
    rows = (label_languages(docs.where("doc_id % 3 = 0 and text rlike '[a-z]' and lang is not null"), model)
            .join(docs.select("doc_id", "lang"), "doc_id").collect())
    assert len(rows) > 200
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 < r.score <= 1 for r in rows)


def test_switches_within_a_text_are_found(spark, docs, model):
    """Made-up texts that change language after each passage of twenty words."""
    words = {r.lang: r.text.split() for r in docs.where("doc_id % 3 = 0 and n_chars > 2000").collect()}
    draws, rows, truth = random.Random(4), [], {}
    for i in range(60):
        parts = [(lang, " ".join(words[lang][at:at + 20]))
                 for lang in draws.sample(sorted(words), 3) for at in [draws.randrange(100)]]
        rows.append((i, " ".join(p for _, p in parts), None, "x"))
        truth[i] = [lang for lang, p in parts for _ in range(len(p) + 1)]
    right = total = 0
    for r in label_languages(spark.createDataFrame(rows, SCHEMA), model).collect():
        for s in r.spans:
            right += sum(x == s.lang for x in truth[r.doc_id][s.start:s.end])
            total += s.end - s.start
    assert right / total > 0.9


def test_chances_equal_sums_over_all_paths():
    r = np.random.default_rng(5)
    scores, moves = r.normal(size=(11, 3)) * 2, r.normal(size=(3, 3))
    first = np.isin(np.arange(11), [0, 5, 6])
    want = np.zeros((11, 3))
    for begin, end in ((0, 5), (5, 6), (6, 11)):
        for path in itertools.product(range(3), repeat=end - begin):
            weight = np.exp(sum(scores[begin + i, k] for i, k in enumerate(path))
                            + sum(moves[a, b] for a, b in zip(path, path[1:])))
            for i, k in enumerate(path):
                want[begin + i, k] += weight
    assert np.allclose(chances(scores, first, moves), want / want.sum(axis=1, keepdims=True))


def test_grams_are_those_of_each_word_alone():
    words = ["a", "über", "xyz" * 9, "de"]
    of, rows = word_grams(words)
    for i, w in enumerate(words):
        assert sorted(rows[of == i]) == sorted(word_grams([w])[1])
        padded = f" {w} "
        assert (of == i).sum() == len(w) + sum(len(padded) - n + 1 for n in (2, 3, 4) if len(padded) >= n)


def test_odd_texts(spark, model):
    rows = [(1, None, None, "x"), (2, "", "en", "x"), (3, "12 ² _ !", "en", "x"), (4, "x", None, None),
            (None, "the and of", "en", "x"), (5, "the and of the " * 50_000, "en", "x"), (5, "İé" * 9, "en", "x")]
    found = label_languages(spark.createDataFrame(rows, SCHEMA), model).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 7
    assert all(by_id[i].lang_pred == "und" and by_id[i].score == 0 for i in (1, 2, 3))
    assert by_id[None].lang_pred == "en"
    assert any(r.spans and r.spans[0].end > 700_000 for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", None, "x"), (2, None, "en", "x")], SCHEMA)
    assert learn_languages(docs) is None
    assert {r.lang_pred for r in label_languages(docs, None).collect()} == {"und"}
    assert label_languages(docs.where(F.lit(False)), None).count() == 0
