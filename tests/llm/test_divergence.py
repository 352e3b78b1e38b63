import collections
import random
import re

import numpy as np
import pytest

from convive.llm import divergence
from convive.llm.divergence import joint_prices, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, n long, at long"


def expected(rows, least=10, most=10):
    """Every pair of sources and every term priced one by one."""
    counts, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    groups = {(r[2] or "", r[3] or "") for r in rows}
    for _, text, lang, source, *_ in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        own = {s: counts[lang, s] for l, s in groups if l == lang}

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (n[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(n) for s, n in own.items()}
        q = shares(sum(own.values(), collections.Counter()))
        far = lambda a, b: (a - b) ** 2 // (a + b)
        for s in own:
            pairs = [(o, sum(far(p[s][t], p[o][t]) for t in kept)) for o in own if o != s]
            terms = [(t, far(p[s][t], q[t])) for t in kept if own[s][t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, most)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, *x, i) for i, x in enumerate(items[:limit], 1)}
    return out


def texts(n_sources):
    """Made-up texts of a few common and many rare terms, most from one source."""
    r = random.Random(n_sources)
    terms = ["the", "The", "été", "x1y", "naïve-word", "ß", *(f"{a}{b}" for a in "abcdefgh" for b in "opqrst")]
    weights = [1 / (i + 1) for i in range(len(terms))]
    rows = [(i, " ".join(r.choices(terms, weights, k=r.randrange(60))), r.choice(["en", "en", "fr", None]),
             r.choice(["hot", f"s{r.randrange(n_sources)}", None]), "x", 1, 2) for i in range(400)]
    return rows + [(900, None, "en", "silent", None, None, None), (901, "solo", "xx", "one", None, None, None),
                   (902, None, None, None, None, None, None), rows[5], rows[5]]


@pytest.mark.parametrize("n_sources,side,terms", [(4, 64, 8192), (30, 8, 16)])
def test_equals_prices_one_by_one(spark, monkeypatch, n_sources, side, terms):
    monkeypatch.setattr(divergence, "SOURCES", side)
    monkeypatch.setattr(divergence, "TERMS", terms)
    rows = texts(n_sources)
    found = [tuple(r) for r in source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(rows)


def test_products_equal_sums_over_terms():
    shares = np.random.default_rng(1).zipf(1.3, (5000, 7)).clip(1, 1_000_000_001)
    far = lambda p, q: (p - q) ** 2 // (p + q)
    want = [[far(shares[:, a], shares[:, b]).sum() for b in range(7)] for a in range(7)]
    assert (joint_prices(shares) == want).all()


def test_empty_tables_and_texts_without_terms(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "12 34", "en", s, None, None, None) for s in "ab"]
    assert set(map(tuple, source_divergence(spark.createDataFrame(rows, SCHEMA)).collect())) == {
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
