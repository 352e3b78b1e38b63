import collections
import os
import random
import re

import pytest

from convive.llm.near_duplicates import distinct_documents, near_duplicates
from convive.llm.quality_rules import good_documents, judge_quality
from convive.llm.secrets import REDACTED, redact_secrets, scan_secrets
from convive.llm.shingles import shingle_set
from convive.llm.site_quality import judge_sites
from convive.llm.url_templates import judge_urls

SCHEMA = "doc_id long, text string, source string, component_id long, kept string, text_key string"
WORDS = [a + b for a in ("ba", "ko", "li", "mu", "re", "ta") for b in ("n", "rd", "st", "ve", "lm", "sh", "ck")]


def prose(r, n):
    return " ".join(r.choices(WORDS, k=n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, "x", "y") for i, t, s in rows], SCHEMA)


def copies(r):
    """Made-up texts: exact copies, a chain and a hub of edited ones, short and odd ones."""
    base = prose(r, 120).split()
    rows = [base]
    for i in range(150):  # edited in one to eight places
        text = list(base)
        for at in r.sample(range(120), i % 8 + 1):
            text[at] = f"edit{i}at{at}"
        rows.append(text)
    for i in range(40):  # each a little further from the first
        rows.append(rows[-1][:110] + [f"new{i}x{k}" for k in range(4)] + rows[-1][114:])
    texts = [" ".join(x) for x in rows] + [prose(r, 80) for _ in range(60)]
    texts += texts[:30] * 3 + ["One two", "one  TWO", "one two three", "", " \n", None, None, "x " * 30_000]
    return [(i, t, "s") for i, t in enumerate(texts)]


@pytest.mark.parametrize("percent", [75, 50])
def test_near_duplicates_equal_brute_force(spark, percent):
    rows = copies(random.Random(4))
    sets = {i: set(shingle_set(t).tolist()) for i, t, _ in rows}
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(least[a] != least[b] for a, b in links):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    docs = frame(spark, rows)
    found = {r.doc_id: r for r in near_duplicates(docs, percent=percent).collect()}
    assert {i: r.component_id for i, r in found.items()} == least
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (i == least[i]) for i, r in found.items())
    odd = docs.union(docs.where("doc_id < 3")).union(frame(spark, [(None, "no id", "s")]))
    left = distinct_documents(odd, percent=percent)
    assert left.columns == docs.columns
    assert collections.Counter(r.doc_id for r in left.collect()) == collections.Counter([*set(least.values()), None])
    assert near_duplicates(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tables(spark, sf001):
    large = os.path.join(os.path.dirname(sf001), "sf0.1")  # so that rules have enough labels
    return {t: spark.read.parquet(os.path.join(large, f"{t}.parquet")) for t in ("documents", "labels")}


def test_quality_on_held_out_labels(spark, tables):
    docs, labels = tables["documents"], tables["labels"]
    taught, held_out = labels.where("doc_id % 3 > 0"), labels.where("doc_id % 3 = 0")
    for judged, least_kept in ((judge_quality(docs, taught).where("not base_failed"), 0.97),
                               (judge_sites(docs, taught, "source", "lang"), 0.97)):
        n = collections.Counter((r.quality, r.kept) for r in judged.join(held_out, "doc_id").collect())
        assert n[1, True] >= least_kept * (n[1, True] + n[1, False])
        assert n[0, False] >= 0.8 * (n[0, True] + n[0, False])


def test_few_labels_teach_rules(spark, sf001):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    judged = judge_quality(docs, labels).where("not base_failed").join(labels, "doc_id").collect()
    n = collections.Counter((r.quality, r.kept) for r in judged)
    assert n[0, True] + n[0, False] < 50
    assert n[0, False] >= 0.8 * (n[0, True] + n[0, False]) and n[1, True] >= 0.97 * (n[1, True] + n[1, False])


def test_counts_equal_their_definitions(spark):
    rows = copies(random.Random(3)) + [(901, "a b c\na b c\n \n\n# <x> a\x1cb\x0bc d é", "s"), (902, "a a a a a", "s")]
    for r in judge_quality(frame(spark, rows), spark.createDataFrame([], "doc_id long, quality int")).collect():
        text = rows[[x[0] for x in rows].index(r.doc_id)][1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(inside))
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))


def test_quality_of_odd_rows(spark, tables):
    docs = frame(spark, copies(random.Random(1)) + [(None, "a b c", None), (3, None, None)])
    none = tables["labels"].limit(0)
    assert judge_quality(docs, none).count() == judge_sites(docs, none, "source", "kept").count() == docs.count()
    kept = good_documents(docs, none)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert judge_sites(docs.limit(0), tables["labels"], "source", "kept").count() == 0


def test_secrets_are_found_and_hidden(spark):
    r = random.Random(2)
    key = lambda: "".join(r.choices("0123456789abcdef", k=40))
    rows, secrets = [], {}
    for i in range(400):  # made-up keys, addresses and numbers
        text = prose(r, 30)
        if i % 4 == 0:
            secrets[i] = key()
            text += f' token = "{secrets[i]}" '
        text += f" write to {prose(r, 1)}.{i:02}@mail{i % 7}.example.com or call {r.randrange(10 ** 16, 10 ** 17)} "
        rows.append((i, text + prose(r, 30), "s"))
    docs = frame(spark, rows + [(None, None, None), (900, "", "s"), (901, "é" * 50_000, "s")])
    texts = {i: t for i, t, _ in rows}
    found = {r.doc_id: texts[r.doc_id][r.start:r.start + r.length] for r in scan_secrets(docs).collect()}
    assert found == secrets
    hidden = redact_secrets(docs)
    assert hidden.columns == docs.columns
    for r_ in hidden.collect():
        if r_.doc_id in texts:
            assert r_.text == texts[r_.doc_id].replace(secrets.get(r_.doc_id, "\0"), REDACTED)
    assert scan_secrets(docs.limit(0)).count() == 0


def test_assigned_secrets_of_any_form_are_hidden(spark):
    r = random.Random(3)
    key = lambda n: "".join(r.choices("0123456789abcdef", k=n))
    forms = [  # made-up passwords and keys
        ('password = "', lambda: f"Tr0ub{key(3)}&3x!", '"'), ("passwd: ", lambda: f"hunter{key(2)}hunter2", ""),
        ('secret: "', lambda: "correct" + "".join(r.choices(WORDS, k=4)), '"'), ("API_KEY=", lambda: key(40), ""),
        ("passphrase: '", lambda: prose(r, 5), "'")]
    rows, hidden = [], {}
    for i in range(400):
        start, end = prose(r, 20), f" call {r.randrange(10 ** 16, 10 ** 17)} {prose(r, 20)}"
        if i % 4:
            rows.append((i, f"{start} password = None {end}" if i % 4 == 1 else start + end, "s"))
            hidden[i] = rows[-1][1]
        else:
            name, value, close = forms[i // 4 % 5]
            rows.append((i, f"{start} {name}{value()}{close}{end}", "s"))
            hidden[i] = f"{start} {name}{REDACTED}{close}{end}"
    assert {r.doc_id: r.text for r in redact_secrets(frame(spark, rows)).collect()} == hidden


def test_url_rules_and_templates(spark):
    rows = [(i, f"https://Shop.example.ORG/{'tags' if i % 3 else 'item'}/{i}?q=1", int(i % 3 == 0)) for i in range(300)]
    rows += [(1000, "http://a.b.com/x", 0), (1001, "http://com/", 0), (1002, "http://com", 1), (1003, None, None),
             (1004, "no scheme/x", None), (1005, "x://H#/p", None), (1006, "http://notexample.com/en/1", 1),
             (1007, "http://m.example.com/en/", 1), (1008, "http://www.example.com/en/1", 0), (1008, "http://www.example.com/en/1", 0)]
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow"}
    df = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, good int, host string")
    out = judge_urls(df, rules).collect()
    by = {r.page_id: r for r in out}
    assert len(out) == len(rows)
    for i in range(300):
        assert (by[i].host, by[i].rule, by[i].verdict) == ("shop.example.org", None, "block" if i % 3 else "allow")
        assert re.fullmatch(r"/(tags|item)/\*|/\*/\*", by[i].template)
    told = {i: (by[i].host, by[i].path, by[i].rule) for i in range(1000, 1009)}
    assert told == {1000: ("a.b.com", "/x", "com/"), 1001: ("com", "/", "com/"), 1002: ("com", "", None),
                    1003: ("", "", None), 1004: ("", "", None), 1005: ("h", "", None),
                    1006: ("notexample.com", "/en/1", "com/"), 1007: ("m.example.com", "/en/", "example.com/en/"),
                    1008: ("www.example.com", "/en/1", "www.example.com/en/")}
    assert by[1007].verdict == "block" and by[1008].verdict == "allow"
    assert judge_urls(df.limit(0), rules).count() == 0


@pytest.mark.parametrize("rare", [0, 1])
def test_small_sections_of_a_large_host_are_judged_alone(spark, rare):
    section = lambda i: "s" + "abcdefghij"[i // 10 % 10] + "abcdefghij"[i % 10]
    good = lambda i: rare if i % 100 < 10 else 1 - rare
    rows = [(i, f"http://large.example.org/{section(i)}/{i}", good(i)) for i in range(5000)]
    df = spark.createDataFrame(rows, "page_id long, url string, good int")
    verdicts = {r.page_id: r.verdict for r in judge_urls(df, {}).collect()}
    assert verdicts == {i: "allow" if good(i) else "block" for i in range(5000)}
