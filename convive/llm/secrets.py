"""Secret scans: candidates by their form, false alarms removed by a random forest."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convive.llm.forest import Forest
from convive.session import materialize

#: Keys by their form; ``=`` only ends them, as it parts a name from its value.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.@-]{12,}(?:={1,2}(?![A-Za-z0-9+/_.@=-]))?")
_NAME = (r"(?i)(token|secret|passw(or)?d|passphrase|credentials?|(api|access|auth|private)[_ -]?key)"
         r"\w{0,60}[\"']?\s*(=>|:=|={1,3}|:)")
#: Every name below holds one of these, and texts without any are many.
_HINTS = ("token", "secret", "passw", "passphrase", "credential", "key")
#: A name that a secret is assigned to, right before it.
ASSIGNED = _NAME + r"\s*[\"']?$"
_FOLLOWS = re.compile(ASSIGNED)
#: Such a name and its whole value: what its quotes hold, or all up to a space.
ASSIGNMENT = re.compile(_NAME + r"""(?:\s*"(?P<double>(?:[^"\\\n]|\\.)+)"|\s*'(?P<single>(?:[^'\\\n]|\\.)+)'"""
                        r"""|[ \t]*["']?(?![{\[(]+(?:["'\s]|$))(?P<bare>[^\s"'=]\S*))""")
#: Assigned values that only stand for one: empty values, types, variables and calls.
STAND_IN = (r"(?i)^(none|null|nil|undefined|true|false|str(ing)?|int|bool(ean)?|[*.x_-]+"
            r"|\$\{?\w+\}?|<[^<>]*>|\{\{.*\}\}|[a-z_][\w.]*[(\[].*)$")
#: Assigned values that are more than a word or a small number.
CODED = r"^(?=.*[A-Za-z])(?=.*[^A-Za-z .,'-]).{8,}$|^(?=.*[0-9])\S{16,}$"
#: Starts of keys whose issuers mark them.
MARKED = r"^(AKIA|ASIA|ghp_|gho_|github_pat_|glpat-|sk_live_|xox[abp]-|AIza)"
#: Forms that are no secret: addresses, host names, plain numbers and words.
HARMLESS = r"@|^[0-9.+/_=-]+$|^[A-Za-z.+/_=-]+$|\.(com|net|org|html?|png|jpe?g)\b"
_ADDRESS = re.compile(r"[^@]+@[^@]+\.[A-Za-z]{2,}$")
REDACTED = "[secret]"
_CONTEXT = 80
_FINDING = "doc_id long, start long, length long, value string, before string, after string, path string"
_LETTERS = re.compile(r"[^\W\d_]+")


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of each value assigned to a secret's name, whatever it
    holds, and elsewhere of each run with a digit that has 16 characters, or
    12 with both small and capital letters."""

    def runs(start: int, end: int) -> Iterator[tuple[int, int]]:
        for m in CANDIDATE.finditer(text, start, end):
            if any(c in "0123456789" for c in m[0]) and (
                    len(m[0]) >= 16 or m[0].lower() != m[0] != m[0].upper()):
                yield m.span()

    at, folded = 0, text.casefold()
    for m in ASSIGNMENT.finditer(text) if any(h in folded for h in _HINTS) else ():
        start, end = m.span(m.lastgroup)
        if m.lastgroup == "bare":
            end = start + len(text[start:end].rstrip(",;.)]}\"'"))
        if start < end:
            yield from runs(at, m.start())
            yield start, end
            at = end
    yield from runs(at, len(text))


def _context(text: str, start: int, end: int) -> tuple[str, str, str]:
    return text[start:end], text[max(0, start - _CONTEXT):start], text[end:end + _CONTEXT]


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """One row per candidate in ``docs``: its place, value and surroundings."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, where in zip(*(c.to_pylist() for c in batch.columns)):
                for start, end in candidates(text or ""):
                    rows.append((doc_id, start, end - start, *_context(text, start, end), where))
            kinds = [pa.int64()] * 3 + [pa.string()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, kinds)],
                names=["doc_id", "start", "length", "value", "before", "after", "path"])

    where = F.col(path).cast("string") if path in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", "text", where.alias("path")).mapInArrow(find, _FINDING)


def label_by_form(findings: DataFrame) -> DataFrame:
    """Findings whose form tells what they are, with ``secret`` 1 or 0.

    Marked keys are secrets, and so are assigned values that are quoted or more
    than a word; values that stand for another are none, nor are addresses,
    host names and plain numbers or words that are not assigned.  Others stay
    out: the forest judges them by what it learned."""
    value, assigned = F.col("value"), F.col("before").rlike(ASSIGNED)
    quoted = F.col("before").rlike("[\"']$") & (F.length("value") >= 8)
    secret = (F.when(value.rlike(MARKED), 1).when(assigned & value.rlike(STAND_IN), 0)
              .when(assigned & (quoted | value.rlike(CODED)), 1).when(~assigned & value.rlike(HARMLESS), 0))
    return findings.withColumn("secret", secret).where("secret is not null")


def _words(text: str) -> list[str]:
    return _LETTERS.findall(text.lower())


def _near(before: str, after: str) -> list[str]:
    """The word right before a candidate, and the pairs of words around it.

    One stray word further out tells little about it."""
    sides = ("<", _words(before)[-12:]), (">", _words(after)[:4])
    return [f"<{w}" for w in sides[0][1][-1:]] + [
        f"{side}{a} {b}" for side, words in sides for a, b in zip(words, words[1:])]


def _pairs(value: str) -> list[str]:
    kinds = "".join("0" if c.isdigit() else c for c in value.lower())
    return [a + b for a, b in zip(kinds, kinds[1:])]


@dataclass
class Scanner:
    """Tells secrets from other candidates.

    Sees a candidate's length, how usual its character transitions are in
    ordinary words, how much of it dictionary words cover, how often its path
    and its neighbouring words stood with secrets, and whether a secret's name
    stands right before it."""

    dictionary: frozenset[str]
    usual: dict[str, float]
    odds: dict[str, float]
    forest: Forest | None = None

    def features(self, value: str, before: str, after: str, path: str | None) -> list[float]:
        pairs, least = _pairs(value), min(self.usual.values(), default=0.0)
        covered, at = 0, 0
        low = value.lower()
        while at < len(low):
            n = next((n for n in range(12, 3, -1) if low[at:at + n] in self.dictionary), 0)
            covered, at = covered + n, at + max(n, 1)
        near = sum(self.odds.get(w, 0.0) for w in _near(before, after))
        return [len(value), sum(self.usual.get(p, least) for p in pairs) / max(1, len(pairs)),
                covered / len(value), sum(self.odds.get(f"/{w}", 0.0) for w in _words(path or "")), near,
                sum(c.isdigit() for c in value) / len(value), float(bool(_FOLLOWS.search(before)))]

    def probability(self, found: list[tuple[str, str, str, str | None]]) -> np.ndarray:
        if not found or self.forest is None:
            return np.zeros(len(found))
        # An address that no secret's name introduces is none, whatever words stand around it.
        address = np.array([bool(_ADDRESS.match(x[0])) and not _FOLLOWS.search(x[1]) for x in found])
        return np.where(address, 0.0, self.forest.share(np.array([self.features(*x) for x in found], float)))


def _clear_odds(secret: Counter, secrets: int, other: Counter, others: int) -> dict[str, float]:
    """How much likelier words stand with secrets than with others, as
    logarithms, for words whose share differs by over three standard errors."""
    odds = {}
    for w in secret | other:
        a, b = secret[w] + 0.5, other[w] + 0.5
        ratio = math.log(a / (secrets + 1)) - math.log(b / (others + 1))
        if abs(ratio) > 3 * math.sqrt(1 / a + 1 / b):
            odds[w] = ratio
    return odds


def train_scanner(labelled: DataFrame, plain: DataFrame | None = None, most_of_each: int = 5_000) -> Scanner:
    """Fits a scanner on ``labelled`` findings (value, before, after, path and
    ``secret``, 1 or 0), at most ``most_of_each`` of either kind, the same in
    each run.  Without any, it reports nothing.

    ``plain`` candidates are no secrets either, but of forms that nobody
    reports, like addresses.  They teach the forest what ordinary texts hold,
    at most as many as there are labelled findings.  Words that stand with
    them too, at a quarter of the rate or more, say nothing about secrets."""
    order = [F.xxhash64("value", "before"), "value", "before", "after", "path"]
    first = lambda df, n: df.select("value", "before", "after", "path", "secret").orderBy(*order).limit(n).collect()
    rows = [r for kind in (0, 1) for r in first(labelled.where(F.col("secret") == kind), most_of_each)]
    secrets = sum(r.secret for r in rows)
    count = lambda some: Counter(w for r in some for w in {
        *_near(r.before, r.after), *(f"/{w}" for w in _words(r.path or ""))})
    held = [count(r for r in rows if r.secret == kind) for kind in (0, 1)]
    odds = _clear_odds(held[1], secrets, held[0], len(rows) - secrets)
    if rows and plain is not None:
        usual = first(plain, len(rows))
        around = count(usual)
        odds = {w: x for w, x in odds.items()
                if 4 * around[w] * len(rows) < (held[0][w] + held[1][w]) * len(usual) or not around[w]}
        rows += usual
    words = Counter(w for r in rows for w in {*_words(r.before), *_words(r.after)} if 3 < len(w) <= 12)
    pairs = Counter(p for w, n in words.items() for p in _pairs(w))
    total = sum(pairs.values()) + 1
    scanner = Scanner(frozenset(w for w, n in words.items() if n > 1),
                      {p: math.log(n / total) for p, n in pairs.items()}, odds)
    if rows:
        x = np.array([scanner.features(r.value, r.before, r.after, r.path) for r in rows], float)
        scanner.forest = Forest(x, np.array([r.secret for r in rows]) == 1)
    return scanner


def _scanner(findings: DataFrame, labelled: DataFrame | None) -> Scanner:
    by_form = label_by_form(findings)
    if labelled is None:
        return train_scanner(by_form)
    return train_scanner(labelled, by_form.where("secret = 0"))


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """The secrets in ``docs`` (doc_id, text and optionally ``path``): doc_id,
    start (code points before it), length and probability, for candidates that
    the forest holds for secrets.  The values themselves are not returned.

    ``labelled`` findings (see :func:`convive.llm.verdicts.as_examples`) train
    the forest; without them, those whose form tells do.  Null and empty texts hold none; repeated rows report each."""
    findings = materialize(find_candidates(docs, path), "secret-candidates")
    scanner = _scanner(findings, labelled)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = scanner.probability(list(zip(*(c.to_pylist() for c in batch.columns[3:]))))
            out = pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(p, pa.float64())],
                                             names=["doc_id", "start", "length", "probability"])
            yield out.filter(pa.array(p >= 0.5, pa.bool_()))

    return findings.mapInArrow(judge, "doc_id long, start long, length long, probability double")


def redact_secrets(docs: DataFrame, labelled: DataFrame | None = None, path: str = "source") -> DataFrame:
    """``docs`` with every secret replaced by REDACTED and all else as it was."""
    scanner = _scanner(materialize(find_candidates(docs, path), "secret-candidates"), labelled)
    text_at = docs.columns.index("text")
    path_at = docs.columns.index(path) if path in docs.columns else None

    def clean(text: str | None, where: str | None) -> str | None:
        spans = list(candidates(text or ""))
        if not spans:
            return text
        found = scanner.probability([(*_context(text, a, b), where) for a, b in spans])
        for (a, b), p in zip(spans[::-1], found[::-1]):
            if p >= 0.5:
                text = text[:a] + REDACTED + text[b:]
        return text

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = batch.column(path_at).to_pylist() if path_at is not None else [None] * batch.num_rows
            texts = [clean(t.as_py(), None if w is None else str(w)) for t, w in zip(batch.column(text_at), where)]
            columns = list(batch.columns)
            columns[text_at] = pa.array(texts, columns[text_at].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(redact, docs.schema)
